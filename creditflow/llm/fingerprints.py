"""Document fingerprints by I-Match.

A text is reduced to its distinct terms within a band of inverse document frequency: terms that
are neither everywhere nor almost nowhere. Sorted, they are hashed once for each of several
random subsets of that lexicon. Texts whose terms differ a little still agree on the subsets
that miss the difference. The band's lower edge bounds the lexicon's size, whatever the size of
the corpus, so it is sent to every task. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditflow.llm.blocks import read_documents, saved
from creditflow.llm.license_scan import words_of

#: Shares of all documents that hold a term of the lexicon, at least and at most.
LEAST_SHARE, MOST_SHARE = 0.002, 0.1
#: A lexicon subset keeps one in 2 ** level terms; each level from 1 has this many subsets.
LEVELS, SUBSETS = 7, 6
#: The hash of no terms.
NOTHING = 42
STRETCH = 1000
MOST_STRETCHES = 20_000


def lexicon(docs: DataFrame) -> DataFrame:
    """(term): at most the mean number of distinct terms of a text, divided by ``LEAST_SHARE``."""
    total = docs.count()
    terms = docs.select(F.explode(F.array_distinct(words_of(F.col("text")))).alias("term")).where("term != ''")
    held = terms.groupBy("term").agg(F.count("*").alias("held"))
    return saved(held.where(F.col("held").between(LEAST_SHARE * total, MOST_SHARE * total)).select("term"), "lexicon")


def fingerprint(codes: Column) -> Column:
    """The hash of sorted term codes, then one for each lexicon subset.

    A term's code decides which subsets keep it: those whose mask meets none of its bits.
    """
    masks = F.array(*(F.lit(_mask(level, number)).cast("long") for level in range(1, LEVELS + 1) for number in range(SUBSETS)))
    kept = lambda mask: F.xxhash64(F.filter(codes, lambda code: code.bitwiseAND(mask) == 0))
    return F.concat(F.array(F.xxhash64(codes)), F.transform(masks, kept))


def _mask(level: int, number: int) -> int:
    """``level`` bits of the byte ``number``, as a signed 64-bit value."""
    mask = ((1 << level) - 1) << (8 * number)
    return mask - (1 << 64) if mask >> 63 else mask


def likeness(left: Column, right: Column) -> Column:
    """How like two fingerprints are: 1 for the same terms, else the best level's share of equal hashes.

    A level counts if at least half of its subsets keep a term of either text. Dense levels tell
    small differences from none, sparse ones tell larger differences from other texts.
    """

    def level_share(level: int) -> Column:
        first = 2 + (level - 1) * SUBSETS
        pairs = F.arrays_zip(F.slice(left, first, SUBSETS).alias("l"), F.slice(right, first, SUBSETS).alias("r"))
        told = F.size(F.filter(pairs, lambda pair: (pair["l"] != NOTHING) | (pair["r"] != NOTHING)))
        same = F.size(F.filter(pairs, lambda pair: (pair["l"] == pair["r"]) & (pair["l"] != NOTHING)))
        return F.when(told * 2 >= SUBSETS, same / told).otherwise(0.0)

    return F.when(left[0] == right[0], 1.0).otherwise(F.greatest(*map(level_share, range(1, LEVELS + 1))))


def fingerprint_versions(texts: DataFrame, terms: DataFrame, keys: list[str], versions: list[str]) -> DataFrame:
    """For each row of ``texts``, named by ``keys``, an array of fingerprints of its ``versions`` columns.

    A text without any term of the lexicon is its own only term, so equal texts have equal
    fingerprints in any case. Rows should be partitioned by the first key.
    """
    version = F.posexplode(F.array(*versions)).alias("version", "text")
    words = texts.select(*keys, version).select(
        *keys, "version", F.xxhash64("text").alias("own"), F.explode(F.array_distinct(words_of(F.col("text")))).alias("term")
    )
    coded = words.join(F.broadcast(terms.withColumn("code", F.xxhash64("term"))), "term", "left")
    codes = coded.groupBy(*keys, "version").agg(F.sort_array(F.collect_list("code")).alias("codes"), F.any_value("own").alias("own"))
    codes = codes.withColumn("codes", F.when(F.size("codes") > 0, F.col("codes")).otherwise(F.array("own")))
    prints = codes.select(*keys, F.struct("version", fingerprint(F.col("codes")).alias("prints")).alias("one"))
    return prints.groupBy(*keys).agg(F.sort_array(F.collect_list("one"))["prints"].alias("prints"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """(stretch, place, ahead, doc_id, text, next_text): each text beside that of the next larger doc_id.

    The last document is followed by the first. Documents are dealt into stretches of ids, and
    the first text of each stretch also ends the stretch before it, marked as ``ahead``.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    least, most, total = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    stretches = max(1, min(MOST_STRETCHES, total // STRETCH))
    width = max(1, ((most or 0) - (least or 0)) // stretches + 1)
    stretch = F.coalesce(F.floor((F.col("doc_id") - F.lit(least or 0)) / width), F.lit(-1))
    firsts = docs.groupBy(stretch.alias("stretch")).agg(F.min("doc_id").alias("doc_id"))
    around = Window.partitionBy(F.lit(0)).orderBy("stretch")
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lag("stretch").over(around), F.max("stretch").over(whole))
    firsts = firsts.select("doc_id", before.alias("before"))
    dealt = docs.withColumn("stretch", stretch).join(F.broadcast(firsts), docs["doc_id"].eqNullSafe(firsts["doc_id"]), "left")
    own = F.struct(F.col("stretch"), F.lit(False).alias("ahead"))
    also = F.struct(F.col("before").alias("stretch"), F.lit(True).alias("ahead"))
    homes = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, also))
    dealt = dealt.select(docs["doc_id"], "text", F.inline(homes))
    line = Window.partitionBy("stretch").orderBy("ahead", "doc_id", "text")
    return (
        dealt.withColumn("next_text", F.lead("text").over(line))
        .withColumn("place", F.row_number().over(line))
        .select("stretch", "place", "ahead", "doc_id", "text", "next_text")
    )


def edited(text: Column, other: Column) -> Column:
    """``text`` with its last quarter of characters replaced by the first as many of ``other``."""
    quarter = F.floor(F.char_length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - quarter), F.substring(other, F.lit(1), quarter))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, and how like they are to those of an edited copy and of the next text.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. Null texts count as empty.
    """
    rows = with_next_text(docs).withColumn("edited", edited(F.col("text"), F.col("next_text")))
    facts = ["doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "ahead"]
    keyed = rows.select("stretch", "place", "text", F.coalesce("edited", F.lit("")).alias("edited"), F.struct(*facts).alias("facts"))
    prints = fingerprint_versions(keyed, lexicon(docs), ["stretch", "place", "facts"], ["text", "edited"])
    line = Window.partitionBy("stretch").orderBy("place")
    prints = prints.withColumn("following", F.lead(F.col("prints")[0]).over(line)).where("NOT facts.ahead")
    own, changed = F.col("prints")[0], F.col("prints")[1]
    text = lambda one: F.array_join(F.transform(one, lambda h: F.lower(F.hex(h))), "")
    return prints.select(
        "facts.doc_id",
        "facts.n_chars",
        "facts.edited_sha256",
        text(own).alias("fingerprint"),
        text(changed).alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"),
        likeness(own, F.col("following")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprint_documents(read_documents(spark, sf_dir))
