"""Near-duplicate groups by MinHash.

Each text becomes the set of its five-word shingles. Texts with equal sets form one class, and
one text speaks for each class. Universal hash minima of the sets are cut into bands; texts
that share a band meet in a bucket. Small buckets pair all members. In a large bucket every
member is paired with the member that large buckets agree on most, the text that the others
were copied from, so pairs grow in proportion to members. Signatures sift the pairs, full sets
confirm them, and star steps join the links into components. Members of large buckets that are
still apart then meet once more by finer keys. What is apart even then is dealt out by further
minima, and there the join itself compares sketches of the sets, so it gives only pairs that are
nearly alike enough, however many texts have a source in common.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.llm.blocks import read_documents, saved, slices
from creditflow.llm.components import connected_components
from creditflow.llm.words import GOLDEN, mix, rolling, word_hashes

SHINGLE = 5
BANDS, ROWS = 25, 5
SMALL_BUCKET = 12
#: Minima in a band of the last look, the share of wanted pairs that it may miss, and members of a bucket in one task.
FINE_ROWS, MISSED, PART = 15, 1e-5, 4096
#: A sketch holds one bit of each of so many minima, 64 to a column.
SKETCH = 1792
SKETCH_COLUMNS = [f"bits{k}" for k in range(SKETCH // 64)]

_random = np.random.default_rng(20240917)
FACTORS = (_random.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
TERMS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)

SIGNED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.StringType()),
        T.StructField("signature", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a shorter text is one shingle, no words none."""
    starts, words = word_hashes(texts, lower=True)
    shingles = rolling(words, SHINGLE)
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        if end - start >= SHINGLE:
            yield np.unique(shingles[start : end - SHINGLE + 1])
        elif end > start:
            yield rolling(words[start:end], end - start) ^ GOLDEN
        else:
            yield np.empty(0, np.uint64)


def _minima(shingles: np.ndarray, factors: np.ndarray = FACTORS, terms: np.ndarray = TERMS) -> np.ndarray:
    low = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    size = max(1, 4096 * len(FACTORS) // len(factors))
    for start in range(0, len(short), size):
        part = short[start : start + size]
        np.minimum(low, (part[None, :] * factors[:, None] + terms[:, None]).min(axis=1), out=low)
    return low


def _band_keys(low: np.ndarray, bands: int) -> np.ndarray:
    key = np.arange(bands, dtype=np.uint64)
    for row in low.reshape(bands, -1).T:
        key = mix(key * GOLDEN + row)
    return key.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, digests, signatures, bands = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_hexdigest(shingles.tobytes()))
            low = _minima(shingles)
            signatures.append(low.tobytes())
            bands.append(_band_keys(low, BANDS))
        yield pa.record_batch(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.string()),
                pa.array(signatures, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            names=SIGNED.names,
        )


@F.pandas_udf(T.DoubleType())
def _agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of equal minima in two signatures, which estimates the similarity of their sets."""
    same = np.frombuffer(b"".join(left), np.uint32) == np.frombuffer(b"".join(right), np.uint32)
    return pd.Series(same.reshape(len(left), len(FACTORS)).mean(axis=1))


def _shingle_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
        yield pa.record_batch(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"]
        )


@F.pandas_udf(T.ArrayType(T.LongType()))
def _own_minima(own: pd.Series, leader: pd.Series) -> pd.Series:
    """The minima, marked with their place, in which a signature differs from its leader's."""
    own = np.frombuffer(b"".join(own), np.uint32).reshape(len(own), len(FACTORS))
    differs = own != np.frombuffer(b"".join(leader), np.uint32).reshape(own.shape)
    keys = mix(own + GOLDEN * np.arange(1, len(FACTORS) + 1, dtype=np.uint64)).view(np.int64)
    return pd.Series([row[at] for row, at in zip(keys, differs, strict=True)])


def _shared(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` (key, id, component) whose key more than one component has, with their number of members."""
    sizes = keys.groupBy("key").agg(
        F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    return saved(keys.join(sizes.where("low < high").select("key", "size"), "key"), "buckets")


def _agreed_leaders(large: DataFrame) -> DataFrame:
    """For each bucket the member that shares large buckets with most others."""
    common = large.groupBy("id").agg(F.sum("size").alias("common"))
    best = F.max_by(F.struct("id", "component"), F.struct("common", -F.col("id")))
    return large.join(common, "id").groupBy("key").agg(best.alias("first"))


def _drawn_leaders(large: DataFrame) -> DataFrame:
    """For each bucket a member drawn by lot, so that an id with many buckets meets many others."""
    return large.groupBy("key").agg(F.max_by(F.struct("id", "component"), F.xxhash64("key", "id")).alias("first"))


def _meet(members: DataFrame, leaders: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of ids that share a key, and who met which leader (key, id, leader) in large buckets."""
    small = members.where(F.col("size") <= SMALL_BUCKET).select("key", "id", "component")
    pairs = small.alias("l").join(small.alias("r"), "key").where("l.id < r.id AND l.component != r.component")
    large = members.where(F.col("size") > SMALL_BUCKET)
    first = [F.col("first.id").alias("leader"), F.col("first.component").alias("led")]
    stars = saved(large.join(leaders(large), "key").select("key", "id", "component", *first), "stars")
    met = stars.where("component != led").select("leader", "id")
    return _ordered(pairs.select("l.id", "r.id").union(met)), stars.select("key", "id", "leader")


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) with the smaller id first."""
    pairs = pairs.toDF("a", "b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _strays(stars: DataFrame) -> DataFrame:
    """Pairs of a large bucket's members with one member of each other component, where it has few components."""
    heads = stars.groupBy("key", "component").agg(F.min("id").alias("head"))
    few = heads.groupBy("key").agg(F.count("*").alias("components")).where(F.col("components").between(2, SMALL_BUCKET))
    heads = heads.join(few, "key").select("key", F.col("component").alias("other"), "head")
    return _ordered(stars.join(heads, "key").where("component != other").select("id", "head"))


def _regrouped(classes: DataFrame, stars: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members of large buckets that their leaders have not brought together.

    Two members can be more alike than either is to the leader in two ways: they share something
    that the leader lacks, or both are shorter. So the members meet again, over the minima in
    which they differ from their leader, and within each range of set sizes that could be
    ``percent`` % alike. Members already in one component need not meet.
    """
    named = classes.join(components, F.col("id") == F.col("node"), "left")
    named = named.select("id", F.coalesce("component", "id").alias("component"), "n_shingles", "signature")
    stars = saved(stars.join(named.drop("signature"), "id"), "stars")
    led = stars.where("id != leader").groupBy("id", "component").agg(F.min("leader").alias("leader"))
    led = led.join(named.select("id", "signature"), "id")
    led = led.join(named.select(F.col("id").alias("leader"), F.col("signature").alias("other")), "leader")
    own = led.select(F.explode(_own_minima("signature", "other")).alias("key"), "id", "component")
    mixed = stars.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    stars = stars.join(mixed, "key", "left_semi")
    rank = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent))
    ranks = F.explode(F.array(F.xxhash64("key", rank), F.xxhash64("key", rank + 1)))
    sized = stars.select(ranks.alias("key"), "id", "component")
    return _meet(_shared(own.union(sized)), _drawn_leaders)[0].union(_strays(stars)).distinct()


def _fine_bands(percent: int) -> int:
    """How many bands of ``FINE_ROWS`` minima bring together all but ``MISSED`` of the pairs ``percent`` % alike."""
    return math.ceil(math.log(MISSED) / math.log1p(-min((percent / 100) ** FINE_ROWS, 1 - MISSED)))


def _fine_keys(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    drawn = np.random.default_rng(20240918)
    factors = (drawn.integers(0, 2**31, bands * FINE_ROWS, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
    terms = drawn.integers(0, 2**32, bands * FINE_ROWS, dtype=np.uint32)
    for batch in slices(batches):
        minima = [_minima(shingles, factors, terms) for shingles in shingle_sets(batch.column("text"))]
        keys = [_band_keys(low, bands) for low in minima]
        bits = np.array([(low[:SKETCH] * np.uint32(GOLDEN >> np.uint64(32) | np.uint64(1))) >> np.uint32(31) for low in minima])
        sketches = np.packbits(bits.reshape(-1, SKETCH).astype(np.uint8), axis=1).view(np.int64)
        columns = [batch.column("id"), batch.column("component"), pa.array(keys, pa.list_(pa.int64()))]
        columns += [pa.array(np.ascontiguousarray(column)) for column in sketches.T]
        yield pa.record_batch(columns, names=["id", "component", "keys", *SKETCH_COLUMNS])


def _most_different_bits(percent: int) -> float:
    """Bits in which the sketches of sets ``percent`` % alike differ at most: 4.5 standard deviations above their mean."""
    differs = (1 - percent / 100) / 2
    return SKETCH * differs + 4.5 * math.sqrt(SKETCH * differs * (1 - differs))


def _remaining(docs: DataFrame, stars: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of all members of large buckets that are alike enough but still in different components.

    The members of buckets that hold several components are dealt out anew by longer bands of
    further minima, which texts that only have a source in common seldom share. There every
    member is compared with all members of other components, whatever the size of the bucket;
    pairs whose sketches differ too much do not leave the join.
    """
    named = stars.select("key", "id").join(components, F.col("id") == F.col("node"), "left")
    named = saved(named.select("key", "id", F.coalesce("component", "id").alias("component")), "stars")
    mixed = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = named.join(mixed, "key", "left_semi").select("id", "component").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(apart, "id").select("id", "component", "text")
    bands = _fine_bands(percent)
    schema = "id long, component long, keys array<long>, " + ", ".join(f"{name} long" for name in SKETCH_COLUMNS)
    keys = texts.repartition("id").mapInArrow(lambda batches: _fine_keys(batches, bands), schema)
    keys = saved(keys.dropDuplicates(["id"]), "fine-keys").select(F.explode("keys").alias("key"), "id", "component", *SKETCH_COLUMNS)
    parts = keys.groupBy("key", "component").agg(F.count("*").alias("members"))
    sizes = parts.groupBy("key").agg(
        F.sum("members").alias("size"), F.count("*").alias("parts"), F.max_by("component", F.struct("members", "component")).alias("main")
    )
    shared = saved(keys.join(sizes.where("parts > 1").drop("parts"), "key"), "fine-buckets")
    tasks = F.ceil(F.col("size") / PART)
    rest = shared.where("component != main").withColumn("task", F.explode(F.sequence(F.lit(1).cast("long"), tasks)))
    every = shared.withColumn("task", F.pmod(F.xxhash64("id"), tasks) + 1)
    differing = " + ".join(f"bit_count(l.{name} ^ r.{name})" for name in SKETCH_COLUMNS)
    near = F.expr(
        "l.key = r.key AND l.task = r.task AND l.component != r.component AND (l.id < r.id OR r.component = r.main)"
        f" AND {differing} <= {_most_different_bits(percent)}"
    )
    return _ordered(rest.alias("l").join(every.alias("r"), near).select("l.id", "r.id"))


def _least_agreement(percent: int) -> float:
    """The share of equal minima that sets ``percent`` % alike reach: 5.5 standard deviations below their similarity."""
    alike = percent / 100
    return alike - 5.5 * math.sqrt(alike * (1 - alike) / len(FACTORS))


def _links(docs: DataFrame, classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` of class ids, as (src, dst), whose full shingle sets are at least ``percent`` % alike."""
    marks = classes.select("id", "signature")
    pairs = pairs.join(marks.toDF("a", "left"), "a").join(marks.toDF("b", "right"), "b")
    pairs = saved(pairs.where(_agreement("left", "right") >= _least_agreement(percent)).select("a", "b"), "pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = saved(
        docs.select("doc_id", "text")
        .join(wanted, "doc_id", "left_semi")
        .mapInArrow(_shingle_arrays, "id long, shingles array<long>"),
        "shingles",
    ).dropDuplicates(["id"])
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    both = both.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right") - shared).alias("all"))
    return both.where(F.col("shared") * 100 >= F.col("all") * percent).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def linked_classes(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(node, component) for every class that is linked with another one.

    The first links join most members of a large bucket to its leader; a second look is then
    needed only where a bucket still holds several components, and a last one, which pairs all
    that could be alike, where it does so even then.
    """
    keys = classes.select(F.explode("bands").alias("key"), "id", F.col("id").alias("component"))
    pairs, stars = _meet(_shared(keys), _agreed_leaders)
    first = connected_components(_links(docs, classes, pairs, percent))
    more = _links(docs, classes, _regrouped(classes, stars, first, percent), percent)
    second = connected_components(first.toDF("src", "dst").union(more))
    last = _links(docs, classes, _remaining(docs, stars, second, percent), percent)
    return connected_components(second.toDF("src", "dst").union(last))


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest linked doc_id), kept.

    Words are what stands between ASCII white space, A-Z folded. Documents are linked when
    their shingle sets are at least ``percent`` % alike. Null, empty and blank texts have no
    shingles and are linked with nothing. Rows with a null doc_id stay alone.
    """
    signed = saved(docs.select("doc_id", "text").mapInArrow(_signed, SIGNED), "signatures")
    classes = saved(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("signature").alias("signature"), F.any_value("bands").alias("bands")),
        "classes",
    )
    groups = linked_classes(docs, classes, percent)
    classes = classes.select("digest", "id").join(groups, F.col("id") == F.col("node"), "left")
    classes = classes.select("digest", F.coalesce("component", "id").alias("class"))
    named = signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("class")).otherwise(F.col("doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_documents(spark, sf_dir))
