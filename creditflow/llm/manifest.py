"""Merkle manifest of a dataset: one digest for all rows, with a proof for each.

Every row is a leaf. The leaves of one source form a tree in which each run of ``FANOUT``
neighbours becomes their parent, up to the source's own root; the sources' roots form a tree of
the same kind above them.

A window over the leaves in order climbs several levels at once: at each level the first row of
every node holds its digest, ``lag`` and ``lead`` at the node's width find its siblings, and the
first child hashes the parent. Windows cover bounded chunks of neighbouring leaves, so a source
that holds most rows is spread over many tasks; the chunks' own digests are the leaves of the
next climb. Proofs are then put together from the top down, chunk by chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.llm.blocks import read_documents, saved

FANOUT = 3
#: Levels that one window climbs; it holds FANOUT ** LEVELS leaves.
LEVELS = 7
SPAN = FANOUT**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before:string,after:string>>"


def field(value: Column) -> Column:
    """A value as it enters a leaf: its length in bytes, a colon and its text, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field, values)), 256)


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their place ``pos`` in their ``tree``, counted from 0, and the tree's ``size``.

    A distributed sort lays the rows out; only counts per tree and part of the sorted rows are
    added up across a tree.
    """
    at = F.monotonically_increasing_id()
    laid = saved(rows.orderBy("tree", *order).withColumn("at", at), "manifest-order").withColumn("part", F.shiftright("at", 33))
    parts = laid.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("held").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("size"))
    return laid.join(parts, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, pos, size, digest) with one column of steps per level, and ``top``.

    On the first row of a node a step holds the digests of the siblings before and after it. The
    first row of a chunk ends with the chunk's digest in ``top``. A tree whose nodes have become
    one takes no more steps.
    """
    rows = nodes.withColumns({"chunk": F.expr(f"pos div {SPAN}"), "top": F.col("digest")})
    along = Window.partitionBy("tree", "chunk").orderBy("pos")
    for level in range(LEVELS):
        width = FANOUT**level
        node = (F.col("pos") % width == 0) & (F.col("size") > width)
        slot = F.expr(f"pos div {width} % {FANOUT}")
        before = [F.when(slot >= k, F.lag("top", k * width).over(along)) for k in range(FANOUT - 1, 0, -1)]
        after = [F.when(slot < FANOUT - k, F.lead("top", k * width).over(along)) for k in range(1, FANOUT)]
        sides = [F.concat(*[F.coalesce(digest, F.lit("")) for digest in side]) for side in (before, after)]
        step = F.when(node, F.struct(sides[0].alias("before"), sides[1].alias("after")))
        rows = rows.withColumn(f"step{level}", step)
        parent = F.sha2(F.concat("top", f"step{level}.after"), 256)
        rows = rows.withColumn("top", F.when(node & (slot == 0), parent).otherwise(F.col("top")))
    return rows


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All climbs of ``nodes``, the lowest first, and the roots (tree, pos, digest) they end in."""
    climbs = []
    while True:
        climbs.append(saved(_climbed(nodes), "manifest"))
        heads = climbs[-1].where(F.col("pos") % SPAN == 0)
        nodes = heads.select(
            "tree", F.col("chunk").alias("pos"), F.ceil(F.col("size") / SPAN).alias("size"), F.col("top").alias("digest")
        )
        if nodes.where("size > 1").isEmpty():
            return climbs, nodes.drop("size")


def _descend(climbs: list[DataFrame], above: DataFrame) -> DataFrame:
    """The rows of the lowest climb with all their ``steps`` and what else ``above`` (tree, pos, steps) holds."""
    up_to_here = Window.partitionBy("tree", "chunk").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = [f"step{level}" for level in range(LEVELS)]
    for rows in reversed(climbs):
        # The step that counts for a row stands on the first row of its node.
        own = F.array(*[F.last(name, ignorenulls=True).over(up_to_here) for name in names])
        rows = rows.withColumn("own", own).drop(*names, "top", "size")
        above = above.drop("digest").withColumnRenamed("pos", "chunk")
        steps = F.concat(F.filter("own", lambda step: step.isNotNull()), "steps")
        above = rows.join(above, ["tree", "chunk"]).withColumn("steps", steps).drop("own", "chunk")
    return above


def manifest(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: doc_id, leaf, steps, subroot, root, and the columns named in ``keep``.

    ``steps`` lists the siblings' digests from the leaf to the root (see :func:`folded`). A
    source's rows stand in the order of their doc_id, nulls first; rows that share one are
    ordered by their leaves, so equal rows are interchangeable. A null source comes first and
    has a tree of its own. No rows give no rows.
    """
    own = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = docs.select("doc_id", own.alias("tree"), leaf(*map(F.col, FIELDS)).alias("digest"), *keep)
    rows = _numbered(saved(rows, "manifest-leaves"), [F.col("doc_id"), F.col("digest")])
    climbs, subroots = _climb(rows)
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    upper, root = _climb(_numbered(subroots, [F.col("source")]))
    above = root.select("tree", "pos", F.array().cast(STEPS).alias("steps"), F.col("digest").alias("root"))
    above = _descend(upper, above)
    above = above.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("pos"), "steps", "root", F.col("digest").alias("subroot"))
    return _descend(climbs, above).select("doc_id", F.col("digest").alias("leaf"), "steps", "subroot", "root", *keep)


def folded(digest: Column, steps: Column) -> Column:
    """The root that a leaf's ``digest`` leads to along its ``steps``."""
    return F.aggregate(steps, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, and whether it tells that line breaks were deleted from half of them."""
    docs = read_documents(spark, sf_dir)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    seen = leaf(*[changed if name == "text" else F.col(name) for name in FIELDS])
    rows = manifest(docs.withColumn("_seen", seen), keep=("_seen",))
    proof = F.array_join(F.transform("steps", lambda step: F.concat(step["before"], step["after"])), "")
    rows = rows.withColumn("folded_root", folded(F.col("_seen"), F.col("steps")))
    return rows.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
