"""From raw documents to packed training windows.

Each stage takes the documents that the one before it kept, and its result is written before the
next one reads it:

1. quality: documents that the quality classifier rejects go;
2. exact duplicates: of equal texts, the one with the largest doc_id stays;
3. near duplicates: one document of each group stays;
4. repeated passages: words of long passages that an earlier document holds go, and so do
   documents that consist of nothing else;
5. packing: what is left is cut into full windows of tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.blocks import read_documents, saved
from creditflow.llm.exact_dedup import DigestIndex, deduplicate
from creditflow.llm.near_dedup import near_duplicate_groups
from creditflow.llm.packing import pack_documents
from creditflow.llm.quality import THRESHOLD, quality_score, train
from creditflow.llm.substring_dedup import without_repeats
from creditflow.llm.tokens import read_vocabulary
from creditflow.sources.storage import new_work_dir


#: Documents whose word shingles are at least so many percent alike count as near duplicates.
ALIKE = 80


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    machine = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(machine) >= THRESHOLD)


def _numbered(docs: DataFrame, nulls_first: bool = False) -> DataFrame:
    """(doc_id, text, given): each row of ``docs`` as ``given``, under a number that orders them by doc_id.

    No two rows share a number. It is the doc_id itself, unless some are null or repeated; then
    the rows are sorted and written with their numbers.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("given"))
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return rows
    by_id = F.col("doc_id").asc_nulls_first() if nulls_first else F.col("doc_id").asc_nulls_last()
    rows = rows.withColumn("at", F.monotonically_increasing_id()).orderBy(by_id, "at")
    return saved(rows.select(F.monotonically_increasing_id().alias("doc_id"), "text", "given"), "numbered")


def _kept(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    return rows.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi").select("given.*")


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    index = DigestIndex(spark, new_work_dir(spark, "digest-index"))
    rows = _numbered(docs, nulls_first=True)
    return _kept(rows, deduplicate(rows.select("doc_id", "text"), index, "documents"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows = _numbered(docs)
    return _kept(rows, near_duplicate_groups(rows.select("doc_id", "text"), percent=ALIKE))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    cut = without_repeats(_numbered(docs), carry=True).where("n_removed = 0 OR kept != ''")
    given = F.col("carried.given")
    left = F.when(F.col("n_removed") > 0, given.withField("text", F.col("kept"))).otherwise(given)
    return cut.select(left.alias("left")).select("left.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, read_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("exact duplicates", without_exact_duplicates),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
