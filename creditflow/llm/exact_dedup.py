"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, so new batches meet it in a
sort-merge anti-join that neither shuffles nor sorts what was indexed before. Everything here
is DataFrame work; texts are read once, to be digested, and never shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.blocks import read_documents, saved
from creditflow.sources.storage import new_work_dir


class DigestIndex:
    """Digests of all texts accepted so far, in the folder ``path``.

    Opening the same folder again continues the index. ``buckets`` must stay what it was when
    the folder was first used; size it so that one bucket of digests fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest STRING, doc_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame, batch: str) -> DataFrame:
        """Append the digests of ``groups`` (digest, keep_id) that the index lacks, and return them.

        A batch that is run again after a failure finds what it had added itself and accepts it
        again without storing it twice.
        """
        seen = self.read()
        new = groups.hint("merge").join(seen.where(F.col("batch") != batch), "digest", "left_anti")
        new = saved(new, "new-digests")
        missing = new.hint("merge").join(seen.where(F.col("batch") == batch), "digest", "left_anti")
        (
            missing.select("digest", F.col("keep_id").alias("doc_id"), F.lit(batch).alias("batch"))
            .repartition(self.buckets, "digest")
            .write.mode("append")
            .format("parquet")
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .saveAsTable(self.table)
        )
        return new


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Which documents of a batch hold a text that neither the index nor a later document has.

    Returns one row per input row: doc_id, keep_id (the largest doc_id with the same text),
    group_size, kept, text_sha256. Null texts count as empty, and empty texts as equal. Rows
    repeated with their doc_id share one verdict. Where an earlier batch holds the text, keep_id
    stays the largest of this batch and no row is kept.
    """
    digests = saved(
        docs.select("doc_id", F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("digest")), "digests"
    )
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    new = index.add(groups, batch).select("digest", F.lit(True).alias("new"))
    verdicts = groups.join(new, "digest", "left")
    return digests.join(verdicts, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & F.coalesce("new", F.lit(False))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on all documents as the first batch of a new index."""
    index = DigestIndex(spark, new_work_dir(spark, "digest-index"))
    return deduplicate(read_documents(spark, sf_dir), index, "documents")
