"""Shared plumbing of the corpus operators: reading, saving, and bounded blocks of documents.

A block is the set of documents whose id hashes to one number. Its size is bounded by the
number of blocks, which follows the bytes of text, and its content does not depend on how
Spark happens to cut the input. Operators that exchange something about words or windows
therefore send one summary per block, not one row per occurrence, so a word or passage that
half the corpus holds costs no more than one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditflow.sources.storage import new_work_dir

BLOCK_BYTES = 12 << 20
SLICE_BYTES = 4 << 20


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def parts_for(total_bytes: int, part_bytes: int) -> int:
    return max(1, math.ceil(total_bytes / part_bytes))


def block_of(doc_id: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(blocks)).cast("int")


def in_blocks(docs: DataFrame, blocks: int, carry: bool = False) -> DataFrame:
    """(block, doc_id, text), null texts as empty ones, dealt out by block; ``carry`` adds the whole row."""
    return docs.select(
        block_of("doc_id", blocks).alias("block"),
        "doc_id",
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        *([F.struct(*docs.columns).alias("carried")] if carry else []),
    ).repartition(blocks, "block")


def running_total(df: DataFrame, groups: list[str], stretch: str, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the rows before each row of its group.

    Rows are summed within bounded stretches first; only the stretches' totals are summed
    across a whole group.
    """
    keys = [*groups, stretch]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*groups or [F.lit(0)]).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(totals, keys)
        .withColumn(name, F.col(name) + F.col("_before"))
        .drop("_before")
    )


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", rows: int = 2000, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text, a single longer text alone in its batch."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
        start = held = 0
        for row, length in enumerate(lengths):
            if row > start and (held + length > size or row - start >= rows):
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length
        if start < len(lengths):
            yield batch.slice(start)


def pack(**columns: pa.Array) -> bytes:
    """Columns as one compressed Arrow message."""
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(message: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(message).read_next_batch()
