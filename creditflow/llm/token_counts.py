"""Document lengths in flat token files that have no index.

A token file is a run of fixed-width ids in which an end id closes each document. Blocks of it
are scanned on their own for end ids. A running total of the ends before each block numbers its
documents, so the parts of a document that crosses blocks carry the same number and their
lengths add up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.blocks import running_total, saved

BLOCK_TOKENS = 1 << 18
STRETCH = 1024
WHOLE_BYTES = 64 << 20


def _ranges(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each block (file, number), of which only that range is read."""
    for batch in batches:
        for file, number in zip(batch.column("file").to_pylist(), batch.column("number").to_pylist(), strict=True):
            local = re.fullmatch(r"file:(?://)?(/.*)", file)
            store, path = (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(file)
            with store.open_input_file(path) as source:
                tokens = source.read_at(size, number * size)
            yield pa.record_batch([pa.array([file]), pa.array([number], pa.int64()), pa.array([tokens], pa.binary())], names=["file", "number", "tokens"])


def read_token_files(
    spark: SparkSession, path: str | list[str], width: int = 2, block_tokens: int = BLOCK_TOKENS, whole_bytes: int = WHOLE_BYTES
) -> DataFrame:
    """(file, number, tokens): the files below ``path`` in blocks.

    Files of up to ``whole_bytes`` are read by Spark in one piece, from any store it knows. Of
    longer files each task reads only its own ranges, through Arrow's file systems.
    """
    size = width * block_tokens
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    last = F.floor((F.col("length") - 1) / size).cast("long")
    number = F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("number")
    short = files.where(F.col("length") <= whole_bytes).select(F.col("path").alias("file"), number, "content")
    tokens = F.substring("content", (F.col("number") * size + 1).cast("int"), F.lit(size)).alias("tokens")
    long = files.where(F.col("length") > whole_bytes).select(F.col("path").alias("file"), number)
    long = long.repartition("file", "number").mapInArrow(lambda batches: _ranges(batches, size), "file string, number long, tokens binary")
    return short.select("file", "number", tokens).union(long)


def _scan(batches: Iterator[pa.RecordBatch], end_id: int, width: int) -> Iterator[pa.RecordBatch]:
    """For each block its number of end ids and the lengths that the ends divide it into."""
    for batch in batches:
        ends, parts = [], []
        for block in batch.column("tokens").to_pylist():
            ids = np.frombuffer(block or b"", f"<u{width}")
            at = np.flatnonzero(ids == end_id) + 1
            ends.append(len(at))
            parts.append(np.diff(np.r_[0, at, len(ids)]))
        columns = [batch.column("file"), batch.column("number"), pa.array(ends, pa.int64())]
        yield pa.record_batch([*columns, pa.array(parts, pa.list_(pa.int64()))], names=["file", "number", "ends", "parts"])


def count_tokens(blocks: DataFrame, end_id: int, width: int = 2) -> DataFrame:
    """One row per document of each file: file, document (from 0), n_tokens, ended.

    ``blocks`` holds (file, number, tokens): little-endian unsigned ids of ``width`` bytes, cut
    anywhere between ids and numbered in order. The end id belongs to its document; ids after
    the last end are a document that has not ended. Null and empty blocks add nothing.
    """
    scanned = blocks.select("file", "number", "tokens").mapInArrow(
        lambda batches: _scan(batches, end_id, width), "file string, number long, ends long, parts array<long>"
    )
    scanned = saved(scanned, "token-scan").withColumn("stretch", F.floor(F.col("number") / STRETCH))
    scanned = running_total(scanned, ["file"], "stretch", ["number"], "ends", "ended_before")
    parts = scanned.select("file", "ended_before", "ends", F.posexplode("parts").alias("at", "length"))
    return (
        parts.where("length > 0")
        .groupBy("file", (F.col("ended_before") + F.col("at")).alias("document"))
        .agg(F.sum("length").alias("n_tokens"), F.max(F.col("at") < F.col("ends")).alias("ended"))
        .select("file", "document", "n_tokens", "ended")
    )
