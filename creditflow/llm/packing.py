"""Packing of documents into training windows that all hold their sources in the target proportions.

Every source is a queue of tokens. A deficit round-robin grants each queue its part of every
window and carries what rounding leaves over to the next one. How much a queue has given after
any number of windows is therefore a rounded multiple of its part, so each document finds its
windows from its place in its queue alone, on any partition, and is cut where its queue's part
of a window ends. While the sources last, each gives every window its part to within two tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.blocks import BLOCK_BYTES, parts_for, read_documents, running_total, saved, slices, text_bytes
from creditflow.llm.tokens import read_vocabulary, token_ids

WINDOW_TOKENS = 1024
SLICE_BYTES = 14 << 20
END_ID = 0
IDS = np.dtype("<u4")
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class Lane(NamedTuple):
    """The tokens ``first`` to ``last`` of a queue, and their part of a run of windows.

    The run starts at window ``base`` and holds ``size`` tokens. Were they sorted by queue, the
    lane's would be those from ``low`` to ``high``; ``ahead`` tokens of other queues use it before.
    """

    first: int
    last: int
    ahead: int
    base: int
    size: int
    low: int
    high: int


def lay_out(held: list[int], shares: dict[int, float], window: int) -> list[list[Lane]]:
    """The lanes of each queue, given the tokens it holds and the target ``shares`` of some queues.

    Windows have these shares until one of their queues runs out; all that is left is then mixed
    in its own proportions. Queues with less than a token a window use the largest one's lane.
    """
    lanes: list[list[Lane]] = [[] for _ in held]
    used = [0] * len(held)
    windows = 0
    if shares:
        parts = {queue: share / sum(shares.values()) for queue, share in shares.items()}
        if min(parts.values()) * window < 2:
            raise ValueError(f"each share must give two tokens or more of a window of {window}")
        windows = max(0, min(int((held[queue] - 1) / (part * window)) for queue, part in parts.items()))
        size, low, part_sum = windows * window, 0, 0.0
        for place, (queue, part) in enumerate(parts.items(), 1):
            part_sum += part
            high = size if place == len(parts) else int(size * part_sum)
            used[queue] = high - low
            lanes[queue].append(Lane(0, high - low, 0, 0, size, low, high))
            low = high
    left = [tokens - gone for tokens, gone in zip(held, used, strict=True)]
    size, low = sum(left), 0
    largest = left.index(max(left))
    small = [queue for queue, tokens in enumerate(left) if tokens * window < size and queue != largest]
    for queue in range(len(held)):
        if queue in small:
            continue
        members = [*small, queue] if queue == largest else [queue]
        high, ahead = low + sum(left[member] for member in members), 0
        for member in members:
            lanes[member].append(Lane(used[member], held[member], ahead, windows, size, low, high))
            ahead += left[member]
        low = high
    return lanes


def cuts(lanes: list[Lane], place: int, tokens: int, window: int) -> Iterator[tuple[int, int, int]]:
    """(length, sequence, offset) of the pieces of a document that begins at ``place`` of its queue."""
    end = place + tokens
    for first, last, ahead, base, size, low, high in lanes:
        stop, shift = min(end, last), ahead - first
        if place >= stop:
            continue
        # Rounding moves a border by less than one token, so the search begins two windows early.
        step = max(0, (place + shift) * size // ((high - low) * window) - 2)
        before, after = step * window * low // size, step * window * high // size
        while place < stop:
            step += 1
            passed = min(step * window, size)
            next_before, next_after = passed * low // size, passed * high // size
            length = min(next_after - next_before - shift, stop) - place
            if length > 0:
                yield length, base + step - 1, next_before - before + place + shift - (after - before)
                place += length
            before, after = next_before, next_after


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: bytes) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, rows=100_000, size=SLICE_BYTES):
        bounds, ids = token_ids(batch.column("text"), vocabulary)
        buffers = [None, pa.py_buffer((bounds * IDS.itemsize).astype(np.int32)), pa.py_buffer(ids.astype(IDS))]
        coded = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
        counts = pa.array(np.diff(bounds) + 1, pa.int64())
        kept = [batch.column(name) for name in ("block", "doc_id", "source")]
        yield pa.record_batch([*kept, counts, coded], ["block", "doc_id", "source", "doc_tokens", "ids"])


def _cut(batches: Iterator[pa.RecordBatch], lanes: list[list[Lane]], window: int) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in PIECES.split(", ")]
    end = END_ID.to_bytes(IDS.itemsize, "little")
    for batch in slices(batches, text="ids"):
        rows = []
        columns = (batch.column(name).to_pylist() for name in ("doc_id", "queue", "place", "doc_tokens", "ids"))
        for doc_id, queue, place, tokens, ids in zip(*columns, strict=True):
            data, at = memoryview(ids + end), 0
            for length, sequence, offset in cuts(lanes[queue], place, tokens, window):
                crc = zlib.crc32(data[at * IDS.itemsize : (at + length) * IDS.itemsize])
                rows.append((doc_id, at, length, crc, tokens, sequence, offset))
                at += length
        yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], names)


def pack_documents(
    docs: DataFrame, vocabulary: bytes, shares: dict[str, float] | None = None, window: int = WINDOW_TOKENS
) -> DataFrame:
    """One row per piece of a document: where it starts in the document, its length, and where it lies.

    ``shares`` gives sources their parts of every window (see ``lay_out``); without it each has
    its part of all tokens. A document is its text's ids and one end id; null and empty texts
    are the end id alone, and rows without a source form a queue of their own. Sources with less
    than a token a window share one queue. Sequences are full but for the last.
    """
    blocks = parts_for(text_bytes(docs), BLOCK_BYTES)
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
        "doc_id",
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    schema = "block int, doc_id long, source string, doc_tokens long, ids binary"
    coded = saved(texts.mapInArrow(lambda batches: _encode(batches, vocabulary), schema), "token-ids")
    sums = coded.groupBy("source").agg(F.sum("doc_tokens").alias("held"))
    total = sums.agg(F.sum("held")).first()[0] or 0
    if not total:
        return docs.sparkSession.createDataFrame([], PIECES)
    # At most `window` sources can hold a token of every window, so this list is short.
    own = sums.where((F.col("held") * window >= total) | F.col("source").isin(list(shares or {}))).collect()
    queues = {row["source"]: number for number, row in enumerate(sorted(own), 1)}
    held = [total - sum(row["held"] for row in own), *(row["held"] for row in sorted(own))]
    lanes = lay_out(held, {queues[source]: part for source, part in (shares or {}).items() if source in queues}, window)
    numbers = docs.sparkSession.createDataFrame(list(queues.items()), "source string, queue int")
    queued = coded.join(F.broadcast(numbers), "source", "left").withColumn("queue", F.coalesce("queue", F.lit(0)))
    placed = running_total(queued, ["queue"], "block", ["doc_id", "ids"], "doc_tokens", "place")
    return placed.select("doc_id", "queue", "place", "doc_tokens", "ids").mapInArrow(
        lambda batches: _cut(batches, lanes, window), PIECES
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows in which every source has its part of all tokens."""
    return pack_documents(read_documents(spark, sf_dir), read_vocabulary())
