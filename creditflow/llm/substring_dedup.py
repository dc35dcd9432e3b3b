"""Removal of long passages that an earlier document already holds, found by recompression.

Words are named by hashes, then runs of equal names and pairs of neighbouring names are
replaced by new names, round after round. Whether two names join depends only on the names
themselves, so a passage that occurs twice is cut into the same symbols in both places, except
near its ends. Each symbol comes with the words that settle it.

Documents are dealt into blocks, and every block works through three passes over the same
shuffled texts:

1. send the block's distinct symbols; learn which of them another document holds too;
2. windows all of whose symbols are shared may be repeats: send their hashes with the smallest
   doc_id of the block; learn the smallest doc_id of all;
3. drop the words of windows that a document with a smaller doc_id holds.

A window without any settled symbol counts as a possible repeat, so no repeat is missed. A
passage that a third of the corpus holds costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.llm.blocks import BLOCK_BYTES, in_blocks, parts_for, read_documents, slices, text_bytes
from creditflow.llm.words import GOLDEN, mix, rolling, word_hashes

WINDOW = 13
PAIR_ROUNDS = 3
BUCKET_BYTES = 32 << 20
UNGOLDEN = np.uint64(pow(int(GOLDEN), -1, 1 << 64))
MESSAGES = "block int, bucket int, keys binary, docs binary"


def symbols(words: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Recompressed symbols: the first and last word (exclusive) that settle each, and its key."""
    if not len(words):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    begins = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (text_of[1:] != text_of[:-1])])
    lengths = np.diff(np.r_[begins, len(words)])
    names = np.where(lengths > 1, mix(words[begins] + GOLDEN * lengths.astype(np.uint64)), words[begins])
    low, high, text = begins - 1, begins + lengths + 1, text_of[begins]
    for number in range(PAIR_ROUNDS):
        opens = (mix(names + np.uint64(number)) >> np.uint64(63)).astype(bool)
        joined = np.r_[opens[:-1] & ~opens[1:] & (text[1:] == text[:-1]), False]
        after, before = np.r_[np.arange(1, len(names)), len(names) - 1], np.r_[0, np.arange(len(names) - 1)]
        other = np.where(opens, after, before)
        low, high = np.minimum(low, low[other]), np.maximum(high, high[other])
        names = np.where(joined, mix(names * GOLDEN + names[after]), names)
        stays = ~np.r_[False, joined[:-1]]
        low, high, names, text = low[stays], high[stays], names[stays], text[stays]
    usable = (high - low <= WINDOW) & (low >= 0) & (high <= len(words))
    low, high = low[usable], high[usable]
    whole = text_of[low] == text_of[high - 1]
    low, high = low[whole], high[whole]
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(words), GOLDEN)], dtype=np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(words * powers[:-1], dtype=np.uint64)]
    back = np.cumprod(np.r_[np.uint64(1), np.full(len(words), UNGOLDEN)], dtype=np.uint64)
    return low, high, mix((sums[high] - sums[low]) * back[low] + (high - low).astype(np.uint64))


class _Part:
    """Some texts of one block as flat word arrays."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch, self.texts = batch, batch.column("text")
        self.starts, self.words = word_hashes(self.texts)
        self.doc_ids = batch.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        self.text_of = np.repeat(np.arange(len(self.doc_ids)), np.diff(self.starts))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows that lie in one text."""
        hashes = rolling(self.words, WINDOW)
        at = np.flatnonzero(self.text_of[: len(hashes)] == self.text_of[WINDOW - 1 :]) if len(hashes) else np.empty(0, int)
        return at, hashes[at]


def _parts(table: pa.Table) -> Iterator[_Part]:
    """A block's texts, few at a time: their word arrays take many times the room of the texts."""
    return map(_Part, slices(table.to_batches(), rows=table.num_rows))


def _messages(block: int, buckets: int, keys: np.ndarray, docs: np.ndarray) -> pa.Table:
    """One row per bucket that gets some of the sorted ``keys``."""
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    keys, docs, bucket = keys[order], docs[order], bucket[order]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(keys) else np.empty(0, int)
    ends = np.r_[cuts[1:], len(keys)] if len(keys) else cuts
    return pa.table(
        {
            "block": pa.array(np.full(len(cuts), block, np.int32)),
            "bucket": pa.array(bucket[cuts]),
            "keys": pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()),
            "docs": pa.array([docs[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()),
        }
    )


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """The numbers of all messages; a block that asked nothing has no messages and no columns."""
    return np.frombuffer(b"".join(table.column(column).to_pylist()) if table.num_rows else b"", kind)


def _send_symbols(table: pa.Table, buckets: int) -> pa.Table:
    found = [_distinct_symbols(part) for part in _parts(table)]
    keys, several = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, several = keys[order], several[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
    times = np.diff(np.r_[first, len(keys)])
    return _messages(table.column("block")[0].as_py(), buckets, keys[first], np.where(times > 1, np.uint8(1), several[first]))


def _distinct_symbols(part: _Part) -> tuple[np.ndarray, np.ndarray]:
    """The distinct symbols of some texts, and whether more than one of these texts holds each."""
    low, _, keys = symbols(part.words, part.text_of)
    order = np.lexsort((part.text_of[low], keys))
    keys, texts = keys[order], part.text_of[low][order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
    last = np.r_[first[1:], len(keys)] - 1 if len(keys) else first
    return keys[first], (texts[first] != texts[last]).astype(np.uint8)


def _shared_symbols(table: pa.Table) -> pa.Table:
    """Of each block's symbols, those that a second text holds, in any block."""
    keys, several = _joined(table, "keys", np.uint64), _joined(table, "docs", np.uint8)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = np.r_[False, ordered[1:] == ordered[:-1]]
    shared = np.empty(len(keys), bool)
    shared[order] = same | np.r_[same[1:], False]
    shared |= several.astype(bool)
    return _answers(table, shared, np.zeros(len(keys), np.uint8))


def _answers(table: pa.Table, wanted: np.ndarray, docs: np.ndarray) -> pa.Table:
    keys, replies, marks, at = table.column("keys").to_pylist(), [], [], 0
    for message in keys:
        own = np.frombuffer(message, np.uint64)
        here = slice(at, at + len(own))
        replies.append(own[wanted[here]].tobytes())
        marks.append(docs[here][wanted[here]].tobytes())
        at += len(own)
    return pa.table(
        {
            "block": table.column("block"),
            "bucket": table.column("bucket"),
            "keys": pa.array(replies, pa.binary()),
            "docs": pa.array(marks, pa.binary()),
        }
    )


def _possible_repeats(part: _Part, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows without a symbol outside ``shared``, which is sorted, and the smallest doc_id of each."""
    low, high, keys = symbols(part.words, part.text_of)
    own = np.searchsorted(shared, keys, "left") == np.searchsorted(shared, keys, "right")
    size = len(part.words) + 1
    unshared = np.bincount(np.maximum(high[own] - WINDOW, 0), minlength=size) - np.bincount(low[own] + 1, minlength=size)
    at, hashes = part.windows()
    possible = np.cumsum(unshared)[at] == 0
    return _smallest(hashes[possible], part.doc_ids[part.text_of[at[possible]]])


def _smallest(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``hashes`` in order, each with the smallest of its ``docs``."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    first = np.r_[True, hashes[1:] != hashes[:-1]] if len(hashes) else np.empty(0, bool)
    return hashes[first], docs[first]


def _send_windows(table: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    known = np.sort(_joined(shared, "keys", np.uint64))
    found = [_possible_repeats(part, known) for part in _parts(table)]
    return _messages(table.column("block")[0].as_py(), buckets, *_smallest(*map(np.concatenate, zip(*found, strict=True))))


def _first_documents(table: pa.Table) -> pa.Table:
    """The smallest doc_id that holds each window, told to every block that asked about it."""
    keys, docs = _joined(table, "keys", np.uint64), _joined(table, "docs", np.int64)
    order = np.lexsort((docs, keys))
    ordered = keys[order]
    fresh = np.r_[True, ordered[1:] != ordered[:-1]] if len(keys) else np.empty(0, bool)
    first = np.empty(len(keys), np.int64)
    first[order] = docs[order][np.flatnonzero(fresh)[np.cumsum(fresh) - 1]] if len(keys) else first
    return _answers(table, np.ones(len(keys), bool), first)


def _cut(table: pa.Table, found: pa.Table) -> pa.Table:
    keys, first = _joined(found, "keys", np.uint64), _joined(found, "docs", np.int64)
    order = np.argsort(keys)
    keys, first = np.r_[keys[order], np.uint64(0)], np.r_[first[order], np.iinfo(np.int64).max]
    return pa.Table.from_batches([_without(part, keys, first) for part in _parts(table)])


def _without(part: _Part, keys: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """Some texts without the words of windows that a smaller doc_id holds, by the sorted ``keys`` and a last entry."""
    at, hashes = part.windows()
    place = np.searchsorted(keys[:-1], hashes)
    repeated = at[(keys[place] == hashes) & (first[place] < part.doc_ids[part.text_of[at]])]
    size = len(part.words) + WINDOW + 1
    covered = np.cumsum(np.bincount(repeated, minlength=size) - np.bincount(repeated + WINDOW, minlength=size)) > 0
    kept = []
    for text, start, end in zip(part.texts.cast(pa.binary()).to_pylist(), part.starts[:-1], part.starts[1:], strict=True):
        words = text.split()
        if covered[start:end].any():
            words = [word for word, gone in zip(words, covered[start:end], strict=True) if not gone]
        kept.append(b" ".join(words))
    removed = np.concatenate([[0], np.cumsum(covered[: len(part.words)])])
    carried = {"carried": part.batch.column("carried")} if "carried" in part.batch.schema.names else {}
    return pa.record_batch(
        {
            "doc_id": part.batch.column("doc_id").cast(pa.int64()),
            "n_words": pa.array(np.diff(part.starts)),
            "n_removed": pa.array(removed[part.starts[1:]] - removed[part.starts[:-1]]),
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        }
        | carried
    )


def without_repeats(docs: DataFrame, carry: bool = False) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and ``kept``, the other words joined by one space.

    Words stand between ASCII white space. A word goes when 13 consecutive words around it also
    stand in a document with a smaller doc_id; all windows are judged on the input. Null texts
    have no words; a null doc_id counts as the largest; rows with equal doc_id spare each other.
    ``carry`` adds the whole input row as the struct ``carried``.
    """
    total = text_bytes(docs)
    buckets = parts_for(total, BUCKET_BYTES)
    texts = in_blocks(docs, parts_for(total, BLOCK_BYTES), carry)
    block = texts.groupBy("block")
    asked = block.applyInArrow(lambda table: _send_symbols(table, buckets), MESSAGES)
    shared = asked.groupBy("bucket").applyInArrow(_shared_symbols, MESSAGES)
    asked = block.cogroup(shared.groupBy("block")).applyInArrow(lambda texts, shared: _send_windows(texts, shared, buckets), MESSAGES)
    found = asked.groupBy("bucket").applyInArrow(_first_documents, MESSAGES)
    result = T.StructType().add("doc_id", "long").add("n_words", "long").add("n_removed", "long").add("kept", "string")
    if carry:
        result.add("carried", docs.schema)
    return block.cogroup(found.groupBy("block")).applyInArrow(_cut, result)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of all documents without passages of earlier ones, as counts and a digest."""
    return without_repeats(read_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
