"""Byte-level BPE over a whole corpus, encoding every distinct word once.

Each block of documents lists its distinct words. The lists meet by word, each word is encoded
once, and the ids return to the blocks that asked, where they are put together in the order of
the words. Only the word that begins a text is encoded in place. A word that every document holds is sent once per block, not once per place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.llm.blocks import block_of, pack, parts_for, read_documents, text_bytes, unpack
from creditflow.llm.tokens import assemble, encode_firsts, encode_words, pieces, read_vocabulary, token_sizes, token_text

BLOCK_BYTES = 12 << 20
BUCKET_BYTES = 64 << 20
TEXTS_IN_STEP = 500
MESSAGES = "block int, bucket int, words binary"


def _dealt(words: pa.Array, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of ``words`` by the bucket that encodes them, in the order of the words."""
    hashes = (xxhash.xxh3_64_intdigest(word) for word in words.to_pylist())
    bucket = np.fromiter(hashes, np.uint64, len(words)) % np.uint64(buckets)
    order = pc.sort_indices(words).to_numpy()
    order = order[np.argsort(bucket[order], kind="stable")]
    cuts = np.flatnonzero(np.diff(bucket[order].astype(np.int64), prepend=-1, append=buckets))
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(bucket[order[start]]), order[start:end]


def _packed(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """The texts of each block in a batch as one compressed message."""
    for batch in batches:
        block = batch.column("block").to_numpy()
        order = np.argsort(block, kind="stable")
        cuts = np.flatnonzero(np.diff(block[order], prepend=-1, append=blocks))
        parts = [batch.take(pa.array(order[a:b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        messages = [pack(doc_id=part.column("doc_id").cast(pa.int64()), text=part.column("text")) for part in parts]
        yield pa.record_batch([pa.array(block[order[cuts[:-1]]], pa.int32()), pa.array(messages, pa.binary())], names=["block", "texts"])


def _texts(table: pa.Table) -> pa.Table:
    return pa.Table.from_batches(map(unpack, table.column("texts").to_pylist())).combine_chunks()


def _ask(table: pa.Table, buckets: int) -> pa.Table:
    words = pieces(_texts(table).column("text").chunk(0))[2]
    pa.default_memory_pool().release_unused()
    asked = {bucket: pack(words=words.take(pa.array(places))) for bucket, places in _dealt(words, buckets)}
    return pa.table(
        {
            "block": pa.array([table.column("block")[0].as_py()] * len(asked), pa.int32()),
            "bucket": pa.array(asked.keys(), pa.int32()),
            "words": pa.array(asked.values(), pa.binary()),
        }
    )


def _encode(table: pa.Table, vocabulary: bytes) -> pa.Table:
    """Answer each block's list of words with their ids, in the same order."""
    asked = [unpack(message).column("words") for message in table.column("words").to_pylist()]
    ends = np.cumsum([len(words) for words in asked])
    # As one array, since every chunk would get a dictionary of its own.
    words = pa.concat_arrays(asked).dictionary_encode()
    ids, lengths = encode_words(words.dictionary, vocabulary)
    ids = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), pa.array(ids))
    answers = [pack(ids=ids.take(words.indices[end - len(own) : end])) for own, end in zip(asked, ends, strict=True)]
    return table.set_column(table.column_names.index("words"), "words", pa.array(answers, pa.binary()))


def _assemble(table: pa.Table, answers: pa.Table, buckets: int, vocabulary: bytes) -> pa.Table:
    texts = _texts(table)
    doc_ids = texts.column("doc_id")
    starts, codes, words, firsts = pieces(texts.column("text").chunk(0))
    del texts
    pa.default_memory_pool().release_unused()
    order = np.concatenate([np.empty(0, np.int64), *(places for _, places in _dealt(words, buckets))]).astype(np.int64)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    messages = answers.sort_by("bucket").column("words").to_pylist() if answers.num_rows else []
    known = [unpack(message).column("ids") for message in messages]
    own, counts = encode_firsts(firsts, vocabulary)
    ids = np.concatenate([*(part.flatten().to_numpy() for part in known), own])
    lengths = np.concatenate([*(part.value_lengths().to_numpy() for part in known), counts])
    place = np.r_[place, len(place) + np.arange(len(firsts))]
    lists = []
    for at in range(0, len(firsts), TEXTS_IN_STEP):
        own = starts[at : at + TEXTS_IN_STEP + 1]
        bounds, flat = assemble(own - own[0], place[codes[own[0] : own[-1]]], ids, lengths)
        lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat)))
    return pa.table({"doc_id": doc_ids, "ids": pa.chunked_array(lists, pa.list_(pa.int32()))})


def encode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``; a null or empty text has no ids.

    The ids are those of ordinary text: strings that name special tokens get no special ids.
    """
    total = text_bytes(docs)
    buckets = parts_for(total, BUCKET_BYTES)
    blocks = parts_for(total, BLOCK_BYTES)
    named = docs.select(block_of("doc_id", blocks).alias("block"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    packed = named.mapInArrow(lambda batches: _packed(batches, blocks), "block int, texts binary")
    block = packed.repartition(blocks, "block").groupBy("block")
    asked = block.applyInArrow(lambda table: _ask(table, buckets), MESSAGES)
    answered = asked.groupBy("bucket").applyInArrow(lambda table: _encode(table, vocabulary), MESSAGES)
    return block.cogroup(answered.groupBy("block")).applyInArrow(
        lambda texts, answers: _assemble(texts, answers, buckets, vocabulary), "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ``ids`` stand for, null for null.

    The table of token bytes has a fixed size, so every task looks ids up in a copy of it.
    """

    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_IN_STEP):
                batch = whole.slice(start, TEXTS_IN_STEP)
                ids = batch.column("ids")
                starts = np.r_[0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False))]
                tokens = ids.flatten().to_numpy(zero_copy_only=False)
                bounds, text = assemble(starts, tokens, token_text(vocabulary), token_sizes(vocabulary))
                buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text)]
                texts = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
                yield pa.record_batch([*batch.columns, pc.if_else(ids.is_valid(), texts, None)], names=schema.names)

    return encoded.mapInArrow(look_up, schema)


def round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and digests of both results."""
    vocabulary = read_vocabulary()
    both = decode(encode(read_documents(spark, sf_dir), vocabulary), vocabulary)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
