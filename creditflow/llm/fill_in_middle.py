"""Fill-in-the-middle training texts by rotating blocks of bytes in place.

A text is cut into prefix, middle and suffix at two places that follow from a hash of its
doc_id. The three sentinels are inserted into one bytearray, and the suffix moves ahead of what
stands before it by a rotation: both blocks are reversed, and then the two together. Reversing
the same way once more puts everything back, so a text can be restored from its output alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.llm.blocks import read_documents, slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class Rates:
    """How many of a hundred texts are transformed, and how many of those start with the suffix."""

    transformed: int = 90
    suffix_first: int = 20


def rotate(block: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange ``block[start:cut]`` and ``block[cut:end]`` by three reversals."""
    for first, last in ((start, cut), (cut, end), (start, end)):
        block[first:last] = block[first:last][::-1]


def transform(text: str, key: str, rates: Rates = Rates()) -> tuple[int, str, int | None, int | None, bytes]:
    """Code points, form, code points of prefix and middle, and the output (UTF-8) for one text.

    Empty texts and texts that hold a sentinel stay as they are.
    """
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, other, kept, order = (int(digest[at : at + 8], 16) for at in range(0, 32, 8))
    block = bytearray(text.encode())
    if not text or any(mark in block for mark in (PREFIX, SUFFIX, MIDDLE)) or kept % 100 >= rates.transformed:
        return len(text), PLAIN, None, None, bytes(block)
    first, second = sorted(draw % (len(text) + 1) for draw in (one, other))
    cut = len(text[:first].encode())
    end = cut + len(text[first:second].encode())
    block[end:end] = SUFFIX
    block[cut:cut] = MIDDLE
    block[:0] = PREFIX
    cut, end = cut + len(PREFIX), end + len(PREFIX) + len(MIDDLE)
    form = SPM if order % 100 < rates.suffix_first else PSM
    rotate(block, 0 if form == SPM else cut, end, len(block))
    return len(text), form, first, second - first, bytes(block)


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`transform` turned into ``output``."""
    if form == PLAIN:
        return output
    block = bytearray(output)
    start = block.index(SUFFIX)
    rotate(block, start, block.index(PREFIX if form == SPM else MIDDLE), len(block))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = block.index(mark)
        del block[at : at + len(mark)]
    return bytes(block)


def fill_in_middle(docs: DataFrame, seed: int = 1, rates: Rates = Rates()) -> DataFrame:
    """One row per row of ``docs``: doc_id, n, form, prefix_chars, middle_chars, output.

    ``n`` counts code points, as do the other two, which are null for plain texts. A null text
    is an empty one. The cuts depend on ``seed`` and doc_id only, so repeated rows are
    transformed alike; a null doc_id counts as the text ``null``. Other columns are left aside.
    """
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            *T._parse_datatype_string("n long, form string, prefix_chars long, middle_chars long, output string"),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [transform(text, key, rates) for text, key in zip(batch.column("text").to_pylist(), batch.column("key").to_pylist(), strict=True)]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            columns[4] = columns[4].cast(pa.string())
            yield pa.record_batch([batch.column("doc_id"), *columns], names=schema.names)

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    return rows.mapInArrow(run, schema)


def restored(transformed: DataFrame) -> DataFrame:
    """``transformed`` with the column ``restored``: each text rebuilt from ``output`` and ``form``."""
    schema = T.StructType([*transformed.schema, T.StructField("restored", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "output"):
            outputs = batch.column("output").cast(pa.binary()).to_pylist()
            texts = [restore(output, form) for output, form in zip(outputs, batch.column("form").to_pylist(), strict=True)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], names=schema.names)

    return transformed.mapInArrow(run, schema)


def fill_in_middle_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents transformed and restored: sizes of the parts and digests of both texts."""
    both = restored(fill_in_middle(read_documents(spark, sf_dir)))
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")]
    return both.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
