"""Language identification by the nearest centroid.

A text is a normalised TF-IDF vector of hashed byte n-grams. Each language has several
centroids, clustered from a bounded sample of labelled texts, and a text takes the language of
the centroid with the largest cosine. A text farther from it than nearly all texts it was made
from is marked as rejected. Document frequencies come from every labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.blocks import read_documents, slices

DIMENSIONS = 2048
GRAMS = (2, 3)
SAMPLE_PER_LANGUAGE = 600
CENTROIDS = 4
UNKNOWN = "und"


def gram_counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed n-gram of lower-cased UTF-8 bytes occurs: one row per text."""
    texts = pc.ascii_lower(texts.fill_null("")).cast(pa.binary()).to_pylist()
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint32)
    text_of = np.repeat(np.arange(len(texts), dtype=np.int64), [len(text) for text in texts])
    counts = np.zeros(len(texts) * DIMENSIONS, np.int64)
    for size in GRAMS:
        n = len(data) - size + 1
        if n <= 0:
            continue
        code = np.zeros(n, np.uint32)
        for shift in range(size):
            code = (code + data[shift : shift + n] + np.uint32(1)) * np.uint32(0x9E3779B1)
        inside = text_of[:n] == text_of[size - 1 :]
        places = text_of[:n] * DIMENSIONS + (code >> np.uint32(21))
        counts += np.bincount(places[inside], minlength=len(counts))
    return counts.reshape(len(texts), DIMENSIONS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(gram_counts(texts)).astype(np.float32) * idf)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    centroids: np.ndarray
    floors: np.ndarray
    idf: np.ndarray


def _clusters(rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors, and the cosine that all but one in a hundred members reach."""
    centres = rows[rng.choice(len(rows), min(CENTROIDS, len(rows)), replace=False)]
    for _ in range(12):
        near = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([rows[near == k].sum(axis=0) if (near == k).any() else centres[k] for k in range(len(centres))]))
    cosine = rows @ centres.T
    near = cosine.argmax(axis=1)
    floors = [np.quantile(cosine[near == k, k], 0.01) if (near == k).any() else 1.0 for k in range(len(centres))]
    return centres, np.array(floors, np.float32)


def train(labelled: DataFrame) -> LanguageModel | None:
    """Learn from (doc_id, text, lang); rows without text or lang teach nothing. None without any rows."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    held = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not held:
        return None

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS, np.int64)
        for batch in slices(batches, rows=500, size=1 << 20):
            total += (gram_counts(batch.column("text")) > 0).sum(axis=0)
        yield pa.record_batch([pa.array(np.arange(DIMENSIONS)), pa.array(total)], names=["gram", "texts"])

    counted = labelled.select("text").mapInArrow(frequencies, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    found = np.zeros(DIMENSIONS)
    for gram, texts in counted.collect():
        found[gram] = texts
    idf = (np.log((1 + sum(held.values())) / (1 + found)) + 1).astype(np.float32)

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows=500, size=1 << 20):
            rows = [row.tobytes() for row in _vectors(batch.column("text"), idf)]
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), batch.column("lang"), pa.array(rows, pa.binary())], names=["doc_id", "lang", "vector"])

    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(SAMPLE_PER_LANGUAGE / n)) for lang, n in held.items()))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    if drawn.isEmpty():
        drawn = labelled.limit(SAMPLE_PER_LANGUAGE)
    sample = drawn.mapInArrow(embed, "doc_id long, lang string, vector binary").orderBy("doc_id").collect()
    rng, languages, centroids, floors = np.random.default_rng(7), [], [], []
    for lang in sorted({row["lang"] for row in sample}):
        centres, floor = _clusters(np.stack([np.frombuffer(row["vector"], np.float32) for row in sample if row["lang"] == lang]), rng)
        languages += [lang] * len(centres)
        centroids.append(centres)
        floors.append(floor)
    return LanguageModel(tuple(languages), np.concatenate(centroids), np.concatenate(floors), idf)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row; the score is the cosine.

    A text that is null or has no letters is ``und`` with score 0, and so is every text if
    there is no model. A rejected text still names the nearest language.
    """

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows=500, size=1 << 20):
            texts = batch.column("text")
            letters = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
            known = letters & (model is not None)
            if model is None:
                names, best, refused = [UNKNOWN] * len(texts), np.zeros(len(texts)), ~known
            else:
                cosine = _vectors(texts, model.idf) @ model.centroids.T
                at = cosine.argmax(axis=1)
                best = np.where(known, np.clip(cosine[np.arange(len(at)), at], 0, 1), 0)
                names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(at, known, strict=True)]
                refused = ~known | (best < model.floors[at])
            yield pa.record_batch(
                [batch.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()), pa.array(best, pa.float64()), pa.array(refused)],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    return docs.select("doc_id", "text").mapInArrow(nearest, "doc_id long, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter of them."""
    docs = read_documents(spark, sf_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    named = identify(docs, train(docs.where(~held_out)))
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
