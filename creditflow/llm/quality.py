"""Text quality by a factorisation machine.

A text is a sparse vector: its hashed words, weighted by how often they occur, and statistics of
its structure and size. The machine adds a weight for every feature and, for every two features
that occur together, the product of their low-rank factors; the sum over all pairs follows in
linear time from the square of the sum less the sum of the squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.llm.blocks import read_documents, slices
from creditflow.llm.words import word_hashes

WORD_DIMENSIONS = 2048
FACTORS = 8
SAMPLE = 6000
EPOCHS = 30
THRESHOLD = 0.3


def _structure(text: str, words: int, distinct: int) -> list[float]:
    """Statistics of form and size, each roughly between 0 and 1."""
    n, lines = max(1, len(text)), text.split("\n")
    letters = sum(map(str.isalpha, text))
    upper = sum(map(str.isupper, text))
    return [
        np.log1p(len(text)) / 12,
        np.log1p(words) / 10,
        np.log1p(len(lines)) / 6,
        min(1.0, len(text) / max(1, words) / 20),
        distinct / max(1, words),
        len(set(lines)) / len(lines),
        letters / n,
        upper / max(1, letters),
        sum(map(str.isdigit, text)) / n * 5,
        (n - letters - text.count(" ")) / n,
        min(1.0, text.count(".") / max(1, words) * 5),
    ]


def features(texts: pa.Array) -> np.ndarray:
    """One row of hashed words and statistics per text; null counts as empty."""
    starts, hashes = word_hashes(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    places = text_of * WORD_DIMENSIONS + (hashes >> np.uint64(53)).astype(np.int64)
    words = np.log1p(np.bincount(places, minlength=len(texts) * WORD_DIMENSIONS).reshape(len(texts), -1))
    words /= np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1e-12)
    rows = [
        _structure(text or "", end - start, len(np.unique(hashes[start:end])))
        for text, start, end in zip(texts.to_pylist(), starts[:-1], starts[1:], strict=True)
    ]
    return np.hstack([words, np.array(rows).reshape(len(texts), -1)]).astype(np.float32)


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        pairs = ((x @ self.factors) ** 2 - x**2 @ self.factors**2).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, seed: int = 11) -> FactorisationMachine:
    """Logistic loss, mini-batches, Adam; with no rows the machine scores everything 0.5."""
    rng = np.random.default_rng(seed)
    width = x.shape[1]
    params = [np.zeros(1), np.zeros(width), rng.normal(0, 0.05, (width, FACTORS))]
    first, second, step = [p * 0 for p in params], [p * 0 for p in params], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 128)):
            if not len(rows):
                continue
            part, step = x[rows], step + 1
            error = (FactorisationMachine(params[0][0], params[1], params[2]).score(part) - y[rows]) / len(rows)
            weighted = part * error[:, None]
            slopes = [
                error.sum(keepdims=True),
                weighted.sum(axis=0) + 1e-4 * params[1],
                weighted.T @ (part @ params[2]) - (part * weighted).sum(axis=0)[:, None] * params[2] + 1e-4 * params[2],
            ]
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                pace = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                params[k] = params[k] - pace * first[k] / (np.sqrt(second[k]) + 1e-8)
    return FactorisationMachine(float(params[0][0]), params[1].astype(np.float32), params[2].astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Fit on about ``sample`` labelled documents, drawn by a hash of their doc_id."""
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, sample / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def describe(batches):
        for batch in slices(batches, rows=500, size=1 << 20):
            rows = [row.tobytes() for row in features(batch.column("text"))]
            yield pa.record_batch(
                [batch.column("doc_id").cast(pa.int64()), batch.column("quality").cast(pa.int32()), pa.array(rows, pa.binary())],
                names=["doc_id", "quality", "row"],
            )

    joined = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = joined.mapInArrow(describe, "doc_id long, quality int, row binary").orderBy("doc_id").collect()
    width = features(pa.array([""])).shape[1]
    x = np.frombuffer(b"".join(row["row"] for row in rows), np.float32).reshape(-1, width)
    return fit(x, np.array([row["quality"] for row in rows], np.float32))


def quality_score(machine: FactorisationMachine, text: str = "text") -> Column:
    """The quality of a text column, from 0 to 1; null and empty texts get a score too."""

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.record_batch([pa.array(texts, pa.string())], names=["text"])
        parts = [machine.score(features(part.column("text"))) for part in slices([batch], rows=500, size=1 << 20)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score(text)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, by a machine that never saw the held-out fifth of the labels."""
    docs, labels = read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    machine = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
