"""Readers for the six input feeds.

Every feed is read with its explicit schema, so ids stay text and no inference pass runs over
the data. ``data_dir`` holds one Parquet dataset per feed, named ``<feed>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.sources.schemas import INPUT_SCHEMAS, TRAINING_JOURNEYS


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(feed_path(data_dir, name))


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "session_sources")


def read_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "conversions")


def read_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "session_costs")


def read_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "training_journeys")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "scorer_responses")


def read_credit_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "credit_versions")


def read_training_file(spark: SparkSession, path: str, json_array: bool = False) -> DataFrame:
    """Read a training file written as JSON records, ids kept as text.

    ``json_array`` reads a file holding one JSON array of records instead of JSON Lines. The
    explicit schema keeps ids such as ``000000000252`` as text rather than numbers.
    """
    reader = spark.read.schema(TRAINING_JOURNEYS)
    if json_array:
        reader = reader.option("multiLine", True)
    return reader.json(path)
