"""Explicit schemas of the input feeds and of the tables the jobs publish.

Ids stay text everywhere: order ids such as ``000000000252`` must never become numbers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SESSION_SOURCES = StructType(
    [
        StructField("session_id", StringType()),
        StructField("user_id", StringType()),
        StructField("event_date", StringType()),
        StructField("event_time", StringType()),
        StructField("channel_name", StringType()),
        StructField("holder_engagement", IntegerType()),
        StructField("closer_engagement", IntegerType()),
        StructField("impression_interaction", IntegerType()),
    ]
)

CONVERSIONS = StructType(
    [
        StructField("conv_id", StringType()),
        StructField("user_id", StringType()),
        StructField("conv_date", StringType()),
        StructField("conv_time", StringType()),
        StructField("revenue", DoubleType()),
    ]
)

SESSION_COSTS = StructType(
    [
        StructField("session_id", StringType()),
        StructField("cost", DoubleType()),
    ]
)

TRAINING_JOURNEYS = StructType(
    [
        StructField("conversion_id", StringType()),
        StructField("session_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("channel_label", StringType()),
        StructField("holder_engagement", IntegerType()),
        StructField("closer_engagement", IntegerType()),
        StructField("conversion", IntegerType()),
        StructField("impression_interaction", IntegerType()),
    ]
)

CREDIT_ELEMENT = StructType(
    [
        StructField("conversion_id", StringType()),
        StructField("session_id", StringType()),
        StructField("ihc", DoubleType()),
    ]
)

SCORER_RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("batch_no", LongType()),
        StructField("conv_type_id", StringType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("status_code", IntegerType()),
        StructField("value", ArrayType(CREDIT_ELEMENT)),
        StructField("error", StringType()),
    ]
)

CREDIT_VERSIONS = StructType(
    [
        StructField("version_no", LongType()),
        StructField("conv_id", StringType()),
        StructField("session_id", StringType()),
        StructField("ihc", DoubleType()),
    ]
)

INPUT_SCHEMAS = {
    "session_sources": SESSION_SOURCES,
    "conversions": CONVERSIONS,
    "session_costs": SESSION_COSTS,
    "training_journeys": TRAINING_JOURNEYS,
    "scorer_responses": SCORER_RESPONSES,
    "credit_versions": CREDIT_VERSIONS,
}

JOURNEY_COLUMNS = (
    "conversion_id",
    "session_id",
    "channel_label",
    "impression_interaction",
    "holder_engagement",
    "closer_engagement",
    "conversion",
    "session_datetime",
    "timestamp",
)

TRAINING_COLUMNS = tuple(f.name for f in TRAINING_JOURNEYS.fields)

CREDITS = StructType(
    [
        StructField("conv_id", StringType()),
        StructField("session_id", StringType()),
        StructField("ihc", DoubleType()),
    ]
)

CREDITS_WITH_REVENUE = StructType([*CREDITS.fields, StructField("revenue", DoubleType())])

CHANNEL_REPORT = StructType(
    [
        StructField("channel_name", StringType()),
        StructField("date", DateType()),
        StructField("cost", DoubleType()),
        StructField("ihc", DoubleType()),
        StructField("ihc_revenue", DoubleType()),
    ]
)

# A report row's history; ``listed`` is false once the newest report no longer holds the row.
DATED_REPORT = StructType(
    [
        *CHANNEL_REPORT.fields,
        StructField("inserted_date", DateType()),
        StructField("updated_date", DateType()),
        StructField("listed", BooleanType()),
    ]
)
