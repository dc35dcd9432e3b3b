"""Validation and de-duplication of the input feeds.

A visit (``session_sources`` row) is valid when its channel is present and its date and time
form a real timestamp. Exact re-sends count once; a visit id whose rows differ in any field is
unusable altogether, because no row can be trusted over the other. Orders are valid when their
date and time form a real timestamp; exact repeats count once.

Conflicts are found after one shuffle by ``session_id``: distinct rows are kept, and an id
with more than one distinct row conflicts. Groups are one visit id's re-sends, so they stay
tiny whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.timeparse import local_timestamp

SESSION_VALUE_COLUMNS = (
    "user_id",
    "event_date",
    "event_time",
    "channel_name",
    "holder_engagement",
    "closer_engagement",
    "impression_interaction",
)

SESSION_TYPED_COLUMNS = (
    "session_id",
    "user_id",
    "channel_name",
    "session_datetime",
    "session_date",
    "holder_engagement",
    "closer_engagement",
    "impression_interaction",
)


def session_row_states(raw_sessions: DataFrame) -> DataFrame:
    """Distinct visit rows, each with ``conflicting``: whether its id has other, differing rows.

    Rows are hash-partitioned by ``session_id`` once; de-duplication and the per-id row count
    then run inside those partitions without another shuffle, and all aggregates are hash
    based (no sort of the whole feed before the shuffle).
    """
    distinct_rows = raw_sessions.repartition("session_id").dropDuplicates()
    per_id = Window.partitionBy("session_id")
    return distinct_rows.select(
        "session_id",
        (F.count(F.lit(1)).over(per_id) > 1).alias("conflicting"),
        *SESSION_VALUE_COLUMNS,
    )


def sessions_typed(raw_sessions: DataFrame) -> DataFrame:
    """One typed row per valid visit; text kept exactly as given."""
    return typed_from_states(session_row_states(raw_sessions))


def typed_from_states(states: DataFrame) -> DataFrame:
    """Valid visits from :func:`session_row_states`."""
    ts = local_timestamp(F.col("event_date"), F.col("event_time"))
    return (
        states.where(~F.col("conflicting") & F.col("channel_name").isNotNull())
        .withColumn("session_datetime", ts)
        .where(F.col("session_datetime").isNotNull())
        .withColumn("session_date", F.to_date("session_datetime"))
        .select(*SESSION_TYPED_COLUMNS)
    )


def session_quarantine(raw_sessions: DataFrame) -> DataFrame:
    """Each distinct unusable visit row with the first reason that applies.

    Reasons, in order: ``conflicting_rows`` (its id has differing rows; every distinct row of
    the id is listed), ``null_channel``, ``bad_datetime`` (a null time included).
    """
    return quarantine_from_states(session_row_states(raw_sessions))


def quarantine_from_states(states: DataFrame) -> DataFrame:
    """Unusable visit rows, with their reason, from :func:`session_row_states`."""
    ts = local_timestamp(F.col("event_date"), F.col("event_time"))
    reason = (
        F.when(F.col("conflicting"), F.lit("conflicting_rows"))
        .when(F.col("channel_name").isNull(), F.lit("null_channel"))
        .when(ts.isNull(), F.lit("bad_datetime"))
    )
    return states.select("session_id", *SESSION_VALUE_COLUMNS, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def conversions_typed(raw_conversions: DataFrame) -> DataFrame:
    """One typed row per valid order, with its conversion flag (1 when revenue > 0)."""
    ts = local_timestamp(F.col("conv_date"), F.col("conv_time"))
    return (
        raw_conversions.where(ts.isNotNull())
        .dropDuplicates()
        .select(
            "conv_id",
            "user_id",
            ts.alias("conversion_datetime"),
            F.to_date(ts).alias("conv_date"),
            "revenue",
            F.when(F.col("revenue") > 0, 1).otherwise(0).cast("int").alias("conversion"),
        )
    )


def session_costs_clean(raw_costs: DataFrame) -> DataFrame:
    """One row per visit id of the spend feed; a null cost stays null (unknown, not zero).

    Rows sharing a visit id are copies, so any of them gives the cost; the aggregate keeps the
    choice deterministic and combines copies before the shuffle.
    """
    return raw_costs.groupBy("session_id").agg(F.max("cost").alias("cost"))
