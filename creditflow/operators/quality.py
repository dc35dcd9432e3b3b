"""Data-quality checks of the feeds, the training file and the stored credits.

Checks that count rule violations run as one aggregation per table (``count_if`` per rule),
so each table is read once whatever the number of rules, and report every rule, also at 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.labels import ATTRIBUTION_CHANNELS, canonical_label
from creditflow.functions.timeparse import strict_datetime_ok

# Required fields and key of each input feed, in schema order.
FEED_RULES = {
    "session_sources": {
        "not_null": (
            "session_id", "user_id", "event_date", "event_time", "channel_name",
            "holder_engagement", "closer_engagement", "impression_interaction",
        ),
        "key": "session_id",
        "datetime": ("event_date", "event_time"),
    },
    "conversions": {
        "not_null": ("conv_id", "user_id", "conv_date", "conv_time", "revenue"),
        "key": "conv_id",
        "datetime": ("conv_date", "conv_time"),
    },
    "session_costs": {"not_null": ("session_id",), "key": "session_id", "datetime": None},
}


def _stack(row_df: DataFrame, names: list[str], label_cols: dict[str, Column] | None = None) -> DataFrame:
    """Turn the one-row frame of counts into one row per rule."""
    return row_df.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"`{n}`").cast("long").alias("violations")) for n in names])
        )
    )


def feed_violations(table_name: str, raw: DataFrame) -> DataFrame:
    """Rows breaking each declared rule of one feed: ``table_name, rule, violations``."""
    rules = FEED_RULES[table_name]
    aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in rules["not_null"]]
    aggs.append((F.count(F.lit(1)) - F.count_distinct(F.col(rules["key"]))).alias("unique_key"))
    if rules["datetime"]:
        d, t = (F.col(c) for c in rules["datetime"])
        aggs.append(
            F.count_if(d.isNotNull() & t.isNotNull() & ~strict_datetime_ok(d, t)).alias("datetime_format")
        )
    names = [f"not_null:{c}" for c in rules["not_null"]] + ["unique_key"]
    if rules["datetime"]:
        names.append("datetime_format")
    counts = raw.agg(*aggs)
    return _stack(counts, names).select(F.lit(table_name).alias("table_name"), "rule", "violations")


def input_constraint_violations(sessions_raw: DataFrame, orders_raw: DataFrame, costs_raw: DataFrame) -> DataFrame:
    return (
        feed_violations("session_sources", sessions_raw)
        .unionByName(feed_violations("conversions", orders_raw))
        .unionByName(feed_violations("session_costs", costs_raw))
    )


def credit_constraint_violations(
    elements: DataFrame, sessions_raw: DataFrame, orders_raw: DataFrame, journey_keys: DataFrame
) -> DataFrame:
    """Six rule counts over accepted credit elements (every element, repeats included)."""
    known_sessions = sessions_raw.select("session_id").distinct().select("session_id", F.lit(True).alias("_ks"))
    known_orders = (
        orders_raw.select(F.col("conv_id").alias("conversion_id")).distinct()
        .select("conversion_id", F.lit(True).alias("_ko"))
    )
    in_journey = journey_keys.select("conversion_id", "session_id", F.lit(True).alias("_kj"))
    flagged = (
        elements.join(known_sessions, "session_id", "left")
        .join(known_orders, "conversion_id", "left")
        .join(in_journey, ["conversion_id", "session_id"], "left")
    )
    counts = flagged.agg(
        F.count_if(F.col("ihc").isNull()).alias("null_ihc"),
        F.count_if(F.col("ihc") < 0).alias("negative_ihc"),
        (
            F.count(F.lit(1)) - F.count_distinct(F.struct("conversion_id", "session_id"))
        ).alias("repeated_key"),
        F.count_if(F.col("_ks").isNull()).alias("unknown_session"),
        F.count_if(F.col("_ko").isNull()).alias("unknown_order"),
        F.count_if(F.col("_kj").isNull()).alias("not_in_journey"),
    )
    names = ["null_ihc", "negative_ihc", "repeated_key", "unknown_session", "unknown_order", "not_in_journey"]
    return _stack(counts, names).select("rule", "violations")


def credit_sum_check(credits: DataFrame, journey_lengths: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per credited order: credit rows, credit sum, journey rows and a status."""
    per_order = credits.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("credit_rows"), F.sum("ihc").alias("ihc_sum")
    )
    lengths = journey_lengths.select(F.col("conv_id"), F.col("journey_len").alias("journey_rows"))
    joined = per_order.join(lengths, "conv_id", "left").fillna({"journey_rows": 0})
    status = (
        F.when(F.abs(F.col("ihc_sum") - F.lit(1.0)) > F.lit(tolerance), F.lit("sum_off"))
        .when(F.col("credit_rows") != F.col("journey_rows"), F.lit("rows_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "conv_id", "credit_rows", "ihc_sum", F.col("journey_rows").cast("long"), status.alias("status")
    )


def stale_credits(credits: DataFrame, journey_keys: DataFrame, journey_lengths: DataFrame) -> DataFrame:
    """Credited orders whose credit rows and journey rows no longer cover each other.

    ``journey_keys`` must hold the credit rows that are journey rows. What an order's journey
    has beyond them lacks a credit, and what its credits have beyond them is no longer in the
    journey, so counts suffice.
    """
    matched = journey_keys.groupBy(F.col("conversion_id").alias("conv_id")).agg(F.count(F.lit(1)).alias("_matched"))
    per_order = (
        credits.groupBy("conv_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .join(matched, "conv_id", "left")
        .join(journey_lengths.select("conv_id", "journey_len"), "conv_id", "left")
        .fillna(0, ["_matched", "journey_len"])
    )
    return per_order.select(
        "conv_id",
        (F.col("journey_len") - F.col("_matched")).alias("missing_sessions"),
        (F.col("_rows") - F.col("_matched")).alias("extra_sessions"),
    ).where((F.col("missing_sessions") > 0) | (F.col("extra_sessions") > 0))


def holdout_leakage(credits: DataFrame, training: DataFrame) -> DataFrame:
    """Stored credits of orders that the training file holds out."""
    ids = training.select(F.col("conversion_id").alias("conv_id")).distinct()
    return credits.join(ids, "conv_id", "left_semi")


def training_file_drift(training: DataFrame, journey_keys: DataFrame, orders: DataFrame) -> DataFrame:
    """Training rows that are no longer journey rows, and why."""
    keys = journey_keys.select("conversion_id", "session_id")
    drifted = training.select("conversion_id", "session_id").join(
        keys, ["conversion_id", "session_id"], "left_anti"
    )
    valid = orders.select(F.col("conv_id").alias("conversion_id"), F.lit(True).alias("_valid")).distinct()
    return drifted.join(valid, "conversion_id", "left").select(
        "conversion_id",
        "session_id",
        F.when(F.col("_valid").isNull(), F.lit("unknown_order")).otherwise(F.lit("not_in_journey")).alias("reason"),
    )


def training_file_ids(training: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Distinct training order ids (text), their touches, and whether the order feed knows them."""
    known = orders_raw.select(F.col("conv_id").alias("conversion_id")).distinct().select(
        "conversion_id", F.lit(True).alias("_known")
    )
    per_id = training.groupBy("conversion_id").agg(F.count(F.lit(1)).alias("touches"))
    return per_id.join(known, "conversion_id", "left").select(
        "conversion_id", "touches", F.coalesce(F.col("_known"), F.lit(False)).alias("known")
    )


def orphan_costs(costs: DataFrame, sessions_raw: DataFrame) -> DataFrame:
    """Spend rows (one per visit id) for visit ids absent from the visit feed."""
    return costs.join(sessions_raw.select("session_id").distinct(), "session_id", "left_anti").select(
        "session_id", "cost"
    )


def channel_label_audit(sessions_raw: DataFrame) -> DataFrame:
    """Labels outside the vocabulary, their row counts and the label they are a variant of."""
    counts = (
        sessions_raw.where(F.col("channel_name").isNotNull())
        .where(~F.col("channel_name").isin(list(ATTRIBUTION_CHANNELS)))
        .groupBy("channel_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.select("channel_name", "rows", canonical_label(F.col("channel_name")).alias("canonical"))
