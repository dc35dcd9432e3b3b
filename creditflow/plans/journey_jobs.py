"""Jobs that build and describe customer journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators import journeys as J
from creditflow.operators import sampling, sketches
from creditflow.plans.context import Inputs

LOOKBACK_DAYS = 30


def customer_journeys(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Every valid order paired with each earlier valid visit of the same user.

    With ``start``/``end`` (inclusive ``YYYY-MM-DD``), both the order date and the visit date
    must lie inside, so journeys lose their touches before ``start``. Bounds are checked before
    any data is read.
    """
    start_d, end_d = J.validate_bounds(start, end)
    return Inputs(spark, data_dir).journeys(start_d, end_d)


def customer_journeys_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys of October 2024, as a bounded attribution run builds them."""
    return customer_journeys(spark, data_dir, "2024-10-01", "2024-10-31")


def journeys_start_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys from 2024-11-01 on, with no end bound."""
    return customer_journeys(spark, data_dir, start="2024-11-01")


def journeys_end_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys up to 2024-09-30, with no start bound."""
    return customer_journeys(spark, data_dir, end="2024-09-30")


def journeys_lookback(spark: SparkSession, data_dir: str, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Journeys limited to visits within ``days`` x 24 hours before each order."""
    return Inputs(spark, data_dir).journeys(lookback_hours=days * 24)


def journeys_to_score(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Journeys of orders that the training file does not hold out."""
    start_d, end_d = J.validate_bounds(start, end)
    return Inputs(spark, data_dir).journeys(start_d, end_d, holdout=True)


def journeys_to_score_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys to score inside October 2024."""
    return journeys_to_score(spark, data_dir, "2024-10-01", "2024-10-31")


def journey_touch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each journey row with its position in time order and its journey's length."""
    rows = Inputs(spark, data_dir).journeys(positions=True)
    return rows.select(
        "conversion_id",
        "session_id",
        F.col("touch_pos").cast("int").alias("touch_pos"),
        F.col("journey_len").cast("int").alias("journey_len"),
    )


def order_lengths(inputs: Inputs, holdout: bool = False) -> DataFrame:
    """Valid orders with ``journey_len`` (0 when no visit precedes them)."""
    _, orders = inputs.positioned(holdout=holdout)
    return orders


def journey_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders have journeys of each length (orders without a journey left out)."""
    orders = order_lengths(Inputs(spark, data_dir))
    return (
        orders.where(F.col("journey_len") > 0)
        .groupBy(F.col("journey_len").cast("long").alias("journey_len"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def conversions_without_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders no visit precedes, per order date: their number and revenue."""
    orders = order_lengths(Inputs(spark, data_dir))
    return (
        orders.where(F.col("journey_len") == 0)
        .groupBy("conv_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    )


def user_journey_skew_top(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The users whose journeys multiply rows the most, found without building journeys."""
    inputs = Inputs(spark, data_dir)
    return sketches.user_journey_skew_top(inputs.sessions, order_lengths(inputs), top)


def approx_journey_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of journey length, and the exact maximum."""
    return sketches.journey_length_quantiles(order_lengths(Inputs(spark, data_dir)))


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequences of channels that lead to orders, with the orders, revenue and mean days to order of each."""
    paths = J.order_paths(Inputs(spark, data_dir).positioned_rows(materialize=True))
    return paths.groupBy("path").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        (F.avg("seconds") / 86400).alias("mean_days"),
    )


def journey_population(inputs: Inputs) -> DataFrame:
    """Distinct ids of orders that have a journey (no bounds, nothing held out)."""
    orders = order_lengths(inputs)
    return orders.where(F.col("journey_len") > 0).select(F.col("conv_id").alias("conversion_id"))


def holdout_by_hash(spark: SparkSession, data_dir: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """The training hold-out chosen by seeded MD5 rank: ``conversion_id, rank``."""
    return sampling.hash_rank_sample(
        journey_population(Inputs(spark, data_dir)), fraction=fraction, seed=seed
    )


def approx_heavy_users(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Visitors holding at least 1% of valid visits, with their share."""
    return sketches.heavy_users(Inputs(spark, data_dir).sessions, min_share)


def approx_channel_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visits per channel and day."""
    return sketches.approx_channel_visits(Inputs(spark, data_dir).sessions)
