"""Approximate and skew-finding summaries over the visit and order feeds.

These answer sizing questions before a full run, so none of them builds the journey pairing:
journey lengths come from the per-user visit counts of :func:`with_positions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LG_K = 14


def approx_channel_visits(sessions: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct visits per channel and day.

    Uses mergeable HLL sketches (``hll_sketch_agg``), combined before the shuffle. With
    ``lg_k = 14`` the relative standard error is about 0.8%, and small groups are counted
    from stored hash coupons, so days with few visits are (nearly) exact rather than carrying
    the register collisions of a plain HyperLogLog.
    """
    return sessions.groupBy("channel_name", F.col("session_date").alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k)).cast("double").alias("est_visits")
    )


def heavy_users(sessions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users holding at least ``min_share`` of all valid visits, with their estimated share.

    One pass with a mergeable frequent-items sketch (``approx_top_k``). It never under-counts,
    and it over-counts a user by at most 3.5 / ``tracked`` of all visits, which is 2% of
    ``min_share``; with fewer distinct users than it tracks, the shares are exact. At most
    ``1 / min_share`` users can reach the share, so twice as many leaders hold them all.
    """
    leaders = int(2 / min_share)
    tracked = min(1_000_000, int(175 / min_share))
    summary = sessions.agg(
        F.expr(f"approx_top_k(user_id, {leaders}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_all")
    )
    shares = summary.select("_all", F.inline("_top").alias("user_id", "_visits")).select(
        "user_id", (F.col("_visits") / F.col("_all")).alias("est_share")
    )
    return shares.where(F.col("est_share") >= F.lit(min_share))


def journey_length_quantiles(
    journey_lengths: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of journey length over orders with a journey; the max is exact."""
    with_journey = journey_lengths.where(F.col("journey_len") > 0)
    summary = with_journey.agg(
        F.percentile_approx("journey_len", list(qs), accuracy).alias("_q"),
        F.max("journey_len").alias("_max"),
    )
    items = [F.struct(F.lit(float(q)).alias("q"), F.col("_q")[i].cast("long").alias("journey_len")) for i, q in enumerate(qs)]
    items.append(F.struct(F.lit(1.0).alias("q"), F.col("_max").cast("long").alias("journey_len")))
    return summary.select(F.inline(F.array(*items)))


def user_journey_skew_top(
    sessions: DataFrame, orders_with_lengths: DataFrame, top: int = 20
) -> DataFrame:
    """The ``top`` users with the most journey rows, from per-order journey lengths."""
    per_user_orders = orders_with_lengths.groupBy("user_id").agg(
        F.sum("journey_len").alias("journey_rows"),
        F.count_if(F.col("journey_len") > 0).alias("orders"),
    ).where(F.col("journey_rows") > 0)
    per_user_sessions = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    leaders = per_user_orders.orderBy(F.desc("journey_rows"), "user_id").limit(top)
    joined = leaders.join(per_user_sessions, "user_id", "left")
    order = Window.orderBy(F.desc("journey_rows"), "user_id")
    return joined.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "user_id",
        F.col("journey_rows").cast("long"),
        F.col("orders").cast("long"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
    )
