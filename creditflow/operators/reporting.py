"""The daily channel report and its audits.

Each visit is joined to the credits it earned, its spend and the credited order's revenue,
and the rows are grouped by channel and visit date. A visit credited by k orders appears on k
rows, so by default its spend is summed k times ("cost per credit"), as the report has always
done; the ``cost_once`` variants count it once.

Plan: credits are first joined to order revenue and **pre-aggregated per visit** (credit rows,
summed credit, summed credited revenue) before meeting the visits. The visit side then joins
one row per key to visits and costs, so a visit credited by thousands of orders never
concentrates rows in one join partition, and the channel-day aggregate reads one row per
visit. Only the distinct-orders count needs (channel, day, order) triples, which are
de-duplicated by a partial aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.numeric import exact_sum, ratio_or_zero, round_half_up, settle

BAND_LOW = 0.0
BAND_HIGH = 2.0
#: A cost that moves by no more than this is a rounding difference, not a change.
COST_STEP = 0.00005


def credited_revenue(credits: DataFrame, orders: DataFrame) -> DataFrame:
    """Credit rows with the credited valid order's revenue (null when unknown), unless they carry it already."""
    if "revenue" in credits.columns:
        return credits
    return credits.join(orders.select("conv_id", "revenue"), "conv_id", "left")


def visit_facts(
    sessions: DataFrame, credits: DataFrame, orders: DataFrame, costs: DataFrame
) -> DataFrame:
    """One row per valid visit: channel, date, cost, and its credits summed.

    ``credit_rows`` is the number of credit rows of the visit (0 when uncredited); ``ihc`` and
    ``ihc_revenue`` are null when it has none.
    """
    per_visit = credited_revenue(credits, orders).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("credit_rows"),
        F.sum("ihc").alias("ihc"),
        F.sum(F.col("revenue") * F.col("ihc")).alias("ihc_revenue"),
    )
    visits = sessions.select("session_id", "channel_name", F.col("session_date").alias("date"))
    return with_costs(visits.join(per_visit, "session_id", "left"), costs)


def with_costs(credited_visits: DataFrame, costs: DataFrame) -> DataFrame:
    """Visits with their summed credits, and their spend, unless they carry it already."""
    if "cost" not in credited_visits.columns:
        credited_visits = credited_visits.join(costs.select("session_id", "cost"), "session_id", "left")
    return credited_visits.select(
        "session_id",
        "channel_name",
        "date",
        F.coalesce(F.col("credit_rows"), F.lit(0)).alias("credit_rows"),
        "ihc",
        "ihc_revenue",
        "cost",
    )


def attributed_sessions(
    sessions: DataFrame, credits: DataFrame, orders: DataFrame, costs: DataFrame
) -> DataFrame:
    """Detail rows: each valid visit with each of its credit rows (or one uncredited row).

    Credited rows come from an inner join, which adaptive execution can split when one visit
    has very many credits; uncredited visits come from an anti-join against the distinct
    credited visit ids.
    """
    visits = sessions.select("session_id", "channel_name", F.col("session_date").alias("date"))
    credit_rows = credited_revenue(credits, orders).select("session_id", "conv_id", "ihc", "revenue")
    credited = visits.join(credit_rows, "session_id", "inner")
    credited_ids = credits.select("session_id").distinct()
    uncredited = visits.join(credited_ids, "session_id", "left_anti").select(
        "*",
        F.lit(None).cast("string").alias("conv_id"),
        F.lit(None).cast("double").alias("ihc"),
        F.lit(None).cast("double").alias("revenue"),
    )
    rows = credited.unionByName(uncredited)
    return rows.join(costs.select("session_id", "cost"), "session_id", "left").select(
        "session_id", "channel_name", "date", "conv_id", "ihc", "revenue", "cost"
    )


def _cost_per_credit(facts: DataFrame) -> Column:
    return F.col("cost") * F.greatest(F.col("credit_rows"), F.lit(1))


def channel_day_totals(facts: DataFrame) -> DataFrame:
    """Channel-day sums of visits, credit, credited revenue and both cost measures."""
    return facts.groupBy("channel_name", "date").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("ihc").alias("ihc"),
        F.coalesce(F.sum("ihc_revenue"), F.lit(0.0)).alias("ihc_revenue"),
        F.coalesce(exact_sum(_cost_per_credit(facts)), F.lit(0.0)).alias("cost"),
        F.coalesce(exact_sum(F.col("cost")), F.lit(0.0)).alias("cost_once"),
    )


def orders_touched(sessions: DataFrame, credits: DataFrame) -> DataFrame:
    """Distinct credited orders per channel and day."""
    visits = sessions.select("session_id", "channel_name", F.col("session_date").alias("date"))
    triples = credits.select("session_id", "conv_id").join(visits, "session_id", "inner")
    return (
        triples.select("channel_name", "date", "conv_id")
        .distinct()
        .groupBy("channel_name", "date")
        .agg(F.count(F.lit(1)).alias("conversions"))
    )


def channel_day_metrics(
    sessions: DataFrame, credits: DataFrame, orders: DataFrame, costs: DataFrame
) -> DataFrame:
    """Unrounded, unfiltered channel-day metrics including visits and orders touched."""
    totals = channel_day_totals(visit_facts(sessions, credits, orders, costs))
    touched = orders_touched(sessions, credits)
    return totals.join(touched, ["channel_name", "date"], "left").select(
        "channel_name",
        "date",
        "visits",
        F.coalesce(F.col("conversions"), F.lit(0)).cast("long").alias("conversions"),
        "ihc",
        "ihc_revenue",
        "cost",
    )


def in_band(ihc: Column, band: tuple[float, float] | None) -> Column:
    """The report's credit band on the raw credit taken to 8 places; null credit is out."""
    if band is None:
        return F.lit(True)
    low, high = band
    settled = settle(ihc)
    return settled.isNotNull() & (settled >= F.lit(low)) & (settled <= F.lit(high))


def report_rows(totals: DataFrame, *, band=(BAND_LOW, BAND_HIGH), cost_once: bool = False) -> DataFrame:
    """Report rows from channel-day totals: band, then rounding of credit and revenue."""
    kept = totals.where(in_band(F.col("ihc"), band))
    return kept.select(
        "channel_name",
        "date",
        F.col("cost_once" if cost_once else "cost").alias("cost"),
        round_half_up(F.coalesce(F.col("ihc"), F.lit(0.0))).alias("ihc"),
        round_half_up(F.col("ihc_revenue")).alias("ihc_revenue"),
    )


def channel_report(
    sessions: DataFrame,
    credits: DataFrame,
    orders: DataFrame,
    costs: DataFrame,
    *,
    band=(BAND_LOW, BAND_HIGH),
    cost_once: bool = False,
) -> DataFrame:
    """Daily channel report: spend, attributed orders and attributed revenue."""
    totals = channel_day_totals(visit_facts(sessions, credits, orders, costs))
    return report_rows(totals, band=band, cost_once=cost_once)


def refreshed(before: DataFrame, report: DataFrame, day: dt.date) -> DataFrame:
    """The dated report ``before`` brought up to ``report`` on ``day``.

    A row keeps the date on which it first appeared, and that of the last refresh that inserted
    it or changed its figures (cost by more than ``COST_STEP``). Rows that the report no longer
    holds are kept unlisted, so that one that returns still has its first date.
    """
    key, figures = ["channel_name", "date"], ["cost", "ihc", "ihc_revenue"]
    old = before.select(*key, *[F.col(name).alias(f"_{name}") for name in before.columns if name not in key])
    both = report.withColumn("_new", F.lit(True)).join(old, key, "full_outer")
    new, today = F.col("_new").isNotNull(), F.lit(day)
    moved = F.abs(F.col("cost") - F.col("_cost")) > COST_STEP
    for name in ("ihc", "ihc_revenue"):
        moved = moved | ~F.col(name).eqNullSafe(F.col(f"_{name}"))
    same = F.coalesce(F.col("_listed"), F.lit(False)) & ~moved
    return both.select(
        *key,
        *[F.when(new, F.col(name)).otherwise(F.col(f"_{name}")).alias(name) for name in figures],
        F.coalesce("_inserted_date", today).alias("inserted_date"),
        F.when(new & ~same, today).otherwise(F.col("_updated_date")).alias("updated_date"),
        new.alias("listed"),
    )


def with_kpis(report: DataFrame) -> DataFrame:
    """Add cost per order and return on ad spend from the already rounded figures."""
    return report.select(
        "*",
        ratio_or_zero(F.col("cost"), F.col("ihc")).alias("cpo"),
        ratio_or_zero(F.col("ihc_revenue"), F.col("cost")).alias("roas"),
    )


def channel_totals_kpis(totals: DataFrame) -> DataFrame:
    """Whole-period KPIs per channel from channel-day totals (no band)."""
    per_channel = totals.groupBy("channel_name").agg(
        F.sum("cost").alias("cost"),
        F.sum(F.coalesce(F.col("ihc"), F.lit(0.0))).alias("ihc"),
        F.sum("ihc_revenue").alias("ihc_revenue"),
    )
    rounded = per_channel.select(
        "channel_name",
        "cost",
        round_half_up(F.col("ihc")).alias("ihc"),
        round_half_up(F.col("ihc_revenue")).alias("ihc_revenue"),
    )
    return with_kpis(rounded)


def band_drop_audit(totals: DataFrame, band=(BAND_LOW, BAND_HIGH)) -> DataFrame:
    """Channel-days the band drops, with the reason and the credit and spend they take."""
    low, high = band
    settled = settle(F.col("ihc"))
    reason = (
        F.when(F.col("ihc").isNull(), F.lit("no_credit"))
        .when(settled > F.lit(high), F.lit("above_band"))
        .when(settled < F.lit(low), F.lit("below_band"))
    )
    return (
        totals.select("channel_name", "date", reason.alias("reason"), "ihc", "cost")
        .where(F.col("reason").isNotNull())
    )


def cost_inflation_audit(totals: DataFrame) -> DataFrame:
    """How much counting spend once per credit row multiplies each channel-day's cost."""
    return totals.select(
        "channel_name",
        "date",
        F.col("cost").alias("cost_per_credit"),
        F.col("cost_once").alias("cost_per_session"),
        F.when(F.col("cost_once") != 0, F.try_divide(F.col("cost"), F.col("cost_once"))).alias("ratio"),
    )


def unattributed_spend(sessions: DataFrame, credits: DataFrame, costs: DataFrame) -> DataFrame:
    """Visits without any credit, and their spend, per channel and day."""
    credited_ids = credits.select("session_id").distinct()
    idle = sessions.join(credited_ids, "session_id", "left_anti")
    return (
        idle.join(costs.select("session_id", "cost"), "session_id", "left")
        .groupBy("channel_name", F.col("session_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"),
        )
    )


def revenue_reconciliation(orders: DataFrame, credits: DataFrame) -> DataFrame:
    """Per order date: order revenue, credited revenue and the number of credited orders."""
    per_order = credits.groupBy("conv_id").agg(
        F.sum("ihc").alias("_ihc"), F.count(F.lit(1)).alias("_rows")
    )
    joined = orders.join(per_order, "conv_id", "left")
    return joined.groupBy("conv_date").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum(F.col("_ihc") * F.col("revenue")), F.lit(0.0)).alias("attributed_revenue"),
        F.count(F.col("_rows")).alias("credited_orders"),
    )
