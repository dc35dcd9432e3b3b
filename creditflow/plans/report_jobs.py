"""Jobs that build the channel report, its variants and its audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators import credits as C
from creditflow.operators import journeys as J
from creditflow.operators import reporting as R
from creditflow.operators import removal, scoring
from creditflow.operators.journeys import equal_share_per_visit
from creditflow.plans.context import Inputs
from creditflow.sources.exports import write_csv_report
from creditflow.sources.schemas import CHANNEL_REPORT, DATED_REPORT
from creditflow.sources.storage import VersionedTable, new_work_dir


def _stored(inputs: Inputs):
    return inputs.sessions, inputs.stored_credits, inputs.orders, inputs.costs


def _equal_share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel-day totals with equal-share credits, summed per visit without building journeys."""
    inputs = Inputs(spark, data_dir)
    visits = equal_share_per_visit(inputs.positioned_rows(holdout=True, materialize=True, spend=True))
    return R.channel_day_totals(R.with_costs(visits, inputs.costs))


def attributed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid visit with its stored credits, spend and credited revenue."""
    return R.attributed_sessions(*_stored(Inputs(spark, data_dir)))


def channel_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded, unfiltered channel-day metrics from the stored credits."""
    return R.channel_day_metrics(*_stored(Inputs(spark, data_dir)))


def publish_report(spark: SparkSession, report: DataFrame, table_root: str | None = None) -> DataFrame:
    """Replace the channel_reporting table in one publish and return its new contents."""
    table = VersionedTable(spark, table_root or new_work_dir(spark, "channel_reporting"), CHANNEL_REPORT)
    table.publish(report.select(*CHANNEL_REPORT.fieldNames()))
    return table.read()


def channel_report(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The daily channel report from the stored credits, published as a table."""
    report = R.channel_report(*_stored(Inputs(spark, data_dir)))
    return publish_report(spark, report, table_root)


class DatedReport:
    """A channel report table that remembers when each row was inserted and last updated."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, DATED_REPORT)

    def refresh(self, report: DataFrame, day: dt.date) -> None:
        """Bring the table up to ``report`` in one publish; days may repeat but not go back."""
        self.table.create_if_absent()
        before = self.table.read()
        last = before.agg(F.max("updated_date")).first()[0]
        if last and day < last:
            raise ValueError(f"the report was refreshed on {last}, after {day}")
        self.table.publish(R.refreshed(before, report, day))

    def read(self) -> DataFrame:
        """The rows of the newest report, with their dates."""
        return self.table.read().where("listed").drop("listed")


def scheduled_report_refresh(
    spark: SparkSession,
    data_dir: str,
    days: tuple[dt.date, ...] = (dt.date(2024, 12, 5), dt.date(2024, 12, 6)),
    table_root: str | None = None,
) -> DataFrame:
    """Refresh the dated channel report once for each of ``days`` and return it.

    Every refresh knows the scorer replies to requests sent up to the end of its day; the last
    one knows all.
    """
    inputs = Inputs(spark, data_dir)
    history = DatedReport(spark, table_root or new_work_dir(spark, "dated_report"))
    for day in days:
        known = inputs.responses
        if day != days[-1]:
            known = known.where(F.col("requested_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz"))
        history.refresh(R.channel_report(inputs.sessions, C.credit_upsert(known), inputs.orders, inputs.costs), day)
    return history.read()


def attribution_model_comparison(
    spark: SparkSession, data_dir: str, weights: dict[str, float] = scoring.GIVEN_WEIGHTS
) -> DataFrame:
    """How four ways of giving credit divide the same orders and revenue among channels.

    Only the phase model looks at whole journeys; the other three follow from positions on
    users' time lines.
    """
    inputs = Inputs(spark, data_dir)
    placed = inputs.positioned_rows(holdout=True, materialize=True)
    ends = J.first_and_last_touches(placed)
    shared = equal_share_per_visit(placed).where("credit_rows > 0")
    visits, orders = inputs.positioned(holdout=True, materialize=True)
    journeys = J.pair_journeys(visits, orders, keep=("touch_pos", "journey_len", "revenue"))
    phases = scoring.score_journeys(journeys, weights, keep=("channel_label", "revenue"), lengths=orders, visits=visits)
    revenue = F.col("ihc") * F.coalesce("revenue", F.lit(0.0))
    ways = {
        "first_touch": ends.where("first").select("channel_name", "orders", "revenue"),
        "last_touch": ends.where("NOT first").select("channel_name", "orders", "revenue"),
        "equal_share": shared.select("channel_name", "ihc", "ihc_revenue"),
        "phase_model": phases.select("channel_label", "ihc", revenue),
    }
    rows = None
    for way, credits in ways.items():
        credits = credits.toDF("channel_label", "orders", "revenue").withColumn("way", F.lit(way))
        rows = credits if rows is None else rows.union(credits)
    sums = [
        F.coalesce(F.sum(F.when(F.col("way") == way, F.col(value).cast("double"))), F.lit(0.0)).alias(f"{way}_{value}")
        for value in ("orders", "revenue")
        for way in ways
    ]
    return rows.groupBy("channel_label").agg(*sums)


def removal_effect_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won orders and their revenue divided among channels by how many orders each one's removal would cost."""
    return removal.removal_effects(J.path_steps(Inputs(spark, data_dir).positioned_rows(materialize=True)))


def channel_report_unbanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel report keeping every channel-day (no credit band)."""
    return R.channel_report(*_stored(Inputs(spark, data_dir)), band=None)


def channel_report_cost_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel report with each visit's spend counted once."""
    return R.channel_report(*_stored(Inputs(spark, data_dir)), cost_once=True)


def channel_report_equal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end channel report with equal-share credits in place of stored ones."""
    return R.report_rows(_equal_share_totals(spark, data_dir))


def channel_totals_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period cost per order and return on ad spend per channel, equal-share credits."""
    return R.channel_totals_kpis(_equal_share_totals(spark, data_dir))


def _stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.channel_day_totals(R.visit_facts(*_stored(Inputs(spark, data_dir))))


def band_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel-days the credit band drops, why, and the spend and credit they carry."""
    return R.band_drop_audit(_stored_totals(spark, data_dir))


def cost_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much per-credit costing multiplies each channel-day's spend."""
    return R.cost_inflation_audit(_stored_totals(spark, data_dir))


def unattributed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend on visits that earned no stored credit, per channel and day."""
    inputs = Inputs(spark, data_dir)
    return R.unattributed_spend(inputs.sessions, inputs.stored_credits, inputs.costs)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order revenue against credited revenue, per order date."""
    inputs = Inputs(spark, data_dir)
    return R.revenue_reconciliation(inputs.orders, inputs.stored_credits)


def export_report(spark: SparkSession, report: DataFrame, root: str) -> str:
    """Write the report with KPIs as one sorted CSV file (a new version under ``root``)."""
    return write_csv_report(R.with_kpis(report), root, ["channel_name", "date"])


def channel_report_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export the stored-credit channel report with CPO and ROAS as CSV; return its rows."""
    report = channel_report(spark, data_dir)
    target = root or new_work_dir(spark, "channel_report_export") + "/channel_reporting.csv"
    return read_report_csv(spark, export_report(spark, report, target))


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report back with its declared types."""
    return spark.read.schema(
        "channel_name string, date date, cost double, ihc double, ihc_revenue double, cpo double, roas double"
    ).option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(path)
