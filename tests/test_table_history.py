"""Tables that change over time: merged credit versions, repaired credits, dated reports, runs that are resumed."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from creditflow.operators import credits as C
from creditflow.operators import journeys as J
from creditflow.plans import credit_jobs, report_jobs
from creditflow.plans.context import Inputs
from creditflow.sources.storage import VersionedTable, new_work_dir
from pyspark.sql.types import LongType

VERSIONS = "version_no long, conv_id string, session_id string, ihc double"


def _versions():
    """Made-up versions, not in order of age: repeated rows, credits without a value, ids that differ in a space or zero."""
    rng = random.Random(2)
    orders = ["7", "07", "7 ", "o"]
    rows = [(v, rng.choice(orders), f"s{rng.randrange(4)}", rng.choice([None, 0.25, 0.5, 1.0])) for v in (1, 10, 11, 2, 3) for _ in range(12)]
    newest = {row[:3]: row for row in rows}
    return [*newest.values(), *list(newest.values())[:5]]


def _merged(rows):
    best = {}
    for version, order, visit, ihc in rows:
        if ihc is not None and version >= best.get((order, visit), (0,))[0]:
            best[order, visit] = (version, ihc)
    return {key: ihc for key, (_, ihc) in best.items()}


def _as_dict(credits):
    rows = credits.collect()
    found = {(r["conv_id"], r["session_id"]): r["ihc"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_versions_merge_alike_in_any_order_and_only_once(spark):
    rows = _versions()
    table = credit_jobs.CreditTable(spark, new_work_dir(spark, "test_versions"), LongType())
    for part in ([r for r in rows if r[0] >= 10], [r for r in rows if r[0] < 10], rows):
        table.merge(C.numbered_credits(spark.createDataFrame(part, VERSIONS)))
    assert _as_dict(table.credits()) == _merged(rows)


def test_a_merge_that_fails_leaves_the_table_as_it_was(spark):
    rows = _versions()
    table = credit_jobs.CreditTable(spark, new_work_dir(spark, "test_versions"), LongType())
    table.merge(C.numbered_credits(spark.createDataFrame(rows, VERSIONS)))
    broken = spark.createDataFrame([(12, "o", "s1", 0.75)], VERSIONS).withColumn(
        "ihc", F.when(F.col("version_no") > 0, F.raise_error(F.lit("made-up outage"))).otherwise(F.col("ihc"))
    )
    with pytest.raises(Exception, match="made-up outage"):
        table.merge(C.numbered_credits(broken))
    assert _as_dict(table.credits()) == _merged(rows)


def test_changes_add_up_to_the_merged_table(spark):
    rows = _versions()
    changes = C.credit_changes(spark.createDataFrame(rows, VERSIONS)).groupBy("conv_id", "session_id")
    totals = {tuple(r[:2]): r[2] for r in changes.agg(F.sum("change")).collect()}
    assert totals == pytest.approx(_merged(rows))


def test_repair_scores_only_damaged_orders(spark, small_dir, monkeypatch):
    root = new_work_dir(spark, "test_repair")
    first = credit_jobs.credit_table_repair(spark, small_dir, root).cache()
    sums = first.groupBy("conv_id").agg(F.sum("ihc").alias("total"), F.count_distinct("rescored").alias("kinds"))
    assert sums.where("abs(total - 1) > 1e-6 OR kinds > 1").isEmpty()
    # Made-up damage: one order loses a credit, one has a negative pair, one is missing; the others are sound.
    orders = first.groupBy("conv_id").count().where("count > 2").orderBy("conv_id").limit(3)
    short, negative, missing = (r["conv_id"] for r in orders.collect())
    mine = F.row_number().over(J.Window.partitionBy("conv_id").orderBy("session_id"))
    worn = first.withColumn("nth", mine).where((F.col("conv_id") != missing) & ~((F.col("conv_id") == short) & (F.col("nth") == 1)))
    shift = F.when((F.col("conv_id") == negative) & (F.col("nth") < 3), F.when(F.col("nth") == 1, 5.0).otherwise(-5.0)).otherwise(0.0)
    VersionedTable(spark, root).publish(worn.withColumn("ihc", F.col("ihc") + shift).drop("nth"))
    built, pair = [], J.pair_journeys
    monkeypatch.setattr(J, "pair_journeys", lambda visits, orders, **options: built.append(orders) or pair(visits, orders, **options))
    second = credit_jobs.credit_table_repair(spark, small_dir, root)
    assert {r["conv_id"] for r in built[0].collect()} == {short, negative, missing}
    assert {r["conv_id"] for r in second.where("rescored").collect()} == {short, negative, missing}
    sound = ~F.col("conv_id").isin(short, negative, missing)
    key = ["conv_id", "session_id", "ihc"]
    assert second.where(sound).select(key).exceptAll(first.where(sound).select(key)).isEmpty()
    assert second.count() == first.count()
    third = credit_jobs.credit_table_repair(spark, small_dir, root)
    assert third.where("rescored").isEmpty() and third.select(key).exceptAll(second.select(key)).isEmpty()


def test_a_dated_report_keeps_first_and_last_changed_dates(spark):
    table = report_jobs.DatedReport(spark, new_work_dir(spark, "test_dated"))
    day = [dt.date(2024, 12, n) for n in range(1, 7)]
    row = lambda name, cost, ihc=1.0, revenue=5.0: (name, day[0], cost, ihc, revenue)
    reports = [
        [row("a", 1.0), row("b", 1.0), row("c", 1.0)],
        [row("a", 1.00004), row("b", 1.1), row("d", 1.0)],
        [row("a", 1.00004), row("b", 1.1), row("d", 1.0)],
        [row("a", 1.0, revenue=6.0), row("b", 1.1), row("c", 1.0), row("d", 1.0)],
    ]
    dates = [
        {"a": (0, 0), "b": (0, 0), "c": (0, 0)},
        {"a": (0, 0), "b": (0, 1), "d": (1, 1)},
        {"a": (0, 0), "b": (0, 1), "d": (1, 1)},
        {"a": (0, 3), "b": (0, 1), "c": (0, 3), "d": (1, 1)},
    ]
    schema = "channel_name string, date date, cost double, ihc double, ihc_revenue double"
    for today, report, wanted in zip(day, reports, dates):
        table.refresh(spark.createDataFrame(report, schema), today)
        rows = table.read().collect()
        assert {r["channel_name"]: (r["inserted_date"], r["updated_date"]) for r in rows} == {
            name: (day[first], day[last]) for name, (first, last) in wanted.items()
        }
        assert sorted(tuple(r)[:5] for r in rows) == sorted(report)
    with pytest.raises(ValueError, match="2024-12-04"):
        table.refresh(spark.createDataFrame(report, schema), day[0])


def test_every_way_of_giving_credit_adds_up(spark, small_dir):
    table = report_jobs.attribution_model_comparison(spark, small_dir)
    sums = table.agg(*[F.sum(name).alias(name) for name in table.columns[1:]]).first()
    _, orders = Inputs(spark, small_dir).positioned(holdout=True)
    count, revenue = orders.where("journey_len > 0").agg(F.count("*"), F.sum("revenue")).first()
    for name, total in sums.asDict().items():
        assert total == pytest.approx(count if name.endswith("orders") else revenue)
