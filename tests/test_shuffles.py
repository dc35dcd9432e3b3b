"""Visits, orders and journey rows are moved between tasks no more often than the work needs."""

import pytest
from pyspark.sql import functions as F

from creditflow.operators import scoring, sequence
from creditflow.operators import journeys as J
from creditflow.plans import report_jobs


def feeds(spark):
    """Made-up visits and orders: one user has 40 visits and 5 orders, the others 3 visits and one order."""
    at = "TIMESTAMP_NTZ'2024-10-01 00:00:00' + make_dt_interval(0, CAST({} AS INT), 0, 0)"
    sessions = spark.range(70).selectExpr(
        "CONCAT('s', id) AS session_id",
        "IF(id < 40, 'busy', CONCAT('u', id % 10)) AS user_id",
        "element_at(array('Direct Traffic', 'Podcast Sponsorship', 'Paid Search Brand', 'Price Comparison'), CAST(id * 7 % 4 AS INT) + 1) AS channel_name",
        f"{at.format('id')} AS session_datetime",
        "CAST(id % 3 = 0 AS INT) AS holder_engagement",
        "CAST(id % 5 = 0 AS INT) AS closer_engagement",
        "CAST(id % 4 = 0 AS INT) AS impression_interaction",
    )
    orders = spark.range(15).selectExpr(
        "CONCAT('c', id) AS conv_id",
        "IF(id < 5, 'busy', CONCAT('u', id - 5)) AS user_id",
        f"{at.format('IF(id < 5, id * 9 + 3, 100)')} AS conversion_datetime",
        "1 AS conversion",
        "10.0D AS revenue",
    )
    return sessions, orders


def test_scoring_does_not_shuffle_journey_rows(spark):
    visits, orders = J.with_positions(*feeds(spark))
    visits, orders = visits.localCheckpoint(), orders.localCheckpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = J.pair_journeys(visits, orders, keep=("touch_pos", "journey_len"))
        scored = scoring.score_journeys(pairs, scoring.GIVEN_WEIGHTS, lengths=orders)
        plan = scored._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2  # the visits and the orders


def test_long_journeys_get_the_same_credits_in_parts(spark, monkeypatch):
    visits, orders = J.with_positions(*feeds(spark))
    keep = ("touch_pos", "journey_len")
    whole = scoring.score_journeys(J.pair_journeys(visits, orders, keep=keep), scoring.GIVEN_WEIGHTS)
    want = {(r["conv_id"], r["session_id"]): r["ihc"] for r in whole.collect()}
    for module in (J, sequence):
        monkeypatch.setattr(module, "PART_ROWS", 7)
    pairs = J.pair_journeys(visits, orders, keep=keep)
    parts = scoring.score_journeys(
        pairs, scoring.GIVEN_WEIGHTS, split_rows=7, chunk_rows=3, lengths=orders, visits=visits
    ).collect()
    assert len(parts) == len(want) == sum(r["journey_len"] for r in orders.collect())
    assert {(r["conv_id"], r["session_id"]): r["ihc"] for r in parts} == pytest.approx(want)


def test_scanning_long_journeys_does_not_shuffle_their_rows(spark):
    visits, orders = (rows.localCheckpoint() for rows in J.with_positions(*feeds(spark)))
    long = sequence.long_journeys(visits, orders.where("journey_len > 7"), 3, ("touch_pos", "journey_len"))
    scan = sequence.chunked_scan(dealt_by=("user_id",))
    twice = scan(scan(long, {"a": F.lit(1.0)}), {"b": F.col("a_cum")})
    plan = twice._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == plan.count("REPARTITION_BY_NUM") == 1
    assert "Exchange hashpartitioning(conversion_id" not in plan
    assert all(r["a_cum"] == r["touch_pos"] and r["a_tot"] == r["journey_len"] for r in twice.collect())


def test_hot_users_have_the_same_positions(spark):
    rows = J.positioned_rows(*feeds(spark)).select("session_id", "conv_id", "_pos")
    split = J.positioned_rows(*feeds(spark), rows_per_split=10).select("session_id", "conv_id", "_pos")
    assert sorted(rows.collect(), key=str) == sorted(split.collect(), key=str)


def test_visits_meet_their_spend_before_they_are_placed(spark, small_dir):
    report = report_jobs.channel_report_equal_share(spark, small_dir)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "cost" in plan and "Exchange hashpartitioning(session_id" not in plan
