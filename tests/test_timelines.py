"""Positions and credit sums along users' time lines, stored models, and runs that replace their table."""

import pytest

from creditflow.operators import journeys as J
from creditflow.operators import sketches
from creditflow.plans import credit_jobs, quality_jobs, report_jobs
from creditflow.plans.context import Inputs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_positions_and_credits_of_a_busy_hour_match_brute_force(spark):
    # Made-up visits and orders of one user within one hour, several in the same second.
    visits = [(f"s{i:03}", (i * 37) % 3600) for i in range(300)] + [("same", 100), ("also", 100)]
    buys = [(f"c{i}", at, float(i + 1)) for i, at in enumerate((0, 37, 100, 101, 1800, 3599))]
    clock = "TIMESTAMP_NTZ'2024-03-31 02:00:00' + make_dt_interval(0, 0, 0, at)"
    sessions = spark.createDataFrame([("u", "tv", *v) for v in visits], "user_id string, channel_name string, session_id string, at int")
    sessions = sessions.selectExpr("user_id", "channel_name", "session_id", f"{clock} AS session_datetime", "DATE'2024-03-31' AS session_date")
    orders = spark.createDataFrame([("u", *b) for b in buys], "user_id string, conv_id string, at int, revenue double")
    orders = orders.selectExpr("user_id", "conv_id", f"{clock} AS conversion_datetime", "revenue")
    placed = J.positioned_rows(sessions, orders)
    ranks = {s: i + 1 for i, (_, s) in enumerate(sorted((at, s) for s, at in visits))}
    lengths = {c: sum(v < at for _, v in visits) for c, at, _ in buys}
    got = {r["session_id"] or r["conv_id"]: r["_pos"] for r in placed.collect()}
    assert got == ranks | lengths
    for row in J.equal_share_per_visit(placed).collect():
        at = dict(visits)[row["session_id"]]
        later = [(lengths[c], revenue) for c, bought, revenue in buys if bought > at]
        assert row["credit_rows"] == len(later)
        if later:
            assert row["ihc"] == pytest.approx(sum(1 / n for n, _ in later))
            assert row["ihc_revenue"] == pytest.approx(sum(revenue / n for n, revenue in later))
        else:
            assert row["ihc"] is None and row["ihc_revenue"] is None


@pytest.mark.parametrize(
    "job",
    [
        report_jobs.channel_report_equal_share,
        credit_jobs.credit_constraint_violations,
        credit_jobs.stale_credits,
        quality_jobs.training_file_drift,
    ],
    ids=lambda f: f.__name__,
)
def test_jobs_that_need_no_journeys_build_none(spark, small_dir, job, monkeypatch):
    def refuse(*args, **options):
        raise AssertionError("journeys were built")

    monkeypatch.setattr(J, "pair_journeys", refuse)
    job(spark, small_dir).count()


def test_heavy_users_need_no_python(spark, small_dir):
    plan = physical(sketches.heavy_users(Inputs(spark, small_dir).sessions))
    assert "Python" not in plan and "InPandas" not in plan


def test_heavy_users_of_no_visits(spark):
    assert sketches.heavy_users(spark.createDataFrame([], "user_id string")).count() == 0


def test_refunds_in_a_busy_minute_count_in_full(spark):
    """Made-up visits and orders of one user: refunds share minutes with other orders and visits."""
    visits = [("s0", 0), ("s1", 61), ("s2", 62), ("s3", 185)]
    buys = [("c0", 30, 100.0), ("c1", 63, -40.0), ("c2", 64, 10.0), ("c3", 119, -90.0), ("c4", 200, None), ("c5", 201, -7.0)]
    clock = "TIMESTAMP_NTZ'2024-10-01 10:00:00' + make_dt_interval(0, 0, 0, at)"
    sessions = spark.createDataFrame([("u", "tv", *v) for v in visits], "user_id string, channel_name string, session_id string, at int")
    sessions = sessions.selectExpr("user_id", "channel_name", "session_id", f"{clock} AS session_datetime", "DATE'2024-10-01' AS session_date")
    orders = spark.createDataFrame([("u", *b) for b in buys], "user_id string, conv_id string, at int, revenue double")
    orders = orders.selectExpr("user_id", "conv_id", f"{clock} AS conversion_datetime", "revenue")
    rows = {r["session_id"]: r["ihc_revenue"] for r in J.equal_share_per_visit(J.positioned_rows(sessions, orders)).collect()}
    for name, at in visits:
        shares = [(revenue or 0) / sum(v < bought for _, v in visits) for _, bought, revenue in buys if bought > at]
        assert rows[name] == pytest.approx(sum(shares))


def test_a_lookback_join_pairs_little_more_than_it_keeps(spark):
    """A made-up year of daily visits and orders of one user: visits beyond the lookback never meet the orders."""
    day = "TIMESTAMP_NTZ'2024-01-01 12:00:00' + make_dt_interval(CAST(id AS INT), {}, 0, 0)"
    sessions = spark.range(365).selectExpr(
        "'u' AS user_id", "'tv' AS channel_name", "CONCAT('s', id) AS session_id", f"{day.format(0)} AS session_datetime",
        "0 AS impression_interaction", "0 AS holder_engagement", "0 AS closer_engagement",
    )
    orders = spark.range(365).selectExpr(
        "'u' AS user_id", "CONCAT('c', id) AS conv_id", "1 AS conversion", f"{day.format(3)} AS conversion_datetime"
    )
    rows = J.pair_journeys(sessions, orders, lookback_hours=48)
    found = {(int(r["conversion_id"][1:]), int(r["session_id"][1:])) for r in rows.collect()}
    assert found == {(c, s) for c in range(365) for s in (c, c - 1) if s >= 0}
    slices = [J._time_slice(at, 48) for at in ("session_datetime", "conversion_datetime")]
    met = sessions.join(orders, (slices[0] == slices[1]) | (slices[0] == slices[1] - 1)).count()
    assert met <= 3 * len(found)
    with pytest.raises(ValueError, match="lookback_hours"):
        J.pair_journeys(sessions, orders, lookback_hours=0)
