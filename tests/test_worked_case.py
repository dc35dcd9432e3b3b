"""A small hand-worked case: seven visits, six orders, fixed credits, and the expected report.

All rows are made up for the test.
"""

import pandas as pd
import pytest

from creditflow.operators import cleaning, credits as C, journeys as J, reporting as R, scoring
from creditflow.sources.schemas import CONVERSIONS, CREDITS, SESSION_COSTS, SESSION_SOURCES

SESSIONS = [
    ("s1", "u1", "2023-08-28", "09:00:00", "Organic Traffic", 0, 0, 0),
    ("s2", "u1", "2023-08-29", "10:00:00", "Paid Search Brand", 1, 1, 0),
    ("s3", "u1", "2023-08-29", "11:00:00", "Direct Traffic", 1, 1, 0),
    ("s4", "u1", "2023-08-30", "12:00:00", "Referral", 0, 0, 0),
    ("s5", "u2", "2023-08-29", "08:00:00", "Paid Search Brand", 0, 0, 0),
    ("s6", "u3", "2023-08-31", "07:00:00", "TikTok Ads", 0, 0, 1),
    ("s7", "u2", "2023-09-01", "08:00:00", "YouTube Ads", 0, 0, 0),
]
ORDERS = [
    ("c1", "u1", "2023-08-30", "12:00:00", 100.0),
    ("c2", "u1", "2023-09-01", "09:00:00", 50.0),
    ("c3", "u3", "2023-08-31", "08:00:00", 0.0),
    ("c4", "u3", "2023-08-31", "09:00:00", 20.0),
    ("c5", "u3", "2023-09-02", "10:00:00", 30.0),
    ("c6", "u4", "2023-08-29", "10:00:00", 70.0),
]
COSTS = [("s2", 4.0), ("s3", None), ("s4", 1.5), ("s5", 2.0), ("s6", 3.0), ("s7", 9.0)]
FIXED_CREDITS = [
    ("c1", "s1", 0.25), ("c1", "s2", 0.5), ("c1", "s3", 0.25),
    ("c2", "s1", 0.5), ("c2", "s2", 0.25), ("c2", "s3", 0.25), ("c2", "s4", 0.0),
    ("c3", "s6", 1.0), ("c4", "s6", 1.0), ("c5", "s6", 1.0),
]


@pytest.fixture(scope="module")
def case(spark):
    sessions = cleaning.sessions_typed(spark.createDataFrame(SESSIONS, SESSION_SOURCES))
    orders = cleaning.conversions_typed(spark.createDataFrame(ORDERS, CONVERSIONS))
    costs = cleaning.session_costs_clean(spark.createDataFrame(COSTS, SESSION_COSTS))
    credits = spark.createDataFrame(FIXED_CREDITS, CREDITS)
    return sessions, orders, costs, credits


def rows(df, cols):
    return [tuple(r) for r in df.toPandas()[cols].sort_values(cols[:2]).itertuples(index=False)]


def test_report_export(case):
    sessions, orders, costs, credits = case
    report = R.with_kpis(R.channel_report(sessions, credits, orders, costs)).toPandas()
    report["date"] = report["date"].astype(str)
    got = sorted(tuple(r) for r in report.itertuples(index=False))
    assert got == [
        ("Direct Traffic", "2023-08-29", 0.0, 0.5, 37.5, 0.0, 0.0),
        ("Organic Traffic", "2023-08-28", 0.0, 0.75, 50.0, 0.0, 0.0),
        ("Paid Search Brand", "2023-08-29", 10.0, 0.75, 62.5, 13.33, 6.25),
        ("Referral", "2023-08-30", 1.5, 0.0, 0.0, 0.0, 0.0),
    ]


def test_cost_once(case):
    sessions, orders, costs, credits = case
    report = R.with_kpis(R.channel_report(sessions, credits, orders, costs, cost_once=True)).toPandas()
    psb = report.set_index("channel_name").loc["Paid Search Brand"]
    assert (psb["cost"], psb["cpo"], psb["roas"]) == (6.0, 8.0, 10.42)


def test_band_edge_with_holdout(case):
    sessions, orders, costs, credits = case
    kept = credits.where("conv_id <> 'c5'")
    report = R.with_kpis(R.channel_report(sessions, kept, orders, costs)).toPandas().set_index("channel_name")
    tiktok = report.loc["TikTok Ads"]
    assert (tiktok["cost"], tiktok["ihc"], tiktok["ihc_revenue"], tiktok["cpo"], tiktok["roas"]) == (6.0, 2.0, 20.0, 3.0, 3.33)


def test_journeys_and_bounds(case):
    sessions, orders, _, _ = case
    pairs = rows(J.pair_journeys(sessions, orders), ["conversion_id", "session_id"])
    assert pairs == sorted((c, s) for c, s, _ in FIXED_CREDITS)
    start, end = J.validate_bounds("2023-08-29", "2023-09-01")
    bounded = J.pair_journeys(J.bound_sessions(sessions, start, end), J.bound_orders(orders, start, end))
    assert bounded.count() == 7


def test_model_on_first_journey(case):
    sessions, orders, _, _ = case
    s, o = J.with_positions(sessions, orders.where("conv_id = 'c1'"))
    journeys = J.pair_journeys(s, o, keep=("touch_pos", "journey_len"))
    equal = {p: 1 / 3 for p in scoring.PHASES}
    got = scoring.score_journeys(journeys, equal).toPandas().set_index("session_id")["ihc"]
    assert got.round(6).to_dict() == {"s1": 0.181818, "s2": 0.257576, "s3": 0.560606}


def test_upsert_newest_wins_and_replay_is_harmless(spark, case):
    *_, credits = case
    from pyspark.sql import functions as F

    old = credits.select("*", F.struct(F.lit(None).cast("timestamp_ntz").alias("requested_at"),
                                       F.lit(0).cast("long").alias("response_id"),
                                       F.lit(0).alias("position")).alias("version"))
    new = spark.createDataFrame([("c1", "s1", 0.3), ("c9", "s1", 1.0)], CREDITS).select(
        "*", F.struct(F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("requested_at"),
                      F.lit(1).cast("long").alias("response_id"), F.lit(1).alias("position")).alias("version"))
    once = C.merge_credits(old, new)
    twice = C.merge_credits(once, new)
    a = once.select("conv_id", "session_id", "ihc").toPandas().sort_values(["conv_id", "session_id"]).reset_index(drop=True)
    b = twice.select("conv_id", "session_id", "ihc").toPandas().sort_values(["conv_id", "session_id"]).reset_index(drop=True)
    assert len(a) == 11
    assert a.set_index(["conv_id", "session_id"]).loc[("c1", "s1"), "ihc"] == 0.3
    pd.testing.assert_frame_equal(a, b)


def test_no_journeys_give_empty_outputs(spark, case):
    sessions, orders, costs, _ = case
    none = orders.where("false")
    s, o = J.with_positions(sessions, none)
    journeys = J.pair_journeys(s, o, keep=("touch_pos", "journey_len"))
    credits = scoring.equal_share_credits(journeys)
    assert credits.count() == 0
    assert R.channel_report(sessions, credits, orders, costs).count() == 0
