"""Laws of the jobs whose exact values are open: scoring, fitting, batching, sketches, runs."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditflow.operators import scoring
from creditflow.plans import journey_jobs
from creditflow.plans.context import Inputs
from tests.conftest import duck
from creditflow.plans import expected_sql as R


def test_redistribution_chunked_matches_windowed(spark, sf_dir):
    journeys = Inputs(spark, sf_dir).journeys(holdout=True, positions=True)
    setting = scoring.DEFAULT_REDISTRIBUTION["closer"]
    a = scoring.redistributed_equal_share(journeys, setting).toPandas()
    b = scoring.redistributed_equal_share(journeys, setting, split_rows=2, chunk_rows=2).toPandas()
    m = a.merge(b, on=["conv_id", "session_id"])
    assert len(m) == len(a)
    assert (m["ihc_x"] - m["ihc_y"]).abs().max() <= 1e-12


def test_hot_user_splitting_keeps_every_pair(spark, sf_dir):
    from creditflow.operators import journeys as J

    inputs = Inputs(spark, sf_dir)
    normal = J.pair_journeys(inputs.sessions, inputs.orders).select("conversion_id", "session_id")
    split = J.pair_journeys(inputs.sessions, inputs.orders, rows_per_split=50, max_hot_users=5)
    split = split.select("conversion_id", "session_id")
    assert normal.count() == split.count()
    assert normal.exceptAll(split).count() == 0


def test_phase_weights_laws(spark, sf_dir):
    inputs = Inputs(spark, sf_dir)
    w = scoring.fit_phase_weights(inputs.training).toPandas()
    assert sorted(w["phase"]) == ["closer", "holder", "initializer"]
    assert (w["weight"] >= 0).all()
    assert w.set_index("phase").loc["initializer", "weight"] > 0
    assert abs(w["weight"].sum() - 1.0) <= 1e-9
    shuffled = scoring.fit_phase_weights(inputs.training.unionByName(inputs.training).orderBy(F.rand(7))).toPandas()
    pd.testing.assert_frame_equal(
        w.sort_values("phase").reset_index(drop=True), shuffled.sort_values("phase").reset_index(drop=True)
    )


def test_phase_weights_without_converting_journeys_are_equal(spark, sf_dir):
    training = Inputs(spark, sf_dir).training.where(F.lit(False))
    w = scoring.fit_phase_weights(training).toPandas()
    assert (w["weight"] - 1 / 3).abs().max() < 1e-12


def test_approximate_sketches_within_tolerance(spark, sf_dir):
    con = duck(sf_dir)
    heavy = journey_jobs.approx_heavy_users(spark, sf_dir).toPandas().set_index("user_id")["est_share"]
    exact = con.execute(
        R.VALID_INPUTS + "SELECT user_id, count(*) / (SELECT count(*) FROM valid_sessions) AS share FROM valid_sessions GROUP BY 1"
    ).df().set_index("user_id")["share"]
    must = set(exact[exact >= 0.01].index)
    assert must <= set(heavy.index)
    assert all(exact[u] >= 0.005 and abs(heavy[u] - exact[u]) <= 0.05 * exact[u] for u in heavy.index)

    visits = journey_jobs.approx_channel_visits(spark, sf_dir).toPandas()
    truth = con.execute(
        R.VALID_INPUTS + "SELECT channel_name, session_date AS date, count(*) AS n FROM valid_sessions GROUP BY 1, 2"
    ).df()
    visits["date"] = pd.to_datetime(visits["date"])
    truth["date"] = pd.to_datetime(truth["date"])
    m = truth.merge(visits, on=["channel_name", "date"], how="outer")
    assert m["n"].notna().all() and m["est_visits"].notna().all()
    assert ((m["est_visits"] - m["n"]).abs() <= 0.05 * m["n"]).all()

    q = journey_jobs.approx_journey_length_quantiles(spark, sf_dir).toPandas().set_index("q")["journey_len"]
    lengths = sorted(con.execute(R.VALID_INPUTS + "SELECT count(*) AS n FROM journeys GROUP BY conversion_id").df()["n"])
    n = len(lengths)
    assert q[1.0] == lengths[-1]
    for p in (0.5, 0.9, 0.99):
        ranks = [i + 1 for i, v in enumerate(lengths) if v == q[p]]
        assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_lookback_with_hot_users_split_matches_sql(spark, sf_dir):
    from creditflow.operators import journeys as J
    from tests.conftest import assert_same

    inputs = Inputs(spark, sf_dir)
    rows = J.pair_journeys(inputs.sessions, inputs.orders, lookback_hours=720, rows_per_split=40, max_hot_users=20)
    assert_same(rows, R.JOURNEYS_LOOKBACK, sf_dir, ["conversion_id", "session_id"])


def test_heavy_users_found_across_many_partitions(spark):
    from creditflow.operators import sketches

    # Made-up visitor ids: one id with a third of the rows, a few near the 1% line, a long tail.
    rows = [("hot",)] * 3000
    rows += [(f"mid{i}",) for i in range(4) for _ in range(120)]
    rows += [(f"edge{i}",) for i in range(3) for _ in range(60)]
    rows += [(f"tail{i}",) for i in range(5520)]
    df = spark.createDataFrame(rows, "user_id string").repartition(16)
    got = sketches.heavy_users(df, 0.01).toPandas().set_index("user_id")["est_share"]
    total = len(rows)
    assert set(got.index) == {"hot", "mid0", "mid1", "mid2", "mid3"}
    assert abs(got["hot"] - 3000 / total) < 1e-12
