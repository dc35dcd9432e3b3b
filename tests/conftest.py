import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

FEEDS = ("session_sources", "conversions", "session_costs", "training_journeys", "scorer_responses", "credit_versions")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="creditflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("creditflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "shared"))
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str):
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def spark_rows(df, cols=None):
    pdf = df.toPandas()
    return pdf[cols] if cols else pdf


def assert_same(spark_df, duck_sql, data_dir, key, float_tol=1e-9):
    import pandas as pd

    got = spark_df.toPandas()
    want = duck(data_dir).execute(duck_sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    for col in got.columns:
        g, w = got[col], want[col]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(w):
            diff = (g.astype(float) - w.astype(float)).abs()
            both_null = g.isna() & w.isna()
            assert ((diff <= float_tol) | both_null).all(), f"column {col} differs"
        elif pd.api.types.is_datetime64_any_dtype(g) or pd.api.types.is_datetime64_any_dtype(w):
            assert (pd.to_datetime(g) == pd.to_datetime(w)).all(), f"column {col} differs"
        else:
            gs = g.astype(object).where(g.notna(), None).astype(str)
            ws = w.astype(object).where(w.notna(), None).astype(str)
            assert (gs.values == ws.values).all(), f"column {col} differs"
