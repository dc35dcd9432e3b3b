"""Month-by-month backfill of customer journeys.

Each month is the bounded run for its first and last day: orders and visits both inside the
month. Because a visit precedes its order, that is exactly the journeys whose visit and order
fall in the same month, so all months come from one pairing instead of one per month.

Every month is stored as its own partition folder holding numbered versions; writing a month
again adds a newer version of that month only, and readers take each month's latest complete
version. No earlier output is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.plans.context import Inputs
from creditflow.sources.schemas import JOURNEY_COLUMNS
from creditflow.sources.storage import VersionedTable, list_children, new_work_dir

FIRST_MONTH = "2024-08"
LAST_MONTH = "2024-12"


def months_between(first: str, last: str) -> list[str]:
    year, month = (int(x) for x in first.split("-"))
    end = tuple(int(x) for x in last.split("-"))
    out = []
    while (year, month) <= end:
        out.append(f"{year:04d}-{month:02d}")
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return out


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    year, mon = (int(x) for x in month.split("-"))
    first = dt.date(year, mon, 1)
    nxt = dt.date(year + 1, 1, 1) if mon == 12 else dt.date(year, mon + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def monthly_journeys(inputs: Inputs, months: list[str]) -> DataFrame:
    """Journey rows of each month's bounded run, tagged with ``month``."""
    first, _ = month_bounds(months[0])
    _, last = month_bounds(months[-1])
    rows = inputs.journeys(first, last)
    month = F.date_format("timestamp", "yyyy-MM")
    return rows.where(month == F.date_format("session_datetime", "yyyy-MM")).where(
        month.isin(months)
    ).select(month.alias("month"), *JOURNEY_COLUMNS)


def write_months(spark: SparkSession, inputs: Inputs, months: list[str], root: str) -> None:
    """(Re)write the given months; other months keep their stored version."""
    # One pairing for all months, kept in the shared checkpoint folder while each month's
    # partition is written from it.
    rows = monthly_journeys(inputs, months).checkpoint(eager=True)
    for month in months:
        VersionedTable(spark, f"{root}/month={month}").publish(rows.where(F.col("month") == month))


def read_months(spark: SparkSession, root: str) -> DataFrame:
    paths = []
    for name in list_children(spark, root):
        if name.startswith("month="):
            table = VersionedTable(spark, f"{root}/{name}")
            version = table.current_version()
            if version is not None:
                paths.append(table._version_path(version))
    return spark.read.parquet(*paths).select("month", *JOURNEY_COLUMNS)


def monthly_backfill_journeys(
    spark: SparkSession, data_dir: str, root: str | None = None, first: str = FIRST_MONTH, last: str = LAST_MONTH
) -> DataFrame:
    """Backfill journeys for each month from ``first`` to ``last`` and return all months."""
    target = root or new_work_dir(spark, "monthly_journeys")
    write_months(spark, Inputs(spark, data_dir), months_between(first, last), target)
    return read_months(spark, target)
