"""Rules that a run, a stream or an export must keep whatever the session's settings are."""

import pytest
from pyspark.sql import functions as F

from creditflow.functions.numeric import plain_decimal_text
from creditflow.functions.timeparse import format_timestamp, local_timestamp


def test_a_time_with_a_line_break_is_not_a_time(spark):
    rows = spark.createDataFrame([("2024-10-01", "09:05:07"), ("2024-10-01", "09:05:07\n")], "d string, t string")
    assert [r[0] is None for r in rows.select(local_timestamp(F.col("d"), F.col("t"))).collect()] == [False, True]


def test_times_are_written_as_given_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        text = spark.range(1).select(format_timestamp(F.lit("2024-03-31 02:30:00").cast("timestamp_ntz"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert text == "2024-03-31 02:30:00"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_written_without_exponent(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame([(0.0,), (12.5,), (None,), (3e-7,)], "x double")
        assert [r[0] for r in rows.select(plain_decimal_text(F.col("x"))).collect()] == ["0", "12.5", None, "0.0000003"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
