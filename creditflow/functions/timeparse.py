"""Parsing of the feeds' date and time text into comparable instants.

The feeds carry dates as ``YYYY-MM-DD`` text and times as ``HH:MM:SS`` text, sometimes
without the hour's leading zero (``9:05:07``). Text is never compared as text: both parts
are checked against a strict pattern and turned into one ``timestamp_ntz`` (no zone), which
is null unless the date and time are real.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"
PADDED_TIME_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def local_timestamp(date_col: Column, time_col: Column) -> Column:
    """``timestamp_ntz`` of a date and an ``H:MM:SS`` / ``HH:MM:SS`` time; null unless real."""
    shaped = date_col.rlike(DATE_PATTERN) & time_col.rlike(TIME_PATTERN)
    text = F.concat(date_col, F.lit(" "), F.lpad(time_col, 8, "0"))
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def strict_datetime_ok(date_col: Column, time_col: Column) -> Column:
    """True when date and time are exactly zero-padded ``YYYY-MM-DD`` / ``HH:MM:SS`` and real."""
    return (
        date_col.rlike(DATE_PATTERN)
        & time_col.rlike(PADDED_TIME_PATTERN)
        & F.concat(date_col, F.lit(" "), time_col).try_cast("timestamp_ntz").isNotNull()
    )


def format_timestamp(ts_col: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text of a timestamp, as the scoring service and training file use; the session's zone has no part in it."""
    return F.substring(ts_col.cast("timestamp_ntz").cast("string"), 1, 19)
