"""Money and credit arithmetic with engine-independent rounding.

Double sums depend on addition order, and ``round`` on doubles differs between engines for
values such as 1.005. Report figures are therefore taken to 8 decimal places as a decimal
first and then rounded with halves away from zero, so that every engine and partitioning gives
the same report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SETTLE_TYPE = "decimal(38,8)"


def settle(col: Column) -> Column:
    """The value taken to 8 decimal places, as a decimal."""
    return col.try_cast(SETTLE_TYPE)


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero, via the 8-place decimal."""
    return F.round(settle(col), places).cast("double")


def exact_sum(col: Column) -> Column:
    """The sum of amounts, the same in whatever order they are added.

    They are added as decimals of 12 places; amounts that no such decimal holds, as doubles.
    """
    exact = col.try_cast("decimal(38,12)")
    return F.when(F.count(exact) == F.count(col), F.sum(exact).cast("double")).otherwise(F.sum(col))


def ratio_or_zero(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded like report figures; 0 when the divisor is 0 or null."""
    return F.coalesce(round_half_up(F.try_divide(numerator, denominator), places), F.lit(0.0))


def plain_decimal_text(col: Column) -> Column:
    """Plain decimal text of a double (no exponent), trailing zeros dropped."""
    text = F.when(col.isNotNull(), F.format_string("%.12f", col))
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return trimmed
