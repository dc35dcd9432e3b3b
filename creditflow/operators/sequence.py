"""Running and total sums along each journey, in touch order.

Most journeys are short, and one window partitioned by order and sorted by position computes
all their running sums. Journey rows that :func:`creditflow.operators.journeys.pair_journeys`
built from positions are partitioned by user and part already, so these windows need no
shuffle. A few journeys are huge: one order of the untracked visitor id can hold a tenth of
all journey rows, and a window would give it to one task. Such journeys (longer than
``split_rows``) take a chunked path instead: positions are cut into chunks of ``chunk_rows``,
running sums are taken inside each chunk, chunk totals are accumulated over the small
per-journey chunk table, and the two are added. Every group is then at most one chunk.
Positions are known before the scan (``touch_pos``), so chunks need no sort, and only the chunk
table of each chunked scan is kept. Long journeys multiply their users' visits by those users'
orders, so the visits are dealt out by user and chunk first: the multiplied rows are neither
shuffled nor written.

Callers write per-journey logic once as a function of a scan and run it through
:func:`per_journey`, which applies it to both parts and unions the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.operators.journeys import PART_ROWS, pair_journeys
from creditflow.sources.schemas import JOURNEY_COLUMNS
from creditflow.sources.storage import stored

DEFAULT_SPLIT_ROWS = 50_000
DEFAULT_CHUNK_ROWS = 10_000
#: Rows of long journeys that one task scans.
TASK_ROWS = 500_000

Scan = Callable[[DataFrame, dict[str, Column]], DataFrame]


def window_scan(keys: tuple[str, ...] = ("conversion_id",), pos: str = "touch_pos") -> Scan:
    """Scan by one window per journey: adds ``<name>_cum`` (inclusive) and ``<name>_tot``."""

    def scan(df: DataFrame, values: dict[str, Column]) -> DataFrame:
        ordered = Window.partitionBy(*keys).orderBy(pos)
        upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        df = df.select("*", *[col.alias(name) for name, col in values.items()])
        return df.select(
            "*",
            *[F.sum(name).over(upto).alias(f"{name}_cum") for name in values],
            *[F.sum(name).over(whole).alias(f"{name}_tot") for name in values],
        )

    return scan


def chunked_scan(key: str = "conversion_id", pos: str = "touch_pos", dealt_by: tuple[str, ...] = ()) -> Scan:
    """Scan of very long journeys, whose rows carry the number of their ``_chunk``.

    ``dealt_by`` names further columns, constant along a journey, by which its rows are partitioned.
    """
    piece = (*dealt_by, key, "_chunk")

    def scan(df: DataFrame, values: dict[str, Column]) -> DataFrame:
        base_cols = list(df.columns)
        df = df.select("*", *[col.alias(name) for name, col in values.items()])
        sums = df.groupBy(*piece).agg(*[F.sum(name).alias(f"_{name}_chunk") for name in values])
        earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        every = Window.partitionBy(key)
        # One row per chunk. Keeping it means that the next scan repeats this one's sums, but
        # not those of the chunk table, and that no journey rows are written between scans.
        offsets = sums.select(
            key,
            "_chunk",
            *[F.coalesce(F.sum(f"_{n}_chunk").over(earlier), F.lit(0.0)).alias(f"_{n}_off") for n in values],
            *[F.sum(f"_{n}_chunk").over(every).alias(f"{n}_tot") for n in values],
        ).checkpoint(eager=True)
        inside = Window.partitionBy(*piece).orderBy(pos).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = df.select("*", *[F.sum(name).over(inside).alias(f"_{name}_in") for name in values])
        return df.join(F.broadcast(offsets), [key, "_chunk"], "inner").select(
            *base_cols,
            *values,
            *[(F.col(f"_{n}_in") + F.col(f"_{n}_off")).alias(f"{n}_cum") for n in values],
            *[F.col(f"{n}_tot") for n in values],
        )

    return scan


def long_journeys(visits: DataFrame, orders: DataFrame, chunk_rows: int, keep: tuple[str, ...]) -> DataFrame:
    """The journeys of few ``orders`` with their ``_chunk``, partitioned by user and chunk.

    The visits of these users are shuffled once, before each of them meets its later orders.
    """
    rows = orders.agg(F.sum("journey_len")).first()[0]
    dealt = (
        visits.join(F.broadcast(orders.select("user_id").distinct()), "user_id", "left_semi")
        .withColumn("_chunk", F.floor((F.col("touch_pos") - 1) / chunk_rows))
        .repartition(math.ceil(rows / TASK_ROWS), "user_id", "_chunk")
    )
    return pair_journeys(dealt, F.broadcast(orders), keep=(*keep, "_chunk"))


def per_journey(
    journeys: DataFrame,
    logic: Callable[[DataFrame, Scan], DataFrame],
    *,
    split_rows: int = DEFAULT_SPLIT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    length_col: str = "journey_len",
    lengths: DataFrame | None = None,
    visits: DataFrame | None = None,
) -> DataFrame:
    """Run ``logic`` over ordinary journeys with a window scan and long ones chunked.

    ``lengths`` (one row per order with ``journey_len``, ideally already materialised) lets
    the check for long journeys read the small order side instead of the journey rows. With the
    ``visits`` that were paired with these orders, long journeys are built apart from the others:
    few orders have one, so the visits meet them without a shuffle.
    """
    short = journeys.where(F.col(length_col) <= split_rows)
    # An ordinary journey lies in one part of its user, so a window may name both.
    whole = {"user_id", "_part"} <= {*journeys.columns} and split_rows <= PART_ROWS
    result = logic(short, window_scan(("user_id", "_part", "conversion_id") if whole else ("conversion_id",)))
    probe = lengths if lengths is not None else journeys
    if probe.where(F.col(length_col) > split_rows).limit(1).count():
        if lengths is not None and visits is not None:
            extras = tuple(c for c in journeys.columns if c not in (*JOURNEY_COLUMNS, "_part"))
            long = long_journeys(visits, lengths.where(F.col(length_col) > split_rows), chunk_rows, extras)
            return result.unionByName(logic(long, chunked_scan(dealt_by=("user_id",))))
        chunk = F.floor((F.col("touch_pos") - 1) / chunk_rows).alias("_chunk")
        long = stored(journeys.where(F.col(length_col) > split_rows).select("*", chunk), "long_journeys")
        result = result.unionByName(logic(long, chunked_scan()))
    return result
