"""Customer journeys: every order paired with each earlier visit of the same user.

The pairing is an equi-join on ``user_id`` with the range condition ``visit time < order
time``. It has no lookback limit, so a visit belongs to every later order of its user and a
heavy user's rows multiply. Two things keep it balanced at scale:

* **Hot users are split.** Users holding more visits than ``rows_per_split`` (the untracked
  visitor id, bots) have their visits spread over several salt buckets by a hash of the visit
  id, and their orders are copied once per bucket. Each (user, bucket) pair is then an
  ordinary join partition. The hot-user list is a top-k of an aggregate, so its size is
  bounded by ``max_hot_users`` before it is broadcast.
* **Positions come without sorting journeys.** The journey of an order is a prefix, in time
  order, of its user's visit list, so a touch's position in any journey equals the visit's
  rank among its user's visits, and a journey's length is the number of the user's visits
  before the order. Both are computed once over visits and orders (not over the multiplied
  journey rows), with one window per user, and then ride along the join. Hot users' windows
  are bounded to a minute, and a running total over minutes is added.

Where positions are known they also split the visits: the first ``PART_ROWS`` of a user are
part 0, the next ones part 1, and so on. Journey rows leave the join partitioned by user and
part, so that sums along journeys need no further shuffle of the multiplied rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.sources.schemas import JOURNEY_COLUMNS

DEFAULT_ROWS_PER_SPLIT = 200_000
DEFAULT_MAX_HOT_USERS = 10_000
#: Visits of one user that are paired with orders in one group.
PART_ROWS = 50_000


def parse_bound(value: str | None, name: str) -> dt.date | None:
    """A ``YYYY-MM-DD`` date bound, or None; anything else raises ``ValueError``."""
    if value is None:
        return None
    if not isinstance(value, str) or len(value) != 10:
        raise ValueError(f"{name} must be a YYYY-MM-DD date, got {value!r}")
    try:
        return dt.datetime.strptime(value, "%Y-%m-%d").date()
    except ValueError as exc:
        raise ValueError(f"{name} must be a real YYYY-MM-DD date, got {value!r}") from exc


def validate_bounds(start: str | None, end: str | None) -> tuple[dt.date | None, dt.date | None]:
    """Check both bounds before any data is read: real dates and start not after end."""
    start_d = parse_bound(start, "start")
    end_d = parse_bound(end, "end")
    if start_d and end_d and start_d > end_d:
        raise ValueError(f"start {start} is after end {end}")
    return start_d, end_d


def _within(col: Column, start: dt.date | None, end: dt.date | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= F.lit(start))
    if end is not None:
        cond = cond & (col <= F.lit(end))
    return cond


def bound_sessions(sessions: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Valid visits whose date lies within the inclusive bounds."""
    if start is None and end is None:
        return sessions
    return sessions.where(_within(F.col("session_date"), start, end))


def bound_orders(orders: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Valid orders whose date lies within the inclusive bounds."""
    if start is None and end is None:
        return orders
    return orders.where(_within(F.col("conv_date"), start, end))


def exclude_orders(orders: DataFrame, held_out_ids: DataFrame) -> DataFrame:
    """Orders whose id (exact text) is not among ``held_out_ids.conversion_id``.

    Applied to orders before the pairing, so held-out journeys are never built.
    """
    ids = held_out_ids.select(F.col("conversion_id").alias("conv_id")).distinct()
    return orders.join(ids, "conv_id", "left_anti")


def hot_users(sessions: DataFrame, rows_per_split: int, max_hot_users: int) -> DataFrame:
    """Users with more than ``rows_per_split`` visits and the number of splits each needs.

    At most ``max_hot_users`` rows (the heaviest), so the result can be broadcast. Users outside
    that list hold fewer visits than the lightest listed one.
    """
    counts = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("_visits"))
    heavy = (
        counts.where(F.col("_visits") > rows_per_split)
        .orderBy(F.desc("_visits"), "user_id")
        .limit(max_hot_users)
    )
    return heavy.select(
        "user_id", F.ceil(F.col("_visits") / F.lit(rows_per_split)).cast("int").alias("_splits")
    )


def _along_timeline(
    rows: DataFrame,
    values: dict[str, Column],
    backwards: bool = False,
    hot_source: DataFrame | None = None,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """Add running sums of ``values`` along each user's visits and orders.

    A row's sum covers the rows from the start of its user's time line (or, ``backwards``,
    from its end) up to and including itself. Orders come before visits of the same second.
    A user's rows are summed in one group after one shuffle. Those of hot users, found among
    the rows of ``hot_source`` or ``rows``, are summed within a minute, and the minutes' totals
    over the user.
    """
    way = F.desc if backwards else F.asc
    at = F.coalesce("session_datetime", "conversion_datetime")
    counted = rows if hot_source is None else hot_source
    hot = hot_users(counted.select("user_id"), rows_per_split, DEFAULT_MAX_HOT_USERS)
    split = F.col("_splits").isNotNull()
    minute = ["user_id", "_day", "_minute"]
    grouped = rows.join(F.broadcast(hot), "user_id", "left").select(
        *rows.columns,
        F.when(split, F.to_date(at)).alias("_day"),
        F.when(split, F.hour(at) * 60 + F.minute(at)).alias("_minute"),
    )
    # What follows from the row's own columns is added after the shuffle.
    timed = grouped.repartition(*minute).select(
        "*",
        at.alias("_ts"),
        F.coalesce("session_id", "conv_id").alias("_key"),
        *[value.alias(f"_value_{name}") for name, value in values.items()],
    )
    inside = Window.partitionBy(*minute).orderBy(way("_ts"), way("_kind"), way("_key")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summed = timed.select("*", *[F.sum(f"_value_{name}").over(inside).alias(f"_in_{name}") for name in values])
    totals = timed.where(F.col("_minute").isNotNull()).groupBy(*minute).agg(
        *[F.sum(f"_value_{name}").alias(f"_total_{name}") for name in values]
    )
    before = Window.partitionBy("user_id").orderBy(way("_day"), way("_minute")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(*minute, *[F.sum(f"_total_{name}").over(before).alias(f"_off_{name}") for name in values])
    return summed.join(offsets, minute, "left").select(
        *rows.columns,
        *[(F.coalesce(F.col(f"_off_{name}"), F.lit(0)) + F.col(f"_in_{name}")).alias(name) for name in values],
    )


def positioned_rows(
    sessions: DataFrame,
    orders: DataFrame,
    hot_source: DataFrame | None = None,
    sums: dict[str, Column] | None = None,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """Visits and orders in one frame, each with its position ``_pos``.

    ``_kind`` is 1 for a visit and 0 for an order. A visit's ``_pos`` ranks it among its
    user's visits by (time, visit id); an order's counts the user's visits strictly before it.
    Hot users are found among the rows of ``hot_source``, such as the raw visit feed, if given.
    ``sums`` names further values to sum up along the time lines.
    """
    both = sessions.withColumn("_kind", F.lit(1)).unionByName(
        orders.withColumn("_kind", F.lit(0)), allowMissingColumns=True
    )
    values = {"_pos": F.col("_kind"), **(sums or {})}
    return _along_timeline(both, values, hot_source=hot_source, rows_per_split=rows_per_split)


def marked_rows(sessions: DataFrame, orders: DataFrame, hot_source: DataFrame | None = None) -> DataFrame:
    """:func:`positioned_rows` with a ``mark`` that changes when any row of an order's journey does.

    It adds up hashes of the visits before the order, so no journeys are built to compare them.
    """
    both = sessions.withColumn("_kind", F.lit(1)).unionByName(
        orders.withColumn("_kind", F.lit(0)), allowMissingColumns=True
    )
    seen = ("session_id", "channel_name", "impression_interaction", "holder_engagement", "closer_engagement", "session_datetime")
    row, visit = F.xxhash64(*seen), F.col("_kind") == 1
    # Halves of the hash, so that sums over billions of visits stay in range.
    halves = {"_low": row.bitwiseAND(0x7FFFFFFF), "_high": F.shiftrightunsigned(row, 33)}
    values = {name: F.when(visit, half).otherwise(F.lit(0)) for name, half in halves.items()}
    rows = _along_timeline(both, {"_pos": F.col("_kind"), **values}, hot_source=hot_source)
    mark = F.xxhash64("_pos", "_low", "_high", "conversion", "conversion_datetime")
    return rows.withColumn("mark", F.when(~visit, mark)).drop("_low", "_high")


def split_positions(
    placed: DataFrame, session_columns: list[str], order_columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """The visits (with ``touch_pos``) and orders (with ``journey_len``) of :func:`positioned_rows`."""
    visits = placed.where(F.col("_kind") == 1).select(*session_columns, F.col("_pos").alias("touch_pos"))
    orders = placed.where(F.col("_kind") == 0).select(*order_columns, F.col("_pos").alias("journey_len"))
    return visits, orders


def with_positions(sessions: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``touch_pos`` to visits and ``journey_len`` to orders (see :func:`positioned_rows`)."""
    return split_positions(positioned_rows(sessions, orders), sessions.columns, orders.columns)


def equal_share_per_visit(placed: DataFrame) -> DataFrame:
    """Each visit of ``placed`` with its equal-share credits summed, without building journeys.

    Every later order of the same user gives a visit 1 / (its journey's length), so the number
    of credits, their sum and the credited revenue are running sums over the orders from the
    end of the user's time line. A visit that no order follows has null sums. The ``cost`` of
    visits that have one is kept.
    """
    share = F.when(F.col("_kind") == 0, F.try_divide(F.lit(1.0), F.col("_pos")))
    summed = _along_timeline(
        placed,
        {
            "credit_rows": F.when(share.isNotNull(), F.lit(1)).otherwise(F.lit(0)),
            "ihc": F.coalesce(share, F.lit(0.0)),
            "ihc_revenue": F.coalesce(share * F.col("revenue"), F.lit(0.0)),
        },
        backwards=True,
    )
    credited = F.col("credit_rows") > 0
    return summed.where(F.col("_kind") == 1).select(
        "session_id",
        "user_id",
        "channel_name",
        F.col("session_date").alias("date"),
        "credit_rows",
        F.when(credited, F.col("ihc")).alias("ihc"),
        F.when(credited, F.col("ihc_revenue")).alias("ihc_revenue"),
        *(["cost"] if "cost" in placed.columns else []),
    )


def order_paths(placed: DataFrame) -> DataFrame:
    """The orders of ``placed`` with the channels that led to them: ``path``, ``revenue`` and ``seconds``.

    A path names each channel once, in the order of first touches. An order's journey begins
    with its user's first visit, so its path is the user's list of new channels as far as the
    journey goes, and ``seconds`` runs from that visit to the order. No journeys are built.
    """
    visits = placed.where(F.col("_kind") == 1).groupBy("user_id", "channel_name")
    steps = visits.agg(F.min("_pos").alias("at"), F.min("session_datetime").alias("seen")).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "channel_name"))).alias("steps"), F.min("seen").alias("start")
    )
    orders = placed.where((F.col("_kind") == 0) & (F.col("_pos") > 0)).select("user_id", "_pos", "conversion_datetime", "revenue")
    walked = F.filter("steps", lambda step: step["at"] <= F.col("_pos"))
    return orders.join(steps, "user_id").select(
        F.array_join(F.transform(walked, lambda step: step["channel_name"]), " > ").alias("path"),
        "revenue",
        F.expr("timestampdiff(SECOND, start, conversion_datetime)").alias("seconds"),
    )


def path_steps(placed: DataFrame) -> DataFrame:
    """The steps of all customer paths, counted: ``step_from``, ``step_to``, ``won``, ``steps``, ``revenue``.

    The channels of an order's journey are one path, won if the order is a conversion. A user
    whose visits lead to no order has one lost path of all visits. ``step_from`` is null where
    paths start and ``step_to`` where they end; ``revenue`` is that of the orders that end there.
    A journey begins with its user's first visit, so a visit is reached by as many paths as end
    after it, and no journeys are built.
    """
    visit = F.col("_kind") == 1
    users = placed.groupBy("user_id").agg(
        F.max(F.when(visit, F.col("_pos"))).alias("_visits"),
        F.coalesce(F.max(F.when(~visit, F.col("_pos"))), F.lit(0)).alias("_longest"),
        F.max("session_datetime").alias("_seen"),
    )
    aimless = users.where("_visits > 0 AND _longest = 0").selectExpr(
        "user_id", "0 AS _kind", "_visits AS _pos", "0 AS conversion", "_seen + INTERVAL 1 SECOND AS conversion_datetime"
    )
    rows = placed.where(F.col("_pos") > 0).unionByName(aimless, allowMissingColumns=True)
    reached = _along_timeline(rows, {"steps": 1 - F.col("_kind")}, backwards=True).where(visit & (F.col("steps") > 0))
    inner = reached.select(
        "user_id", (F.col("_pos") - 1).alias("_pos"), F.col("channel_name").alias("step_to"), F.lit(False).alias("won"), "steps"
    )
    ends = rows.where(~visit).groupBy("user_id", "_pos", (F.col("conversion") == 1).alias("won")).agg(
        F.count(F.lit(1)).alias("steps"), F.sum("revenue").alias("revenue")
    )
    origins = placed.where(visit).select("user_id", "_pos", F.col("channel_name").alias("step_from"))
    steps = inner.unionByName(ends, allowMissingColumns=True).join(origins, ["user_id", "_pos"], "left")
    return steps.groupBy("step_from", "step_to", "won").agg(
        F.sum("steps").alias("steps"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )


def first_and_last_touches(placed: DataFrame) -> DataFrame:
    """The visits of ``placed`` that orders start or end with: ``channel_name``, ``first``, ``orders``, ``revenue``.

    An order's journey runs from its user's first visit up to the visit whose position is the
    journey's length, so both are found by position. Orders are counted per user and position
    before they meet the visits. Null revenue counts as 0.
    """
    visits = placed.where(F.col("_kind") == 1).select("user_id", "_pos", "channel_name")
    sums = F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    last = placed.where((F.col("_kind") == 0) & (F.col("_pos") > 0)).groupBy("user_id", "_pos").agg(*sums)
    first = last.groupBy("user_id").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    ends = last.withColumn("first", F.lit(False)).unionByName(
        first.withColumns({"_pos": F.lit(1).cast("long"), "first": F.lit(True)})
    )
    return ends.join(visits, ["user_id", "_pos"]).select("channel_name", "first", "orders", "revenue")


def journey_rows_among(claims: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """The distinct (conversion_id, session_id) pairs of ``claims`` that are journey rows.

    Visit and order are looked up by their ids and compared by user and time, so the work
    follows the number of claims, not that of journey rows.
    """
    visits = sessions.select("session_id", F.col("user_id").alias("_visitor"), "session_datetime")
    buys = orders.select(F.col("conv_id").alias("conversion_id"), F.col("user_id").alias("_buyer"), "conversion_datetime")
    return (
        claims.select("conversion_id", "session_id")
        .distinct()
        .join(visits, "session_id")
        .join(buys, "conversion_id")
        .where((F.col("_visitor") == F.col("_buyer")) & (F.col("session_datetime") < F.col("conversion_datetime")))
        .select("conversion_id", "session_id")
    )


def _time_slice(at: str, hours: int) -> Column:
    """The number of the stretch of ``hours`` hours that a time without zone falls into."""
    passed = F.datediff(F.col(at), F.lit("1970-01-01")) * 24 + F.hour(at)
    return F.floor(passed / F.lit(int(hours)))


def _pair_by_position(sessions: DataFrame, orders: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """:func:`pair_journeys` for visits and orders with positions, partitioned by user and part."""
    visits = sessions.select(
        F.col("user_id").alias("_s_user"),
        F.floor((F.col("touch_pos") - 1) / PART_ROWS).alias("_s_part"),
        "session_id",
        F.col("channel_name").alias("channel_label"),
        "impression_interaction",
        "holder_engagement",
        "closer_engagement",
        "session_datetime",
        *[c for c in keep if c in sessions.columns and c != "user_id"],
    )
    last_part = F.floor((F.col("journey_len") - 1) / PART_ROWS)
    buys = orders.where("journey_len > 0").select(
        "user_id",
        F.explode(F.sequence(F.lit(0).cast("long"), last_part)).alias("_part"),
        F.col("conv_id").alias("conversion_id"),
        "conversion",
        F.col("conversion_datetime").alias("timestamp"),
        *[c for c in keep if c in orders.columns and c != "user_id"],
    )
    same_group = (F.col("_s_user") == F.col("user_id")) & (F.col("_s_part") == F.col("_part"))
    joined = buys.join(visits, same_group & (F.col("session_datetime") < F.col("timestamp")))
    extras = [c for c in (*keep, "user_id", "_part") if c not in JOURNEY_COLUMNS]
    return joined.select(*JOURNEY_COLUMNS, *dict.fromkeys(extras))


def pair_journeys(
    sessions: DataFrame,
    orders: DataFrame,
    *,
    lookback_hours: int | None = None,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    max_hot_users: int = DEFAULT_MAX_HOT_USERS,
    keep: tuple[str, ...] = (),
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """Journey rows of ``orders`` x earlier ``sessions`` of the same user.

    ``keep`` names extra columns to carry along: ``touch_pos``/``user_id`` from visits and
    ``journey_len``/``revenue`` from orders, when present. ``hot_source`` (any frame with a
    ``user_id`` per visit, such as the raw visit feed) may replace ``sessions`` for counting
    visits per user; it only decides how users are split, never which pairs are produced. With
    ``lookback_hours`` (1 or more) only visits at most so long before the order count.

    With ``touch_pos`` and ``journey_len`` kept, every user is split by position instead, and the
    rows also carry ``user_id`` and ``_part`` (see :func:`creditflow.operators.sequence.per_journey`).
    """
    if lookback_hours is not None and lookback_hours < 1:
        raise ValueError(f"lookback_hours must be 1 or more, got {lookback_hours}")
    if lookback_hours is None and {"touch_pos", "journey_len"} <= {*keep} & {*sessions.columns, *orders.columns}:
        return _pair_by_position(sessions, orders, keep)
    counted = hot_source if hot_source is not None else sessions
    hot = F.broadcast(hot_users(counted.select("user_id"), rows_per_split, max_hot_users))
    s_extra = [c for c in keep if c in sessions.columns and c not in ("user_id",)]
    o_extra = [c for c in keep if c in orders.columns and c not in ("user_id",)]
    s = (
        sessions.join(hot, "user_id", "left")
        .select(
            F.col("user_id").alias("_s_user"),
            F.when(F.col("_splits").isNull(), F.lit(0))
            .otherwise(F.pmod(F.xxhash64("session_id"), F.col("_splits")))
            .cast("int")
            .alias("_s_salt"),
            "session_id",
            F.col("channel_name").alias("channel_label"),
            "impression_interaction",
            "holder_engagement",
            "closer_engagement",
            "session_datetime",
            *s_extra,
        )
    )
    o = (
        orders.join(hot, "user_id", "left")
        .select(
            F.col("user_id"),
            F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1)).alias(
                "_o_salt"
            ),
            F.col("conv_id").alias("conversion_id"),
            "conversion",
            F.col("conversion_datetime").alias("timestamp"),
            *o_extra,
        )
    )
    cond = (
        (F.col("_s_user") == F.col("user_id"))
        & (F.col("_s_salt") == F.col("_o_salt"))
        & (F.col("session_datetime") < F.col("timestamp"))
    )
    if lookback_hours is not None:
        # Time is cut into slices as long as the lookback. A visit within it lies in the order's
        # own slice or the one before, so pairs further apart never meet in the join.
        s = s.withColumn("_s_slice", _time_slice("session_datetime", lookback_hours))
        own = _time_slice("timestamp", lookback_hours)
        o = o.select("*", F.explode(F.array(own - 1, own)).alias("_o_slice"))
        cond = (
            cond
            & (F.col("_s_slice") == F.col("_o_slice"))
            & (F.col("session_datetime") >= F.col("timestamp") - F.expr(f"INTERVAL {int(lookback_hours)} HOURS"))
        )
    joined = o.join(s, cond, "inner")
    extras = [c for c in keep if c not in JOURNEY_COLUMNS]
    return joined.select(*JOURNEY_COLUMNS, *dict.fromkeys(extras))
