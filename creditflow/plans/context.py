"""Shared, lazily built inputs of the jobs over one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from creditflow.operators import cleaning, credits, journeys
from creditflow.sources import feeds
from creditflow.sources.storage import stored


class Inputs:
    """Typed, validated views of the feeds in ``data_dir``.

    Every property is a lazy DataFrame; nothing is read until a job runs an action.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._materialized: dict[tuple, DataFrame] = {}

    @cached_property
    def raw_sessions(self) -> DataFrame:
        return feeds.read_sessions(self.spark, self.data_dir)

    @cached_property
    def raw_orders(self) -> DataFrame:
        return feeds.read_conversions(self.spark, self.data_dir)

    @cached_property
    def raw_costs(self) -> DataFrame:
        return feeds.read_costs(self.spark, self.data_dir)

    @cached_property
    def training(self) -> DataFrame:
        return feeds.read_training(self.spark, self.data_dir)

    @cached_property
    def responses(self) -> DataFrame:
        return feeds.read_responses(self.spark, self.data_dir)

    @cached_property
    def credit_versions(self) -> DataFrame:
        return feeds.read_credit_versions(self.spark, self.data_dir)

    @cached_property
    def sessions(self) -> DataFrame:
        return cleaning.sessions_typed(self.raw_sessions)

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.conversions_typed(self.raw_orders)

    @cached_property
    def costs(self) -> DataFrame:
        return cleaning.session_costs_clean(self.raw_costs)

    @cached_property
    def stored_credits(self) -> DataFrame:
        """The credit table that the stored scorer replies produce."""
        return credits.credit_upsert(self.responses)

    def positioned(self, start=None, end=None, holdout: bool = False, materialize: bool = False):
        """Visits with ``touch_pos`` and orders with ``journey_len`` (bounds and hold-out applied).

        With ``materialize`` both are written once to the shared checkpoint folder, so jobs
        that read them several times (hot-user counts, long-journey checks, scoring) neither
        recompute validation and positions nor plan over a long lineage.
        """
        rows = self.positioned_rows(start, end, holdout, materialize)
        return journeys.split_positions(rows, self.sessions.columns, self.orders.columns)

    def positioned_rows(
        self, start=None, end=None, holdout: bool = False, materialize: bool = False, spend: bool = False
    ) -> DataFrame:
        """Bounded valid visits and orders in one frame with positions (``_kind``, ``_pos``).

        Held-out orders leave before positions are taken, which depend on visits only. With
        ``spend`` visits have their ``cost``: validation leaves them partitioned by visit id, so
        they meet it there without another shuffle.
        """
        key = (start, end, holdout, spend)
        if key in self._materialized:
            return self._materialized[key]
        s = journeys.bound_sessions(self.sessions, start, end)
        if spend:
            s = s.join(self.costs, "session_id", "left")
        o = journeys.bound_orders(self.orders, start, end)
        if holdout:
            o = journeys.exclude_orders(o, self.training)
        rows = journeys.positioned_rows(s, o, self.raw_sessions)
        if materialize:
            rows = self._materialized[key] = stored(rows, "positioned")
        return rows

    def scoring_input(self, start=None, end=None):
        """Journeys to score with positions, and the materialised orders and visits they are built from."""
        s, o = self.positioned(start, end, holdout=True, materialize=True)
        pairs = journeys.pair_journeys(s, o, keep=("touch_pos", "journey_len", "user_id"))
        return pairs, {"lengths": o, "visits": s}

    def journeys(self, start=None, end=None, holdout=False, lookback_hours=None, positions=False, **opts):
        """Journey rows; with ``positions`` they carry ``touch_pos``, ``journey_len``, ``user_id``."""
        if positions:
            # Visits and orders come from one positioned frame; materialising it lets both
            # sides of the pairing read it instead of recomputing validation and positions.
            s, o = self.positioned(start, end, holdout, materialize=True)
            keep = ("touch_pos", "journey_len", "user_id")
        else:
            s = journeys.bound_sessions(self.sessions, start, end)
            o = journeys.bound_orders(self.orders, start, end)
            if holdout:
                o = journeys.exclude_orders(o, self.training)
            keep = ()
        opts.setdefault("hot_source", self.raw_sessions)
        return journeys.pair_journeys(s, o, lookback_hours=lookback_hours, keep=keep, **opts)
