"""Jobs that read the feeds cleanly and check their quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.operators import cleaning, quality
from creditflow.operators import journeys as J
from creditflow.plans.context import Inputs
from creditflow.sources.storage import VersionedTable, new_work_dir


def ingest_sessions(spark: SparkSession, data_dir: str, out_root: str | None = None) -> tuple[VersionedTable, VersionedTable]:
    """Publish clean typed visits and, apart from them, the quarantined visit rows."""
    root = out_root or new_work_dir(spark, "session_ingest")
    raw = Inputs(spark, data_dir).raw_sessions
    clean = VersionedTable(spark, f"{root}/sessions")
    held = VersionedTable(spark, f"{root}/session_quarantine")
    # Validate once (checkpointed to the shared folder), then split into the two tables.
    states = cleaning.session_row_states(raw).checkpoint(eager=True)
    clean.publish(cleaning.typed_from_states(states))
    held.publish(cleaning.quarantine_from_states(states))
    return clean, held


def sessions_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean, typed row per valid visit; unusable rows are written to the quarantine."""
    clean, _ = ingest_sessions(spark, data_dir)
    return clean.read()


def session_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable visit rows with the reason, written apart from the clean visits."""
    _, held = ingest_sessions(spark, data_dir)
    return held.read()


def conversions_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per valid order with its conversion flag."""
    return Inputs(spark, data_dir).orders


def session_costs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One spend row per visit id; unknown spend stays null."""
    return Inputs(spark, data_dir).costs


def input_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, required-field and date-time format checks of the three input feeds."""
    inputs = Inputs(spark, data_dir)
    return quality.input_constraint_violations(inputs.raw_sessions, inputs.raw_orders, inputs.raw_costs)


def channel_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel labels outside the vocabulary and the label each is a variant of."""
    return quality.channel_label_audit(Inputs(spark, data_dir).raw_sessions)


def orphan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend recorded for visit ids the visit feed never had."""
    inputs = Inputs(spark, data_dir)
    return quality.orphan_costs(inputs.costs, inputs.raw_sessions)


def training_file_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training file's order ids as text, their touches, and whether the order feed knows them."""
    inputs = Inputs(spark, data_dir)
    return quality.training_file_ids(inputs.training, inputs.raw_orders)


def training_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows that are no longer rows of the current journeys."""
    inputs = Inputs(spark, data_dir)
    keys = J.journey_rows_among(inputs.training, inputs.sessions, inputs.orders)
    return quality.training_file_drift(inputs.training, keys, inputs.orders)
