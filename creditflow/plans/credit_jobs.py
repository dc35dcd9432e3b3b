"""Jobs over the stored scorer replies and the credit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegerType, LongType, StructField, StructType, TimestampNTZType

from creditflow.operators import credits as C
from creditflow.operators import journeys as J
from creditflow.operators import quality, scoring
from creditflow.plans.context import Inputs
from creditflow.plans.journey_jobs import order_lengths
from creditflow.sources.schemas import CREDITS
from creditflow.sources.storage import VersionedTable, new_work_dir, stored

#: What decides which of two credits is newer when they come from scorer replies.
REPLY_VERSION = StructType(
    [
        StructField("requested_at", TimestampNTZType()),
        StructField("response_id", LongType()),
        StructField("position", IntegerType()),
    ]
)
REPAIRED_CREDITS = StructType([*CREDITS.fields, StructField("rescored", BooleanType())])


class CreditTable:
    """The credit table keyed by (conv_id, session_id), upserted newest-wins.

    Stored rows keep the version they came from (of a scorer reply, or the number of a table
    version), so a later merge can decide which credit is newest, in whatever order versions
    arrive; merging what is already merged changes nothing. Readers see the table as it was
    until a merge is complete.
    """

    def __init__(self, spark: SparkSession, root: str, version: DataType = REPLY_VERSION):
        self.table = VersionedTable(spark, root, StructType([*CREDITS.fields, StructField("version", version)]))

    def merge(self, versioned: DataFrame) -> None:
        """Merge credits tagged with their ``version`` into the table, as one new version of it."""
        self.table.create_if_absent()
        self.table.publish(C.merge_credits(self.table.read(), versioned))

    def upsert(self, responses: DataFrame) -> None:
        self.merge(C.versioned_credits(responses))

    def credits(self) -> DataFrame:
        return self.table.read().select(*[f.name for f in CREDITS.fields])


def credit_upsert(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge accepted replies into the credit table and return its contents."""
    table = CreditTable(spark, table_root or new_work_dir(spark, "credit_table"))
    table.upsert(Inputs(spark, data_dir).responses)
    return table.credits()


def credit_table_compaction(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge all numbered versions of a credit table into one table and return its contents."""
    table = CreditTable(spark, table_root or new_work_dir(spark, "compacted_credits"), LongType())
    table.merge(C.numbered_credits(Inputs(spark, data_dir).credit_versions))
    return table.credits()


def credit_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version of the credit table and channel: credits changed, and credit and revenue moved up and down.

    Changes are summed per visit before they meet the visits, so a visit that thousands of
    orders credit is one row there.
    """
    inputs = Inputs(spark, data_dir)
    change, revenue = F.col("change"), F.col("change") * F.coalesce(F.col("revenue"), F.lit(0.0))
    sums = {
        "credits": F.count(F.lit(1)),
        "ihc_up": F.sum(F.greatest(change, F.lit(0.0))),
        "ihc_down": F.sum(F.greatest(-change, F.lit(0.0))),
        "revenue_up": F.sum(F.greatest(revenue, F.lit(0.0))),
        "revenue_down": F.sum(F.greatest(-revenue, F.lit(0.0))),
    }
    priced = C.credit_changes(inputs.credit_versions).join(inputs.orders.select("conv_id", "revenue"), "conv_id", "left")
    visits = priced.groupBy("version_no", "session_id").agg(*[total.alias(name) for name, total in sums.items()])
    named = visits.join(inputs.sessions.select("session_id", "channel_name"), "session_id", "left")
    return named.groupBy("version_no", "channel_name").agg(*[F.sum(name).alias(name) for name in sums])


def repaired_credits(inputs: Inputs, credits: DataFrame) -> DataFrame:
    """``credits`` with every damaged or missing order to score scored anew (``rescored``), and nothing else.

    Orders are judged by looking their credits up by visit and order id, so journeys are built
    only for those that need new credits.
    """
    visits, orders = inputs.positioned(holdout=True, materialize=True)
    orders = orders.where(F.col("journey_len") > 0)
    touches = J.journey_rows_among(credits.withColumnRenamed("conv_id", "conversion_id"), visits, orders)
    sound = stored(C.sound_orders(credits, touches, orders), "sound_orders")
    damaged = orders.join(sound, "conv_id", "left_anti")
    journeys = J.pair_journeys(visits, damaged, keep=("touch_pos", "journey_len"))
    scored = scoring.score_journeys(journeys, scoring.GIVEN_WEIGHTS, lengths=damaged, visits=visits)
    kept = credits.join(sound, "conv_id", "left_semi").select("conv_id", "session_id", "ihc")
    return kept.withColumn("rescored", F.lit(False)).unionByName(scored.withColumn("rescored", F.lit(True)))


def credit_table_repair(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Repair the credit table under ``table_root`` and return its contents.

    A table that does not exist yet starts with the credits of the accepted scorer replies. It
    is replaced only once the repaired credits are complete.
    """
    inputs = Inputs(spark, data_dir)
    table = VersionedTable(spark, table_root or new_work_dir(spark, "repaired_credits"), REPAIRED_CREDITS)
    if not table.exists():
        table.publish(inputs.stored_credits.withColumn("rescored", F.lit(False)))
    table.publish(repaired_credits(inputs, table.read()))
    return table.read()


def scorer_response_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per returned credit of every reply, for audit and reprocessing."""
    return C.response_rows(Inputs(spark, data_dir).responses).select(
        "response_id", "batch_no", "status_code", "position", "conversion_id", "session_id", "ihc"
    )


def scorer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected replies with their error and whether a later resend succeeded."""
    return C.scorer_rejects(Inputs(spark, data_dir).responses)


def credit_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted credit elements checked against the credit rules and the journeys."""
    inputs = Inputs(spark, data_dir)
    elements = C.accepted_elements(inputs.responses)
    keys = J.journey_rows_among(elements, inputs.sessions, inputs.orders)
    return quality.credit_constraint_violations(elements, inputs.raw_sessions, inputs.raw_orders, keys)


def holdout_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored credits of held-out training orders."""
    inputs = Inputs(spark, data_dir)
    return quality.holdout_leakage(inputs.stored_credits, inputs.training)


def credit_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credited order: do its credits sum to one and cover its journey?"""
    inputs = Inputs(spark, data_dir)
    return quality.credit_sum_check(inputs.stored_credits, order_lengths(inputs))


def stale_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited orders whose journey changed since they were scored."""
    inputs = Inputs(spark, data_dir)
    credits = inputs.stored_credits
    claims = credits.withColumnRenamed("conv_id", "conversion_id")
    keys = J.journey_rows_among(claims, inputs.sessions, inputs.orders)
    return quality.stale_credits(credits, keys, order_lengths(inputs))
