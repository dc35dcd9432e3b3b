"""Credits returned by the scoring service, and the keyed credit table.

A reply (``scorer_responses`` row) carries a status and, when it has any, an array of credits.
Only replies with status 200 are accepted. A batch may have been sent again and scored
differently, and one reply may repeat a credit, so each (order, visit) pair keeps its latest
credit: latest reply by ``requested_at``, then the higher ``response_id``, then the later
position in the reply. The choice is an aggregate (``max_by`` over that ordering), so it is
combined before the shuffle, does not depend on arrival order, and replaying replies changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION = ("requested_at", "response_id", "position")


def response_rows(responses: DataFrame) -> DataFrame:
    """One row per element of every non-null ``value``, whatever the status, nulls kept."""
    return responses.where(F.col("value").isNotNull()).select(
        "response_id",
        "batch_no",
        "status_code",
        "requested_at",
        F.posexplode("value").alias("_pos", "_el"),
    ).select(
        "response_id",
        "batch_no",
        "status_code",
        "requested_at",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_el.conversion_id").alias("conversion_id"),
        F.col("_el.session_id").alias("session_id"),
        F.col("_el.ihc").alias("ihc"),
    )


def accepted_elements(responses: DataFrame) -> DataFrame:
    """Every credit element of accepted (status 200) replies, before any latest-wins choice."""
    return response_rows(responses.where(F.col("status_code") == 200))


def versioned_credits(responses: DataFrame) -> DataFrame:
    """Accepted credits with complete fields, each tagged with its version for merging."""
    rows = accepted_elements(responses).where(
        F.col("conversion_id").isNotNull() & F.col("session_id").isNotNull() & F.col("ihc").isNotNull()
    )
    return rows.select(
        F.col("conversion_id").alias("conv_id"),
        "session_id",
        "ihc",
        F.struct(*[F.col(c) for c in VERSION]).alias("version"),
    )


def latest_credits(versioned: DataFrame) -> DataFrame:
    """One row per (conv_id, session_id): the credit with the greatest version."""
    return versioned.groupBy("conv_id", "session_id").agg(
        F.max_by("ihc", "version").alias("ihc"), F.max("version").alias("version")
    )


def merge_credits(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: the newest version of each key wins across the stored table and new credits."""
    return latest_credits(existing.unionByName(incoming))


def credit_upsert(responses: DataFrame) -> DataFrame:
    """The credit table that accepted replies produce: ``conv_id, session_id, ihc``."""
    return latest_credits(versioned_credits(responses)).select("conv_id", "session_id", "ihc")


def numbered_credits(versions: DataFrame) -> DataFrame:
    """The credits that numbered table versions wrote, each tagged with its number for merging.

    A version holds only what it added or changed. Rows without ``ihc`` are no credits, so they
    never hide an older one.
    """
    return versions.where(F.col("ihc").isNotNull()).select(
        "conv_id", "session_id", "ihc", F.col("version_no").alias("version")
    )


def credit_changes(versions: DataFrame) -> DataFrame:
    """How much each version moved each credit: ``version_no, conv_id, session_id, change``.

    The change is against the newest credit of the versions before, or 0 where there was none.
    Credits written again unchanged are left out.
    """
    key = ["conv_id", "session_id"]
    written = numbered_credits(versions).groupBy(*key, "version").agg(F.max("ihc").alias("ihc"))
    before = F.lag("ihc", 1, 0.0).over(Window.partitionBy(*key).orderBy("version"))
    changes = written.select(F.col("version").alias("version_no"), *key, (F.col("ihc") - before).alias("change"))
    return changes.where(F.col("change") != 0)


def sound_orders(credits: DataFrame, touches: DataFrame, orders: DataFrame) -> DataFrame:
    """The ``conv_id`` of each order whose credits name its journey exactly, are not negative and sum to 1.

    ``touches`` holds the credits' (conversion_id, session_id) pairs that are journey rows;
    ``orders`` gives each order's ``journey_len``. Sums may be off by a millionth.
    """
    found = touches.select(F.col("conversion_id").alias("conv_id"), "session_id", F.lit(1).alias("_touch"))
    per_order = (
        credits.join(found, ["conv_id", "session_id"], "left")
        .groupBy("conv_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count("_touch").alias("_touches"),
            F.min("ihc").alias("_least"),
            F.sum("ihc").alias("_sum"),
        )
    )
    whole = (F.col("_rows") == F.col("journey_len")) & (F.col("_touches") == F.col("journey_len"))
    right = (F.col("_least") >= 0) & (F.abs(F.col("_sum") - 1) <= 1e-6)
    return orders.join(per_order, "conv_id").where(whole & right).select("conv_id")


def scorer_rejects(responses: DataFrame) -> DataFrame:
    """Rejected replies, their error, credit count, and whether a later resend succeeded."""
    later_ok = (
        responses.where(F.col("status_code") == 200)
        .groupBy("batch_no")
        .agg(F.max("requested_at").alias("_last_ok"))
    )
    rejected = responses.where(F.col("status_code") != 200)
    return rejected.join(later_ok, "batch_no", "left").select(
        "response_id",
        "batch_no",
        "status_code",
        "error",
        F.when(F.col("value").isNull(), F.lit(0)).otherwise(F.size("value")).cast("int").alias(
            "credit_rows"
        ),
        F.coalesce(F.col("_last_ok") > F.col("requested_at"), F.lit(False)).alias("recovered"),
    )
