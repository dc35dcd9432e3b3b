"""The attribution model: credit per touch of each journey.

Credit for one order is shared among its touches by three phases, each a normalised score:

* **initializer** favours early touches: ``m / position``;
* **holder** favours mid-funnel engagement: ``m`` when ``holder_engagement`` is set;
* **closer** favours purchase intent: ``m`` when ``closer_engagement`` is set;

where ``m`` is 1, or ``impression_weight`` for a touch that came from an ad view. A phase whose
scores sum to 0 in a journey is inactive there; the initializer is always active. Each phase
then moves credit away from the channels in its redistribution list (see
:func:`redistribute`), and the phases are blended with weights learnt from the training file
(:func:`fit_phase_weights`). A journey's credits sum to 1 and depend only on its own touches.

Every step is a column expression over running and total sums along the journey, so scoring
stays inside Spark's generated code; no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.labels import ATTRIBUTION_CHANNELS, CLOSING_CHANNELS
from creditflow.operators.sequence import Scan, per_journey

EARLIER = "earlier_sessions_only"
LATER = "later_sessions_only"
ANY = "any_session"

PHASES = ("initializer", "holder", "closer")
DEFAULT_CONV_TYPE = "test_attribution"
DEFAULT_IMPRESSION_WEIGHT = 0.5
#: Phase weights to score with where none were trained.
GIVEN_WEIGHTS = {"initializer": 0.5, "holder": 0.3, "closer": 0.2}


@dataclass(frozen=True)
class Redistribution:
    """Where a phase moves the credit of its listed channels."""

    direction: str
    receive_threshold: float
    channel_labels: tuple[str, ...] = field(default_factory=tuple)

    def as_json_dict(self) -> dict:
        return {
            "direction": self.direction,
            "receive_threshold": self.receive_threshold,
            "redistribution_channel_labels": list(self.channel_labels),
        }


# Default redistribution settings per phase, as sent to the scoring service.
DEFAULT_REDISTRIBUTION = {
    "initializer": Redistribution(EARLIER, 0, ATTRIBUTION_CHANNELS),
    "holder": Redistribution(ANY, 0, ATTRIBUTION_CHANNELS),
    "closer": Redistribution(LATER, 0.1, CLOSING_CHANNELS),
}


def redistribute(df: DataFrame, specs: list[tuple[str, Redistribution, str]], scan: Scan) -> DataFrame:
    """Move the credit of listed channels to receiving touches of the same journey.

    ``specs`` holds (credit column, setting, output column) triples, handled together so that
    all of them share two scans along the journey. Donors are touches whose ``channel_label``
    is exactly in the setting's list. Receivers are the other touches whose credit is at least
    the threshold. Each donor splits its credit equally among its receivers in the setting's
    direction (earlier, later or any other position) and keeps it when it has none. Totals per
    journey are conserved.
    """
    def donor(setting: Redistribution):
        return F.coalesce(F.col("channel_label").isin(list(setting.channel_labels)), F.lit(False))

    receivers_of = {}
    e_values = {}
    for i, (credit, setting, _) in enumerate(specs):
        if setting.direction not in (LATER, EARLIER, ANY):
            raise ValueError(f"unknown direction {setting.direction!r}")
        receiver = ~donor(setting) & (F.col(credit) >= F.lit(float(setting.receive_threshold)))
        e_values[f"_e{i}"] = receiver.cast("double")
    df = scan(df, e_values)
    q_values = {}
    for i, (credit, setting, _) in enumerate(specs):
        e = f"_e{i}"
        if setting.direction == LATER:
            receivers = F.col(f"{e}_tot") - F.col(f"{e}_cum")
        elif setting.direction == EARLIER:
            receivers = F.col(f"{e}_cum") - F.col(e)
        else:
            receivers = F.col(f"{e}_tot")
        receivers_of[i] = receivers
        gives = donor(setting) & (receivers > 0)
        q_values[f"_q{i}"] = F.when(gives, F.col(credit) / receivers).otherwise(F.lit(0.0))
    df = scan(df, q_values)
    outputs = {}
    for i, (credit, setting, out) in enumerate(specs):
        q = f"_q{i}"
        if setting.direction == LATER:
            incoming = F.col(f"{q}_cum")
        elif setting.direction == EARLIER:
            incoming = F.col(f"{q}_tot") - F.col(f"{q}_cum")
        else:
            incoming = F.col(f"{q}_tot")
        gives = donor(setting) & (receivers_of[i] > 0)
        kept = F.when(gives, F.lit(0.0)).otherwise(F.col(credit))
        received = F.when(F.col(f"_e{i}") > 0, incoming).otherwise(F.lit(0.0))
        outputs[out] = kept + received
    return df.select("*", *[col.alias(name) for name, col in outputs.items()])


def equal_share_credits(journeys: DataFrame) -> DataFrame:
    """The model-free test scorer: each touch gets 1 / its journey's length."""
    return journeys.select(
        F.col("conversion_id").alias("conv_id"),
        "session_id",
        (F.lit(1.0) / F.col("journey_len")).alias("ihc"),
    )


def redistributed_equal_share(
    journeys: DataFrame, setting: Redistribution, **scan_options
) -> DataFrame:
    """Equal-share credits passed through one phase's redistribution."""

    def logic(df: DataFrame, scan: Scan) -> DataFrame:
        df = df.withColumn("_base", F.lit(1.0) / F.col("journey_len"))
        df = redistribute(df, [("_base", setting, "ihc")], scan)
        return df.select(F.col("conversion_id").alias("conv_id"), "session_id", "ihc")

    return per_journey(journeys, logic, **scan_options)


def fit_phase_weights(training: DataFrame, conv_type_id: str = DEFAULT_CONV_TYPE) -> DataFrame:
    """Phase weights learnt from labelled training journeys.

    Over the journeys labelled as converting, count those in which each phase is active (the
    initializer always is; holder when a touch shows holder engagement; closer when one shows
    closer engagement) and scale the counts to sum to 1. Without such journeys the weights are
    equal. Repeated rows and row order do not change the result.
    """
    per_journey_flags = training.groupBy("conversion_id").agg(
        F.max(F.col("conversion")).alias("_label"),
        F.max((F.col("holder_engagement") != 0).cast("int")).alias("_holder"),
        F.max((F.col("closer_engagement") != 0).cast("int")).alias("_closer"),
    )
    counts = per_journey_flags.where(F.col("_label") == 1).agg(
        F.count(F.lit(1)).cast("double").alias("initializer"),
        F.coalesce(F.sum("_holder"), F.lit(0)).cast("double").alias("holder"),
        F.coalesce(F.sum("_closer"), F.lit(0)).cast("double").alias("closer"),
    )
    total = F.col("initializer") + F.col("holder") + F.col("closer")
    weights = counts.select(
        *[
            F.when(F.col("initializer") > 0, F.col(p) / total).otherwise(F.lit(1.0 / 3)).alias(p)
            for p in PHASES
        ],
        F.col("initializer").alias("_journeys"),
    )
    stacked = weights.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(p).alias("phase"), F.col(p).alias("weight")) for p in PHASES]
            )
        )
    )
    return stacked.select(F.lit(conv_type_id).alias("conv_type_id"), "phase", "weight")


def weights_table(spark: SparkSession, weights: dict[str, float], conv_type_id: str = DEFAULT_CONV_TYPE) -> DataFrame:
    """Given phase weights as a model table."""
    rows = [(conv_type_id, phase, float(weights[phase])) for phase in PHASES]
    return spark.createDataFrame(rows, "conv_type_id string, phase string, weight double")


def weights_from_table(weights: DataFrame, conv_type_id: str = DEFAULT_CONV_TYPE) -> dict[str, float]:
    """The three weights of one conversion type (a three-row model table) as numbers."""
    rows = weights.where(F.col("conv_type_id") == conv_type_id).select("phase", "weight").collect()
    found = {r["phase"]: float(r["weight"]) for r in rows}
    missing = [p for p in PHASES if p not in found]
    if missing:
        raise ValueError(f"model {conv_type_id!r} lacks weights for {missing}")
    if found["initializer"] <= 0 or any(w < 0 for w in found.values()):
        raise ValueError("phase weights must be non-negative with a positive initializer")
    return found


def score_journeys(
    journeys: DataFrame,
    weights: dict[str, float],
    *,
    redistribution: dict[str, Redistribution] | None = None,
    impression_weight: float = DEFAULT_IMPRESSION_WEIGHT,
    keep: tuple[str, ...] = (),
    by_phase: bool = False,
    **scan_options,
) -> DataFrame:
    """Credit per touch (``conv_id``, ``session_id``, ``ihc``) from the phase model.

    ``by_phase`` puts each phase's own credits before ``ihc``, 0 where the phase is inactive;
    ``keep`` names journey columns to carry along.
    """
    settings = redistribution or DEFAULT_REDISTRIBUTION

    def logic(df: DataFrame, scan: Scan) -> DataFrame:
        m = F.when(F.col("impression_interaction") != 0, F.lit(float(impression_weight))).otherwise(
            F.lit(1.0)
        )
        raw = {
            "_raw_initializer": m / F.col("touch_pos"),
            "_raw_holder": F.when(F.col("holder_engagement") != 0, m).otherwise(F.lit(0.0)),
            "_raw_closer": F.when(F.col("closer_engagement") != 0, m).otherwise(F.lit(0.0)),
        }
        df = scan(df, raw)
        normalised = []
        for p in PHASES:
            tot = F.col(f"_raw_{p}_tot")
            normalised.append(
                F.when(tot > 0, F.col(f"_raw_{p}") / tot).otherwise(F.lit(0.0)).alias(f"_c_{p}")
            )
        df = df.select("*", *normalised)
        df = redistribute(df, [(f"_c_{p}", settings[p], f"_r_{p}") for p in PHASES], scan)
        active = {p: (F.col(f"_raw_{p}_tot") > 0).cast("double") for p in PHASES}
        numerator = sum(
            (F.lit(float(weights[p])) * active[p] * F.col(f"_r_{p}") for p in PHASES), F.lit(0.0)
        )
        denominator = sum((F.lit(float(weights[p])) * active[p] for p in PHASES), F.lit(0.0))
        return df.select(
            F.col("conversion_id").alias("conv_id"),
            "session_id",
            *([(active[p] * F.col(f"_r_{p}")).alias(p) for p in PHASES] if by_phase else []),
            (numerator / denominator).alias("ihc"),
            *keep,
        )

    return per_journey(journeys, logic, **scan_options)
