"""The attribution channel vocabulary and the matching of label variants to it."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sixteen channel labels the attribution model knows, in alphabetical order.
ATTRIBUTION_CHANNELS = (
    "Affiliate & Partnerships",
    "Direct Traffic",
    "FB & IG Ads",
    "Lead Generation",
    "Microsoft Ads",
    "Newsletter & Email",
    "Organic Traffic",
    "Paid Search Brand",
    "Paid Search Non Brand",
    "Performance Max",
    "Pinterest Ads",
    "Referral",
    "Social Organic",
    "TikTok Ads",
    "Untracked Conversions",
    "YouTube Ads",
)

# Channels that close a sale; the closer phase moves their credit to later touches.
CLOSING_CHANNELS = ("Paid Search Brand", "Newsletter & Email", "Performance Max")


def normalized_label(col: Column) -> Column:
    """Outer white space trimmed, inner runs collapsed to one space, lower case."""
    collapsed = F.regexp_replace(col, r"\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)


def canonical_label(col: Column) -> Column:
    """The vocabulary label ``col`` is a variant of (case and white space aside), else null."""
    lookup = F.create_map(
        *chain.from_iterable((F.lit(label.lower()), F.lit(label)) for label in ATTRIBUTION_CHANNELS)
    )
    return F.element_at(lookup, normalized_label(col))


def in_vocabulary(col: Column, labels=ATTRIBUTION_CHANNELS) -> Column:
    """Exact membership (case and spaces matter) of a channel label in ``labels``."""
    return F.coalesce(col.isin(list(labels)), F.lit(False))
