"""Segment labels and the mapping from risk rating to threshold percentile."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

INDIVIDUAL = "Individual"
CORPORATE = "Corporate"
QUAL_SEGMENTS = (INDIVIDUAL, CORPORATE)

# Shown in reports for a holder who has no quantitative segment.
NO_SEGMENT = "none"


def qual_segment(holder_type: Column) -> Column:
    """Return "Individual" if the holder type is "Individual" or null, otherwise "Corporate"."""
    return when(holder_type != INDIVIDUAL, CORPORATE).otherwise(INDIVIDUAL)


def quant_segment(high_value: Column, high_volume: Column) -> Column:
    """The name of a value and volume quadrant, such as "High Value Low Volume"."""
    value, volume = (
        when(is_high, "High").otherwise("Low") for is_high in (high_value, high_volume)
    )
    return concat(value, lit(" Value "), volume, lit(" Volume"))


def tier_percentile(risk_rating: Column, risk_tiers: Mapping[str, float]) -> Column:
    """Return the alert threshold percentile for a risk rating, or null if the rating has no tier."""
    return coalesce(
        *[
            when(risk_rating == rating, float(percentile))
            for rating, percentile in risk_tiers.items()
        ]
    )
