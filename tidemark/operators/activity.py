"""Trade activity: the four aggregates that segmentation and comparison use to summarise a set of trades.

These are ``trade_count``, ``valued_count``, the ``ExactSum`` limb columns and ``peak`` in scaled ticks. The
aggregation is commutative and associative, so map-side partial aggregation reduces a skewed holder's trades
to one row per day in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from tidemark.functions.dates import in_period
from tidemark.functions.money import (
    ExactSum,
    to_dollars,
    finite_or_null,
    required_limb_count,
    to_scaled_ticks,
    get_limb_columns,
)
from tidemark.settings import Period


def count_required_limbs(df: DataFrame, amount: Column) -> int:
    """Return the number of limbs needed for an ``ExactSum`` of ``amount``. Scans the data once."""
    return required_limb_count(
        df.agg(F.max(F.abs(finite_or_null(amount)))).first()[0] or 0.0
    )


def as_activity(trades: DataFrame, limb_count: int | None = None) -> DataFrame:
    """Add per-trade activity columns derived from ``amount_usd``. By default, infer ``limb_count`` from the data."""
    amount, peak = col("amount_usd"), col("peak")
    total = ExactSum.of(peak, limb_count or count_required_limbs(trades, amount))
    counts = {
        "trade_count": lit(1).cast("bigint"),
        "valued_count": peak.isNotNull().cast("bigint"),
    }
    return trades.withColumn("peak", to_scaled_ticks(amount)).withColumns(
        counts | total.columns()
    )


def drop_unused_limbs(activity: DataFrame) -> DataFrame:
    """Drop the high-order limb columns that no row uses, to reduce downstream work."""
    high_limbs = get_limb_columns(activity)[1:]
    is_used = activity.agg(
        count("*"), *[bool_or(col(name) != 0).alias(name) for name in high_limbs]
    ).first()
    return activity.drop(
        *takewhile(lambda name: not is_used[name], reversed(high_limbs))
    )


def _get_additive_columns(activity: DataFrame) -> list[str]:
    return ["trade_count", "valued_count", *get_limb_columns(activity)]


def scale_activity(activity: DataFrame, weight_col: str) -> DataFrame:
    """Multiply the additive columns by ``weight_col`` where it exceeds 1, then drop it. A null weight counts as 1."""
    weight = col(weight_col)
    scaled_cols = {
        name: when(weight > 1, col(name) * weight).otherwise(col(name))
        for name in _get_additive_columns(activity)
    }
    return activity.withColumns(scaled_cols).drop(weight_col)


def sum_activity(activity: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Aggregate activity to one row per key. Total and peak are null if the group has no valued trades."""
    sums = [F.sum(name).alias(name) for name in _get_additive_columns(activity)]
    return activity.groupBy(*keys).agg(*sums, F.max("peak").alias("peak"))


def mean_amount(activity: DataFrame) -> Column:
    """Return an aggregate expression for the mean dollar amount of the valued trades."""
    return to_dollars(ExactSum.held_in(activity).map(F.sum).mean(F.sum("valued_count")))


def peak_amount() -> Column:
    """Return an aggregate expression for the maximum dollar amount."""
    return to_dollars(F.max("peak"))


def aggregate_date_range(
    trades: DataFrame, period: Period, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the trades in ``period`` by ``keys``, excluding rows with a null key."""
    return (
        trades.filter(in_period("trade_date", period))
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*aggregates)
    )
