"""Exact arithmetic on dollar amounts of any finite magnitude.

Alerts and calibration points are deduplicated by their means, so a mean must not depend on Spark's
summation order. Amounts are therefore rounded once to *ticks* (ten-thousandths of a dollar) and summed
as integers. A sum or mean is converted to a double only at the end.

Ticks stored in a double are *scaled* by a power of two. This is lossless and prevents overflow on the largest amounts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, try_divide, when

from tidemark.functions import limbs

TICKS_PER_DOLLAR = 10_000
SCALED_TICK = 2.0**-64
SCALED_DOLLAR = TICKS_PER_DOLLAR * SCALED_TICK

# Number of limbs needed to represent the largest double in ticks.
ALL_LIMBS = 13


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def to_scaled_ticks(dollar_amount: Column) -> Column:
    """Convert a finite dollar amount to scaled whole ticks, rounding ties towards positive infinity."""
    ticks = dollar_amount * TICKS_PER_DOLLAR + 0.5
    scaled_unrounded = finite_or_null(dollar_amount) * SCALED_DOLLAR
    return when(
        F.abs(ticks) < limbs.DOUBLE_EXACT_INT_LIMIT, floor(ticks) * SCALED_TICK
    ).otherwise(scaled_unrounded)


def to_dollars(scaled_ticks: Column) -> Column:
    return scaled_ticks / SCALED_DOLLAR


def required_limb_count(max_amount: float) -> int:
    """Return the limb count for amounts up to ``max_amount``, with one bit of headroom. One limb covers $10^20."""
    if math.isinf(max_amount):
        return ALL_LIMBS
    return (
        math.ceil(max_amount) * TICKS_PER_DOLLAR
    ).bit_length() // limbs.LIMB_BITS + 1


@dataclass(frozen=True)
class ExactSum:
    """An exact sum of rounded amounts, in ticks split into ``limbs`` that are summed independently.

    The limbs are stored as columns total_0, total_1 and so on. A table may omit high-order limbs that none of its
    amounts need, without affecting any result.
    """

    limbs: tuple[Column, ...]

    @classmethod
    def of(cls, scaled_ticks: Column, limb_count: int = ALL_LIMBS) -> ExactSum:
        """Build a sum from a single ``to_scaled_ticks`` value."""
        return cls(tuple(limbs.split(scaled_ticks, SCALED_TICK, limb_count)))

    @classmethod
    def held_in(cls, df: DataFrame, prefix: str = "total") -> ExactSum:
        return cls(tuple(map(col, get_limb_columns(df, prefix))))

    def columns(self, prefix: str = "total") -> dict[str, Column]:
        return {f"{prefix}_{index}": limb for index, limb in enumerate(self.limbs)}

    def aliased(self, prefix: str = "total") -> list[Column]:
        return [limb.alias(name) for name, limb in self.columns(prefix).items()]

    def map(self, function: Callable[[Column], Column]) -> ExactSum:
        return ExactSum(tuple(map(function, self.limbs)))

    def __sub__(self, other: ExactSum) -> ExactSum:
        return ExactSum(
            tuple(
                left - right
                for left, right in zip(self.limbs, other.limbs, strict=True)
            )
        )

    def scaled(self) -> Column:
        """Return the scaled sum rounded to the nearest double, or 0 if there are no amounts."""
        return limbs.to_double(self.limbs, SCALED_TICK)

    def mean(self, count: Column) -> Column:
        """Return the scaled mean, or null if ``count`` is 0. Equal means always produce the same double."""
        return when(count > 0, limbs.to_double(self.limbs, SCALED_TICK, count))


def get_limb_columns(df: DataFrame, prefix: str = "total") -> list[str]:
    existing_columns = set(df.columns)
    return [
        name
        for index in range(ALL_LIMBS)
        if (name := f"{prefix}_{index}") in existing_columns
    ]


def increase(
    trigger: Column, lookback: Column, no_history: float, ratio: Column | None = None
) -> Column:
    """Return ``trigger / lookback`` if the trigger value exceeds the lookback value, otherwise 0.

    A positive trigger value with a null or zero lookback returns ``no_history``. Pass ``ratio`` to override
    ``trigger / lookback`` when it can be computed with less rounding error.
    """
    ratio = try_divide(trigger, lookback) if ratio is None else ratio
    return (
        when(
            lacks_history(lookback), when(trigger > 0, float(no_history)).otherwise(0.0)
        )
        .when((trigger > lookback) & (trigger != 0), ratio)
        .otherwise(0.0)
    )


def lacks_history(lookback: Column) -> Column:
    return lookback.isNull() | (lookback == 0)
