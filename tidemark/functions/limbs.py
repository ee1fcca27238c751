"""Arbitrary-precision integers, stored as multiple decimal columns (limbs) that Spark can sum natively.

Limb i has weight 2^(84 i). Each limb of a single value has at most 26 digits, leaving 12 of a decimal's 38 as headroom
for sums, so limbs can be added, subtracted and multiplied by counts independently, in any order and without carrying.
Carries are propagated only when a result is rounded or its sign is needed. A null limb is treated as 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    lit,
    pmod,
    size,
    struct,
    transform,
    when,
)

LIMB_BITS = 84
SUM_TYPE = "decimal(38,0)"

# A *digit* is half a limb and fits exactly in both a double and a 64-bit integer.
DIGIT_BITS = LIMB_BITS // 2
_DIGIT_BASE = 1 << DIGIT_BITS
_LIMB_BASE = Decimal(1 << LIMB_BITS)

# Spark's sum() widens decimal precision by 10 digits.
_TERM_TYPE = "decimal(28,0)"

# Below this limit every integer is exactly representable as a double; above it every double is an integer.
DOUBLE_EXACT_INT_LIMIT = float(2**53)


def split(value: Column, unit: float, num_limbs: int) -> list[Column]:
    """Split a double exactly into limbs that share its sign. It must be a multiple of ``unit``, a power of two."""
    limbs = []
    for i in range(num_limbs):
        weight = unit * 2.0 ** (LIMB_BITS * i)
        limb = (
            value if i == num_limbs - 1 else value % (weight * 2.0**LIMB_BITS)
        ) / weight
        as_decimal = (limb / _DIGIT_BASE).cast("bigint") * lit(Decimal(_DIGIT_BASE)) + (
            limb % _DIGIT_BASE
        ).cast("bigint")

        # Fast path: a single bigint cast is much faster when the value fits.
        as_bigint = when(
            F.abs(value) < DOUBLE_EXACT_INT_LIMIT * unit, (value / unit).cast("bigint")
        )
        limbs.append(
            (when(F.abs(value) < weight, None) if i else as_bigint).otherwise(
                as_decimal.cast(_TERM_TYPE)
            )
        )
    return limbs


def from_integer(value: int, num_limbs: int) -> list[Decimal]:
    """Split a Python integer into ``num_limbs`` limb values, least significant first."""
    lower_limbs = [
        (value >> LIMB_BITS * i) % (1 << LIMB_BITS) for i in range(num_limbs - 1)
    ]
    return [*map(Decimal, lower_limbs), Decimal(value >> LIMB_BITS * (num_limbs - 1))]


def to_integer(values: Iterable[Decimal | int | None]) -> int:
    return sum(int(value or 0) << LIMB_BITS * i for i, value in enumerate(values))


def to_digits(limbs: Sequence[Column]) -> Column:
    """Convert limbs to an array of terms ``digit`` * 2^(42 ``place``). The product of two digits fits in a decimal."""
    terms = [
        struct(
            lit(2 * i + offset).alias("place"),
            digit.cast("decimal(13,0)").alias("digit"),
        )
        for i, limb in enumerate(limbs)
        for offset, digit in enumerate(
            [
                limb % _DIGIT_BASE,
                _int_div(limb % _LIMB_BASE, _DIGIT_BASE),
                _int_div(limb, _LIMB_BASE),
            ]
        )
    ]
    return F.filter(array(*terms), lambda term: term["digit"] != 0)


def is_negative(limbs: Sequence[Column]) -> Column:
    if len(limbs) == 1:
        return (limbs[0] < 0).eqNullSafe(True)
    return (
        aggregate(
            _to_limb_array(limbs),
            lit(0).cast("bigint"),
            lambda carry, limb: _carry(limb + carry),
        )
        < 0
    )


def to_double(
    limbs: Sequence[Column], unit: float, divisor: Column | None = None
) -> Column:
    """Convert limbs to the nearest double, scaled by ``unit``, a power of two.

    With a positive ``divisor``, return the integer quotient rounded to the nearest double, plus the fractional part.
    The result depends only on the fraction's value, so equal fractions give the same double in any limb representation.
    """
    lowest = coalesce(limbs[0], lit(0))
    fast_path = (
        lowest.cast("double") if divisor is None else _short_division(lowest, divisor)
    ) * unit
    if len(limbs) == 1:
        return fast_path
    is_multi_limb = coalesce(*[when(limb != 0, True) for limb in limbs[1:]])
    return when(
        is_multi_limb,
        _long_division(limbs, unit, lit(1 if divisor is None else divisor)),
    ).otherwise(fast_path)


def _short_division(total: Column, divisor: Column) -> Column:
    """Divide a single limb, using equivalent but much faster bigint arithmetic when it fits exactly in a double."""
    as_double = total.cast("double")
    as_bigint = as_double.cast("bigint")
    remainder = total % divisor
    bigint_result = _int_div(as_bigint, divisor) + as_bigint % divisor / divisor
    decimal_result = ((total - remainder) / divisor).cast("double") + remainder.cast(
        "double"
    ) / divisor
    return when(F.abs(as_double) < DOUBLE_EXACT_INT_LIMIT, bigint_result).otherwise(
        decimal_result
    )


def _long_division(limbs: Sequence[Column], unit: float, divisor: Column) -> Column:
    """Divide digit by digit. Rounding needs only the quotient's ``leading`` 60 or more bits, plus a sticky bit
    recording whether any of the ``dropped`` bits is set."""

    def make_state(*fields: Column | int) -> Column:
        schema = f"remainder:bigint,leading:{SUM_TYPE},dropped:int,any_set:int"
        return struct(*map(lit, fields)).cast(f"struct<{schema}>")

    def divide_digit(acc: Column, digit: Column) -> Column:
        dividend = acc["remainder"] * lit(Decimal(_DIGIT_BASE)) + digit
        quotient = _int_div(dividend, divisor)
        remainder = dividend % divisor
        sticky_bit = when(quotient > 0, 1).otherwise(acc["any_set"])
        extended_state = make_state(
            remainder, acc["leading"] * _DIGIT_BASE + quotient, 0, 0
        )
        truncated_state = make_state(
            remainder, acc["leading"], acc["dropped"] + DIGIT_BITS, sticky_bit
        )
        return when(acc["leading"] < 1 << 60, extended_state).otherwise(truncated_state)

    def round_to_double(acc: Column) -> Column:
        sqrt_scale = F.pow(2.0, acc["dropped"] / 2)
        quotient = (
            (acc["leading"] * 2 + acc["any_set"]).cast("double")
            * (unit / 2)
            * sqrt_scale
            * sqrt_scale
        )
        return quotient + acc["remainder"] / divisor * unit

    def divide_signed(sign: Column) -> Column:
        magnitude = _normalise_digits(
            transform(_to_limb_array(limbs), lambda limb: limb * sign)
        )
        return sign * aggregate(
            magnitude, make_state(0, 0, 0, 0), divide_digit, round_to_double
        )

    return transform(array(when(is_negative(limbs), -1).otherwise(1)), divide_signed)[0]


def _normalise_digits(limbs: Column) -> Column:
    """Return the digits of a non-negative number, most significant first. The first holds the entire final carry."""

    def propagate_carry(acc: Column, limb: Column) -> Column:
        value = limb + acc[0]
        remainder = pmod(value, lit(_LIMB_BASE))
        digits = array(
            _carry(value),
            _int_div(remainder, _DIGIT_BASE),
            (remainder % _DIGIT_BASE).cast("bigint"),
        )
        return concat(digits, F.slice(acc, 2, size(acc)))

    return aggregate(limbs, array(lit(0).cast("bigint")), propagate_carry)


def _to_limb_array(limbs: Sequence[Column]) -> Column:
    return transform(array(*limbs), lambda limb: coalesce(limb, lit(0)).cast(SUM_TYPE))


def _carry(value: Column) -> Column:
    return _int_div(value - pmod(value, lit(_LIMB_BASE)), _LIMB_BASE)


def _int_div(dividend: Column, divisor: Column | Decimal | int) -> Column:
    return call_function("div", dividend, lit(divisor))
