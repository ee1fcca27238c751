"""Column expressions for trade valuation. Transfers are valued by units, all other types by cash amount."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tidemark.settings import TRANSFER


def is_transfer() -> Column:
    return col("txn_type") == TRANSFER


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is positive, otherwise null."""
    value = col(value) if isinstance(value, str) else value
    return when(value > 0, value)


def effective_units() -> Column:
    """Return confirmed units if positive, else allotted (provisional) units if positive, else 0."""
    return coalesce(
        positive_or_null("units_confirmed"),
        positive_or_null("units_allotted"),
        lit(0.0),
    )


def valuation_currency() -> Column:
    """Return the currency whose USD exchange rate is used to value the trade."""
    return when(is_transfer(), col("base_currency")).otherwise(col("txn_currency"))


def cash_value() -> Column:
    return col("settlement_amount") * col("rate")


def transfer_value(unit_count: Column) -> Column:
    return unit_count * col("nav") * col("rate")


def amount_usd() -> Column:
    """Return the trade's USD value, or null if any factor is null. ``rate`` must be for the valuation currency."""
    return when(is_transfer(), transfer_value(effective_units())).otherwise(
        cash_value()
    )


def txn_rate() -> Column:
    """Return the exchange rate applied to the settlement amount, or 0 for transfers."""
    return when(is_transfer(), 0.0).otherwise(col("rate"))


def base_rate() -> Column:
    """Return the exchange rate applied to the value of transferred units, or 0 for non-transfers."""
    return when(is_transfer(), col("rate")).otherwise(0.0)


def missing_value_reason() -> Column:
    """Return the reason code for a trade that has no USD value."""
    return (
        when(~is_transfer() & col("settlement_amount").isNull(), "no_amount")
        .when(is_transfer() & col("nav").isNull(), "no_nav")
        .when(valuation_currency().isNull(), "no_currency")
        .otherwise("no_rate")
    )
