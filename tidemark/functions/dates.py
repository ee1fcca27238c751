"""Calendar arithmetic on date columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    dayofmonth,
    explode,
    lit,
    sequence,
    substring_index,
    to_date,
    trunc,
)

from tidemark.settings import Period, Windows

NO_MONTH = "none"


def day_literal(value: date) -> Column:
    """Build a date literal via an ISO string, because PySpark's own conversion fails before the year 1000."""
    return lit(value.isoformat()).cast("date")


def in_period(date_col: str, period: Period) -> Column:
    return col(date_col).between(day_literal(period.first), day_literal(period.last))


def month_key(date_col: Column | str) -> Column:
    """Return the month as yyyy-MM, or "none" for a null date."""
    return coalesce(
        substring_index(to_date(date_col).cast("string"), "-", 2), lit(NO_MONTH)
    )


def week_key(date_col: Column | str) -> Column:
    """Return the week's Monday as yyyy-MM-dd, or "none" for a null date."""
    return coalesce(trunc(date_col, "week").cast("string"), lit(NO_MONTH))


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive. Requires ``start <= end``."""
    return explode(sequence(start, end))


def lookback_end(as_of: Column | str, windows: Windows) -> Column:
    """Return the last day of the lookback window. The trigger window starts on the next day."""
    return add_months(as_of, -windows.trigger_months)


def lookback_start(as_of: Column | str, windows: Windows) -> Column:
    """Return the first day of the lookback window. Month-end clamping means the two offsets cannot be combined."""
    return date_add(
        add_months(lookback_end(as_of, windows), -windows.lookback_months), 1
    )


def earliest_date_months_after(date_col: Column, months: int) -> Column:
    """Return the earliest date ``d`` such that ``add_months(d, -months) >= date_col``.

    For January 31 and one month this is March 1, because subtracting a month from the last day of
    February gives January 28 or 29.
    """
    shifted = add_months(date_col, months)
    return date_add(shifted, (dayofmonth(shifted) < dayofmonth(date_col)).cast("int"))


def lookback_expiry_date(trade_date: Column, windows: Windows) -> Column:
    """Return the first as-of date whose lookback window starts after ``trade_date``."""
    return earliest_date_months_after(
        earliest_date_months_after(trade_date, windows.lookback_months),
        windows.trigger_months,
    )
