"""Forward-fill irregular fund price and exchange rate quotes.

A series is stored as *validity intervals* (spans): one row per quote date, ``quoted_on``, valid from ``first_day``
through ``last_day``. The row count depends on the number of quotes, not on the gaps between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from tidemark.functions.dates import day_literal, explode_date_range
from tidemark.functions.money import finite_or_null
from tidemark.functions.text import ascii_upper
from tidemark.operators.frames import build_date_spine
from tidemark.settings import Period

USD = "USD"

# Minimum number of days, up to the end of a period, with an implied USD/USD rate of 1.
USD_SERIES_DAYS = 731


def is_valid_quote(value_col: str) -> Column:
    """Return whether the value is finite and positive, or null if it is missing or non-finite."""
    return finite_or_null(value_col) > 0


def is_usd_pair() -> Column:
    return ascii_upper("pair_currency") == USD


def filter_valid_quotes(
    quotes: DataFrame, keys: Sequence[str], value_col: str, max_date: date | None = None
) -> DataFrame:
    """Return valid quotes with non-null keys and dates, up to and including ``max_date`` if given."""
    has_valid_date = (
        col("effective_date") <= max_date
        if max_date
        else col("effective_date").isNotNull()
    )
    valid_quotes = quotes.filter(has_valid_date & is_valid_quote(value_col)).dropna(
        subset=list(keys)
    )
    return valid_quotes.select(
        *keys, col("effective_date").alias("quoted_on"), value_col
    )


def add_validity_intervals(
    daily_quotes: DataFrame, keys: Sequence[str], fill_until: date | None = None
) -> DataFrame:
    """Add a validity interval to each daily quote, ending the day before the next quote.

    The last quote of a series, flagged ``is_last``, is valid only on its own date, or through ``fill_until`` if given.
    """
    next_quote_date = lead("quoted_on").over(
        Window.partitionBy(*keys).orderBy("quoted_on")
    )
    series_end = lit(fill_until) if fill_until else col("quoted_on")
    return daily_quotes.withColumns(
        {
            "first_day": col("quoted_on"),
            "last_day": coalesce(date_sub(next_quote_date, 1), series_end),
            "is_last": next_quote_date.isNull(),
        }
    )


def build_quote_intervals(
    valid_quotes: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fill_until: date | None = None,
) -> DataFrame:
    """Average the quotes per series and day, then add validity intervals."""
    return add_validity_intervals(
        valid_quotes.groupBy(*keys, "quoted_on").agg(avg(value_col).alias(value_col)),
        keys,
        fill_until,
    )


def nav_spans(fund_prices: DataFrame, period: Period, carry: bool = False) -> DataFrame:
    """Build each fund's ``nav`` intervals as of the period end. ``carry`` forward-fills the last quote to that date."""
    valid_quotes = filter_valid_quotes(fund_prices, ["fund_id"], "nav", period.last)
    return build_quote_intervals(
        valid_quotes, ["fund_id"], "nav", period.last if carry else None
    )


def rate_spans(fx_rates: DataFrame, period: Period, carry: bool = False) -> DataFrame:
    """Build each currency's USD ``rate`` intervals, in the same way as ``nav_spans``.

    USD has an implied quote of 1 on every day of ``get_usd_series_period``. Implied quotes get no rows of their own,
    so the table does not grow with the period. A stored USD quote is averaged with that day's implied quote.
    """
    usd_pairs = fx_rates.filter(is_usd_pair()).withColumnRenamed("buy_rate", "rate")
    valid_quotes = filter_valid_quotes(usd_pairs, ["currency"], "rate", period.last)
    is_usd = col("currency") == USD
    implied_start = day_literal(get_usd_series_period(period).first)
    implied_quote = (is_usd & (col("quoted_on") >= implied_start)).cast("int")
    mean_rate = ((F.sum("rate") + implied_quote) / (count("*") + implied_quote)).alias(
        "rate"
    )
    intervals = add_validity_intervals(
        valid_quotes.groupBy("currency", "quoted_on").agg(mean_rate),
        ["currency"],
        period.last if carry else None,
    )

    # A stored USD quote is valid until the next quote, whether stored or implied.
    capped_end = least(
        when(~col("is_last"), col("last_day")), date_sub(implied_start, 1)
    )
    last_day = when(is_usd, greatest("quoted_on", capped_end)).otherwise(
        col("last_day")
    )
    return intervals.withColumns(
        {"last_day": last_day, "is_last": col("is_last") & ~is_usd}
    )


def get_usd_series_period(period: Period) -> Period:
    n_days = min(max(period.day_count, USD_SERIES_DAYS), period.last.toordinal())
    return Period.days_ending(period.last, n_days)


def daily_rates(fx_rates: DataFrame, period: Period) -> DataFrame:
    """Return the ``rate`` per currency and ``effective_date``, including rows for the implied USD quotes."""
    stored = explode_intervals_to_days(rate_spans(fx_rates, period)).select(
        "currency", "effective_date", "rate"
    )
    implied = build_date_spine(
        fx_rates.sparkSession, get_usd_series_period(period), "effective_date"
    ).withColumn("currency", lit(USD))
    return stored.join(implied, ["currency", "effective_date"], "full").fillna(
        {"rate": 1.0}
    )


def clip_intervals(intervals: DataFrame, period: Period) -> DataFrame:
    """Clip the intervals to the period, dropping those that do not overlap it."""
    start = day_literal(period.first)
    end = day_literal(period.last)
    overlapping = intervals.filter(
        (col("last_day") >= start) & (col("first_day") <= end)
    )
    return overlapping.withColumns(
        {"first_day": greatest("first_day", start), "last_day": least("last_day", end)}
    )


def explode_intervals_to_days(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per ``effective_date``."""
    exploded = intervals.withColumn(
        "effective_date", explode_date_range("first_day", "last_day")
    )
    return exploded.drop("first_day", "last_day", "is_last")


def profile_series(fund_prices: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Profile each price and USD rate series: rejected quotes, same-day conflicts, longest gap and largest jump."""
    series_keys = ["kind", "series_id"]
    columns = [*series_keys, "effective_date", "value"]
    prices = fund_prices.select(lit("nav"), "fund_id", "effective_date", "nav").toDF(
        *columns
    )
    rates = fx_rates.filter(is_usd_pair()).select(
        lit("fx"), "currency", "effective_date", "buy_rate"
    )
    quotes = prices.unionByName(rates.toDF(*columns)).dropna(subset="series_id")

    # All rejected quotes in a series are grouped under a null day, whose mean is null.
    is_valid = is_valid_quote("value") & col("effective_date").isNotNull()
    value = when(is_valid, col("value"))
    daily_stats = quotes.groupBy(
        *series_keys, when(is_valid, col("effective_date")).alias("day")
    ).agg(
        count("*").alias("quotes"),
        avg(value).alias("mean"),
        (F.min(value) < F.max(value)).alias("conflict"),
    )
    series_window = Window.partitionBy(*series_keys).orderBy("day")
    prev_mean = lag("mean").over(series_window)
    daily_changes = daily_stats.withColumns(
        {
            "gap": datediff("day", lag("day").over(series_window)),
            "jump": greatest(col("mean") / prev_mean, prev_mean / col("mean")),
        }
    )
    return daily_changes.groupBy(*series_keys).agg(
        F.sum("quotes").alias("quote_count"),
        F.sum(when(col("day").isNull(), col("quotes")).otherwise(0)).alias(
            "rejected_count"
        ),
        count("day").alias("quoted_days"),
        count_if("conflict").alias("conflict_days"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.max("gap").alias("longest_gap_days"),
        F.max("jump").alias("largest_jump"),
    )
