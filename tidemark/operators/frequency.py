"""Detect increases in trade frequency. A large trade split into typical-sized ones changes neither mean nor peak."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from tidemark.functions.dates import (
    lookback_expiry_date,
    earliest_date_months_after,
    in_period,
)
from tidemark.settings import HOLDING, Period, Windows

_COUNT_COLUMNS = ("trigger_count", "lookback_count", "lookback_months")


def find_frequency_increases(
    activity: DataFrame, days: Period, windows: Windows, no_history: float
) -> DataFrame:
    """Return each distinct state in which a holding's trigger-window trade count exceeds its monthly baseline.

    The baseline is ``lookback_count`` divided by ``lookback_months``, the number of calendar months with a trade.
    Each state includes its ``increase`` and its first and last as-of date.
    """
    trigger_count, lookback_count, lookback_months = map(col, _COUNT_COLUMNS)
    increase = when(lookback_count == 0, float(no_history)).when(
        trigger_count * lookback_months > lookback_count,
        trigger_count * lookback_months / lookback_count,
    )
    increased_spans = (
        _build_trade_count_spans(activity, days, windows)
        .withColumn("increase", increase)
        .filter(col("increase") > 0)
    )
    states = increased_spans.groupBy(
        *HOLDING,
        "trigger_count",
        "increase",
        try_divide(lookback_count, lookback_months).alias("usual"),
    ).agg(
        F.min("first_day").alias("first_as_of"),
        F.max("last_day").alias("last_as_of"),
        # The ratio is constant within a group, so both maxima come from the same row.
        F.max(lookback_count).alias("lookback_count"),
        F.max(lookback_months).alias("lookback_months"),
    )
    return states.drop("usual")


def _build_trade_count_spans(
    activity: DataFrame, days: Period, windows: Windows
) -> DataFrame:
    """Build date spans of running counts as trades enter the trigger window, move to the lookback and expire.

    A month is counted from when its first trade date enters the lookback until its last trade date expires.
    """
    relevant_activity = activity.filter(
        in_period("trade_date", windows.reach(days))
    ).dropna(subset=list(HOLDING))
    daily_counts = relevant_activity.groupBy(*HOLDING, "trade_date").agg(
        F.sum("trade_count").alias("trades")
    )
    trade_date = col("trade_date")
    trade_count = col("trades")
    month = trunc(trade_date, "month")
    holding_window = Window.partitionBy(*HOLDING).orderBy(trade_date)
    adjacent_months = {
        "opens": lag(month).over(holding_window),
        "closes": lead(month).over(holding_window),
    }
    with_month_flags = daily_counts.withColumns(
        {
            name: (~month.eqNullSafe(adjacent)).cast("int")
            for name, adjacent in adjacent_months.items()
        }
    )

    def build_event(day: Column, *deltas: Column | int) -> Column:
        delta_columns = [
            lit(delta).cast("bigint").alias(name)
            for name, delta in zip(_COUNT_COLUMNS, deltas)
        ]
        return struct(day.alias("day"), *delta_columns)

    events = array(
        build_event(trade_date, trade_count, 0, 0),
        build_event(
            earliest_date_months_after(trade_date, windows.trigger_months),
            -trade_count,
            trade_count,
            col("opens"),
        ),
        build_event(
            lookback_expiry_date(trade_date, windows), 0, -trade_count, -col("closes")
        ),
    )
    running_window = Window.partitionBy(*HOLDING).orderBy("day")
    spans = (
        with_month_flags.select(*HOLDING, inline(events))
        .filter(col("day") <= days.last)
        .select(
            *HOLDING,
            greatest("day", lit(days.first)).alias("first_day"),
            coalesce(
                date_sub(lead("day").over(running_window), 1), lit(days.last)
            ).alias("last_day"),
            *[F.sum(name).over(running_window).alias(name) for name in _COUNT_COLUMNS],
        )
    )
    return spans.filter(
        (col("first_day") <= col("last_day")) & (col("trigger_count") > 0)
    )


def scale_trade_counts(breaches: DataFrame) -> DataFrame:
    """Scale trade counts by the number of info rows per holder and rating, and add the baseline ``usual_count``."""
    baseline = try_divide(col("lookback_count") * col("copies"), "lookback_months")
    return breaches.withColumns(
        {"trigger_count": col("trigger_count") * col("copies"), "usual_count": baseline}
    )
