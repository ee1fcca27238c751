"""Control reports: monitoring inputs, coverage gaps and reconciliation totals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    get,
    greatest,
    grouping_id,
    lag,
    last_day,
    least,
    lit,
    to_date,
    when,
)

from tidemark.functions.dates import (
    explode_date_range,
    lookback_expiry_date,
    lookback_end,
    lookback_start,
    month_key,
    in_period,
)
from tidemark.functions.money import ExactSum, to_dollars
from tidemark.operators.activity import scale_activity, sum_activity
from tidemark.operators.frames import build_date_spine
from tidemark.operators.joins import lookup
from tidemark.operators.quantiles import lower_position
from tidemark.settings import (
    HOLDING,
    PURCHASE,
    REDEMPTION,
    SEGMENT_KEYS,
    TRANSFER,
    Period,
    Windows,
)
from tidemark.sources.scratch import materialize

DELAY_PERCENTS = (50, 95, 99)


def _sum_where(condition: Column, column: str) -> Column:
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def measure_booking_delays(trades: DataFrame) -> DataFrame:
    """Return late-booking counts and delay statistics, in days, for each trade month.

    Delays are whole days, so exact percentiles are computed from a histogram bounded in size by the date range.
    """
    booking_date = to_date("booked_at")
    delay = col("delay")
    histogram = trades.groupBy(
        month_key("trade_date").alias("trade_month"),
        datediff(booking_date, "trade_date").alias("delay"),
    ).agg(
        count("*").alias("trades"),
        count_if(booking_date > last_day("trade_date")).alias("after_month_end"),
    )

    month_window = Window.partitionBy("trade_month")
    timed_count = F.sum(when(delay.isNotNull(), col("trades")))
    cumulative = histogram.withColumns(
        {
            "timed": timed_count.over(month_window),
            "so_far": timed_count.over(month_window.orderBy("delay")),
        }
    )

    def delay_percentile(percent: int) -> Column:
        return F.min(
            when(
                col("so_far") > lower_position(lit(percent / 100), col("timed")), delay
            )
        )

    return cumulative.groupBy("trade_month").agg(
        F.sum("trades").alias("trade_count"),
        _sum_where(delay.isNull(), "trades").alias("untimed_count"),
        _sum_where(delay > 0, "trades").alias("late_count"),
        F.sum("after_month_end").alias("after_month_end_count"),
        *[
            delay_percentile(percent).alias(f"delay_p{percent}")
            for percent in DELAY_PERCENTS
        ],
        F.max(delay).alias("delay_max"),
    )


def count_window_trades(
    trades: DataFrame, days: Period, loaded: Period, windows: Windows
) -> DataFrame:
    """Return the window bounds and trade counts for each as-of date.

    Lookback trades dated before the ``loaded`` period are counted separately.
    """
    trade_date = col("trade_date")
    daily_counts = (
        trades.filter(in_period("trade_date", windows.reach(days)))
        .groupBy("trade_date")
        .count()
    )
    expiry_date = lookback_expiry_date(trade_date, windows)
    as_of_dates = explode_date_range(
        greatest(trade_date, lit(days.first)),
        least(date_sub(expiry_date, 1), lit(days.last)),
    )
    in_lookback = trade_date <= lookback_end("as_of", windows)
    conditions = {
        "trigger_trades": ~in_lookback,
        "lookback_trades": in_lookback & (trade_date >= loaded.first),
        "cut_off_trades": in_lookback & (trade_date < loaded.first),
    }
    counts = (
        daily_counts.withColumn("as_of", as_of_dates)
        .groupBy("as_of")
        .agg(
            *[
                _sum_where(condition, "count").alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    bounds = build_date_spine(trades.sparkSession, days, "as_of").withColumns(
        {
            "trigger_start": date_add(lookback_end("as_of", windows), 1),
            "lookback_start": lookback_start("as_of", windows),
            "lookback_end": lookback_end("as_of", windows),
        }
    )
    return bounds.join(counts, "as_of", "left").fillna(0, list(conditions))


def classify_missing_history(trades: DataFrame, windows: Windows) -> DataFrame:
    """Return the trade dates on which a holding has no earlier trade in either window, classified by ``kind``."""
    daily_counts = (
        trades.dropna(subset=list(HOLDING))
        .groupBy(*HOLDING, "trade_date")
        .agg(count("*").alias("trade_count"))
    )
    previous_date = col("previous_date")
    holding_window = Window.partitionBy(*HOLDING).orderBy("trade_date")
    with_previous = daily_counts.withColumn(
        "previous_date", lag("trade_date").over(holding_window)
    )
    without_history = materialize(
        with_previous.filter(
            previous_date.isNull()
            | (previous_date < lookback_start("trade_date", windows))
        ),
        "starts",
    )

    # A nominee may trade in every fund, so find its first date with an aggregation to avoid a skewed window.
    first_trade_dates = without_history.groupBy("holder_id").agg(
        F.min("trade_date").alias("first_day")
    )
    kind = (
        when(previous_date.isNotNull(), "dormant")
        .when(col("first_day") < col("trade_date"), "new_fund")
        .otherwise("new_holder")
    )
    joined = lookup(without_history, first_trade_dates, ["holder_id"])
    return joined.select(
        *HOLDING, "trade_date", kind.alias("kind"), "previous_date", "trade_count"
    )


def roll_up_turnover(activity: DataFrame, holder_ratings: DataFrame) -> DataFrame:
    """Aggregate trade counts, holder counts and USD totals by type at fund-month, fund, month and overall grain."""
    group_keys = [*HOLDING, month_key("trade_date").alias("trade_month"), "txn_type"]
    duplicate_holders = (
        holder_ratings.groupBy("holder_id")
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 1)
    )
    monthly_activity = lookup(
        sum_activity(activity.dropna(subset="fund_id"), group_keys),
        duplicate_holders,
        ["holder_id"],
    )

    def sum_by_type(signs: Mapping[str, int]) -> Column:
        def signed_sum(part: Column) -> Column:
            cases = [
                when(col("txn_type") == txn_type, part if sign > 0 else -part)
                for txn_type, sign in signs.items()
            ]
            return F.sum(coalesce(*cases))

        return ExactSum.held_in(monthly_activity).map(signed_sum).scaled()

    totals = {
        "purchases_usd": sum_by_type({PURCHASE: 1}),
        "redemptions_usd": sum_by_type({REDEMPTION: 1}),
        "transfers_usd": sum_by_type({TRANSFER: 1}),
        "net_usd": sum_by_type({PURCHASE: 1, REDEMPTION: -1}),
    }
    grains = array(*map(lit, ("fund_month", "fund", "month", "total")))
    cube = (
        scale_activity(monthly_activity, "copies")
        .cube("fund_id", "trade_month")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("trade_count").alias("trade_count"),
            F.sum(col("trade_count") - col("valued_count")).alias("unvalued_count"),
            count_distinct("holder_id").alias("holder_count"),
            *[to_dollars(total).alias(name) for name, total in totals.items()],
        )
    )
    return cube.fillna("all", ["fund_id", "trade_month"]).select(
        "grain",
        "fund_id",
        "trade_month",
        "trade_count",
        "unvalued_count",
        "holder_count",
        *totals,
    )


def aggregate_coverage_activity(activity: DataFrame) -> DataFrame:
    """Sum trade counts and gross USD per holder and month, split by whether the fund or USD amount is null."""
    return activity.groupBy(
        "holder_id",
        month_key("trade_date").alias("trade_month"),
        col("fund_id").isNull().alias("no_fund"),
        col("amount_usd").isNull().alias("unvalued"),
    ).agg(
        F.sum("trade_count").alias("trades"),
        F.sum(F.abs("amount_usd") * col("trade_count")).alias("gross"),
    )


def measure_coverage(
    monthly_activity: DataFrame,
    holder_ratings: DataFrame,
    segments: DataFrame,
    thresholds: DataFrame,
    ratings: Iterable[str],
) -> DataFrame:
    """Sum trade counts and gross USD per month and ``status``: monitored, or the first exclusion reason."""
    calibrated_segments = (
        thresholds.select(*SEGMENT_KEYS).distinct().withColumn("calibrated", lit(True))
    )
    holders = holder_ratings.join(
        segments.select("holder_id", "quant_segment"), "holder_id", "left"
    )
    holders = holders.join(broadcast(calibrated_segments), list(SEGMENT_KEYS), "left")
    status = (
        when(col("qual_segment").isNull(), "unknown_holder")
        .when(col("no_fund"), "no_fund")
        .when(col("quant_segment").isNull(), "unsegmented")
        .when(~col("risk_rating").isin(*ratings), "unrated")
        .when(col("calibrated").isNull(), "no_threshold")
        .when(col("unvalued"), "unvalued")
        .otherwise("monitored")
    )
    copies = coalesce("copies", lit(1))
    status_totals = (
        lookup(monthly_activity, holders, ["holder_id"])
        .groupBy("trade_month", status.alias("status"))
        .agg(
            F.sum(col("trades") * copies).alias("trade_count"),
            count_distinct("holder_id").alias("holder_count"),
            coalesce(F.sum(col("gross") * copies), lit(0.0)).alias("gross_usd"),
        )
    )
    month_total = F.sum("trade_count").over(Window.partitionBy("trade_month"))
    return status_totals.withColumn("trade_share", col("trade_count") / month_total)
