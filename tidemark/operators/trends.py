"""Detect gradual upward trends in trade size. These trigger no alert because the lookback baseline also rises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    get,
    month,
    shiftright,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    year,
)

from tidemark.functions.money import ExactSum
from tidemark.operators.activity import sum_activity
from tidemark.settings import HOLDING


def compute_monthly_means(activity: DataFrame) -> DataFrame:
    """Return ``levels`` per holding: a sorted array of each ``month`` with positive amounts and its exact ``mean``."""
    month_index = (year("trade_date") * 12 + month("trade_date")).alias("month")
    monthly_totals = sum_activity(
        activity.filter(col("peak") > 0), [*HOLDING, month_index]
    )
    monthly_mean = struct(
        "month",
        ExactSum.held_in(monthly_totals).mean(col("valued_count")).alias("mean"),
    )
    return monthly_totals.groupBy(*HOLDING).agg(
        sort_array(collect_list(monthly_mean)).alias("levels")
    )


def score_trends(
    holdings: DataFrame, min_months: int, score_threshold: float
) -> DataFrame:
    """Compute the Mann-Kendall score and median monthly growth for holdings with at least ``min_months`` of data.

    Both use all pairs of a holding's months, so they are robust to a single outlier month. The date range bounds
    the number of pairs.
    """
    if min_months < 2:
        raise ValueError("a trend needs at least two months")

    def compare_with_earlier_months(later: Column, index: Column) -> Column:
        def compare_pair(earlier: Column) -> Column:
            growth = F.pow(
                later["mean"] / earlier["mean"], 1 / (later["month"] - earlier["month"])
            )
            return struct(
                signum(later["mean"] - earlier["mean"]).alias("sign"),
                growth.alias("growth"),
            )

        return transform(F.slice("levels", 1, index), compare_pair)

    def count_pairs(sign: int) -> Column:
        return size(F.filter("pairs.sign", lambda x: x == sign)).cast("bigint")

    n_months = size("levels").cast("bigint")
    paired = holdings.filter(n_months >= min_months).withColumn(
        "pairs", flatten(transform("levels", compare_with_earlier_months))
    )
    counts = paired.withColumns(
        {
            "month_count": n_months,
            "rising_pairs": count_pairs(1),
            "falling_pairs": count_pairs(-1),
        }
    )
    score = (col("rising_pairs") - col("falling_pairs")) / sqrt(
        n_months * (n_months - 1) * (2 * n_months + 5) / 18
    )
    return counts.select(
        *HOLDING,
        "month_count",
        "rising_pairs",
        "falling_pairs",
        score.alias("trend_score"),
        get(sort_array("pairs.growth"), shiftright(size("pairs") - 1, 1)).alias(
            "monthly_growth"
        ),
        (score > score_threshold).alias("creeping"),
    )
