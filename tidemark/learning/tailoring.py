"""Per-holding thresholds, as an alternative to one set for each of the eight segments.

A holder with consistent trade sizes should get a lower threshold than one with volatile trade sizes. The
model is an additive quantile regression on the log increase, fitted stagewise: each term is the quantile
of the previous terms' residuals, grouped by a subset of the features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    inline,
    lag,
    lit,
    log,
    percentile_approx,
    sort_array,
    try_divide,
    when,
    zip_with,
)

from tidemark.functions.money import ExactSum
from tidemark.operators.activity import sum_activity
from tidemark.operators.frames import cross_join_values
from tidemark.operators.joins import lookup
from tidemark.operators.thresholds import observed_increases
from tidemark.plans.monitor import Monitor
from tidemark.settings import DEFAULTS, HOLDING, METRICS, SEGMENT_KEYS, Settings
from tidemark.sources.scratch import materialize

# Volatility is the mean absolute change (step) in log trade size between consecutive trading days. Steps are
# capped at 1 so that a single spike, which is what we want to detect, does not make a holder look volatile.
# The mean is smoothed with a prior of a few medium-sized steps, which observed data soon outweighs.
_PRIOR_STEPS, _PRIOR_STEP_SIZE = 4, 0.5
_VOLATILITY_EDGES = (0.25, 0.4, 0.5, 0.6, 0.7)
_TRADING_DAY_EDGES = (5, 10)
_FEATURES = ("volatility_band", "frequency_band")

# The last term recalibrates the fraction of points above each threshold, which the shrunk feature term shifts.
_TERM_KEYS = (
    ("metric",),
    ("metric", *SEGMENT_KEYS),
    ("metric", *_FEATURES),
    ("metric",),
)

# Features come from the same trades as the calibration points, so they fit them better than next year's data.
# To limit overfitting, their term is halved, and shrunk further in groups with few points above the percentile.
_FEATURE_WEIGHT = 0.5
_CREDIBLE_TAIL_POINTS = 5


def build_trading_features(daily_activity: DataFrame) -> DataFrame:
    """Return each holding's trading frequency band and its holder's trade size volatility band."""
    log_size = log(
        try_divide(ExactSum.held_in(daily_activity).scaled(), "valued_count")
    )
    abs_change = F.abs(
        log_size
        - lag(log_size).over(Window.partitionBy(*HOLDING).orderBy("trade_date"))
    )
    holdings = (
        daily_activity.withColumn(
            "step", when(abs_change > 1, 1.0).otherwise(abs_change)
        )
        .groupBy(*HOLDING)
        .agg(
            count("*").alias("days"),
            count("step").alias("steps"),
            F.sum("step").alias("distance"),
        )
    )
    total_change = (
        coalesce(F.sum("distance"), lit(0.0)) + _PRIOR_STEPS * _PRIOR_STEP_SIZE
    )
    holders = holdings.groupBy("holder_id").agg(
        (total_change / (F.sum("steps") + _PRIOR_STEPS)).alias("volatility")
    )
    return lookup(holdings, holders, ["holder_id"], "inner").select(
        *HOLDING,
        _bucketize("volatility", _VOLATILITY_EDGES).alias("volatility_band"),
        _bucketize("days", _TRADING_DAY_EDGES).alias("frequency_band"),
    )


def _bucketize(col_name: str, edges: Sequence[float]) -> Column:
    return sum((col(col_name) > edge).cast("int") for edge in edges)


def fit_holding_thresholds(
    points: DataFrame, holdings: DataFrame, percentiles: Sequence[float]
) -> DataFrame:
    """Fit a threshold per holding, percentile and metric, skipping metrics with no calibration points.

    ``holdings`` must include the segment and feature columns. Each term takes one scan of the materialized
    points and aggregates them into at most 36 groups, which are then broadcast.
    """
    quantiles = sorted(percentiles)
    targets = points.select("metric", *HOLDING, log("increase").alias("target"))
    zeros = array_repeat(lit(0.0), len(quantiles))
    training = materialize(
        targets.join(holdings, list(HOLDING)).drop(*HOLDING), "training"
    ).withColumn("fit", zeros)
    predictions = cross_join_values(holdings, metric=METRICS).withColumn("fit", zeros)
    for index, keys in enumerate(_TERM_KEYS):
        term = materialize(_fit_term(training, keys, quantiles), "term")
        how = "left" if index else "inner"
        training, predictions = (
            _add_term(df, term, keys, how) for df in (training, predictions)
        )

    # Quantiles are fitted independently, so sort them to fix occasional quantile crossing.
    pairs = arrays_zip(
        array(*map(lit, quantiles)).alias("percentile"),
        sort_array("fit").alias("log_threshold"),
    )
    by_percentile = predictions.select(*HOLDING, "metric", inline(pairs))
    return by_percentile.withColumn("threshold", exp("log_threshold")).drop(
        "log_threshold"
    )


def _fit_term(
    training: DataFrame, keys: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    offsets = []
    for index, quantile in enumerate(quantiles):
        offset = percentile_approx(col("target") - col("fit")[index], quantile)
        if set(_FEATURES) <= set(keys):
            tail_points = count("*") * (1 - quantile)
            offset = (
                offset
                * _FEATURE_WEIGHT
                * tail_points
                / (tail_points + _CREDIBLE_TAIL_POINTS)
            )
        offsets.append(offset)
    return training.groupBy(*keys).agg(array(*offsets).alias("offsets"))


def _add_term(
    rows: DataFrame, term: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    new_fit = zip_with("fit", "offsets", lambda fit, offset: fit + offset)
    return (
        rows.join(broadcast(term), list(keys), how)
        .withColumn("fit", coalesce(new_fit, "fit"))
        .drop("offsets")
    )


def tailored_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit thresholds for every holding monitored in the calibration year, using only that year's data."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    period = settings.calibration_period
    daily_activity = monitor.while_segmenting(
        lambda: sum_activity(
            monitor.monitored_activity(period), [*HOLDING, "trade_date"]
        )
    )
    holdings = materialize(
        lookup(
            build_trading_features(daily_activity),
            monitor.segments,
            ["holder_id"],
            "inner",
        ),
        "traits",
    )
    return fit_holding_thresholds(
        observed_increases(daily_activity, period, settings.windows),
        holdings,
        settings.percentiles,
    )
