"""Regression model that predicts a holding's peak trade from its lookback average and scores new trades against it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
)

from tidemark.operators.alerts import HOLDER_ATTRIBUTES, attach_holders
from tidemark.plans.monitor import Monitor
from tidemark.session import run_concurrently
from tidemark.settings import DEFAULTS, HOLDING, SEGMENT_KEYS, Period, Settings
from tidemark.sources.scratch import materialize

# A regression with fewer rows or a smaller residual standard deviation cannot give a meaningful score.
MIN_TRAINING_ROWS = 10
MIN_STDDEV = 1e-6


def select_trading_days(comparisons: DataFrame) -> DataFrame:
    """Filter to days with a positive peak and a positive lookback average, and add the log of each."""
    days = comparisons.filter((col("trigger_peak") > 0) & (col("lookback_avg") > 0))
    log_cols = [
        log("lookback_avg").alias("log_past"),
        log("trigger_peak").alias("log_peak"),
    ]
    return days.select(
        col("first_day").alias("as_of"),
        *HOLDING,
        "trigger_peak",
        "lookback_avg",
        *log_cols,
    )


def fit_segment_regressions(training: DataFrame) -> DataFrame:
    """Fit a least-squares regression per segment pair, from moments aggregated in a single scan."""
    y_col, x_col = "log_peak", "log_past"
    rss = greatest(
        regr_syy(y_col, x_col) - regr_slope(y_col, x_col) * regr_sxy(y_col, x_col),
        lit(0.0),
    )
    regressions = training.groupBy(*SEGMENT_KEYS).agg(
        regr_intercept(y_col, x_col).alias("intercept"),
        regr_slope(y_col, x_col).alias("slope"),
        sqrt(try_divide(rss, count("*") - 2)).alias("spread"),
        ((count("*") >= MIN_TRAINING_ROWS) & (F.min(x_col) < F.max(x_col))).alias(
            "determined"
        ),
    )
    return regressions.filter(col("determined") & (col("spread") >= MIN_STDDEV)).drop(
        "determined"
    )


def score_peaks(days: DataFrame, regressions: DataFrame) -> DataFrame:
    """Add ``expected_peak`` and ``surprise`` (the standardized residual); both are null if the segment has no fit."""
    prediction = col("intercept") + col("slope") * col("log_past")
    scores = {
        "expected_peak": exp(prediction),
        "surprise": (col("log_peak") - prediction) / col("spread"),
    }
    return days.join(broadcast(regressions), list(SEGMENT_KEYS), "left").withColumns(
        scores
    )


def trade_size_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit on the calibration year and score the peak trades of the detection days that come after it."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    training_period = settings.calibration_period
    scoring_period = Period(
        max(settings.detection_days.first, training_period.last + timedelta(days=1)),
        settings.detection_end,
    )
    holders, training, scoring = run_concurrently(
        spark,
        monitor.rated_holders,
        lambda: materialize(
            select_trading_days(
                monitor.compare(
                    monitor.monitored_activity(training_period), training_period
                )
            ),
            "training",
        ),
        lambda: select_trading_days(monitor.compare(days=scoring_period)),
    )
    scored = score_peaks(
        attach_holders(scoring, holders),
        fit_segment_regressions(attach_holders(training, holders)),
    )
    return scored.select(
        "as_of",
        *HOLDER_ATTRIBUTES,
        *HOLDING,
        "trigger_peak",
        "lookback_avg",
        "expected_peak",
        "surprise",
    )
