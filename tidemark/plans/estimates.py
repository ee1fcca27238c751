"""Approximate reports with stated error bounds, and confidence intervals for the thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from tidemark.functions.dates import month_key
from tidemark.operators.eligibility import select_trades
from tidemark.operators.estimates import bootstrap_thresholds, estimate_active_holders
from tidemark.operators.quantiles import estimated_quantiles
from tidemark.operators.thresholds import THRESHOLD_KEYS, estimate_thresholds
from tidemark.plans.monitor import Monitor
from tidemark.settings import DEFAULTS, SEGMENT_KEYS, Settings
from tidemark.sources.register import Register


def approx_thresholds(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate thresholds within ``rank_error`` directly from the calibration points, for fast recalibration."""
    points = Monitor.from_folder(spark, data_dir, settings).points()
    estimates = estimate_thresholds(points, settings.percentiles, rank_error)
    return estimates.select(*THRESHOLD_KEYS, "percentile", "point_count", "threshold")


def approx_active_holders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each fund's distinct active holders (the monitored population) per month and trailing year."""
    ledger = Register.from_folder(spark, data_dir)["ledger"]
    return estimate_active_holders(select_trades(ledger, settings.monitoring_scenario))


def approx_trade_sizes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate trade size percentiles per segment, monthly and overall. Drift signals a need to recalibrate."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    group_keys = [*SEGMENT_KEYS, "trade_month"]
    month_buckets = explode(array(month_key("trade_date"), lit("all")))
    trades = monitor.monitored_trades(monitor.whole_period).withColumn(
        "trade_month", month_buckets
    )
    size_quantiles = estimated_quantiles(
        trades, group_keys, "amount_usd", settings.percentiles, rank_error
    )
    return size_quantiles.select(
        *group_keys,
        "percentile",
        col("value_count").alias("trade_count"),
        col("quantile").alias("amount_usd"),
    )


def threshold_confidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each threshold to identify segments with insufficient data."""
    return bootstrap_thresholds(
        Monitor.from_folder(spark, data_dir, settings).points(), settings.percentiles
    )
