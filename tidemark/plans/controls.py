"""Control reports that reconcile the monitor with its source data and identify coverage gaps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import controls
from tidemark.operators.eligibility import count_exclusions, select_trades
from tidemark.operators.quotes import profile_series
from tidemark.operators.redemptions import find_quick_redemptions
from tidemark.plans.monitor import Monitor
from tidemark.settings import DEFAULTS, Settings
from tidemark.sources.register import Register


def exclusion_reasons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the ledger rows excluded from monitoring by each eligibility rule, per month."""
    return count_exclusions(
        Register.from_folder(spark, data_dir)["ledger"], settings.monitoring_scenario
    )


def quote_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each price and FX rate series for invalid quotes, conflicting quotes, gaps and jumps."""
    register = Register.from_folder(spark, data_dir)
    return profile_series(register["fund_prices"], register["fx_rates"])


def booking_delays(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure booking delays per month, which show how far back a daily run must look for late-arriving trades."""
    ledger = Register.from_folder(spark, data_dir).having("ledger", "booked_at")
    return controls.measure_booking_delays(
        select_trades(ledger, settings.segmentation_scenario)
    )


def window_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each calibration day's windows, their trade counts and the number missed by loading only one year."""
    trades = select_trades(
        Register.from_folder(spark, data_dir)["ledger"], settings.monitoring_scenario
    )
    calibration_period = settings.calibration_period
    return controls.count_window_trades(
        trades,
        days=calibration_period,
        loaded=calibration_period,
        windows=settings.windows,
    )


def no_history_trades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify trading days with no history by cause: new holder, new fund or dormant holding."""
    trades = select_trades(
        Register.from_folder(spark, data_dir)["ledger"], settings.monitoring_scenario
    )
    return controls.classify_missing_history(trades, settings.windows)


def quick_redemptions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    max_days: int = 7,
    share: float = 0.5,
) -> DataFrame:
    """Find purchases that are largely redeemed within ``max_days``, which trade size comparisons cannot detect."""
    trades = select_trades(
        Register.from_folder(spark, data_dir)["ledger"], settings.monitoring_scenario
    )
    return find_quick_redemptions(trades, max_days, share)


def fund_turnover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute valuation control totals by fund and month over the whole ledger."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    activity = monitor.activity(settings.segmentation_scenario, monitor.whole_period)
    return controls.roll_up_turnover(activity, monitor.holder_ratings())


def monitoring_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the detection period's trade counts and USD amounts that cannot raise an alert, by month and reason."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    build_activity = partial(
        monitor.activity, settings.monitoring_scenario, settings.detection_period
    )
    coverage_activity = monitor.while_calibrating(
        lambda: controls.aggregate_coverage_activity(build_activity())
    )
    holders = monitor.holder_ratings()
    return controls.measure_coverage(
        coverage_activity,
        holders,
        monitor.segments,
        monitor.thresholds,
        settings.risk_tiers,
    )
