"""What-if reports on how alerts change with different parameters, risk ratings or ledger versions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, when

from tidemark.operators import what_if
from tidemark.operators.activity import sum_activity
from tidemark.operators.alerts import attach_holders, find_breaches
from tidemark.operators.comparison import compare_windows, find_distinct_increases
from tidemark.operators.corrections import correct_ledger
from tidemark.operators.frames import cross_join_values, union_all
from tidemark.operators.thresholds import (
    THRESHOLD_KEYS,
    to_calibration_points,
    backtest_thresholds,
    calibrate,
    observed_increases,
    materialize_increases,
    compute_thresholds,
)
from tidemark.plans.monitor import Monitor
from tidemark.session import iter_concurrent_results, run_concurrently
from tidemark.settings import (
    DEFAULTS,
    HOLDING,
    NO_HISTORY_INCREASE,
    Period,
    Settings,
    Windows,
)
from tidemark.sources.register import Register, schemas_with_rating
from tidemark.sources.scratch import materialize

CANDIDATE_PERCENTS = (*range(50, 100, 5), 99)
CANDIDATE_WINDOWS = (Windows(1, 12), Windows(1, 6), Windows(3, 6))


def threshold_tuning(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    percents: Sequence[int] = CANDIDATE_PERCENTS,
) -> DataFrame:
    """Count alerts and alerted holders for each risk rating and candidate percentile."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    thresholds, increases = run_concurrently(
        spark,
        lambda: calibrate(monitor.points(), [percent / 100 for percent in percents]),
        lambda: materialize(
            find_distinct_increases(monitor.compare(), HOLDING), "increases"
        ),
    )
    rated_increases = attach_holders(increases, monitor.rated_holders())
    return what_if.workload_by_percentile(
        rated_increases, thresholds, list(settings.risk_tiers), percents
    )


def window_tuning(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    candidates: Sequence[Windows] = CANDIDATE_WINDOWS,
) -> DataFrame:
    """Recalibrate for each window setting and report its alert workload and overlap with the first candidate."""
    monitor = Monitor.from_folder(spark, data_dir, settings)

    def compute_increases_per_setting(
        period: Period, compute_increases: Callable[[DataFrame, Windows], DataFrame]
    ) -> DataFrame:
        """Materialize the period's daily activity once, then compute each setting's increases concurrently."""
        daily_activity = materialize(
            sum_activity(monitor.monitored_activity(period), [*HOLDING, "trade_date"]),
            "activity",
        )
        labelled_dfs = [
            what_if.add_window_setting_columns(
                compute_increases(daily_activity, windows), windows
            )
            for windows in candidates
        ]
        return union_all(
            iter_concurrent_results(
                spark, [partial(materialize, df, "increases") for df in labelled_dfs]
            )
        )

    def compute_calibration_increases(
        daily_activity: DataFrame, windows: Windows
    ) -> DataFrame:
        return observed_increases(daily_activity, settings.calibration_period, windows)

    def compute_detection_increases(
        daily_activity: DataFrame, windows: Windows
    ) -> DataFrame:
        spans = compare_windows(
            daily_activity,
            HOLDING,
            settings.detection_days,
            windows,
            NO_HISTORY_INCREASE,
        )
        return find_distinct_increases(spans, HOLDING)

    segments, calibration_increases, detection_increases = run_concurrently(
        spark,
        lambda: monitor.segments,
        lambda: compute_increases_per_setting(
            settings.calibration_period, compute_calibration_increases
        ),
        lambda: compute_increases_per_setting(
            settings.detection_period, compute_detection_increases
        ),
    )
    group_keys = [*what_if.WINDOW_SETTING_COLUMNS, *THRESHOLD_KEYS]
    points = materialize_increases(
        to_calibration_points(calibration_increases, segments), group_keys
    )
    thresholds = compute_thresholds(points, settings.percentiles, group_keys)
    alerts = find_breaches(
        detection_increases,
        monitor.rated_holders(),
        thresholds,
        settings.risk_tiers,
        group_keys,
    )
    return what_if.workload_by_setting(points, alerts, candidates)


def threshold_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the thresholds against the monitored year's increases to measure drift per segment."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    thresholds, backtest_points = run_concurrently(
        spark,
        lambda: monitor.thresholds,
        lambda: materialize_increases(monitor.points(settings.monitored_year)),
    )
    return backtest_thresholds(thresholds, backtest_points, settings.percentiles)


def correction_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which holdings gain, keep or lose alerts in the monitored year after corrections are applied."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    period = settings.monitored_year
    keys = [*HOLDING, "view"]
    corrected_ledger = correct_ledger(
        monitor.register["ledger"], monitor.register["corrections"]
    )
    activity = monitor.monitored_activity(
        settings.history(period), what_if.build_ledger_views(corrected_ledger)
    )
    spans = monitor.compare(what_if.build_activity_views(activity), period, keys)
    return what_if.compare_correction_views(monitor.alerts(spans, keys))


def late_booking_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find delayed, missed or spurious breaches caused by late bookings, using a point-in-time replay of each day."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    monitor.register.having("ledger", "booked_at")
    keys = [*HOLDING, "view"]
    activity = cross_join_values(monitor.monitored_activity(), view=("full", "live"))
    visible_from = when(col("view") == "live", to_date("booked_at"))
    spans = compare_windows(
        activity,
        keys,
        settings.detection_days,
        settings.windows,
        NO_HISTORY_INCREASE,
        visible_from,
    )
    return what_if.compare_booking_views(monitor.breaches(spans, keys))


def rating_change_impact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    proposed_column: str = "proposed_rating",
) -> DataFrame:
    """Compare each holder's alerts under the current risk rating and under ``proposed_column`` of holder_info."""
    schemas = schemas_with_rating(settings.rating_column, proposed_column)
    monitor = Monitor(Register.from_folder(spark, data_dir, schemas), settings)
    increases = monitor.while_calibrating(
        lambda: find_distinct_increases(monitor.compare(), HOLDING)
    )
    rating_columns = {"current": settings.rating_column, "proposed": proposed_column}
    holders = union_all(
        monitor.rated_holders(name).withColumn("view", lit(view))
        for view, name in rating_columns.items()
    )
    return what_if.compare_rating_views(
        find_breaches(increases, holders, monitor.thresholds, settings.risk_tiers)
    )
