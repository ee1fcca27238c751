"""Trade frequency calibration and detection, with separately stored thresholds and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.alerts import find_breaches
from tidemark.operators.frequency import find_frequency_increases, scale_trade_counts
from tidemark.operators.thresholds import (
    to_calibration_points,
    materialize_increases,
    compute_thresholds,
)
from tidemark.plans.monitor import Monitor
from tidemark.settings import DEFAULTS, NO_HISTORY_INCREASE, SEGMENT_KEYS, Settings
from tidemark.sources.csv_files import read_csv, write_csv
from tidemark.sources.folders import Folder
from tidemark.sources.schemas import FREQUENCY_ALERTS_SCHEMA, THRESHOLDS_SCHEMA
from tidemark.sources.scratch import scratch_folder


def calibrate_frequency(monitor: Monitor, folder: Folder) -> None:
    """Write per-segment percentiles of trade count increases to ``folder/thresholds``."""
    settings = monitor.settings
    period = monitor.settings.calibration_period
    increases = monitor.while_segmenting(
        lambda: find_frequency_increases(
            monitor.monitored_activity(period), period, settings.windows, no_history=0.0
        )
    )
    points = materialize_increases(
        to_calibration_points(increases, monitor.segments), SEGMENT_KEYS
    )
    write_csv(
        compute_thresholds(points, settings.percentiles, SEGMENT_KEYS).select(
            *THRESHOLDS_SCHEMA
        ),
        f"{folder}/thresholds",
    )


def detect_frequency(monitor: Monitor, folder: Folder) -> DataFrame:
    """Write holdings that breach the saved frequency thresholds to ``folder/alerts`` and return them."""
    if not (folder / "thresholds").contains("_SUCCESS"):
        raise FileNotFoundError(
            f"{folder}/thresholds is missing or unfinished; calibrate first"
        )
    settings = monitor.settings
    thresholds = read_csv(monitor.spark, f"{folder}/thresholds", THRESHOLDS_SCHEMA)
    activity = monitor.monitored_activity()
    increases = find_frequency_increases(
        activity, settings.detection_days, settings.windows, NO_HISTORY_INCREASE
    )
    breaches = find_breaches(
        increases,
        monitor.rated_holders(),
        thresholds,
        settings.risk_tiers,
        SEGMENT_KEYS,
    )
    write_csv(
        scale_trade_counts(breaches).select(*FREQUENCY_ALERTS_SCHEMA),
        f"{folder}/alerts",
    )
    return read_csv(monitor.spark, f"{folder}/alerts", FREQUENCY_ALERTS_SCHEMA)


def frequency_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return holdings whose trade count increase exceeds their threshold, e.g. when a large trade is split up."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    folder = scratch_folder(spark, "frequency")
    calibrate_frequency(monitor, folder)
    return detect_frequency(monitor, folder)
