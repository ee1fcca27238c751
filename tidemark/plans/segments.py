"""Reports on holder profiles and segments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.segmentation import (
    count_segment_transitions,
    segment_holders,
    summarise_peers,
)
from tidemark.operators.trimming import segment_against_trimmed_means
from tidemark.plans.monitor import Monitor
from tidemark.session import run_concurrently
from tidemark.settings import DEFAULTS, Settings
from tidemark.sources.schemas import PROFILES_SCHEMA


def holder_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each holder's annual USD total, trade count, trading days and the daily averages used for segmentation."""
    return (
        Monitor.from_folder(spark, data_dir, settings)
        .profiles()
        .select(*PROFILES_SCHEMA)
    )


def peer_means(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the segmentation cut-offs for individual and corporate holders, with counts at or above each."""
    return summarise_peers(
        segment_holders(Monitor.from_folder(spark, data_dir, settings).profiles())
    )


def segment_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count holder transitions between segments from the calibration year to the segmentation year."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    periods = (settings.calibration_period, settings.segmentation_period)
    return count_segment_transitions(
        *run_concurrently(
            spark, *[partial(monitor.segments_of, period) for period in periods]
        )
    )


def trimmed_peer_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Segment holders against trimmed peer means, which exclude outliers such as nominee accounts."""
    return segment_against_trimmed_means(
        Monitor.from_folder(spark, data_dir, settings).profiles()
    )
