"""Segment history (SCD Type 2) and versioned thresholds, updated periodically, e.g. at quarter ends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tidemark.operators.segmentation import update_segment_history
from tidemark.operators.thresholds import THRESHOLD_KEYS, calibrate
from tidemark.plans.monitor import Monitor
from tidemark.session import iter_concurrent_results
from tidemark.settings import Period
from tidemark.sources.folders import Folder
from tidemark.sources.scratch import scratch_folder
from tidemark.sources.stored_table import Step, StoredTable

QUARTER_ENDS = (
    date(2016, 12, 31),
    date(2017, 3, 31),
    date(2017, 6, 30),
    date(2017, 9, 30),
    date(2017, 12, 31),
)

_OPEN_PARTITION = "open"


def extend_segment_history(
    monitor: Monitor, folder: Folder, run_dates: Sequence[date]
) -> DataFrame:
    """Segment holders on each run date's trailing year and merge the results into the history in date order.

    The table is partitioned by ``valid_to``, so a merge reads and rewrites only the open rows.
    Dates on or before the last merged date are skipped.
    """
    table = StoredTable(
        folder, coalesce(col("valid_to").cast("string"), lit(_OPEN_PARTITION))
    )
    idempotency_keys = {
        day: Step("segmented", day.toordinal()) for day in sorted(run_dates)
    }
    pending = [day for day, key in idempotency_keys.items() if not table.has_taken(key)]
    results = iter_concurrent_results(
        monitor.spark,
        [partial(monitor.segments_of, Period.year_ending(day)) for day in pending],
    )
    for day, segments in zip(pending, results):
        open_rows = (
            table.read([_OPEN_PARTITION])
            if table.exists()
            else _empty_history(segments)
        )
        table.replace(
            [_OPEN_PARTITION],
            update_segment_history(open_rows, segments, lit(day)),
            idempotency_keys[day],
        )
    return table.read()


def _empty_history(segments: DataFrame) -> DataFrame:
    validity_columns = [
        lit(None).cast("date").alias(name) for name in ("valid_from", "valid_to")
    ]
    return segments.select("holder_id", *validity_columns, "quant_segment").filter(
        lit(False)
    )


def write_threshold_versions(
    monitor: Monitor, folder: Folder, version_dates: Sequence[date]
) -> DataFrame:
    """Segment and calibrate on each date's trailing year. Each version overwrites only its own partition."""
    table = StoredTable(folder, col("version_date").cast("string"))

    def build_version(day: date) -> DataFrame:
        year = Period.year_ending(day)
        thresholds = calibrate(
            monitor.using(monitor.segments_of(year)).points(year),
            monitor.settings.percentiles,
        )
        return thresholds.select(
            lit(day).alias("version_date"),
            *THRESHOLD_KEYS,
            "percentile",
            "point_count",
            "threshold",
        )

    for day, version_df in zip(
        version_dates,
        iter_concurrent_results(
            monitor.spark, [partial(build_version, day) for day in version_dates]
        ),
    ):
        table.replace([day.isoformat()], version_df)
    return table.read()


def segment_history(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Return each holder's segment history, resegmenting on every run date (quarter ends by default)."""
    return extend_segment_history(
        Monitor.from_folder(spark, data_dir),
        scratch_folder(spark, "history"),
        run_dates,
    )


def rolling_thresholds(
    spark: SparkSession, data_dir: str, version_dates: Sequence[date] = QUARTER_ENDS[1:]
) -> DataFrame:
    """Return thresholds per version date (quarter ends by default), each from its own trailing year and segments."""
    monitor = Monitor.from_folder(spark, data_dir)
    return write_threshold_versions(
        monitor, scratch_folder(spark, "history"), version_dates
    )
