"""The three stages of a monitoring run, which pass results downstream through the output folder."""

from __future__ import annotations

from datetime import date
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.snapshots import Snapshot
from tidemark.operators.activity import as_activity
from tidemark.operators.alerts import attach_segment_thresholds
from tidemark.operators.segmentation import (
    aggregate_holder_totals,
    profile_holders,
    segment_holders,
)
from tidemark.operators.thresholds import (
    to_calibration_points,
    average_duplicate_thresholds,
    calibrate,
    observed_increases,
    pivot_thresholds,
)
from tidemark.plans.monitor import Monitor
from tidemark.session import run_concurrently
from tidemark.settings import DEFAULTS, HOLDING, Period, Scenario, Settings
from tidemark.sources.folders import Folder
from tidemark.sources.outputs import OutputStore, Manifest, metric_output_names
from tidemark.sources.scratch import materialize, scratch_folder

# Stages in execution order, mapped to the outputs they write.
STAGES = {
    "segmentation": ["profiles", "segments"],
    "calibration": metric_output_names("thresholds"),
    "detection": metric_output_names("alerts"),
}

# Each stage's dependencies: upstream outputs and settings.
_STAGE_INPUTS = {
    "segmentation": [],
    "calibration": ["segments"],
    "detection": ["segments", *metric_output_names("thresholds")],
}
_STAGE_SETTINGS = {
    "segmentation": ("segmentation_end", "segmentation_scenario"),
    "calibration": ("calibration_end", "monitoring_scenario", "windows", "percentiles"),
    "detection": (
        "detection_end",
        "detection_day_count",
        "rating_column",
        "risk_tiers",
    ),
}


class MonitoringRun:
    """Segmentation, calibration and detection for one register and output folder."""

    def __init__(self, monitor: Monitor, output: Folder) -> None:
        self.monitor = monitor
        self.settings = monitor.settings
        self.output = output
        self.outputs = OutputStore(output, monitor.settings.percentiles)
        self.stage_snapshots = {
            "segmentation": self.snapshot(
                self.settings.segmentation_scenario, self.settings.segmentation_period
            ),
            "calibration": self.snapshot(
                self.settings.monitoring_scenario, self.settings.calibration_period
            ),
        }

    def snapshot(self, scenario: Scenario, period: Period) -> Snapshot:
        return Snapshot(self.monitor, self.output, scenario, period)

    def segmentation(self) -> None:
        """Profile and segment the holders from the snapshot of the segmentation year."""
        valued_trades = self.stage_snapshots["segmentation"].ensure().read()
        totals = aggregate_holder_totals(
            as_activity(valued_trades), ["holder_id", "qual_segment"]
        )
        self.save_segments(profile_holders(materialize(totals, "profiles")))

    def calibration(self) -> None:
        """Compute thresholds from the snapshot of the calibration year, using the saved segments."""
        segments = self.outputs.read("segments")
        period = self.settings.calibration_period
        activity = as_activity(self.stage_snapshots["calibration"].ensure().read())
        keys = [*HOLDING, "qual_segment"]
        increases = observed_increases(
            activity, period, self.settings.windows, keys, since=period.first
        )
        self.save_thresholds(
            calibrate(
                to_calibration_points(increases, segments), self.settings.percentiles
            )
        )

    def detection(self) -> None:
        """Value the detection year's source trades and raise alerts using the saved segments and thresholds."""
        monitor = self.saved_monitor()
        alerts = attach_segment_thresholds(
            monitor.alerts(), monitor.thresholds, self.settings.percentiles
        )
        self.outputs.save_by_metric(
            "alerts", materialize(alerts, "alerts"), self._receipt("detection")
        )

    def run(self, stop_after: str | None = None) -> list[str]:
        """Run the stages whose outputs are missing or stale, in order, and return their names."""
        stages = list(STAGES)
        if stop_after is not None:
            stages = stages[: stages.index(stop_after) + 1]
        self.monitor.check()

        # Valuation snapshots have no stage dependencies, so build the required ones concurrently up front.
        remaining = list(dropwhile(self._is_finished, stages))
        snapshots = [
            self.stage_snapshots[stage]
            for stage in remaining
            if stage in self.stage_snapshots
        ]
        run_concurrently(
            self.monitor.spark, *[snapshot.ensure for snapshot in snapshots]
        )

        executed_stages = []
        for stage in remaining:
            if not self._is_finished(stage):
                getattr(self, stage)()
                executed_stages.append(stage)
        return executed_stages

    def prepare(self) -> MonitoringRun:
        """Write the segmentation and calibration outputs directly from the source tables, bypassing snapshots."""
        _, thresholds = run_concurrently(
            self.monitor.spark,
            lambda: self.save_segments(self.monitor.profiles()),
            lambda: self.monitor.thresholds,
        )
        self.save_thresholds(thresholds)
        return self

    def saved_monitor(self) -> Monitor:
        """Return a monitor that uses the saved segments and thresholds. Fails if any of them is missing."""
        thresholds = average_duplicate_thresholds(
            self.outputs.read_by_metric("thresholds")
        )
        return self.monitor.using(self.outputs.read("segments"), thresholds)

    def detected_until(self) -> date | None:
        """Return the end date of the saved detection run, or None if it has not completed."""
        manifests = [self.outputs.receipt(name) for name in STAGES["detection"]]
        return (
            date.fromisoformat(manifests[0]["settings"]["detection_end"])
            if all(manifests)
            else None
        )

    def save_segments(self, profiles: DataFrame) -> None:
        self.outputs.save(
            {"profiles": profiles, "segments": segment_holders(profiles)},
            self._receipt("segmentation"),
        )

    def save_thresholds(self, thresholds: DataFrame) -> None:
        self.outputs.save_by_metric(
            "thresholds", thresholds, self._receipt("calibration")
        )

    def _is_finished(self, stage: str) -> bool:
        expected_manifest = self._receipt(stage)
        return all(
            self.outputs.receipt(name) == expected_manifest for name in STAGES[stage]
        )

    def _receipt(self, stage: str) -> Manifest:
        return {
            "register": self.monitor.register.origin,
            "settings": {
                name: str(getattr(self.settings, name))
                for name in _STAGE_SETTINGS[stage]
            },
            "inputs": {
                name: self.outputs.receipt(name) for name in _STAGE_INPUTS[stage]
            },
        }


def create_scratch_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> MonitoringRun:
    """Create a run for the register in ``data_dir``, with a temporary output folder scoped to the application."""
    return MonitoringRun(
        Monitor.from_folder(spark, data_dir, settings), scratch_folder(spark, "output")
    )


def holder_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run segmentation and return each holder's saved value and volume quadrant."""
    run = create_scratch_run(spark, data_dir, settings)
    run.segmentation()
    return run.outputs.read("segments")


def segment_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run calibration and return the saved percentiles of each segment's increases."""
    run = create_scratch_run(spark, data_dir, settings)
    run_concurrently(
        spark,
        lambda: run.save_segments(run.monitor.profiles()),
        run.stage_snapshots["calibration"].ensure,
    )
    run.calibration()
    return run.outputs.read_by_metric("thresholds")


def thresholds_wide(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write both threshold files and return them pivoted to one row per segment pair."""
    thresholds = (
        create_scratch_run(spark, data_dir, settings)
        .prepare()
        .outputs.read_by_metric("thresholds")
    )
    return pivot_thresholds(thresholds, settings.percentiles)


def behaviour_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run detection and return the saved alerts for holdings whose trade value increase exceeds their threshold."""
    run = create_scratch_run(spark, data_dir, settings).prepare()
    run.detection()
    return run.outputs.read_by_metric("alerts")


def monitoring_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full pipeline, stopping after calibration and resuming in a new run, and return output counts."""
    initial_run = create_scratch_run(spark, data_dir, settings)
    initial_run.run(stop_after="calibration")
    resumed_run = MonitoringRun(
        Monitor.from_folder(spark, data_dir, settings), initial_run.output
    )
    resumed_run.run()
    return resumed_run.outputs.summary()
