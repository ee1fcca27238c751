"""Monitoring pipeline stages for a single register: segmentation, calibration and detection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemark.functions.money import to_dollars, to_scaled_ticks
from tidemark.operators import alerts, comparison, segmentation, thresholds
from tidemark.operators.valuation import value_trades
from tidemark.plans.valuer import TradeValuer
from tidemark.session import run_concurrently
from tidemark.settings import HOLDING, NO_HISTORY_INCREASE, SEGMENT_KEYS, Period
from tidemark.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class Monitor(TradeValuer):
    """Builds each stage's DataFrame from the source tables.

    Results used by several stages, such as profiles and thresholds, are computed on first use and materialized
    in the shared scratch directory. Caller-supplied segments and thresholds are used as is.
    """

    given_segments: DataFrame | None = None
    given_thresholds: DataFrame | None = None

    def using(
        self, segments: DataFrame, thresholds: DataFrame | None = None
    ) -> Monitor:
        """Return a copy of this monitor that uses the supplied segments and thresholds.

        Detection needs only each holder's ``quant_segment``. If ``thresholds`` is omitted, the monitor calibrates
        its own, which requires ``segments`` to include ``qual_segment`` too.
        """
        return replace(self, given_segments=segments, given_thresholds=thresholds)

    # Segmentation

    def profiles(self, period: Period | None = None) -> DataFrame:
        """Profile each registered holder who traded in ``period`` (default: the segmentation period)."""
        period = period or self.settings.segmentation_period

        def build_profiles() -> DataFrame:
            totals = segmentation.aggregate_holder_totals(
                self.activity(self.settings.segmentation_scenario, period)
            )
            return segmentation.profile_holders(
                segmentation.join_registered_holders(totals, self.holder_ratings())
            )

        return self._keep(build_profiles, "profiles", period)

    def segments_of(self, period: Period) -> DataFrame:
        return self._once(
            ("segments", period),
            lambda: segmentation.segment_holders(self.profiles(period)).select(
                "holder_id", *SEGMENT_KEYS
            ),
        )

    @property
    def segments(self) -> DataFrame:
        if self.given_segments is not None:
            return self.given_segments
        return self.segments_of(self.settings.segmentation_period)

    def while_segmenting(self, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Materialize a DataFrame concurrently with segmentation. It must not depend on the segments."""
        return run_concurrently(
            self.spark, lambda: self.segments, lambda: materialize(build_df(), "ahead")
        )[1]

    def rated_holders(self, rating_column: str | None = None) -> DataFrame:
        """Return monitored holders with both segment columns, one row per holder and distinct rating."""

        def build_rated_holders() -> DataFrame:
            return segmentation.attach_segments(
                self.holder_ratings(rating_column), self.segments
            )

        return self._lookup_table(
            build_rated_holders, "rated", rating_column, self.given_segments
        )

    def monitored_trades(self, period: Period) -> DataFrame:
        """Return the individual trades used in comparisons, with segments attached and amounts rounded to ticks."""
        scenario = self.settings.monitoring_scenario
        tables, _ = run_concurrently(
            self.spark,
            lambda: self.valuation_tables(scenario, period),
            lambda: self.segments,
        )

        # Join segments to the holder dimension first, so trades are joined on holder_id only once.
        tables = replace(
            tables, holders=segmentation.attach_segments(tables.holders, self.segments)
        )
        valued_trades = value_trades(self.trades(scenario, period), tables).dropna(
            subset=["fund_id", *SEGMENT_KEYS]
        )
        return valued_trades.withColumn(
            "amount_usd", to_dollars(to_scaled_ticks(col("amount_usd")))
        )

    def monitored_activity(
        self, period: Period | None = None, ledger: DataFrame | None = None
    ) -> DataFrame:
        """Return the activity to compare in ``period`` (default: the detection period), excluding null fund IDs."""
        activity = self.activity(
            self.settings.monitoring_scenario,
            period or self.settings.detection_period,
            ledger,
        )
        return activity.filter(col("fund_id").isNotNull())

    # Calibration

    def points(
        self, period: Period | None = None, keys: Sequence[str] = HOLDING
    ) -> DataFrame:
        """Compute calibration points, using every day in the period as an as-of date."""
        period, windows = (
            period or self.settings.calibration_period,
            self.settings.windows,
        )
        increases = self.while_segmenting(
            lambda: thresholds.observed_increases(
                self.monitored_activity(period), period, windows, keys, period.first
            )
        )
        return thresholds.to_calibration_points(increases, self.segments)

    @property
    def thresholds(self) -> DataFrame:
        if self.given_thresholds is not None:
            return self.given_thresholds
        return self._once(
            ("thresholds", self.given_segments),
            lambda: thresholds.calibrate(self.points(), self.settings.percentiles),
        )

    def while_calibrating(self, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Materialize a DataFrame concurrently with calibration, or just build it if thresholds were supplied."""
        if self.given_thresholds is not None:
            return build_df()
        return run_concurrently(
            self.spark,
            lambda: self.thresholds,
            lambda: materialize(build_df(), "ahead"),
        )[1]

    # Detection

    def compare(
        self,
        activity: DataFrame | None = None,
        days: Period | None = None,
        keys: Sequence[str] = HOLDING,
    ) -> DataFrame:
        """Compute window comparison spans, by default for the detection period's activity on the detection days."""
        days = days or self.settings.detection_days
        since = None
        if activity is None:
            activity = self.monitored_activity()
            since = self.settings.detection_period.first
        return comparison.compare_windows(
            activity,
            keys,
            days,
            self.settings.windows,
            NO_HISTORY_INCREASE,
            since=since,
        )

    def compare_with_full_history(self, days: Period) -> DataFrame:
        """Compute comparisons for ``days``, valuing enough history to cover every lookback window."""
        return self.compare(self.monitored_activity(self.settings.history(days)), days)

    def breaches(
        self, spans: DataFrame | None = None, keys: Sequence[str] = HOLDING
    ) -> DataFrame:
        """Return the date spans in which a group exceeded its threshold, by default for the detection days."""
        return self._above_threshold(
            lambda: comparison.find_increase_spans(
                self._or_detection(spans, keys), keys
            )
        )

    def alerts(
        self, spans: DataFrame | None = None, keys: Sequence[str] = HOLDING
    ) -> DataFrame:
        """Return one alert per distinct breaching state, by default for the detection days."""
        breaches = self._above_threshold(
            lambda: comparison.find_distinct_increases(
                self._or_detection(spans, keys), keys
            )
        )
        return breaches.select(alerts.alert_columns(keys))

    def _or_detection(self, spans: DataFrame | None, keys: Sequence[str]) -> DataFrame:
        return self.compare(keys=keys) if spans is None else spans

    def _above_threshold(self, find_increases: Callable[[], DataFrame]) -> DataFrame:
        increases = self.while_calibrating(find_increases)
        return alerts.find_breaches(
            increases, self.rated_holders(), self.thresholds, self.settings.risk_tiers
        )
