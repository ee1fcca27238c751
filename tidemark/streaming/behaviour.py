"""Streaming jobs that update daily activity, segments and alerts as trades arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    datediff,
    lit,
    when,
)

from tidemark.functions.dates import day_literal, week_key
from tidemark.functions.money import ExactSum, to_dollars
from tidemark.operators import segmentation
from tidemark.operators.activity import scale_activity, sum_activity, drop_unused_limbs
from tidemark.operators.alerts import attach_holders
from tidemark.operators.comparison import prepare_daily_activity
from tidemark.operators.joins import lookup
from tidemark.plans.monitor import Monitor
from tidemark.settings import HOLDING, SEGMENT_KEYS, Period
from tidemark.sources.folders import Folder
from tidemark.sources.schemas import PROFILES_SCHEMA
from tidemark.sources.scratch import materialized
from tidemark.sources.stored_table import Step, StoredTable
from tidemark.streaming.feeds import FeedJob, upsert

_HOLDING_DAY_KEYS = (*HOLDING, "trade_date")


class DailyActivityStream(FeedJob):
    """Maintains the trade count, total and peak amount per holding, risk rating and trade date.

    The state holds exact aggregates per holding and day. Each batch rewrites only the affected weekly partitions.
    """

    def __init__(self, monitor: Monitor, folder: Folder, period: Period) -> None:
        super().__init__(folder)
        self.monitor = monitor.for_batches()
        self.period = period
        self.holders = self.monitor.rated_holders()
        self.days = StoredTable(folder / "activity", week_key("trade_date"))

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return sum_activity(
            self.monitor.monitored_activity(self.period, stream_df), _HOLDING_DAY_KEYS
        )

    def publish(self, changes_df: DataFrame, idempotency_key: Step) -> None:
        rated_df = scale_activity(
            attach_holders(drop_unused_limbs(changes_df), self.holders), "copies"
        )
        total = when(col("valued_count") > 0, ExactSum.held_in(rated_df).scaled())
        amount_exprs = [
            to_dollars(total).alias("total_usd"),
            to_dollars(col("peak")).alias("peak_usd"),
        ]
        daily_df = rated_df.select(
            *HOLDING,
            "risk_rating",
            "trade_date",
            "trade_count",
            "valued_count",
            *amount_exprs,
        )
        upsert(self.days, daily_df, _HOLDING_DAY_KEYS, idempotency_key)

    def read(self) -> DataFrame:
        return self.days.read()


class SegmentsStream(FeedJob):
    """Maintains holder profiles and segments for the segmentation period.

    The state holds each holder's totals and a bitmap with one bit per day of the period to count distinct trade days.
    Any trade shifts the peer means and can change any holder's segment, so each batch overwrites all segments.
    """

    def __init__(self, monitor: Monitor, folder: Folder) -> None:
        super().__init__(folder)
        self.monitor = monitor.for_batches()
        self.profiles = StoredTable(folder / "profiles")
        self.segments = StoredTable(folder / "segments")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        scenario = self.monitor.settings.segmentation_scenario
        period = self.monitor.settings.segmentation_period
        activity_df = self.monitor.activity(scenario, period, stream_df)
        trade_days = _count_distinct_days("trade_date", period).alias("trade_days")
        return activity_df.groupBy("holder_id").agg(
            *segmentation.total_agg_exprs(activity_df), trade_days
        )

    def publish(self, changes_df: DataFrame, idempotency_key: Step) -> None:
        totals_df = segmentation.join_registered_holders(
            changes_df, self.monitor.holder_ratings()
        )
        upsert(
            self.profiles,
            segmentation.profile_holders(totals_df),
            ["holder_id"],
            idempotency_key,
        )
        segmented_df = segmentation.segment_holders(
            drop_unused_limbs(self.profiles.read())
        )
        metric_columns = [
            name for name in PROFILES_SCHEMA if name not in ("holder_id", *SEGMENT_KEYS)
        ]
        self.segments.overwrite(
            segmented_df.select("holder_id", *SEGMENT_KEYS, *metric_columns),
            idempotency_key,
        )

    def read(self) -> DataFrame:
        return self.segments.read()


def _count_distinct_days(date_column: str, period: Period) -> Column:
    """Count distinct days in ``period`` using a bitmap, since streaming does not support distinct aggregations."""
    offset = datediff(date_column, day_literal(period.first))
    mask = call_function("shiftleft", lit(1).cast("bigint"), offset % 64)
    words = [
        when(offset.between(start, start + 63), mask).otherwise(0)
        for start in range(0, period.day_count, 64)
    ]
    return sum(bit_count(bit_or(word)) for word in words).cast("bigint")


class AlertsStream(FeedJob):
    """Maintains alerts for the detection days from all trades so far, using the monitor's segments and thresholds.

    The state holds each holding's activity only at the date granularity the detection windows need: about 60 dates
    by default, however long the stream runs. A late trade can add, update or retract alerts only for its own holding,
    so each batch filters the stored activity to its holdings, reruns the comparison and replaces their alerts.
    """

    def __init__(self, monitor: Monitor, folder: Folder) -> None:
        super().__init__(folder)
        self.monitor = monitor.for_batches()
        self.activity = StoredTable(folder / "activity", week_key("trade_date"))
        self.alerts = StoredTable(folder / "alerts")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        activity_df = self.monitor.monitored_activity(ledger=stream_df)
        settings = self.monitor.settings
        return prepare_daily_activity(
            activity_df, HOLDING, settings.detection_days, settings.windows
        )

    def publish(self, changes_df: DataFrame, idempotency_key: Step) -> None:
        upsert(self.activity, changes_df, _HOLDING_DAY_KEYS, idempotency_key)
        holdings_df = changes_df.select(*HOLDING)
        with materialized(
            lookup(self.activity.read(), holdings_df, HOLDING, "semi"), "activity"
        ) as activity_df:
            alerts_df = self.monitor.alerts(
                self.monitor.compare(drop_unused_limbs(activity_df))
            )
            if self.alerts.exists():
                alerts_df = alerts_df.unionByName(
                    lookup(self.alerts.read(), holdings_df, HOLDING, "anti")
                )
            self.alerts.overwrite(alerts_df, idempotency_key)

    def read(self) -> DataFrame:
        return self.alerts.read()
