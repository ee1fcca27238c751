"""What-if comparisons of detection results under different inputs or parameters.

All variants run in a single query plan, identified by a discriminator column, so the ledger is read only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    least,
    lit,
    when,
)

from tidemark.operators.activity import sum_activity
from tidemark.operators.alerts import MONITORING_KEY
from tidemark.operators.casework import count_without_history
from tidemark.operators.frames import build_report_keys, union_all
from tidemark.operators.sizing import repartition_by_source_size
from tidemark.operators.thresholds import THRESHOLD_KEYS
from tidemark.settings import HOLDING, METRICS, Windows

WINDOW_SETTING_COLUMNS = ("trigger_months", "lookback_months")


def _value_in_view(view: str, value: Column | str) -> Column:
    return when(col("view") == view, col(value) if isinstance(value, str) else value)


def _explode_to_both_views(df: DataFrame, condition: Column) -> DataFrame:
    both_views = array(lit("before"), lit("after"))
    return df.withColumn(
        "view", explode(when(condition, both_views).otherwise(array("view")))
    )


def build_ledger_views(corrected_ledger: DataFrame) -> DataFrame:
    """Explode each corrected row into "before" and "after" views, and tag all other rows as "shared"."""
    with_views = _explode_to_both_views(
        corrected_ledger.withColumn("view", lit("shared")), col("corrected")
    )
    amount = when(col("view") == "before", col("original_amount")).otherwise(
        col("settlement_amount")
    )
    return with_views.withColumn("settlement_amount", amount)


def build_activity_views(activity: DataFrame) -> DataFrame:
    """Aggregate the activity derived from ``build_ledger_views`` by holding, day and view.

    Only holdings with a corrected trade are expanded into complete "before" and "after" views.
    """
    is_shared = col("view") == "shared"
    daily_activity = repartition_by_source_size(
        sum_activity(activity, [*HOLDING, "trade_date", "view"]), HOLDING
    )
    flagged = daily_activity.withColumn(
        "differs", bool_or(~is_shared).over(Window.partitionBy(*HOLDING))
    )
    return _explode_to_both_views(flagged, is_shared & col("differs"))


def compare_correction_views(alerts: DataFrame) -> DataFrame:
    """Compare "before" and "after" alerts per monitored holding and classify the impact of the corrections."""
    views = ("before", "after")
    alert_counts = (
        _explode_to_both_views(alerts, col("view") == "shared")
        .groupBy(*MONITORING_KEY)
        .agg(
            *[count_if(col("view") == view).alias(f"alerts_{view}") for view in views],
            *[
                F.max(_value_in_view(view, "increase")).alias(f"increase_{view}")
                for view in views
            ],
        )
    )
    impact = (
        when(col("alerts_before") == 0, "new")
        .when(col("alerts_after") == 0, "withdrawn")
        .otherwise("kept")
    )
    return alert_counts.withColumn("impact", impact)


def compare_booking_views(breach_spans: DataFrame) -> DataFrame:
    """Compare "full" and "live" breach days per monitored holding and classify the impact of late-arriving trades."""
    views = ("full", "live")
    span_days = datediff("last_as_of", "first_as_of") + 1
    breach_summary = breach_spans.groupBy(*MONITORING_KEY).agg(
        *[
            F.min(_value_in_view(view, "first_as_of")).alias(f"first_{view}")
            for view in views
        ],
        *[
            F.sum(_value_in_view(view, span_days).otherwise(0)).alias(f"{view}_days")
            for view in views
        ],
    )
    impact = (
        when(col("first_live").isNull(), "missed")
        .when(col("first_full").isNull(), "spurious")
        .when(col("first_live") > col("first_full"), "delayed")
        .otherwise("timely")
    )
    return breach_summary.withColumn("impact", impact)


def compare_rating_views(alerts: DataFrame) -> DataFrame:
    """Compare each holder's alert count between the "current" and "proposed" views."""
    alert_counts = alerts.groupBy("holder_id").agg(
        *[
            count_if(col("view") == view).alias(f"{view}_alerts")
            for view in ("current", "proposed")
        ]
    )
    return alert_counts.withColumn(
        "alert_change", col("proposed_alerts") - col("current_alerts")
    )


def workload_by_percentile(
    rated_increases: DataFrame,
    thresholds: DataFrame,
    ratings: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Count alerts and alerted holders per metric, risk rating and candidate threshold percentile ``pct``."""
    group_keys = ["metric", "risk_rating", "pct"]
    candidate_thresholds = thresholds.withColumn(
        "pct", F.round(col("percentile") * 100).cast("int")
    )
    counts = (
        rated_increases.filter(col("risk_rating").isin(*ratings))
        .join(broadcast(candidate_thresholds), list(THRESHOLD_KEYS))
        .filter(col("increase") > col("threshold"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("alert_count"),
            count_without_history().alias("no_history_count"),
            count_distinct("holder_id").alias("holder_count"),
        )
    )
    report_keys = build_report_keys(
        thresholds.sparkSession, metric=METRICS, risk_rating=ratings, pct=percentiles
    )
    return report_keys.join(counts, group_keys, "left").fillna(0)


def add_window_setting_columns(df: DataFrame, windows: Windows) -> DataFrame:
    return df.withColumns(
        {name: lit(getattr(windows, name)) for name in WINDOW_SETTING_COLUMNS}
    )


def workload_by_setting(
    points: DataFrame, alerts: DataFrame, settings: Sequence[Windows]
) -> DataFrame:
    """Count calibration points, alerts and alerted holders per window setting and metric.

    ``shared_holders`` counts the holders also alerted under the baseline, which is the first setting.
    """
    group_keys = [*WINDOW_SETTING_COLUMNS, "metric"]
    is_baseline = least(
        *[col(name) == getattr(settings[0], name) for name in WINDOW_SETTING_COLUMNS]
    )
    workload = (
        alerts.groupBy(*group_keys, "holder_id")
        .agg(count("*").alias("alerts"))
        .withColumn(
            "shared",
            bool_or(is_baseline).over(Window.partitionBy("metric", "holder_id")),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("alerts").alias("alert_count"),
            count("*").alias("holder_count"),
            count_if("shared").alias("shared_holders"),
        )
    )
    report_keys = union_all(
        add_window_setting_columns(
            build_report_keys(alerts.sparkSession, metric=METRICS), windows
        )
        for windows in settings
    )
    point_counts = points.groupBy(*group_keys).agg(count("*").alias("point_count"))
    return (
        report_keys.join(point_counts, group_keys, "left")
        .join(workload, group_keys, "left")
        .fillna(0)
    )
