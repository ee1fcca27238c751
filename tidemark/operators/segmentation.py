"""Profile holders and segment them into value and volume quadrants relative to their peers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tidemark.functions.labels import NO_SEGMENT, quant_segment
from tidemark.functions.money import ExactSum, to_dollars, get_limb_columns
from tidemark.operators.joins import lookup
from tidemark.operators.peers import PeerMeans


def aggregate_holder_totals(
    activity: DataFrame, keys: Sequence[str] = ("holder_id",)
) -> DataFrame:
    """Aggregate ticks, trades and trading days per holder. Unvalued trades are counted with an amount of zero."""
    trade_days = count_distinct("trade_date").alias("trade_days")
    return (
        activity.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*total_agg_exprs(activity), trade_days)
    )


def total_agg_exprs(activity: DataFrame) -> list[Column]:
    """Return sum expressions for the ``ExactSum`` limb columns (0 if no trade is valued) and ``trade_count``."""
    return [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in (*get_limb_columns(activity), "trade_count")
    ]


def join_registered_holders(totals: DataFrame, holder_ratings: DataFrame) -> DataFrame:
    """Join totals to registered holders and their segments, counting each trade once per holder info row."""
    holders = holder_ratings.groupBy("holder_id", "qual_segment").agg(
        F.sum("copies").alias("copies")
    )
    scaled_cols = {
        name: col(name) * col("copies")
        for name in (*get_limb_columns(totals), "trade_count")
    }
    return totals.join(holders, "holder_id").withColumns(scaled_cols).drop("copies")


def profile_holders(totals: DataFrame) -> DataFrame:
    """Add the total amount in dollars, and the average amount and trade count per trading day."""
    total = ExactSum.held_in(totals).scaled()
    return totals.withColumns(
        {
            "total_amount": to_dollars(total),
            "avg_daily_amount": to_dollars(total / col("trade_days")),
            "avg_daily_count": col("trade_count") / col("trade_days"),
        }
    )


def segment_holders(profiles: DataFrame, means: PeerMeans | None = None) -> DataFrame:
    """Add ``quant_segment``, along with the peer means and the two flags it is derived from.

    If ``means`` is omitted, it is computed eagerly from ``profiles``, which should therefore be materialized.
    """
    flagged = (means or PeerMeans.of(profiles)).judge(profiles)
    return flagged.withColumn(
        "quant_segment", quant_segment(col("high_amount"), col("high_count"))
    )


def summarise_peers(segmented: DataFrame) -> DataFrame:
    """Return each qualitative segment's two peer means and the number of holders at or above each."""
    return segmented.groupBy("qual_segment").agg(
        count("*").alias("holder_count"),
        F.max("mean_amount").alias("mean_daily_amount"),
        F.max("mean_count").alias("mean_daily_count"),
        count_if("high_amount").alias("high_value_holders"),
        count_if("high_count").alias("high_volume_holders"),
    )


def attach_segments(holders: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``quant_segment`` with an inner join. Holders without a segment are not monitored and are dropped."""
    return lookup(
        holders, segments.select("holder_id", "quant_segment"), ["holder_id"], "inner"
    )


def count_segment_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the holders in each segment transition and compute their share of the source segment."""
    join_keys = ["holder_id", "qual_segment"]
    transitions = (
        before.select(*join_keys, col("quant_segment").alias("from_segment"))
        .join(
            after.select(*join_keys, col("quant_segment").alias("to_segment")),
            join_keys,
            "full",
        )
        .fillna(NO_SEGMENT, ["from_segment", "to_segment"])
        .groupBy("qual_segment", "from_segment", "to_segment")
        .agg(count("*").alias("holder_count"))
    )
    from_segment_total = F.sum("holder_count").over(
        Window.partitionBy("qual_segment", "from_segment")
    )
    return transitions.withColumn(
        "holder_share", col("holder_count") / from_segment_total
    )


def update_segment_history(
    open_rows: DataFrame, segments: DataFrame, run_date: Column
) -> DataFrame:
    """Apply a new segmentation to the open rows of the segment history (SCD Type 2).

    A row stays open if the holder's segment is unchanged. Otherwise it is closed on ``run_date``, and a new
    row is opened for the holder's new segment, if any.
    """
    new_segments = segments.select(
        "holder_id", col("quant_segment").alias("new_segment")
    )
    joined = open_rows.join(new_segments, "holder_id", "full")
    has_changed = ~col("quant_segment").eqNullSafe(col("new_segment"))
    old_row = struct(
        "valid_from", when(has_changed, run_date).alias("valid_to"), "quant_segment"
    )
    new_row = struct(
        run_date.alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        when(has_changed, col("new_segment")).alias("quant_segment"),
    )
    return joined.select("holder_id", inline(array(old_row, new_row))).dropna(
        subset="quant_segment"
    )
