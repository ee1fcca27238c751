"""Test that stages sorting each holding by date scale their partition count with input size, not shuffle size."""

import pytest
from pyspark.sql.functions import col, concat, concat_ws, lit, sha2

from tests.builders import day
from tidemark.operators.activity import as_activity
from tidemark.operators.comparison import compare_windows
from tidemark.operators.what_if import build_activity_views
from tidemark.settings import DEFAULTS, HOLDING, Windows


@pytest.fixture
def activity_of(spark, output, set_conf):
    """Return a factory that writes ``size_mb`` MB of trades, mostly remarks padding, and returns their activity."""
    set_conf({"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})

    def create_activity(size_mb: int):
        remarks = concat(*[sha2(concat_ws(" ", "id", lit(i)), 512) for i in range(8)])
        holding_columns = {
            "holder_id": col("id").cast("string"),
            "fund_id": lit("F"),
            "view": lit("shared"),
        }
        trade_columns = {
            "trade_date": lit(day("2016-06-01")),
            "amount_usd": lit(1.0),
            "remarks": remarks,
        }
        trades_df = spark.range(1024 * size_mb).withColumns(
            holding_columns | trade_columns
        )
        return as_activity(
            (output / f"{size_mb} MB").overwrite_parquet(trades_df), limb_count=1
        )

    return create_activity


def test_comparison_partition_count_scales_with_input_size(activity_of):
    period = DEFAULTS.calibration_period
    small_df, large_df = (
        compare_windows(activity_of(size_mb), HOLDING, period, Windows(), 0.0)
        for size_mb in (1, 24)
    )
    assert small_df.rdd.getNumPartitions() <= 2 and large_df.rdd.getNumPartitions() >= 6


def test_activity_views_partition_count_scales_with_input_size(activity_of):
    small_df, large_df = (
        build_activity_views(activity_of(size_mb)) for size_mb in (1, 24)
    )
    assert small_df.rdd.getNumPartitions() <= 2 and large_df.rdd.getNumPartitions() >= 6
