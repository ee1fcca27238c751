"""Test the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.builders import day
from tests.comparing import assert_same_rows, get_query_plan
from tidemark import ALL, Monitor
from tidemark.operators import casework
from tidemark.operators.activity import as_activity
from tidemark.operators.comparison import compare_windows, find_distinct_increases
from tidemark.operators.joins import find_hot_keys, lookup, salted_lookup_join
from tidemark.settings import DEFAULTS, HOLDING, Windows

# Lower the thresholds so that Spark plans small test tables as if they were very large.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
}


@pytest.fixture(scope="module")
def monitor(spark, data_root) -> Monitor:
    return Monitor.from_folder(spark, str(data_root / "sf0.001"))


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_ledger_scan_uses_predicate_pushdown_and_column_pruning(monitor):
    scan = next(
        block
        for block in get_query_plan(monitor.compare()).split("\n\n")
        if "ledger.parquet" in block
    )
    assert (
        "GreaterThanOrEqual(trade_date,2016-02-01)" in scan
        and "EqualTo(allotted_flag,Y)" in scan
    )
    assert not any(
        column in scan for column in ("txn_id", "units_confirmed", "booked_at")
    )


def test_distinct_increases_use_partial_aggregation_and_two_shuffles(monitor):
    plan = get_query_plan(
        find_distinct_increases(monitor.for_batches().compare(), HOLDING)
    )
    operators = extract_operators(plan)
    assert operators.count("Exchange") == 2 and operators.count("Window") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_core_plans_avoid_python_udfs_non_equi_joins_and_single_partitions(monitor):
    calibrated = monitor.using(monitor.segments, monitor.thresholds)
    year = DEFAULTS.segmentation_period
    for df in (
        monitor.valued(ALL, year),
        monitor.activity(ALL, year),
        calibrated.alerts(),
    ):
        assert not re.search(
            "Python|Cartesian|NestedLoop|SinglePartition", get_query_plan(df)
        )


def test_only_peer_means_and_thresholds_are_explicitly_broadcast(monitor, set_conf):
    calibrated = monitor.using(monitor.segments, monitor.thresholds)
    set_conf(LARGE_SCALE_CONF)
    assert (
        extract_operators(
            get_query_plan(monitor.valued(ALL, DEFAULTS.segmentation_period))
        ).count("BroadcastExchange")
        == 0
    )
    assert (
        extract_operators(get_query_plan(calibrated.alerts())).count(
            "BroadcastExchange"
        )
        == 2
    )


def test_review_queue_limit_is_applied_before_shuffle(monitor):
    assert re.search(
        r"row_number\(\), 100, Partial",
        get_query_plan(casework.rank_review_queue(monitor.alerts(), 100)),
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_uses_aqe_skew_join_between_aggregations(spark, set_conf, hot_key):
    set_conf(LARGE_SCALE_CONF)
    join_key = (
        when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 1000).alias("key")
    )
    facts_df = spark.range(0, 90_000, numPartitions=8).select(
        join_key, xxhash64("id").alias("payload")
    )
    lookup_df = (
        spark.range(2000)
        .groupBy((col("id") % 1000).alias("key"))
        .agg(F.max("id").alias("label"))
    )
    result_df = (
        lookup(facts_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(count("*"), F.max("label"), F.max("payload"))
    )
    assert sum(row[1] for row in result_df.collect()) == 90_000
    assert "skew=true" in get_query_plan(result_df)


def test_salting_detects_hot_key_and_balances_partitions_without_changing_result(
    spark, set_conf
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    join_key = (
        when(col("id") % 3 == 0, 7)
        .when(col("id") % 3 == 1, col("id") % 1000)
        .alias("key")
    )
    facts_df = spark.range(30_000).select("id", join_key)
    lookup_df = spark.range(905).select(
        (col("id") % 900).alias("key"), col("id").alias("label")
    )
    hot_keys = find_hot_keys(facts_df, ["key"])["key"]
    salted_df = salted_lookup_join(facts_df, lookup_df, ["key"], hot_keys, ["id"])
    partition_sizes = [
        row["count"]
        for row in salted_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert hot_keys == [7] and max(partition_sizes) < 2 * sum(partition_sizes) / 8
    assert_same_rows(
        salted_df, facts_df.join(lookup_df, "key", "left").select(*salted_df.columns)
    )


def test_span_count_is_bounded_by_day_count_for_high_volume_holding(spark):
    trade_date = date_add(lit(day("2016-01-01")), (col("id") % 366).cast("int")).alias(
        "trade_date"
    )
    trades_df = spark.range(1_000_000).select(
        lit("nominee").alias("holder_id"), trade_date, lit(9e11).alias("amount_usd")
    )
    spans = compare_windows(
        as_activity(trades_df),
        ["holder_id"],
        DEFAULTS.calibration_period,
        Windows(),
        0.0,
    ).collect()
    assert len(spans) == 366
    assert {(span.trigger_avg, span.increase_avg) for span in spans} == {(9e11, 0.0)}
