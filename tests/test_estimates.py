"""Test approximations against exact results, and confidence intervals against a known distribution."""

import math
import random
from collections import defaultdict
from datetime import date

from pyspark.sql.functions import add_months, col, lit

from tests.builders import create_dataframe
from tests.comparing import to_sorted_rows, run_sql
from tidemark.operators.estimates import (
    bootstrap_thresholds,
    estimate_active_holders,
    bootstrap_weight,
    replicate_thresholds,
)
from tidemark.plans import estimates
from tidemark.plans import monitor_sql as m
from tidemark.settings import PERCENTILES


def assert_within_rank_error(actual, grouped_values, rank_error: float) -> None:
    """Check ``actual`` (group, percentile, count, estimate) against the ranks in ``grouped_values`` (group, value)."""
    groups = defaultdict(list)
    for *group, value in to_sorted_rows(grouped_values):
        groups[tuple(group)].append(value)
    actual = to_sorted_rows(actual)
    assert sorted(row[:-2] for row in actual) == sorted(
        (*group, percentile) for group in groups for percentile in PERCENTILES
    )
    for *group, percentile, count, estimate in actual:
        values = sorted(groups[tuple(group)])
        target_rank = int(percentile * (count - 1))
        tolerance = int(rank_error * count + 1)
        assert count == len(values)
        assert (
            estimate
            in values[max(target_rank - tolerance, 0) : target_rank + tolerance + 1]
        )


def test_approx_thresholds_are_within_rank_error(spark, awkward_dir):
    points = run_sql(
        f"{m.WITH_SEGMENTS} SELECT metric, {m.SEGMENT_KEYS}, increase FROM {m.points()}",
        awkward_dir,
    )
    assert_within_rank_error(
        estimates.approx_thresholds(spark, awkward_dir), points, 0.001
    )


def test_approx_trade_sizes_are_within_rank_error(spark, awkward_dir):
    amounts_sql = f"""{m.WITH_SEGMENTS} SELECT {m.SEGMENT_KEYS}, unnest([strftime(trade_date, '%Y-%m'), 'all']), amount_usd
                  FROM {m.monitored_trades(m.WHOLE_LEDGER)} WHERE amount_usd IS NOT NULL"""
    assert_within_rank_error(
        estimates.approx_trade_sizes(spark, awkward_dir),
        run_sql(amounts_sql, awkward_dir),
        0.005,
    )


def test_active_holder_counts_are_exact_for_small_funds(spark, awkward_dir):
    exact_sql = f"""
    WITH trades AS (SELECT *, date_trunc('month', trade_date) AS month FROM {m.eligible_trades("CIB", m.WHOLE_LEDGER)}
                    WHERE holder_id IS NOT NULL AND fund_id IS NOT NULL)
    SELECT a.fund_id, strftime(a.month, '%Y-%m'), count(*) FILTER (t.month = a.month),
           count(DISTINCT holder_id) FILTER (t.month = a.month), count(DISTINCT holder_id)
    FROM (SELECT DISTINCT fund_id, month FROM trades) a
    JOIN trades t ON t.fund_id = a.fund_id AND t.month BETWEEN a.month - INTERVAL 11 MONTH AND a.month GROUP BY 1, 2"""
    assert to_sorted_rows(
        estimates.approx_active_holders(spark, awkward_dir)
    ) == to_sorted_rows(run_sql(exact_sql, awkward_dir))


def test_active_holder_counts_for_large_fund_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    month = (col("id") / 20_000).cast("int")
    trades = spark.range(13 * 20_000).select(
        (col("id") - month * 10_000).cast("string").alias("holder_id"),
        lit("F").alias("fund_id"),
        add_months(lit(date(2016, 1, 1)), month).alias("trade_date"),
    )
    baseline, with_duplicates = (
        to_sorted_rows(estimate_active_holders(df).drop("fund_id", "trade_count"))
        for df in (trades, trades.union(trades).repartition(3))
    )
    assert baseline == with_duplicates and len(baseline) == 13
    for month_index, (_, monthly_count, trailing_year_count) in enumerate(baseline):
        assert math.isclose(monthly_count, 20_000, rel_tol=0.05)
        assert math.isclose(
            trailing_year_count, 20_000 + 10_000 * min(month_index, 11), rel_tol=0.05
        )


def simulate_points(spark, segments: dict[str, tuple[int, int]]):
    """Generate points from ``{segment: (holder_count, repeats)}``, one increase per holder. The true median is 2."""
    rng = random.Random(0)
    rows = []
    for segment, (holder_count, repeats) in segments.items():
        for holder in range(holder_count):
            rows += [
                (
                    "avg",
                    "Individual",
                    segment,
                    f"{segment}/{holder}",
                    1 + rng.lognormvariate(0, 1),
                )
            ] * repeats
    return create_dataframe(
        spark,
        "metric string, qual_segment string, quant_segment string, holder_id string, increase double",
        rows,
    )


def test_confidence_intervals_have_near_nominal_coverage(spark):
    points = simulate_points(spark, {str(trial): (80, 2) for trial in range(100)})
    intervals = bootstrap_thresholds(points, [0.5]).collect()
    assert all(row.lower_bound <= row.threshold <= row.upper_bound for row in intervals)
    assert 88 <= sum(row.lower_bound <= 2 <= row.upper_bound for row in intervals) <= 99


def test_replicate_thresholds_match_exact_weighted_percentiles(spark):
    dense_points = simulate_points(spark, {"S": (700, 2)}).withColumn(
        "increase", 2 + col("increase") / 1e5
    )
    weights = [
        bootstrap_weight("holder_id", lit(replicate)) for replicate in range(1, 6)
    ]
    weighted_points = dense_points.select("increase", *weights).collect()
    for row in replicate_thresholds(dense_points, [0.5, 0.95], replicates=5).collect():
        sample = sorted(
            point[0] for point in weighted_points for _ in range(point[row.replicate])
        )
        assert row.threshold == sample[math.floor(row.percentile * (len(sample) - 1))]


def test_thresholds_from_few_holders_are_untrusted_despite_many_points(spark):
    points = simulate_points(spark, {"few": (8, 250), "many": (2000, 1), "one": (1, 1)})
    intervals = {
        row.quant_segment: row for row in bootstrap_thresholds(points, [0.5]).collect()
    }
    assert intervals["few"].point_count == intervals["many"].point_count
    assert intervals["few"].relative_width > 5 * intervals["many"].relative_width
    assert [intervals[segment].trusted for segment in ("few", "many", "one")] == [
        False,
        True,
        False,
    ]
    assert intervals == {
        row.quant_segment: row
        for row in bootstrap_thresholds(points.repartition(3), [0.5]).collect()
    }


def test_every_threshold_has_a_confidence_interval(spark, awkward_dir):
    actual = estimates.threshold_confidence(spark, awkward_dir).filter(
        "threshold BETWEEN lower_bound AND upper_bound"
    )
    columns = f"metric, {m.SEGMENT_KEYS}, percentile, point_count, threshold"
    expected = run_sql(
        f"{m.WITH_THRESHOLDS} SELECT {columns} FROM thresholds", awkward_dir
    )
    assert to_sorted_rows(actual.select(*columns.split(", "))) == to_sorted_rows(
        expected
    )
