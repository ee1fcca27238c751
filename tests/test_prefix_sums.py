"""Test that prefix sums match a sequential computation regardless of how groups span range partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.builders import create_dataframe
from tests.comparing import assert_same_rows
from tidemark.operators.prefix_sums import with_prefix_sum

SCHEMA = "key string, place int, weight bigint"


@pytest.fixture(autouse=True)
def many_ranges(set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("keys", [["key"], []])
def test_offsets_equal_sum_of_preceding_weights(spark, keys):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", None, str(n % 40)]), n, rng.randrange(-3, 9))
        for n in range(600)
    ]
    running_totals, expected = Counter(), []
    for key, position, weight in rows:
        group = key if keys else None
        expected.append((key, position, weight, running_totals[group]))
        running_totals[group] += weight
    shuffled_df = create_dataframe(spark, SCHEMA, rng.sample(rows, len(rows)))
    assert_same_rows(
        with_prefix_sum(shuffled_df, keys, ["place"], col("weight")), expected
    )


def test_duplicate_rows_get_consecutive_offsets(spark):
    actual = with_prefix_sum(
        create_dataframe(spark, SCHEMA, [("same", 1, 1)] * 500), ["key"], ["place"]
    )
    assert sorted(row.offset for row in actual.collect()) == list(range(500))


def test_empty_input_returns_empty_result(spark):
    assert with_prefix_sum(
        create_dataframe(spark, SCHEMA, []), ["key"], ["place"]
    ).isEmpty()
