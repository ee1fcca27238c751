"""Test distributed quantiles and ranks against sorted in-memory lists."""

import bisect
import random
from fractions import Fraction

import pytest

from tests.builders import create_dataframe
from tests.comparing import assert_same_rows
from tidemark.operators.quantiles import (
    SORT_LIMIT,
    estimated_quantiles,
    lower_quantiles,
)
from tidemark.operators.ranking import rank_among

PROBABILITIES = (0.0, 0.5, 0.55, 0.7, 0.75, 0.95, 0.99, 1.0)


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(0)
    unsorted = {
        "single": [7.0],
        "four": [1.0, 2.0, 3.0, 4.0],
        "whole positions": [float(value) for value in range(181)],
        "heavy tail": [rng.paretovariate(0.7) for _ in range(5000)],
        "crowded": [1 + rng.random() * 1e-9 for _ in range(2000)],
        "ties": [rng.choice([2.0, 2.0, 2.0, 1e6, rng.random()]) for _ in range(2000)],
        "signs": [rng.choice([-1, 1]) * 10 ** rng.uniform(-12, 300) for _ in range(500)]
        + [0.0],
    }
    return {name: sorted(values) for name, values in unsorted.items()}


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [(name, value) for name, group in groups.items() for value in group]
    return create_dataframe(spark, "name string, x double", rows).repartition(5)


def position(probability: float, count: int) -> int:
    return int(Fraction(str(probability)) * (count - 1))


@pytest.mark.parametrize("sort_limit", [SORT_LIMIT, 3])
def test_quantiles_are_exact_regardless_of_sort_limit(
    spark, groups, values, sort_limit
):
    with_nulls_df = values.union(
        create_dataframe(
            spark, "name string, x double", [("four", None), ("only nulls", None)]
        )
    )
    assert_same_rows(
        lower_quantiles(
            with_nulls_df, ["name"], "x", PROBABILITIES, sort_limit
        ).selectExpr("* EXCEPT (quantile)", "array(quantile)"),
        [
            (name, probability, len(group), [group[position(probability, len(group))]])
            for name, group in groups.items()
            for probability in PROBABILITIES
        ],
    )


def test_estimated_quantiles_are_within_rank_error(groups, values):
    estimates = estimated_quantiles(
        values, ["name"], "x", PROBABILITIES, rank_error=0.01
    ).collect()
    assert len(estimates) == len(groups) * len(PROBABILITIES)
    for row in estimates:
        group = groups[row.name]
        expected_index = position(row.percentile, len(group))
        tolerance = int(0.01 * len(group) + 1)
        assert row.value_count == len(group)
        assert (
            row.quantile
            in group[
                max(expected_index - tolerance, 0) : expected_index + tolerance + 1
            ]
        )


def test_rejects_out_of_range_probability(values):
    with pytest.raises(ValueError):
        lower_quantiles(values, ["name"], "x", [95])


def test_ranks_count_strictly_smaller_values_across_range_partitions(
    spark, groups, values, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    samples = [
        (name, rng.choice([rng.choice(group), 1e6, 2.0]))
        for name, group in groups.items()
        for _ in range(400)
    ]
    probes = [
        (probe_id, *probe)
        for probe_id, probe in enumerate([*samples, ("unknown", 1.0)])
    ]
    ranked_df = rank_among(
        create_dataframe(spark, "id int, name string, x double", probes),
        values,
        ["name"],
        "x",
    )
    all_groups = {**groups, "unknown": []}
    assert_same_rows(
        ranked_df,
        [
            (
                probe_id,
                name,
                x,
                len(all_groups[name]),
                bisect.bisect_left(all_groups[name], x),
            )
            for probe_id, name, x in probes
        ],
    )
