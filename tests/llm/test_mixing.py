"""Tests for source mixing: allocating targets by water-filling and sampling documents to meet them."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, struct, xxhash64

from tests.builders import create_dataframe
from tests.comparing import get_query_plan
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    split_words,
)
from tidemark.llm.mixing import assign_cyclic_weights, plan_mix, repeat_rows, water_fill


@pytest.mark.parametrize(
    "sources, share, targets",
    [
        ([(100, 1.0), (100, 3.0)], 1, [50, 150]),
        # The second source exceeds its cap only after the first source's excess is redistributed.
        ([(10, 5.0), (100, 2.0), (890, 1.0)], 1, [30, 300, 670]),
        ([(0, 5.0), (60, 1.0), (40, 0.0)], 1, [0, 100, 0]),
        ([(10, 1.0), (20, 1.0)], 5, [30, 60]),
    ],
)
def test_water_filling(spark, sources, share, targets):
    result = water_fill(
        create_dataframe(spark, "source_size bigint, weight double", sources), 3, share
    )
    assert [row.target for row in result.collect()] == pytest.approx(targets)


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a10", "a2", "￿", "😀", None]
    docs = documents(
        spark, [(doc_id, "x", source) for doc_id, source in enumerate(sources * 2)]
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == dict(
        zip(sources, [5, 2, 1] * 3)
    )


def test_each_source_meets_its_target_regardless_of_partitioning(spark):
    rng = random.Random(0)
    weights = {"hot": 1, "cold": 3, "tiny": 5, None: 2}
    sources = rng.choices(
        ["hot", "cold", "tiny", None, "unweighted"], [50, 25, 1, 20, 5], k=1500
    )
    rows = [
        (doc_id, "w " * rng.randrange(30), source)
        for doc_id, source in enumerate(sources)
    ]

    def collect_plan(partitions, seed):
        plan = plan_mix(documents(spark, rows, partitions), weights, seed=seed)
        assert "Python" not in get_query_plan(plan)
        return sorted(
            plan.select(
                "row.doc_id", "row.source", "size", "source_size", "target", "copies"
            ).collect()
        )

    plan_rows = collect_plan(2, seed=0)
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 29 / 2
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert sum(
        source_rows[0].target for source_rows in by_source.values()
    ) == pytest.approx(sum(row.size for row in plan_rows))
    assert {row.copies for row in by_source["tiny"]} == {3} and {
        row.copies for row in by_source["unweighted"]
    } == {0}
    assert plan_rows == collect_plan(5, seed=0) != collect_plan(2, seed=1)


def test_sample_matches_sequential_selection_in_hash_order(spark):
    rng, seed = random.Random(1), 7
    docs = documents(
        spark,
        [
            (doc_id, "w " * rng.randrange(1, 40), rng.choice("aaabbc"))
            for doc_id in range(900)
        ],
    )
    plan = plan_mix(docs, {"a": 1, "b": 2, "c": 2.5}, seed=seed)
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "row.doc_id", "row.text"), 1)

    remaining_budget = {}
    sorted_rows = sorted(
        plan.select(sample_key, "row.source", "*").drop("row").collect()
    )
    for _, source, size, source_size, target, copies in sorted_rows:
        epochs, remainder = divmod(target, source_size)
        assert copies == epochs + (
            remaining_budget.setdefault(source, remainder) > size / 2
        )
        remaining_budget[source] -= size


def test_edge_case_rows_are_sized_and_repeated_unchanged(spark):
    docs = documents(spark, make_edge_case_documents())
    plan = plan_mix(docs, {None: 1}, budget_share=2)
    assert to_multiset(plan.select("row.doc_id", "size")) == to_multiset(
        (i, len(split_words(text))) for i, text in make_edge_case_documents()
    )
    assert to_multiset(repeat_rows(plan)) == to_multiset(docs.union(docs))


def test_id_only_plan_matches_full_plan_and_prunes_text_column(spark):
    docs = documents(spark, make_edge_case_documents())
    full_plan, id_only_plan = (
        plan_mix(docs, {None: 1}, budget_share=1.5, carry=columns)
        for columns in (None, ["doc_id"])
    )
    assert to_multiset(id_only_plan) == to_multiset(
        full_plan.withColumn("row", struct("row.doc_id"))
    )
    assert "text#" in get_query_plan(full_plan) and "text#" not in get_query_plan(
        id_only_plan
    )
