"""Tests that the bitmap join prefilter has no false negatives, even when saturated."""

import pytest

from tidemark.llm import prefilter


@pytest.mark.parametrize(
    "max_words, most_others", [(1 << 22, 500), (16, 9000)], ids=["roomy", "full"]
)
def test_prefilter_has_no_false_negatives(spark, monkeypatch, max_words, most_others):
    monkeypatch.setattr(prefilter, "_MAX_WORDS", max_words)
    candidate_ids = [
        row.id
        for row in prefilter.likely_in(
            spark.range(10_000), spark.range(0, 10_000, 10), ["id"]
        ).collect()
    ]
    assert sorted(row_id for row_id in candidate_ids if row_id % 10 == 0) == list(
        range(0, 10_000, 10)
    )
    assert len(candidate_ids) - 1000 <= most_others
