"""Tests for tiled pair verification against the exact edit distance. All lines are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.builders import create_dataframe
from tests.llm.corpora import to_multiset
from tests.llm.test_line_dedup import apply_random_edits, levenshtein
from tidemark.llm import pair_tiles
from tidemark.llm.edit_bound import EditBound
from tidemark.llm.edit_distance import pair_edit_distances


def test_shuffles_each_text_once_per_tile_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(pair_tiles, "TILE_CHARS", 25_000)
    rng = random.Random(0)
    base = "".join(rng.choices("abc é😀", k=100))
    texts = [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(60)]
    rows = [
        (b, a, max(len(texts[a]), len(texts[b])))
        for a, b in combinations(range(len(texts)), 2)
    ]
    lines = create_dataframe(
        spark, "number bigint, line string", list(enumerate(texts))
    )
    pairs = create_dataframe(
        spark, "number bigint, earlier_number bigint, longer int", rows
    )

    expected = [
        (b, a, exact)
        for b, a, max_length in rows
        if (exact := levenshtein(texts[a], texts[b])) <= max_length // 20
    ]
    assert 100 < len(expected) < len(rows)
    assert to_multiset(
        pair_tiles.find_matching_pairs(pairs, lines, EditBound())
    ) == to_multiset(expected)
    assert pair_tiles.assign_tiles(pairs, lines, 3).filter(
        "line IS NOT NULL"
    ).count() <= 5 * len(texts)


def test_wide_bands_in_one_batch_do_not_interfere():
    rng = random.Random(1)
    base = "".join(rng.choices("abc é😀", k=1100))
    texts = [
        apply_random_edits(rng, base, n_edits)
        for n_edits in (0, 30, 90, 200, 400, 1500)
    ] + [base[300:], ""]
    cases = []
    for a, b in combinations(range(len(texts)), 2):
        exact = levenshtein(texts[a], texts[b])
        cases += [
            (a, b, bound, exact)
            for bound in (exact - 1, exact, 2 * exact, 64, 255, 256)
        ]
    left, right, bound, exact = np.array(cases).T
    actual = pair_edit_distances(pa.array(texts), left, right, bound)
    assert (
        np.minimum(actual, bound + 1).tolist() == np.minimum(exact, bound + 1).tolist()
    )
