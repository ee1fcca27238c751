"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import get_query_plan
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
    write_corpus,
)
from tidemark.llm import jaccard, set_skipping
from tidemark.llm.corpus_counts import PartitionConfig
from tidemark.llm.jaccard import JaccardJoin
from tidemark.llm.set_skipping import JaccardThreshold, Tile


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate near-duplicate clusters by chaining small word edits, so that many pairs lie near any threshold."""
    rng, texts = random.Random(seed), []
    for size in [90, 25, 12, 6, 4, 3, 2, 2, 2, 1, 1, 1]:
        cluster = [
            generate_text(rng, rng.choice([8, 40, 70, 150]), vocabulary=60).split()
        ]
        while len(cluster) < size:
            words = list(rng.choice(cluster))
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                pos = rng.choice(
                    [len(words), len(words) - 1, rng.randrange(len(words))]
                )
                words[pos : pos + rng.randrange(2)] = [
                    f"x{rng.randrange(300)}"
                ] * rng.randrange(3)
            cluster.append(words)
        texts += map(" ".join, cluster)
    return list(zip(rng.sample(range(5000), len(texts)), texts))


def brute_force_jaccard(rows, shingle_words, similarity):
    tokenized = [split_words(text, lower=True) for _, text in rows]
    sets = [
        {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }
        for words in tokenized
    ]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= Fraction(str(similarity)) * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    min_doc_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip([doc_id for doc_id, _ in rows], map(len, sets), min_doc_ids, degrees)
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(
            5,
            0.8,
            chunk_weight=4000,
            layout=PartitionConfig(5000, node_keys=50_000, fan_out=3),
        ),
    ],
    ids=["whole bundles", "many tiles"],
)
def test_components_and_link_counts_match_brute_force(spark, join):
    prefix = " ".join(f"s{i}" for i in range(23))
    transitive_matches = [
        (7001, f"{prefix} u v"),
        (7002, f"{prefix} w x"),
        (7003, prefix),
    ]
    borderline_pair = [
        (7004 + i, f"{prefix.replace('s', 't')} u{i} v") for i in range(2)
    ]
    rows = (
        generate_near_duplicates(join.shingle_words)
        + make_edge_case_documents()
        + transitive_matches
        + borderline_pair
    )
    assert to_multiset(join.components(documents(spark, rows))) == to_multiset(
        brute_force_jaccard(rows, join.shingle_words, join.similarity)
    )


@pytest.fixture
def planned(monkeypatch) -> dict[str, int]:
    """Spy on ``plan_tiles`` and record the row counts of its ``tiles`` and ``circles`` outputs."""
    counts, plan_tiles = {}, jaccard.plan_tiles

    def plan_tiles_spy(*args):
        tiling = plan_tiles(*args)
        counts.update({name: df.count() for name, df in tiling._asdict().items()})
        return tiling

    monkeypatch.setattr(jaccard, "plan_tiles", plan_tiles_spy)
    return counts


@pytest.mark.parametrize(
    "method, columns", [(JaccardJoin.components, 4), (JaccardJoin.groups, 3)]
)
def test_large_clusters_with_outliers_match_brute_force(
    spark, planned, method, columns
):
    rng = random.Random(3)
    words = [f"s{i}" for i in range(400)]
    windows = [" ".join(words[start : start + 60]) for start in range(0, 340, 3)]
    subsampled = [
        " ".join(f"t{i}" for i in range(150) if rng.random() > rate)
        for rate in [0.01, 0.02, 0.04] * 60
    ]
    single_deletions = [
        " ".join(f"t{i}" for i in range(150) if i != deleted_pos)
        for deleted_pos in range(0, 150, 3)
    ]
    rows = (
        generate_near_duplicates(5)
        + make_edge_case_documents()
        + list(
            enumerate(windows + subsampled + subsampled[:9] + single_deletions, 20_000)
        )
    )
    result_df = method(JaccardJoin(5, 0.8, chunk_weight=1500), documents(spark, rows))
    assert to_multiset(result_df) == to_multiset(
        row[:columns] for row in brute_force_jaccard(rows, 5, 0.8)
    )
    assert planned["circles"] > 30 and planned["tiles"] > 0


@pytest.mark.parametrize(
    "method, edits, links",
    [(JaccardJoin.components, 1, [599]), (JaccardJoin.groups, 3, [])],
    ids=["all linked", "linked through the original"],
)
def test_large_near_duplicate_cluster_scales_linearly(
    spark, planned, method, edits, links
):
    rng, rows = random.Random(edits), []
    for doc_id in range(600):
        edit_positions = rng.sample(range(200), edits if doc_id != 300 else 0)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"u{doc_id}" if i in edit_positions else f"w{i}" for i in range(200)
                ),
            )
        )
    result_df = method(JaccardJoin(5, 0.8, chunk_weight=2000), documents(spark, rows))
    assert to_multiset(result_df) == to_multiset(
        (doc_id, 196, 0, *links) for doc_id, _ in rows
    )

    # The cluster spans over 40 chunks. Without ``circles``, each set would be replicated to one tile per chunk.
    assert planned["tiles"] < len(rows)


def test_multiple_clusters_scale_linearly_and_preserve_cross_cluster_links(
    spark, planned
):
    def make_near_duplicate(
        doc_id: int, cluster_id: int, prefix_len: int
    ) -> tuple[int, str]:
        words = [
            f"c{cluster_id}-{i}" if i < prefix_len else f"w{i}" for i in range(200)
        ]
        words[40 + doc_id // 3] = f"u{doc_id}"
        return doc_id, " ".join(words)

    # The cluster centres share enough shingles to fall in one candidate group, but too few to reach the threshold.
    rows = [
        make_near_duplicate(doc_id, doc_id % 3, prefix_len=27) for doc_id in range(450)
    ]
    join = JaccardJoin(5, 0.8, chunk_weight=2000)
    assert to_multiset(join.components(documents(spark, rows))) == to_multiset(
        (doc_id, 196, doc_id % 3, 149) for doc_id, _ in rows
    )
    assert planned["circles"] == len(rows) > planned["tiles"]

    rows = [
        make_near_duplicate(doc_id, doc_id % 3, prefix_len=13) for doc_id in range(180)
    ]
    assert to_multiset(join.components(documents(spark, rows))) == to_multiset(
        brute_force_jaccard(rows, 5, 0.8)
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_dedup_keeps_one_full_row_per_group(spark, set_conf, broadcast_limit):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    text = " ".join(f"w{i}" for i in range(10))
    at_threshold = text.removesuffix(" w9")
    below_threshold = text.replace("w0 w1", "w1") + " extra"
    rows = [(5, text), (3, at_threshold), (3, at_threshold), (None, text.upper())]
    rows += [
        (9, below_threshold),
        (3, "other"),
        (6, None),
        (7, ""),
        (None, None),
        (None, "alone"),
    ]
    docs = documents(spark, [*rows, rows[0], *rows[-2:]])
    deduped_df = JaccardJoin(1, 0.9).keep_one(docs)
    assert deduped_df.columns == docs.columns and set(CONFLICTING_COLUMNS) <= set(
        deduped_df.first()
    )
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [rows[1], *rows[4:]]
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark, tmp_path):
    folder = write_corpus(tmp_path, [(1, "a b"), (2, "A B"), (3, "c")])
    deduped_df = JaccardJoin().keep_one(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    assert [row.doc_id for row in deduped_df.collect()] == [1, 3]
    final_plan, _ = get_query_plan(deduped_df).split("== Initial Plan ==")
    assert "ShuffleQueryStage" not in final_plan


@pytest.mark.parametrize("similarity", ["1", "9/10", "4/5", "1/2"])
def test_tile_finds_each_pair_once_and_reuses_cached_overlaps(similarity, monkeypatch):
    rng = random.Random(2)
    threshold = Fraction(similarity)
    sets = sorted(
        (
            set(range(40)) ^ set(rng.sample(range(50), rng.randrange(6)))
            for _ in range(150)
        ),
        key=len,
    )
    sizes = np.array([len(s) for s in sets])
    tokens = np.array([t for s in sets for t in sorted(s)])

    cache_calls = []
    original_holders = set_skipping._OverlapCache._holders
    monkeypatch.setattr(
        set_skipping._OverlapCache,
        "_holders",
        lambda *args: cache_calls.append(1) or original_holders(*args),
    )
    links = Tile(sizes, tokens, sizes, JaccardThreshold(threshold)).links(
        np.ones(len(tokens), bool)
    )
    actual = sorted(
        (neighbour, member)
        for member, neighbours in links
        for neighbour in neighbours.tolist()
    )

    pairs = combinations(range(len(sets)), 2)
    assert actual == [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert cache_calls
