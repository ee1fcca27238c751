"""Test sharded segment index tasks against brute-force pairwise edit distance, using synthetic lines."""

import random
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm.test_line_dedup import apply_random_edits, levenshtein
from tidemark.llm import segment_shards
from tidemark.llm.edit_bound import EditBound
from tidemark.llm.segment_keys import compute_line_keys
from tidemark.llm.segment_shards import ShardedIndex

WIDTH = 18


def shard_lines(index: ShardedIndex, lines: list[str], batch_size: int) -> pa.Table:
    rows = [
        dict(
            number=line_id,
            line=line,
            length=len(line),
            width=WIDTH,
            segments=len(line) // 20 + 1,
            most_edits=15,
        )
        for line_id, line in enumerate(lines)
    ]
    return pa.Table.from_batches(
        index.deal(iter(pa.Table.from_pylist(rows).to_batches(batch_size)))
    )


def find_candidate_pairs(index: ShardedIndex, table: pa.Table) -> set[frozenset[int]]:
    shards = pc.unique(table["receiver"]).to_pylist()
    rows = [
        row
        for shard in shards
        for row in index.meet(table.filter(pc.field("receiver") == shard)).to_pylist()
    ]
    pairs = {
        frozenset((row["number"], row["other"]))
        for row in rows
        if row["other"] is not None
    }
    probes: dict[int, set[int]] = {}
    for row in rows:
        probes.setdefault(row["content"], set()).add(row["number"])
    segments = {(row["content"], row["number"]) for row in rows if row["indexed"]}
    return pairs | {
        frozenset((line_id, other_id))
        for content, line_id in segments
        for other_id in probes[content]
    }


@pytest.mark.parametrize(
    "count, partners, copies", [(1, 64, 10_000), (7, 3, 10_000), (7, 64, 14)]
)
def test_candidates_include_all_matches_regardless_of_key_frequency(
    monkeypatch, count, partners, copies
):
    monkeypatch.setattr(segment_shards, "_COPIES", copies)
    rng = random.Random(count)
    index = ShardedIndex(EditBound(), count, partners)
    base_lines = ["".join(rng.choices("abc é😀", k=230)), "ab" * 120]
    lines = [
        apply_random_edits(rng, base_line, rng.randrange(12))
        for base_line in base_lines * 10
    ]
    expected = {
        frozenset((i, j))
        for (i, a), (j, b) in combinations(enumerate(lines), 2)
        if levenshtein(a, b) <= max(len(a), len(b)) // 20
    }
    assert len(expected) > 20 and expected <= find_candidate_pairs(
        index, shard_lines(index, lines, 9)
    )


@pytest.mark.parametrize("width", [1, 2, 5, 16, 17, 19, 32])
def test_segments_are_probed_at_every_offset_reachable_by_preceding_edits(width):
    chars = [
        chr(0x4E00 + offset)
        for offset in random.Random(width).sample(range(9000), 41 * width)
    ]
    max_edits = 40

    def compute_keys(line: str, num_segments: int):
        return compute_line_keys(
            pa.array([line]), width, np.array([num_segments]), np.array([max_edits])
        )

    line_keys = compute_keys("".join(chars), max_edits + 1)
    segment_keys = set(line_keys.content[line_keys.indexed].tolist())
    assert len(segment_keys) == max_edits + 1
    for segment in range(max_edits + 1):
        for start in range(segment * (width - 1), segment * (width + 1) + 1):
            shifted_line = "_" * start + "".join(chars[segment * width :][:width])
            assert segment_keys & set(compute_keys(shifted_line, 0).content.tolist())


def test_passage_shared_by_all_lines_does_not_skew_shards(monkeypatch):
    monkeypatch.setattr(segment_shards, "_COPIES", 400)
    lines = [f"{'-' * 220} {i:05d}" for i in range(1000)]
    shard_sizes = Counter()
    for row in shard_lines(ShardedIndex(EditBound(), 20, 64), lines, 50).to_pylist():
        shard_sizes[row["receiver"]] += len(row["content"])
    assert max(shard_sizes.values()) < shard_sizes.total() / 15


@pytest.mark.parametrize("at", [0, 100, 200])
def test_unrelated_lines_sharing_a_phrase_produce_few_candidates(at):
    rng = random.Random(at)
    index = ShardedIndex(EditBound(), 3, 64)
    random_lines = ["".join(rng.choices("abcdefgh ", k=200)) for _ in range(300)]
    lines = [
        f"{line[:at]}and one of the best known ones{line[at:]}" for line in random_lines
    ]
    assert (
        len(find_candidate_pairs(index, shard_lines(index, lines, 50)))
        < len(list(combinations(lines, 2))) / 20
    )


@pytest.mark.parametrize("edits", [1, 2, 3, 4])
def test_candidates_include_matches_for_any_distribution_of_edits_across_segments(
    edits,
):
    rng, index, lines = random.Random(edits), ShardedIndex(EditBound(), 2, 64), []
    for segments in list(combinations_with_replacement(range(edits + 1), edits)) * 20:
        line = [
            chr(0x4E00 + rng.randrange(9000)) for _ in range((WIDTH + 1) * (edits + 1))
        ]
        edited = list(line)
        for segment in segments:
            pos = segment * WIDTH + rng.choice([0, WIDTH - 1, rng.randrange(WIDTH)])
            edited[pos] = rng.choice(["", "_", f"_{edited[pos]}"])
        lines += ["".join(line), "".join(edited)]
    expected = {frozenset((i, i + 1)) for i in range(0, len(lines), 2)}
    assert expected <= find_candidate_pairs(index, shard_lines(index, lines, 70))
