"""Tests for line deduplication against brute-force all-pairs edit distance. All lines are synthetic."""

import math
import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.builders import create_dataframe
from tests.llm.corpora import to_multiset, documents, split_words
from tidemark.llm import line_dedup, runtime, segment_index, segment_shards
from tidemark.llm.edit_bound import EditBound
from tidemark.llm.edit_distance import (
    bigram_parity_signature,
    bounded_edit_distance,
    may_be_within_distance,
)
from tidemark.llm.line_dedup import LineDedup


def levenshtein(a: str, b: str) -> int:
    """Compute the Levenshtein distance by filling the full dynamic programming table row by row."""
    code_points = np.array(list(map(ord, b)))
    offsets = np.arange(len(b) + 1)
    row = offsets
    for i, char in enumerate(a, 1):
        from_above = np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        row = np.minimum.accumulate(np.append(i, from_above) - offsets) + offsets
    return int(row[-1])


def apply_random_edits(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def generate_docs_with_similar_lines(seed: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    base_lines = [
        "".join(rng.choices("ab cé😀", k=length))
        for length in (5, 11, 12, 13, 14, 19, 26, 33)
    ]
    base_lines += ["", " ", "plain letters only"]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(4))
        for _ in range(200)
    ]
    return [
        (doc_id, "\n".join(lines[doc_id::40])) for doc_id in rng.sample(range(40), 40)
    ]


def match(dedup: LineDedup, a: str, b: str) -> bool:
    max_length = max(len(a), len(b))
    bound = dedup.bound
    threshold = max(
        min(bound.max_edits, max_length // bound.chars_per_edit),
        max_length * bound.percent // 100,
    )
    return (
        bool(split_words(a) and split_words(b))
        and abs(len(a) - len(b)) <= threshold
        and levenshtein(a, b) <= threshold
    )


@pytest.fixture
def verified_pairs(monkeypatch) -> list[int]:
    """Record the row count of each candidate pair table sent to verification."""
    counts = []
    original_store = runtime.Workspace.store

    def spy_store(workspace, df, purpose):
        stored = original_store(workspace, df, purpose)
        if purpose == "pairs":
            counts.append(stored.count())
        return stored

    monkeypatch.setattr(runtime.Workspace, "store", spy_store)
    return counts


@pytest.mark.parametrize("bound", [0, 1, 2, 5])
def test_banded_distance_matches_levenshtein_within_bound(spark, bound):
    rng = random.Random(bound)
    short_lines = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab", repeat=length)
    ]
    base_lines = [
        "".join(rng.choices("abé😀", k=rng.randrange(90))) for _ in range(300)
    ]
    pairs = [
        *product(short_lines, short_lines),
        *(
            (base, apply_random_edits(rng, base, rng.randrange(9)))
            for base in base_lines
        ),
    ]

    a, b = col("a"), col("b")
    is_candidate = may_be_within_distance(
        bigram_parity_signature(a), bigram_parity_signature(b), bound
    )
    result = create_dataframe(spark, "a string, b string", pairs).select(
        a, b, bounded_edit_distance(a, b, bound), is_candidate
    )
    for left, right, distance, passes_prefilter in result.collect():
        exact = levenshtein(left, right)
        assert distance == (exact if exact <= bound else None) and (
            passes_prefilter or exact > bound
        )


def test_multiword_bands_match_levenshtein_up_to_bound(spark):
    rng, cases = random.Random(0), []
    for length in [61, 62, 63, 124, 125, *rng.choices(range(900), k=70)]:
        base = "".join(rng.choices(rng.choice(["ab", "abcdefgh é😀"]), k=length))
        shift = rng.choice([0, 0, 3, 70, 140])
        shifted = rng.choice(
            [
                base[shift:] + base[:shift],
                base[shift:],
                base[: length // 2] + "z" * shift + base[length // 2 :],
            ]
        )
        pair = rng.sample(
            [
                f"<{base}>",
                apply_random_edits(rng, shifted, rng.choice([0, 5, 40, 100, 300])),
            ],
            2,
        )
        exact = levenshtein(*pair)
        cases += [
            (*pair, bound, exact if exact <= bound else None)
            for bound in (exact - 1, exact, exact + 1, 3 * exact)
        ]
    df = create_dataframe(
        spark,
        "a string, b string, bound int, expected int",
        [*cases, (None, "a", 5, None)],
    ).repartition(4)
    result = df.select(
        "expected", bounded_edit_distance(df.a, df.b, df.bound).alias("distance")
    ).collect()
    assert [row.distance for row in result] == [row.expected for row in result]


def test_removes_exactly_the_lines_with_an_earlier_match(spark):
    rng, dedup = random.Random(3), LineDedup()
    base_lines = [
        "".join(rng.choices("abcdef é😀", k=length))
        for length in (57, 80, 130, 250, 400, 640, 1000)
    ]
    long_lines = [
        apply_random_edits(rng, base, rng.randrange(len(base) // 16 + 2))
        for base in base_lines * 6
    ]
    rows = generate_docs_with_similar_lines(0) + [
        (100 - i, "\n".join(long_lines[i::10])) for i in range(10)
    ]
    lines = {
        (doc_id, i): line
        for doc_id, text in rows
        for i, line in enumerate(text.split("\n"))
    }
    duplicate_keys = {
        later
        for earlier, later in combinations(sorted(lines), 2)
        if match(dedup, lines[earlier], lines[later])
    }

    result = dedup.apply(documents(spark, rows)).collect()
    assert {
        (row.doc_id, removal.line_no) for row in result for removal in row.removed
    } == duplicate_keys
    assert {removal.distance for row in result for removal in row.removed} > {0, 1, 2}
    for row in result:
        line_keys = [(row.doc_id, i) for i in range(row.n_lines)]
        assert row.text == "\n".join(
            lines[key] for key in line_keys if key not in duplicate_keys
        )
        for line_no, distance, *earlier in row.removed:
            assert tuple(earlier) < line_keys[line_no]
            assert (
                levenshtein(lines[line_keys[line_no]], lines[tuple(earlier)])
                == distance
            )


def test_edit_distance_join_finds_all_pairs(spark):
    rows = generate_docs_with_similar_lines(1)
    dedup = LineDedup(EditBound(max_edits=3, chars_per_edit=2))
    distinct_lines = dict.fromkeys(
        line for _, text in sorted(rows) for line in text.split("\n")
    )
    expected = [
        (b, a, levenshtein(a, b))
        for a, b in combinations(distinct_lines, 2)
        if match(dedup, a, b)
    ]
    assert to_multiset(dedup.links(documents(spark, rows))) == to_multiset(expected)


def test_splitting_template_buckets_prunes_candidates_without_losing_matches(
    spark, verified_pairs
):
    rng = random.Random(4)
    templates = [
        "{} was filled into the same long sentence",
        "Überall the same: {} and the same again here",
    ]
    lines = [
        rng.choice(templates).format("".join(rng.choices("abcé😀", k=10)))
        for _ in range(700)
    ]
    lines = list(
        dict.fromkeys(
            lines
            + [
                apply_random_edits(rng, rng.choice(lines), rng.randrange(1, 4))
                for _ in range(500)
            ]
        )
    )
    docs = documents(spark, enumerate(lines))
    links = LineDedup(crowd_lines=20).links(docs)
    assert (
        to_multiset(links) == to_multiset(find_pairs_within_bound(docs, 5))
        and links.count() > 300
    )
    assert sum(verified_pairs) < math.comb(len(lines), 2) / 50


def test_removes_lines_that_match_only_within_a_split_bucket(spark):
    rng = random.Random(6)
    originals = [
        f"This opening is shared by all lines: {rng.getrandbits(64):016x}"
        for _ in range(200)
    ]
    duplicates = [
        line[:-9] + "_" + line[-8 - i % 2 :] for i, line in enumerate(originals[100:])
    ]
    result = LineDedup(crowd_lines=20).apply(
        documents(spark, enumerate(originals + duplicates))
    )
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        enumerate(originals + [""] * len(duplicates))
    )


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghé😀", k=rng.randrange(4, 8)))
        for _ in range(n_words)
    ]


def find_pairs_within_bound(docs, percent: int):
    texts = docs.select("doc_id", "text")
    pairs = texts.toDF("a", "line").join(texts.toDF("b", "earlier_line"), expr("b < a"))
    distances = pairs.select(
        "line", "earlier_line", F.levenshtein("line", "earlier_line").alias("distance")
    )
    return distances.filter(
        f"distance <= greatest(2, greatest(length(line), length(earlier_line)) * {percent} div 100)"
    )


def test_removes_line_with_one_word_replaced(spark):
    rng = random.Random(7)
    originals = [generate_words(rng, n_words) for n_words in (25, 40, 90, 400)]
    duplicates = [
        [*words[:pos], "ZZZZZ", *words[pos + 1 :]]
        for words in originals
        for pos in (0, 12, len(words) - 1)
    ]
    lines = [" ".join(words) for words in originals + duplicates]
    result = LineDedup().apply(documents(spark, enumerate(lines)))
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        enumerate(lines[:4] + [""] * len(duplicates))
    )


def test_bound_is_five_percent_of_longer_line_across_lengths(spark):
    rng, lines, expected = random.Random(8), [], []
    for length, replacement, excess in product(
        (59, 60, 79, 80, 105, 169, 360, 640, 3000), ("", "_"), (0, 1)
    ):
        line, n_edits = rng.choices("abcdefghé😀", k=length), length // 20 + excess
        edit_positions = {
            (2 * i + 1) * length // (2 * n_edits + 1) for i in range(n_edits)
        }
        pair = [
            "".join(line),
            "".join(
                replacement if pos in edit_positions else char
                for pos, char in enumerate(line)
            ),
        ]
        lines += rng.sample(pair, 2)
        expected += [] if excess else [(lines[-1], lines[-2], n_edits)]
    assert to_multiset(
        LineDedup().links(documents(spark, enumerate(lines)))
    ) == to_multiset(expected)


@pytest.mark.parametrize("percent", [0, 5, 20])
def test_edit_distance_join_finds_all_pairs_across_length_ranges(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(segment_shards, "SHARD_CHARS", 2000)
    rng = random.Random(percent)
    base_lines = [
        "".join(rng.choices("ab cé😀", k=length))
        for length in (24, 55, 57, 60, 72, 102, 162)
    ] + ["ab" * 50]
    lines = dict.fromkeys(
        apply_random_edits(rng, base, rng.randrange(len(base) // 12 + 1))
        for base in base_lines * 30
    )
    docs = documents(spark, enumerate(lines))
    links = LineDedup(EditBound(percent)).links(docs)
    assert (
        to_multiset(links) == to_multiset(find_pairs_within_bound(docs, percent))
        and links.count() > 100
    )


def test_resegmenting_lines_with_shared_passage_prunes_candidates_without_losing_matches(
    spark, verified_pairs
):
    rng = random.Random(9)
    passage = generate_words(rng, 7)
    lines = [" ".join(passage + generate_words(rng, 13)) for _ in range(120)]
    lines = dict.fromkeys(
        lines
        + [
            apply_random_edits(rng, rng.choice(lines), rng.randrange(3, 11))
            for _ in range(80)
        ]
    )
    docs = documents(spark, enumerate(lines))
    links = LineDedup(crowd_lines=1).links(docs)
    assert (
        to_multiset(links) == to_multiset(find_pairs_within_bound(docs, 5))
        and links.count() > 30
    )
    assert sum(verified_pairs) < math.comb(len(lines), 2) / 20


def test_candidate_pairs_grow_about_linearly_with_boilerplate_lines(
    spark, verified_pairs
):
    rng = random.Random(5)
    notice = "This site uses cookies to improve your visit. Your reference is"
    totals = []
    for count in (500, 1000):
        lines = [f"{notice} {rng.getrandbits(128):032x}" for _ in range(count)]
        duplicates = [line[:-20] + "__" + line[-19:] for line in lines[::5]]
        result = LineDedup().apply(documents(spark, enumerate(lines + duplicates)))
        assert to_multiset(result.select("doc_id", "text")) == to_multiset(
            enumerate(lines + [""] * len(duplicates))
        )
        totals.append(sum(verified_pairs) - sum(totals))
    assert totals[1] < 2.5 * totals[0] and totals[1] < 3000


def test_handles_edge_case_rows(spark):
    long_line = "".join(random.Random(0).choices("abcdefg ", k=200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n\n"),
        (4, "twice\ntwice"),
        (4, "twice\ntwice"),
        (None, "twice\ntwicE"),
    ]
    rows += [
        (5, long_line),
        (6, f"x{apply_random_edits(random.Random(1), long_line, 30)}y\nrest"),
    ]
    result = LineDedup().apply(documents(spark, rows)).drop("removed")
    assert to_multiset(result) == to_multiset(
        [
            (1, None, 0, 0),
            (2, "", 1, 0),
            (3, "\n \n\n", 4, 0),
            (4, "twice", 2, 1),
            (4, "twice", 2, 1),
        ]
        + [(None, "twicE", 2, 1), (5, long_line, 1, 0), (6, "rest", 2, 1)]
    )


def test_removes_near_duplicate_clusters_with_hot_keys_in_every_block(
    spark, monkeypatch
):
    monkeypatch.setattr(segment_shards, "SHARD_CHARS", 40_000)
    rng = random.Random(10)
    original = " ".join(generate_words(rng, 40))
    separator = "=" * 70_000
    lines = [
        original,
        separator,
        *(apply_random_edits(rng, original, 4) for _ in range(300)),
        f"{separator}=x",
    ]
    result = LineDedup().apply(documents(spark, enumerate(lines)))
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        enumerate(lines[:2] + [""] * 301)
    )


def test_empty_input_returns_empty_result(spark):
    assert LineDedup().apply(documents(spark, [(1, "a line")]).limit(0)).collect() == []


def test_unsplittable_near_duplicates_add_few_index_entries_and_lose_no_matches(
    spark, monkeypatch
):
    entry_counts = []
    original_store = runtime.Workspace.store

    def spy_store(workspace, df, purpose):
        stored = original_store(workspace, df, purpose)
        if purpose == "entries":
            entry_counts.append(stored.count())
        return stored

    monkeypatch.setattr(runtime.Workspace, "store", spy_store)
    rng = random.Random(11)
    original = " ".join(generate_words(rng, 30))
    docs = documents(
        spark,
        enumerate(
            dict.fromkeys(
                apply_random_edits(rng, original, rng.randrange(3, 10))
                for _ in range(150)
            )
        ),
    )
    links = LineDedup(crowd_lines=8).links(docs)
    assert (
        to_multiset(links) == to_multiset(find_pairs_within_bound(docs, 5))
        and links.count() > 1000
    )
    assert max(entry_counts) < 1.5 * entry_counts[0]


def replace_random_substring(rng: random.Random, line: str, length: int) -> str:
    """Replace a random substring of the given length with CJK characters, which the test lines do not contain."""
    start = rng.randrange(len(line) - length)
    return (
        line[:start]
        + "".join(chr(0x4E00 + rng.randrange(9000)) for _ in range(length))
        + line[start + length :]
    )


def test_prunes_distant_variant_comparisons_without_losing_matches(
    spark, verified_pairs
):
    rng = random.Random(12)
    original = "".join(rng.choices("abcdefgh ", k=200))
    close = [replace_random_substring(rng, original, 2) for _ in range(200)]
    distant = [replace_random_substring(rng, original, 14) for _ in range(20)]
    # `intermediate` is 4 edits from the original. `transitive_match` is 10 edits from `intermediate`, its only match.
    intermediate = "_" * 4 + original[4:]
    transitive_match = "_" * 14 + original[14:]
    result = LineDedup().apply(
        documents(
            spark,
            enumerate([original, *close, intermediate, transitive_match, *distant]),
        )
    )
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        enumerate([original, *[""] * 202, *distant])
    )
    assert sum(verified_pairs[1:]) < len(close) * len(distant) / 10


def test_near_duplicate_substrings_produce_few_prefilter_hits(spark, monkeypatch):
    hit_counts = []
    original_likely_in = segment_index.likely_in

    def spy_likely_in(*args):
        result = original_likely_in(*args)
        hit_counts.append(result.count())
        return result

    monkeypatch.setattr(segment_index, "likely_in", spy_likely_in)
    rng = random.Random(13)
    original = "".join(rng.choices("abcdefgh ", k=200))
    lines = [
        replace_random_substring(rng, original, rng.randrange(3, 12))
        for _ in range(100)
    ]
    docs = documents(spark, enumerate(lines))
    assert to_multiset(LineDedup(crowd_lines=8).links(docs)) == to_multiset(
        find_pairs_within_bound(docs, 5)
    )
    assert hit_counts and sum(hit_counts) < sum(map(len, lines)) / 10


def test_near_duplicate_join_does_not_fan_out_per_shared_segment(spark, monkeypatch):
    join_counts = []
    original_lookup = line_dedup.lookup

    def spy_lookup(fact_df, lookup_df, join_keys, *args):
        joined = original_lookup(fact_df, lookup_df, join_keys, *args)
        if join_keys == ["key", "indexed"]:
            join_counts.append(joined.count())
        return joined

    monkeypatch.setattr(line_dedup, "lookup", spy_lookup)
    rng = random.Random(14)
    original = "".join(rng.choices("abcdefgh ", k=300))
    lines = [
        replace_random_substring(rng, original, rng.randrange(3, 14))
        for _ in range(110)
    ]
    docs = documents(spark, enumerate(lines))
    links = LineDedup().links(docs)
    assert (
        to_multiset(links) == to_multiset(find_pairs_within_bound(docs, 5))
        and links.count() > 1000
    )
    assert 0 < sum(join_counts) < math.comb(len(lines), 2)
