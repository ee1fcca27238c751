"""Structural text statistics and the ratio features that quality models derive from them."""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import greatest, lit

from tidemark.llm.arrays import parent_indices, segment_sums, text_bytes
from tidemark.llm.runtime import make_text_udf
from tidemark.llm.words import Words

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_digits": string.digits,
    "n_capitals": string.ascii_uppercase,
}
COUNTS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_repeat_words",
)

# Each measure is a (numerator, denominator) pair of counts. The ratio is 0 when the denominator is 0.
MEASURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def text_statistics(spark: SparkSession, text: Column | str) -> Column:
    """Return a struct column of ``COUNTS`` over the full text. See ``count_structure`` for definitions."""
    return make_text_udf(
        spark, _count_as_struct, ", ".join(f"{name} bigint" for name in COUNTS)
    )(text)


def measure_column(statistics: Column, name: str) -> Column:
    numerator, denominator = MEASURES[name]
    return statistics[numerator] / greatest(statistics[denominator], lit(1))


def measure_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a feature matrix with one row per text and one column per entry in ``MEASURES``."""
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom in MEASURES.values()]
    )


def count_structure(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute ``COUNTS`` for each text. All counts are 0 for null or blank texts.

    ``word_chars`` counts the code points in words. Lines are split on line feeds and blank lines are ignored.
    ``n_dup_lines`` counts duplicates of an earlier line, ``n_doubled_words`` counts words equal to the previous
    word, and ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    counts = {
        "n_words": words.lengths,
        "word_chars": words.total(pc.utf8_length(words.vocabulary).to_numpy()),
    }
    vocab_bytes, lengths = text_bytes(words.vocabulary)
    for name, characters in _CHARACTER_CLASSES.items():
        in_class = np.isin(np.arange(256), list(characters.encode()))
        counts[name] = words.total(segment_sums(in_class[vocab_bytes], lengths))
    return counts | _count_lines(texts) | _count_repetitions(words)


def _count_as_struct(texts: pa.Array) -> pa.Array:
    counts = count_structure(texts, Words.of(texts))
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], COUNTS)


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    n_codes = len(lines.dictionary)
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy()[codes]
        > 0
    )
    text_indices = parent_indices(pc.list_value_length(lines_by_text).to_numpy())[
        has_word
    ]

    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(text_indices * n_codes + codes[has_word]) // n_codes,
        minlength=len(texts),
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _count_repetitions(words: Words) -> dict[str, np.ndarray]:
    # Assign ids per (text, word) pair so that matches never cross text boundaries.
    vocab_size = len(words.vocabulary)
    n_words = len(words.codes)
    word_keys, word_ids = np.unique(
        parent_indices(words.lengths) * vocab_size + words.codes, return_inverse=True
    )
    _, bigrams = np.unique(word_ids[:-1] * n_words + word_ids[1:], return_inverse=True)
    _, trigrams, frequency = np.unique(
        bigrams[:-1] * n_words + word_ids[2:], return_inverse=True, return_counts=True
    )

    is_doubled, is_repeated = np.zeros((2, n_words), bool)
    is_doubled[1:] = word_ids[1:] == word_ids[:-1]
    is_repeated[np.flatnonzero(frequency[trigrams] > 1)[:, None] + np.arange(3)] = True
    return {
        "n_distinct_words": np.bincount(
            word_keys // vocab_size, minlength=len(words.lengths)
        ),
        "n_doubled_words": segment_sums(is_doubled, words.lengths),
        "n_repeat_words": segment_sums(is_repeated, words.lengths),
    }
