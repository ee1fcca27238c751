"""Word tokenisation and n-gram hashing for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from tidemark.llm.arrays import lengths_to_offsets, segment_sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Return a Spark expression for the number of words, or 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool = False) -> Words:
        """Split texts into words. Null text has no words, and ``lower_case`` affects only A-Z."""
        texts = texts.fill_null("")
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower_case else texts
        )
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        lengths = pc.list_value_length(tokens).to_numpy()

        # Drop the empty tokens produced by leading or trailing whitespace.
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        return cls(encoded.dictionary, codes[is_word], segment_sums(is_word, lengths))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value per vocabulary entry) over the words of each text."""
        return segment_sums(word_values[self.codes], self.lengths)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across processes."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def ngram_hashes(
    word_hashes: np.ndarray, lengths: np.ndarray, order: int
) -> np.ndarray:
    """Return a 64-bit hash of the n-gram of ``order`` words ending at each word. Each text is left-padded."""
    text_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    result = word_hashes
    for _ in range(order - 1):
        result = np.roll(result, 1)
        result[text_starts] = 0
        splitmix64_in_place(result)
        result += word_hashes
    return result


def splitmix64_in_place(values: np.ndarray) -> None:
    """Apply one SplitMix64 step in place, using the published constants."""
    values += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
