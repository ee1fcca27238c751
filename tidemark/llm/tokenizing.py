"""Encoding texts with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidemark.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
)
from tidemark.llm.words import Words, hash_words

_CACHE_SLOTS = 1 << 22
_CACHE_IDS = 1 << 23

# New words are encoded many to a text, each followed by this word, whose id then shows where they end.
_SEPARATOR = "^"

# By byte: punctuation that commonly trails a word, and the letters after which it is set apart.
_IS_MARK, _IS_LETTER = (
    np.isin(np.arange(256), list(each.encode()))
    for each in (".,!?;:", string.ascii_letters)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TextEncoder:
    """Encodes whole texts without special tokens, truncation or padding.

    ``by_word`` is for tokenizers that drop white space and look neither across it nor from a letter to punctuation.
    A text's ids are then those of its words in turn, and the library is asked only about words that this process
    has not met lately.
    """

    definition: str
    by_word: bool
    vocabulary_size: int

    @classmethod
    def from_file(cls, path: str, by_word: bool = False) -> TextEncoder:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        probe = " One two,  three\n\tfour\x0b5\x0c6\r\nA. b! c? d;e: it's."
        apart = _separate_punctuation(pa.array([probe]))[0].as_py()
        whole, *words = tokenizer.encode_batch(
            [probe, *apart.split()], add_special_tokens=False
        )
        if by_word and whole.ids != [each for word in words for each in word.ids]:
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )
        return cls(definition, by_word, max(tokenizer.get_vocab().values()) + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has. A null text is empty."""
        if not self.by_word:
            return _encode_texts(self._tokenizer, texts.fill_null("").to_pylist())
        words = Words.of(_separate_punctuation(texts))
        pool, starts, lengths = self._cache.look_up(words.vocabulary)
        return pool[
            concat_ranges(starts[words.codes], lengths[words.codes])
        ], words.total(lengths)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, but the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _load_tokenizer(self.definition)

    @cached_property
    def _cache(self) -> _WordCache:
        return _WordCache(self._tokenizer)


class _WordCache:
    """The ids of recent words, in fixed memory. A word's 64-bit hash names its slot and tells whether it is there."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._separator, _ = _encode_texts(tokenizer, [_SEPARATOR])
        self._ends_word = _build_word_end_mask(tokenizer)
        self._slots = np.zeros(
            _CACHE_SLOTS,
            [("hash", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self._pool = np.empty(_CACHE_IDS, np.uint32)
        self._used = 0

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and the start and length in it of each word's."""
        if self._used >= _CACHE_IDS:
            self._slots[:], self._used = 0, 0
        hashes = hash_words(words)
        places = (hashes % np.uint64(_CACHE_SLOTS)).view(np.int64)
        found = self._slots[places]

        new = np.flatnonzero(found["hash"] != hashes)
        is_plain = (
            pc.utf8_is_alpha(words.take(new)).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        plain, others = (
            words.take(new[mask]).to_numpy(zero_copy_only=False)
            for mask in (is_plain, ~is_plain)
        )
        new = np.concatenate([new[is_plain], new[~is_plain]])
        ids, lengths = map(
            np.concatenate,
            zip(self._encode_plain(plain), *map(self._encode, batched(others, 128))),
        )
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        found[new] = np.rec.fromarrays(
            [hashes[new], start + lengths_to_offsets(lengths)[:-1], lengths],
            dtype=found.dtype,
        )
        self._slots[places[new]] = found[new]
        return self._pool, found["start"].copy(), found["length"].copy()

    def _encode_plain(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of letters alone need no separator if each has just one id that ends a word."""
        ids, _ = _encode_texts(
            self._tokenizer, [" ".join(group) for group in batched(words, 128)]
        )
        ends = np.flatnonzero(self._ends_word[ids])
        return (
            (ids, np.diff(ends, prepend=-1))
            if len(ends) == len(words)
            else _encode_texts(self._tokenizer, words)
        )

    def _encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = f" {_SEPARATOR} ".join([*words, ""])
        ids = np.array(
            self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                0
            ].ids,
            np.uint32,
        )
        if len(self._separator) == 1 and np.count_nonzero(
            ends := ids == self._separator
        ) == len(words):
            return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1
        return _encode_texts(self._tokenizer, words)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Put a space between a letter and punctuation, so that a word is the same word with and without it."""
    content, lengths = text_bytes(texts)
    marks = np.flatnonzero(_IS_MARK.take(content))
    marks = marks[_IS_LETTER[content[marks - 1]]]
    added = np.diff(np.searchsorted(marks, lengths_to_offsets(lengths)))
    return to_binary_array(np.insert(content, marks, ord(" ")), lengths + added).view(
        pa.string()
    )


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Marks the ids that end a word; none unless the vocabulary has such an id for every last byte."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    marked = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix and all(byte + suffix in vocabulary for byte in ByteLevel.alphabet()):
        marked[
            [each for token, each in vocabulary.items() if token.endswith(suffix)]
        ] = True
    return marked


def _encode_texts(
    tokenizer: Tokenizer, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    encoded = tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
    ids = np.fromiter(chain.from_iterable(each.ids for each in encoded), np.uint32)
    return ids, np.fromiter(map(len, encoded), np.int64)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
