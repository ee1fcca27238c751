"""Per-task state for reverse search: an inverted index of the items and the running top-k documents for each item."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidemark.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_size,
    segment_sums,
    text_bytes,
)
from tidemark.llm.words import Words

# Byte translation table that maps non-alphanumeric ASCII characters to spaces and A-Z to a-z.
_TERM_BYTES = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else 32
        for byte in bytes(range(256)).lower()
    ],
    "u1",
)

# Batch size for document scoring, measured in postings plus score matrix cells.
_SLICE_CELLS = 1 << 20


def extract_terms(texts: pa.Array) -> Words:
    """Tokenise texts into runs of ASCII alphanumeric and non-ASCII characters, lower-casing A-Z."""
    content, lengths = text_bytes(texts)
    return Words.of(to_binary_array(_TERM_BYTES[content], lengths).view(pa.string()))


@dataclass(frozen=True)
class TermCounts:
    """Distinct ``terms`` and their ``counts`` for a batch of texts. ``sizes`` holds the number of entries per text."""

    terms: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, term_ids: np.ndarray, lengths: np.ndarray) -> TermCounts:
        """Count term ids per text, given the text ``lengths``. Negative ids are ignored."""
        keys, counts = np.unique(
            (parent_indices(lengths) << 32 | term_ids)[term_ids >= 0],
            return_counts=True,
        )
        return cls(
            keys.astype(np.int32),
            counts,
            np.bincount(keys >> 32, minlength=len(lengths)),
        )


class ItemIndex:
    """An inverted index that maps each term to the items containing it and its frequency in each."""

    def __init__(self, texts: pa.Array) -> None:
        words = extract_terms(texts)
        term_counts = TermCounts.of(words.codes, words.lengths)
        term_order = np.argsort(term_counts.terms, kind="stable")
        self.n_items = len(texts)
        self.n_terms = len(words.vocabulary)
        self._numbers = {
            term: term_id for term_id, term in enumerate(_vocabulary_as_bytes(words))
        }
        self._items = parent_indices(term_counts.sizes)[term_order]
        self._repeats = term_counts.counts[term_order]
        self._lengths = np.bincount(term_counts.terms, minlength=self.n_terms)
        self._starts = lengths_to_offsets(self._lengths)

    def count(self, texts: pa.Array) -> tuple[TermCounts, np.ndarray]:
        """Return each text's counts of indexed terms and its total length, including unindexed terms."""
        words = extract_terms(texts)
        term_ids = np.array(
            [self._numbers.get(term, -1) for term in _vocabulary_as_bytes(words)],
            np.int64,
        )
        return TermCounts.of(term_ids[words.codes], words.lengths), words.lengths

    def scores(
        self, terms: np.ndarray, impacts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield document slices, each with a document-by-item matrix of the summed ``impacts`` of matching terms."""
        offsets = lengths_to_offsets(sizes)
        for batch in slice_by_size(
            segment_sums(self._lengths[terms], sizes) + self.n_items, _SLICE_CELLS
        ):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            n_postings = self._lengths[terms[term_slice]]
            postings = concat_ranges(self._starts[terms[term_slice]], n_postings)
            cells = (
                np.repeat(parent_indices(sizes[batch]) * self.n_items, n_postings)
                + self._items[postings]
            )
            scores = np.zeros((batch.stop - batch.start, self.n_items), np.int64)
            np.add.at(
                scores.ravel(),
                cells,
                np.repeat(impacts[term_slice], n_postings) * self._repeats[postings],
            )
            yield batch, scores


class TopKDocuments:
    """Per-item heaps of at most ``top`` documents with positive scores. Ties are broken by smallest id, nulls last."""

    def __init__(self, n_items: int, top: int) -> None:
        self._top = top
        self._heaps: list[list[tuple[int, bool, int]]] = [[] for _ in range(n_items)]
        self._floors = np.ones(n_items, np.int64)

    def offer(self, ids: pa.Array, scores: np.ndarray) -> None:
        """Update the heaps from one row of ``scores`` per id. Candidates are prefiltered in NumPy."""
        has_id = ids.is_valid().to_numpy(zero_copy_only=False)
        id_values = ids.fill_null(0).to_numpy()
        docs, items = np.nonzero(scores >= self._floors)
        order = np.lexsort(
            (id_values[docs], ~has_id[docs], -scores[docs, items], items)
        )
        docs, items = docs[order], items[order]
        in_top_k = np.arange(len(items)) - np.searchsorted(items, items) < self._top
        docs, items = docs[in_top_k], items[in_top_k]

        entries = zip(
            scores[docs, items].tolist(),
            has_id[docs].tolist(),
            (~id_values[docs]).tolist(),
        )
        for item, entry in zip(items.tolist(), entries):
            heap = self._heaps[item]
            (heapq.heappush if len(heap) < self._top else heapq.heappushpop)(
                heap, entry
            )
            if len(heap) == self._top:
                self._floors[item] = heap[0][0]

    def __iter__(self) -> Iterator[tuple[int, int | None, int]]:
        """Yield the item index, document id and score of every heap entry."""
        for item, heap in enumerate(self._heaps):
            yield from (
                (item, ~inverted_id if has_id else None, score)
                for score, has_id, inverted_id in heap
            )


def _vocabulary_as_bytes(words: Words) -> np.ndarray:
    return words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
