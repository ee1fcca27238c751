"""Jaccard similarity join of one bounded tile, using set-relation skipping (Wang, Qin, Lin, Zhang and Chang 2017).

*Index-level skipping.* Each token's posting list is split into blocks by set size, sorted by token position. All sets
in a block require the same overlap, so once one fails the position filter the rest of the block can be skipped.

*Answer-level skipping.* Similar sets are probed consecutively. A set's overlaps are computed incrementally from those
of the previous set, using the few tokens in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from tidemark.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    segment_sums,
)


@dataclass(frozen=True)
class JaccardThreshold:
    """Size and overlap bounds implied by a minimum Jaccard similarity, in exact integer arithmetic."""

    similarity: Fraction

    def least_size(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set, which is also the minimum overlap with any match."""
        return -(-size * self.similarity.numerator // self.similarity.denominator)

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.similarity.as_integer_ratio()
        return -(-(size + other_size) * numerator // (numerator + denominator))

    def reach(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that meets the threshold with the given overlap."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return overlap * (numerator + denominator) // numerator - size


class Tile:
    """Sets in ascending order of size.

    ``tokens`` holds ``lengths[i]`` tokens of set i, rarest first. Its other ``sizes[i] - lengths[i]`` tokens occur
    in no other set and are treated as sorting before the stored ones.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        tokens: np.ndarray,
        lengths: np.ndarray,
        threshold: JaccardThreshold,
    ) -> None:
        self.sizes = sizes
        self.lengths = lengths
        self.threshold = threshold
        self.starts = lengths_to_offsets(lengths)
        self.spellings, self.tokens = np.unique(tokens, return_inverse=True)
        self.prefix_lengths = np.maximum(lengths - threshold.least_size(sizes) + 1, 0)

    def tokens_of(self, set_id: int) -> np.ndarray:
        return self.tokens[self.starts[set_id] : self.starts[set_id + 1]]

    def links(
        self, is_owned: np.ndarray, *group_labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set with the earlier similar sets that have a different label in every ``group_labels`` array.

        A pair can occur in several tiles. To avoid duplicates, it is emitted only where ``is_owned`` flags the later
        set's entry in ``tokens`` for their first shared token.
        """
        index = _BlockIndex(self)
        overlap_cache = _OverlapCache(self)
        probes = np.flatnonzero(segment_sums(is_owned, self.lengths))

        # Sort by MinHash: a token's low bits are a hash, and sets share a minimum at a rate equal to their similarity.
        min_hashes = np.minimum.reduceat(
            self.spellings[self.tokens] & 0xFFFFFFFF, self.starts[:-1]
        )
        for set_id in probes[np.argsort(min_hashes[probes], kind="stable")].tolist():
            candidates, first_shared = index.probe(set_id)
            is_eligible = (candidates < set_id) & is_owned[
                self.starts[set_id] + first_shared
            ]
            for labels in group_labels:
                is_eligible &= labels[candidates] != labels[set_id]
            if is_eligible.any():
                candidates = candidates[is_eligible]
                min_overlap = self.threshold.least_overlap(
                    self.sizes[set_id], self.sizes[candidates]
                )
                yield set_id, candidates[
                    overlap_cache.overlaps(set_id, candidates) >= min_overlap
                ]


class _BlockIndex:
    """An inverted index of all set prefixes, sorted by token, then by set size, then by position."""

    def __init__(self, tile: Tile) -> None:
        self._tile = tile
        self._width = int(tile.sizes.max()) + 1
        set_ids = parent_indices(tile.prefix_lengths)
        entries = concat_ranges(tile.starts[:-1], tile.prefix_lengths)
        positions = tile.sizes[set_ids] - (tile.starts[set_ids + 1] - entries)
        block_keys = tile.tokens[entries] * self._width + tile.sizes[set_ids]

        order = np.lexsort((positions, block_keys))
        is_block_start = run_starts(block_keys[order])
        self._blocks = block_keys[order][is_block_start]
        self._block_starts = np.flatnonzero(is_block_start)
        self._entries = (np.cumsum(is_block_start) - 1) * self._width + positions[order]
        self._members = set_ids[order]

    def probe(self, set_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets that pass the size and position filters, and where each first matches this set's prefix."""
        tile = self._tile
        threshold = self._tile.threshold
        size = self._tile.sizes[set_id]
        positions = np.arange(tile.prefix_lengths[set_id])
        token_keys = tile.tokens_of(set_id)[positions] * self._width
        max_sizes = np.minimum(
            size, threshold.reach(size, tile.lengths[set_id] - positions)
        )
        first_block = np.searchsorted(
            self._blocks, token_keys + threshold.least_size(size)
        )
        n_blocks = np.maximum(
            np.searchsorted(self._blocks, token_keys + max_sizes, "right")
            - first_block,
            0,
        )

        blocks = concat_ranges(first_block, n_blocks)
        set_sizes = self._blocks[blocks] % self._width
        starts = self._block_starts[blocks]
        last_position = set_sizes - threshold.least_overlap(size, set_sizes)
        n_entries = (
            np.searchsorted(
                self._entries, blocks * self._width + last_position, "right"
            )
            - starts
        )

        first_shared = np.full(len(tile.sizes), len(positions))
        np.minimum.at(
            first_shared,
            self._members[concat_ranges(starts, n_entries)],
            np.repeat(parent_indices(n_blocks), n_entries),
        )
        candidates = np.flatnonzero(first_shared < len(positions))
        return candidates, first_shared[candidates]


class _OverlapCache:
    """A cache of the overlap counts known so far for the most recently probed set."""

    def __init__(self, tile: Tile) -> None:
        self._tile, self._tokens = tile, tile.tokens[:0]
        self._holds = np.zeros(len(tile.spellings), bool)
        self._known = np.zeros(len(tile.sizes), bool)
        self._overlaps = np.zeros(len(tile.sizes), np.int64)

    def overlaps(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        tile = self._tile
        added, removed = self._move_to(tile.tokens_of(set_id))
        recompute_cost = tile.lengths[candidates[self._known[candidates]]].sum()
        if (
            recompute_cost
            and self._frequencies[added].sum() + self._frequencies[removed].sum()
            < recompute_cost
        ):
            self._overlaps += self._holders(added) - self._holders(removed)
        else:
            self._known[:] = False

        uncached = candidates[~self._known[candidates]]
        candidate_tokens = tile.tokens[
            concat_ranges(tile.starts[uncached], tile.lengths[uncached])
        ]
        self._overlaps[uncached], self._known[uncached] = (
            segment_sums(self._holds[candidate_tokens], tile.lengths[uncached]),
            True,
        )
        return self._overlaps[candidates]

    def _move_to(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        previous_tokens, self._tokens = self._tokens, tokens
        added = tokens[~self._holds[tokens]]
        self._holds[previous_tokens] = False
        self._holds[tokens] = True
        return added, previous_tokens[~self._holds[previous_tokens]]

    def _holders(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each set contains."""
        starts, set_ids = self._lists
        return np.bincount(
            set_ids[concat_ranges(starts[tokens], self._frequencies[tokens])],
            minlength=len(self._known),
        )

    @cached_property
    def _frequencies(self) -> np.ndarray:
        return np.bincount(self._tile.tokens)

    @cached_property
    def _lists(self) -> tuple[np.ndarray, np.ndarray]:
        return (
            lengths_to_offsets(self._frequencies),
            parent_indices(self._tile.lengths)[np.argsort(self._tile.tokens)],
        )
