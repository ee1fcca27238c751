"""A double-array trie (Aoe 1989) over bytes, with vectorized search from multiple start positions."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie in which byte b leads from node n to ``base[n] + b`` if ``check[base[n] + b] == n``. The root is node 0.

    ``value[n]`` is the value of the key ending at node n, or -1 for a non-terminal node.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie breadth-first, giving each node the first base at which all its child slots are free."""
        bases, parents, terminal_values = {}, {}, {}
        occupied = bytearray(b"\1" + bytes(511))
        search_start = 0
        queue = deque([(0, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                terminal_values[node], keys = values[keys[0]], keys[1:]
            children = {
                label: list(group)
                for label, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue

            # A single child fits any free slot. With multiple children, skip the dense region already scanned.
            min_label = min(children)
            slot = occupied.find(
                0, min_label if len(children) == 1 else max(min_label, search_start)
            )
            while any(occupied[slot - min_label + label] for label in children):
                slot = occupied.find(0, slot + 1)
            bases[node], search_start = slot - min_label, max(search_start, slot)
            occupied.extend(bytes(max(0, slot + 768 - len(occupied))))
            for label, group in children.items():
                child = bases[node] + label
                occupied[child], parents[child] = 1, node
                queue.append((child, depth + 1, group))

        def to_dense_array(entries: dict[int, int], default: int) -> np.ndarray:
            dense = np.full(len(occupied), default, np.int32)
            dense[list(entries)] = list(entries.values())
            return dense

        return cls(
            to_dense_array(bases, 0),
            to_dense_array(parents, -1),
            to_dense_array(terminal_values, -1),
        )

    def matches(
        self, content: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find every key that begins at one of ``starts`` and ends at or before the corresponding limit.

        Returns an array with one column per match and three rows: start, end and value.
        """
        results = [np.zeros((3, 0), np.int64)]
        nodes = np.zeros(len(starts), np.int32)
        positions = starts
        while len(starts):
            children = self.base[nodes] + content[positions]
            has_child = self.check[children] == nodes
            values = self.value[children]
            positions = positions + 1
            matched = np.flatnonzero(has_child & (values >= 0))
            results.append(
                np.array([starts[matched], positions[matched], values[matched]])
            )
            active = np.flatnonzero(has_child & (positions < limits))
            starts = starts[active]
            positions = positions[active]
            limits = limits[active]
            nodes = children[active]
        return np.concatenate(results, axis=1)
