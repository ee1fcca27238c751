"""Edge-case tests for the array helpers."""

import numpy as np
import pytest

from tidemark.llm.arrays import (
    argsort_hashes,
    pack,
    slice_by_size,
    segment_sums,
    unpack,
)


@pytest.mark.parametrize("values", [[], [0], [255, 256, 0], [2**64 - 1, 1]])
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.uint64)), np.uint64).tolist() == values


def test_argsort_orders_hashes_differing_only_in_low_bits():
    hashes = np.random.default_rng(0).choice(
        np.array([1, 2, 3, 2**63, 2**63 + 1, 2**64 - 1], np.uint64), 500
    )
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 2, 0, 1, 0])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_slices_cover_all_items_including_oversized():
    assert list(slice_by_size(np.array([0, 4, 4, 99, 0, 1]), 8)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
