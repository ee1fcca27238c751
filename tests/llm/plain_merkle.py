"""Pure-Python reference implementation of Merkle trees, built level by level."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

Proof = list[tuple[str, str]]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def hash_leaf(row: dict) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256_hex(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def compute_root_from_proof(leaf: str, proof: Proof) -> str:
    return reduce(
        lambda node, siblings: sha256_hex(siblings[0] + node + siblings[1]), proof, leaf
    )


def build_tree(leaves: Sequence[str], fanout: int) -> tuple[str, list[Proof]]:
    level, leaves_per_node, proofs = list(leaves), 1, [[] for _ in leaves]
    while len(level) > 1:
        groups = [
            level[start : start + fanout] for start in range(0, len(level), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        level, leaves_per_node = [
            sha256_hex("".join(group)) for group in groups
        ], leaves_per_node * fanout
    return level[0], proofs


def iter_manifest_entries(
    rows: Sequence[dict], fanout: int = 16
) -> Iterator[tuple[dict, str, str, Proof]]:
    """Yield each row with its source's subtree root, the overall root and its inclusion proof."""
    by_source: dict[str | None, list[dict]] = {}
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"], hash_leaf(row))
    ):
        by_source.setdefault(row["source"], []).append(row)
    groups = [
        by_source[name]
        for name in sorted(
            by_source, key=lambda name: (name is not None, (name or "").encode())
        )
    ]
    subtrees = [
        build_tree([hash_leaf(row) for row in group], fanout) for group in groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], fanout)
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        yield from (
            (row, subroot, root, proof + subroot_proof)
            for row, proof in zip(group, proofs)
        )
