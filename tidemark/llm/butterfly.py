"""Merkle trees and inclusion proofs built with a butterfly exchange, using only built-in Spark functions.

A tree's leaves are split into aligned *parts* of ``fanout**2`` leaves, and each part hashes its own subtree. In each
round, parts whose numbers differ in a single base-``fanout`` digit form a group and exchange their current subtree
roots. Each member then computes the parent hash independently. After the last round, every part has the root and all
sibling hashes on its path to the root, so no top-down pass is needed and no group is larger than the fanout.

Digests are lowercase hexadecimal SHA-256 and are hashed as strings. A proof is a list of steps from leaf to root, each
holding the concatenated ``left`` and ``right`` sibling hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from tidemark.llm.runtime import Workspace
from tidemark.operators.joins import lookup

_PROOF_TYPE = "array<struct<left:string,right:string>>"


def sha256_hex(text: Column) -> Column:
    return sha2(text, 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf hash and its proof. Return null if the proof is null."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha256_hex(concat(step["left"], node, step["right"])),
    )


def concat_proof_siblings(proof: Column | str) -> Column:
    """Concatenate all sibling hashes in a proof, level by level and from left to right."""
    return array_join(
        transform(proof, lambda step: concat(step["left"], step["right"])), ""
    )


@dataclass(frozen=True)
class MerkleTreeBuilder:
    """Builds trees by hashing groups of ``fanout`` nodes until one remains. A trailing group of one is hashed too."""

    fanout: int

    def __post_init__(self) -> None:
        if not 2 <= self.fanout <= 64:
            raise ValueError("fanout must lie between 2 and 64")

    def grow(self, workspace: Workspace, leaves: DataFrame) -> DataFrame:
        """Build any number of trees from rows with a ``tree``, an ``offset`` within it, a ``leaf`` and its ``id``.

        Returns one row per ``tree`` and ``part``, with the part's ``ids`` and ``leaves``, the tree's ``size`` and
        ``root``, and the ``upper`` proof steps shared by all leaves in the part.
        """
        part_size = self.fanout**2
        members = sort_array(collect_list(struct("offset", "id", "leaf"))).alias(
            "members"
        )
        parts = leaves.groupBy(
            "tree", _int_div(col("offset"), part_size).alias("part")
        ).agg(members)
        parts = parts.select(
            "tree",
            "part",
            col("members.id").alias("ids"),
            col("members.leaf").alias("leaves"),
        )
        parts = workspace.store(parts, "parts")

        size = col("size")
        with_size = lookup(
            parts,
            parts.groupBy("tree").agg(F.sum(F.size("ids")).alias("size")),
            ["tree"],
            "inner",
        )
        part_root = (
            when(size == 1, col("leaves")[0])
            .when(size <= self.fanout, self.parents()[0])
            .otherwise(sha256_hex(array_join(self.parents(), "")))
        )
        empty_proof = array().cast(_PROOF_TYPE).alias("upper")
        roots = workspace.store(
            with_size.select(
                "tree", "part", "size", part_root.alias("root"), empty_proof
            ),
            "roots",
        )

        multipart_roots = roots.filter(size > part_size)
        span = 1
        max_tree_size = roots.agg(F.max(size)).first()[0] or 0
        while span * part_size < max_tree_size:
            multipart_roots = self._swap(multipart_roots, span)
            span = span * self.fanout
        return parts.join(
            multipart_roots.unionByName(roots.filter(size <= part_size)),
            ["tree", "part"],
        )

    def parents(self) -> Column:
        """Compute the parent hashes of a part's ``leaves``."""
        starts = sequence(lit(1), F.size("leaves"), lit(self.fanout))
        return transform(
            starts,
            lambda start: sha256_hex(
                array_join(F.slice("leaves", start, self.fanout), "")
            ),
        )

    def proof(self, leaf_index: Column) -> Column:
        """Build the inclusion proof for the leaf at ``leaf_index`` in a part. Requires a ``parents`` column."""
        parent_index = _int_div(leaf_index, self.fanout).cast("int")
        lower_steps = array(
            self._step(col("leaves"), leaf_index),
            self._step(col("parents"), parent_index),
        )
        height = (col("size") > 1).cast("int") + (col("size") > self.fanout).cast("int")
        return concat(F.slice(lower_steps, 1, height), col("upper"))

    def _step(self, level: Column, index: Column) -> Column:
        n_left = index % self.fanout
        left = F.slice(level, index - n_left + 1, n_left)
        right = F.slice(level, index + 2, self.fanout - 1 - n_left)
        return struct(
            array_join(left, "").alias("left"), array_join(right, "").alias("right")
        )

    def _swap(self, parts: DataFrame, span: int) -> DataFrame:
        """Run one exchange round. On input, each part holds the root of an aligned subtree of ``span`` parts.

        A part exchanges roots with the parts at the same offset (``lane``) in the sibling subtrees. A tree's last
        subtree may be incomplete, in which case its parts are replicated round-robin to fill the missing lanes.
        """
        part = col("part")
        subtree = _int_div(col("part"), span)
        n_parts = _int_div(col("size") - 1, self.fanout**2) + 1
        child_index = (subtree % self.fanout).cast("int")
        own_lane = part % span
        n_subtree_parts = least(n_parts - subtree * span, lit(span))
        lanes = sequence(
            own_lane,
            when(child_index > 0, span - 1).otherwise(own_lane),
            n_subtree_parts,
        )
        is_own_lane = col("lane") == own_lane
        replicated = parts.withColumn("lane", explode(lanes)).withColumn(
            "upper", when(is_own_lane, col("upper"))
        )

        group_window = Window.partitionBy(
            "tree", _int_div(subtree, self.fanout), "lane"
        )
        group_roots = sort_array(
            collect_list(struct("part", "root")).over(group_window)
        )["root"]
        members = replicated.withColumn("heard", group_roots).filter(is_own_lane)
        parent_cols = {
            "root": sha256_hex(array_join("heard", "")),
            "upper": array_append("upper", self._step(col("heard"), child_index)),
        }
        updates = {
            name: when(n_parts > span, value).otherwise(col(name))
            for name, value in parent_cols.items()
        }
        return members.withColumns(updates).drop("lane", "heard")


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
