"""Tiled verification of candidate line pairs, which avoids shuffling a copy of the text for every pair.

Lines are hash-partitioned into blocks, and the pairs between two blocks form a tile. Each text is sent once to every
tile that needs it, regardless of how many of the tile's pairs reference it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, explode, lit, pmod, xxhash64

from tidemark.llm.edit_bound import EditBound
from tidemark.llm.edit_distance import pair_edit_distances
from tidemark.llm.runtime import prepare

# Approximate character limit per tile, summed over the longer line of each pair. Bounds a tile's memory and run time.
TILE_CHARS = 1 << 23


def find_matching_pairs(
    pairs: DataFrame, lines: DataFrame, bound: EditBound
) -> DataFrame:
    """Return the ``number``, ``earlier_number`` and ``distance`` of each pair within the edit bound.

    ``pairs`` is materialized and has both line numbers and the ``longer`` length. ``lines`` has ``number``, ``line``.
    """
    prepare(pairs.sparkSession)
    n_blocks = math.ceil(
        math.sqrt((pairs.agg(F.sum("longer")).first()[0] or 1) / TILE_CHARS)
    )
    tiles = (
        assign_tiles(pairs, lines, n_blocks)
        .repartition(n_blocks * n_blocks, "tile")
        .groupBy("tile")
    )
    return tiles.applyInArrow(
        lambda tile: _verify_tile_pairs(tile, bound),
        "number bigint, earlier_number bigint, distance int",
    )


def assign_tiles(pairs: DataFrame, lines: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each pair to a ``tile`` and union the result with one copy of each line per tile that references it."""
    row, column = (
        pmod(xxhash64(name), lit(n_blocks)) for name in ("number", "earlier_number")
    )
    tiled = pairs.withColumn("tile", row * n_blocks + column)

    line_refs = tiled.select(
        "tile", explode(array("number", "earlier_number")).alias("number")
    )
    texts = lines.join(
        line_refs.groupBy("number").agg(collect_set("tile").alias("tiles")), "number"
    )
    return tiled.unionByName(
        texts.select(explode("tiles").alias("tile"), "number", "line"),
        allowMissingColumns=True,
    )


def _verify_tile_pairs(tile: pa.Table, bound: EditBound) -> pa.Table:
    texts = tile.filter(tile["line"].is_valid()).sort_by("number")
    pairs = tile.filter(tile["line"].is_null())
    numbers = pairs.select(["number", "earlier_number"])
    left, right = (
        np.searchsorted(texts["number"].to_numpy(), column.to_numpy())
        for column in numbers.columns
    )
    max_edits = bound.edits_of(pairs["longer"].to_numpy().astype(np.int64))
    distances = pair_edit_distances(
        texts["line"].combine_chunks(), left, right, max_edits
    )
    return numbers.append_column("distance", pa.array(distances, pa.int32())).filter(
        distances <= max_edits
    )
