"""Trace transfers forward in time from source holders to find who may have received their units."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    struct,
)

from tidemark.functions.money import ExactSum, to_dollars
from tidemark.operators.activity import scale_activity, sum_activity
from tidemark.operators.components import symmetrise_edges
from tidemark.operators.joins import lookup
from tidemark.sources.scratch import materialize, scratch_folder

_ARRIVAL_COLUMNS = ("holder_id", "exposed_on", "hops", "source_id")


def trace_exposure(transfers: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the non-source holders reachable from ``sources`` by a path of transfers with non-decreasing dates.

    Each holder's best path is chosen by earliest ``exposed_on``, then fewest ``hops``, then smallest ``source_id``.
    A later but shorter path to one holder may be the best route to the next, so the search is breadth-first.
    Iteration n finds the edges first reachable in n hops. Each edge is traversed once and then removed, so the
    number of iterations is set by the length of the longest required path.
    """
    edges = symmetrise_edges(
        transfers.select("holder_a", "holder_b", "trade_date"), "holder_a", "holder_b"
    ).distinct()
    source_ids = sources.select("holder_id").distinct()
    edges = lookup(edges, source_ids.toDF("neighbour"), ["neighbour"], "anti")
    initial_columns = {
        "exposed_on": lit(None).cast("date"),
        "source_id": col("holder_id"),
    }
    frontier = source_ids.withColumns(initial_columns)
    arrivals_dir = scratch_folder(transfers.sparkSession, "arrivals")
    edges_dir = None

    for hops in count(1):
        previous_edges_dir = edges_dir
        edges_dir = scratch_folder(arrivals_dir.spark, "links")
        observation = Observation()
        edges = edges_dir.overwrite_parquet(
            _with_min_source(edges, frontier).observe(
                observation, F.count("source_id").alias("n")
            )
        )
        if previous_edges_dir:
            previous_edges_dir.discard()
        frontier = (arrivals_dir / f"hops={hops}").overwrite_parquet(
            _select_best_arrivals(edges.dropna(subset="source_id"))
        )
        edges = edges.filter(isnull("source_id")).drop("source_id")
        if not observation.get["n"]:
            break
    edges_dir.discard()

    best_paths = (
        arrivals_dir.spark.read.parquet(arrivals_dir.path)
        .groupBy("holder_id")
        .agg(F.min(struct(*_ARRIVAL_COLUMNS[1:])).alias("best"))
    )
    return materialize(best_paths.select("holder_id", "best.*"), "exposed")


def _with_min_source(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Add the smallest source id that reached each edge's ``node`` by its date, if any, without duplicating edges."""
    arrivals = collect_list(struct("exposed_on", "source_id")).alias("arrivals")
    arrivals_by_node = frontier.groupBy(col("holder_id").alias("node")).agg(arrivals)
    eligible_arrivals = F.filter(
        "arrivals",
        lambda arrival: ~(arrival["exposed_on"] > col("trade_date")).eqNullSafe(True),
    )
    return (
        lookup(edges, arrivals_by_node, ["node"])
        .withColumn("source_id", array_min(eligible_arrivals["source_id"]))
        .drop("arrivals")
    )


def _select_best_arrivals(traversed_edges: DataFrame) -> DataFrame:
    """Keep arrivals that lower a holder's running minimum source id. Even a hub has at most one row per day."""
    by_holder_day = traversed_edges.groupBy(
        col("neighbour").alias("holder_id"), col("trade_date").alias("exposed_on")
    )
    preceding_window = (
        Window.partitionBy("holder_id")
        .orderBy("exposed_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_min = by_holder_day.agg(
        F.min("source_id").alias("source_id")
    ).withColumn("rival", F.min("source_id").over(preceding_window))
    return with_previous_min.filter(
        isnull("rival") | (col("source_id") < col("rival"))
    ).drop("rival")


def attach_redemptions_since_exposure(
    exposed: DataFrame, redemptions: DataFrame, holder_ratings: DataFrame
) -> DataFrame:
    """Add each holder's redemption count and USD total on or after ``exposed_on``, counted once per info row."""
    daily_totals = sum_activity(redemptions, ["holder_id", "trade_date"])
    since_exposure = lookup(
        daily_totals,
        exposed,
        ["holder_id"],
        "semi",
        col("trade_date") >= col("exposed_on"),
    )
    info_row_counts = holder_ratings.groupBy("holder_id").agg(
        F.sum("copies").alias("copies")
    )
    totals = scale_activity(
        sum_activity(since_exposure, ["holder_id"]).join(
            info_row_counts, "holder_id", "left"
        ),
        "copies",
    )
    return exposed.join(totals, "holder_id", "left").select(
        *_ARRIVAL_COLUMNS,
        coalesce("trade_count", lit(0)).alias("redemption_count"),
        to_dollars(ExactSum.held_in(totals).scaled()).alias("redeemed_usd"),
    )
