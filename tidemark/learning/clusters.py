"""K-means clustering of holders by value and volume, for tighter segments than splitting at the mean."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    var_pop,
    when,
)

from tidemark.operators.segmentation import segment_holders
from tidemark.plans.monitor import Monitor
from tidemark.settings import DEFAULTS, Settings
from tidemark.sources.scratch import materialize

_FEATURES = ("log_amount", "log_count")

# Up to four (log_amount, log_count) centroids per qualitative segment.
Centroids = Mapping[str, Sequence[tuple[float, float]]]


def cluster_holders(profiles: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Run k-means with up to four clusters per qualitative segment, on features scaled to unit variance.

    Centroids start at the means of the four quadrants and the cost never increases, so the clusters are at
    least as tight as the quadrants. (Spark's KMeans does not accept initial centroids.) Each iteration is one
    scan that aggregates both segments into at most eight rows. Iteration stops only when no segment's sum of
    squared distances improves by more than the relative ``tolerance``.
    """
    holders = _scale_features(profiles)
    centroids, _ = _update_centroids(
        holders,
        struct(lit(0.0).alias("distance"), col("quant_segment").alias("cluster_id")),
    )
    prev_costs: dict[str, float] = {}
    converged = False
    while not converged:
        centroids, costs = _update_centroids(holders, _nearest_centroid(centroids))
        converged = all(
            segment in prev_costs and cost >= prev_costs[segment] * (1 - tolerance)
            for segment, cost in costs.items()
        )
        prev_costs = costs

    # The final update can leave a cluster empty, so assign IDs to non-empty clusters only.
    nonempty_clusters = (
        holders.select("qual_segment", _nearest_centroid(centroids)["cluster_id"])
        .distinct()
        .collect()
    )
    final_centroids = defaultdict(list)
    for segment, cluster_id in sorted(nonempty_clusters):
        final_centroids[segment].append(centroids[segment][cluster_id - 1])
    clustered = holders.withColumn("nearest", _nearest_centroid(final_centroids))
    return clustered.select("holder_id", "qual_segment", *_FEATURES, "nearest.*").drop(
        "distance"
    )


def _scale_features(profiles: DataFrame) -> DataFrame:
    """Return the log features with their squared-distance weights: 1 / variance per segment, or 0 if constant."""
    log_profiles = profiles.withColumns(
        {
            "log_amount": log1p(greatest("avg_daily_amount", lit(0.0))),
            "log_count": log("avg_daily_count"),
        }
    )
    weights = log_profiles.groupBy("qual_segment").agg(
        *[
            when(F.max(name) > F.min(name), try_divide(lit(1), var_pop(name))).alias(
                f"{name}_weight"
            )
            for name in _FEATURES
        ]
    )
    holders = segment_holders(log_profiles).select(
        "holder_id", "qual_segment", "quant_segment", *_FEATURES
    )
    return materialize(
        holders.join(broadcast(weights.fillna(0.0)), "qual_segment"), "features"
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the squared ``distance``, ``cluster_id`` and coordinates of the nearest centroid in a holder's segment."""
    candidates = []
    for segment, points in centroids.items():
        for cluster_id, point in enumerate(points, start=1):
            deltas = [
                (col(name) - value, col(f"{name}_weight"))
                for name, value in zip(_FEATURES, point)
            ]
            candidate = struct(
                sum(delta * delta * weight for delta, weight in deltas),
                lit(cluster_id),
                *map(lit, point),
            )
            candidates.append(when(col("qual_segment") == segment, candidate))
    schema = "struct<distance:double,cluster_id:int,centre_amount:double,centre_count:double>"
    return array_min(array(*candidates)).cast(schema)


def _update_centroids(
    holders: DataFrame, assignment: Column
) -> tuple[Centroids, dict[str, float]]:
    """Return each segment's cluster means, sorted ascending, and its sum of squared distances."""
    clusters = (
        holders.withColumn("assigned", assignment)
        .groupBy("qual_segment", "assigned.cluster_id")
        .agg(
            *[avg(name).alias(name) for name in _FEATURES],
            F.sum("assigned.distance").alias("cost"),
        )
    )
    centroids = defaultdict(list)
    costs = defaultdict(float)
    for cluster in clusters.collect():
        centroids[cluster.qual_segment].append((cluster.log_amount, cluster.log_count))
        costs[cluster.qual_segment] += cluster.cost
    return {segment: sorted(points) for segment, points in centroids.items()}, dict(
        costs
    )


def clustered_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each profiled holder to a cluster within its qualitative segment."""
    return cluster_holders(Monitor.from_folder(spark, data_dir, settings).profiles())
