"""SparkSession setup for the CLI and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

import operator
import re
import threading
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_CONFIG = {
    # Lookup joins rely on adaptive query execution to broadcast small tables and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Comparisons are expensive per shuffled byte, so even small shuffles benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    # A monitoring run exceeds the default codegen cache size of 100, and many of its stages repeat.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing Python call sites adds several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state never expires, so store it on disk and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tidemark").config(
        map={**SESSION_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    return get_config_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_config_bytes(spark: SparkSession, config_key: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(config_key).strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def iter_concurrent_results(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], at_once: int = 4
) -> Iterator[Any]:
    """Run independent actions on up to ``at_once`` threads and yield their results in input order.

    Concurrent actions use the executors that small stages would leave idle. The threads inherit the
    caller's job group, so cancelling the group also cancels their jobs.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        yield from pool.map(
            operator.call,
            [inheritable_thread_target(spark)(action) for action in actions],
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions, one thread each, and return their results in input order."""
    return list(iter_concurrent_results(spark, actions, at_once=max(len(actions), 1)))


class SingleFlightCache:
    """Thread-safe cache of results by key. Callers block while another thread computes the same key."""

    def __init__(self) -> None:
        self._locks: dict[Hashable, threading.Lock] = {}
        self._results: dict[Hashable, Any] = {}

    def __call__(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]
