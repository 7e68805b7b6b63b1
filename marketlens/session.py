"""Create a Spark session and run independent actions on it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only. Every job produces the same results without these settings.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins: split skewed partitions even at the cost of a shuffle, prefer shuffled hash joins to sort-merge joins
    # when partitions are small at runtime, and use order id bucketing for composite join keys too.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Memory: every sort, hash table and broadcast allocates at least one page, which can be up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Planning: reuse generated code, including across streams, and skip unused plan descriptions and debug info.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("marketlens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small tables do not queue behind large ones.

    The actions inherit the caller's scratch scope, job group and tags, so they are cancelled along with its jobs.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_with_dependencies(
    spark: SparkSession,
    action: Callable[[Item], object],
    dependencies: Mapping[Item, Sequence[Item]],
) -> None:
    """Like ``run_concurrently``, but start each item only after its dependencies have succeeded.

    The keys of ``dependencies`` must be in topological order.
    """
    futures = {}

    def run_when_ready(item: Item) -> None:
        for dependency in dependencies[item]:
            futures[dependency].result()
        action(item)

    with ThreadPoolExecutor(len(dependencies) or 1) as pool:
        for item in dependencies:
            futures[item] = pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_when_ready),
                item,
            )
    for future in futures.values():
        future.result()
