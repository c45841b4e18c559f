"""Spark tuning helpers for caching, parallelism and broadcast joins."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode, monotonically_increasing_id

from signalwatch.workspace import checkpoint

Result = TypeVar("Result")

_MAX_BROADCAST_ROWS = 500_000
_MANY_TASKS_PER_CORE = 4
_IDS_PER_TASK = 2**33
_MERGE_SMALL_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def briefly_set(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override Spark config. A query or cache created meanwhile keeps its own copy."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the context. Lost partitions are recomputed."""
    with briefly_set(rows.sparkSession, _MERGE_SMALL_CACHED_PARTITIONS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator so the optimizer does not inline it at each use."""
    return rows.withColumn(name, explode(array(value)))


def repartition_if_needed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a freshly read input before expensive processing if it has few partitions.

    With many partitions, task scheduling balances the load, so a large input is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    partitions = rows.rdd.getNumPartitions()
    if partitions >= _MANY_TASKS_PER_CORE * cores:
        return rows
    return rows.repartition(max(cores, partitions), *keys)


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id() % _IDS_PER_TASK


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``row_count`` is small; larger ones use a shuffle join."""
    return broadcast(rows) if row_count <= _MAX_BROADCAST_ROWS else rows


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate before it is joined back to its input, and broadcast it if small.

    Otherwise Spark would learn its size only after shuffling the input on the same skewed key.
    """
    rows = checkpoint(rows)
    return broadcast_if_small(rows, rows.count())


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
