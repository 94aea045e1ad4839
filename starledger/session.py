"""Spark session helpers for setup, configuration, size estimates and concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_PARTITION_BYTES = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Rows with short keys take twice their on-disk size in a shuffle, and ten times in a hash table.
_SMALL_TASK_BYTES = 8 << 20
_MAX_INITIAL_PARTITIONS = 10_000

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid recompiling generated code: a batch has more classes than the default cache holds, and
    # artifact isolation would give each stream its own class loader.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build the Spark session used by the CLI. Its default settings do not affect results."""
    options = {**_DEFAULTS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    if is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        # Streams keep a state store per partition, and the default of 200 is too many for one machine.
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast join threshold."""
    return estimated_bytes(rows) <= _get_broadcast_threshold(rows.sparkSession)


def fits_hash_join(rows: DataFrame) -> bool:
    """Return whether the estimated size per shuffle partition is within the broadcast threshold."""
    spark = rows.sparkSession
    return estimated_bytes(rows) <= _get_broadcast_threshold(
        spark
    ) * shuffle_partitions(spark)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each action, unless already configured."""
    return default_settings(spark, {_SHUFFLE_CLEANUP: "true"})


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so that tasks processing the files of ``rows`` do not spill.

    Intended for high-cardinality aggregations, with nearly as many groups as rows. More input then
    increases task count instead of task size, on both sides of the shuffle. Session settings that
    already produce smaller tasks are preserved.
    """
    spark = rows.sparkSession
    input_bytes = estimated_bytes(rows) if rows.inputFiles() else 0
    num_tasks = min(input_bytes // _SMALL_TASK_BYTES, _MAX_INITIAL_PARTITIONS)
    initial_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or shuffle_partitions(spark)
    )
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        _MAX_PARTITION_BYTES: min(
            as_bytes(spark.conf.get(_MAX_PARTITION_BYTES)), _SMALL_TASK_BYTES
        ),
        _ADVISORY_PARTITION_BYTES: min(
            as_bytes(spark.conf.get(_ADVISORY_PARTITION_BYTES)), 2 * _SMALL_TASK_BYTES
        ),
        _INITIAL_PARTITIONS: max(initial_partitions, num_tasks),
    }
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is kept, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def side_by_side(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results.

    This lets a small write use cores that a large one leaves idle. If an action fails, its
    exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
