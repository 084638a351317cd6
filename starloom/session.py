"""SparkSession setup and helpers for configuration, task sizing and concurrent actions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps
from threading import Lock, RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings only improve performance or reduce output. Correctness does not depend on them.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Applied only if not already set in the cluster configuration.
QUERY_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ratings compress to a few bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "262144",
}

# Delta encoding and Zstandard store ratings in about half the bytes of Spark's default format.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
}
_COMPACT_COMPRESSION_RATIO = 2

_BYTES_PER_HEAVY_TASK = 2 << 20
_SETTINGS_LOCK = RLock()

# About two million ratings, which use roughly 200 MB in a hash table or a sort.
BYTES_PER_SMALL_TASK = 16 << 20
# Ratings are larger in a shuffle than in storage, and AQE can only coalesce partitions.
_PARTITIONS_PER_SMALL_TASK = 4
_UNKNOWN_SIZE = 2**63 - 1
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK_SIZE_LOCK = Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str | None]] = {}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_LOCK = Lock()
_saved_cleanup_settings: dict[str, list[str | None]] = {}


def build_session(
    name: str = "starloom",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for the jobs. ``settings`` override the defaults."""
    builder = SparkSession.builder.appName(name).config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(QUERY_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_max_tasks(spark: SparkSession) -> int:
    """Return the maximum number of tasks the session would use for a post-shuffle stage."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    shuffle_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def estimate_task_count(materialized_df: DataFrame) -> int:
    """Estimate the task count for compute-heavy work from table size, with at least one per core.

    AQE sizes partitions by bytes alone, which would leave most cores idle on such workloads.
    """
    spark = materialized_df.sparkSession
    tasks_by_size = min(
        estimate_size_in_bytes(materialized_df) // _BYTES_PER_HEAVY_TASK,
        get_max_tasks(spark),
    )
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def input_bytes(df: DataFrame) -> int:
    """Sum the sizes of the tables that ``df`` reads, since Spark greatly overestimates joins.

    Tables read with ``COMPACT_PARQUET_OPTIONS`` are scaled up to their size in the default format,
    so that they get the same number of tasks and shards.
    """
    java_leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = [java_leaves.apply(i) for i in range(java_leaves.size())]
    sizes = [
        leaf.stats().sizeInBytes()
        * (_COMPACT_COMPRESSION_RATIO if _is_compact_parquet(leaf) else 1)
        for leaf in leaves
    ]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    with _SETTINGS_LOCK:
        previous = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            _restore_setting(spark, key, previous)


@contextmanager
def small_tasks(ratings: DataFrame) -> Iterator[None]:
    """Limit partition size within a ``with`` block, so the task count scales with ``ratings``.

    Spark sizes tasks by compressed bytes, but ratings are over ten times larger in memory.
    Stricter existing settings are preserved. Blocks may overlap, including across threads; the
    last one to exit restores the original settings.
    """
    spark = ratings.sparkSession
    num_partitions = (
        _PARTITIONS_PER_SMALL_TASK * input_bytes(ratings) // BYTES_PER_SMALL_TASK
    )
    with _TASK_SIZE_LOCK:
        overrides = (
            {_INITIAL_PARTITIONS_KEY: num_partitions}
            if num_partitions > get_max_tasks(spark)
            else {}
        )
        for name in (
            "files.maxPartitionBytes",
            "adaptive.advisoryPartitionSizeInBytes",
        ):
            if _get_setting_in_bytes(spark, f"spark.sql.{name}") > BYTES_PER_SMALL_TASK:
                overrides[f"spark.sql.{name}"] = BYTES_PER_SMALL_TASK
        original_settings = _saved_settings.setdefault(spark, {})
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _TASK_SIZE_LOCK:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                for key, previous in _saved_settings.pop(spark).items():
                    _restore_setting(spark, key, previous)


def in_small_tasks(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to run inside :func:`small_tasks`, sized by its first argument."""

    @wraps(function)
    def wrapper(ratings: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with small_tasks(ratings):
            return function(ratings, *args, **kwargs)

    return wrapper


@contextmanager
def single_use_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each query created in a ``with`` block finishes.

    Otherwise the files remain until the driver runs garbage collection, and a job needs disk space
    for all its steps at once. Blocks may overlap, including across threads; the last one to exit
    restores the original setting.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _CLEANUP_LOCK:
        previous_values = _saved_cleanup_settings.setdefault(session_id, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_KEY, None))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            _restore_setting(spark, _SHUFFLE_CLEANUP_KEY, previous_values.pop())
            if not previous_values:
                del _saved_cleanup_settings[session_id]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle.

    Return results in submission order. If any fail, raise the first failure after all have finished.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _is_compact_parquet(leaf: Any) -> bool:
    is_parquet = (
        leaf.nodeName() == "LogicalRelation" and leaf.relation().toString() == "parquet"
    )
    return is_parquet and all(
        map(leaf.relation().options().contains, COMPACT_PARQUET_OPTIONS)
    )


def _restore_setting(spark: SparkSession, key: str, previous: str | None) -> None:
    if previous is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, previous)


def _get_setting_in_bytes(spark: SparkSession, key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )
