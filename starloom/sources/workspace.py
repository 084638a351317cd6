"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import RLock
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starloom.session import in_small_tasks, is_local, single_use_shuffles
from starloom.sources.filesystem import TemporaryFolder

_LOCK = RLock()
_application_scratch: dict[str, TemporaryFolder] = {}
_scoped_scratch: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_scratch", default=None
)
_scratch_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Where nothing is set, a session on one machine gets a temporary folder. A cluster does not,
    since its executors could not see each other's files.
    """
    sc = spark.sparkContext
    with _LOCK:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="starloom-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path in shared storage for data not needed after the application ends."""
    return _get_scratch_folder(spark).new_path()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in the ``with`` block on exit. Long-running streams need this."""
    with TemporaryFolder(spark, get_shared_folder(spark)) as scratch:
        token = _scoped_scratch.set(scratch)
        try:
            yield
        finally:
            _scoped_scratch.reset(token)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``spark`` if given.

    Besides truncating the lineage, this gives downstream steps column pruning and accurate size
    statistics for choosing a join strategy.
    """
    spark = spark or df.sparkSession
    return _write_to_scratch(df, spark, _get_scratch_folder(spark), partition_by)


@in_small_tasks
def store_ratings(df: DataFrame) -> DataFrame:
    """:func:`materialize` a step that groups or sorts all ratings, in tasks of bounded size."""
    return materialize(df)


def create_scratch_table(
    spark: SparkSession, write: Callable[[str], DataFrame]
) -> DataFrame:
    """Like :func:`materialize`, but create the table by calling ``write`` with a scratch path."""
    return _create_tracked_table(_get_scratch_folder(spark), write)


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` for the duration of a ``with`` block, unless already a scratch table."""
    if df in _scratch_tables:
        yield df
        return
    materialized_df = materialize(df)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. Call only when no plan will read them again.

    Other DataFrames are ignored.
    """
    for table in tables:
        with _LOCK:
            scratch, path = _scratch_tables.pop(table, (None, None))
        if scratch:
            scratch.remove(path)


def frees_scratch(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch data.

    The function's first argument must be a DataFrame or a SparkSession.
    """

    @wraps(function)
    def wrapper(
        df_or_spark: DataFrame | SparkSession, *args: Any, **kwargs: Any
    ) -> DataFrame:
        spark = (
            df_or_spark
            if isinstance(df_or_spark, SparkSession)
            else df_or_spark.sparkSession
        )
        outer_scratch = _get_scratch_folder(spark)
        with scratch_scope(spark):
            return _write_to_scratch(
                function(df_or_spark, *args, **kwargs), spark, outer_scratch
            )

    return wrapper


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to pin its partitioning and the row order within each partition."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _write_to_scratch(
    df: DataFrame,
    spark: SparkSession,
    scratch: TemporaryFolder,
    partition_by: str | None = None,
) -> DataFrame:
    def write(path: str) -> DataFrame:
        with single_use_shuffles(df.sparkSession):
            df.write.parquet(path, partitionBy=partition_by)
        return spark.read.schema(df.schema).parquet(path)

    return _create_tracked_table(scratch, write)


def _create_tracked_table(
    scratch: TemporaryFolder, write: Callable[[str], DataFrame]
) -> DataFrame:
    path = scratch.new_path()
    table = write(path)
    with _LOCK:
        _scratch_tables[table] = scratch, path
    return table


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    if scoped_folder := _scoped_scratch.get():
        return scoped_folder
    with _LOCK:
        parent = get_shared_folder(spark)
        if parent not in _application_scratch:
            _application_scratch[parent] = TemporaryFolder(spark, parent)
        return _application_scratch[parent]
