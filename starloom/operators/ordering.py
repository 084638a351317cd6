"""Global row numbering, running sums and forward fill without a single-partition window.

The table is range-partitioned, sorted and checkpointed so that executor loss cannot move a row to
another partition. Each partition is then processed independently, starting from an aggregate of
the preceding partitions. Only one value per partition is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, LongType

from starloom.operators.skew import attach
from starloom.session import get_max_tasks
from starloom.sources.workspace import checkpoint_partitions

SortOrder = Sequence[Column | str]

# Part files have five-digit numbers, so file name order matches partition order up to this limit.
MAX_RUNS = 100_000
# monotonically_increasing_id() stores the row offset within a partition in the low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def sort_by_range(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort globally like ``orderBy``, using at most ``MAX_RUNS`` partitions."""
    if get_max_tasks(df.sparkSession) <= MAX_RUNS:
        return df.orderBy(*order)
    return df.repartitionByRange(MAX_RUNS, *order).sortWithinPartitions(*order)


def sort_into_partitions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort ``df`` globally by ``order`` and checkpoint it to keep the partitioning stable."""
    return checkpoint_partitions(sort_by_range(df, order))


def number_sorted_rows(sorted_df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add consecutive 0-based ids to :func:`sort_into_partitions` output without shuffling it."""
    sizes = _aggregate_per_partition(with_partition_id(sorted_df), F.count("*"))
    offsets = accumulate((size or 0 for size in sizes), initial=0)
    offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})")[
        F.spark_partition_id()
    ]
    return sorted_df.withColumn(
        name, offset + F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    )


def with_row_id(df: DataFrame, order: SortOrder, name: str = "row_id") -> DataFrame:
    """Sort by ``order`` and add consecutive 0-based row ids."""
    return number_sorted_rows(sort_into_partitions(df, order), name)


def rank_within(df: DataFrame, key: str, order: SortOrder, name: str) -> DataFrame:
    """Add a 1-based row number within each ``key`` group, and its row count as ``group_size``.

    Unlike a window partitioned by the key, this distributes a very large group across many tasks.
    Both new columns are null for rows with a null key.
    """
    numbered = with_row_id(df, [key, *order], name)
    groups = numbered.groupBy(key).agg(
        F.min(name).alias("_first"), F.count("*").alias("group_size")
    )
    ranked = attach(numbered, {key: groups})
    return ranked.withColumn(name, F.col(name) - F.col("_first") + 1).drop("_first")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group, with a 1-based ``list_rank``.

    Spark applies the limit in each task before the shuffle, so large groups are not fully shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("list_rank", rank).where(F.col("list_rank") <= size)


def with_partition_id(sorted_df: DataFrame) -> DataFrame:
    """Add the partition id as ``_run``, for use with :func:`partition_window`.

    Expects the output of :func:`sort_into_partitions`.
    """
    return sorted_df.withColumn("_run", F.spark_partition_id())


def partition_window(order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_run").orderBy(*order)


def with_running_sum(
    df: DataFrame, order: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the running sum of the integer ``column``, including the current row."""
    sorted_df = with_partition_id(sort_into_partitions(df, order))
    offsets = accumulate(
        (total or 0 for total in _aggregate_per_partition(sorted_df, F.sum(column))),
        initial=0,
    )
    total = F.col("_carried") + F.sum(column).over(_cumulative_window(order))
    summed = _with_partition_carry(sorted_df, list(offsets), LongType()).withColumn(
        name, total
    )
    return summed.drop("_run", "_carried")


def forward_fill(sorted_df: DataFrame, order: Sequence[str], column: str) -> DataFrame:
    """Replace nulls in ``column`` with the last preceding non-null value.

    Expects the output of :func:`with_partition_id`.
    """
    last_values = _aggregate_per_partition(
        sorted_df, F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(*order)))
    )
    carry_values = accumulate(
        [None, *last_values], lambda acc, x: acc if x is None else x
    )
    value = F.coalesce(
        F.last(column, ignorenulls=True).over(_cumulative_window(order)), "_carried"
    )
    with_carry = _with_partition_carry(
        sorted_df, list(carry_values), sorted_df.schema[column].dataType
    )
    return with_carry.withColumn(column, value).drop("_carried")


def _cumulative_window(order: Sequence[str]) -> WindowSpec:
    return partition_window(order).rowsBetween(Window.unboundedPreceding, 0)


def _aggregate_per_partition(df: DataFrame, agg_expr: Column) -> list[Any]:
    """Collect one value per partition, in order, with None for empty partitions."""
    rows = df.groupBy("_run").agg(agg_expr.alias("value")).collect()
    values = {row["_run"]: row.asDict(recursive=True)["value"] for row in rows}
    return [
        values.get(partition_id) for partition_id in range(max(values, default=-1) + 1)
    ]


def _with_partition_carry(
    df: DataFrame, values: list[Any], kind: DataType
) -> DataFrame:
    """Add a ``_carried`` column holding the entry of ``values`` for each row's partition."""
    partition_ids = pa.array(range(len(values)), pa.int32())
    lookup = pa.table(
        {"_run": partition_ids, "_carried": pa.array(values, to_arrow_type(kind))}
    )
    return df.join(F.broadcast(df.sparkSession.createDataFrame(lookup)), "_run", "left")
