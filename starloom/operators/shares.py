"""Run a transformation sequentially over shards of users or other ids.

A user's vector is larger than all their ratings, so shuffling all vectors at once needs several
times the input size in disk space. Instead, each shard's result is written, and its shuffle files
and scratch tables are removed, before the next shard starts. Every row is in exactly one shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import input_bytes, small_tasks
from starloom.sources.tables import write_table
from starloom.sources.workspace import materialize, scratch_scope, create_scratch_table

BYTES_PER_SHARE = 64 << 20
# Every shard rescans the tables, so cap the shard count to keep the total work linear.
MAX_SHARES = 8


def estimate_shard_count(*tables: DataFrame) -> int:
    """Estimate the number of shards needed for the largest of the stored ``tables``."""
    return min(
        max(math.ceil(max(map(input_bytes, tables)) / BYTES_PER_SHARE), 1), MAX_SHARES
    )


def process_in_shards(
    transform: Callable[..., DataFrame],
    key: str,
    *tables: DataFrame,
    path: str | None = None,
    count: int | None = None,
) -> DataFrame:
    """Shard stored ``tables`` by ``key``, apply ``transform`` per shard and combine the results.

    If ``path`` is given, the result is published there. Otherwise it is written to a scratch table,
    or stays lazy if there is only one shard. ``count`` overrides :func:`estimate_shard_count`.
    """
    count = count or estimate_shard_count(*tables)
    if count == 1:
        return (
            transform(*tables)
            if path is None
            else write_table(transform(*tables), path)
        )
    shard_id = F.pmod(
        F.xxhash64(F.lit("share"), F.col(key).cast("bigint")), F.lit(count)
    )

    def process_shard(index: int) -> DataFrame:
        return transform(*(table.filter(shard_id == index) for table in tables))

    return write_parts_sequentially(
        tables[0].sparkSession, [partial(process_shard, i) for i in range(count)], path
    )


def materialize_in_shards(
    transform: Callable[..., DataFrame], key: str, *tables: DataFrame
) -> DataFrame:
    """Materialize the result of :func:`process_in_shards` as a scratch table.

    Runs with the :func:`small_tasks` settings for the first table.
    """
    with small_tasks(tables[0]):
        if estimate_shard_count(*tables) == 1:
            return materialize(transform(*tables))
        return process_in_shards(transform, key, *tables)


def write_parts_sequentially(
    spark: SparkSession,
    parts: Sequence[Callable[[], DataFrame]],
    path: str | None = None,
) -> DataFrame:
    """Write ``parts`` sequentially to one table, at ``path`` or in scratch with ``dense=True``."""

    def write_parts(target_path: str) -> DataFrame:
        for part_number, build_part in enumerate(parts, 1):
            is_first = part_number == 1
            is_last = part_number == len(parts)
            with scratch_scope(spark):
                table = write_table(
                    build_part(),
                    target_path,
                    first=is_first,
                    last=is_last,
                    dense=path is None,
                )
        return table

    return (
        create_scratch_table(spark, write_parts) if path is None else write_parts(path)
    )
