"""Exact counts for billions of 64-bit keys, shuffled as arrays instead of one row per key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.texts import sizes_to_offsets
from starloom.session import get_max_tasks

KEYS_PER_BLOCK = 2_000_000
_SHARDS_PER_TASK = 4
# Fibonacci hashing: 2^64 divided by the golden ratio distributes consecutive keys evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

KeySource = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]


def count_keys(df: DataFrame, keys_of: KeySource, min_count: int = 1) -> DataFrame:
    """Return each ``key`` that ``keys_of`` yields at least ``min_count`` times, with its ``count``.

    Each block of keys is pre-aggregated map-side, so a hot key is shuffled only once per block.
    """
    n_tasks = get_max_tasks(df.sparkSession)
    n_shards = _SHARDS_PER_TASK * n_tasks

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(keys_of(batches)):
            keys, counts = np.unique(block, return_counts=True)
            yield _group_by_shard(
                keys, n_shards, {"keys": keys, "counts": counts.astype(np.int32)}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.empty(0, np.int64)
        for batch in batches:
            keys, inverse = np.unique(
                np.append(keys, batch["keys"].flatten()), return_inverse=True
            )
            counts = np.bincount(inverse, np.append(counts, batch["counts"].flatten()))
        frequent = counts >= min_count
        yield pa.record_batch(
            {"key": keys[frequent], "count": counts[frequent].astype(np.int64)}
        )

    partials = df.mapInArrow(
        count_blocks, "shard bigint, keys array<bigint>, counts array<int>"
    )
    shards = partials.repartition(n_tasks, "shard").groupBy("shard")
    return shards.applyInArrow(merge_counts, "key bigint, count bigint")


def count_pairs(df: DataFrame, pairs_of: KeySource, min_count: int = 1) -> DataFrame:
    """Count key pairs like :func:`count_keys`, given arrays with two keys per row.

    Returns ``key`` (the pair's :func:`hash_pairs` hash), ``first``, ``second`` and ``count``.
    """
    n_tasks = get_max_tasks(df.sparkSession)
    n_shards = _SHARDS_PER_TASK * n_tasks
    names = ("first", "second", "count")

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(pairs_of(batches)):
            keys, *columns = _sum_pair_counts(*block.T, np.ones(len(block), np.int32))
            yield _group_by_shard(keys, n_shards, dict(zip(names, columns)))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, *columns = np.empty((4, 0), np.int64)
        for batch in batches:
            batch_columns = (batch[name].flatten() for name in names)
            keys, *columns = _sum_pair_counts(*map(np.append, columns, batch_columns))
        yield pa.record_batch([keys, *columns], ["key", *names]).filter(
            columns[-1] >= min_count
        )

    partials = df.mapInArrow(
        count_blocks,
        "shard bigint, first array<bigint>, second array<bigint>, count array<int>",
    )
    shards = partials.repartition(n_tasks, "shard").groupBy("shard")
    return shards.applyInArrow(
        merge_counts, "key bigint, first bigint, second bigint, count bigint"
    )


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single 64-bit hash."""
    mixed = first.view(np.uint64) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64) + second


def _sum_pair_counts(
    first: np.ndarray, second: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    keys = hash_pairs(first, second)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sums = np.add.reduceat(counts[order], starts, dtype=counts.dtype)
    indices = order[starts]
    return keys[starts], first[indices], second[indices], sums


def _blocks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    pending, size = [], 0
    for array in arrays:
        pending.append(array)
        size += len(array)
        if size >= KEYS_PER_BLOCK:
            block = np.concatenate(pending)
            pending = []
            size = 0
            yield block
    if size:
        yield np.concatenate(pending)


def _group_by_shard(
    keys: np.ndarray, n_shards: int, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    shards = (keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)) % np.uint64(
        n_shards
    )
    shards = shards.astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    unique_shards, sizes = np.unique(shards, return_counts=True)
    offsets = sizes_to_offsets(sizes).astype(np.int32)
    lists = {
        name: pa.ListArray.from_arrays(offsets, col[order])
        for name, col in columns.items()
    }
    return pa.record_batch({"shard": unique_shards.astype(np.int64), **lists})
