"""Sum a large lookup table's values over each row's keys, shuffling arrays instead of single keys.

Rows are grouped into blocks. Each block sends batched key requests (parcels) to each table shard
and receives one partial sum per row. Heavily requested shards are salted and replicated into
slices, so a hot key cannot overload a single task. With many keys, shards are processed in several
passes, each shuffling only its own table entries and keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starloom.llm.texts import BATCH_BYTES, coalesce_batches
from starloom.operators.shares import estimate_shard_count, write_parts_sequentially
from starloom.session import get_max_tasks
from starloom.sources.workspace import materialize, release

ENTRIES_PER_SHARD = 100_000
KEYS_PER_SLICE = 1_000_000
KEYS_PER_PARCEL = 16_384
_POSITION_BITS = 12


def sum_lookups(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Sum the value columns of ``table`` over the ``keys`` of each ``row`` that has a match.

    ``rows`` must be materialized, with unique, mostly consecutive ids in ``row``. ``table`` has one
    row per hashed ``key`` and value columns of type double. Duplicate keys within a row are counted
    once per occurrence.
    """
    spark = rows.sparkSession
    values = [name for name in table.columns if name != "key"]
    n_shards = table.count() // ENTRIES_PER_SHARD + 1
    n_passes = min(estimate_shard_count(rows), n_shards)
    sums_schema = "block bigint, places array<smallint>, " + _format_ddl_fields(
        values, "array<double>"
    )

    def build_requests(wanted: range) -> DataFrame:
        schema = (
            "shard bigint, block bigint, places array<smallint>, keys array<bigint>"
        )
        return rows.select("row", "keys").mapInArrow(
            partial(_pack_requests, n_shards, wanted), schema
        )

    def build_entries(wanted: range) -> DataFrame:
        schema = "shard bigint, key array<bigint>, " + _format_ddl_fields(
            values, "array<double>"
        )
        in_shard_range = F.pmod("key", F.lit(n_shards)).between(wanted[0], wanted[-1])
        return table.where(in_shard_range).mapInArrow(
            partial(_pack_entries, n_shards, values), schema
        )

    def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(get_max_tasks(spark), *keys).groupBy(*keys)

    def sum_by_block(partial_sums_df: DataFrame) -> DataFrame:
        return repartition_and_group(partial_sums_df, "block").applyInArrow(
            _merge_partial_sums, sums_schema
        )

    n_slices = F.ceil(F.sum(F.size("keys")) / KEYS_PER_SLICE).alias("slices")
    slice_counts_df = materialize(
        build_requests(range(n_shards)).groupBy("shard").agg(n_slices)
    )

    def compute_pass_sums(pass_index: int) -> DataFrame:
        shard_range = range(
            pass_index * n_shards // n_passes, (pass_index + 1) * n_shards // n_passes
        )
        salt = F.pmod(F.xxhash64("block", "places", "keys"), "slices")
        requests_df = (
            build_requests(shard_range)
            .join(F.broadcast(slice_counts_df), "shard")
            .withColumn("slice", salt)
        )
        replicas_df = (
            build_entries(shard_range)
            .join(F.broadcast(slice_counts_df), "shard")
            .selectExpr(
                "shard AS copy_of",
                "explode(sequence(0L, slices - 1)) AS copy",
                "key",
                *values,
            )
        )
        cogrouped = repartition_and_group(requests_df, "shard", "slice").cogroup(
            repartition_and_group(replicas_df, "copy_of", "copy")
        )
        return sum_by_block(
            cogrouped.applyInArrow(
                lambda requests, entries: _lookup_shard(requests, entries, values),
                sums_schema,
            )
        )

    pass_sums_df = write_parts_sequentially(
        spark, [partial(compute_pass_sums, i) for i in range(n_passes)]
    )
    release(slice_counts_df)
    totals_df = sum_by_block(pass_sums_df) if n_passes > 1 else pass_sums_df
    exploded_df = totals_df.select("block", F.inline(F.arrays_zip("places", *values)))
    row_id = F.shiftleft("block", _POSITION_BITS) + F.col("places")
    return exploded_df.select(row_id.alias("row"), *values)


def _pack_entries(
    n_shards: int, values: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, BATCH_BYTES):
        shards = batch["key"].to_numpy() % n_shards
        order = np.argsort(shards, kind="stable")
        is_start = np.diff(shards[order], prepend=-1) > 0
        columns = {name: batch[name].take(order) for name in ("key", *values)}
        yield pa.record_batch(
            {"shard": shards[order][is_start], **_split_into_lists(is_start, columns)}
        )


def _pack_requests(
    n_shards: int, wanted: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["keys"].flatten().to_numpy()
        row_ids = np.repeat(
            batch["row"].to_numpy(), batch["keys"].value_lengths().fill_null(0)
        )
        shards = (keys % n_shards).astype(np.min_scalar_type(n_shards))
        selected = np.flatnonzero((shards >= wanted.start) & (shards < wanted.stop))
        keys = keys[selected]
        row_ids = row_ids[selected]
        shards = shards[selected]
        order = np.argsort(shards, kind="stable")
        shards, (blocks, positions) = shards[order], np.divmod(
            row_ids[order], 1 << _POSITION_BITS
        )
        is_start = np.zeros(len(keys), bool)
        is_start[1:] = (shards[1:] != shards[:-1]) | (blocks[1:] != blocks[:-1])
        is_start[::KEYS_PER_PARCEL] = True
        list_columns = _split_into_lists(
            is_start, {"places": positions.astype(np.int16), "keys": keys[order]}
        )
        routing_columns = {
            "shard": shards[is_start].astype(np.int64),
            "block": blocks[is_start],
        }
        yield pa.record_batch(routing_columns | list_columns)


def _lookup_shard(requests: pa.Table, entries: pa.Table, values: list[str]) -> pa.Table:
    """Return one row per block with the positions (``places``) matched in ``entries`` and their sums."""
    keys, positions = (requests[name].combine_chunks() for name in ("keys", "places"))
    lookup_table = pa.table(
        {name: entries[name].combine_chunks().flatten() for name in ("key", *values)}
    )
    match_indices = pd.Index(lookup_table["key"].to_numpy()).get_indexer(
        keys.flatten().to_numpy()
    )
    block_starts = np.repeat(
        requests["block"].to_numpy() << _POSITION_BITS, keys.value_lengths()
    )
    group_ids, row_ids = pd.factorize(
        (block_starts + positions.flatten().to_numpy())[match_indices >= 0], sort=True
    )
    match_indices = match_indices[match_indices >= 0]
    blocks, positions = np.divmod(row_ids, 1 << _POSITION_BITS)
    columns = {"places": positions.astype(np.int16)}
    for name in values:
        columns[name] = np.bincount(
            group_ids, lookup_table[name].to_numpy()[match_indices]
        ).astype(float)
    is_start = np.ones(len(row_ids), bool)
    is_start[1:] = blocks[1:] != blocks[:-1]
    return pa.table({"block": blocks[is_start], **_split_into_lists(is_start, columns)})


def _merge_partial_sums(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    has_match = np.zeros(1 << _POSITION_BITS, bool)
    sums = {}
    for batch in batches:
        positions = batch["places"].flatten().to_numpy()
        has_match[positions] = True
        for name in batch.drop_columns(["block", "places"]).schema.names:
            batch_sums = np.bincount(
                positions, batch[name].flatten().to_numpy(), len(has_match)
            )
            sums[name] = sums.get(name, 0) + batch_sums
    positions = np.flatnonzero(has_match).astype(np.int16)
    columns = {
        "places": positions,
        **{name: total[positions] for name, total in sums.items()},
    }
    yield pa.record_batch(
        {
            "block": [key[0].as_py()],
            **_split_into_lists(positions == positions[0], columns),
        }
    )


def _split_into_lists(
    is_start: np.ndarray, columns: dict[str, np.ndarray]
) -> dict[str, pa.Array]:
    """Split equal-length arrays into lists, starting a new list wherever ``is_start`` is true."""
    offsets = np.append(np.flatnonzero(is_start), len(is_start)).astype(np.int32)
    return {
        name: pa.ListArray.from_arrays(offsets, column)
        for name, column in columns.items()
    }


def _format_ddl_fields(names: list[str], kind: str) -> str:
    return ", ".join(f"{name} {kind}" for name in names)
