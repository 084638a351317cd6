"""Pack tokenized documents into as few training sequences as possible.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", ICML 2024). Pieces are hash-partitioned into pools of bounded size to avoid skew by
source or length. Each pool is packed with best-fit decreasing and then improved by local search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.vectors import positions_within_groups
from starloom.llm.bins import best_fit_decreasing, improve_by_swaps
from starloom.llm.documents import temp_column_name
from starloom.llm.texts import (
    coalesce_batches,
    sizes_to_offsets,
    limit_arrow_batch_size,
)
from starloom.llm.tokenization import BatchEncoder, read_tokenizer
from starloom.session import get_max_tasks
from starloom.sources.workspace import materialize

# Each distinct word is encoded only once per batch of this size.
_BYTES_PER_ENCODE_BATCH = 20 << 20


def tokenize_pieces(
    docs: DataFrame, capacity: int, eos_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split it into pieces that fit a sequence.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, the
    zero-based ``piece`` index, its ``start`` offset in the document, its ``length``, and the token
    ``ids`` as little-endian 32-bit integers.

    Null or empty text produces only ``eos_id``, and invalid UTF-8 is replaced with U+FFFD.
    Duplicate rows and rows with a null id are encoded as usual. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in coalesce_batches(batches, _BYTES_PER_ENCODE_BATCH):
            encoder = encoder or BatchEncoder(tokenizer_broadcast.value)
            for rows, token_ids, offsets in encoder.encode(batch["text"]):
                ids_with_eos = np.insert(token_ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][rows], ids_with_eos, np.diff(offsets) + 1, capacity
                )

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts_df.mapInArrow(tokenize, schema)


def pack_pieces(
    pieces_df: DataFrame, capacity: int, pool_size: int = 20_000
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row with a ``length`` from 1 to ``capacity``.

    Pieces within a sequence are contiguous from offset 0. Sequence ids are unique but not
    consecutive. Existing columns with those two names are overwritten, and all others are kept.
    All rows are returned, including duplicates; rows with a null or out-of-range ``length`` get
    nulls in both columns. Empty input produces empty output.
    """
    row_id_col = temp_column_name()
    pieces_df = pieces_df.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    materialized_df = materialize(pieces_df)
    length = F.col("length").cast("bigint")
    is_short = F.coalesce(length.between(1, capacity - 1), F.lit(False))
    short_df = materialized_df.filter(is_short)

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool.sort_by("row"), capacity)

    n_pools = max(1, math.ceil(short_df.count() / pool_size))
    pool_id = F.pmod(F.xxhash64(row_id_col), F.lit(n_pools)).alias("pool")
    assignments_df = (
        short_df.select(pool_id, F.col(row_id_col).alias("row"), length)
        .repartition(min(4 * n_pools, get_max_tasks(pieces_df.sparkSession)), "pool")
        .groupBy("pool")
        .applyInArrow(pack, "row bigint, sequence_id bigint, offset bigint")
    )
    full_piece_columns = {
        "sequence_id": F.col(row_id_col),
        "offset": F.lit(0).cast("bigint"),
    }
    full_or_invalid_df = materialized_df.filter(~is_short).withColumns(
        {
            name: F.when(length == capacity, value)
            for name, value in full_piece_columns.items()
        }
    )
    return (
        short_df.join(assignments_df.withColumnRenamed("row", row_id_col), row_id_col)
        .drop(row_id_col)
        .union(full_or_invalid_df.drop(row_id_col))
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``.

    ``lengths`` provides the boundaries needed to mask attention across documents.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = positions_within_groups(n_pieces)
    ends = doc_lengths[doc_indices] - capacity * (
        n_pieces[doc_indices] - 1 - piece_indices
    )
    starts = (ends - capacity).clip(min=0)
    byte_offsets = (sizes_to_offsets(ends - starts) * token_ids.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_indices), buffers),
        }
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack one pool of pieces into sequences.

    Each sequence id is the row id of its first piece, so pools need no coordination on ids.
    """
    row_ids = pool["row"].to_numpy()
    lengths = pool["length"].to_numpy()
    sizes = lengths.tolist()
    bins = improve_by_swaps(best_fit_decreasing(sizes, capacity), sizes, capacity)
    order = np.array([item for items in bins for item in items])
    counts = [len(items) for items in bins]
    first_indices = np.repeat(sizes_to_offsets(counts)[:-1], counts)
    starts = sizes_to_offsets(lengths[order])[:-1]
    return pa.table(
        {
            "row": row_ids[order],
            "sequence_id": row_ids[order[first_indices]],
            "offset": starts - starts[first_indices],
        }
    )
