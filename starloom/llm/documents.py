"""Document keys, and helpers for joining per-document decisions back to the source table.

Operators shuffle compact keys instead of full texts. The composite key is ``doc_id`` plus a hash of
the text, so decisions join to the correct rows even when ids are null or not unique. Rows with the
same id and text hash are treated as duplicates of one document.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.texts import limit_arrow_batch_size
from starloom.operators.skew import will_broadcast
from starloom.sources.workspace import materialize

KEY = ("doc_id", "text_hash")
# Caps the broadcast size. A saturated filter lets more texts into a join but never affects results.
MAX_FILTER_CELLS = 1 << 20
_KEYS_PER_CELL = 4


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the key and ``text`` to avoid name collisions with intermediate columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(*_key_columns(), "text")


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join ``decisions``, which has one row per key, onto ``docs``. The join is null-safe.

    Decisions take a few bytes per document. If they are too large to broadcast, a shuffle hash join
    uses them as the build side, so the texts are streamed and never sorted.
    """
    join_key = temp_column_name()
    lookup = decisions.withColumn(join_key, F.struct(*KEY)).drop(*KEY)
    if not will_broadcast(lookup):
        lookup = lookup.hint("shuffle_hash")
    return (
        docs.withColumn(join_key, F.struct(*_key_columns()))
        .join(lookup, join_key, how)
        .drop(join_key)
    )


def split_by_decisions(
    docs: DataFrame, decisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows that may match the materialized ``decisions`` and rows that cannot.

    Uses a broadcast, blocked Bloom filter so that definite non-matches can skip the join shuffle.
    Each key sets three bits in one 64-bit block (a cell).
    """
    n_cells = min(decisions.count() // _KEYS_PER_CELL + 1, MAX_FILTER_CELLS)
    hash_col = temp_column_name()
    cell_col = temp_column_name()
    bits_col = temp_column_name()
    cell_idx = F.pmod(F.shiftright(hash_col, 18), F.lit(n_cells))
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    key_mask = F.expr(" | ".join(bit_exprs))
    by_cell = decisions.select(F.xxhash64(*KEY).alias(hash_col)).groupBy(
        cell_idx.alias(cell_col)
    )
    bloom_filter = F.broadcast(
        materialize(by_cell.agg(F.bit_or(key_mask).alias(bits_col)))
    )
    hashed_docs = docs.withColumn(hash_col, F.xxhash64(*_key_columns()))
    joined = hashed_docs.withColumn(cell_col, cell_idx).join(
        bloom_filter, cell_col, "left"
    )
    might_match = F.col(bits_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
    return tuple(
        joined.filter(cond).drop(hash_col, cell_col, bits_col)
        for cond in (might_match, ~might_match)
    )


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def is_held_out(folds: int) -> Column:
    """Flag one in ``folds`` ids as held out, by CRC-32 of the id string. Null ids are held out."""
    id_bytes = F.col("doc_id").cast("string").cast("binary")
    return F.coalesce(F.crc32(id_bytes) % folds == 0, F.lit(True))


def bounded_sample(df: DataFrame, max_rows: int, key_col: str) -> DataFrame:
    """Sample at most ``max_rows`` rows for model training, by a hash of ``key_col``.

    A prefilter keeps about twice that many rows regardless of table size, so only those are sorted.
    """
    hash_bucket = F.pmod(F.xxhash64(key_col), F.lit(max(df.count(), 1)))
    return (
        df.filter(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, F.xxhash64(*df.columns))
        .limit(max_rows)
    )


def _key_columns() -> tuple[Column, Column]:
    return F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias(
        "text_hash"
    )
