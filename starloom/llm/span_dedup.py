"""Corpus-wide passage deduplication using a sliding window of sentences.

Every span is hashed, and a single shuffle groups equal hashes (Raffel et al., JMLR 2020, use
three-sentence spans). All occurrences but the first are removed. Hashes are 64 bits, so with a
trillion spans, about one in 20 million has a collision.

With the default settings, at least 30 words are removed from every exact 50-word duplicate,
regardless of sentence alignment. A word is only removed if it belongs to a duplicate of at least 30
words, or to a three-sentence span shared by at least ten distinct texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.documents import (
    KEY,
    join_decisions,
    select_keyed_texts,
    split_by_decisions,
    temp_column_name,
)
from starloom.llm.sentences import SpanSettings, hash_spans
from starloom.llm.texts import iter_chunk_slices, iter_texts
from starloom.operators.projection import union_all
from starloom.operators.skew import attach, will_broadcast
from starloom.sources.workspace import materialize


def find_repeated_spans(
    docs: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Find the byte ranges of duplicate spans, excluding each span's first occurrence.

    Returns one row per affected document, with ``doc_id``, ``text_hash``, and the ``starts`` and
    ``ends`` of sorted, disjoint ranges as UTF-8 byte offsets. Occurrences are ordered by ``doc_id``
    (nulls last), then text hash, then offset. Whitespace between words is ignored. ``docs`` should
    be read from storage rather than directly from a shuffle, so that a retried task sees the same
    batches.
    """
    spans_df = _extract_spans(docs, settings, short=False)
    # Salt the keys of duplicates already found within a batch to avoid skew. The task for a hot
    # span then receives only one occurrence per batch.
    salted_key = F.when(F.col("is_repeat"), F.xxhash64(*KEY, "start")).otherwise(
        F.col("span")
    )
    window = Window.partitionBy("span").orderBy(
        F.asc_nulls_last("doc_id"), "text_hash", "start"
    )
    ranked_df = spans_df.withColumn("span", salted_key).withColumn(
        "rank", F.rank().over(window)
    )
    bounds = [
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("start", "end")
    ]
    duplicates_df = ranked_df.filter("is_repeat OR rank > 1").select(
        *KEY, "start", "end"
    )
    ranges_df = (
        union_all(duplicates_df, _find_short_span_duplicates(docs, settings))
        .groupBy(*KEY)
        .agg(*bounds)
    )
    # Merge overlapping ranges. With starts and ends sorted independently, a new range begins
    # wherever a start exceeds the previous end.
    return ranges_df.selectExpr(
        *KEY,
        "filter(starts, (at, n) -> (at <= get(ends, n - 1)) IS NOT TRUE) AS starts",
        "filter(ends, (at, n) -> (at >= get(starts, n + 1)) IS NOT TRUE) AS ends",
    )


def remove_repeated_spans(
    docs: DataFrame,
    settings: SpanSettings = SpanSettings(),
    removed: str = "removed_chars",
) -> DataFrame:
    """Remove the ranges found by :func:`find_repeated_spans` from each document's full ``text``.

    Preserves all rows and columns, and adds or replaces the column named by ``removed`` with the
    number of characters removed. The remaining segments are joined by a newline if the removed
    range was adjacent to one, and by a space otherwise. Texts with no duplicate spans, including
    null and empty texts, are unchanged. Rows with the same id and text count as one document and
    get the same result. Empty input gives an empty result.
    """
    ranges_col = temp_column_name()
    cleaned_col = temp_column_name()
    ranges = F.arrays_zip("starts", "ends").alias(ranges_col)
    decisions_df = materialize(find_repeated_spans(docs, settings).select(*KEY, ranges))
    text = F.col("text")
    is_affected = F.isnotnull(ranges_col)
    n_removed = (
        F.when(is_affected, F.length(text) - F.length(cleaned_col))
        .otherwise(0)
        .cast("bigint")
    )
    updates = {
        "text": F.when(is_affected, F.col(cleaned_col)).otherwise(text),
        removed: n_removed,
    }

    def apply_removals(df: DataFrame) -> DataFrame:
        joined_df = join_decisions(df, decisions_df, "left")
        joined_df = joined_df.withColumn(
            cleaned_col, _remove_ranges(F.when(is_affected, text), F.col(ranges_col))
        )
        return joined_df.withColumns(updates).drop(ranges_col, cleaned_col)

    if will_broadcast(decisions_df):
        return apply_removals(docs)
    candidates_df, unaffected_df = split_by_decisions(docs, decisions_df)
    return apply_removals(candidates_df).unionByName(
        unaffected_df.withColumn(removed, F.lit(0).cast("bigint"))
    )


def _find_short_span_duplicates(docs: DataFrame, settings: SpanSettings) -> DataFrame:
    """Return all but the first occurrence of each common short span, using exact counts."""
    spans_df = materialize(_extract_spans(docs, settings, short=True))
    candidates_df = spans_df.filter("NOT is_repeat")
    is_common = F.bool_or("is_common") | (
        F.count_distinct("text_hash") >= settings.common_texts
    )
    flagged_df = candidates_df.groupBy("span").agg(is_common.alias("is_common"))
    common_df = materialize(flagged_df.filter("is_common").select("span"))
    candidates_df = materialize(attach(candidates_df, {"span": common_df}, "left_semi"))
    sort_key = F.struct(F.isnull("doc_id").alias("is_last"), *KEY, "start")
    earliest_df = materialize(
        candidates_df.groupBy("span").agg(F.min(sort_key).alias("first"))
    )
    duplicates_df = attach(candidates_df, {"span": earliest_df}, "inner").filter(
        sort_key > F.col("first")
    )
    return union_all(spans_df.filter("is_repeat"), duplicates_df).select(
        *KEY, "start", "end"
    )


def _extract_spans(docs: DataFrame, settings: SpanSettings, short: bool) -> DataFrame:
    def iter_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_batch_occurrences(batch, settings, short).to_batches(
                100_000
            )

    return select_keyed_texts(docs).mapInArrow(
        iter_occurrences,
        "doc_id bigint, text_hash bigint, span bigint, start int, end int, is_common boolean, "
        "is_repeat boolean",
    )


def _find_batch_occurrences(
    batch: pa.RecordBatch, settings: SpanSettings, short: bool
) -> pa.Table:
    """Return candidate spans for global deduplication, plus merged ranges of in-batch duplicates.

    ``is_repeat`` flags the duplicate ranges. ``is_common`` flags spans that meet the distinct text
    threshold within this batch alone, and is always true unless ``short`` is set.
    """
    chunks = []
    for chunk_slice in iter_chunk_slices(batch["text"]):
        chunk_spans = hash_spans(batch["text"][chunk_slice], settings, short)
        chunks.append(
            pa.table(chunk_spans | {"row": chunk_spans["row"] + chunk_slice.start})
        )
    spans = pa.concat_tables(chunks)
    rows, hashes, starts = (spans[name].to_numpy() for name in ("row", "span", "start"))

    _, span_ids = np.unique(hashes, return_inverse=True)
    is_common = np.ones(len(hashes), bool)
    if short:
        _, text_ids = np.unique(batch["text_hash"], return_inverse=True)
        n_texts = np.bincount(np.unique(span_ids << 32 | text_ids[rows]) >> 32)
        is_common = n_texts[span_ids] >= settings.common_texts
    sort_keys = _rank_documents(batch)[rows] << 32 | starts
    min_keys = np.full(len(hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_keys, span_ids, sort_keys)
    is_repeat = is_common & (sort_keys > min_keys[span_ids])
    candidates = spans.filter(~is_repeat)
    duplicates = _merge_overlapping_spans(spans.filter(is_repeat))
    spans = pa.concat_tables([candidates, duplicates])
    columns = {name: batch[name].take(spans["row"].combine_chunks()) for name in KEY}
    columns |= {name: spans[name] for name in ("span", "start", "end")}
    columns["is_common"] = np.append(
        is_common[~is_repeat], np.ones(len(duplicates), bool)
    )
    return pa.table(columns | {"is_repeat": np.arange(len(spans)) >= len(candidates)})


def _merge_overlapping_spans(spans: pa.Table) -> pa.Table:
    """Merge overlapping spans within each text, so a duplicated passage becomes a single row."""
    rows = spans["row"].to_numpy()
    starts, ends = (
        np.sort(rows << 32 | spans[name].to_numpy()) for name in ("start", "end")
    )
    is_range_start = np.ones(len(rows), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_range_start]
    ends = ends[np.roll(is_range_start, -1)]
    columns = [
        starts >> 32,
        np.zeros_like(starts),
        starts.astype(np.int32),
        ends.astype(np.int32),
    ]
    return pa.table(columns, schema=spans.schema)


def _rank_documents(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's dense rank by document key."""
    id_rank, hash_rank = (
        pc.rank(batch[name], tiebreaker="dense").to_numpy() for name in KEY
    )
    return np.unique(id_rank * (batch.num_rows + 1) + hash_rank, return_inverse=True)[1]


def _remove_ranges(text: Column, ranges: Column) -> Column:
    @F.arrow_udf("binary")
    def clean_texts(texts: pa.Array, byte_ranges: pa.Array) -> pa.Array:
        cleaned = (
            _remove_byte_ranges(text, row.values)
            for text, row in zip(iter_texts(texts), byte_ranges)
        )
        return pa.array(cleaned, pa.binary(), size=len(texts))

    # Mark the UDF nondeterministic so the optimizer does not inline it into downstream filters on
    # the text and evaluate it twice.
    return clean_texts.asNondeterministic()(text, ranges).cast("string")


def _remove_byte_ranges(text: bytes, ranges: pa.StructArray | None) -> bytes | None:
    if ranges is None:
        return None
    starts, ends = (bounds.to_pylist() for bounds in ranges.flatten())
    parts, whitespace = [], b""
    for segment in map(text.__getitem__, map(slice, [0, *ends], [*starts, len(text)])):
        stripped = segment.strip()
        whitespace += segment[: len(segment) - len(segment.lstrip())]
        if stripped:
            parts += [b"\n" if b"\n" in whitespace else b" ", stripped]
            whitespace = segment[len(segment.rstrip()) :]
    return b"".join(parts[1:])
