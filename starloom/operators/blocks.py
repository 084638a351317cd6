"""Operators for block-structured text, where a ``<movie_id>:`` header applies to the lines below.

The parsing operators take a DataFrame with ``file_name``, ``line_no`` and ``line_text`` columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import null_if_empty, strip, to_day, to_integer
from starloom.operators.ordering import (
    forward_fill,
    partition_window,
    rank_within,
    sort_into_partitions,
    with_partition_id,
)
from starloom.operators.projection import evaluate_once
from starloom.schemas import LINE_ORDER, PAIR_KEY
from starloom.sources.workspace import materialize

# Files are split into chunks of 2**8 line numbers, so no task has to hold a whole file or block.
CHUNK_BITS = 8
_CHUNK_KEY = ["_chunk", "file_name"]

# Maps each field to its parser and the rejection reason reported when parsing fails.
_FIELD_RULES = {
    "user_id": (to_integer, "bad_integer"),
    "rating": (to_integer, "bad_integer"),
    "date": (to_day, "bad_date"),
    "date_text": (null_if_empty, None),
}


@dataclass(frozen=True)
class Layout:
    """The comma-separated ``fields`` of a data line, and whether a block may span files."""

    name: str
    fields: tuple[str, ...]
    across_files: bool = False


RATING = Layout("rating", ("user_id", "rating", "date_text"), across_files=True)
PROBE = Layout("probe", ("user_id",))
QUALIFYING = Layout("qualifying", ("user_id", "date"))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Strip every line and drop the blank ones."""
    stripped = evaluate_once(lines, line_text=strip(F.col("line_text")))
    return stripped.filter(F.col("line_text") != "")


def forward_fill_block_key(
    lines: DataFrame,
    across_files: bool = True,
    initial_header: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Add ``is_header``, ``block`` and an input-order ``seq`` to each non-blank line.

    ``block`` holds ``file_name``, ``line_no`` and ``movie_id`` of the nearest header at or above
    the line. A malformed header has a null ``movie_id`` but still ends the previous block, so its
    lines are never assigned to the wrong movie. ``initial_header`` is the header in effect before
    the first line.

    Only the headers are sorted. Lines are matched to their header by a join on the chunk key,
    which needs no shuffle of the lines as long as the header table is small enough to broadcast.
    """
    chunked = drop_blank_lines(lines).withColumn(
        "_chunk", F.shiftright("line_no", CHUNK_BITS)
    )
    block = F.col("block")
    if not across_files:
        block = F.when(block["file_name"] == F.col("file_name"), block)
    offset = F.col("line_no") - F.col("_first")
    return (
        chunked.join(_split_chunks_at_headers(chunked), _CHUNK_KEY)
        .filter(F.col("line_no").between(F.col("_first"), F.col("_last")))
        .select(
            (F.shiftleft("_span", CHUNK_BITS) + offset).alias("seq"),
            *LINE_ORDER,
            "line_text",
            _is_header().alias("is_header"),
            F.coalesce(block, _header_literal(initial_header)).alias("block"),
        )
    )


def find_last_header(lines: DataFrame) -> dict[str, Any] | None:
    """Return the last header in the input, or None if there are no headers."""
    headers = drop_blank_lines(lines).filter(_is_header())
    header = headers.agg(
        F.max(F.struct(*LINE_ORDER, _parse_header_movie_id().alias("movie_id")))
    ).first()[0]
    return header.asDict() if header else None


def parse_blocks(
    lines: DataFrame, layout: Layout, initial_header: Mapping[str, Any] | None = None
) -> DataFrame:
    """Parse data lines and malformed headers into ``movie_id``, the layout's fields and ``reason``.

    ``reason`` is null for a valid line. Otherwise it is the first error among ``bad_header``,
    ``orphan``, ``field_count``, ``bad_integer`` and ``bad_date``, and ``line_text`` is kept.
    """
    keyed_lines = forward_fill_block_key(lines, layout.across_files, initial_header)
    keyed_lines = keyed_lines.withColumn("movie_id", F.col("block.movie_id"))
    keyed_lines = keyed_lines.filter(~F.col("is_header") | F.col("movie_id").isNull())

    # Single-field lines are not split, so a comma is reported as an invalid value.
    raw_fields = (
        F.split("line_text", ",") if len(layout.fields) > 1 else F.array("line_text")
    )
    reason = (
        F.when(F.col("is_header"), "bad_header")
        .when(F.col("movie_id").isNull(), "orphan")
        .when(F.size("_fields") != len(layout.fields), "field_count")
    )
    parsed_fields = {}
    for index, name in enumerate(layout.fields):
        parse, rejection_reason = _FIELD_RULES[name]
        parsed_fields[name] = parse(F.get("_fields", index))
        if rejection_reason:
            reason = reason.when(F.col(name).isNull(), rejection_reason)

    return evaluate_once(
        keyed_lines.withColumn("_fields", raw_fields), **parsed_fields
    ).select(
        "seq",
        *LINE_ORDER,
        "movie_id",
        *layout.fields,
        F.when(reason.isNotNull(), F.col("line_text")).alias("line_text"),
        reason.alias("reason"),
    )


def build_block_index(lines: DataFrame) -> DataFrame:
    """Return one row per header with its block's ``n_lines``, ``n_files`` and ``occurrence``."""
    counts_per_file = (
        forward_fill_block_key(lines)
        .filter(F.col("block").isNotNull())
        .select("block.*", "is_header", F.col("file_name").alias("found_in"))
        .groupBy(*LINE_ORDER, "movie_id", "found_in")
        .agg(F.count_if(~F.col("is_header")).alias("lines"))
    )
    blocks = counts_per_file.groupBy(*LINE_ORDER, "movie_id").agg(
        F.sum("lines").alias("n_lines"), F.count_if(F.col("lines") > 0).alias("n_files")
    )
    ranked = rank_within(blocks, "movie_id", LINE_ORDER, "occurrence")
    return ranked.select(*blocks.columns, "occurrence")


def render_probe_blocks(pairs: DataFrame) -> DataFrame:
    """Format pairs as holdout blocks in a ``value`` column. Each partition starts with a header."""
    partitioned = with_partition_id(
        sort_into_partitions(pairs.select(*PAIR_KEY), PAIR_KEY)
    )
    previous_movie = F.lag("movie_id").over(partition_window(PAIR_KEY))
    is_block_start = ~previous_movie.eqNullSafe(F.col("movie_id"))
    header = F.when(
        is_block_start, F.concat(F.col("movie_id").cast("string"), F.lit(":"))
    )
    return partitioned.select(
        F.concat_ws("\n", header, F.col("user_id").cast("string")).alias("value")
    )


def _is_header() -> Column:
    return F.col("line_text").endswith(":")


def _parse_header_movie_id() -> Column:
    return to_integer(F.left("line_text", F.length("line_text") - 1))


def _split_chunks_at_headers(chunked: DataFrame) -> DataFrame:
    """Split chunks at their headers into numbered line spans, each within a single ``block``."""
    chunk_start = F.shiftleft("_chunk", CHUNK_BITS)
    first_line_no = (
        F.when(_is_header(), F.col("line_no")).otherwise(chunk_start).alias("_first")
    )
    movie_id = F.max(F.when(_is_header(), _parse_header_movie_id())).alias("movie_id")
    header = F.struct("file_name", F.col("_first").alias("line_no"), "movie_id")
    span_starts = (
        chunked.groupBy(*_CHUNK_KEY, first_line_no)
        .agg(F.max(_is_header()).alias("is_header"), movie_id)
        .select(
            *_CHUNK_KEY, "_first", F.when(F.col("is_header"), header).alias("block")
        )
    )
    # Partition boundaries fall between chunks, so all spans of a chunk are in the same partition.
    partitioned = with_partition_id(
        sort_into_partitions(span_starts, ["file_name", "_chunk"])
    )
    order = ["file_name", "_first"]
    next_span = F.lead(F.struct(*order)).over(partition_window(order))
    span_id = F.shiftleft(F.col("_run").cast("bigint"), 31) + F.row_number().over(
        partition_window(order)
    )
    spans = forward_fill(partitioned, order, "block").withColumns(
        {"_next": next_span, "_span": span_id}
    )
    last_line_no = F.when(
        F.col("_next.file_name") == F.col("file_name"), F.col("_next._first") - 1
    )
    chunk_end = chunk_start + ((1 << CHUNK_BITS) - 1)
    return materialize(
        spans.withColumn("_last", F.least(last_line_no, chunk_end)).drop(
            "_run", "_next"
        )
    )


def _header_literal(header: Mapping[str, Any] | None) -> Column:
    if header is None:
        return F.lit(None)
    return F.struct(
        F.lit(header["file_name"]).alias("file_name"),
        F.lit(header["line_no"]).cast("bigint").alias("line_no"),
        F.lit(header["movie_id"]).cast("bigint").alias("movie_id"),
    )
