"""Detect benchmark contamination in training texts with spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's 1 positions and skips its 0 positions, so it tolerates
substitutions there. Training and benchmark texts are joined on the seed hash, and each hit is
verified by comparing the surrounding words. A Bloom filter of the benchmark seeds prunes nearly all
training seeds before the join. Case and punctuation are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.vectors import from_matrix, map_batches
from starloom.llm.documents import KEY, join_decisions, select_keyed_texts
from starloom.llm.texts import (
    iter_chunk_slices,
    iter_texts,
    concat_with_offsets,
    hash_words,
    split_normalized_words,
)
from starloom.operators.skew import attach
from starloom.sources.workspace import frees_scratch, materialize

# Caps the Bloom filter at 32 MB. A saturated filter only lets more false positives into the join.
MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_SEED = 256
_FILTER_SHIFTS = (36, 8)
_SEEDS_PER_BATCH = 50_000
# Sentinel that pads both ends of a text. Word hashes are odd, so they cannot collide with it.
_PADDING_WORD = 0


@dataclass(frozen=True)
class SeedSettings:
    """Settings for spaced-seed matching.

    An overlap is ``window`` consecutive words of a benchmark item with up to ``substitutions``
    changed. The ``masks`` are validated to detect every such overlap. Items shorter than the window
    must match exactly and in full. Items shorter than every mask are indistinguishable from common
    phrases and never match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")

    def __post_init__(self) -> None:
        for mask in self.masks:
            if len(mask) > self.window or not mask[:1] == mask[-1:] == "1":
                raise ValueError("A mask must fit the window, and start and end with 1")
        placements = [
            {shift + position for position, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap whose words {changed} are changed"
                )

    @property
    def lead(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


@frees_scratch
def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Find all overlaps between each full ``text`` and the benchmark (``item_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, the overlap's ``first_word`` and ``end_word``, and the
    minimum ``item_id`` and ``substitutions`` for that span. Null or empty texts and empty tables
    produce no overlaps. Duplicate rows count once, null ids are preserved, and other columns are
    ignored.
    """
    return (
        _find_seed_matches(docs, benchmark, settings)
        .groupBy(*KEY, "first_word", "end_word")
        .agg(
            F.min("item_id").alias("item_id"),
            F.min("substitutions").alias("substitutions"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Summarize :func:`find_overlaps` for each row of ``docs``, including duplicate and clean rows.

    Returns ``doc_id``, ``contaminated`` and ``n_overlaps``. Contaminated rows also have the minimum
    ``item_id`` and the ``first_word`` and ``end_word`` that bound all their overlaps.
    """
    overlaps = find_overlaps(docs, benchmark, settings)
    summaries = overlaps.groupBy(F.struct(*KEY).alias("key")).agg(
        F.count("*").alias("n_overlaps"),
        F.min("item_id").alias("item_id"),
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
    )
    keys = select_keyed_texts(docs).select(F.struct(*KEY).alias("key"))
    return keys.join(summaries, "key", "left").select(
        "key.doc_id",
        F.isnotnull("n_overlaps").alias("contaminated"),
        F.zeroifnull("n_overlaps").alias("n_overlaps"),
        *("item_id", "first_word", "end_word"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Drop rows in which :func:`find_overlaps` finds an overlap, preserving all columns."""

    @frees_scratch
    def find_contaminated_keys(docs: DataFrame) -> DataFrame:
        return _find_seed_matches(docs, benchmark, settings).select(*KEY).distinct()

    return join_decisions(docs, find_contaminated_keys(docs), "left_anti")


def _find_seed_matches(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings
) -> DataFrame:
    """Return verified overlaps, with one row per overlap and matching seed."""
    item_seeds = _extract_seeds(
        benchmark.select(F.col("item_id").cast("bigint"), "text"), settings
    )
    # Deduplicate seeds so that items sharing a preamble do not cause join fan-out.
    seed_index = item_seeds.groupBy(
        "seed", F.col("around").alias("item_words"), "n_words"
    )
    seed_index = materialize(seed_index.agg(F.min("item_id").alias("item_id")))
    candidates = _extract_seeds(
        select_keyed_texts(docs), settings, _build_bloom_filter(seed_index)
    ).drop("n_words")
    hits = attach(materialize(candidates), {"seed": seed_index}, "inner")

    def verify_batch(batch: pa.RecordBatch) -> dict:
        return _verify_windows(batch, settings)

    schema = "doc_id bigint, text_hash bigint, item_id bigint, "
    schema += "first_word bigint, end_word bigint, substitutions bigint"
    return map_batches(hits, verify_batch, schema, rows=10_000)


def _extract_seeds(
    texts: DataFrame, settings: SeedSettings, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Extract each ``seed`` that passes the optional Bloom filter.

    ``place`` is the seed's word offset, ``around`` holds its context words, and ``n_words`` is the
    text length capped at the window size. Columns other than ``text`` are passed through.
    """
    passthrough = texts.drop("text")
    passthrough_cols = passthrough.columns

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filter_bits = bloom_filter and bloom_filter.value
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                for row_idx, columns in _compute_seed_hashes(
                    batch["text"][chunk], settings, filter_bits
                ):
                    yield pa.record_batch(
                        {c: batch[c][chunk].take(row_idx) for c in passthrough_cols}
                        | columns
                    )

    schema = "seed bigint, place bigint, n_words bigint, around array<int>"
    return texts.mapInArrow(
        extract_partition, f"{', '.join(map(' '.join, passthrough.dtypes))}, {schema}"
    )


def _compute_seed_hashes(
    texts: pa.Array, settings: SeedSettings, filter_bits: np.ndarray | None
) -> Iterator[tuple[np.ndarray, dict]]:
    padding = np.full(settings.window, _PADDING_WORD)
    words, offsets = concat_with_offsets(
        np.concatenate([padding, hash_words(split_normalized_words(text)) | 1])
        for text in iter_texts(texts)
    )
    n_positions = len(words)
    words = np.concatenate([words, padding])
    is_word = words != _PADDING_WORD
    n_words = (np.diff(offsets) - settings.window).clip(max=settings.window)
    contexts = sliding_window_view(
        words.astype(np.int32), settings.lead + settings.window
    )

    for mask_idx, mask in enumerate(settings.masks):
        multipliers = (
            np.random.default_rng(mask_idx).integers(2**63, size=len(mask)) | 1
        )
        seeds = np.zeros(n_positions, np.int64)
        for shift in (shift for shift, bit in enumerate(mask) if bit == "1"):
            seeds += words[shift : shift + n_positions] * multipliers[shift]
        last_shift = len(mask) - 1
        is_seed = is_word[:n_positions] & is_word[last_shift : last_shift + n_positions]
        if filter_bits is not None:
            is_seed &= _might_contain(filter_bits, seeds)
        seed_positions = np.flatnonzero(is_seed)
        for start in range(0, len(seed_positions), _SEEDS_PER_BATCH):
            positions = seed_positions[start : start + _SEEDS_PER_BATCH]
            row_idx = np.searchsorted(offsets, positions, "right") - 1
            yield row_idx, {
                "seed": seeds[positions],
                "place": positions - offsets[row_idx] - settings.window,
                "n_words": n_words[row_idx],
                "around": from_matrix(contexts[positions - settings.lead]),
            }


def _build_bloom_filter(seed_index: DataFrame) -> Broadcast:
    n_bits = min(
        64 << (seed_index.count() * _FILTER_BITS_PER_SEED // 64).bit_length(),
        MAX_FILTER_BITS,
    )
    bit_positions = [
        F.shiftright("seed", shift).bitwiseAND(n_bits - 1) for shift in _FILTER_SHIFTS
    ]
    slot_masks = (
        seed_index.select(F.explode(F.array(*bit_positions)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("slot"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    filter_bits = np.zeros(n_bits // 64, np.int64)
    filter_bits[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return seed_index.sparkSession.sparkContext.broadcast(filter_bits)


def _might_contain(filter_bits: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    def is_bit_set(hashes: np.ndarray) -> np.ndarray:
        return (
            filter_bits[hashes >> 6 & len(filter_bits) - 1] >> (hashes & 63) & 1
        ).astype(bool)

    first_shift, second_shift = _FILTER_SHIFTS
    is_candidate = is_bit_set(seeds >> first_shift)
    is_candidate[is_candidate] = is_bit_set(seeds[is_candidate] >> second_shift)
    return is_candidate


def _verify_windows(hits: pa.RecordBatch, settings: SeedSettings) -> dict:
    """Slide a window over each hit's context and return matches within the substitution limit."""

    def get_windows(column: str) -> np.ndarray:
        words = hits[column].flatten().to_numpy().reshape(hits.num_rows, -1)
        return sliding_window_view(words, settings.window, axis=1)

    doc_windows = get_windows("around")
    item_windows = get_windows("item_words")
    match_length = hits["n_words"].to_numpy()[:, None]
    in_item = item_windows != _PADDING_WORD
    is_covered = in_item[:, :, 0] & (
        (in_item & (doc_windows != _PADDING_WORD)).sum(axis=2) == match_length
    )
    n_substitutions = (in_item & (doc_windows != item_windows)).sum(axis=2)
    max_substitutions = np.where(
        match_length == settings.window, settings.substitutions, 0
    )
    hit_idx, shift = np.nonzero(is_covered & (n_substitutions <= max_substitutions))
    first_word = hits["place"].to_numpy()[hit_idx] - settings.lead + shift
    return {
        **{name: hits[name].take(hit_idx) for name in (*KEY, "item_id")},
        "first_word": first_word,
        "end_word": first_word + match_length[hit_idx, 0],
        "substitutions": n_substitutions[hit_idx, shift],
    }
