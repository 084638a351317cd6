"""A word-level language model: a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a unigram model. A longer context gets its own distribution only if it diverges from
that of its parent, which is the same context without its oldest word. Each token is scored using
the longest retained context that precedes it.

N-grams are counted exactly over all training texts, and each level of the tree is a table that
grows with the corpus. Scoring looks up the most frequent n-grams (the head) in a broadcast, and
the rest (the tail) in a sharded table. Words and n-grams are keyed by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.counting import count_keys, count_pairs, hash_pairs
from starloom.llm.lookups import sum_lookups
from starloom.llm.texts import (
    split_ascii_words,
    iter_chunk_slices,
    iter_texts,
    concat_with_offsets,
    hash_words,
    sizes_to_offsets,
    offsets_to_group_ids,
    limit_arrow_batch_size,
)
from starloom.operators.projection import union_all
from starloom.operators.shares import estimate_shard_count, write_parts_sequentially
from starloom.operators.skew import attach
from starloom.sources.workspace import materialize, release

# These two limits cap the broadcast size. They affect shuffle volume but never the scores.
HEAD_SIZE = 1_000_000
MAX_FILTER_CELLS = 1 << 21
_KEYS_PER_CELL = 3
# Marks both the start of a text (first context) and its end (last token). No real word is empty.
_BOUNDARY_TOKEN = b""


@dataclass(frozen=True)
class TreeSettings:
    """Pruning and smoothing parameters for the suffix tree.

    A context has up to ``max_depth`` words, and stores the words that follow it at least
    ``min_count`` times, regardless of corpus size. It is retained if its count times its KL
    divergence from its parent is at least ``min_divergence`` nats per stored word. Its counts are
    each reduced by ``discount`` and interpolated with ``parent_weight`` pseudo-counts from the
    parent. The root adds ``additive`` to the count of every word, including the unknown word.
    """

    max_depth: int = 3
    min_count: int = 5
    min_divergence: float = 2.0
    discount: float = 0.75
    parent_weight: float = 20.0
    additive: float = 0.1


@dataclass(frozen=True)
class SuffixTree:
    """A trained model. ``terms`` holds each n-gram's contribution to a text's log10 probability.

    Each row has a ``key`` and a ``count``. ``evidence`` is the log10 probability ratio of a word
    to the unknown word, and 0 for longer n-grams. ``gain`` has two components. A retained context
    contributes its backoff weight, which scales the parent's probability of words it doesn't store.
    When a stored word follows, the backoff is cancelled and that word's own ratio applies.
    """

    terms: DataFrame
    depth: int
    n_tokens: int
    additive: float
    root_total: float


def train_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Train a suffix tree on the full ``text`` of every row. Null texts are treated as empty.

    Tokens are the lower-cased words plus an end-of-text token. Rows are not deduplicated. If the
    input is empty, every token is the unknown word and has probability 1.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("text")
    count = F.col("count")
    additive = settings.additive
    vocabulary = materialize(count_keys(texts, _iter_token_hashes))
    n_tokens, n_distinct = vocabulary.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    root_total = n_tokens + additive * (n_distinct + 1)

    level = vocabulary.where(count >= settings.min_count)
    level = level.withColumn("chance", (count + additive) / root_total)
    evidence = F.log10(count / additive + 1)
    term_dfs = [vocabulary.withColumns({"evidence": evidence, "gain": F.lit(0.0)})]
    materialized_dfs, depth = [vocabulary], 0
    while depth < settings.max_depth and not level.isEmpty():
        depth += 1
        ngrams = _count_ngrams(texts, level, depth, settings.min_count)
        level, contexts = _estimate_probabilities(ngrams, level, settings)
        release(ngrams)
        materialized_dfs += [level, contexts]
        term_dfs += [
            level.where(F.isnotnull("gain")).select("key", "count", "gain"),
            contexts.selectExpr(
                "context AS key", "total AS count", "log10(backoff) AS gain"
            ),
        ]

    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in ("evidence", "gain")]
    terms = materialize(
        union_all(*term_dfs).groupBy("key").agg(F.max(count).alias("count"), *sums)
    )
    release(*materialized_dfs)
    return SuffixTree(terms, depth, n_tokens, additive, root_total)


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full text; ``base_score`` uses only the unigram model.
    A null or blank text has only the end-of-text token. Duplicate rows and null ids are scored
    normally, other columns are ignored, and an empty input returns an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    in_head = F.col("count") > _max_tail_count(tree.terms)
    depth = tree.depth
    head, tail = (
        tree.terms.where(condition).drop("count") for condition in (in_head, ~in_head)
    )
    head_arrays = [column.to_numpy() for column in head.toArrow().columns]
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (*head_arrays, _build_bloom_filter(tail))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _HeadScorer(*broadcast.value)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                sums = scorer.sum_up(batch["text"][chunk], depth)
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], **sums})

    head_scores = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score_partition,
        "doc_id bigint, n_tokens bigint, n_known bigint, evidence double, gain double, "
        "rare array<bigint>",
    )
    head_scores = materialize(
        head_scores.withColumn("row", F.monotonically_increasing_id())
    )
    broadcast.unpersist()
    exprs = (
        "double(evidence > 0) AS n_rare",
        "evidence AS rare_evidence",
        "gain AS rare_gain",
    )
    tail_keys = head_scores.selectExpr("row", "rare AS keys")
    tail_scores = sum_lookups(tail_keys, tail.selectExpr("key", *exprs))

    all_unknown_score = F.col("n_tokens") * math.log10(tree.additive / tree.root_total)
    base_score = all_unknown_score + F.col("evidence") + F.zeroifnull("rare_evidence")
    return (
        head_scores.drop("rare")
        .join(tail_scores, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_rare").cast("bigint")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("gain") + F.zeroifnull("rare_gain")).alias("score"),
        )
    )


class _HeadScorer:
    """Sums the scores of the most frequent terms and collects candidate keys for the tail lookup."""

    def __init__(
        self,
        keys: np.ndarray,
        evidence: np.ndarray,
        gains: np.ndarray,
        tail_filter: np.ndarray,
    ):
        self._keys = pd.Index(keys)
        self._evidence = evidence
        self._gains = gains
        self._tail = tail_filter

    def sum_up(self, texts: pa.Array, depth: int) -> dict:
        hashes, offsets = _tokenize_and_hash(texts)
        keys, is_valid = map(
            np.column_stack, zip(*_iter_ngram_keys(hashes, offsets, depth))
        )
        # Skip the start token: the end token has the same key and applies that context's backoff.
        is_valid[offsets[:-1]] = False
        keys = keys[is_valid]
        text_ids = np.repeat(offsets_to_group_ids(offsets), is_valid.sum(axis=1))
        term_idx = self._keys.get_indexer(keys)
        rare_idx = np.flatnonzero(term_idx < 0)
        rare_idx = rare_idx[_might_contain(self._tail, keys[rare_idx])]
        n_rare = np.bincount(text_ids[rare_idx], minlength=len(texts))
        text_ids = text_ids[term_idx >= 0]
        term_idx = term_idx[term_idx >= 0]
        evidence = self._evidence[term_idx]
        return {
            "n_tokens": np.diff(offsets) - 1,
            "n_known": np.bincount(text_ids[evidence > 0], minlength=len(texts)),
            "evidence": np.bincount(text_ids, evidence, len(texts)).astype(float),
            "gain": np.bincount(text_ids, self._gains[term_idx], len(texts)).astype(
                float
            ),
            "rare": pa.ListArray.from_arrays(
                sizes_to_offsets(n_rare).astype(np.int32), keys[rare_idx]
            ),
        }


def _estimate_probabilities(
    ngrams: DataFrame, prev_level: DataFrame, settings: TreeSettings
) -> tuple[DataFrame, DataFrame]:
    """Compute each n-gram's ``chance`` and ``gain``, and each retained context's ``backoff``.

    An n-gram whose context is pruned inherits the parent's probability and has a null gain.
    """
    lookups = {
        "context": prev_level.selectExpr("key AS context", "count AS total"),
        "suffix": prev_level.selectExpr("key AS suffix", "chance AS inherited"),
    }
    joined = materialize(attach(ngrams, lookups, "inner").drop("suffix"))
    weight = settings.parent_weight
    total = F.col("total")
    parent_prob = F.col("inherited")
    prob = (F.col("count") - settings.discount + weight * parent_prob) / (
        total + weight
    )

    backoff_mass = 1 - F.sum(prob)
    backoff = backoff_mass / (1 - F.sum(parent_prob))
    divergence = F.sum(prob * F.log(prob / parent_prob)) + backoff_mass * F.log(backoff)
    is_retained = total * divergence >= settings.min_divergence * F.count("*")
    context_stats = joined.groupBy("context", "total").agg(
        backoff.alias("backoff"), is_retained.alias("retained")
    )
    contexts = materialize(context_stats.where("retained").drop("retained"))

    level = attach(joined, {"context": contexts.drop("total")}).select(
        *("key", "count"),
        F.when(F.isnull("backoff"), parent_prob).otherwise(prob).alias("chance"),
        F.log10(prob / parent_prob / F.col("backoff")).alias("gain"),
    )
    level = materialize(level)
    release(joined)
    return level, contexts


def _count_ngrams(
    texts: DataFrame, prev_level: DataFrame, depth: int, min_count: int
) -> DataFrame:
    """Count n-grams of a ``depth``-word ``context`` and next word. ``suffix`` omits the first word.

    An n-gram is no more frequent than its prefix or suffix, so both must be in the previous level.
    """
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(prev_level)
    )
    # Nearly all bigrams pass the Bloom filter, so shuffle half of them at a time.
    n_shards = min(estimate_shard_count(texts), 2) if depth == 1 else 1

    def iter_key_pairs(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                hashes, offsets = _tokenize_and_hash(batch["text"][chunk])
                *_, (keys, is_valid) = _iter_ngram_keys(hashes, offsets, depth - 1)
                is_candidate = is_valid & _might_contain(bloom_filter.value, keys)
                follows_candidate = np.roll(is_candidate, 1)
                follows_candidate[offsets[:-1]] = False
                positions = np.flatnonzero(is_candidate & follows_candidate)
                if n_shards > 1:
                    positions = positions[
                        (keys[positions - 1] ^ keys[positions]) & 1 == shard
                    ]
                yield np.column_stack([keys[positions - 1], keys[positions]])

    def count_shard(shard: int) -> DataFrame:
        pairs = count_pairs(texts, partial(iter_key_pairs, shard), min_count)
        return pairs.withColumnsRenamed({"first": "context", "second": "suffix"})

    ngrams = write_parts_sequentially(
        texts.sparkSession, [partial(count_shard, shard) for shard in range(n_shards)]
    )
    bloom_filter.unpersist()
    return ngrams


def _iter_ngram_keys(
    hashes: np.ndarray, offsets: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram keys for context lengths 0 to ``depth``, with a mask of those within one text."""
    keys = hashes
    positions = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    for context_length in range(depth + 1):
        if context_length:
            keys = hash_pairs(np.roll(keys, 1), keys)
        yield keys, positions >= context_length


def _iter_token_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            hashes, offsets = _tokenize_and_hash(batch["text"][chunk])
            yield np.delete(hashes, offsets[:-1])


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return concat_with_offsets(
        hash_words([_BOUNDARY_TOKEN, *split_ascii_words(text), _BOUNDARY_TOKEN])
        for text in iter_texts(texts)
    )


def _max_tail_count(terms: DataFrame) -> int:
    """Return the smallest count threshold that at most ``HEAD_SIZE`` terms exceed."""
    histogram = terms.groupBy("count").agg(F.count("*").alias("size")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    exceeds_head_size = np.cumsum(histogram["size"].to_numpy()) > HEAD_SIZE
    return int(histogram["count"].to_numpy()[exceeds_head_size].max(initial=0))


def _build_bloom_filter(table: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter on ``key``. Each key sets three bits in one 64-bit cell."""
    n_cells = min(1 << (table.count() // _KEYS_PER_CELL).bit_length(), MAX_FILTER_CELLS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in (0, 6, 12)
    )
    masks = table.selectExpr(
        f"shiftright(key, 18) & {n_cells - 1} AS cell", f"{mask_sql} AS bits"
    )
    cell_masks = masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test keys against a filter from :func:`_build_bloom_filter`. False positives are possible."""
    masks = 1 << (keys & 63) | 1 << (keys >> 6 & 63) | 1 << (keys >> 12 & 63)
    return cells[keys >> 18 & len(cells) - 1] & masks == masks
