import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import GroupedData

from starloom.llm import jobs, lookups, suffix_tree
from starloom.llm.suffix_tree import TreeSettings, score_texts, train_suffix_tree
from starloom.sources.workspace import materialize
from tests.llm.corpus import as_if_huge, documents, in_order, make_words
from tests.support import read_output_table, collect_sorted_rows

SETTINGS = TreeSettings(max_depth=3, min_count=3, min_divergence=1.0)
END_TOKEN = b""


def tokenize(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


class ReferenceSuffixTree:
    """Dictionary-based reference suffix tree model that processes one token at a time."""

    def __init__(self, texts, settings):
        self.depth = settings.max_depth
        self.after = defaultdict(Counter)
        for text in texts:
            for context, token in self.steps(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][token] += 1
        self.root = self.after.pop((), Counter())
        self.states = {}
        self.total = self.root.total() + 0.1 * (len(self.root) + 1)
        min_count = settings.min_count
        for context in sorted(self.after, key=len):
            counts, weight = self.after[context], settings.parent_weight
            parent_probs = {
                w: self.chance(context[1:], w) for w in counts if counts[w] >= min_count
            }
            probs = {
                word: (counts[word] - settings.discount + weight * q)
                / (counts.total() + weight)
                for word, q in parent_probs.items()
            }
            remaining_mass = 1 - sum(probs.values())
            backoff = remaining_mass / (1 - sum(parent_probs.values()))
            divergence = sum(
                p * math.log(p / parent_probs[word]) for word, p in probs.items()
            )
            divergence += remaining_mass * math.log(backoff)
            if probs and counts.total() * divergence >= settings.min_divergence * len(
                probs
            ):
                self.states[context] = probs, backoff

    def steps(self, text):
        history = [END_TOKEN, *tokenize(text)]
        for position in range(1, len(history)):
            yield tuple(history[max(0, position - self.depth) : position]), history[
                position
            ]

    def chance(self, context, word):
        if not context:
            return (self.root[word] + 0.1) / self.total
        probs, backoff = self.states.get(context, ({}, 1))
        return (
            probs[word] if word in probs else backoff * self.chance(context[1:], word)
        )

    def row(self, doc_id, text):
        n_known = sum(word in self.root for word in tokenize(text))
        base_score = sum(math.log10(self.chance((), word)) for word in tokenize(text))
        score = sum(math.log10(self.chance(*step)) for step in self.steps(text))
        return doc_id, len(tokenize(text)), n_known, base_score, score


def patterned(seed):
    """Generate synthetic text in which the word after "x" depends on the word before "x"."""
    rng = Random(seed)
    phrases = (
        "a x B",
        "c x d",
        "e f g h",
        "k f g m",
        *make_words(0, 6),
        *make_words(seed, 2),
    )
    return " ".join(rng.choices(phrases, k=rng.randint(1, 40)))


def assert_same_scores(actual, expected):
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected]
    )


def test_scores_match_reference_on_edge_case_rows(spark):
    training_rows = [
        *((n, patterned(n)) for n in range(150)),
        (150, None),
        (151, ""),
        (0, patterned(0)),
    ]
    unseen_rows = [
        (200, "never seen"),
        (None, "A\tX b"),
        (201, "É é"),
        (202, "c x d new " * 20_000),
    ]
    reference = ReferenceSuffixTree([text for _, text in training_rows], SETTINGS)
    with as_if_huge(spark):
        tree = train_suffix_tree(documents(spark, training_rows), SETTINGS)
        actual = collect_sorted_rows(
            score_texts(documents(spark, training_rows + unseen_rows), tree)
        )
    assert_same_scores(
        actual, in_order(reference.row(*row) for row in training_rows + unseen_rows)
    )

    assert (b"a", b"x") in reference.states and (b"e", b"f", b"g") in reference.states
    assert (b"d", b"a", b"x") in reference.after and (
        b"d",
        b"a",
        b"x",
    ) not in reference.states
    for context in reference.states:
        total_prob = sum(
            reference.chance(context, word) for word in [*reference.root, b"unknown"]
        )
        assert total_prob == pytest.approx(1)


def test_learns_rare_phrase_among_millions_of_tokens(spark):
    phrase = "p q r s t"
    texts = [phrase] * TreeSettings().min_count + ["x " * 10_000] * 520
    tree = train_suffix_tree(documents(spark, list(enumerate(texts))))
    actual = collect_sorted_rows(score_texts(documents(spark, [(1, phrase)]), tree))
    assert tree.n_tokens > 5_000_000
    assert_same_scores(
        actual, [ReferenceSuffixTree(texts, TreeSettings()).row(1, phrase)]
    )
    [(*_, base_score, score)] = actual
    assert score > base_score + 20


def test_handles_empty_training_and_scoring_inputs(spark):
    tree = train_suffix_tree(documents(spark, []))
    assert collect_sorted_rows(score_texts(documents(spark, [(1, "a b")]), tree)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(documents(spark, []), tree).count() == 0


def test_job_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    data_dir = Path(sample_dir).with_name("sf0.01")
    scored_pdf = jobs.score_likelihood(spark, str(data_dir)).toPandas()
    docs_pdf = read_output_table(data_dir, "documents").merge(scored_pdf, how="left")
    assert list(docs_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in docs_pdf.doc_id
    ]
    reference = ReferenceSuffixTree(
        docs_pdf.text[~docs_pdf.held_out], TreeSettings(max_depth=0)
    )
    assert set(docs_pdf.train_tokens) == {reference.root.total()}
    expected = [reference.row(*row)[:4] for row in zip(docs_pdf.doc_id, docs_pdf.text)]
    actual = docs_pdf[["doc_id", "n_tokens", "n_known", "base_score"]].itertuples(
        False, None
    )
    assert_same_scores(list(actual), expected)
    held_out_pdf = docs_pdf[docs_pdf.held_out]
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.8


def test_batched_counting_and_scoring_match_reference(spark, monkeypatch):
    # The texts with control characters and unusual whitespace are synthetic test data.
    edge_case_texts = [" \t\n", "\x0ba\x0cX\rb ", "a\x1cx \x00 a\u00a0x\u0085b", None]
    rows = list(enumerate([*map(patterned, range(60)), *edge_case_texts]))
    reference = ReferenceSuffixTree([text for _, text in rows], SETTINGS)
    count_pairs_spy = Mock(wraps=suffix_tree.count_pairs)
    monkeypatch.setattr(suffix_tree, "count_pairs", count_pairs_spy)
    monkeypatch.setattr(suffix_tree, "HEAD_SIZE", 5)
    monkeypatch.setattr("starloom.operators.shares.BYTES_PER_SHARE", 1)
    docs_df = materialize(documents(spark, rows))
    tree = train_suffix_tree(docs_df, SETTINGS)
    assert count_pairs_spy.call_count == SETTINGS.max_depth + 1
    monkeypatch.delattr(suffix_tree, "attach")
    assert_same_scores(
        collect_sorted_rows(score_texts(docs_df, tree)),
        [reference.row(*row) for row in rows],
    )


def test_sums_lookups_across_blocks_shards_and_hot_key_slices(spark, monkeypatch):
    for name, value in {
        "ENTRIES_PER_SHARD": 4,
        "KEYS_PER_SLICE": 90,
        "KEYS_PER_PARCEL": 7,
    }.items():
        monkeypatch.setattr(lookups, name, value)
    values = {key: key + 0.5 for key in range(-6, 6)}
    rows = [(n * 1_500, [n - 9, 99, *[-3] * n]) for n in range(30)] + [
        (1, []),
        (2**40, [5]),
    ]
    lookup_df = spark.createDataFrame(list(values.items()), "key bigint, value double")
    requests_df = materialize(
        spark.createDataFrame(rows, "row bigint, keys array<bigint>")
    )
    matches = {
        row_id: [values[key] for key in keys if key in values] for row_id, keys in rows
    }
    expected = sorted(
        (row_id, sum(matched_values))
        for row_id, matched_values in matches.items()
        if matched_values
    )
    assert collect_sorted_rows(lookups.sum_lookups(requests_df, lookup_df)) == expected


def test_lookup_entries_are_packed_into_arrays_and_shuffled_once(spark, monkeypatch):
    key_batches = []
    original_cogroup = GroupedData.cogroup

    def record_cogroup(grouped_requests, grouped_entries):
        key_batches.append([row.key for row in grouped_entries._df.collect()])
        return original_cogroup(grouped_requests, grouped_entries)

    monkeypatch.setattr(GroupedData, "cogroup", record_cogroup)
    monkeypatch.setattr(lookups, "ENTRIES_PER_SHARD", 250)
    monkeypatch.setattr("starloom.operators.shares.BYTES_PER_SHARE", 1)
    lookup_df = spark.range(-300, 300, numPartitions=1).selectExpr(
        "id AS key", "id / 2 AS value"
    )
    rows = [(n, [n, n + 1, -n - 2, 999]) for n in range(30)]
    requests_df = materialize(
        spark.createDataFrame(rows, "row bigint, keys array<bigint>")
    )
    assert collect_sorted_rows(lookups.sum_lookups(requests_df, lookup_df)) == [
        (n, (n - 1) / 2) for n in range(30)
    ]
    assert [len(arrays) for arrays in key_batches] == [1, 1, 1]
    assert sorted(np.ravel(key_batches)) == list(range(-300, 300))
