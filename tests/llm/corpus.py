"""Synthetic test corpora, and reduced limits that exercise large-scale code paths on small tables."""

from contextlib import contextmanager
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import as_if_large, create_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash node fingerprint component_id count label statistics row key start end span seed "
    "item_id score length offset findings position state stretch cells tile dimension"
).split()
SMALL_LIMITS = {
    "starloom.llm.texts.CHUNK_BYTES": 3_000,
    "starloom.llm.counting.KEYS_PER_BLOCK": 500,
    "starloom.llm.suffix_tree.HEAD_SIZE": 20,
    "starloom.llm.suffix_tree.MAX_FILTER_CELLS": 16,
    "starloom.llm.simhash.FINGERPRINTS_PER_SLICE": 4,
    "starloom.llm.embedding_dedup.VECTORS_PER_SLICE": 30,
    "starloom.llm.chat.TURNS_PER_STRETCH": 3,
    "starloom.llm.decontamination.MAX_FILTER_BITS": 1 << 10,
}


def make_words(seed, count, vocab_size=5_000):
    rng = Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def sentences(seed, count, shortest=4, longest=14):
    rng = Random(seed)
    lengths = (rng.randint(shortest, longest) for _ in range(count))
    return [
        " ".join(make_words(rng.random(), length)).capitalize() + "."
        for length in lengths
    ]


def make_prose(seed, n_sentences):
    return " ".join(sentences(seed, n_sentences))


def with_conflicting_columns(df):
    extra_columns = {
        name: F.lit(f"own {name}")
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def documents(spark, rows):
    """Build a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(create_dataframe(spark, rows, DOCS_SCHEMA))


@contextmanager
def as_if_huge(spark):
    with as_if_large(spark), pytest.MonkeyPatch.context() as patch:
        for name, value in SMALL_LIMITS.items():
            patch.setattr(name, value)
        yield


def min_reachable_ids(ids, has_edge):
    """Return the minimum non-null ID in each node's connected component."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            component = [start]
            for node in component:
                component += [
                    n
                    for n in range(len(ids))
                    if n not in component and has_edge(node, n)
                ]
            min_id = min(
                (ids[n] for n in component if ids[n] is not None), default=None
            )
            component_ids |= dict.fromkeys(component, min_id)
    return [component_ids[node] for node in range(len(ids))]


def in_order(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
