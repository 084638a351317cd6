"""Connected components, computed within a task or distributed across a cluster."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import attach
from starloom.sources.workspace import materialize, release

LINKS_PER_BLOCK = 1_000_000


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader`` and ``component_id`` to a materialized table of ``node`` and ``first_id``.

    Nodes connected by ``edges`` (``a``, ``b``) form a component. Its ``leader`` is one of those
    nodes, and its ``component_id`` is their minimum ``first_id``.
    """
    members = materialize(
        nodes.select("node", "first_id").join(_find_component_leaders(edges), "node")
    )
    min_ids = members.groupBy("leader").agg(F.min("first_id").alias("component_id"))
    labelled = nodes.join(
        attach(members, {"leader": min_ids}).drop("first_id"), "node", "left"
    )
    defaults = {"leader": "node", "component_id": "first_id"}
    return labelled.withColumns(
        {name: F.coalesce(name, col) for name, col in defaults.items()}
    )


def union_components(leaders: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find on the index pairs (``a``, ``b``). A component's leader is its lowest index."""
    while (unmerged := leaders[a] != leaders[b]).any():
        a, b = leaders[a[unmerged]], leaders[b[unmerged]]
        np.minimum.at(leaders, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := leaders[leaders], leaders):
            leaders = grandparents
    return leaders


def _find_component_leaders(edges: DataFrame) -> DataFrame:
    """Assign one ``leader`` to each connected component by iterative graph contraction.

    Each iteration solves every block of edges independently, then merges each node into whichever
    of its per-block leaders has the lowest random rank. This shrinks any graph by a constant
    fraction in expectation, and no task needs all the edges of a node. The iteration with only
    one block is the last.
    """
    mappings = []
    edges = materialize(edges)
    while True:
        n_blocks = max(1, math.ceil(edges.count() / LINKS_PER_BLOCK))
        solve = partial(_find_block_leaders, seed=len(mappings))
        star_edges = edges.coalesce(n_blocks).mapInArrow(
            solve, "node long, leader long, draw long"
        )
        star_edges = materialize(star_edges)
        if n_blocks == 1:
            break
        mapping = materialize(
            star_edges.groupBy("node").agg(F.min_by("leader", "draw").alias("leader"))
        )
        mappings.append(mapping)
        contracted = attach(
            star_edges,
            {"node": mapping.toDF("node", "a"), "leader": mapping.toDF("leader", "b")},
        )
        prev_edges = edges
        edges = materialize(contracted.select("a", "b").filter("a != b").distinct())
        release(prev_edges, star_edges)

    leaders = star_edges.drop("draw")
    for mapping in reversed(mappings):
        resolved = attach(mapping, {"leader": leaders.toDF("leader", "final")})
        leaders = materialize(
            resolved.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return leaders


def _find_block_leaders(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    mask, multiplier = np.random.default_rng(seed).integers(2**63, size=2) | 1
    for block in _blocks(batches):
        endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
        ranks, first_indices, inverse = np.unique(
            (endpoints ^ mask) * multiplier, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        leaders = union_components(np.arange(len(nodes)), *inverse.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[leaders], "draw": ranks[leaders]}
        )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += batch.num_rows
        if n_rows >= LINKS_PER_BLOCK:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending)
