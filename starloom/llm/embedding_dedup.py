"""Find near-duplicate embeddings by comparing them within spherical k-means clusters (cells).

Comparing only within cells would miss pairs that straddle a boundary. However, one vector of any
such pair lies within half the pair's distance of that boundary. Each vector therefore also probes
every cell whose boundary is that close, so no pair is missed. Clustering affects only the cost,
never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.vectors import from_matrix, map_batches, sum_arrays, to_matrix
from starloom.llm.components import label_components, union_components
from starloom.llm.documents import bounded_sample
from starloom.llm.texts import sizes_to_offsets
from starloom.llm.tiles import replicate_to_tiles
from starloom.operators.skew import attach
from starloom.session import get_max_tasks
from starloom.sources.workspace import frees_scratch, materialize

VECTORS_PER_SLICE = 2_048
# Caps the centroid matrix at 32 MB, since it is collected to the driver and broadcast.
MAX_CENTROID_VALUES = 1 << 22
_PRODUCTS_PER_BATCH = 1 << 20
_SAMPLES_PER_TASK = 20_000
_CELL_KEY = ("label", "dimension", "cell")


@dataclass(frozen=True)
class CellSettings:
    """Settings for k-means clustering.

    The number of cells is chosen so that the largest label has about ``cell_size`` vectors per
    cell. Centroids are fitted on ``samples_per_cell`` vectors per cell. A ``margin`` below 1 scales
    down the probe radius, which saves comparisons in high dimensions but may miss pairs.
    """

    cell_size: int = 512
    samples_per_cell: int = 64
    iterations: int = 4
    margin: float = 1.0


@frees_scratch
def embedding_groups(
    vectors: DataFrame, threshold: float = 0.98, settings: CellSettings = CellSettings()
) -> DataFrame:
    """Group embeddings by linking pairs with a cosine similarity of at least ``threshold``.

    Expects ``vec_id``, ``embedding`` and ``label``. Only vectors with the same label and dimension
    are compared, in double precision. Returns one row per input row with ``vec_id``, ``n_links``
    (its number of linked rows), ``component_id`` (the minimum id in its connected component) and
    ``kept`` (true for the row with that id).

    A row is kept but never linked if its id, label or vector is null, or if the vector is empty,
    all zeros or has a null or non-finite element. Duplicate rows link to each other and are all
    returned. Other columns are ignored, and an empty table gives an empty result.
    """
    embeddings = vectors.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    # Deduplicate exact copies so that each vector is compared once, weighted by its count.
    deduped = embeddings.filter(_is_valid_embedding()).groupBy("label", "embedding")
    deduped = deduped.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    deduped = deduped.withColumn("dimension", F.size("embedding"))
    deduped = materialize(deduped.withColumn("node", F.monotonically_increasing_id()))

    probe_radius = settings.margin * math.sqrt(max(0.0, 2 - 2 * threshold)) / 2
    centroids = vectors.sparkSession.sparkContext.broadcast(
        fit_centres(deduped, settings)
    )
    assigned = materialize(_assign_cells(deduped, centroids, probe_radius))
    tile_matches = materialize(_compare_within_cells(assigned, centroids, threshold))

    edges = tile_matches.filter("node != leader").selectExpr("node AS a", "leader AS b")
    nodes = deduped.select(
        "node", "first_id", "copies", _content_hash().alias("content")
    )
    degrees = tile_matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
    groups = label_components(nodes, edges).join(degrees, "node", "left")
    groups = materialize(groups.select("content", n_links, "component_id"))

    content_hashes = embeddings.select(
        "vec_id", F.when(_is_valid_embedding(), _content_hash()).alias("content")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return attach(materialize(content_hashes), {"content": groups}).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def fit_centres(
    vectors: DataFrame, settings: CellSettings = CellSettings()
) -> np.ndarray:
    """Fit spherical k-means and return the unit-length centroids, one per row.

    ``vectors`` is a materialized table of ``node``, ``label``, ``dimension`` and ``embedding``.
    Only vectors with the dimension of the largest (label, dimension) group are used.
    """
    group_sizes = vectors.groupBy("label", "dimension").count()
    max_group_size, dimension = group_sizes.agg(
        F.max("count"), F.max_by("dimension", "count")
    ).first()
    if not max_group_size:
        return np.ones((1, 1))
    n_cells = min(
        math.ceil(max_group_size / settings.cell_size),
        math.ceil(MAX_CENTROID_VALUES / dimension),
    )
    n_samples = n_cells * settings.samples_per_cell
    eligible = vectors.filter(F.col("dimension") == dimension).select(
        "node", "embedding"
    )
    sample = bounded_sample(eligible, n_samples, "node")
    sample = materialize(sample.repartition(math.ceil(n_samples / _SAMPLES_PER_TASK)))

    centroids = _normalize_rows(
        bounded_sample(sample, n_cells, "node").toArrow()["embedding"], dimension
    )
    for _ in range(settings.iterations if len(centroids) > 1 else 0):
        centroids = _update_centroids(sample, centroids)
    return centroids if len(centroids) else np.eye(1, dimension)


def _update_centroids(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, setting each centroid to the normalized mean of its vectors."""
    broadcast_centroids = sample.sparkSession.sparkContext.broadcast(centroids)
    dimension = centroids.shape[1]

    def assign_nearest_cell(batch: pa.RecordBatch) -> dict:
        unit_vectors = _normalize_rows(batch["embedding"], dimension)
        return {
            "cell": (unit_vectors @ broadcast_centroids.value.T).argmax(axis=1),
            "unit": from_matrix(unit_vectors),
        }

    assigned = map_batches(
        sample,
        assign_nearest_cell,
        "cell bigint, unit array<double>",
        _rows_per_batch(centroids),
    )
    cell_sums = assigned.groupBy("cell").agg(sum_arrays("unit").alias("total"))
    cell_sums = cell_sums.filter(F.exists("total", lambda x: x != 0)).toArrow()
    broadcast_centroids.unpersist()
    new_centroids = centroids.copy()
    new_centroids[cell_sums["cell"].to_numpy()] = _normalize_rows(
        cell_sums["total"], dimension
    )
    return new_centroids


def _assign_cells(
    vectors: DataFrame, centroids: Broadcast, probe_radius: float
) -> DataFrame:
    """Add ``cells``: the nearest (home) cell, followed by the other cells to probe.

    A cell is probed if its boundary with the home cell is within ``probe_radius`` of the vector.
    Vectors whose dimension differs from the centroids' are assigned only to cell 0.
    """
    dimension = centroids.value.shape[1]
    block_size = _rows_per_batch(centroids.value)

    @F.arrow_udf("array<int>")
    def find_nearby_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            blocks = (
                batch[start : start + block_size]
                for start in range(0, len(batch), block_size)
            )
            normalized_blocks = (_normalize_rows(block, dimension) for block in blocks)
            yield pa.concat_arrays(
                [
                    _cells_of(block, centroids.value, probe_radius)
                    for block in normalized_blocks
                ]
            )

    dimension_matches = F.col("dimension") == dimension
    clustered = vectors.filter(dimension_matches).withColumn(
        "cells", find_nearby_cells("embedding")
    )
    return clustered.unionByName(
        vectors.filter(~dimension_matches).withColumn("cells", F.array(F.lit(0)))
    )


def _cells_of(
    unit_vectors: np.ndarray, centroids: np.ndarray, probe_radius: float
) -> pa.Array:
    similarities = unit_vectors @ centroids.T
    rows = np.arange(len(unit_vectors))
    home_cells = similarities.argmax(axis=1)
    centroid_distances = np.sqrt(
        (2 - 2 * centroids[home_cells] @ centroids.T).clip(min=0)
    )
    is_near = (
        similarities[rows, home_cells, None] - similarities
        <= probe_radius * centroid_distances + 1e-7
    )
    row_idx, cell_idx = np.nonzero(is_near)
    home_first_order = np.lexsort((cell_idx != home_cells[row_idx], row_idx))
    offsets = sizes_to_offsets(is_near.sum(axis=1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, cell_idx[home_first_order].astype(np.int32)
    )


def _compare_within_cells(
    assigned: DataFrame, centroids: Broadcast, threshold: float
) -> DataFrame:
    """Return each linked ``node`` with its ``n_links`` and component root (``leader``) per tile."""
    exploded = assigned.withColumn("home", F.get("cells", 0)).withColumn(
        "cell", F.explode("cells")
    )
    exploded = exploded.withColumn("is_home", F.expr("cell = home")).drop(
        "cells", "first_id"
    )
    tiled = replicate_to_tiles(exploded, _CELL_KEY, VECTORS_PER_SLICE)

    def compare(rows: pa.Table) -> pa.Table:
        return _compare_tile(rows, centroids.value, threshold)

    tile_key = (*_CELL_KEY, "tile")
    tiles = tiled.repartition(get_max_tasks(assigned.sparkSession), *tile_key).groupBy(
        *tile_key
    )
    return tiles.applyInArrow(compare, "node bigint, leader bigint, n_links bigint")


def _compare_tile(rows: pa.Table, centroids: np.ndarray, threshold: float) -> pa.Table:
    cell = rows["cell"][0].as_py()
    unit_vectors = _normalize_rows(rows["embedding"], rows["dimension"][0].as_py())
    nodes, copies, home_cells = (
        rows[name].to_numpy() for name in ("node", "copies", "home")
    )
    residents = np.flatnonzero(rows["is_resident"].to_numpy())
    probes = np.flatnonzero(rows["is_probe"].to_numpy())
    resident_vectors = unit_vectors[residents].T
    block_size = _rows_per_batch(residents)

    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for start in range(0, len(probes), block_size):
        block = probes[start : start + block_size]
        probe_idx, resident_idx = np.nonzero(
            unit_vectors[block] @ resident_vectors >= threshold
        )
        a, b = block[probe_idx], residents[resident_idx]
        keep = nodes[a] < nodes[b]
        for home_cell in np.setdiff1d(home_cells[a], cell):
            mask = home_cells[a] == home_cell
            normal = centroids[max(home_cell, cell)] - centroids[min(home_cell, cell)]
            keep[mask] = _is_midpoint_beyond_boundary(
                unit_vectors, a[mask], b[mask], normal
            ) == (cell > home_cell)
        a, b = a[keep], b[keep]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        roots = union_components(roots, a, b)
    is_linked = n_links > 0
    columns = {"node": nodes, "leader": nodes[roots], "n_links": n_links}
    return pa.table({name: values[is_linked] for name, values in columns.items()})


def _is_midpoint_beyond_boundary(
    vectors: np.ndarray, a: np.ndarray, b: np.ndarray, normal: np.ndarray
) -> np.ndarray:
    """Return whether each pair's midpoint is on the side of the boundary that ``normal`` points to.

    A pair that straddles a boundary may be compared in both cells. It is always compared on its
    midpoint's side, so it is counted only there. Both cells compute the same sums so that
    floating-point rounding is identical.
    """
    endpoints, inverse = np.unique(np.append(a, b), return_inverse=True)
    projections = (vectors[endpoints] * normal).sum(axis=1)
    return projections[inverse].reshape(2, -1).sum(axis=0) > 0


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """L2-normalize each row, first scaling by its maximum absolute value to avoid overflow."""
    matrix = to_matrix(vectors, dimension)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix


def _rows_per_batch(targets: np.ndarray) -> int:
    """Return the batch size for computing dot products against all ``targets``."""
    return math.ceil(_PRODUCTS_PER_BATCH / max(len(targets), 1))


def _is_valid_embedding() -> Column:
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return F.isnotnull("vec_id") & F.isnotnull("label") & is_finite & is_nonzero


def _content_hash() -> Column:
    """Return a 128-bit hash of ``label`` and ``embedding``."""
    hashes = (F.xxhash64(F.lit(salt), "label", "embedding") for salt in range(2))
    return F.concat_ws(" ", *map(F.hex, hashes))
