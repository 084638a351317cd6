"""Exact co-occurrence statistics over the users that two movies have in common.

These are entries of the rating matrix's Gram matrix. A self-join on the user would shuffle one row
per movie pair per user, so the product is computed by tiled matrix multiplication instead:

* Movies are indexed by popularity and split into *bands*. A tile is a pair of bands.
* A user's ratings are shuffled as one short array per band, spreading heavy users across tiles.
* Tiles of popular bands are sharded by user, spreading popular movies across tasks.
* Each task accumulates its users' ratings into fixed-size arrays and emits only those totals.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import floor_div
from starloom.functions.vectors import positions_within_groups
from starloom.operators.ordering import top_per_group, with_row_id
from starloom.operators.projection import evaluate_once
from starloom.operators.skew import SkewJoin, attach
from starloom.schemas import MIN_LIKED_RATING, PAIR_KEY, STARS
from starloom.session import in_small_tasks, estimate_task_count
from starloom.sources.workspace import materialize

BAND_WIDTH = 512
# A shard emits up to one row per tile cell, so its input must be much larger than that.
RATINGS_PER_SHARD = 8 * BAND_WIDTH**2
SEGMENTS_PER_SLICE = 64
_USERS_PER_BATCH = 1024
# Dense matrix multiplication is faster once a user fills more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 128
_NUM_RATING_VALUES = STARS[-1] + 1

Powers = list[tuple[int, int]]

# Maps each output column to (i, j) in sum(rating_a**i * rating_b**j) over common users.
_COUNT_POWERS = {"n_common": (0, 0)}
_MOMENT_POWERS = {
    **_COUNT_POWERS,
    "sum_a": (1, 0),
    "sum_b": (0, 1),
    "squares_a": (2, 0),
    "squares_b": (0, 2),
    "products": (1, 1),
}


@dataclass(frozen=True)
class NeighborSettings:
    """Neighbor search settings. A correlation is halved at ``shrinkage`` common raters."""

    size: int = 20
    min_common: int = 10
    shrinkage: float = 100.0


def compute_pearson_neighbors(
    ratings: DataFrame, settings: NeighborSettings
) -> DataFrame:
    """Return each movie's nearest neighbors, given materialized ratings with one row per pair.

    ``similarity`` is the Pearson correlation over common raters, shrunk towards 0 for low support.
    """
    pair_sums = common_user_sums(ratings, settings.min_common)

    def scaled_covariance(
        products_col: str, left_sum_col: str, right_sum_col: str
    ) -> Column:
        # Decimal arithmetic is exact, so constant ratings on either side give exactly 0.
        count = F.col("n_common").cast("decimal(18,0)")
        left_sum = F.col(left_sum_col).cast("decimal(18,0)")
        return (count * F.col(products_col) - left_sum * F.col(right_sum_col)).cast(
            "double"
        )

    variance_product = scaled_covariance("squares_a", "sum_a", "sum_a")
    variance_product *= scaled_covariance("squares_b", "sum_b", "sum_b")
    correlation = F.try_divide(
        scaled_covariance("products", "sum_a", "sum_b"), F.sqrt(variance_product)
    )
    similarity = (
        F.col("correlation")
        * F.col("n_common")
        / (F.col("n_common") + settings.shrinkage)
    )
    correlated_pairs = evaluate_once(pair_sums, correlation=correlation).filter(
        F.col("correlation") > 0
    )
    similar_pairs = evaluate_once(
        correlated_pairs, similarity=similarity, rounded=F.round(similarity, 9)
    )
    similar_pairs = similar_pairs.filter(F.col("rounded") > 0)
    order = [F.desc("rounded"), "neighbor_id"]
    neighbors = top_per_group(
        _symmetrize_pairs(similar_pairs, "neighbor_id"),
        ["movie_id"],
        order,
        settings.size,
    )
    return neighbors.select(
        "movie_id", "list_rank", "neighbor_id", "n_common", "correlation", "similarity"
    )


def compute_also_liked(ratings: DataFrame, top_n: int, min_common: int) -> DataFrame:
    """Return each movie's top co-liked movies with lift above 1, ranked by co-occurrence count."""
    likes = materialize(
        ratings.filter(F.col("rating") >= MIN_LIKED_RATING).select(*PAIR_KEY).distinct()
    )
    n_users = likes.select("user_id").distinct().count()
    pairs = common_user_sums(likes, min_common).withColumnRenamed("n_common", "n_both")

    observed = F.col("n_both").cast("decimal(18,0)") * n_users
    expected = F.col("users_a").cast("decimal(18,0)") * F.col("users_b")
    lift = observed.cast("double") / expected.cast("double")
    symmetric_pairs = _symmetrize_pairs(
        pairs.filter(observed > expected).withColumn("lift", lift), "other_id"
    )
    antecedent_count = F.when(F.col("movie_id") == F.col("movie_a"), F.col("users_a"))
    confidence = F.col("n_both") / antecedent_count.otherwise(F.col("users_b"))
    top_pairs = top_per_group(
        symmetric_pairs, ["movie_id"], [F.desc("n_both"), "other_id"], top_n
    )
    return top_pairs.select(
        "movie_id",
        "list_rank",
        "other_id",
        "n_both",
        confidence.alias("confidence"),
        "lift",
    )


@in_small_tasks
def common_user_sums(links: DataFrame, min_common: int) -> DataFrame:
    """Return one row per unordered movie pair with at least ``min_common`` users in common.

    ``links`` is a materialized table with one row per movie and user. The result has ``movie_a``,
    ``movie_b``, their own user counts ``users_a`` and ``users_b``, and ``n_common``. If ``links``
    has a ``rating``, the result also has sums, sums of squares and sums of products of the common
    users' ratings.
    """
    has_rating = "rating" in links.columns
    powers_by_column = _MOMENT_POWERS if has_rating else _COUNT_POWERS
    n_tasks = estimate_task_count(links)
    movies = _assign_movie_bands(links, min_common, n_tasks)

    # A cell packs the movie's offset within its band and the rating into one smallint.
    rating = F.col("rating") if has_rating else F.lit(0)
    cell = (F.col("index") % BAND_WIDTH * _NUM_RATING_VALUES + rating).cast("smallint")
    segments = materialize(
        attach(links, {"movie_id": movies}, "inner")
        .select("user_id", "band", "shards", cell.alias("cell"))
        .repartition("user_id", "band")
        .groupBy("user_id", "band", "shards")
        .agg(F.collect_list("cell").alias("cells"))
    )
    n_shards = F.least("shards_a", "shards_b")
    tile_key = ["band_a", "band_b", "shards", "shard"]
    tiles = (
        SkewJoin(
            _add_column_suffix(segments, "a", keep="user_id"),
            "user_id",
            SEGMENTS_PER_SLICE,
        )
        .fan_out(_add_column_suffix(segments, "b", keep="user_id"))
        .filter("band_a < band_b OR (band_a = band_b AND size(cells_a) > 1)")
        .withColumns(
            {"shards": n_shards, "shard": F.pmod(F.xxhash64("user_id"), n_shards)}
        )
        .select(*tile_key, "cells_a", "cells_b")
        .repartition(n_tasks, *tile_key)
    )

    def aggregate_tile(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        band_a, band_b, shard_count, _ = (value.as_py() for value in key)
        totals = _compute_tile_totals(batches, list(powers_by_column.values()))
        # An unsharded tile's counts are final, so the threshold can be applied early.
        cell_indices = np.flatnonzero(
            totals[0] >= (min_common if shard_count == 1 else 1)
        )
        index_a = band_a * BAND_WIDTH + cell_indices // BAND_WIDTH
        index_b = band_b * BAND_WIDTH + cell_indices % BAND_WIDTH
        in_upper_triangle = index_a < index_b
        sums = dict(
            zip(
                powers_by_column,
                totals[:, cell_indices[in_upper_triangle]].astype(np.int64),
            )
        )
        yield pa.record_batch(
            {
                "index_a": index_a[in_upper_triangle],
                "index_b": index_b[in_upper_triangle],
                **sums,
            }
        )

    schema = ", ".join(
        f"{name} bigint" for name in ("index_a", "index_b", *powers_by_column)
    )
    pairs = materialize(
        tiles.groupBy(*tile_key)
        .applyInArrow(aggregate_tile, schema)
        .groupBy("index_a", "index_b")
        .agg(*[F.sum(name).alias(name) for name in powers_by_column])
        .filter(F.col("n_common") >= min_common)
    )
    movie_lookup = movies.select("index", F.col("movie_id").alias("movie"), "users")
    lookups = {f"index_{side}": _add_column_suffix(movie_lookup, side) for side in "ab"}
    return attach(pairs, lookups, "inner").drop(*lookups)


def _assign_movie_bands(
    links: DataFrame, min_common: int, max_shards: int
) -> DataFrame:
    """Index and band movies with at least ``min_common`` users, in descending popularity order."""
    user_counts = links.groupBy("movie_id").agg(F.count("*").alias("users"))
    eligible = user_counts.filter(F.col("users") >= min_common)
    indexed = with_row_id(eligible, [F.desc("users"), "movie_id"], "index")
    ratings_per_band = F.sum("users").over(Window.partitionBy("band"))
    n_shards = F.least(F.ceil(ratings_per_band / RATINGS_PER_SHARD), F.lit(max_shards))
    banded = indexed.withColumn("band", floor_div(F.col("index"), BAND_WIDTH))
    return materialize(banded.withColumn("shards", n_shards))


class _Segments(NamedTuple):
    """A batch of users' ratings in one band: per-user counts, and flattened offsets and ratings."""

    sizes: np.ndarray
    slots: np.ndarray
    stars: np.ndarray


def _compute_tile_totals(
    batches: Iterator[pa.RecordBatch], powers: Powers
) -> np.ndarray:
    """Sum the outer products of each user's two segments into one flat array per pair of powers."""
    totals = np.zeros((len(powers), BAND_WIDTH * BAND_WIDTH))
    for batch in batches:
        sizes_a, sizes_b = (
            batch[f"cells_{side}"].value_lengths().to_numpy() for side in "ab"
        )
        is_dense = sizes_a * sizes_b > totals.shape[1] * _DENSITY_THRESHOLD
        for accumulate, user_mask in ((_add_dense, is_dense), (_add_sparse, ~is_dense)):
            filtered = batch.filter(user_mask)
            for start in range(0, filtered.num_rows, _USERS_PER_BATCH):
                chunk = filtered.slice(start, _USERS_PER_BATCH)
                accumulate(
                    totals,
                    _unpack_segments(chunk["cells_a"]),
                    _unpack_segments(chunk["cells_b"]),
                    powers,
                )
    return totals


def _add_sparse(totals: np.ndarray, a: _Segments, b: _Segments, powers: Powers) -> None:
    pair_counts = np.repeat(b.sizes, a.sizes)
    b_offsets = np.repeat(np.cumsum(b.sizes) - b.sizes, a.sizes)
    b_indices = np.repeat(b_offsets, pair_counts) + positions_within_groups(pair_counts)
    cell_indices = np.repeat(a.slots * BAND_WIDTH, pair_counts) + b.slots[b_indices]
    for total, (i, j) in zip(totals, powers):
        np.add.at(
            total,
            cell_indices,
            np.repeat(a.stars**i, pair_counts) * (b.stars**j)[b_indices],
        )


def _add_dense(totals: np.ndarray, a: _Segments, b: _Segments, powers: Powers) -> None:
    def to_dense_matrix(segments: _Segments, power: int) -> np.ndarray:
        # Per-batch sums are integers small enough for float32 to represent exactly.
        matrix = np.zeros((len(segments.sizes), BAND_WIDTH), np.float32)
        user_indices = np.repeat(np.arange(len(matrix)), segments.sizes)
        matrix[user_indices, segments.slots] = segments.stars**power
        return matrix

    for total, (i, j) in zip(totals, powers):
        total += (to_dense_matrix(a, i).T @ to_dense_matrix(b, j)).ravel()


def _unpack_segments(segments: pa.ListArray) -> _Segments:
    slots, ratings = np.divmod(segments.flatten().to_numpy(), _NUM_RATING_VALUES)
    sizes = segments.value_lengths().to_numpy()
    return _Segments(sizes, slots.astype(np.intp), ratings.astype(np.float64))


def _add_column_suffix(df: DataFrame, suffix: str, keep: str = "") -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name != keep}
    )


def _symmetrize_pairs(pairs: DataFrame, other_col: str) -> DataFrame:
    stack_expr = (
        f"stack(2, movie_a, movie_b, movie_b, movie_a) AS (movie_id, {other_col})"
    )
    return pairs.selectExpr("*", stack_expr)
