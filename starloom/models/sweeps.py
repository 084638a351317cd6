"""Alternating least squares without shuffling user factors.

A movie's normal equations are a sum with one term per rating. Each task therefore solves its user
factors from the broadcast movie factors and immediately accumulates them into per-movie partial
sums. Spark aggregates the partial sums and solves for the movie factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import floor_div
from starloom.functions.vectors import from_matrix, to_matrix
from starloom.models.least_squares import solve_from_vectors, solve_products
from starloom.models.settings import AlsSettings
from starloom.operators.user_rows import UserRows, UserBatch
from starloom.session import single_use_shuffles
from starloom.sources.workspace import release

_MOVIES_PER_BAND = 128
_ROWS_PER_BATCH = 8_192
_SYSTEMS_PER_BATCH = 1_024


def sums_per_movie(rank: int) -> int:
    """Return the accumulator width: a count plus a triangle of the [factors, rating] Gram matrix."""
    return 1 + (rank + 1) * (rank + 2) // 2


def fit_by_sweeps(
    user_rows: UserRows, initial_factors: DataFrame, settings: AlsSettings
) -> tuple[DataFrame, DataFrame]:
    """Run ALS from initial user factors and return user and movie ``n_ratings`` and ``factors``."""
    spark = initial_factors.sparkSession
    rank = settings.rank
    n_movies = len(user_rows.movie_ids)
    width = sums_per_movie(rank)

    def accumulate_initial(sums: np.ndarray, users: UserBatch, chunk: pa.Table) -> None:
        _accumulate_user_sums(sums, users, to_matrix(chunk["start"], rank))

    def solve_and_accumulate(
        broadcast: Broadcast, sums: np.ndarray, users: UserBatch, _: pa.Table
    ) -> None:
        _accumulate_user_sums(
            sums, users, _solve_users(users, broadcast.value, settings)
        )

    sums = user_rows.sum_per_movie(accumulate_initial, width, initial_factors)
    counts, movie_factors = _solve_movies(sums, n_movies, settings)
    release(sums)
    for _ in range(settings.max_iter - 1):
        broadcast_factors = spark.sparkContext.broadcast(movie_factors)
        sums = user_rows.sum_per_movie(
            partial(solve_and_accumulate, broadcast_factors), width
        )
        counts, movie_factors = _solve_movies(sums, n_movies, settings)
        broadcast_factors.destroy()
    final_broadcast = spark.sparkContext.broadcast(movie_factors)

    user_factors = user_rows.vector_per_user(
        lambda batch: _solve_users(batch, final_broadcast.value, settings)
    )
    users = user_rows.table.select(
        F.col("user_id").cast("bigint"),
        F.size("history").cast("bigint").alias("n_ratings"),
        user_factors.alias("factors"),
    )
    movie_ids = user_rows.movie_ids.astype(np.int64)
    movies = pa.table(
        {
            "movie_id": movie_ids,
            "n_ratings": counts,
            "factors": from_matrix(movie_factors),
        }
    )
    return users, spark.createDataFrame(movies)


def _solve_users(
    users: UserBatch, movie_factors: np.ndarray, settings: AlsSettings
) -> np.ndarray:
    movie_factors = movie_factors.astype(np.float64)
    fixed_gram = movie_factors.T @ movie_factors if settings.implicit else None
    factors = np.empty((len(users.ids), settings.rank), np.float32)
    offsets = users.starts
    for n_ratings in np.unique(users.sizes):
        group_rows = np.flatnonzero(users.sizes == n_ratings)
        batch_size = np.clip(_ROWS_PER_BATCH // n_ratings, 1, _SYSTEMS_PER_BATCH)
        for start in range(0, len(group_rows), batch_size):
            rows = group_rows[start : start + batch_size]
            positions = offsets[rows, None] + np.arange(n_ratings)
            vectors = movie_factors[users.movies[positions]]
            factors[rows] = solve_from_vectors(
                vectors, users.values[positions], settings, fixed_gram
            )
    return factors


def _accumulate_user_sums(
    sums: np.ndarray, users: UserBatch, factors: np.ndarray
) -> None:
    """Accumulate each rating into its movie's row of ``sums``, and each user into the last row."""
    augmented = np.column_stack([factors, np.zeros(len(factors))])
    tril_idx = np.flatnonzero(np.tri(augmented.shape[1]))
    sums[-1, 1:] += (augmented.T @ augmented).take(tril_idx)
    counts = np.bincount(users.movies, minlength=len(sums))
    sums[:, 0] += counts
    order = np.argsort(users.movies)
    end_offsets = np.cumsum(counts)
    user_idx = np.repeat(np.arange(len(factors)), users.sizes)[order]
    ratings = users.values[order]
    for movie_idx in np.flatnonzero(counts):
        movie_slice = slice(
            end_offsets[movie_idx] - counts[movie_idx], end_offsets[movie_idx]
        )
        rating_rows = augmented.take(user_idx[movie_slice], axis=0)
        rating_rows[:, -1] = ratings[movie_slice]
        sums[movie_idx, 1:] += (rating_rows.T @ rating_rows).take(tril_idx)


def _solve_movies(
    sums: DataFrame, n_movies: int, settings: AlsSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate partial sums by band (movie index range) and return movie counts and factors."""
    gram_dim = settings.rank + 1

    def solve_band(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        band_start = key[0].as_py() * _MOVIES_PER_BAND
        band_size = min(_MOVIES_PER_BAND, n_movies - band_start)
        totals = np.zeros((band_size + 1, sums_per_movie(settings.rank)))
        for batch in batches:
            indices = np.minimum(batch["movie"].to_numpy() - band_start, band_size)
            for idx, partial_sums in zip(
                indices, to_matrix(batch["sums"], totals.shape[1])
            ):
                totals[idx] += partial_sums
        products, (rows, cols) = np.empty(
            (band_size + 1, gram_dim, gram_dim)
        ), np.tril_indices(gram_dim)
        products[:, rows, cols] = products[:, cols, rows] = totals[:, 1:]
        counts = totals[:-1, 0].astype(np.int64)
        factors = solve_products(
            products[:-1], counts, settings, products[-1, :-1, :-1]
        )
        columns = {"movie": band_start + np.arange(band_size), "n_ratings": counts}
        yield pa.record_batch(
            columns | {"factors": from_matrix(factors.astype(np.float32))}
        )

    all_bands = F.sequence(
        F.lit(0).cast("bigint"), F.lit((n_movies - 1) // _MOVIES_PER_BAND)
    )
    movie_band = F.array(floor_div(F.col("movie"), _MOVIES_PER_BAND))
    bands = F.explode(
        F.when(F.col("movie") == n_movies, all_bands).otherwise(movie_band)
    )
    with single_use_shuffles(sums.sparkSession):
        solved = (
            sums.withColumn("band", bands)
            .repartition(sums.sparkSession.sparkContext.defaultParallelism, "band")
            .groupBy("band")
            .applyInArrow(
                solve_band, "movie bigint, n_ratings bigint, factors array<float>"
            )
            .toArrow()
            .sort_by("movie")
        )
    movie_factors = to_matrix(solved["factors"], settings.rank)
    return solved["n_ratings"].to_numpy(), movie_factors.astype(np.float32)
