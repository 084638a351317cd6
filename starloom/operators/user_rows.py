"""The rating matrix stored as one row per user, for iterative algorithms with a vector per movie.

When users far outnumber movies, shuffling user vectors on every pass dominates disk usage. Here the
ratings are shuffled once. Each pass broadcasts the movie vectors and each task returns one partial
sum per movie, so shuffle volume per pass does not grow with the number of users.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.vectors import from_matrix, sum_arrays
from starloom.operators.shares import process_in_shards, estimate_shard_count
from starloom.sources.workspace import materialize, release

# Maximum number of elements in a task's accumulator. Larger catalogs must use joins instead.
MAX_SUMS = 1 << 25
RATINGS_AT_ONCE = 500_000
_RATINGS_PER_SORT = 1_000_000
_USERS_PER_SORT = 250_000
_RATINGS_PER_TASK = 20_000_000
_SUMS_PER_BATCH = 512


class UserBatch(NamedTuple):
    """A CSR-like batch: an ID and rating count per user, and a movie index and value per rating."""

    ids: np.ndarray
    sizes: np.ndarray
    movies: np.ndarray
    values: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes


class UserRows:
    """Ratings grouped by user and materialized.

    ``table`` has columns ``user_id`` and ``history``. Movie indices are positions in ``movie_ids``.
    """

    def __init__(self, ratings: DataFrame, n_ratings: int, value: str = "rating"):
        n_tasks = estimate_tasks_per_pass(ratings.sparkSession, n_ratings)
        n_partitions = n_tasks * math.ceil(n_ratings / n_tasks / _RATINGS_PER_SORT)
        entry = F.struct("movie_id", F.col(value).alias("value"))
        by_user = ratings.repartition(n_partitions, "user_id").groupBy("user_id")
        histories = by_user.agg(F.collect_list(entry).alias("history"))
        self.table = materialize(histories.coalesce(n_tasks))
        self.movie_ids = np.sort(
            ratings.select("movie_id").distinct().toArrow()[0].to_numpy()
        )

    def release(self) -> None:
        release(self.table)

    def sum_per_movie(
        self,
        accumulate: Callable[[np.ndarray, UserBatch, pa.Table], None],
        width: int,
        user_lookup: DataFrame | None = None,
    ) -> DataFrame:
        """Compute partial ``sums`` of length ``width``, with a few rows per ``movie`` index.

        ``accumulate`` adds a batch of users to a matrix with one row per movie and a final row for
        global sums. It also receives the users' rows, including the columns of ``user_lookup``.
        With many users, that lookup is joined in shards and the result is a scratch table.
        """
        movie_ids = self.movie_ids
        schema = "movie bigint, sums array<double>"

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(movie_ids) + 1, width))
            is_seen = np.zeros(len(sums), bool)
            for chunk in _iter_chunks(batches):
                users = _unpack_chunk(chunk, movie_ids)
                accumulate(sums, users, chunk)
                is_seen[users.movies] = is_seen[-1] = True
            seen_indices = np.flatnonzero(is_seen)
            for start in range(0, len(seen_indices), _SUMS_PER_BATCH):
                indices = seen_indices[start : start + _SUMS_PER_BATCH]
                yield pa.record_batch(
                    {"movie": indices, "sums": from_matrix(sums[indices])}
                )

        if user_lookup is None:
            return self.table.mapInArrow(aggregate_partition, schema)
        n_tasks = len(self.table.inputFiles())
        n_shards = estimate_shard_count(self.table, user_lookup)
        n_partitions = n_tasks * math.ceil(
            self.table.count() / n_shards / n_tasks / _USERS_PER_SORT
        )

        def join_and_aggregate(*dfs: DataFrame) -> DataFrame:
            left, right = (df.repartition(n_partitions, "user_id") for df in dfs)
            joined = left.join(right.hint("merge"), "user_id").coalesce(n_tasks)
            sums = joined.mapInArrow(aggregate_partition, schema)
            if n_shards == 1:
                return sums
            return sums.groupBy("movie").agg(sum_arrays("sums").alias("sums"))

        return process_in_shards(join_and_aggregate, "user_id", self.table, user_lookup)

    def vector_per_user(self, vector_fn: Callable[[UserBatch], np.ndarray]) -> Column:
        """Return a column for ``table`` with one float vector per user, computed by ``vector_fn``.

        Spark pushes ``user_id`` filters below the UDF, so excluded users are never processed.
        """
        movie_ids = self.movie_ids

        @F.arrow_udf("array<float>")
        def compute_vectors(user_ids: pa.Array, histories: pa.Array) -> pa.Array:
            batches = pa.table({"user_id": user_ids, "history": histories}).to_batches()
            matrices = [
                vector_fn(_unpack_chunk(chunk, movie_ids))
                for chunk in _iter_chunks(batches)
            ]
            return from_matrix(np.concatenate(matrices))

        return compute_vectors("user_id", "history")


def fits_in_tasks(n_movies: int, width: int, longest_history: int) -> bool:
    """Check whether ``width`` sums per movie and the longest user history fit in task memory."""
    return n_movies * width <= MAX_SUMS and longest_history <= RATINGS_AT_ONCE


def estimate_tasks_per_pass(spark: SparkSession, n_ratings: int) -> int:
    """Return a task count that is a multiple of the default parallelism.

    The count is kept low because each task returns partial sums for the whole catalog.
    """
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(1, math.ceil(n_ratings / n_cores / _RATINGS_PER_TASK))


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer whole user rows, yielding a table whenever they reach ``RATINGS_AT_ONCE`` ratings."""
    buffer, remaining = [], RATINGS_AT_ONCE
    for batch in batches:
        while batch.num_rows:
            end_offsets = np.cumsum(batch["history"].value_lengths().to_numpy())
            n_rows = min(
                int(np.searchsorted(end_offsets, remaining)) + 1, batch.num_rows
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining = remaining - end_offsets[n_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], RATINGS_AT_ONCE
    if buffer:
        yield pa.Table.from_batches(buffer)


def _unpack_chunk(chunk: pa.Table, movie_ids: np.ndarray) -> UserBatch:
    histories = chunk["history"].combine_chunks()
    entries = histories.flatten()
    return UserBatch(
        chunk["user_id"].combine_chunks().to_numpy(),
        histories.value_lengths().to_numpy().astype(np.int64),
        np.searchsorted(movie_ids, entries.field("movie_id").to_numpy()),
        entries.field("value").to_numpy().astype(np.float64),
    )
