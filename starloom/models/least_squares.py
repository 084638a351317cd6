"""Least-squares solvers for user or movie factors, with the other side held fixed.

Each id's ratings are collected into history chunks of bounded length. Nearly all ids fit in one
chunk and are solved directly. For the rest, each chunk is reduced to a small Gram matrix
(``products``), and Spark sums those per id.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.vectors import (
    from_matrix,
    gram_matrix,
    map_batches,
    sum_arrays,
    to_matrix,
)
from starloom.models.settings import AlsSettings
from starloom.operators.skew import attach

HISTORY_LENGTH = 2_000
_TOLERANCE = 1e-10
_BULK_EXCHANGES = 20


def solve_factors(
    ratings: DataFrame, key: str, fixed_factors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Solve for each ``key``'s ``factors`` and return them with ``n_ratings`` and ``fit_rmse``.

    Ratings with no match in ``fixed_factors``, the other side's factors, are excluded.
    """
    rank = settings.rank
    ratings = settings.targets(ratings)
    fixed_gram = (
        gram_matrix(fixed_factors, "factors", rank) if settings.implicit else None
    )

    def solve_batch(batch: pa.RecordBatch) -> dict:
        products = batch_products(batch, rank)
        counts = batch["n_ratings"].to_numpy()
        factors = solve_products(products, counts, settings, fixed_gram)
        augmented = np.column_stack([factors, np.full(len(factors), -1.0)])
        squared_error = np.einsum("ni,nij,nj->n", augmented, products, augmented).clip(
            min=0
        )
        return {
            key: batch[key],
            "n_ratings": batch["n_ratings"],
            "factors": from_matrix(factors.astype(np.float32)),
            "fit_rmse": np.sqrt(squared_error / counts),
        }

    schema = f"{key} bigint, n_ratings bigint, factors array<float>, fit_rmse double"
    histories = build_histories(ratings, key, fixed_factors)
    short_history_factors = map_batches(
        histories.filter(~is_long_history()), solve_batch, schema
    )
    return short_history_factors.unionByName(
        map_batches(
            sum_long_history_products(histories, key, rank), solve_batch, schema
        )
    )


def build_histories(
    ratings: DataFrame, key: str, fixed_factors: DataFrame
) -> DataFrame:
    """Group ratings by ``key`` into ``history`` chunks of up to roughly ``HISTORY_LENGTH`` entries.

    Each row includes the key's total ``n_ratings``. Each entry holds a rating's non-key columns,
    plus ``factors`` if ``fixed_factors`` has that column.
    """
    other_key = "movie_id" if key == "user_id" else "user_id"
    value_cols = [name for name in ratings.columns if name != key]
    factor_cols = [name for name in fixed_factors.columns if name == "factors"]
    matched_ratings = attach(
        ratings, {other_key: fixed_factors.select(other_key)}, "left_semi"
    )
    counts = matched_ratings.groupBy(key).agg(F.count("*").alias("n_ratings"))
    chunk_id = F.pmod(
        F.xxhash64(*value_cols), F.ceil(F.col("n_ratings") / HISTORY_LENGTH)
    )
    return (
        attach(
            ratings,
            {key: counts, other_key: fixed_factors.select(other_key, *factor_cols)},
            "inner",
        )
        .groupBy(key, "n_ratings", chunk_id.alias("part"))
        .agg(F.collect_list(F.struct(*value_cols, *factor_cols)).alias("history"))
        .drop("part")
    )


def sum_long_history_products(histories: DataFrame, key: str, rank: int) -> DataFrame:
    """Sum the Gram matrices (``products``) of each id whose history spans multiple chunks."""

    def compute_partial_products(batch: pa.RecordBatch) -> dict:
        products = batch_products(batch, rank).reshape(batch.num_rows, -1)
        return {
            key: batch[key],
            "n_ratings": batch["n_ratings"],
            "products": from_matrix(products),
        }

    schema = f"{key} bigint, n_ratings bigint, products array<double>"
    partial_products = map_batches(
        histories.filter(is_long_history()), compute_partial_products, schema, rows=64
    )
    return partial_products.groupBy(key, "n_ratings").agg(
        sum_arrays("products").alias("products")
    )


def batch_products(batch: pa.RecordBatch, rank: int) -> np.ndarray:
    """Return each record's Gram matrix Z'Z, where Z has one [factors, rating] row per rating.

    Uses the ``products`` column where it is non-null, and otherwise computes it from ``history``.
    """
    products = np.empty((batch.num_rows, rank + 1, rank + 1))
    if "history" in batch.schema.names:
        entries = batch["history"].flatten()
        factors = to_matrix(entries.field("factors"), rank)
        augmented = np.column_stack([factors, entries.field("rating").to_numpy()])
        for rows, positions in group_by_length(batch["history"]):
            stacked = augmented[positions]
            products[rows] = stacked.transpose(0, 2, 1) @ stacked
    if "products" in batch.schema.names:
        has_products = batch["products"].is_valid().to_numpy(zero_copy_only=False)
        precomputed = to_matrix(batch["products"].drop_null(), (rank + 1) ** 2)
        products[has_products] = precomputed.reshape(-1, rank + 1, rank + 1)
    return products


def group_by_length(lists: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group lists by length, returning each group's rows and matrix of flattened positions."""
    lengths = lists.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    groups = [np.flatnonzero(lengths == length) for length in np.unique(lengths)]
    return [
        (rows, offsets[rows, None] + np.arange(lengths[rows[0]])) for rows in groups
    ]


def normal_equations(
    products: np.ndarray,
    counts: np.ndarray,
    settings: AlsSettings,
    fixed_gram: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the regularised ALS normal equations as (matrices, right-hand sides).

    ``fixed_gram`` is the Gram matrix of all fixed factors, which accounts for unobserved pairs in
    an implicit model.
    """
    matrices = products[:, :-1, :-1]
    rhs = products[:, :-1, -1]
    if settings.implicit:
        matrices = fixed_gram + settings.alpha * matrices
        rhs = (1 + settings.alpha) * rhs
    ridge = np.maximum(settings.reg_param * counts, _TOLERANCE)
    return matrices + ridge[:, None, None] * np.eye(settings.rank), rhs


def solve_products(
    products: np.ndarray,
    counts: np.ndarray,
    settings: AlsSettings,
    fixed_gram: np.ndarray | None,
) -> np.ndarray:
    """Solve for factors from stacked Gram matrices, as returned by :func:`batch_products`."""
    matrices, rhs = normal_equations(products, counts, settings, fixed_gram)
    if settings.nonnegative:
        return solve_nonnegative(matrices, rhs)
    return np.linalg.solve(matrices, rhs[..., None])[..., 0]


def solve_from_vectors(
    vectors: np.ndarray,
    ratings: np.ndarray,
    settings: AlsSettings,
    fixed_gram: np.ndarray | None,
) -> np.ndarray:
    """Solve for the factors of ids with equal rating counts, given one fixed vector per rating.

    With fewer ratings than factors, the dual form x = Y'(YY' + ridge)^-1 r needs only one unknown
    per rating. Non-negativity is enforced by pivoting as in :func:`solve_nonnegative`, and ids
    that do not converge quickly fall back to the full normal equations.
    """
    n_ids, n_ratings, rank = vectors.shape
    factors = np.empty((n_ids, rank))
    pending = np.arange(n_ids)
    targets = ratings[..., None]
    if n_ratings < rank and not settings.implicit:
        ridge = max(settings.reg_param * n_ratings, _TOLERANCE) * np.eye(n_ratings)
        free_mask = np.ones((n_ids, rank), dtype=bool)
        for _ in range(_BULK_EXCHANGES):
            transposed = vectors.transpose(0, 2, 1)
            weights = np.linalg.solve(
                (vectors * free_mask[:, None]) @ transposed + ridge, targets
            )
            candidate = (transposed @ weights)[..., 0]
            if not settings.nonnegative:
                return candidate
            factors[pending] = candidate.clip(min=0) * free_mask
            infeasible = np.where(free_mask, candidate, -candidate) < -_TOLERANCE
            unsolved = infeasible.any(axis=1)
            if not unsolved.any():
                return factors
            free_mask ^= infeasible
            pending = pending[unsolved]
            vectors = vectors[unsolved]
            targets = targets[unsolved]
            free_mask = free_mask[unsolved]
    augmented = np.concatenate([vectors, targets], axis=2)
    products = augmented.transpose(0, 2, 1) @ augmented
    factors[pending] = solve_products(
        products, np.full(len(pending), n_ratings), settings, fixed_gram
    )
    return factors


def solve_restricted(
    matrices: np.ndarray, rhs: np.ndarray, free_mask: np.ndarray
) -> np.ndarray:
    """Solve stacked systems with multiple right-hand sides, fixing non-free variables at 0."""
    both_free = free_mask[:, :, None] & free_mask[:, None, :]
    restricted = np.where(both_free, matrices, np.eye(free_mask.shape[1]))
    return np.linalg.solve(restricted, rhs * free_mask[:, :, None])


def solve_nonnegative(matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Minimise x'Ax/2 - b'x over x >= 0 exactly, for stacked positive definite A.

    Uses block principal pivoting (Kim and Park, SIAM J. Sci. Comput. 33, 2011): choose a set of
    free variables, solve, and exchange the infeasible ones. Systems that do not converge quickly
    exchange one variable at a time, which guarantees termination.
    """
    solutions = np.zeros_like(rhs)
    free_mask = np.ones(rhs.shape, dtype=bool)
    pending = np.arange(len(rhs))
    for iteration in count():
        pending_matrices = matrices[pending]
        pending_rhs = rhs[pending, :, None]
        candidate = solve_restricted(pending_matrices, pending_rhs, free_mask[pending])
        solutions[pending] = candidate[..., 0]
        scaled_gradient = (pending_matrices @ candidate - pending_rhs)[
            ..., 0
        ] / np.einsum("nii->ni", pending_matrices)
        infeasible = (
            np.where(free_mask[pending], solutions[pending], scaled_gradient)
            < -_TOLERANCE
        )
        if iteration >= _BULK_EXCHANGES:
            infeasible &= infeasible.cumsum(axis=1) == 1
        free_mask[pending] ^= infeasible
        pending = pending[infeasible.any(axis=1)]
        if not len(pending):
            return solutions.clip(min=0)


def is_long_history() -> Column:
    """Return a predicate matching ids whose history spans multiple chunks."""
    return F.col("n_ratings") > HISTORY_LENGTH
