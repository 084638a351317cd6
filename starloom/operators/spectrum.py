"""Leading singular values of the centred rating matrix A, by block Lanczos iteration on A'A.

Each pass over the ratings multiplies a block of vectors. This converges in about ten passes, versus
hundreds for a single-vector method, and also finds repeated singular values. When a block fits in
task memory, a pass applies A and then A' to each user's row, so user vectors are never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.stats import double_literal
from starloom.functions.vectors import from_matrix, gram_matrix, map_batches, to_matrix
from starloom.operators.features import compute_activity
from starloom.operators.projection import union_all
from starloom.operators.skew import SkewJoin
from starloom.operators.user_rows import UserRows, UserBatch, fits_in_tasks
from starloom.schemas import PAIR_KEY
from starloom.session import in_small_tasks
from starloom.sources.workspace import frees_scratch, materialize, release

# A squared singular value has converged once its relative residual is within this tolerance.
TOLERANCE = 8e-4
_OVERSAMPLING_VECTORS = 14
_EPSILON = 1e-12


@in_small_tasks
@frees_scratch
def singular_values(ratings: DataFrame, how_many: int, seed: int = 123) -> DataFrame:
    """Compute the largest singular values from materialized ratings, unique per user and movie.

    Observed entries hold the rating minus the global mean, and missing entries are 0.
    """
    n_ratings, global_mean, sum_squares = ratings.agg(
        F.count("*"), F.avg("rating"), F.var_pop("rating") * F.count("*")
    ).first()
    is_user = F.col("side") == "user"
    size_exprs = (
        F.count_if(~is_user),
        F.count_if(is_user),
        F.max(F.when(is_user, F.col("n_ratings"))),
    )
    n_movies, n_users, longest_history = (
        compute_activity(ratings).dropna(subset="id").agg(*size_exprs).first()
    )
    how_many = min(how_many, n_movies, n_users)
    is_degenerate = not how_many or sum_squares < _EPSILON
    squared_values = np.zeros(how_many)
    if not is_degenerate:
        cells = ratings.select(
            *PAIR_KEY, (F.col("rating") - global_mean).alias("value")
        )
        block_size = how_many + _OVERSAMPLING_VECTORS
        use_user_rows = fits_in_tasks(n_movies, block_size, longest_history)
        rows = UserRows(cells.dropna(), n_ratings, "value") if use_user_rows else None
        eigvals = _compute_leading_eigenvalues(
            _Basis(cells, rows, block_size, seed), how_many
        )
        squared_values[: len(eigvals)] = np.where(
            eigvals > _EPSILON * eigvals[0], eigvals, 0.0
        )
    spectrum = pa.table(
        {
            "factor_no": np.arange(1, how_many + 1, dtype=np.int32),
            "square": squared_values,
        }
    )
    return ratings.sparkSession.createDataFrame(spectrum).select(
        "factor_no",
        F.sqrt("square").alias("singular_value"),
        (
            F.col("square") / double_literal(None if is_degenerate else sum_squares)
        ).alias("explained_share"),
    )


class _Basis:
    """The Lanczos basis and pending block. Each block is materialized once, one row per movie."""

    def __init__(
        self, cells: DataFrame, rows: UserRows | None, block_size: int, seed: int
    ):
        self._rows = rows
        self._cells_of = {key: SkewJoin(cells, key) for key in PAIR_KEY}
        random_sql = ", ".join(
            f"xxhash64({seed}, {i}, movie_id) / {2.0**63}" for i in range(block_size)
        )
        movies = cells.select("movie_id").distinct()
        self._pending = materialize(
            movies.selectExpr("movie_id", f"array({random_sql}) AS v")
        )
        self._blocks: list[DataFrame] = []
        self._size, self._width = 0, block_size

    def inner_products(self) -> np.ndarray:
        return gram_matrix(self._side_by_side(), "vectors", self._size + self._width)

    def advance(self, coefficients: np.ndarray) -> None:
        n_vectors, block_size = coefficients.shape

        def combine_vectors(batch: pa.RecordBatch) -> dict:
            combined = to_matrix(batch["vectors"], n_vectors) @ coefficients
            return {"movie_id": batch["movie_id"], "v": from_matrix(combined)}

        def multiply(vectors: DataFrame, join_key: str, group_key: str) -> DataFrame:
            sums_sql = ", ".join(f"sum(value * v[{i}])" for i in range(block_size))
            grouped = self._cells_of[join_key].join(vectors).groupBy(group_key)
            return materialize(grouped.agg(F.expr(f"array({sums_sql}) AS v")))

        schema = "movie_id bigint, v array<double>"
        self._blocks.append(
            materialize(map_batches(self._side_by_side(), combine_vectors, schema))
        )
        release(self._pending)
        if self._rows:
            self._pending = _multiply_by_gramian(
                self._rows, self._blocks[-1], block_size
            )
        else:
            user_vectors = multiply(self._blocks[-1], *PAIR_KEY)
            self._pending = multiply(user_vectors, *reversed(PAIR_KEY))
            release(user_vectors)
        self._size, self._width = self._size + block_size, block_size

    def _side_by_side(self) -> DataFrame:
        blocks = enumerate([*self._blocks, self._pending])
        stacked = union_all(
            *[block.withColumn("block", F.lit(i)) for i, block in blocks]
        )
        sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "v")))
        return stacked.groupBy("movie_id").agg(
            F.flatten(sorted_blocks["v"]).alias("vectors")
        )


def _multiply_by_gramian(
    rows: UserRows, block: DataFrame, block_size: int
) -> DataFrame:
    """Multiply a block of vectors by A'A in a single pass over the user rows."""
    spark = block.sparkSession
    n_movies = len(rows.movie_ids)
    movie_index = pa.table({"movie": np.arange(n_movies), "movie_id": rows.movie_ids})
    movie_index = spark.createDataFrame(movie_index)
    sorted_block = block.join(movie_index, "movie_id").toArrow().sort_by("movie")
    broadcast_block = spark.sparkContext.broadcast(
        to_matrix(sorted_block["v"], block_size).T.copy()
    )

    def accumulate(sums: np.ndarray, users: UserBatch, _: pa.Table) -> None:
        offsets = users.starts
        for i, vector in enumerate(broadcast_block.value):
            dot_products = np.add.reduceat(users.values * vector[users.movies], offsets)
            terms = users.values * np.repeat(dot_products, users.sizes)
            sums[:, i] += np.bincount(users.movies, terms, len(sums))

    sum_expr = F.array(*[F.sum(F.col("sums")[i]) for i in range(block_size)]).alias("v")
    movie_sums = (
        rows.sum_per_movie(accumulate, block_size).groupBy("movie").agg(sum_expr)
    )
    product = materialize(movie_sums.join(movie_index, "movie").select("movie_id", "v"))
    broadcast_block.destroy()
    return product


def _compute_leading_eigenvalues(basis: _Basis, how_many: int) -> np.ndarray:
    """Extend an orthonormal basis block by block until the leading eigenvalues of A'A converge.

    ``basis`` also holds a pending block. ``advance(coefficients)`` appends the block
    [basis, pending] @ coefficients and multiplies it by A'A to get the next pending block. Only the
    small Gram matrix of these vectors is needed on the driver.
    """
    projected, eigvals = np.zeros((0, 0)), np.zeros(0)
    while True:
        gram = basis.inner_products()
        n_basis = len(projected)
        basis_gram = gram[:n_basis, :n_basis]
        cross_gram = gram[:n_basis, n_basis:]
        pending_gram = gram[n_basis:, n_basis:]
        # Solve with the computed Gram matrix so rounding errors in the basis do not accumulate.
        projection_coeffs = np.linalg.solve(basis_gram, cross_gram)
        residual_gram = pending_gram - cross_gram.T @ projection_coeffs
        if n_basis:
            block_size = len(pending_gram)
            projected[:, -block_size:], projected[-block_size:, :] = (
                cross_gram,
                cross_gram.T,
            )
            whitening = np.linalg.inv(np.linalg.cholesky(basis_gram))
            eigvals, eigvecs = np.linalg.eigh(whitening @ projected @ whitening.T)
            eigvals = eigvals[::-1][:how_many]
            tail_coeffs = (whitening.T @ eigvecs)[-block_size:, ::-1][:, :how_many]
            squared_residuals = np.einsum(
                "ik,ij,jk->k", tail_coeffs, residual_gram, tail_coeffs
            )
            if np.all(squared_residuals <= (TOLERANCE * eigvals) ** 2):
                return eigvals
        residual_eigvals, residual_eigvecs = np.linalg.eigh(residual_gram)
        is_independent = residual_eigvals > _EPSILON * np.trace(pending_gram)
        if not is_independent.any():
            return eigvals
        normalizer = residual_eigvecs[:, is_independent] / np.sqrt(
            residual_eigvals[is_independent]
        )
        basis.advance(np.vstack([-projection_coeffs @ normalizer, normalizer]))
        projected = np.pad(projected, (0, is_independent.sum()))
