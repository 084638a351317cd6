"""Vector arithmetic on fixed-length array columns, and Arrow/NumPy conversion on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dot(left: str, right: str) -> Column:
    """Return the double-precision dot product of two array columns, or null if either is null.

    Unrolling the sum would be slower: the generated method becomes too large to JIT-compile.
    """
    products = f"zip_with({left}, {right}, (x, y) -> double(x) * y)"
    return F.expr(f"aggregate({products}, 0D, (total, term) -> total + term)")


def norm(vector: str) -> Column:
    """Return the Euclidean (L2) norm of an array column."""
    return F.sqrt(dot(vector, vector))


def sum_arrays(column: str) -> Column:
    """Aggregate: the element-wise sum of equal-length arrays, with a map-side combine."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column))))


def min_arrays(column: str) -> Column:
    """Aggregate: the element-wise minimum of equal-length arrays, with a map-side combine."""
    return vector_to_array(Summarizer.min(array_to_vector(F.col(column))))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), dim)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return zero-based indices within consecutive groups: sizes [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str, rows: int = 1024
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to batches of at most ``rows`` rows.

    The limit bounds the memory use of functions that expand each row into a matrix.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield pa.record_batch(func(batch.slice(start, rows)))

    return df.mapInArrow(map_partition, schema)


def gram_matrix(
    df: DataFrame,
    column: str,
    dim: int,
    feature_map: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Compute an array column's Gram matrix: the sum of each vector's outer product with itself.

    If given, ``feature_map`` first expands each batch of vectors to a higher dimension, keeping
    the same number of rows.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_features = feature_map(np.empty((0, dim))).shape[1]
        gram = np.zeros((n_features, n_features))
        for batch in batches:
            features = feature_map(to_matrix(batch[column], dim))
            gram += features.T @ features
        yield pa.record_batch(
            {"row": np.arange(n_features), "cells": from_matrix(gram)}
        )

    partials = df.select(column).mapInArrow(
        compute_partial_gram, "row bigint, cells array<double>"
    )
    gram_rows = (
        partials.groupBy("row").agg(sum_arrays("cells").alias("cells")).toArrow()
    )
    return to_matrix(gram_rows.sort_by("row")["cells"], gram_rows.num_rows)
