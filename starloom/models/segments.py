"""Audience segments: k-means over user factors."""

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from starloom.functions.vectors import map_batches, to_matrix
from starloom.models.factors import FactorModel


def fit_centroids(model: FactorModel, n_segments: int) -> np.ndarray:
    """Fit ``n_segments`` centroids, one per row, or fewer if there are too few distinct users."""
    if not model.n_train:
        return np.zeros((0, model.settings.rank))
    points = model.users.select(array_to_vector("factors").alias("features"))
    # MLlib's block solver fails when there are fewer distinct points than centroids.
    k_means = KMeans(k=n_segments, seed=model.settings.seed, solver="row")
    # MLlib's own cache spills to disk in double precision, at twice the size of the stored model.
    points.persist(StorageLevel.MEMORY_ONLY)
    try:
        return np.array(k_means.fit(points).clusterCenters())
    finally:
        points.unpersist()


def assign_segments(users: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index as ``segment``, and its ``squared_distance``.

    Ties go to the lowest index.
    """

    def assign_batch(batch: pa.RecordBatch) -> dict:
        vectors = to_matrix(batch["factors"], centroids.shape[1])
        squared_distances = np.square(vectors[:, None, :] - centroids).sum(axis=2)
        return {
            **dict(zip(batch.schema.names, batch.columns)),
            "segment": squared_distances.argmin(axis=1).astype(np.int32),
            "squared_distance": squared_distances.min(axis=1),
        }

    schema = f"{users.schema.toDDL()}, segment int, squared_distance double"
    return map_batches(users, assign_batch, schema)
