"""Rating matrix analysis: similarity, k-core, connected components and singular values."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import cooccurrence, graph
from starloom.operators.cooccurrence import NeighborSettings
from starloom.operators.merging import latest_per_pair
from starloom.operators.similar_users import similar_users
from starloom.operators.spectrum import singular_values
from starloom.sources.dataset import open_dataset
from starloom.sources.workspace import store_ratings


def similar_movies_pearson(
    spark: SparkSession, data_dir: str, neighbors: NeighborSettings = NeighborSettings()
) -> DataFrame:
    """Find each movie's nearest neighbors by Pearson correlation over common raters."""
    latest_ratings = store_ratings(
        latest_per_pair(open_dataset(spark, data_dir).training)
    )
    return cooccurrence.compute_pearson_neighbors(latest_ratings, neighbors)


def also_liked_movies(
    spark: SparkSession, data_dir: str, size: int = 10, min_common: int = 5
) -> DataFrame:
    """For each movie, list movies liked by the same users more often than expected by chance."""
    return cooccurrence.compute_also_liked(
        open_dataset(spark, data_dir).ratings, size, min_common
    )


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.6,
    min_movies: int = 10,
    band_length: int = 5,
) -> DataFrame:
    """Find users who rated nearly the same movies, such as near neighbors or duplicate accounts."""
    return similar_users(
        open_dataset(spark, data_dir).ratings, threshold, min_movies, band_length
    )


def dense_rating_core(
    spark: SparkSession, data_dir: str, min_links: int = 10
) -> DataFrame:
    """Find the training graph's k-core, where each user and movie has at least ``min_links`` edges."""
    return graph.dense_core(open_dataset(spark, data_dir).training, min_links)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users and movies; collaborative filtering cannot span them."""
    return graph.connected_components(open_dataset(spark, data_dir).training)


def rating_matrix_spectrum(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Compute the top singular values to estimate how many latent factors the data supports."""
    latest_ratings = store_ratings(
        latest_per_pair(open_dataset(spark, data_dir).training)
    )
    return singular_values(latest_ratings, size)
