"""Mean baselines, item-based nearest-neighbour prediction and linear blending."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.stats import double_literal, mae, rmse
from starloom.operators.projection import aggregate_to_rows
from starloom.operators.shares import process_in_shards
from starloom.operators.skew import attach
from starloom.schemas import PAIR_KEY
from starloom.sources.workspace import materialize, store_ratings


class RatingMeans:
    """Global, per-movie and per-user mean ratings."""

    def __init__(self, ratings: DataFrame):
        self._ratings = ratings
        totals = materialize(
            ratings.groupBy("movie_id").agg(
                F.count("*").alias("n"), F.sum("rating").alias("total")
            )
        )
        self.overall: float | None = totals.agg(F.sum("total") / F.sum("n")).first()[0]
        self.movies = totals.selectExpr("movie_id", "total / n AS movie_mean")

    @cached_property
    def users(self) -> DataFrame:
        """The ``user_mean`` per user, materialized in shards on first access for large inputs."""

        def compute_user_means(ratings: DataFrame) -> DataFrame:
            return ratings.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))

        return process_in_shards(compute_user_means, "user_id", self._ratings)

    def with_movie_mean(self, pairs: DataFrame) -> DataFrame:
        """Add ``movie_mean``, falling back to the global mean for unseen movies."""
        return self._filled(attach(pairs, {"movie_id": self.movies}), "movie_mean")

    def with_both_means(self, pairs: DataFrame) -> DataFrame:
        """Add ``movie_mean`` and ``user_mean``, falling back to the global mean for unseen ids."""
        joined = attach(pairs, {"movie_id": self.movies, "user_id": self.users})
        return self._filled(joined, "movie_mean", "user_mean")

    def predictors(self) -> dict[str, Column]:
        """Return four named baseline expressions over the columns of :meth:`with_both_means`."""
        global_mean = double_literal(self.overall)
        movie_mean = F.col("movie_mean")
        user_mean = F.col("user_mean")
        return {
            "global_mean": global_mean,
            "movie_mean": movie_mean,
            "user_mean": user_mean,
            "additive": movie_mean + user_mean - global_mean,
        }

    def _filled(self, df: DataFrame, *columns: str) -> DataFrame:
        return df.withColumns(
            {name: F.coalesce(name, double_literal(self.overall)) for name in columns}
        )


def evaluate_baselines(training: DataFrame, holdout: DataFrame) -> DataFrame:
    """Compute the holdout RMSE and MAE of the four mean baselines."""
    means = RatingMeans(training)
    metrics = [
        F.struct(
            F.lit(name).alias("predictor"),
            F.count("*").alias("n_ratings"),
            rmse(prediction).alias("rmse"),
            mae(prediction).alias("mae"),
        )
        for name, prediction in means.predictors().items()
    ]
    return aggregate_to_rows(means.with_both_means(holdout), metrics)


def predict_from_neighbors(
    pairs: DataFrame, ratings: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Add ``n_neighbors`` and ``prediction`` using item-based collaborative filtering.

    The prediction is the movie's mean plus the similarity-weighted average of the user's
    mean-centred ratings of its ``neighbors``. ``ratings`` must be materialized and have one row
    per user-movie pair.
    """
    means = RatingMeans(ratings)
    neighbor_weights = attach(
        neighbors.select("movie_id", "neighbor_id", "similarity"),
        {"neighbor_id": means.movies.toDF("neighbor_id", "neighbor_mean")},
    )
    # Bound the join fan-out by expanding each pair to its few neighbours, not to all of the user's
    # ratings. Most neighbours are unrated, so join the weights only after those are filtered out.
    neighbor_weights = materialize(neighbor_weights)
    join_key = ("movie_id", "neighbor_id")
    candidates = attach(
        pairs.select(*PAIR_KEY).distinct(),
        {"movie_id": neighbor_weights.select(*join_key)},
        "inner",
    )
    neighbor_ratings = ratings.selectExpr(
        "movie_id AS neighbor_id", "user_id", "rating"
    )
    rated_neighbors = store_ratings(
        candidates.join(neighbor_ratings, ["neighbor_id", "user_id"])
    )
    weight = F.col("similarity")
    deviation = F.col("rating") - F.col("neighbor_mean")
    adjustment = F.sum(weight * deviation) / F.sum(weight)
    adjustments = (
        attach(rated_neighbors, {join_key: neighbor_weights}, "inner")
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("found"), adjustment.alias("shift"))
    )
    return (
        means.with_movie_mean(pairs)
        .join(adjustments, PAIR_KEY, "left")
        .select(
            *pairs.columns,
            F.zeroifnull("found").alias("n_neighbors"),
            (F.col("movie_mean") + F.zeroifnull("shift")).alias("prediction"),
        )
    )


def fit_blend(df: DataFrame, input_cols: Sequence[str]) -> dict[str, float]:
    """Fit least-squares weights and an ``intercept`` to predict ``rating`` from ``input_cols``.

    Covariances are computed in a single pass. Constant or collinear inputs get the minimum-norm
    solution, and an empty DataFrame yields a simple average of the inputs.
    """
    columns = [*input_cols, "rating"]
    covariance_rows = [
        F.array(*[F.covar_pop(left, right) for right in columns]) for left in input_cols
    ]
    means, covariances = df.agg(
        F.array(*map(F.avg, columns)), F.array(*covariance_rows)
    ).first()
    if None in means:
        return {"intercept": 0.0, **dict.fromkeys(input_cols, 1 / len(input_cols))}
    covariances = np.array(covariances).round(13)
    weights = np.linalg.lstsq(covariances[:, :-1], covariances[:, -1], rcond=1e-10)[0]
    intercept = means[-1] - weights @ means[:-1]
    return {"intercept": float(intercept), **dict(zip(input_cols, weights.tolist()))}


def blend(weights: Mapping[str, float]) -> Column:
    """Build the blended prediction from the weights returned by :func:`fit_blend`."""
    return sum(
        w if name == "intercept" else w * F.col(name) for name, w in weights.items()
    )
