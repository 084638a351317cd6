"""A regression of ratings on movie statistics, user statistics and release year."""

from __future__ import annotations

from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.stats import (
    STAR_COUNTS,
    clip_to_rating_scale,
    histogram_statistics,
)
from starloom.functions.vectors import dot
from starloom.operators.catalog import one_row_per_movie
from starloom.operators.features import global_mean, compute_partial_aggregates
from starloom.operators.skew import attach
from starloom.schemas import STARS
from starloom.session import estimate_size_in_bytes, run_concurrently
from starloom.sources.workspace import store_ratings

# One damped mean per value lets the regression learn how much to shrink low-count means.
_DAMPINGS = (1.0, 5.0, 25.0)
_RIDGE = 1e-3
_NONE_LEFT_OUT = 0
_SIDES = ("movie", "user")


class FeatureRegression:
    """A ridge regression that handles unseen users, unseen movies and missing release years.

    Most users have so few ratings that their statistics would leak the training label. Each
    training row therefore uses leave-one-out rating statistics.
    """

    def __init__(self, training: DataFrame, movies: DataFrame):
        mean = global_mean(training)
        self.intercept = sum(STARS) / len(STARS) if mean is None else mean
        features = _side_features(self.intercept)
        self.weights = dict.fromkeys(
            [
                *(f"{side}_{name}" for side in _SIDES for name in features),
                "year",
                "has_year",
            ],
            0.0,
        )
        feature_tables = run_concurrently(
            training.sparkSession,
            *[
                partial(_build_feature_table, training, side, features)
                for side in _SIDES
            ],
        )
        # Join the larger table first, so its shuffle happens while the rows are still narrow.
        tables_by_size = sorted(
            zip(_SIDES, feature_tables),
            key=lambda entry: -estimate_size_in_bytes(entry[1]),
        )
        self._lookups = {
            "movie_id": one_row_per_movie(movies).select("movie_id", "year"),
            **{(f"{side}_id", "left_out"): table for side, table in tables_by_size},
        }
        self._unseen = F.lit([0.0] * len(features))
        if mean is not None:
            self._fit(training)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``, clipped to the rating scale and based only on the user-movie pair."""
        featurized = self._with_features(pairs, F.lit(_NONE_LEFT_OUT))
        with_weights = featurized.withColumn(
            "weights", F.lit(list(self.weights.values()))
        )
        scored = with_weights.withColumn(
            "linear", self.intercept + dot("features", "weights")
        )
        return scored.select(
            *pairs.columns, clip_to_rating_scale(F.col("linear")).alias("prediction")
        )

    def _fit(self, training: DataFrame) -> None:
        featurized = self._with_features(training, F.col("rating"))
        # Materialize so that MLlib does not recompute the joins on every pass.
        examples = store_ratings(featurized.select("rating", "features"))
        regression = LinearRegression(labelCol="rating", regParam=_RIDGE)
        model = regression.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        self.intercept = model.intercept
        self.weights = dict(zip(self.weights, model.coefficients.toArray().tolist()))

    def _with_features(self, pairs: DataFrame, left_out: Column) -> DataFrame:
        """Add the ``features`` array column, in the same order as ``weights``."""
        side_features = [
            F.coalesce(f"{side}_features", self._unseen) for side in _SIDES
        ]
        year_features = F.array(
            F.zeroifnull(F.col("year") - 2000.0), F.isnotnull("year").cast("double")
        )
        joined = attach(
            pairs.withColumn("left_out", left_out.cast("int")), self._lookups
        )
        return joined.withColumn("features", F.concat(*side_features, year_features))


def _side_features(mean: float) -> dict[str, Column]:
    """Build features from movie or user statistics, using 0 and indicator flags where undefined."""
    count = F.col("n_ratings")
    deviation = F.col("mean_rating") - mean
    features = {
        "is_known": count > 0,
        "has_spread": count > 1,
        "log_count": F.log1p(count),
        "log_span": F.log1p(F.datediff("last_rating_date", "first_rating_date")),
        "std": F.col("std_rating"),
        "min": F.col("min_rating") - mean,
        "max": F.col("max_rating") - mean,
        **{
            f"mean_{damping:g}": deviation * count / (count + damping)
            for damping in _DAMPINGS
        },
    }
    return {
        name: F.zeroifnull(value.cast("double")) for name, value in features.items()
    }


def _build_feature_table(
    ratings: DataFrame, side: str, features: dict[str, Column]
) -> DataFrame:
    """Compute each id's full features, plus a leave-one-out variant per observed rating value."""
    left_out = F.col("left_out")
    counts = {
        stars: F.col(name) - (left_out == stars).cast("int")
        for stars, name in STAR_COUNTS.items()
    }
    variants = (
        compute_partial_aggregates(ratings, f"{side}_id")
        .withColumn("left_out", F.explode(F.lit([_NONE_LEFT_OUT, *STARS])))
        .withColumns({STAR_COUNTS[stars]: count for stars, count in counts.items()})
        .filter(F.least(*STAR_COUNTS.values()) >= 0)
    )
    stats = variants.withColumns(histogram_statistics())
    feature_vector = F.array(*features.values()).alias(f"{side}_features")
    return store_ratings(stats.select(f"{side}_id", "left_out", feature_vector))
