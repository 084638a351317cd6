"""Compute per-movie and per-user features and join them onto ratings and requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.stats import (
    STAR_COUNTS,
    histogram_statistics,
    rating_std,
    star_counts,
)
from starloom.operators.catalog import one_row_per_movie
from starloom.operators.cleaning import coerce_dates
from starloom.operators.projection import explode_sides, union_all
from starloom.operators.skew import attach, materialize_for_size_estimate
from starloom.schemas import PAIR_KEY, RATING_KEY

_RATING_STAT_COLUMNS = ("mean_rating", "std_rating", "min_rating", "max_rating")


def global_mean(ratings: DataFrame) -> float | None:
    """Return the mean of all ratings, or None if there are none."""
    return ratings.agg(F.avg("rating")).first()[0]


def compute_activity(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and rating ``total`` per movie and user, keyed by ``side`` and ``id``."""
    by_entity = explode_sides(ratings).groupBy("side", "id")
    return by_entity.agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("total")
    )


def movie_features(ratings: DataFrame) -> DataFrame:
    """Compute per-movie rating count, mean, sample standard deviation, min, max and date range."""
    return _compute_rating_stats(ratings, "movie_id")


def user_features(ratings: DataFrame) -> DataFrame:
    """Compute per-user rating statistics and the days between the first and last rating."""
    return to_user_features(_compute_rating_stats(ratings, "user_id"))


def to_user_features(user_stats: DataFrame) -> DataFrame:
    """Rename per-user statistics to their output column names and add ``rating_span_days``."""
    span_days = F.datediff("last_rating_date", "first_rating_date").cast("bigint")
    renamed = user_stats.withColumnsRenamed(
        {name: f"{name}_given" for name in _RATING_STAT_COLUMNS}
    )
    return renamed.withColumn("rating_span_days", span_days)


def compute_partial_aggregates(
    ratings: DataFrame, key: str, weight: int = 1
) -> DataFrame:
    """Compute a mergeable rating histogram and date range per ``key``.

    A ``weight`` of -1 produces negative counts, used to retract ratings that have been corrected.
    """
    return ratings.groupBy(key).agg(
        *star_counts(weight), *_date_range_exprs("date", "date")
    )


def merge_partial_aggregates(
    key: str, *partials: DataFrame, also_sum: tuple[str, ...] = ()
) -> DataFrame:
    """Merge partial aggregates and derive the same statistics as a full recomputation."""
    sum_exprs = [F.sum(name).alias(name) for name in (*STAR_COUNTS.values(), *also_sum)]
    date_exprs = _date_range_exprs("first_rating_date", "last_rating_date")
    merged = union_all(*partials).groupBy(key).agg(*sum_exprs, *date_exprs)
    return merged.withColumns(histogram_statistics())


def enrich_requests(
    requests: DataFrame, training: DataFrame, movies: DataFrame
) -> DataFrame:
    """Join movie statistics, user statistics, year and title onto each requested pair."""

    def compute_side_stats(side: str) -> DataFrame:
        suffixes = {"n_ratings": "n", "mean_rating": "mean", "std_rating": "std"}
        return _compute_rating_stats(training, f"{side}_id").select(
            f"{side}_id",
            *[
                F.col(name).alias(f"{side}_{suffix}")
                for name, suffix in suffixes.items()
            ],
            F.col("first_rating_date").alias(f"{side}_first"),
        )

    movie_features = compute_side_stats("movie").join(
        one_row_per_movie(movies), "movie_id", "full"
    )
    enriched = attach(
        requests,
        {
            "movie_id": materialize_for_size_estimate(movie_features),
            "user_id": compute_side_stats("user"),
        },
    )
    return enriched.fillna(0, ["movie_n", "user_n"]).select(
        "seq",
        *PAIR_KEY,
        *[
            f"{side}_{name}"
            for side in ("movie", "user")
            for name in ("n", "mean", "std")
        ],
        F.datediff("date", "user_first").cast("bigint").alias("days_since_first"),
        "year",
        "title",
    )


def with_point_in_time_stats(ratings: DataFrame) -> DataFrame:
    """Add movie and user statistics to each rating, computed over strictly earlier days.

    Running sums are computed over daily totals, so a window holds one row per day regardless of
    how many ratings the movie or user has.
    """

    def compute_prior_stats(side: str) -> DataFrame:
        key = f"{side}_id"
        daily_stats = ratings.groupBy(key, "date").agg(
            F.count("*").alias("n"), F.sum("rating").alias("total")
        )
        prior_window = (
            Window.partitionBy(key)
            .orderBy("date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_count = F.sum("n").over(prior_window)
        return daily_stats.select(
            key,
            "date",
            F.coalesce(prior_count, F.lit(0)).alias(f"{side}_n_before"),
            (F.sum("total").over(prior_window) / prior_count).alias(
                f"{side}_mean_before"
            ),
            F.max("date").over(prior_window).alias(f"{side}_previous"),
        )

    lookups = {
        (f"{side}_id", "date"): compute_prior_stats(side) for side in ("movie", "user")
    }
    return attach(ratings, lookups).select(
        *RATING_KEY,
        "rating",
        *[
            f"{side}_{name}_before"
            for side in ("movie", "user")
            for name in ("n", "mean")
        ],
        F.datediff("date", "user_previous").cast("bigint").alias("days_since_previous"),
    )


def normalize_by_user(ratings: DataFrame) -> DataFrame:
    """Add ``centered`` and ``z_score``, based on each user's mean and standard deviation."""
    user_stats = ratings.groupBy("user_id").agg(
        F.avg("rating").alias("mean"), rating_std().alias("std")
    )
    centered = F.col("rating") - F.col("mean")
    return attach(ratings, {"user_id": user_stats}).select(
        *RATING_KEY,
        "rating",
        centered.alias("centered"),
        F.try_divide(centered, "std").alias("z_score"),
    )


def _compute_rating_stats(ratings: DataFrame, key: str) -> DataFrame:
    valid_rows = coerce_dates(ratings, "date").filter(F.col(key).isNotNull())
    return valid_rows.groupBy(key).agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        rating_std().alias("std_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        *_date_range_exprs("date", "date"),
    )


def _date_range_exprs(first_date_col: str, last_date_col: str) -> list[Column]:
    return [
        F.min(first_date_col).alias("first_rating_date"),
        F.max(last_date_col).alias("last_rating_date"),
    ]
