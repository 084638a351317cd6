"""Analytics jobs that report on movies, users and trends over time."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import sketches, trends
from starloom.operators.cleaning import get_valid_ratings
from starloom.sources.dataset import open_dataset
from starloom.sources.tables import JobOutput
from starloom.sources.workspace import store_ratings


def top_movies_by_decade(
    spark: SparkSession, data_dir: str, size: int = 10, damping: float = 25.0
) -> DataFrame:
    """List the top movies of each release decade by Bayesian average rating."""
    dataset = open_dataset(spark, data_dir)
    return trends.rank_movies_by_decade(dataset.ratings, dataset.movies, size, damping)


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating histogram, median and liked share."""
    return trends.compute_rating_distribution(open_dataset(spark, data_dir).ratings)


def monthly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating volume, active users and mean rating per month."""
    return trends.compute_monthly_activity(open_dataset(spark, data_dir).stored_ratings)


def movie_monthly_trend(
    spark: SparkSession, data_dir: str, recent_months: int = 3
) -> DataFrame:
    """Compute each movie's monthly, rolling and cumulative mean rating."""
    return trends.compute_monthly_movie_trend(
        open_dataset(spark, data_dir).ratings, recent_months
    )


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first rating."""
    return trends.compute_cohort_retention(open_dataset(spark, data_dir).ratings)


def rating_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating statistics by the movie's age at the time of rating."""
    dataset = open_dataset(spark, data_dir)
    return trends.aggregate_by_movie_age(dataset.ratings, dataset.movies)


def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the long tail: the share of ratings in each decile of movies and of users."""
    return trends.compute_rating_concentration(open_dataset(spark, data_dir).ratings)


def approx_active_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active users and rated movies per month, per year and overall.

    Writes ``monthly_sketches``, which can be merged later to estimate any range of months.
    """
    valid_ratings = get_valid_ratings(open_dataset(spark, data_dir).rating_log)
    monthly_sketches = JobOutput(spark, out_dir).write(
        "monthly_sketches", sketches.build_monthly_sketches(valid_ratings)
    )
    return sketches.estimate_periods(monthly_sketches)


def approx_activity_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: tuple[int, ...] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of rating counts per user and movie, to set thresholds and find skew."""
    ratings = open_dataset(spark, data_dir).ratings
    return store_ratings(sketches.estimate_activity_quantiles(ratings, percents))
