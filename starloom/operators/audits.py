"""Anomaly detection on cleaned ratings.

All windows in this module have one row per day, so their size is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.schemas import PAIR_KEY


def find_rerated_pairs(ratings: DataFrame) -> DataFrame:
    """Return pairs rated on multiple dates, with their first and last rating and change count."""
    previous_rating = F.lag("rating").over(
        Window.partitionBy(*PAIR_KEY).orderBy("date")
    )
    return (
        ratings.withColumn("changed", previous_rating != F.col("rating"))
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("n_ratings"),
            F.min("date").alias("first_date"),
            F.min_by("rating", "date").alias("first_rating"),
            F.max("date").alias("last_date"),
            F.max_by("rating", "date").alias("last_rating"),
            F.count_if("changed").alias("n_changes"),
        )
        .filter(F.col("n_ratings") > 1)
    )


def find_suspicious_raters(
    ratings: DataFrame, min_constant_ratings: int = 20, min_bulk_ratings: int = 30
) -> DataFrame:
    """Return users flagged as constant or bulk raters.

    Constant raters have at least ``min_constant_ratings`` ratings, all identical. Bulk raters have
    at least ``min_bulk_ratings`` ratings on a single day.
    """
    daily_stats = ratings.groupBy("user_id", "date").agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.min("rating").alias("lowest"),
        F.max("rating").alias("highest"),
    )
    # Prefer the highest count, then the earliest date. Both are packed into one number because a
    # struct would force a sort aggregate. The date range spans fewer than 2**22 days.
    peak_day_key = F.col("n") * 2**22 - F.unix_date("date")
    all_equal = F.min("lowest") == F.max("highest")
    user_stats = daily_stats.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
        F.max_by("date", peak_day_key).alias("peak_date"),
        F.max("n").alias("peak_ratings"),
        ((F.sum("n") >= min_constant_ratings) & all_equal).alias("is_constant"),
        (F.max("n") >= min_bulk_ratings).alias("is_bulk"),
    )
    return user_stats.filter(F.col("is_constant") | F.col("is_bulk"))


def find_rating_bursts(
    ratings: DataFrame, min_ratings: int, lookback_days: int
) -> DataFrame:
    """Return the days on which a movie's rating count spiked.

    The count must be at least ``min_ratings`` and exceed the total of the prior ``lookback_days``.
    """
    daily_stats = ratings.groupBy("movie_id", "date").agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("total")
    )
    movie_window = Window.partitionBy("movie_id").orderBy(F.unix_date("date"))
    lookback_window = movie_window.rangeBetween(-lookback_days, -1)
    lookback_count = F.sum("n_ratings").over(lookback_window)
    with_lookback = daily_stats.select(
        "movie_id",
        "date",
        "n_ratings",
        (F.col("total") / F.col("n_ratings")).alias("mean_rating"),
        F.coalesce(lookback_count, F.lit(0)).alias("n_before"),
        (F.sum("total").over(lookback_window) / lookback_count).alias("mean_before"),
    )
    daily_count = F.col("n_ratings")
    return with_lookback.filter(
        (daily_count >= min_ratings) & (daily_count > F.col("n_before"))
    )
