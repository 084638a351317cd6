"""Descriptive reports on clean ratings.

Ratings are pre-aggregated before any join or window, so popular movies do not cause skew.
Running totals over time are computed on one row per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import floor_div, month_number, month_start
from starloom.functions.stats import (
    STAR_COUNTS,
    double_literal,
    star_counts,
    std_from_sums,
)
from starloom.operators.catalog import one_row_per_movie
from starloom.operators.features import compute_activity
from starloom.operators.ordering import top_per_group, with_running_sum
from starloom.schemas import MIN_LIKED_RATING, STARS
from starloom.sources.workspace import materialize

DECILES = 10


def rank_movies_by_decade(
    ratings: DataFrame, movies: DataFrame, top_n: int, damping: float
) -> DataFrame:
    """Return each release decade's top movies by Bayesian average with prior weight ``damping``."""
    totals = materialize(ratings.groupBy("movie_id").agg(*_count_and_total_exprs()))
    global_mean = double_literal(
        totals.agg(F.sum("total") / F.sum("n_ratings")).first()[0]
    )
    movies_with_year = one_row_per_movie(movies).filter(F.col("year").isNotNull())
    scored = totals.join(movies_with_year, "movie_id").withColumns(
        {
            "decade": F.col("year") - F.pmod("year", F.lit(10)),
            "mean_rating": F.col("total") / F.col("n_ratings"),
            "score": (F.col("total") + damping * global_mean)
            / (F.col("n_ratings") + damping),
        }
    )
    top_movies = top_per_group(
        scored, ["decade"], [F.round("score", 9).desc(), "movie_id"], top_n
    )
    return top_movies.select(
        "decade",
        "list_rank",
        "movie_id",
        "year",
        "title",
        "n_ratings",
        "mean_rating",
        "score",
    )


def compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each movie's rating histogram and derive its exact median and liked share."""
    histogram = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"), *star_counts()
    )
    count = F.col("n_ratings")

    def count_up_to(max_stars: int) -> Column:
        return sum(
            F.col(name) for stars, name in STAR_COUNTS.items() if stars <= max_stars
        )

    lower_median = F.coalesce(
        *[F.when(2 * count_up_to(stars) >= count, stars) for stars in STARS]
    )
    upper_median = F.coalesce(
        *[F.when(2 * count_up_to(stars) > count, stars) for stars in STARS]
    )
    n_liked = count - count_up_to(MIN_LIKED_RATING - 1)
    median = (lower_median + upper_median) / 2
    return histogram.withColumns(
        {"median_rating": median, "liked_share": n_liked / count}
    )


def compute_monthly_activity(ratings: DataFrame) -> DataFrame:
    """Compute rating volume, mean rating, active users and new users per calendar month."""
    by_movie = ratings.groupBy(_month_start_expr(), "movie_id").agg(
        *_count_and_total_exprs()
    )
    rating_stats = by_movie.groupBy("month_start").agg(
        F.sum("n_ratings").alias("n_ratings"),
        (F.sum("total") / F.sum("n_ratings")).alias("mean_rating"),
        F.count("*").alias("n_movies"),
    )
    user_counts = (
        _get_active_months(ratings)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("n_users"),
            F.count_if(F.col("month_start") == F.col("cohort_month")).alias(
                "n_new_users"
            ),
        )
    )
    monthly_stats = rating_stats.join(user_counts, "month_start").select(
        "month_start", "n_ratings", "mean_rating", "n_users", "n_movies", "n_new_users"
    )
    return with_running_sum(
        monthly_stats, ["month_start"], "n_new_users", "users_to_date"
    )


def compute_monthly_movie_trend(ratings: DataFrame, window_months: int) -> DataFrame:
    """Compute each movie's monthly, rolling (``window_months``) and cumulative mean rating."""
    monthly_totals = ratings.groupBy("movie_id", _month_start_expr()).agg(
        *_count_and_total_exprs()
    )
    movie_window = Window.partitionBy("movie_id").orderBy("month_number")
    rolling_window = movie_window.rangeBetween(1 - window_months, 0)
    cumulative_window = movie_window.rangeBetween(Window.unboundedPreceding, 0)
    count, total = F.sum("n_ratings"), F.sum("total")
    return monthly_totals.withColumn(
        "month_number", month_number("month_start")
    ).select(
        "movie_id",
        "month_start",
        "n_ratings",
        (F.col("total") / F.col("n_ratings")).alias("mean_rating"),
        (total.over(rolling_window) / count.over(rolling_window)).alias("recent_mean"),
        count.over(cumulative_window).alias("n_to_date"),
        (total.over(cumulative_window) / count.over(cumulative_window)).alias(
            "mean_to_date"
        ),
    )


def compute_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute the share of each monthly user cohort that is active in each later month."""
    months_since = month_number("month_start") - month_number("cohort_month")
    active_counts = (
        _get_active_months(ratings)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("n_active"))
    )
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("n_active") / cohort_size}
    )


def aggregate_by_movie_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate rating statistics by the movie's age in years at the time of rating."""
    stars = F.col("rating").cast("bigint")
    yearly_totals = ratings.groupBy("movie_id", F.year("date").alias("rated_in")).agg(
        *_count_and_total_exprs(), F.sum(stars * stars).alias("squares")
    )
    movies_with_year = one_row_per_movie(movies).filter(F.col("year").isNotNull())
    count, total = F.sum("n_ratings"), F.sum("total")
    return (
        yearly_totals.join(movies_with_year, "movie_id")
        .groupBy((F.col("rated_in") - F.col("year")).alias("age_years"))
        .agg(
            count.alias("n_ratings"),
            F.count("*").alias("n_movies"),
            (total / count).alias("mean_rating"),
            std_from_sums(count, total, F.sum("squares")).alias("std_rating"),
        )
    )


def compute_rating_concentration(ratings: DataFrame) -> DataFrame:
    """Compute the share of all ratings in each activity decile of movies and of users.

    IDs with the same rating count are interchangeable here, so only distinct counts are ranked.
    N ratings yield fewer than sqrt(2N) distinct counts.
    """
    histogram = (
        compute_activity(ratings)
        .groupBy("side", F.col("n_ratings").alias("level"))
        .count()
    )
    side_window = Window.partitionBy("side")
    rank_ranges = histogram.withColumns(
        {
            "end": F.sum("count").over(side_window.orderBy(F.desc("level"))),
            "all_ids": F.sum("count").over(side_window),
        }
    ).withColumn("decile", F.explode(F.sequence(F.lit(1), F.lit(DECILES))))

    def get_end_rank(decile: Column) -> Column:
        return floor_div(decile * F.col("all_ids") + DECILES - 1, DECILES)

    overlap_start = F.greatest(
        F.col("end") - F.col("count"), get_end_rank(F.col("decile") - 1)
    )
    overlap_end = F.least("end", get_end_rank(F.col("decile")))
    deciles = (
        rank_ranges.withColumn("ids", overlap_end - overlap_start)
        .filter(F.col("ids") > 0)
        .groupBy("side", "decile")
        .agg(
            F.sum("ids").alias("n_ids"),
            F.sum(F.col("ids") * F.col("level")).alias("n_ratings"),
            F.min("level").alias("min_ratings"),
            F.max("level").alias("max_ratings"),
        )
    )
    grand_total = F.sum("n_ratings").over(side_window)
    running_total = F.sum("n_ratings").over(side_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "share": F.col("n_ratings") / grand_total,
            "cumulative_share": running_total / grand_total,
        }
    )


def _month_start_expr() -> Column:
    return month_start("date").alias("month_start")


def _count_and_total_exprs() -> list[Column]:
    return [F.count("*").alias("n_ratings"), F.sum("rating").alias("total")]


def _get_active_months(ratings: DataFrame) -> DataFrame:
    """Return one row per user and active month, with the user's first month as ``cohort_month``."""
    first_month = F.min("month_start").over(Window.partitionBy("user_id"))
    return (
        ratings.select("user_id", _month_start_expr())
        .distinct()
        .withColumn("cohort_month", first_month)
    )
