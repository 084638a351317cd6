"""Metrics for incoming messages: timeliness, trending movies and drift from the training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import utc_day
from starloom.functions.stats import double_literal, rmse
from starloom.operators.ordering import top_per_group
from starloom.operators.projection import conform_to_schema, select_side
from starloom.operators.skew import attach
from starloom.schemas import TRENDING
from starloom.sources.workspace import materialize

MOVIE_DAY_KEY = ["day", "movie_id"]


def with_arrival_status(messages: DataFrame, max_delay_days: int) -> DataFrame:
    """Add a ``timing`` column classifying each arrival as ``early``, ``on_time`` or ``late``."""
    delay = F.datediff(utc_day(F.col("received_at")), "date")
    timing = (
        F.when(delay < 0, "early")
        .when(delay > max_delay_days, "late")
        .otherwise("on_time")
    )
    return messages.withColumn("timing", timing)


def compute_daily_total_updates(
    daily_totals: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the rows to upsert into ``daily_totals`` for a batch of new messages.

    Each rating date has message counts by ``timing``, plus the sum and mean of on-time ratings.
    """
    timing = F.col("timing")
    batch_totals = messages.groupBy("date").agg(
        *[
            F.count_if(timing == status).alias(f"n_{status}")
            for status in ("on_time", "late", "early")
        ],
        F.sum(F.when(timing == "on_time", F.col("rating"))).alias("total"),
    )
    mean_rating = F.try_divide("total", "n_on_time")
    return add_stored_totals(daily_totals, batch_totals, ["date"]).withColumn(
        "mean_rating", mean_rating
    )


def movie_days(messages: DataFrame) -> DataFrame:
    """Compute the rating count (``n_ratings``) and sum (``total``) per movie and arrival day."""
    grouped = messages.groupBy(utc_day(F.col("received_at")).alias("day"), "movie_id")
    return grouped.agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("total"))


def add_stored_totals(
    stored_totals: DataFrame, batch_totals: DataFrame, keys: list[str]
) -> DataFrame:
    """Return ``batch_totals`` with the ``stored_totals`` for matching keys added in."""
    existing = stored_totals.join(batch_totals, keys, "left_semi").select(
        *batch_totals.columns
    )
    sums = [
        F.sum(name).alias(name) for name in batch_totals.columns if name not in keys
    ]
    return batch_totals.union(existing).groupBy(*keys).agg(*sums)


def compute_trending_updates(
    trending: DataFrame,
    changed: DataFrame,
    daily_totals: DataFrame,
    window_days: int,
    top_n: int,
) -> DataFrame:
    """Recompute the trending lists for sliding windows that contain a ``changed`` movie-day.

    ``daily_totals`` holds each movie's ``n_ratings`` and ``total`` per ``day``. Counts never
    decrease, so an updated list can only contain previously listed movies and changed movies.
    """
    keys = ["window_start", "movie_id"]

    def explode_windows(df: DataFrame) -> DataFrame:
        offsets = df.withColumn("back", F.explode(F.lit(list(range(window_days)))))
        return offsets.withColumn("window_start", F.date_sub("day", F.col("back")))

    min_day, max_day = changed.agg(
        F.unix_date(F.min("day")), F.unix_date(F.max("day"))
    ).first()
    if min_day is None:
        return trending.limit(0)
    bounds = [
        F.date_from_unix_date(F.lit(day))
        for day in (min_day - window_days, max_day + window_days)
    ]
    flags = changed.select(*MOVIE_DAY_KEY, F.lit(True).alias("is_changed"))
    totals_in_range = daily_totals.filter(F.col("day").between(*bounds)).join(
        flags, MOVIE_DAY_KEY, "left"
    )
    recomputed = materialize(
        explode_windows(totals_in_range)
        .groupBy(*keys)
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            (F.sum("total") / F.sum("n_ratings")).alias("mean_rating"),
            F.max("is_changed").alias("is_changed"),
        )
        .filter("is_changed")
        .drop("is_changed")
    )
    existing = trending.join(
        recomputed.select("window_start").distinct(), "window_start", "left_semi"
    )
    existing = existing.join(recomputed, keys, "left_anti").drop("list_rank")
    order = [F.desc("n_ratings"), "movie_id"]
    ranked = top_per_group(
        recomputed.unionByName(existing), ["window_start"], order, top_n
    )
    return conform_to_schema(ranked, TRENDING)


class DriftMonitor:
    """Compares messages with the stored ``compute_activity`` output for the training ratings."""

    def __init__(self, totals: DataFrame):
        movies = materialize(select_side(totals, "movie"))
        self._overall = movies.agg(F.sum("total") / F.sum("n_ratings")).first()[0]
        self._lookups = {
            "movie_id": movies.selectExpr(
                "movie_id", "total / n_ratings AS movie_mean"
            ),
            "user_id": select_side(totals, "user").selectExpr(
                "user_id", "true AS user_known"
            ),
        }

    def revise(self, daily_drift: DataFrame, messages: DataFrame) -> DataFrame:
        """Return the rows to upsert into ``daily_drift`` for a batch of new ``messages``."""
        expected = F.coalesce("movie_mean", double_literal(self._overall))
        batch_drift = materialize(
            attach(messages, self._lookups)
            .groupBy(utc_day(F.col("received_at")).alias("received_date"))
            .agg(
                F.count("*").alias("n_ratings"),
                F.count_if(F.isnull("movie_mean") | F.isnull("user_known")).alias(
                    "n_cold"
                ),
                F.avg("rating").alias("mean_rating"),
                F.avg(expected).alias("mean_expected"),
                rmse(expected).alias("rmse"),
            )
        )

        def weighted_mean(mean: Column) -> Column:
            return F.sum(mean * F.col("n_ratings")) / F.sum("n_ratings")

        combined = batch_drift.unionByName(
            daily_drift.join(batch_drift, "received_date", "left_semi")
        )
        return combined.groupBy("received_date").agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("n_cold").alias("n_cold"),
            weighted_mean(F.col("mean_rating")).alias("mean_rating"),
            weighted_mean(F.col("mean_expected")).alias("mean_expected"),
            F.sqrt(weighted_mean(F.col("rmse") ** 2)).alias("rmse"),
        )
