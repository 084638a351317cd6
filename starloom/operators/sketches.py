"""Approximate distinct counts and percentiles using mergeable, fixed-size sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.operators.features import compute_activity

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14
# Bounds the relative rank error of approximate percentiles at 1/10,000.
RANK_ACCURACY = 10_000


def build_monthly_sketches(ratings: DataFrame) -> DataFrame:
    """Compute each month's exact row count and HyperLogLog sketches of its users and movies."""
    return ratings.groupBy(month_start("date").alias("month_start")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("user_sketch"),
        F.hll_sketch_agg("movie_id", SKETCH_BITS).alias("movie_sketch"),
    )


def estimate_periods(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts by month (``2019-06``), by year (``2019``) and overall (``all``)."""
    date_str = F.col("month_start").cast("string")
    periods = F.array(F.substring(date_str, 1, 7), F.substring(date_str, 1, 4))
    by_period = (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(*_estimate_exprs())
    )
    return by_period.unionByName(
        sketches.agg(F.lit("all").alias("period"), *_estimate_exprs())
    )


def estimate_range(sketches: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return one row of estimates for the months of ``start_date`` through ``end_date``."""
    in_range = F.col("month_start").between(start_date.replace(day=1), end_date)
    return sketches.filter(in_range).agg(*_estimate_exprs())


def estimate_activity_quantiles(
    ratings: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the number of ratings per movie and per user."""
    fractions = [percent / 100 for percent in percents]
    quantiles_by_side = (
        compute_activity(ratings)
        .groupBy("side")
        .agg(
            F.count("*").alias("n_ids"),
            F.percentile_approx("n_ratings", fractions, RANK_ACCURACY).alias("found"),
        )
    )
    entries = F.explode(F.map_from_arrays(F.lit(list(percents)), "found"))
    exploded = quantiles_by_side.select(
        "side", "n_ids", entries.alias("pct", "approx_ratings")
    )
    return exploded.select("side", "pct", "n_ids", "approx_ratings")


def _estimate_exprs() -> list[Column]:
    return [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).alias("approx_users"),
        F.hll_sketch_estimate(F.hll_union_agg("movie_sketch")).alias("approx_movies"),
    ]
