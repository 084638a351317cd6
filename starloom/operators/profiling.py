"""Table profiling: exact counts, value ranges and missing values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.stats import STAR_COUNTS, star_counts
from starloom.operators.projection import aggregate_to_rows, union_all
from starloom.operators.skew import attach, materialize_for_size_estimate
from starloom.schemas import PAIR_KEY

# Maps each cold-start status to whether the request's (user, movie) are new.
COLD_START_STATUSES = {
    "known": (False, False),
    "new_user": (True, False),
    "new_movie": (False, True),
    "both_new": (True, True),
}


def collect_metrics(metrics: DataFrame) -> dict:
    """Collect a single-row aggregate as a dict keyed by column name."""
    return metrics.first().asDict()


def count_by_value(df: DataFrame, column: str) -> dict[str, int]:
    """Count rows per value of a low-cardinality column, such as ``reason``."""
    return dict(sorted(df.groupBy(column).count().collect()))


def count_distinct_ids(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_movies`` and ``n_users``."""
    return df.agg(*_sizes(PAIR_KEY))


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row of null statistics per column. NaN counts as null."""

    def build_null_stats(name: str, dtype: str) -> Column:
        is_missing = (
            F.isnull(name) | F.isnan(name)
            if dtype in ("float", "double")
            else F.isnull(name)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(is_missing).alias("n_nulls"),
            F.try_divide(F.count_if(is_missing), F.count("*")).alias("null_share"),
        )

    return aggregate_to_rows(
        df, [build_null_stats(name, dtype) for name, dtype in df.dtypes]
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row of counts, ranges and null counts for the standard columns in ``df``."""
    columns = [
        name for name in (*PAIR_KEY, "date", "year", "title") if name in df.columns
    ]
    metrics = _sizes([name for name in PAIR_KEY if name in columns])
    metrics += [
        F.min("movie_id").alias("min_movie_id"),
        F.max("movie_id").alias("max_movie_id"),
    ]
    if "date" in columns:
        metrics += [F.min("date").alias("first_date"), F.max("date").alias("last_date")]
    metrics += [F.count_if(F.isnull(name)).alias(f"null_{name}s") for name in columns]
    return df.agg(*metrics)


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return one row with the row count and, if available, distinct id counts and rating sum."""
    metrics = _sizes([name for name in PAIR_KEY if name in df.columns])
    if "rating" in df.columns:
        metrics.append(F.coalesce(F.sum("rating"), F.lit(0)).alias("rating_sum"))
    return df.agg(*metrics)


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports, adding a ``table_name`` column."""
    return union_all(
        *[
            report.select(F.lit(name).alias("table_name"), "*")
            for name, report in reports.items()
        ]
    )


def summarize_split(ratings: DataFrame) -> DataFrame:
    """Summarize the full, training and holdout sets in one pass over ratings with ``is_probe``."""
    is_probe = F.col("is_probe")
    exploded = ratings.withColumn(
        "split", F.explode(F.array(F.lit(0), F.when(is_probe, 2).otherwise(1)))
    )
    entity_stats = exploded.groupingSets(
        [["split", key] for key in PAIR_KEY], "split", *PAIR_KEY
    ).agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        *star_counts(),
    )

    def build_summary(split_id: int, name: str) -> Column:
        in_split = F.col("split") == split_id

        def movie_stat(column: str) -> Column:
            return F.when(in_split & F.isnotnull("movie_id"), F.col(column))

        def sum_over_movies(column: str) -> Column:
            return F.coalesce(F.sum(movie_stat(column)), F.lit(0))

        return F.struct(
            F.lit(name).alias("split_name"),
            sum_over_movies("n").alias("n_ratings"),
            F.count_if(in_split & F.isnotnull("user_id")).alias("n_users"),
            F.count_if(in_split & F.isnotnull("movie_id")).alias("n_movies"),
            *[sum_over_movies(column).alias(column) for column in STAR_COUNTS.values()],
            F.try_divide(sum_over_movies("total"), sum_over_movies("n")).alias(
                "mean_rating"
            ),
            F.min(movie_stat("first")).alias("first_date"),
            F.max(movie_stat("last")).alias("last_date"),
        )

    splits = ("all", "training", "holdout")
    return aggregate_to_rows(
        entity_stats, [build_summary(i, name) for i, name in enumerate(splits)]
    )


def compute_cold_start_coverage(
    tables: Mapping[str, DataFrame], training: DataFrame
) -> DataFrame:
    """Count each table's pairs by cold-start status, and the rows that leaked into training."""
    pairs = union_table_reports(
        {name: table.select(*PAIR_KEY) for name, table in tables.items()}
    )
    pairs = pairs.groupBy("table_name", *PAIR_KEY).count()

    def get_known_ids(side: str) -> DataFrame:
        return (
            training.select(f"{side}_id")
            .distinct()
            .withColumn(f"{side}_known", F.lit(True))
        )

    leaked = training.join(pairs, PAIR_KEY, "left_semi").select(*PAIR_KEY).distinct()
    flagged = attach(
        pairs,
        {
            "movie_id": materialize_for_size_estimate(get_known_ids("movie")),
            "user_id": get_known_ids("user"),
        },
    )
    flagged = flagged.join(leaked.withColumn("leaked", F.lit(True)), PAIR_KEY, "left")
    status_counts = flagged.groupBy("table_name", "user_known", "movie_known").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_pairs"),
        F.sum(F.when(F.col("leaked"), F.col("count"))).alias("n_leaked"),
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    def build_coverage_row(name: str, status: str) -> Column:
        is_new_user, is_new_movie = COLD_START_STATUSES[status]
        in_table = F.col("table_name") == name
        in_group = in_table & (F.isnull("user_known") == is_new_user)
        in_group &= F.isnull("movie_known") == is_new_movie
        return F.struct(
            F.lit(name).alias("table_name"),
            F.lit(status).alias("status"),
            *[
                sum_if(column, in_group).alias(column)
                for column in ("n_rows", "n_pairs", "n_leaked")
            ],
            F.try_divide(sum_if("n_rows", in_group), sum_if("n_rows", in_table)).alias(
                "share"
            ),
        )

    rows = [
        build_coverage_row(name, status)
        for name in tables
        for status in COLD_START_STATUSES
    ]
    return aggregate_to_rows(status_counts, rows)


def _sizes(id_columns: list[str]) -> list[Column]:
    distinct_counts = [
        F.count_distinct(name).alias(f"n_{name.removesuffix('_id')}s")
        for name in id_columns
    ]
    return [F.count("*").alias("n_rows"), *distinct_counts]
