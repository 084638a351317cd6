"""Validate and deduplicate a flat rating log to produce the clean ratings table.

A log has ``movie_id``, ``user_id``, ``rating``, ``date_text`` and one or more ordering columns.
Validation runs before deduplication, so an invalid row never displaces a later valid duplicate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import to_day
from starloom.operators.projection import (
    aggregate_to_rows,
    conform_to_schema,
    evaluate_once,
    union_all,
)
from starloom.operators.skew import attach
from starloom.schemas import RATING_KEY, RATINGS, STARS
from starloom.sources.workspace import materialize

REQUIRED_COLUMNS = ("movie_id", "user_id", "rating", "date_text")
CLEANING_STAGES = ("input", "complete", "in_range", "valid_date", "deduplicated")
# Indexed by the number of validation rules a row passed before failing (0, 1 or 2).
REJECTION_REASONS = ("incomplete", "out_of_range", "bad_date")


def drop_incomplete(
    df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    return df.filter(_is_complete(columns))


def filter_rating_range(
    df: DataFrame, min_rating: int = STARS[0], max_rating: int = STARS[-1]
) -> DataFrame:
    return df.filter(_is_rating_in_range(min_rating, max_rating))


def coerce_dates(
    df: DataFrame, column: str = "date_text", pattern: str | None = None
) -> DataFrame:
    """Replace ``column`` with a parsed ``date`` column and drop rows without a valid date.

    Strings are parsed as ``yyyy-M-d`` unless ``pattern`` specifies another Spark date pattern.
    """
    if dict(df.dtypes)[column] != "string":
        parsed_date = F.col(column).cast("date")
    else:
        parsed_date = (
            F.try_to_date(column, pattern) if pattern else to_day(F.col(column))
        )
    with_date = evaluate_once(df, **{column: parsed_date}).withColumnRenamed(
        column, "date"
    )
    return with_date.filter(F.col("date").isNotNull())


def get_valid_ratings(log: DataFrame) -> DataFrame:
    """Return rows passing all three rules, with typed ``rating`` and ``date``. Keeps duplicates."""
    valid_rows = coerce_dates(filter_rating_range(drop_incomplete(log)))
    return valid_rows.withColumn("rating", F.col("rating").cast("tinyint"))


def dedupe_ratings(df: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Keep the first row in ``order`` per movie, user and date.

    Uses an aggregate rather than a window, so partial aggregation can drop duplicates before the
    shuffle.
    """
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    first_values = [
        F.min_by(name, sort_key).alias(name)
        for name in df.columns
        if name not in RATING_KEY
    ]
    return df.groupBy(*RATING_KEY).agg(*first_values)


def clean_ratings(log: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Validate, deduplicate and cast a rating log to the ratings schema in a single shuffle."""
    return conform_to_schema(dedupe_ratings(get_valid_ratings(log), order), RATINGS)


def get_invalid_ratings(log: DataFrame) -> DataFrame:
    """Return rows that fail validation, unchanged, with the first failed rule as ``reason``."""
    reason = F.get(F.array(*map(F.lit, REJECTION_REASONS)), F.col("rules_passed"))
    invalid_rows = _with_rules_passed(log).filter(
        F.col("rules_passed") < len(REJECTION_REASONS)
    )
    return invalid_rows.select(*log.columns, reason.alias("reason"))


def get_dropped_ratings(log: DataFrame) -> DataFrame:
    """Return every row dropped by cleaning, with its ``reason`` and, for duplicates, ``kept_seq``."""
    valid_rows = _with_rules_passed(log).filter(
        F.col("rules_passed") == len(REJECTION_REASONS)
    )
    # Few keys have duplicates, so the table joined back onto the log is far smaller than the log.
    duplicate_keys = materialize(
        valid_rows.groupBy(*RATING_KEY)
        .agg(
            F.min("seq").alias("kept_seq"),
            F.min_by("rating", "seq").alias("kept_rating"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    reason = F.when(F.col("rating") == F.col("kept_rating"), "duplicate").otherwise(
        "conflict"
    )
    duplicate_rows = (
        attach(valid_rows, {tuple(RATING_KEY): duplicate_keys}, "inner")
        .filter(F.col("seq") != F.col("kept_seq"))
        .select(*log.columns, reason.alias("reason"), "kept_seq")
    )
    return union_all(get_invalid_ratings(log), duplicate_rows)


def count_rows_by_stage(log: DataFrame) -> DataFrame:
    """Return one row with a count for each stage before deduplication, without shuffling the log."""
    return _with_rules_passed(log).agg(*_stage_count_exprs())


def compute_cleaning_funnel(log: DataFrame) -> DataFrame:
    """Count the rows, users and movies remaining at each cleaning stage in a single scan."""
    # An id reaches a stage if any of its rows does, so one group per id covers all stages.
    groups = (
        _with_rules_passed(log)
        .groupingSets([["movie_id"], ["user_id"], RATING_KEY], *RATING_KEY)
        .agg(
            (F.grouping("user_id") == 1).alias("is_movie"),
            (F.grouping("movie_id") == 1).alias("is_user"),
            F.max("rules_passed").alias("best"),
            *_stage_count_exprs(),
        )
    )
    is_movie = F.col("is_movie")
    is_user = F.col("is_user")
    max_rules_passed = F.col("best")
    row_counts = [
        F.coalesce(F.sum(F.when(is_movie, F.col(stage))), F.lit(0))
        for stage in CLEANING_STAGES[:-1]
    ]
    row_counts.append(
        F.count_if(~is_movie & ~is_user & (max_rules_passed == len(REJECTION_REASONS)))
    )

    def build_stage_row(stage_no: int) -> Column:
        reaches_stage = max_rules_passed >= min(stage_no, len(REJECTION_REASONS))
        return F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(CLEANING_STAGES[stage_no]).alias("stage"),
            row_counts[stage_no].alias("n_rows"),
            (row_counts[max(stage_no - 1, 0)] - row_counts[stage_no]).alias(
                "n_removed"
            ),
            F.count(F.when(is_user & reaches_stage, F.col("user_id"))).alias("n_users"),
            F.count(F.when(is_movie & reaches_stage, F.col("movie_id"))).alias(
                "n_movies"
            ),
        )

    return aggregate_to_rows(
        groups, [build_stage_row(stage_no) for stage_no in range(len(CLEANING_STAGES))]
    )


def _is_complete(columns: Sequence[str]) -> Column:
    return reduce(and_, map(F.isnotnull, columns))


def _is_rating_in_range(
    min_rating: int = STARS[0], max_rating: int = STARS[-1]
) -> Column:
    return F.col("rating").between(min_rating, max_rating)


def _with_rules_passed(log: DataFrame) -> DataFrame:
    """Add ``date`` and ``rules_passed``, the number of rules passed before the first failure."""
    rules_passed = (
        F.when(~_is_complete(REQUIRED_COLUMNS), 0)
        .when(~_is_rating_in_range(), 1)
        .when(F.isnull("date"), 2)
    )
    with_date = evaluate_once(log, date=to_day(F.col("date_text")))
    return with_date.withColumn(
        "rules_passed", rules_passed.otherwise(len(REJECTION_REASONS))
    )


def _stage_count_exprs() -> list[Column]:
    rules_passed = F.col("rules_passed")
    return [
        F.count_if(rules_passed >= stage_no).alias(stage)
        for stage_no, stage in enumerate(CLEANING_STAGES[:-1])
    ]
