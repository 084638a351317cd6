"""Validation of pipeline outputs: prediction files and the tables of a prepared dataset."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import strip, to_integer
from starloom.operators import checks
from starloom.operators.blocks import drop_blank_lines
from starloom.operators.ordering import rank_within, with_row_id
from starloom.operators.projection import evaluate_once
from starloom.operators.skew import attach
from starloom.schemas import LINE_ORDER, PAIR_KEY, PREDICTION_COLUMNS, STARS
from starloom.sources.workspace import frees_scratch, materialize

PREDICTION_ERROR_COLUMNS = (
    "n_malformed",
    "n_bad_values",
    "n_misplaced",
    "n_missing",
    "n_surplus",
)
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_NULLABLE_COLUMNS = ("year", "std_rating", "std_rating_given")


@frees_scratch
def verify_predictions(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Validate prediction files against the requested pairs and return one row of counts per file.

    A line is *malformed* unless it has three fields and two integer ids. It has a *bad value* if
    the prediction is not a finite decimal number, and is *misplaced* if its pair differs from the
    one requested at the same position.
    """
    parsed = materialize(_parse_predictions(lines))
    expected = with_row_id(requests, ["seq"]).select(
        "row_id", F.struct(*PAIR_KEY).alias("asked")
    )
    is_data_row = F.col("row_id") >= 0
    has_pair = F.isnotnull("pair")
    errors = {
        "n_malformed": is_data_row & ~has_pair,
        "n_bad_values": has_pair & ~F.col("has_value"),
        "n_misplaced": has_pair & ~F.col("pair").eqNullSafe(F.col("asked")),
    }
    has_error = F.greatest(~is_data_row & ~F.col("is_header"), *errors.values())
    counts = (
        attach(parsed, {"row_id": expected})
        .groupBy("file_name")
        .agg(
            F.bool_or(~is_data_row & F.col("is_header")).alias("header_ok"),
            F.count_if(is_data_row).alias("n_rows"),
            *[F.count_if(condition).alias(name) for name, condition in errors.items()],
            F.min(F.when(has_error, F.col("line_no"))).alias("first_fault_line"),
        )
    )

    predicted = (
        parsed.filter(has_pair)
        .groupBy("file_name", "pair.movie_id", "pair.user_id")
        .count()
    )
    requested = requests.groupBy(*PAIR_KEY).agg(F.count("*").alias("n_requested"))
    matched = attach(predicted, {tuple(PAIR_KEY): requested}, "inner").groupBy(
        "file_name"
    )
    matched = matched.agg(F.sum(F.least("count", "n_requested")).alias("n_matched"))

    report = lines.select("file_name").distinct().join(counts, "file_name", "left")
    report = report.join(matched, "file_name", "left").fillna(
        0, ["n_rows", "n_matched", *errors]
    )
    report = report.fillna(False, ["header_ok"]).withColumns(
        {
            "n_missing": requests.count() - F.col("n_matched"),
            "n_surplus": F.expr("n_rows - n_malformed - n_matched"),
        }
    )
    passed = F.col("header_ok") & (F.greatest(*PREDICTION_ERROR_COLUMNS) == 0)
    columns = (
        "file_name",
        "header_ok",
        "n_rows",
        *PREDICTION_ERROR_COLUMNS,
        "first_fault_line",
    )
    return report.select(*columns, passed.alias("passed"))


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run per-table and cross-table data quality checks on the eight prepared tables."""
    all_ratings = tables["ratings_full"]
    training = tables["ratings_train_no_probe"]
    results = [
        (
            "movies",
            checks.check_any_present(tables["movies"], "year", "any_year_present"),
        )
    ]
    for name, df in tables.items():
        keys = [key for key in PAIR_KEY if key in df.columns]
        results.append(
            (name, checks.check_not_null(df, df.drop(*_NULLABLE_COLUMNS).columns))
        )
        results.append((name, checks.check_unique(df, keys, "key_unique")))
        if "rating" in df.columns:
            range_check = checks.check_range(
                df, "rating", STARS[0], STARS[-1], "rating_in_range"
            )
            results.append((name, range_check))

    split_pairs = training.select(*PAIR_KEY).union(
        tables["probe_ratings"].select(*PAIR_KEY)
    )
    for check_name, name, reference, keys, join_type in (
        ("in_catalog", "ratings_full", tables["movies"], ["movie_id"], "left_anti"),
        (
            "in_catalog",
            "qualifying_to_predict",
            tables["movies"],
            ["movie_id"],
            "left_anti",
        ),
        ("all_matched", "probe_pairs", all_ratings, PAIR_KEY, "left_anti"),
        ("not_in_training", "probe_ratings", training, PAIR_KEY, "left_semi"),
        ("not_in_training", "qualifying_to_predict", training, PAIR_KEY, "left_semi"),
        ("split_complete", "ratings_full", split_pairs, PAIR_KEY, "left_anti"),
    ):
        violations = (
            tables[name].groupBy(*keys).count().join(reference, keys, join_type)
        )
        results.append(
            (name, checks.check_counts(violations, **{check_name: F.sum("count")}))
        )

    for name, key in (("movie_features", "movie_id"), ("user_features", "user_id")):
        stored_counts = tables[name].select(key, "n_ratings")
        joined = stored_counts.join(training.groupBy(key).count(), key, "full")
        mismatches = (
            joined.filter("(n_ratings = count) IS NOT TRUE").select(key).distinct()
        )
        results.append(
            (name, checks.check_counts(mismatches, matches_training=F.count("*")))
        )

    reports = [result.withColumn("table_name", F.lit(name)) for name, result in results]
    return checks.combine(*reports).select(
        "check_name", "table_name", "violations", "passed"
    )


def _parse_predictions(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines and assign a per-file ``row_id``, starting at -1 for the first line."""
    parsed = evaluate_once(
        drop_blank_lines(lines).withColumn("fields", F.split("line_text", ",")),
        movie_id=to_integer(F.get("fields", 0)),
        user_id=to_integer(F.get("fields", 1)),
        value=strip(F.get("fields", 2)),
    )
    is_well_formed = (
        (F.size("fields") == 3) & F.isnotnull("movie_id") & F.isnotnull("user_id")
    )
    value = F.col("value")
    flagged = parsed.select(
        *LINE_ORDER,
        (F.col("line_text") == ",".join(PREDICTION_COLUMNS)).alias("is_header"),
        F.when(is_well_formed, F.struct(*PAIR_KEY)).alias("pair"),
        (
            value.rlike(_DECIMAL_PATTERN) & (F.abs(value.try_cast("double")) < math.inf)
        ).alias("has_value"),
    )
    ranked = rank_within(materialize(flagged), "file_name", ["line_no"], "place")
    rank = F.col("place")
    numbered = ranked.withColumns(
        {"row_id": rank - 2, "pair": F.when(rank > 1, F.col("pair"))}
    )
    return numbered.drop("place", "group_size")
