"""Pipeline steps shared across jobs. Each validates, reports on and publishes one table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators import checks, cleaning, faults, features, holdout
from starloom.operators.blocks import Layout, parse_blocks
from starloom.operators.profiling import (
    count_by_value,
    count_distinct_ids,
    collect_metrics,
)
from starloom.session import run_concurrently, small_tasks
from starloom.sources.csv_files import write_predictions
from starloom.sources.tables import JobOutput
from starloom.sources.workspace import materialize


def skip_malformed_lines(
    output: JobOutput, lines: DataFrame, layout: Layout
) -> DataFrame:
    """Parse blocks and return valid lines, quarantining the rest in ``skipped_<layout>_lines``."""
    parsed = materialize(parse_blocks(lines, layout))
    table_name = f"skipped_{layout.name}_lines"
    output.report(
        table_name,
        **count_by_value(
            output.write(table_name, faults.rejected_lines(parsed)), "reason"
        ),
    )
    return faults.sound_lines(parsed)


def reject_invalid_files(
    output: JobOutput,
    file_type: str,
    parsed: DataFrame,
    rejected_files: DataFrame,
    strict: bool,
) -> DataFrame:
    """Return the lines of valid files and record the first error in each rejected file.

    Errors go to ``refused_<file_type>_files``. In ``strict`` mode they raise before any write.
    """
    if strict:
        faults.raise_if_refused(rejected_files)
    table_name = f"refused_{file_type}_files"
    rejected_files = output.write(table_name, rejected_files)
    output.report(table_name, **faults.summarize_refusals(rejected_files))
    return faults.without_files(parsed, rejected_files)


def publish_clean_ratings(
    output: JobOutput, rating_log: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Write the cleaned rating log to ``ratings_full`` and report row counts after each rule."""
    with small_tasks(rating_log):
        ratings, stage_counts = run_concurrently(
            output.spark,
            lambda: output.write(
                "ratings_full",
                cleaning.clean_ratings(rating_log, order_by),
                schemas.RATINGS,
            ),
            lambda: collect_metrics(cleaning.count_rows_by_stage(rating_log)),
        )
    final_counts = collect_metrics(count_distinct_ids(ratings))
    output.report(
        "ratings_full",
        **stage_counts,
        deduplicated=final_counts.pop("n_rows"),
        **final_counts,
    )
    return ratings


def publish_training(
    output: JobOutput, ratings: DataFrame, probe_pairs: DataFrame
) -> DataFrame:
    """Remove holdout pairs from materialized ratings and write ``ratings_train_no_probe``."""
    table_name = "ratings_train_no_probe"
    with small_tasks(ratings):
        training, holdout_counts, n_before = run_concurrently(
            output.spark,
            lambda: output.write(
                table_name, holdout.remove_probe(ratings, probe_pairs), schemas.RATINGS
            ),
            lambda: collect_metrics(count_distinct_ids(probe_pairs)),
            ratings.count,
        )
    n_after = training.count()
    output.report(
        table_name,
        holdout=holdout_counts,
        before=n_before,
        after=n_after,
        removed=n_before - n_after,
    )
    return training


def publish_probe_ratings(
    output: JobOutput, probe_pairs: DataFrame, ratings: DataFrame, strict: bool
) -> DataFrame:
    """Write labelled holdout pairs to ``probe_ratings`` and return each pair's match status.

    Pairs that do not match a rating one-to-one go to ``unlabelled_probe_pairs``. In ``strict``
    mode a failed check raises instead, before anything is written.
    """
    result = holdout.match_probe(probe_pairs, ratings)
    failed_checks = checks.violations(result.report)
    if strict:
        checks.raise_if_any(failed_checks)
    *_, status_counts = run_concurrently(
        output.spark,
        lambda: output.write("probe_ratings", result.labelled),
        lambda: output.write(
            "unlabelled_probe_pairs", result.matches.filter(F.col("status") != "ok")
        ),
        lambda: count_by_value(result.matches, "status"),
    )
    output.report("probe_ratings", pairs=status_counts, failed_checks=failed_checks)
    return result.matches


def publish_movie_features(output: JobOutput, training: DataFrame) -> DataFrame:
    return output.write(
        "movie_features", features.movie_features(training), schemas.MOVIE_FEATURES
    )


def publish_user_features(output: JobOutput, training: DataFrame) -> DataFrame:
    return output.write(
        "user_features", features.user_features(training), schemas.USER_FEATURES
    )


def publish_predictions(
    output: JobOutput, predictions: DataFrame, single_file: bool
) -> DataFrame:
    """Write predictions as CSV in request order, and return them with their ``row_id``."""
    path = output.path(get_predictions_name(single_file))
    return write_predictions(predictions, path, single_file=single_file)


def get_predictions_name(single_file: bool) -> str:
    return "predictions.csv" if single_file else "prediction_parts"
