"""Data quality, profiling and audit jobs."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import audits, catalog, checks, cleaning, handover, profiling
from starloom.operators.holdout import mark_probe
from starloom.plans.end_to_end import PREPARED_TABLES, prepare_dataset
from starloom.schemas import PAIR_KEY, STARS
from starloom.sources.dataset import PreparedDataset, open_dataset
from starloom.sources.lines import PREDICTION_FILES, RATING_LOGS
from starloom.sources.tables import JobOutput, has_table
from starloom.sources.workspace import materialize, store_ratings


def data_quality_checks(
    spark: SparkSession,
    data_dir: str,
    publish_to: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Run null, range, uniqueness, completeness and presence checks and return a single report.

    If ``publish_to`` is set, the cleaned ratings are written there as ``ratings_full``. With
    ``enforce``, any violation raises before the write, listing each failed check and its count.
    """
    dataset = open_dataset(spark, data_dir)
    rating_log = dataset.rating_log
    ratings = dataset.stored_ratings
    probe_pairs = dataset.probe_pairs
    report = checks.combine(
        checks.check_not_null(rating_log, rating_log.columns, "ratings_not_null"),
        checks.check_range(
            rating_log, "rating", STARS[0], STARS[-1], "rating_in_range"
        ),
        checks.check_one_to_one(
            ratings,
            probe_pairs,
            PAIR_KEY,
            ("rating_pairs_unique", "probe_pairs_unique"),
        ),
        checks.check_all_matched(probe_pairs, ratings, "probe_all_matched"),
        checks.check_any_present(dataset.movies, "year", "any_year_present"),
    )
    if enforce:
        report = materialize(report)
        checks.enforce(report)
    if publish_to:
        JobOutput(spark, publish_to).write("ratings_full", ratings)
    return report


def audit_prepared_tables(
    spark: SparkSession, source: str, out_dir: str | None = None, enforce: bool = False
) -> DataFrame:
    """Audit the eight prepared tables for nulls, ranges, duplicate keys, leakage and stale features.

    ``source`` is a directory of prepared tables, which is not modified, or of raw text files, which
    are first prepared into ``out_dir``. With ``enforce``, raise an error listing any failed checks.
    """
    output = JobOutput(spark, out_dir)
    if not has_table(spark, source, "ratings_full") and any(
        RATING_LOGS.files(spark, source)
    ):
        prepare_dataset(spark, source, output.folder)
        source = output.folder
    if missing := [
        name for name in PREPARED_TABLES if not has_table(spark, source, name)
    ]:
        raise FileNotFoundError(
            f"{source} lacks the prepared tables {', '.join(missing)}"
        )
    tables = {
        name: PreparedDataset(spark, source).table(name) for name in PREPARED_TABLES
    }

    table_stats = {name: {"rows": 0, "nulls": {}} for name in tables}
    null_report = profiling.union_table_reports(
        {name: profiling.count_nulls(df) for name, df in tables.items()}
    )
    for row in null_report.collect():
        table_stats[row.table_name]["rows"] = row.n_rows
        table_stats[row.table_name]["nulls"][row.column_name] = row.n_nulls
    output.report("audited_tables", **table_stats)

    report = materialize(handover.audit_tables(tables))
    if enforce:
        labelled_report = report.selectExpr(
            "concat(check_name, ' in ', table_name) check_name", "violations"
        )
        checks.enforce(labelled_report)
    return report


def verify_predictions_file(
    spark: SparkSession,
    data_dir: str,
    predictions: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Validate prediction files against the requested pairs: header, rows, order and finite values.

    ``predictions`` is a CSV file, glob pattern or directory, and defaults to ``data_dir``. With
    ``enforce``, raise if there is no non-empty file or if any file fails validation.
    """
    lines = PREDICTION_FILES.read(spark, predictions or data_dir)
    report = handover.verify_predictions(lines, open_dataset(spark, data_dir).requests)
    if enforce:
        if report.isEmpty():
            raise checks.DataQualityError("No predictions file has any lines")
        failed_files = report.filter("NOT passed")
        if failure := failed_files.orderBy("file_name").first():
            error_counts = [
                f"{col} ({failure[col]})"
                for col in handover.PREDICTION_ERROR_COLUMNS
                if failure[col]
            ]
            errors = ", ".join(
                ["wrong header"] * (not failure.header_ok) + error_counts
            )
            raise checks.DataQualityError(
                f"{failed_files.count()} file(s) fail; {failure[0]}: {errors}"
            )
    return report


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, users and movies remaining after each cleaning rule."""
    return cleaning.compute_cleaning_funnel(open_dataset(spark, data_dir).raw_ratings)


def rejected_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rows dropped by cleaning, with the reason and, for duplicates, the retained row."""
    dropped = cleaning.get_dropped_ratings(open_dataset(spark, data_dir).raw_ratings)
    return JobOutput(spark, out_dir).write("rejected_ratings", dropped)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the rating log and the rating feed."""
    tables = open_dataset(spark, data_dir).rating_inputs
    return profiling.union_table_reports(
        {name: profiling.count_nulls(df) for name, df in tables.items()}
    )


def profile_prepared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile counts, value ranges and nulls for the catalog, holdout pairs and requested pairs."""
    dataset = open_dataset(spark, data_dir)
    tables = {
        "qualifying_pairs": dataset.requests,
        "probe_pairs": dataset.probe_pairs,
        "movies": dataset.movies,
    }
    return profiling.union_table_reports(
        {name: profiling.profile_table(df) for name, df in tables.items()}
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the full, training and holdout sets by size, mean, dates and rating distribution."""
    dataset = open_dataset(spark, data_dir)
    return profiling.summarize_split(mark_probe(dataset.ratings, dataset.probe_pairs))


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holdout and requested pairs that are cold-start or appear in the training set."""
    dataset = open_dataset(spark, data_dir)
    tables = {"probe_pairs": dataset.probe_pairs, "qualifying_pairs": dataset.requests}
    return profiling.compute_cold_start_coverage(tables, dataset.split.training)


def rerated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-movie pairs rated on multiple dates, which fail the one-to-one holdout check."""
    dataset = open_dataset(spark, data_dir)
    flagged = mark_probe(
        audits.find_rerated_pairs(dataset.ratings), dataset.probe_pairs
    )
    return store_ratings(flagged.withColumnRenamed("is_probe", "in_probe"))


def catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate and unrated catalog entries, and ratings dated before release."""
    dataset = open_dataset(spark, data_dir)
    return catalog.reconcile_catalog(dataset.ratings, dataset.movies)


def suspicious_raters(
    spark: SparkSession, data_dir: str, constant_from: int = 20, bulk_from: int = 30
) -> DataFrame:
    """Find accounts that could bias a model by rating in bulk or always giving the same rating."""
    return audits.find_suspicious_raters(
        open_dataset(spark, data_dir).ratings, constant_from, bulk_from
    )


def movie_rating_bursts(
    spark: SparkSession, data_dir: str, min_ratings: int = 10, lookback_days: int = 28
) -> DataFrame:
    """Find days on which a movie received more ratings than in the entire lookback window."""
    return audits.find_rating_bursts(
        open_dataset(spark, data_dir).ratings, min_ratings, lookback_days
    )
