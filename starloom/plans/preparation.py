"""Jobs that clean ratings, create training and holdout splits, and build features."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import blocks, cleaning, features, holdout
from starloom.operators.profiling import union_table_reports, compute_control_totals
from starloom.plans import steps
from starloom.schemas import LINE_ORDER, RATING_KEY
from starloom.session import run_concurrently, small_tasks
from starloom.sources.dataset import open_dataset
from starloom.sources.lines import PROBE_LISTS
from starloom.sources.readers import read_rating_blocks, read_ratings_csv
from starloom.sources.tables import JobOutput, has_table
from starloom.sources.workspace import materialize, store_ratings


def clean_ratings(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Cast, validate and deduplicate a flat rating log, and write it to ``ratings_full``.

    ``source`` is a directory with the table ``raw_ratings``, or CSV files with headers. If several
    valid ratings share a movie, user and date, the first in source order is kept.
    """
    if has_table(spark, source, "raw_ratings"):
        raw_ratings = open_dataset(spark, source).raw_ratings
        order_cols = ["seq"]
    else:
        raw_ratings = materialize(read_ratings_csv(spark, source))
        order_cols = LINE_ORDER
    return steps.publish_clean_ratings(
        JobOutput(spark, out_dir), raw_ratings, order_cols
    )


def build_training_split(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Build ``ratings_train_no_probe`` from a directory of rating logs and holdout lists.

    All ratings of a holdout pair are excluded, on any date. Malformed holdout lines are skipped.
    """
    output = JobOutput(spark, out_dir)
    ratings, probe_pairs = run_concurrently(
        spark,
        lambda: store_ratings(
            cleaning.clean_ratings(read_rating_blocks(spark, source))
        ),
        lambda: steps.skip_malformed_lines(
            output, PROBE_LISTS.read(spark, source), blocks.PROBE
        ),
    )
    return steps.publish_training(output, ratings, probe_pairs)


def label_probe_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Join the actual rating and date to each holdout pair and write ``probe_ratings``.

    Duplicate, ambiguous and unmatched pairs are quarantined. With ``strict``, they raise an error,
    as does any pair rated on multiple dates.
    """
    dataset = open_dataset(spark, data_dir)
    output = JobOutput(spark, out_dir)
    return steps.publish_probe_ratings(
        output, dataset.probe_pairs, dataset.ratings, strict
    )


def mark_probe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every clean rating as holdout or training."""
    dataset = open_dataset(spark, data_dir)
    return holdout.mark_probe(dataset.ratings, dataset.probe_pairs)


def build_recent_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, one_in: int = 5
) -> DataFrame:
    """Build a holdout list from the most recently rated ``1 / one_in`` of each user's movies.

    Writes block-format text files to ``recent_holdout``; read them with ``recent_holdout/part-*``.
    """
    ratings = open_dataset(spark, data_dir).stored_ratings
    with small_tasks(ratings):
        probe_pairs = materialize(holdout.select_recent_pairs(ratings, one_in))
    # Disable the per-file record limit: splitting a block leaves the next file without its header.
    writer = blocks.render_probe_blocks(probe_pairs).write.option(
        "maxRecordsPerFile", 0
    )
    writer.mode("overwrite").text(JobOutput(spark, out_dir).path("recent_holdout"))
    return probe_pairs


def sample_user_histories(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 123
) -> DataFrame:
    """Return a deterministic sample of users with all their ratings, for quick experiments."""
    dataset = open_dataset(spark, data_dir)
    ratings = holdout.sample_users(dataset.ratings, fraction, seed)
    probe_pairs = holdout.sample_users(dataset.probe_pairs, fraction, seed)
    return holdout.mark_probe(ratings, probe_pairs).select(
        *RATING_KEY, "rating", "is_probe"
    )


def build_movie_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``movie_features``: each movie's statistics over its training ratings."""
    training = open_dataset(spark, data_dir).training
    return steps.publish_movie_features(JobOutput(spark, out_dir), training)


def build_user_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``user_features``: each user's statistics and activity period over training ratings."""
    training = open_dataset(spark, data_dir).training
    return steps.publish_user_features(JobOutput(spark, out_dir), training)


def build_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write both feature tables from one materialized training set and return control totals."""
    output = JobOutput(spark, out_dir)
    training = open_dataset(spark, data_dir).split.training
    movie_features, user_features = run_concurrently(
        spark,
        lambda: steps.publish_movie_features(output, training),
        lambda: steps.publish_user_features(output, training),
    )
    return union_table_reports(
        {
            "movie_features": compute_control_totals(movie_features),
            "user_features": compute_control_totals(user_features),
        }
    )


def enrich_qualifying_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join movie statistics, user statistics and the catalog to each prediction request."""
    dataset = open_dataset(spark, data_dir)
    return features.enrich_requests(
        dataset.requests, dataset.split.training, dataset.movies
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add statistics to each rating using only earlier dates, to prevent data leakage."""
    return features.with_point_in_time_stats(
        open_dataset(spark, data_dir).stored_ratings
    )


def user_normalized_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize training ratings by each user's mean and standard deviation."""
    return features.normalize_by_user(open_dataset(spark, data_dir).split.training)
