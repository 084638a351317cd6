"""Incremental jobs that apply new ratings to stored tables.

The first run in an ``out_dir`` seeds the table from the clean ratings. Every run then commits only
the changes from the feed, so reruns are idempotent and an aborted run leaves the table unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import checks
from starloom.operators.cleaning import count_rows_by_stage
from starloom.operators.features import (
    to_user_features,
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from starloom.operators.holdout import remove_probe
from starloom.operators.merging import latest_per_pair, new_ratings, newer_ratings
from starloom.operators.profiling import count_by_value, collect_metrics
from starloom.schemas import PAIR_KEY, USER_FEATURES
from starloom.session import run_concurrently
from starloom.sources.dataset import open_dataset
from starloom.sources.history import RatingHistory
from starloom.sources.tables import JobOutput
from starloom.sources.workspace import materialize


def merge_new_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run an insert-only merge of the feed into the ``ratings`` table, skipping duplicates."""
    dataset = open_dataset(spark, data_dir)
    output = JobOutput(spark, out_dir)
    table = output.versioned("ratings")
    _, incoming, feed_counts = run_concurrently(
        spark,
        lambda: table.seed(
            lambda: dataset.ratings.withColumn("origin", F.lit("stored"))
        ),
        lambda: dataset.clean_feed,
        lambda: collect_metrics(count_rows_by_stage(dataset.feed)),
    )
    version_before = table.version
    table.commit(
        new_ratings(incoming, table.read()).withColumn("origin", F.lit("feed"))
    )
    n_distinct = incoming.count()
    n_inserted = table.appended_since(version_before).count()
    output.report(
        "merge_new_ratings",
        inserted=n_inserted,
        already_present=n_distinct - n_inserted,
        repeated_in_feed=feed_counts["valid_date"] - n_distinct,
        invalid=feed_counts["input"] - feed_counts["valid_date"],
    )
    return table.read()


def upsert_current_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``current_ratings``, which holds the latest rating per user and movie.

    The result marks each pair as ``inserted``, ``updated`` or ``kept`` by this run.
    """
    dataset = open_dataset(spark, data_dir)
    output = JobOutput(spark, out_dir)
    table = output.versioned("current_ratings", PAIR_KEY)
    _, incoming = run_concurrently(
        spark,
        lambda: table.seed(
            lambda: _require_unique_pairs(latest_per_pair(dataset.ratings))
        ),
        lambda: dataset.clean_feed,
    )
    changes = _require_unique_pairs(newer_ratings(incoming, table.read()))
    table.commit(changes.drop("outcome"))
    output.report("upsert_current_ratings", **count_by_value(changes, "outcome"))
    outcomes = changes.select(*PAIR_KEY, "outcome")
    return table.read().join(outcomes, PAIR_KEY, "left").fillna("kept", ["outcome"])


def refresh_user_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``user_features`` from the feed, matching a full rebuild.

    New training ratings are first appended to ``added_ratings``. The feature table records the last
    version it processed, so each rating is counted exactly once even if a run is interrupted. Only
    the first run reads the rating log. Later runs read only the months present in the feed.
    """
    dataset = open_dataset(spark, data_dir)
    output = JobOutput(spark, out_dir)
    history, incoming = run_concurrently(
        spark,
        lambda: RatingHistory(output, lambda: dataset.training),
        lambda: dataset.clean_feed,
    )

    def compute_features(*aggs: DataFrame) -> DataFrame:
        return to_user_features(
            merge_partial_aggregates("user_id", *aggs, also_sum=("n_added",))
        )

    initial_aggs = compute_partial_aggregates(history.ratings, "user_id").withColumn(
        "n_added", F.lit(0)
    )
    features = output.versioned("user_features", ["user_id"]).seed(
        lambda: compute_features(initial_aggs)
    )

    added_ratings = output.versioned("added_ratings", schema=incoming.schema)
    existing_ratings = history.around(incoming).unionByName(added_ratings.read())
    added_ratings.commit(
        remove_probe(new_ratings(incoming, existing_ratings), dataset.probe_pairs)
    )

    pending = added_ratings.appended_since(features.notes.get("added_version", 0))
    delta_aggs = merge_partial_aggregates(
        "user_id", compute_partial_aggregates(pending, "user_id")
    )
    delta_aggs = delta_aggs.withColumn("n_added", F.col("n_ratings"))
    affected_users = features.read().join(delta_aggs, "user_id", "left_semi")
    features.commit(
        compute_features(affected_users, delta_aggs),
        added_version=added_ratings.version,
    )
    return features.read().select(*USER_FEATURES.names, "n_added")


def _require_unique_pairs(df: DataFrame) -> DataFrame:
    """Validate key uniqueness before a commit. Commits upsert by key, so the table stays unique."""
    materialized = materialize(df)
    checks.enforce(checks.check_unique(materialized, PAIR_KEY, "current_pairs_unique"))
    return materialized
