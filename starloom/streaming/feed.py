"""Streaming jobs that consume the rating feed.

Messages can be duplicated, out of order and arbitrarily late. Late data is never dropped, so
there are no watermarks, and the final tables do not depend on micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators import cleaning, monitoring
from starloom.operators.features import (
    compute_activity,
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from starloom.operators.holdout import remove_probe
from starloom.operators.merging import new_ratings
from starloom.operators.sessions import SESSION_KEY, compute_session_updates, sessionize
from starloom.schemas import RATING_KEY
from starloom.sources.dataset import open_dataset
from starloom.sources.history import RatingHistory
from starloom.sources.workspace import materialize
from starloom.streaming.runner import TriggerSettings, StreamJob, dedupe_stream


def stream_clean_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Validate and deduplicate incoming ratings into the ``clean_feed`` table.

    Among duplicates, the lowest ``feed_id`` is kept even if it arrives last. Invalid messages are
    written to ``invalid_messages`` with a rejection reason.
    """
    job = StreamJob(spark, out_dir, pace)
    feed = _read_feed(job, data_dir)
    deduped_df = _get_first_valid_messages(feed).select(
        *RATING_KEY, "rating", "feed_id", "received_at"
    )
    invalid_df = dedupe_stream(cleaning.get_invalid_ratings(feed), "feed_id")
    job.run(
        job.to_keyed_table(deduped_df, "clean_feed", RATING_KEY),
        job.to_growing_table(invalid_df, "invalid_messages"),
    )
    return job.versioned("clean_feed", schema=deduped_df.schema).read()


def stream_movie_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Incrementally update ``movie_features`` from the rating feed.

    The table is seeded from the training ratings. ``added_ratings`` tracks the ratings applied from
    the feed, so that one can be retracted when a lower ``feed_id`` supersedes it. Only the first
    run reads the rating log, and each micro-batch looks up only the months it covers.
    """
    job = StreamJob(spark, out_dir, pace)
    dataset = open_dataset(spark, data_dir)
    history = RatingHistory(job, lambda: dataset.training)
    features_table = job.versioned("movie_features", ["movie_id"])
    features_table.seed(
        lambda: merge_partial_aggregates(
            "movie_id", compute_partial_aggregates(history.ratings, "movie_id")
        )
    )
    added_ratings_table = job.versioned("added_ratings", RATING_KEY, schemas.RATINGS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = new_ratings(batch_df, history.around(batch_df))
        training_df = materialize(remove_probe(new_df, dataset.probe_pairs))
        # Commit the features first: a replay needs the pre-batch state of ``added_ratings``.
        if not features_table.has_batch(batch_id):
            batch_aggregates = compute_partial_aggregates(training_df, "movie_id")
            superseded_df = added_ratings_table.read().join(
                training_df, RATING_KEY, "left_semi"
            )
            affected_df = features_table.read().join(
                batch_aggregates, "movie_id", "left_semi"
            )
            merged_df = merge_partial_aggregates(
                "movie_id",
                affected_df,
                batch_aggregates,
                compute_partial_aggregates(superseded_df, "movie_id", -1),
            )
            features_table.commit(merged_df, batch=batch_id)
        added_ratings_table.commit(training_df, batch=batch_id)

    deduped_df = _get_first_valid_messages(_read_feed(job, data_dir)).select(
        *schemas.RATINGS.names
    )
    job.run(job.to_handler(deduped_df, "movie_features", process_batch))
    return features_table.read().select(*schemas.MOVIE_FEATURES.names)


def stream_daily_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    max_delay_days: int = 7,
) -> DataFrame:
    """Maintain ``daily_ratings``, the totals per rating date.

    Messages received before that date, or more than ``max_delay_days`` after it, are counted
    separately and copied to ``untimely_messages``.
    """
    job = StreamJob(spark, out_dir, pace)
    messages = monitoring.with_arrival_status(
        _read_valid_messages(job, data_dir), max_delay_days
    )
    daily_table = job.versioned("daily_ratings", ["date"], schemas.DAILY_RATINGS)
    untimely_table = job.versioned("untimely_messages")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not untimely_table.has_batch(batch_id):
            untimely_table.commit(
                batch_df.filter(F.col("timing") != "on_time"), batch=batch_id
            )
        if not daily_table.has_batch(batch_id):
            daily_table.commit(
                monitoring.compute_daily_total_updates(daily_table.read(), batch_df),
                batch=batch_id,
            )

    job.run(job.to_handler(messages, "daily_ratings", process_batch))
    return daily_table.read().drop("total")


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    size: int = 10,
    window_days: int = 7,
) -> DataFrame:
    """Maintain ``trending_movies``, the most-rated movies in each sliding window."""
    job = StreamJob(spark, out_dir, pace)
    # Store counts per day, so a message updates one row instead of one per overlapping window.
    daily_table = job.versioned(
        "movie_days", monitoring.MOVIE_DAY_KEY, schemas.MOVIE_DAYS
    )
    trending_table = job.versioned(
        "trending_movies", ["window_start", "list_rank"], schemas.TRENDING
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(monitoring.movie_days(batch_df))
        if not daily_table.has_batch(batch_id):
            daily_table.commit(
                monitoring.add_stored_totals(
                    daily_table.read(), batch_totals, monitoring.MOVIE_DAY_KEY
                ),
                batch=batch_id,
            )
        updates = monitoring.compute_trending_updates(
            trending_table.read(), batch_totals, daily_table.read(), window_days, size
        )
        trending_table.commit(updates, batch=batch_id)

    job.run(
        job.to_handler(
            _read_valid_messages(job, data_dir), "trending_movies", process_batch
        )
    )
    return trending_table.read()


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize the feed into ``user_sessions``. A late message can merge two sessions."""
    job = StreamJob(spark, out_dir, pace)
    messages = _read_valid_messages(job, data_dir)
    history_table = job.versioned("session_messages")
    sessions_table = job.versioned("user_sessions", SESSION_KEY, schemas.SESSIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not history_table.has_batch(batch_id):
            history_table.commit(batch_df, batch=batch_id)
        if sessions_table.version:
            updates = compute_session_updates(
                sessions_table.read(), batch_df, history_table.read(), gap_minutes
            )
            sessions_table.commit(*updates, batch=batch_id)
        else:
            sessions_table.commit(sessionize(batch_df, gap_minutes), batch=batch_id)

    job.run(job.to_handler(messages, "user_sessions", process_batch))
    return sessions_table.read()


def stream_rating_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain ``rating_drift``, the daily drift of ratings from the training statistics.

    The statistics are computed once, on the first run. A rising error or cold-start count
    indicates that the model needs retraining.
    """
    job = StreamJob(spark, out_dir, pace)
    totals_table = job.versioned("training_totals")
    totals_table.seed(lambda: compute_activity(open_dataset(spark, data_dir).training))
    monitor = monitoring.DriftMonitor(totals_table.read())
    drift_table = job.versioned("rating_drift", ["received_date"], schemas.DRIFT)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not drift_table.has_batch(batch_id):
            drift_table.commit(
                monitor.revise(drift_table.read(), batch_df), batch=batch_id
            )

    job.run(
        job.to_handler(
            _read_valid_messages(job, data_dir), "rating_drift", process_batch
        )
    )
    return drift_table.read()


def _read_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return job.read_stream(data_dir, "rating_feed", schemas.RATING_FEED)


def _read_valid_messages(job: StreamJob, data_dir: str) -> DataFrame:
    """Read the valid messages, deduplicated by ``feed_id``."""
    return dedupe_stream(
        cleaning.get_valid_ratings(_read_feed(job, data_dir)), "feed_id"
    )


def _get_first_valid_messages(feed: DataFrame) -> DataFrame:
    """Return the valid message with the lowest ``feed_id`` so far per movie, user and date."""
    return cleaning.dedupe_ratings(cleaning.get_valid_ratings(feed), ["feed_id"])
