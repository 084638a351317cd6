"""Sessionization of user messages. A gap longer than ``gap_minutes`` ends a session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import floor_div
from starloom.operators.skew import attach
from starloom.sources.workspace import materialize

SESSION_KEY = ["user_id", "session_start"]

_MICROS_PER_MINUTE = 60_000_000


def sessionize(messages: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate valid feed messages into one row per session.

    Messages are bucketed into time slots as long as the gap. Messages in the same slot always share
    a session, so the window that detects session boundaries runs over slots. Its size is therefore
    bounded by elapsed time, even for a user with a very high message volume.
    """
    gap_micros = gap_minutes * _MICROS_PER_MINUTE
    received_micros = F.unix_micros("received_at")
    bucketed = messages.withColumn("slot", floor_div(received_micros, gap_micros))
    slots = bucketed.groupBy("user_id", "slot").agg(
        F.min(received_micros).alias("first"), F.max(received_micros).alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = F.col("first") - F.lag("last").over(user_window) <= gap_micros
    boundaries = slots.withColumn(
        "opens_at", F.when(is_same_session, None).otherwise(F.col("first"))
    )
    start = F.timestamp_micros(F.max("opens_at").over(user_window)).alias(
        "session_start"
    )
    return (
        attach(
            bucketed,
            {("user_id", "slot"): boundaries.select("user_id", "slot", start)},
            "inner",
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("received_at").alias("session_end"),
            F.count("*").alias("n_ratings"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def compute_session_updates(
    sessions: DataFrame, new_messages: DataFrame, history: DataFrame, gap_minutes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sessions to upsert for ``new_messages``, and the keys of superseded sessions.

    ``history`` contains all messages, including the new ones. For each user, only the time range
    that the new messages can affect is sessionized again.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    since, until = F.col("since"), F.col("until")

    def compute_time_bounds(intervals: DataFrame) -> DataFrame:
        grouped = intervals.toDF("user_id", "since", "until").groupBy("user_id")
        return grouped.agg(F.min(since).alias("since"), F.max(until).alias("until"))

    batch_bounds = compute_time_bounds(
        new_messages.select("user_id", "received_at", "received_at")
    )
    is_within_gap = (F.col("session_end") >= since - gap) & (
        F.col("session_start") <= until + gap
    )
    # The optimizer can push a semi join down to the scans, but not an inner join.
    candidates = sessions.join(batch_bounds, "user_id", "left_semi").join(
        batch_bounds, "user_id"
    )
    affected_sessions = materialize(
        candidates.filter(is_within_gap).select(*SESSION_KEY, "session_end")
    )
    affected_bounds = materialize(
        compute_time_bounds(batch_bounds.union(affected_sessions))
    )

    # A literal lower bound lets the scan skip files that contain only older messages.
    min_micros = affected_bounds.agg(F.unix_micros(F.min(since))).first()[0]
    recent = history.filter(
        F.col("received_at") >= F.timestamp_micros(F.lit(min_micros).cast("bigint"))
    )
    affected_messages = attach(recent, {"user_id": affected_bounds}, "inner")
    affected_messages = materialize(
        affected_messages.filter(F.col("received_at").between(since, until))
    )
    upserts = materialize(sessionize(affected_messages, gap_minutes))
    return upserts, affected_sessions.select(*SESSION_KEY).join(
        upserts, SESSION_KEY, "left_anti"
    )
