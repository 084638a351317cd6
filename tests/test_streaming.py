"""Streaming jobs must match batch results across micro-batches, crashes and late-arriving files."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.cli import discover_jobs
from starloom.models.factors import FactorModel, predict_qualifying
from starloom.sources.readers import read_rating_blocks
from starloom.sources.versioned import VersionedTable
from starloom.streaming.feed import (
    stream_clean_ratings,
    stream_daily_ratings,
    stream_user_sessions,
)
from starloom.streaming.rating_files import stream_rating_files
from starloom.streaming.runner import TriggerSettings
from tests.deliveries import RATING_FILES
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    TABLE_SCHEMAS,
    create_arrow_table,
    as_if_large,
    assert_same_rows,
    read_report,
    sql,
    stop_at_commit,
    collect_sorted_rows,
    write_files,
    write_tables,
)

# (job, output table) pairs. A crash is injected right after the table commit, before the
# micro-batch is marked complete, so the micro-batch is replayed on restart.
CRASH_POINTS = [
    ("stream_clean_ratings", "clean_feed"),
    ("stream_daily_ratings", "daily_ratings"),
    ("stream_daily_ratings", "untimely_messages"),
    ("stream_movie_features", "movie_features"),
    ("stream_movie_features", "added_ratings"),
    ("stream_rating_drift", "rating_drift"),
    ("stream_rating_files", "flat_ratings"),
    ("stream_rating_files", "skipped_rating_lines"),
    ("stream_trending_movies", "movie_days"),
    ("stream_trending_movies", "trending_movies"),
    ("stream_user_sessions", "session_messages"),
    ("stream_user_sessions", "user_sessions"),
]
SCORING_CRASH_POINT = ("stream_score_requests", "scored_requests")


def write_stream_input(input_dir, table_name, file_index, rows):
    temp_path = Path(input_dir, f"{table_name}.parquet", "_arriving")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, TABLE_SCHEMAS[table_name]), temp_path)
    os.utime(temp_path, (1e9 + file_index, 1e9 + file_index))
    temp_path.rename(temp_path.with_name(f"part-{file_index}.parquet"))


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Run each job on two files, inject a crash, then restart it with a third file.

    Returns a dict mapping each crash point's table to a future of (output directory, result).
    """
    root = tmp_path_factory.mktemp("streams")
    static_tables = generate_edge_case_tables()
    streaming_tables = {
        name: static_tables.pop(name) for name in ("rating_feed", "qualifying_pairs")
    }
    streaming_tables["rating_lines"] = sorted(static_tables.pop("rating_lines"))

    def write_chunk(input_dir, index):
        for name, rows in streaming_tables.items():
            chunk_size = len(rows) // 3 + 1
            write_stream_input(
                input_dir,
                name,
                index,
                rows[index * chunk_size : (index + 1) * chunk_size],
            )

    def crash_and_restart(job_name, table):
        input_dir = write_tables(root / table / "in", **static_tables)
        out_dir = str(root / table / "out")
        write_chunk(input_dir, 0)
        write_chunk(input_dir, 1)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            discover_jobs()[job_name](
                spark, input_dir, out_dir, pace=TriggerSettings(files_per_batch=1)
            )
        write_chunk(input_dir, 2)
        # Corrupt the raw ratings to verify that a restart does not read them again.
        write_files(input_dir, {"raw_ratings.parquet": "spoilt"})
        return (
            out_dir,
            discover_jobs()[job_name](
                spark, input_dir, out_dir, pace=TriggerSettings(files_per_batch=1)
            ).toArrow(),
        )

    crash_points = [SCORING_CRASH_POINT, *CRASH_POINTS]
    crash_injector = stop_at_commit(
        2, *[root / table / "out" / table for _, table in crash_points], after=True
    )
    with as_if_large(spark), crash_injector, ThreadPoolExecutor(max_workers=6) as pool:
        return {
            table: pool.submit(crash_and_restart, job_name, table)
            for job_name, table in crash_points
        }


def test_streamed_scores_equal_batch_scores(spark, interrupted, odd_dir):
    out_dir, streamed_scores = interrupted["scored_requests"].result()
    requests = spark.read.parquet(f"{odd_dir}/qualifying_pairs.parquet")
    batch_scores = predict_qualifying(
        FactorModel.load(spark, f"{out_dir}/model"), requests
    )
    assert_same_rows(
        streamed_scores, batch_scores.select(*streamed_scores.column_names).toArrow()
    )


@pytest.mark.parametrize(
    ("table", "side_table", "expected"),
    [
        (
            "clean_feed",
            "invalid_messages",
            "rating_feed ANTI JOIN messages USING (feed_id)",
        ),
        (
            "daily_ratings",
            "untimely_messages",
            "messages WHERE received_date - date NOT BETWEEN 0 AND 7",
        ),
    ],
)
def test_side_tables_contain_each_message_exactly_once(
    spark, interrupted, odd_dir, table, side_table, expected
):
    out_dir, _ = interrupted[table].result()
    actual = collect_sorted_rows(
        VersionedTable(spark, f"{out_dir}/{side_table}").read(), "feed_id"
    )
    expected_ids = sql(odd_dir, f"SELECT DISTINCT feed_id FROM {expected}").feed_id
    assert actual == [(feed_id,) for feed_id in sorted(expected_ids)]


def test_skipped_lines_are_counted_once(interrupted, odd_dir):
    out_dir, _ = interrupted["skipped_rating_lines"].result()
    reasons = sql(
        odd_dir, "SELECT reason FROM parsed_lines WHERE layout = 'rating'"
    ).reason
    assert (
        read_report(out_dir, "skipped_rating_lines") == reasons.value_counts().to_dict()
    )


def test_block_parser_state_persists_across_restarts(spark, tmp_path, out_dir):
    input_dir = str(tmp_path / "in")
    for name, content in RATING_FILES.items():
        write_files(input_dir, {name: content})
        streamed_df = stream_rating_files(spark, input_dir, out_dir)
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        read_rating_blocks(spark, input_dir), *streamed_df.columns
    )

    write_files(input_dir, {"combined_data_10.txt": "9:\n"})
    with pytest.raises(StreamingQueryException, match="out of name order"):
        stream_rating_files(spark, input_dir, out_dir)


@pytest.mark.parametrize(
    ("time_step", "files_per_batch"), [(0, 1), (0, 2), (-1, 1), (-1, 2)]
)
def test_files_are_processed_in_name_order_regardless_of_mtime(
    spark, tmp_path, out_dir, time_step, files_per_batch
):
    input_dir = str(tmp_path / "in put")
    trigger = TriggerSettings(files_per_batch)

    def write_rating_files(*file_numbers):
        for n in file_numbers:
            write_files(
                input_dir,
                {f"ratings_{n}.txt": f"{n},4,2020-01-01\nx\n{n}:\n9,3,2020-01-02"},
            )
            os.utime(Path(input_dir, f"ratings_{n}.txt"), (1e9 + time_step * n,) * 2)

    write_rating_files(1, 2, 3)
    with stop_at_commit(1, f"{out_dir}/flat_ratings"), pytest.raises(
        StreamingQueryException
    ):
        stream_rating_files(spark, input_dir, out_dir, trigger)
    write_rating_files(4, 5)
    streamed_df = stream_rating_files(spark, input_dir, out_dir, trigger)
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        read_rating_blocks(spark, input_dir), *streamed_df.columns
    )
    assert read_report(out_dir, "skipped_rating_lines") == {
        "orphan": 2,
        "field_count": 4,
    }


def test_late_message_merges_two_sessions(spark, tmp_path, out_dir):
    def create_message(minute):
        received_at = datetime(2022, 1, 1, tzinfo=timezone.utc) + timedelta(
            minutes=minute
        )
        return (minute, minute % 60, 1, 4, "2022-01-01", received_at)

    def collect_sessions():
        return collect_sorted_rows(
            stream_user_sessions(spark, str(tmp_path), out_dir), "n_ratings", "n_movies"
        )

    write_stream_input(
        tmp_path,
        "rating_feed",
        0,
        [create_message(0), create_message(60), create_message(91)],
    )
    assert collect_sessions() == [(1, 1)] * 3
    write_stream_input(
        tmp_path, "rating_feed", 1, [create_message(30), create_message(60)]
    )
    assert collect_sessions() == [(1, 1), (3, 2)]


def test_messages_are_deduplicated_within_and_across_batches(spark, tmp_path, out_dir):
    received_at = datetime(2022, 1, 1, tzinfo=timezone.utc)
    first, second = ((n, 1, n, 2 * n, "2022-01-01", received_at) for n in (1, 2))
    for file_index, rows in enumerate(
        [[first] * 5_000, [first, second, second], [second, first]]
    ):
        write_stream_input(tmp_path, "rating_feed", file_index, rows)
    daily_ratings = stream_daily_ratings(
        spark, str(tmp_path), out_dir, TriggerSettings(files_per_batch=1)
    )
    assert collect_sorted_rows(daily_ratings, "n_on_time", "mean_rating") == [(2, 3.0)]


def test_polling_job_ingests_new_files_while_running(spark, tmp_path, out_dir):
    received_at = datetime(2022, 1, 1, tzinfo=timezone.utc)

    def count_committed_rows():
        table = VersionedTable(spark, f"{out_dir}/clean_feed")
        return table.read().count() if table.version else 0

    write_stream_input(tmp_path, "rating_feed", 0, [])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_clean_ratings,
            spark,
            str(tmp_path),
            out_dir,
            TriggerSettings(poll_seconds=1),
        )
        try:
            for n in (1, 2):
                message = (n, n, 1, 4, "2022-1-1", received_at)
                write_stream_input(tmp_path, "rating_feed", n, [message])
                deadline = time.monotonic() + 90
                while count_committed_rows() < n:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 2
