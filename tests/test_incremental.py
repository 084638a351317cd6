"""Incremental merges must recover from interruptions and be idempotent."""

import re

import pytest

from starloom.plans import incremental
from starloom.sources.versioned import VersionedTable
from tests.support import (
    Stopped,
    assert_matches_reference_sql,
    assert_same_rows,
    read_report,
    stop_at_commit,
)


def test_merge_recovers_from_interruption_and_is_idempotent(spark, odd_dir, out_dir):
    with stop_at_commit(2, f"{out_dir}/ratings"), pytest.raises(Stopped):
        incremental.merge_new_ratings(spark, odd_dir, out_dir)
    previous_snapshot = VersionedTable(spark, f"{out_dir}/ratings").read()
    assert previous_snapshot.select("origin").distinct().collect() == [("stored",)]

    for expect_inserts in (True, False):
        merged = incremental.merge_new_ratings(spark, odd_dir, out_dir)
        assert_matches_reference_sql(merged.toArrow(), "merge_new_ratings", odd_dir)
        report = read_report(out_dir, "merge_new_ratings")
        assert (report["inserted"] > 0) == expect_inserts
        assert (
            sum(report.values())
            == spark.read.parquet(f"{odd_dir}/rating_feed.parquet").count()
        )


def test_upsert_recovers_from_interruption_and_is_idempotent(spark, odd_dir, out_dir):
    with stop_at_commit(2, f"{out_dir}/current_ratings"), pytest.raises(Stopped):
        incremental.upsert_current_ratings(spark, odd_dir, out_dir)
    first_result = incremental.upsert_current_ratings(spark, odd_dir, out_dir).toArrow()
    assert_matches_reference_sql(first_result, "upsert_current_ratings", odd_dir)

    rerun_result = incremental.upsert_current_ratings(spark, odd_dir, out_dir).toArrow()
    assert set(rerun_result["outcome"].to_pylist()) == {"kept"}
    assert_same_rows(rerun_result.drop("outcome"), first_result.drop("outcome"))
