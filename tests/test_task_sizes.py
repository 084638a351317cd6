"""Test that task count scales with input size while task size stays bounded."""

import pytest

from starloom import session
from starloom.session import get_max_tasks, small_tasks
from starloom.sources.workspace import materialize
from tests.support import Stopped, settings

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_scan_and_shuffle_task_counts_scale_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(session, "BYTES_PER_SMALL_TASK", 4096)

    def get_task_counts(n_rows):
        df = materialize(
            spark.range(n_rows, numPartitions=1).selectExpr("xxhash64(id) AS id")
        )
        with small_tasks(df):
            return df.rdd.getNumPartitions(), get_max_tasks(spark)

    assert get_task_counts(400_000) == pytest.approx(
        [4 * n for n in get_task_counts(100_000)], rel=0.05
    )


def test_last_overlapping_context_restores_config_even_on_failure(spark):
    original_conf = spark.conf.getAll
    first_context = small_tasks(spark.range(10**9))
    first_context.__enter__()
    with pytest.raises(Stopped), small_tasks(spark.range(10**10)):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(
            session.BYTES_PER_SMALL_TASK
        )
        raise Stopped
    assert spark.conf.getAll == original_conf


def test_preserves_stricter_partition_size_limit(spark):
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "1m"}), small_tasks(spark.range(1)):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1m"
