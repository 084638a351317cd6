"""Steps must clean up their shuffle files and return the same rows when run in batches."""

import time
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.clustering import KMeans

from starloom import schemas
from starloom.models import segments
from starloom.models.als import AlsTrainer, train_als
from starloom.models.factors import FactorModel, score_pairs
from starloom.models.settings import AlsSettings
from starloom.operators import shares
from starloom.session import single_use_shuffles
from starloom.sources.dataset import open_dataset
from starloom.sources.tables import write_table
from starloom.sources.workspace import materialize
from tests.support import create_dataframe, collect_sorted_rows

SMALL_ALS_SETTINGS = AlsSettings(rank=4, max_iter=2, blocks=2)


@pytest.fixture(scope="module")
def ratings(spark):
    samples = (
        np.random.default_rng(0).integers((0, 0, 1), (40, 120, 6), (900, 3)).tolist()
    )
    rows = [(*row, date(2020, 1, 1 + n % 28)) for n, row in enumerate(samples)]
    return materialize(create_dataframe(spark, rows, schemas.RATINGS))


@pytest.fixture(scope="module")
def model(ratings):
    return train_als(ratings, SMALL_ALS_SETTINGS)


def force_three_batches(monkeypatch):
    """Force stored tables into three batches and return a list that records each write path."""
    paths = []

    def write_table_spy(df, path, **options):
        paths.append(path)
        return write_table(df, path, **options)

    monkeypatch.setattr(shares, "BYTES_PER_SHARE", 1)
    monkeypatch.setattr(shares, "MAX_SHARES", 3)
    monkeypatch.setattr(shares, "write_table", write_table_spy)
    return paths


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize("published", [False, True])
def test_table_write_cleans_up_shuffle_files(spark, out_dir, published):
    existing_files = list_shuffle_files(spark)
    shuffled_df = spark.range(1_000).repartition(3, "id")
    table = write_table(shuffled_df, out_dir) if published else materialize(shuffled_df)
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - existing_files
    assert table.count() == 1_000


def test_overlapping_writes_restore_session_config(spark):
    original_conf, first_context, second_context = spark.conf.getAll, *map(
        single_use_shuffles, (spark, spark)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


def test_success_marker_is_written_only_after_last_part(spark, out_dir):
    def build_part():
        marker_states.append(Path(out_dir, "_SUCCESS").exists())
        return spark.range(2)

    marker_states = []
    write_table(spark.range(9), out_dir)
    assert (
        shares.write_parts_sequentially(spark, [build_part] * 3, out_dir).count() == 6
    )
    assert marker_states == [True, False, False] and Path(out_dir, "_SUCCESS").exists()


def test_batched_als_initialization_matches_unbatched(ratings, model, monkeypatch):
    expected = collect_sorted_rows(model.users)
    batch_paths = force_three_batches(monkeypatch)
    monkeypatch.setattr(AlsTrainer, "_sums_are_lighter", lambda *_: True)
    actual = collect_sorted_rows(train_als(ratings, SMALL_ALS_SETTINGS).users)
    assert len(batch_paths) == 3
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert_allclose([row[2] for row in actual], [row[2] for row in expected], atol=1e-4)


@pytest.mark.parametrize("drop_cold", [False, True])
def test_batched_scoring_matches_unbatched(spark, model, drop_cold, monkeypatch):
    rows = [*((n % 45, n) for n in range(130)), (1, 1), (None, 2), (3, None)]
    pairs = create_dataframe(spark, rows, "movie_id int, user_id int")
    expected = collect_sorted_rows(score_pairs(model, pairs, drop_cold))
    batch_paths = force_three_batches(monkeypatch)
    assert collect_sorted_rows(score_pairs(model, pairs, drop_cold)) == expected
    assert len(batch_paths) == 3


def test_batched_cleaning_and_splitting_match_unbatched(spark, odd_dir, monkeypatch):
    def collect_tables():
        dataset = open_dataset(spark, odd_dir)
        return [
            collect_sorted_rows(table)
            for table in (*dataset.split, dataset.stored_ratings)
        ]

    expected = collect_tables()
    batch_paths = force_three_batches(monkeypatch)
    assert collect_tables() == expected
    assert len(batch_paths) == 6


def test_clustering_caches_vectors_in_memory_only(model, monkeypatch):
    storage_levels, original_fit = [], KMeans.fit

    def fit_spy(estimator, df):
        storage_levels.append((df.storageLevel.useMemory, df.storageLevel.useDisk))
        return original_fit(estimator, df)

    monkeypatch.setattr(KMeans, "fit", fit_spy)
    assert segments.fit_centroids(model, 3).shape == (3, SMALL_ALS_SETTINGS.rank)
    assert storage_levels == [(True, False)]


@pytest.fixture
def saved_models(monkeypatch):
    """Record the settings of every saved model and force sweep-based ALS training."""
    saved_settings = []
    original_save = FactorModel.save

    def save_spy(fitted_model, path):
        saved_settings.append(fitted_model.settings)
        return original_save(fitted_model, path)

    monkeypatch.setattr(FactorModel, "save", save_spy)
    monkeypatch.setattr(AlsTrainer, "_sums_are_lighter", lambda *_: True)
    return saved_settings


def assert_solved_in_batches(module, job, monkeypatch):
    solve_spy = Mock(wraps=module.solve_factors)
    expected = collect_sorted_rows(job())
    force_three_batches(monkeypatch)
    monkeypatch.setattr(module, "solve_factors", solve_spy)
    assert expected and collect_sorted_rows(job()) == expected
    assert solve_spy.call_count == 3
