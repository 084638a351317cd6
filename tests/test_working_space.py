"""Test that model jobs keep intermediate data small and delete it once it is no longer needed."""

import time
from collections import defaultdict
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from starloom.models.factors import FactorModel
from starloom.operators.shares import materialize_in_shards
from starloom.session import estimate_size_in_bytes, input_bytes
from starloom.sources.workspace import materialize
from tests.support import TABLE_SCHEMAS, sql, collect_sorted_rows, write_tables
from tests.test_disk_use import SMALL_ALS_SETTINGS, force_three_batches

SPLIT_COLUMNS = ("movie_id", "user_id", "rating", "date", "is_probe")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    ratings = (
        np.random.default_rng(0).integers((0, 0, 1), (30, 60, 6), (600, 3)).tolist()
    )
    tables = {
        "raw_ratings": [
            (n, *row, f"2020-1-{1 + n % 28}") for n, row in enumerate(ratings)
        ],
        "probe_pairs": [row[:2] for row in ratings[::6]],
        "qualifying_pairs": [(n, n % 33, n, date(2021, 1, 1)) for n in range(70)],
    }
    return write_tables(
        tmp_path_factory.mktemp("data"), **dict.fromkeys(TABLE_SCHEMAS, []) | tables
    )


@pytest.fixture
def written(monkeypatch):
    """Record the output directory of each Parquet write and return a lookup by column set."""
    paths_by_columns = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        paths_by_columns[frozenset(writer._df.columns)].append(
            Path(urlparse(path).path)
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return lambda *columns: paths_by_columns[frozenset(columns)]


def test_sharded_tables_are_smaller_and_input_bytes_adjusts_for_compression(
    spark, monkeypatch
):
    id_exprs = (
        "id DIV 20000 AS movie_id",
        "id * 50 + pmod(xxhash64(id), 50) AS user_id",
    )
    unsharded_df = materialize(
        spark.range(200_000, numPartitions=2).selectExpr(*id_exprs)
    )
    force_three_batches(monkeypatch)
    sharded_df = materialize_in_shards(lambda shard: shard, "user_id", unsharded_df)
    assert sharded_df.toArrow().sort_by("user_id") == unsharded_df.toArrow().sort_by(
        "user_id"
    )
    assert estimate_size_in_bytes(sharded_df) < estimate_size_in_bytes(unsharded_df) / 2
    assert input_bytes(sharded_df) == 2 * estimate_size_in_bytes(sharded_df)
    assert input_bytes(unsharded_df) == estimate_size_in_bytes(unsharded_df)


def test_saved_user_factors_are_compressed_losslessly(spark, out_dir):
    factors_expr = (
        "transform(sequence(1, 30), n -> float(greatest(xxhash64(id, n) / 1e19, 0)))"
    )
    columns = ("id AS user_id", "1 + id % 9 AS n_ratings", f"{factors_expr} AS factors")
    users_df = materialize(spark.range(20_000, numPartitions=1).selectExpr(*columns))
    movies_df = users_df.limit(3).withColumnRenamed("user_id", "movie_id")
    FactorModel(users_df, movies_df, SMALL_ALS_SETTINGS, 3.0, 1).save(out_dir)
    loaded_df = FactorModel.load(spark, out_dir).users
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(users_df)
    assert estimate_size_in_bytes(loaded_df) < 0.9 * estimate_size_in_bytes(users_df)


def all_folders_removed(folders):
    return bool(folders) and not any(folder.exists() for folder in folders)
