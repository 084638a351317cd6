"""Steps must avoid redundant shuffles and must not shuffle unnecessarily wide rows."""

import re

from pyspark.sql.readwriter import DataFrameWriter

from starloom import schemas
from starloom.models import baselines
from starloom.models.regression import FeatureRegression
from starloom.operators import cooccurrence, similar_users
from starloom.sources.workspace import materialize
from tests.support import (
    create_dataframe,
    get_physical_plan,
    settings,
    collect_sorted_rows,
)


def test_small_buckets_are_shuffled_once_when_one_bucket_is_skewed(spark, monkeypatch):
    monkeypatch.setattr(similar_users, "USERS_PER_SLICE", 4)
    buckets_expr = "array(IF(id < 10, -1, id DIV 2)) AS buckets"
    columns = (
        "id AS user_id",
        "10L AS size",
        "array_repeat(0L, 4) AS sketch",
        buckets_expr,
    )
    signatures = materialize(spark.range(30).selectExpr(*columns))
    monkeypatch.setattr(similar_users, "materialize", lambda df: df)
    candidates = similar_users._find_candidate_pairs(signatures, 0.6)
    assert len(candidates.collect()) == 45 + 10
    assert "ReusedExchange [bucket" in get_physical_plan(candidates)


def test_shards_emit_fewer_partial_aggregates_than_input_ratings(spark):
    interactions = spark.range(3_000_000).selectExpr(
        "id % 200 AS movie_id", "id AS user_id"
    )
    num_shards = cooccurrence._assign_movie_bands(interactions, 1, 1_000).first().shards
    assert 1 < num_shards < 3_000_000 / 4 / cooccurrence.BAND_WIDTH**2


def test_weights_are_not_shuffled_for_unrated_neighbors(spark):
    rows = [(1, 8, 3), (2, 7, 5), (2, 8, 3), (3, 8, 1)]
    ratings = materialize(create_dataframe(spark, rows, schemas.RATINGS))
    neighbors_schema = "movie_id bigint, neighbor_id bigint, similarity double"
    neighbors = create_dataframe(spark, [(1, 2, 0.5), (1, 3, 0.25)], neighbors_schema)
    pairs = create_dataframe(spark, [(1, 7)], schemas.PROBE_PAIRS)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        predictions = baselines.predict_from_neighbors(pairs, ratings, neighbors)
        assert not re.search(
            r"partitioning\(neighbor_id\S+ user_id", get_physical_plan(predictions)
        )
        assert collect_sorted_rows(predictions) == [(1, 7, 1, 4.0)]


def test_movie_features_are_not_shuffled_in_user_join(spark):
    id_exprs = ("id % 3 AS movie_id", "xxhash64(id DIV 2) AS user_id")
    value_exprs = ("tinyint(1 + id % 5) AS rating", "DATE'2020-01-01' AS date")
    ratings = materialize(spark.range(40_000).selectExpr(*id_exprs, *value_exprs))
    model = FeatureRegression(
        ratings, create_dataframe(spark, [(0, 1999, "A")], schemas.MOVIES)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        plan = get_physical_plan(model.predict(ratings), "formatted")
    shuffled_columns = " ".join(re.findall(r"\) Exchange\nInput (.*)", plan))
    assert (
        "user_features" in shuffled_columns and "movie_features" not in shuffled_columns
    )


def capture_write_plans(monkeypatch):
    """Return a list that records the physical plan of each subsequent Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans
