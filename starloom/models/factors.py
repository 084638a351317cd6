"""Persistence and scoring for a fitted model made of user and movie factor tables."""

from __future__ import annotations

import posixpath
from dataclasses import asdict, dataclass, replace
from typing import Literal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.stats import double_literal
from starloom.functions.vectors import dot
from starloom.models.settings import AlsSettings
from starloom.operators.shares import estimate_shard_count, materialize_in_shards
from starloom.operators.skew import attach
from starloom.session import estimate_size_in_bytes, run_concurrently
from starloom.sources.filesystem import read_json, write_json
from starloom.sources.tables import get_table_path, write_table
from starloom.sources.versioned import VersionedTable
from starloom.sources.workspace import stored

ColdStart = Literal["mean", "drop"]

_METADATA_FILE = "model.json"
_MAX_BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class FactorModel:
    """A fitted matrix factorization model.

    ``users`` and ``movies`` each have an id column, ``n_ratings`` and ``factors``. ``path`` is the
    model's storage location, or None if it has not been saved.
    """

    users: DataFrame
    movies: DataFrame
    settings: AlsSettings
    global_mean: float | None
    n_train: int
    path: str | None = None

    def save(self, path: str) -> FactorModel:
        """Overwrite the model at ``path`` and return the saved copy.

        Metadata is cleared first and written last, so a partially saved model cannot be loaded.
        """
        spark = self.users.sparkSession
        metadata_path = posixpath.join(path, _METADATA_FILE)
        write_json(spark, metadata_path, None)
        users, movies = run_concurrently(
            spark,
            lambda: write_table(
                self.users, get_table_path(path, "user_factors"), dense=True
            ),
            lambda: write_table(self.movies, get_table_path(path, "movie_factors")),
        )
        # A unique name keeps this model from inheriting users added to a previous one at this path.
        metadata = {
            "name": uuid4().hex,
            "global_mean": self.global_mean,
            "n_train": self.n_train,
        }
        write_json(
            spark, metadata_path, {"settings": asdict(self.settings), **metadata}
        )
        return replace(self, users=users, movies=movies, path=path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, with_added_users: bool = True
    ) -> FactorModel:
        metadata = read_json(spark, posixpath.join(path, _METADATA_FILE))
        if metadata is None:
            raise FileNotFoundError(f"No complete model at {path}")

        def read_factors(side: str) -> DataFrame:
            reader = spark.read.schema(
                f"{side}_id bigint, n_ratings bigint, factors array<float>"
            )
            return reader.parquet(get_table_path(path, f"{side}_factors"))

        users = read_factors("user")
        if (
            with_added_users
            and (added_users := _open_added_users_table(spark, path)).version
        ):
            users = users.unionByName(added_users.read())
        training_stats = metadata["global_mean"], metadata["n_train"]
        return cls(
            users,
            read_factors("movie"),
            AlsSettings(**metadata["settings"]),
            *training_stats,
            path,
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return read_json(spark, posixpath.join(path, _METADATA_FILE)) is not None

    def add_users(self, users: DataFrame) -> None:
        """Atomically upsert factors for users that the saved model was not trained on.

        Factors previously added for the same users are replaced. Reload the model to see changes.
        """
        _open_added_users_table(users.sparkSession, self.path).commit(
            users.select(*self.users.columns)
        )


def score_pairs(
    model: FactorModel, pairs: DataFrame, drop_cold: bool = True
) -> DataFrame:
    """Add ``prediction``, the unclipped dot product of the user and movie factors.

    Cold-start pairs (unknown user or movie) are dropped if ``drop_cold`` is set, and otherwise get
    a null prediction. Batch inputs with many users or pairs are scored eagerly in shards.
    """

    def score_shard(shard_pairs: DataFrame, users: DataFrame) -> DataFrame:
        return join_predictions(replace(model, users=users), shard_pairs, drop_cold)

    if pairs.isStreaming or estimate_shard_count(pairs, model.users) == 1:
        return score_shard(pairs, model.users)
    with stored(pairs) as stored_pairs:
        return materialize_in_shards(score_shard, "user_id", stored_pairs, model.users)


def join_predictions(
    model: FactorModel, pairs: DataFrame, drop_cold: bool = True
) -> DataFrame:
    """Score like :func:`score_pairs` in one plan without materializing, for sharded steps."""
    users = model.users.selectExpr("user_id", "factors AS _user")
    movies = model.movies.selectExpr("movie_id", "factors AS _movie")
    how = "inner" if drop_cold else "left"
    # Broadcast the movie factors to avoid a second shuffle with a user vector in every row.
    if (
        estimate_shard_count(users) > 1
        and estimate_size_in_bytes(movies) <= _MAX_BROADCAST_BYTES
    ):
        joined = attach(pairs, {"user_id": users}, how).join(
            F.broadcast(movies), "movie_id", how
        )
    else:
        joined = attach(pairs, {"user_id": users, "movie_id": movies}, how)
    return joined.select(*pairs.columns, dot("_user", "_movie").alias("prediction"))


def fill_cold_start(scored: DataFrame, mean: float | None) -> DataFrame:
    """Replace ``prediction`` with ``is_cold`` and a ``pred_rating`` that falls back to ``mean``."""
    is_cold = F.isnull("prediction") | F.isnan("prediction")
    pred_rating = F.when(is_cold, double_literal(mean)).otherwise(F.col("prediction"))
    return scored.withColumns({"is_cold": is_cold, "pred_rating": pred_rating}).drop(
        "prediction"
    )


def predict_qualifying(
    model: FactorModel, requests: DataFrame, cold_start: ColdStart = "mean"
) -> DataFrame:
    """Predict ratings for ``requests``. Cold-start pairs get the training mean or are dropped."""
    if cold_start not in ("mean", "drop"):
        raise ValueError(f"cold_start must be 'mean' or 'drop', not {cold_start!r}")
    return fill_cold_start(
        score_pairs(model, requests, cold_start == "drop"), model.global_mean
    )


def _open_added_users_table(spark: SparkSession, path: str) -> VersionedTable:
    model_name = read_json(spark, posixpath.join(path, _METADATA_FILE)).get(
        "name", "unnamed"
    )
    return VersionedTable(
        spark, posixpath.join(path, "added_users", model_name), ["user_id"]
    )
