"""A common interface to the tables in a data directory, whether staged or prepared."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.operators.cleaning import clean_ratings
from starloom.operators.holdout import mark_probe, remove_probe
from starloom.operators.ordering import with_row_id
from starloom.operators.projection import conform_to_schema
from starloom.operators.shares import materialize_in_shards
from starloom.sources.tables import (
    require_table_path,
    has_table,
    read_table_with_schema,
    read_table,
    find_versioned_table,
)
from starloom.sources.workspace import store_ratings

_PREPARED_ONLY_TABLES = (
    "ratings_full",
    "ratings_train_no_probe",
    "qualifying_to_predict",
)


class Split(NamedTuple):
    """Training and holdout ratings, both materialized for repeated reads."""

    training: DataFrame
    holdout: DataFrame


class Dataset(ABC):
    """Base class for accessing the tables in a data directory. Tables are loaded lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, schema: StructType) -> DataFrame:
        return read_table_with_schema(self.spark, self.folder, name, schema)

    @cached_property
    def raw_ratings(self) -> DataFrame:
        return self.table("raw_ratings", schemas.RAW_RATINGS)

    @cached_property
    def probe_pairs(self) -> DataFrame:
        return self.table("probe_pairs", schemas.PROBE_PAIRS)

    @cached_property
    def feed(self) -> DataFrame:
        """Raw ratings received after the initial load."""
        return self.table("rating_feed", schemas.RATING_FEED)

    @cached_property
    def clean_feed(self) -> DataFrame:
        """The cleaned, materialized feed. Deduplication keeps the lowest ``feed_id``."""
        return store_ratings(clean_ratings(self.feed, ["feed_id"]))

    @cached_property
    def training_pairs(self) -> DataFrame:
        """The distinct user-movie pairs in the training set, materialized."""
        return materialize_in_shards(_get_distinct_pairs, "user_id", self.training)

    @property
    @abstractmethod
    def rating_log(self) -> DataFrame:
        """Unvalidated ratings with the columns of ``raw_ratings``. ``seq`` is the sort key."""

    @property
    @abstractmethod
    def rating_inputs(self) -> dict[str, DataFrame]:
        """The rating source tables as stored, keyed by table name."""

    @property
    @abstractmethod
    def ratings(self) -> DataFrame:
        """All cleaned ratings, for jobs that read them once."""

    @property
    @abstractmethod
    def stored_ratings(self) -> DataFrame:
        """All cleaned ratings, materialized for repeated reads."""

    @property
    @abstractmethod
    def training(self) -> DataFrame:
        """The training ratings, for jobs that read them once."""

    @property
    @abstractmethod
    def split(self) -> Split:
        """The training and holdout sets, materialized for repeated reads."""

    @property
    @abstractmethod
    def requests(self) -> DataFrame:
        """The pairs to predict: ``seq``, ``movie_id``, ``user_id`` and ``date``."""

    @property
    @abstractmethod
    def movies(self) -> DataFrame:
        """The movie catalog: ``movie_id``, ``year`` and ``title``. May contain duplicate IDs."""


class StagedDataset(Dataset):
    """Flattened staging tables that are cleaned and split on read."""

    @property
    def rating_log(self) -> DataFrame:
        return self.raw_ratings

    @property
    def rating_inputs(self) -> dict[str, DataFrame]:
        return {"raw_ratings": self.raw_ratings, "rating_feed": self.feed}

    @cached_property
    def ratings(self) -> DataFrame:
        return clean_ratings(self.raw_ratings)

    @cached_property
    def stored_ratings(self) -> DataFrame:
        return materialize_in_shards(clean_ratings, "user_id", self.raw_ratings)

    @cached_property
    def training(self) -> DataFrame:
        return remove_probe(self.ratings, self.probe_pairs)

    @cached_property
    def training_pairs(self) -> DataFrame:
        def get_training_pairs(
            raw_ratings: DataFrame, probe_pairs: DataFrame
        ) -> DataFrame:
            return _get_distinct_pairs(
                remove_probe(clean_ratings(raw_ratings), probe_pairs)
            )

        return materialize_in_shards(
            get_training_pairs, "user_id", self.raw_ratings, self.probe_pairs
        )

    @cached_property
    def split(self) -> Split:
        # Reuse the ratings if they are already materialized, to avoid cleaning them again.
        is_clean = "stored_ratings" in vars(self)

        def add_probe_flag(ratings: DataFrame, probe_pairs: DataFrame) -> DataFrame:
            return mark_probe(
                ratings if is_clean else clean_ratings(ratings), probe_pairs
            )

        source = self.stored_ratings if is_clean else self.raw_ratings
        flagged = materialize_in_shards(
            add_probe_flag, "user_id", source, self.probe_pairs
        )
        is_probe = F.col("is_probe")
        return Split(
            flagged.where(~is_probe).drop(is_probe),
            flagged.where(is_probe).drop(is_probe),
        )

    @cached_property
    def requests(self) -> DataFrame:
        staged = self.table("qualifying_pairs", schemas.STAGED_QUALIFYING)
        return staged.withColumnRenamed("rating_date", "date")

    @cached_property
    def movies(self) -> DataFrame:
        return self.table("movies", schemas.STAGED_MOVIES).withColumnRenamed(
            "release_year", "year"
        )


class PreparedDataset(Dataset):
    """Tables written by ``prepare_dataset``, or tables with the same names written by pandas.

    If a table has since been updated, e.g. by ``purge_accounts``, its latest version is read.
    """

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        if versioned_table := find_versioned_table(self.spark, self.folder, name):
            return (
                versioned_table.read()
                if schema is None
                else conform_to_schema(versioned_table.read(), schema)
            )
        return read_table(
            self.spark, require_table_path(self.spark, self.folder, name), schema
        )

    @cached_property
    def rating_log(self) -> DataFrame:
        ratings = self.table("ratings_full").withColumn(
            "date", F.col("date").cast("date")
        )
        columns = (
            *schemas.PAIR_KEY,
            "rating",
            F.col("date").cast("string").alias("date_text"),
        )
        return ratings.select(F.struct(*schemas.RATING_KEY).alias("seq"), *columns)

    @cached_property
    def rating_inputs(self) -> dict[str, DataFrame]:
        has_feed = has_table(self.spark, self.folder, "rating_feed")
        return {
            name: self.table(name)
            for name in ("ratings_full", "rating_feed")[: 1 + has_feed]
        }

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings_full", schemas.RATINGS)

    @property
    def stored_ratings(self) -> DataFrame:
        return self.ratings

    @cached_property
    def training(self) -> DataFrame:
        return self.table("ratings_train_no_probe", schemas.RATINGS)

    @cached_property
    def split(self) -> Split:
        return Split(self.training, self.table("probe_ratings", schemas.RATINGS))

    @cached_property
    def requests(self) -> DataFrame:
        qualifying = self.table("qualifying_to_predict")
        if "row_id" not in qualifying.columns:
            qualifying = with_row_id(
                qualifying, ["_metadata.file_path", "_metadata.row_index"]
            )
        return conform_to_schema(qualifying, schemas.QUALIFYING).withColumnRenamed(
            "row_id", "seq"
        )

    @cached_property
    def movies(self) -> DataFrame:
        return self.table("movies", schemas.MOVIES)


def open_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Open a staged or prepared dataset. A directory with ``raw_ratings`` is treated as staged."""
    table_exists = partial(has_table, spark, folder)
    if table_exists("raw_ratings"):
        return StagedDataset(spark, folder)
    is_prepared = any(map(table_exists, _PREPARED_ONLY_TABLES)) or find_versioned_table(
        spark, folder, "ratings_full"
    )
    return (PreparedDataset if is_prepared else StagedDataset)(spark, folder)


def _get_distinct_pairs(ratings: DataFrame) -> DataFrame:
    return ratings.select(*schemas.PAIR_KEY).distinct()
