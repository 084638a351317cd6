"""Salted joins for skewed data, where one movie, user or file has a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import estimate_size_in_bytes, get_max_tasks, estimate_task_count
from starloom.sources.workspace import materialize

JoinKeys = str | tuple[str, ...]

ROWS_PER_SLICE = 100_000
# Hot keys are hashed into this many buckets to bound the size of the broadcast hot key table.
KEY_BUCKETS = 1 << 20
# A few salt values per task keep hash partitioning roughly balanced.
_SALTS_PER_TASK = 4
# Sampling about this many rows per salt value estimates key frequencies to within 20%.
_SAMPLES_PER_SALT = 128


class HotKeys:
    """Lazy, cached estimate of how many slices (salt values) each key of ``rows`` needs.

    Exact counts would need a shuffle as expensive as the join itself. The estimate affects only
    partitioning, never the join result. Keys that share a hash bucket use the salt count of the
    most frequent one, so every hot key is salted, however many there are.
    """

    def __init__(
        self, rows: DataFrame, keys: JoinKeys, rows_per_slice: int | None = None
    ):
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        self._rows = rows
        self._rows_per_slice = rows_per_slice or ROWS_PER_SLICE

    def __bool__(self) -> bool:
        return self._buckets is not None

    def with_slices(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the salt count for each row's key to a DataFrame with the same key columns."""
        default_count = F.lit(1).cast("bigint")
        if not self:
            return df.withColumn(output_col, default_count)
        buckets = F.broadcast(self._buckets.toDF("_bucket", output_col))
        joined = self._with_bucket(df).join(buckets, "_bucket", "left")
        return joined.drop("_bucket").withColumn(
            output_col, F.coalesce(output_col, default_count)
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        typed_keys = [
            F.col(key).try_cast(self._rows.schema[key].dataType) for key in self.keys
        ]
        return df.withColumn(
            "_bucket", F.pmod(F.xxhash64(*typed_keys), F.lit(KEY_BUCKETS))
        )

    @cached_property
    def _buckets(self) -> DataFrame | None:
        spark = self._rows.sparkSession
        samples_per_salt = min(self._rows_per_slice, _SAMPLES_PER_SALT)
        sample = self._rows.select(*self.keys).sample(
            samples_per_salt / self._rows_per_slice, seed=0
        )
        required_salts = F.ceil(F.max("count") / samples_per_salt)
        n_salts = F.least(required_salts, F.lit(_SALTS_PER_TASK * get_max_tasks(spark)))
        hot_keys = (
            sample.groupBy(*self.keys).count().filter(F.col("count") > samples_per_salt)
        )
        buckets = (
            self._with_bucket(hot_keys)
            .groupBy("_bucket")
            .agg(n_salts.alias("_slices"))
            .toArrow()
        )
        return spark.createDataFrame(buckets) if buckets.num_rows else None


class SkewJoin:
    """Joins lookup tables to a large table on ``keys``, salting hot keys when needed.

    A broadcastable lookup uses a regular join, since the large table is not shuffled. Otherwise
    the rows of each hot key are salted and its lookup rows are replicated for every salt value.
    Hot keys are detected lazily and cached, so reuse the instance across iterations.

    The salt is a hash of the row, which keeps partitioning deterministic across task retries.
    Exact duplicates therefore get the same salt: aggregate them first.
    """

    def __init__(
        self, rows: DataFrame, keys: JoinKeys, rows_per_slice: int | None = None
    ):
        self._rows = rows
        self._hot_keys = HotKeys(rows, keys, rows_per_slice)
        self._keys = self._hot_keys.keys

    def join(
        self, lookup: DataFrame, how: str = "inner", rows: DataFrame | None = None
    ) -> DataFrame:
        """Run an inner, left, semi or anti join. ``rows`` may be derived from the sampled table."""
        rows = self._rows if rows is None else rows
        if will_broadcast(lookup) or not self._hot_keys:
            return rows.join(lookup, self._keys, how)
        return self._salted_join(rows, lookup, how)

    def fan_out(self, other: DataFrame) -> DataFrame:
        """Run an inner join with many matches per row.

        Output size dominates the cost, so both sides are shuffled and salted even when small.
        """
        other = other.hint("merge")
        if not self._hot_keys:
            return self._rows.join(other, self._keys)
        return self._salted_join(self._rows, other, "inner")

    def salted(self, rows: DataFrame) -> DataFrame:
        """Add a ``_salt`` column: the row's hash modulo the salt count of its key."""
        salt = F.pmod(F.xxhash64(*rows.columns), "_slices").alias("_salt")
        return self._hot_keys.with_slices(rows, "_slices").select(*rows.columns, salt)

    def copied(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row for every ``_salt`` value of its key."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_salt")
        return self._hot_keys.with_slices(lookup, "_slices").select(
            *lookup.columns, salts
        )

    def _salted_join(self, rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        join_keys = [*self._keys, "_salt"]
        return self.salted(rows).join(self.copied(lookup), join_keys, how).drop("_salt")


class PrepartitionedTable:
    """Context manager that caches a materialized table, partitioned and sorted by a salted ``key``.

    For iterative joins: the table is shuffled once, and each later join shuffles only its lookup.
    Partitions lost to an executor failure are recomputed from the materialized table.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._skew = SkewJoin(rows, key)
        self._on = [key, "_salt"]
        partitioned = self._skew.salted(rows).repartition(
            estimate_task_count(rows), *self._on
        )
        self._resident = partitioned.sortWithinPartitions(*self._on)

    def __enter__(self) -> PrepartitionedTable:
        self._resident.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._resident.unpersist()

    @property
    def rows(self) -> DataFrame:
        return self._resident.drop("_salt")

    def join(self, lookup: DataFrame) -> DataFrame:
        return self._resident.join(self._skew.copied(lookup), self._on).drop("_salt")


def attach(
    rows: DataFrame, lookups: Mapping[JoinKeys, DataFrame], how: str = "left"
) -> DataFrame:
    """Join each lookup to ``rows`` on its join keys using :class:`SkewJoin`."""
    joined = rows
    for keys, lookup in lookups.items():
        joined = SkewJoin(rows, keys).join(lookup, how, joined)
    return joined


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize ``df``, unless already broadcastable, so join planning uses its actual size.

    Spark estimates an aggregate to be about as large as its input, and would shuffle the other
    side of a join before runtime statistics corrected the estimate.
    """
    return df if will_broadcast(df) else materialize(df)


def will_broadcast(df: DataFrame) -> bool:
    """Whether Spark puts ``df`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(df) <= threshold
