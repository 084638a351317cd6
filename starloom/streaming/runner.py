"""Utilities for reading file streams and running streaming queries against an output directory."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starloom.session import is_local, temporary_setting
from starloom.sources.filesystem import is_folder
from starloom.sources.tables import JobOutput, require_table_path
from starloom.sources.workspace import materialize, scratch_scope

BatchHandler = Callable[[DataFrame, int], None]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
# Late data must not be dropped, so state is never evicted and needs a disk-backed store.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger options. A job processes available data and stops unless ``poll_seconds`` is set."""

    files_per_batch: int | None = None
    poll_seconds: int | None = None


class StreamJob(JobOutput):
    """A job output directory that also stores the checkpoints of its streaming queries."""

    def __init__(self, spark: SparkSession, out_dir: str | None, pace: TriggerSettings):
        super().__init__(spark, out_dir)
        self._pace = pace

    def reader(self) -> DataStreamReader:
        max_files = self._pace.files_per_batch
        reader = self.spark.readStream
        return reader.option("maxFilesPerTrigger", max_files) if max_files else reader

    def read_stream(
        self, data_dir: str, table_name: str, schema: StructType
    ) -> DataFrame:
        """Read a Parquet table as a file stream."""
        path = require_table_path(self.spark, data_dir, table_name)
        if not is_folder(self.spark, path):
            # The file source accepts a directory or a glob, but not a single file path.
            path = posixpath.join(data_dir, f"{{{posixpath.basename(path)}}}")
        return self.reader().schema(schema).parquet(path)

    def to_handler(
        self,
        stream_df: DataFrame,
        checkpoint_name: str,
        handler: BatchHandler,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataStreamWriter:
        """Return a writer that passes each micro-batch to ``handler``.

        The handler must be idempotent because the last batch can be replayed. Each batch is first
        transformed by ``prepare``, if given, and materialized, so stateful operators run exactly
        once regardless of how many times the handler reads it.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(
                    materialize(prepare(batch_df) if prepare else batch_df, self.spark),
                    batch_id,
                )

        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        return writer.option(
            "checkpointLocation", self.path("_checkpoints", checkpoint_name)
        )

    def to_keyed_table(
        self, stream_df: DataFrame, table_name: str, keys: list[str]
    ) -> DataStreamWriter:
        """Return a writer that upserts a streaming aggregation's updates into ``table_name``."""
        table = self.versioned(table_name, keys)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.commit(batch_df, batch=batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        return writer.option(
            "checkpointLocation", self.path("_checkpoints", table_name)
        )

    def to_growing_table(
        self, stream_df: DataFrame, table_name: str
    ) -> DataStreamWriter:
        """Return a writer that appends each micro-batch to ``table_name`` exactly once."""
        table = self.versioned(table_name)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.has_batch(batch_id):
                table.commit(batch_df, batch=batch_id)

        return self.to_handler(stream_df, table_name, append_batch)

    def run(self, *writers: DataStreamWriter) -> None:
        """Run queries concurrently until all terminate. If one fails, stop the others."""
        poll_seconds = self._pace.poll_seconds
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        active_queries: list[StreamingQuery] = []
        try:
            with self._state_settings():
                for writer in writers:
                    active_queries.append(writer.trigger(**trigger).start())
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    @contextmanager
    def _state_settings(self) -> Iterator[None]:
        """Temporarily apply the state settings that are fixed when a checkpoint is created."""
        spark = self.spark
        provider = spark.conf.get(_STATE_STORE_KEY, None) or _ROCKSDB_PROVIDER
        n_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        if is_local(spark):
            # Each partition has its own state store, so exceeding the core count only adds overhead.
            n_partitions = min(n_partitions, spark.sparkContext.defaultParallelism)
        with (
            temporary_setting(spark, _STATE_STORE_KEY, provider),
            temporary_setting(spark, _SHUFFLE_PARTITIONS_KEY, str(n_partitions)),
        ):
            yield


def dedupe_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate redelivered messages by ``id_column`` across micro-batches and restarts.

    Built-in streaming deduplication has no map-side combine, so a burst of duplicates of one
    message would skew a single task. An aggregation combines them before the shuffle. A message is
    emitted only while all its duplicates share one batch timestamp, which Spark logs and reuses
    on replay. The result must be written in update mode, with no further aggregation downstream.
    """
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(
        id_column
    )
    first_values = [
        F.first(name).alias(name) for name in stream_df.columns if name != id_column
    ]
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        grouped.agg(is_new, *first_values).filter("_is_new").select(*stream_df.columns)
    )
