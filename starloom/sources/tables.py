"""Parquet table I/O, and the output folder for a job's tables and reports."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.functions.dates import day_from_nanos
from starloom.operators.projection import conform_to_schema
from starloom.session import (
    COMPACT_PARQUET_OPTIONS,
    single_use_shuffles,
    temporary_setting,
)
from starloom.sources.filesystem import (
    exists,
    read_file_metadata,
    is_folder,
    get_nanosecond_columns,
    write_json,
)
from starloom.sources.versioned import VersionedTable
from starloom.sources.workspace import get_shared_folder

log = logging.getLogger(__name__)


def get_table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return is_folder(spark, folder) and exists(spark, get_table_path(folder, name))


def read_table(
    spark: SparkSession, path: str, columns: StructType | Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet table, optionally selecting ``columns`` or conforming it to a schema.

    pandas stores dates as nanosecond timestamps, which Spark rejects by default. They are read as
    longs instead, and columns named ``date`` or ``*_date`` are converted back to dates.
    """
    with temporary_setting(spark, "spark.sql.legacy.parquet.nanosAsLong", "true"):
        df = spark.read.parquet(path)
    date_cols = {
        name
        for name, dtype in df.dtypes
        if dtype == "bigint" and f"_{name}".endswith("_date")
    }
    if date_cols:
        nanosecond_cols = date_cols & get_nanosecond_columns(spark, df.inputFiles()[0])
        df = df.withColumns(
            {name: day_from_nanos(F.col(name)) for name in nanosecond_cols}
        )
    if isinstance(columns, StructType):
        return conform_to_schema(df, columns)
    return df if columns is None else df.select(*columns)


def read_table_with_schema(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table with a known ``schema``, avoiding a schema inference job."""
    return spark.read.schema(schema).parquet(require_table_path(spark, folder, name))


def require_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the table's path, raising ``FileNotFoundError`` if it does not exist."""
    path = get_table_path(folder, name)
    if not exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    return path


def find_versioned_table(
    spark: SparkSession, folder: str, name: str
) -> VersionedTable | None:
    """Return the versioned table that supersedes the plain Parquet table ``name``, if any.

    Rewriting the plain table invalidates the versioned one.
    """
    table = VersionedTable(spark, posixpath.join(folder, name))
    fingerprint = table.notes.get("replaces")
    return (
        table
        if fingerprint is not None
        and fingerprint == _fingerprint_table(spark, folder, name)
        else None
    )


def write_table(
    df: DataFrame, path: str, first: bool = True, last: bool = True, dense: bool = False
) -> DataFrame:
    """Write or overwrite a Parquet table, creating folders as needed, and read it back.

    When writing in batches, only the ``first`` overwrites existing output and only the ``last``
    writes the ``_SUCCESS`` marker. ``dense`` trades a slightly slower write for smaller files.
    """
    options = COMPACT_PARQUET_OPTIONS if dense else {}
    writer = df.write.mode("overwrite" if first else "append").options(**options)
    if not last:
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
    with single_use_shuffles(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).options(**options).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, ignoring keys that are not in ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), arrow_schema))


class JobOutput:
    """A job's output folder. Defaults to a new folder in shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(
            folder or posixpath.join(get_shared_folder(spark), f"output-{uuid4().hex}")
        )
        log.info("Writing to %s", self.folder)

    def path(self, *parts: str) -> str:
        return posixpath.join(self.folder, *parts)

    def write(
        self, name: str, df: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        """Write the table ``name``, conformed to ``schema`` if given, and read it back."""
        output_df = df if schema is None else conform_to_schema(df, schema)
        return write_table(output_df, get_table_path(self.folder, name))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table that was written to this folder with ``schema``."""
        return read_table_with_schema(self.spark, self.folder, name, schema)

    def versioned(
        self, name: str, keys: Sequence[str] = (), schema: StructType | None = None
    ) -> VersionedTable:
        """Open a versioned table in this folder."""
        return VersionedTable(self.spark, self.path(name), keys, schema)

    def revisable(
        self, name: str, keys: Sequence[str], load_initial_rows: Callable[[], DataFrame]
    ) -> VersionedTable:
        """Open the versioned table superseding ``name``, initializing it if missing or stale."""
        table = self.versioned(name, keys)
        fingerprint = _fingerprint_table(self.spark, self.folder, name)
        if not table.version or table.notes.get("replaces", fingerprint) != fingerprint:
            table.overwrite(load_initial_rows(), replaces=fingerprint)
        return table

    def report(self, name: str, **metrics: Any) -> None:
        """Log a step's metrics and write them to ``reports/<name>.json``."""
        log.info("%s: %s", name, metrics)
        write_json(self.spark, self.path("reports", f"{name}.json"), metrics)


def _fingerprint_table(spark: SparkSession, folder: str, name: str) -> int:
    """Return a hash of a plain Parquet table's file names and sizes, or 0 if it has no files."""
    if not has_table(spark, folder, name):
        return 0
    file_hash = F.xxhash64(F.substring_index("path", "/", -1), "length")
    return (
        read_file_metadata(spark, get_table_path(folder, name))
        .agg(F.bit_xor(file_hash))
        .first()[0]
        or 0
    )
