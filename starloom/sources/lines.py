"""Read raw text input as a DataFrame of ``file_name``, ``line_no`` and ``line_text``."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators.ordering import with_running_sum
from starloom.sources.filesystem import (
    FileInfo,
    get_absolute_path,
    read_file_metadata,
    is_folder,
    list_files,
    build_file_lookup_options,
)
from starloom.sources.tables import has_table, read_table_with_schema, get_table_path
from starloom.sources.workspace import materialize

FileNamePredicate = Callable[[Column], Column]

_SPLIT_KEY = ["_file", "_split"]
_GLOB_CHARACTER = re.compile(r"[*?\[{]")


@dataclass(frozen=True)
class TextInput:
    """Locates and reads one type of raw text input.

    A ``source`` can be a folder that stores the lines in the Parquet table ``table``, a folder
    searched recursively for files matching ``file_names`` but not ``other_files``, a single file,
    or a glob pattern.
    """

    table: str
    file_names: tuple[str, ...]
    encoding: str = "UTF-8"
    other_files: tuple[str, ...] = ()

    def read(
        self,
        spark: SparkSession,
        source: str,
        file_filter: FileNamePredicate = F.isnotnull,
    ) -> DataFrame:
        """Read lines whose ``file_name`` passes ``file_filter``. Other files are not opened."""
        if not self.is_table(spark, source):
            return self._read_files(spark, source, file_filter)
        if self.encoding == "UTF-8":
            lines = read_table_with_schema(
                spark, source, self.table, schemas.TEXT_LINES
            )
        else:
            lines = read_table_with_schema(
                spark, source, self.table, schemas.BYTE_LINES
            )
            lines = lines.withColumn("line_text", F.decode("line_bytes", self.encoding))
        return lines.filter(file_filter(F.col("file_name"))).select(
            *schemas.TEXT_LINES.names
        )

    def files(self, spark: SparkSession, source: str) -> Iterator[FileInfo]:
        """List the files that :meth:`read` would scan."""
        if self.is_table(spark, source):
            return list_files(spark, get_table_path(source, self.table))
        exclude_patterns = self._others_in(spark, source)
        matching_files = _list_matching_files(
            spark, source, self.names_in(spark, source)
        )
        return (
            file
            for file in matching_files
            if not _matches_name_patterns(file, exclude_patterns)
        )

    def listing(self, spark: SparkSession, source: str) -> DataFrame:
        """Return :func:`read_file_metadata` for the input files. Raises if there are none."""
        if self.is_table(spark, source):
            return read_file_metadata(spark, get_table_path(source, self.table))
        self.require(spark, source)
        files = read_file_metadata(spark, source, self.names_in(spark, source))
        return files.filter(~self._is_other(spark, source, F.col("path")))

    def require(self, spark: SparkSession, source: str) -> None:
        """Fail fast if ``source`` has no input of this type."""
        if not self.is_table(spark, source):
            _require_matching_files(
                self.files(spark, source), source, self.names_in(spark, source)
            )

    def is_table(self, spark: SparkSession, source: str) -> bool:
        return has_table(spark, source, self.table)

    def names_in(self, spark: SparkSession, source: str) -> tuple[str, ...]:
        """Return the file name patterns to include. An explicit file or glob accepts any name."""
        return self.file_names if is_folder(spark, source) else ("*",)

    def _others_in(self, spark: SparkSession, source: str) -> tuple[str, ...]:
        return self.other_files if is_folder(spark, source) else ()

    def _is_other(self, spark: SparkSession, source: str, path: Column) -> Column:
        is_excluded = F.lit(False)
        basename = F.substring_index(path, "/", -1)
        for pattern in self._others_in(spark, source):
            is_excluded |= basename.like(pattern.replace("_", r"\_").replace("*", "%"))
        return is_excluded

    def _read_files(
        self, spark: SparkSession, source: str, file_filter: FileNamePredicate
    ) -> DataFrame:
        def is_included(file_name: Column) -> Column:
            return file_filter(file_name) & ~self._is_other(spark, source, file_name)

        self.require(spark, source)
        name_patterns = self.names_in(spark, source)
        return read_ordered_lines(
            spark, source, self.encoding, name_patterns, is_included
        )


RATING_LOGS = TextInput("rating_lines", ("combined_data_*.txt", "ratings*.txt"))
PROBE_LISTS = TextInput("probe_lines", ("probe*.txt",))
QUALIFYING_LISTS = TextInput("qualifying_lines", ("qualifying*.txt",))
TITLE_LISTS = TextInput(
    "title_lines", ("movie_titles*.csv", "titles*.csv"), "ISO-8859-1"
)
PREDICTION_FILES = TextInput("prediction_lines", ("predictions*.csv",))
RATING_CSVS = TextInput(
    "csv_lines",
    ("*.csv",),
    other_files=TITLE_LISTS.file_names + PREDICTION_FILES.file_names,
)


def read_ordered_lines(
    spark: SparkSession,
    pattern: str,
    encoding: str = "UTF-8",
    name_patterns: Sequence[str] = ("*",),
    file_filter: FileNamePredicate = F.isnotnull,
) -> DataFrame:
    """Read the text files matching ``pattern`` with their original line numbers.

    Large files are split across tasks. ``file_name`` is relative to the pattern's root folder.
    Raises ``FileNotFoundError`` if no file matches.
    """
    _require_matching_files(
        _list_matching_files(spark, pattern, name_patterns), pattern, name_patterns
    )
    raw_df = spark.read.options(**build_text_reader_options(name_patterns)).text(
        pattern
    )
    raw_df = raw_df.filter(file_filter(relative_file_name(spark, pattern)))
    return _number_lines(
        materialize(_with_row_counter(_decode_scan(raw_df, encoding))), pattern
    )


def relative_file_name(
    spark: SparkSession, pattern: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Return each row's source file path, relative to the root folder of ``pattern``."""
    root = _get_root_folder(spark, pattern).rstrip("/")
    encoded_path = F.regexp_replace(uri_col, r"\A[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(root) + 2))


def build_text_reader_options(name_patterns: Sequence[str]) -> dict[str, str]:
    """Build options for Spark's batch or streaming text reader."""
    return {"lineSep": "\n", **build_file_lookup_options(name_patterns)}


def _decode_scan(raw_df: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Decode a text scan into ``line_text``, keeping each row's input split.

    Spark's text reader ignores the encoding option and returns the bytes undecoded.
    """
    if encoding == "UTF-8":
        text = F.make_valid_utf8("value")
    else:
        text = F.decode(F.col("value").cast("binary"), encoding)
    return _with_split(raw_df).select(*_SPLIT_KEY, text.alias("line_text"))


def _with_split(df: DataFrame) -> DataFrame:
    """Add the file path and starting byte offset of each row's input split."""
    metadata = F.col("_metadata")
    return df.withColumns(
        {"_file": metadata["file_path"], "_split": metadata["file_block_start"]}
    )


def _with_row_counter(df: DataFrame) -> DataFrame:
    """Add ``_stamp``, a row counter that is consecutive within each split.

    Its starting value depends on how splits are packed into tasks, so materialize before use.
    """
    return df.withColumn("_stamp", F.monotonically_increasing_id())


def _number_lines(indexed_df: DataFrame, pattern: str) -> DataFrame:
    """Derive ``file_name`` and a 1-based, per-file ``line_no`` from materialized row counters."""
    cumulative_lines = F.sum("_rows").over(
        Window.partitionBy("_file").orderBy("_split")
    )
    splits = _compute_split_sizes(indexed_df).select(
        *_SPLIT_KEY,
        relative_file_name(indexed_df.sparkSession, pattern, "_file").alias(
            "file_name"
        ),
        (cumulative_lines - F.col("_rows") - F.col("_first") + 1).alias("_shift"),
    )
    line_no = (F.col("_stamp") + F.col("_shift")).alias("line_no")
    return indexed_df.join(materialize(splits), _SPLIT_KEY).select(
        "file_name", line_no, "line_text"
    )


def number_records(df: DataFrame) -> DataFrame:
    """Add a consecutive, 0-based ``row_id`` to a file scan, with files ordered by name."""
    indexed_df = materialize(_with_row_counter(_with_split(df)))
    splits = materialize(
        with_running_sum(_compute_split_sizes(indexed_df), _SPLIT_KEY, "_rows", "_end")
    )
    row_id = (F.col("_end") - F.col("_rows") + F.col("_stamp") - F.col("_first")).alias(
        "row_id"
    )
    return indexed_df.join(splits, _SPLIT_KEY).select(row_id, *df.columns)


def _compute_split_sizes(indexed_df: DataFrame) -> DataFrame:
    splits = indexed_df.groupBy(*_SPLIT_KEY)
    return splits.agg(F.min("_stamp").alias("_first"), F.count("*").alias("_rows"))


def _get_root_folder(spark: SparkSession, pattern: str) -> str:
    literal_prefix = _GLOB_CHARACTER.split(pattern)[0]
    is_folder_path = literal_prefix == pattern and is_folder(spark, pattern)
    return get_absolute_path(
        spark, pattern if is_folder_path else posixpath.dirname(literal_prefix) or "."
    )


def _require_matching_files(
    files: Iterator[FileInfo], pattern: str, name_patterns: Sequence[str]
) -> None:
    if next(files, None) is None:
        raise FileNotFoundError(
            f"No file named {' or '.join(name_patterns)} matches {pattern}"
        )


def _list_matching_files(
    spark: SparkSession, pattern: str, name_patterns: Sequence[str]
) -> Iterator[FileInfo]:
    return (
        file
        for file in list_files(spark, pattern)
        if _matches_name_patterns(file, name_patterns)
    )


def _matches_name_patterns(file: FileInfo, name_patterns: Sequence[str]) -> bool:
    return any(
        fnmatchcase(posixpath.basename(file.path), pattern) for pattern in name_patterns
    )
