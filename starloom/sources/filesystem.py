"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"
_RENAME_OPTION_CLASS = "org.apache.hadoop.fs.Options$Rename"


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the URI scheme or host."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_files(spark: SparkSession, pattern: str) -> Iterator[FileInfo]:
    """Recursively list data files at paths matching ``pattern``, skipping hidden ones like Spark."""
    fs, hadoop_path = _resolve(spark, pattern)
    pending = list(fs.globStatus(hadoop_path) or [])
    while pending:
        status = pending.pop()
        path = status.getPath().toString()
        if posixpath.basename(path).startswith(("_", ".")):
            continue
        if status.isDirectory():
            pending.extend(fs.listStatus(status.getPath()))
        else:
            yield FileInfo(path, status.getLen(), status.getModificationTime())


def read_file_metadata(
    spark: SparkSession, pattern: str, names: Sequence[str] = ("*",)
) -> DataFrame:
    """Return ``path``, ``length`` and ``modificationTime`` for files matching the ``names`` globs.

    Unlike :func:`list_files`, this has no per-file Python overhead. No files are opened.
    """
    reader = spark.read.format("binaryFile").options(**build_file_lookup_options(names))
    return reader.load(pattern).drop("content")


def build_file_lookup_options(names: Sequence[str]) -> dict[str, str]:
    """Build Spark reader options to recursively find files matching the ``names`` globs."""
    return {
        "recursiveFileLookup": "true",
        "pathGlobFilter": "{" + ",".join(names) + "}",
    }


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Parse a small JSON file, or return None if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_json(
    spark: SparkSession, path: str, content: Any, overwrite: bool = True
) -> None:
    """Write a small JSON file via a temporary file, so readers never see a partial write."""
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
    _create_file(
        spark, temp_path, json.dumps(content, indent=2, default=str).encode() + b"\n"
    )
    _publish(spark, temp_path, path, overwrite)


def get_nanosecond_columns(spark: SparkSession, uri: str) -> set[str]:
    """Return the columns that a Parquet file's footer declares as nanosecond timestamps."""
    hadoop_path = _get_java_class(spark, _PATH_CLASS)(
        _get_java_class(spark, "java.net.URI")(uri)
    )
    input_file_class = _get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    file = input_file_class.fromPath(hadoop_path, spark._jsc.hadoopConfiguration())
    with closing(
        _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(file)
    ) as reader:
        fields = reader.getFileMetaData().getSchema().getFields()
    logical_types = {
        field.getName(): str(field.getLogicalTypeAnnotation()) for field in fields
    }
    return {
        name
        for name, logical_type in logical_types.items()
        if logical_type.startswith("TIMESTAMP(NANOS")
    }


def can_concat_files(spark: SparkSession, folder: str) -> bool:
    """Return whether files in ``folder`` can be concatenated without copying data, as on HDFS."""
    fs, hadoop_path = _resolve(spark, folder)
    supported = fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")
    return supported and not fs.getFileStatus(hadoop_path).isEncrypted()


def concat_files(spark: SparkSession, parts: str, path: str, head: bytes = b"") -> None:
    """Overwrite ``path`` with ``head`` followed by the files in the temporary directory ``parts``.

    Files are concatenated in name order without reading their data. Multiple inputs, counting
    ``head``, require file system support (see :func:`can_concat_files`).
    """
    part_paths = [file.path for file in sorted(list_files(spark, parts)) if file.size]
    if head:
        part_paths.insert(0, posixpath.join(parts, "_head"))
        _create_file(spark, part_paths[0], head)
    temp_path = (
        part_paths[0] if len(part_paths) == 1 else posixpath.join(parts, "_joined")
    )
    if len(part_paths) > 1:
        _create_file(spark, temp_path, b"")
        fs, target = _resolve(spark, temp_path)
        fs.concat(
            target,
            _to_java_array(
                spark, _PATH_CLASS, [_resolve(spark, p)[1] for p in part_paths]
            ),
        )
    _publish(spark, temp_path, path, overwrite=True)


class VersionedJson:
    """A small JSON value stored as one file per version, so it is safe to read during updates.

    Overwriting a file is not atomic on local disks or object stores, so each version is written to
    a new file. Appending fails if another writer has already committed that version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder
        upper_bound = 1
        while not self._is_missing(upper_bound):
            upper_bound *= 2
        self._length = bisect_left(range(upper_bound), True, key=self._is_missing)

    def latest(self) -> Any | None:
        """Return the latest value as of this instance's creation or last append, or None if empty."""
        return (
            read_json(self._spark, self._path(self._length - 1))
            if self._length
            else None
        )

    def append(self, content: Any) -> None:
        write_json(self._spark, self._path(self._length), content, overwrite=False)
        self._length += 1

    def _path(self, version: int) -> str:
        return posixpath.join(self.folder, f"{version:010}.json")

    def _is_missing(self, version: int) -> bool:
        return not exists(self._spark, self._path(version))


class TemporaryFolder:
    """A unique temporary directory, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = posixpath.join(parent, f"scratch-{uuid4().hex}")
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        self._given_out: set[str] = set()

    def new_path(self) -> str:
        """Allocate a unique path inside the directory."""
        path = posixpath.join(self.path, uuid4().hex)
        self._given_out.add(path)
        return path

    def remove(self, path: str) -> None:
        """Immediately delete a path allocated by :meth:`new_path`. Raise KeyError for other paths."""
        self._given_out.remove(path)
        self._system.delete(self._location.suffix(path.removeprefix(self.path)), True)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _create_file(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def _publish(spark: SparkSession, draft: str, path: str, overwrite: bool) -> None:
    """Rename a fully written temporary file to its final path."""
    (fs, source), (_, target) = _resolve(spark, draft), _resolve(spark, path)
    option = _get_java_class(spark, _RENAME_OPTION_CLASS).valueOf(
        "OVERWRITE" if overwrite else "NONE"
    )
    file_context_class = _get_java_class(spark, "org.apache.hadoop.fs.FileContext")
    file_context = file_context_class.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        source, target, _to_java_array(spark, _RENAME_OPTION_CLASS, [option])
    )


def _to_java_array(spark: SparkSession, class_name: str, items: list[Any]) -> Any:
    array = spark.sparkContext._gateway.new_array(
        _get_java_class(spark, class_name), len(items)
    )
    for index, item in enumerate(items):
        array[index] = item
    return array


def _get_java_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, class_name)


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_java_class(spark, _PATH_CLASS)(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
