"""Test helpers for building inputs, running jobs and comparing tables."""

import inspect
import io
import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.cli import discover_jobs
from starloom.definitions import get_job_sql, with_common_tables
from starloom.sources.filesystem import VersionedJson

TABLE_SCHEMAS = {
    "raw_ratings": schemas.RAW_RATINGS,
    "probe_pairs": schemas.PROBE_PAIRS,
    "qualifying_pairs": schemas.STAGED_QUALIFYING,
    "movies": schemas.STAGED_MOVIES,
    "rating_feed": schemas.RATING_FEED,
    "csv_lines": schemas.TEXT_LINES,
    "rating_lines": schemas.TEXT_LINES,
    "probe_lines": schemas.TEXT_LINES,
    "qualifying_lines": schemas.TEXT_LINES,
    "title_lines": schemas.BYTE_LINES,
    "prediction_lines": schemas.TEXT_LINES,
}

# Lowered thresholds so a few thousand rows exercise the code paths intended for billions.
SMALL_LIMITS = {
    "starloom.operators.skew.ROWS_PER_SLICE": 40,
    "starloom.operators.blocks.CHUNK_BITS": 3,
    "starloom.operators.cooccurrence.BAND_WIDTH": 8,
    "starloom.operators.cooccurrence.RATINGS_PER_SHARD": 250,
    "starloom.operators.cooccurrence.SEGMENTS_PER_SLICE": 3,
    "starloom.operators.similar_users.USERS_PER_SLICE": 4,
    "starloom.operators.similar_users.MOVIES_PER_PIECE": 12,
    "starloom.models.least_squares.HISTORY_LENGTH": 12,
    "starloom.models.search.BLOCK_SIZE": 16,
    "starloom.models.search.QUERIES_PER_TILE": 40,
}
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


@contextmanager
def settings(spark, values):
    previous_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.set(key, value)


@contextmanager
def as_if_large(spark):
    """Disable auto-broadcast and implicit cross joins, force skew handling and run in UTC+14."""
    with pytest.MonkeyPatch.context() as patch, settings(spark, CLUSTER_LIKE_CONF):
        for name, value in SMALL_LIMITS.items():
            patch.setattr(name, value)
        yield


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(number, *tables, after=False):
    """Raise ``Stopped`` once per table, just before or ``after`` its ``number``-th commit."""
    target_tables = set(map(Path, tables))
    commit_counts = Counter()
    original_append = VersionedJson.append

    def append_with_failure(commit_log, content):
        table_path = Path(commit_log.folder).parent
        commit_counts[table_path] += 1
        should_stop = (
            table_path in target_tables and commit_counts[table_path] == number
        )
        if after or not should_stop:
            original_append(commit_log, content)
        if should_stop:
            raise Stopped(table_path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedJson, "append", append_with_failure)
        yield


def create_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(spark, rows, schema):
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, struct_type))


def collect_sorted_rows(df, *columns):
    """Collect DataFrame rows as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_physical_plan(df, mode="simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def write_tables(data_dir, **tables) -> str:
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[name]),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def write_files(data_dir, files) -> str:
    for name, content in files.items():
        path = Path(data_dir) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(data_dir)


def read_report(out_dir, name):
    return json.loads((Path(out_dir) / "reports" / f"{name}.json").read_text())


def read_output_table(out_dir, name):
    return pq.read_table(Path(out_dir) / f"{name}.parquet").to_pandas()


def run_duckdb_query(data_dir, query) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(query).to_arrow_table()


def sql(data_dir, query):
    """Run a DuckDB query that may use ``clean``, ``training``, etc. Return a pandas DataFrame."""
    return run_duckdb_query(data_dir, with_common_tables(query)).to_pandas()


def assert_matches_reference_sql(actual: pa.Table, job_name: str, data_dir: str):
    assert_same_rows(actual, run_duckdb_query(data_dir, get_job_sql(job_name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type or pa.types.is_timestamp(
            actual_col.type
        ), name
        if name in non_float_columns:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
        else:
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )


class ConcurrentJobRunner:
    """Run jobs concurrently on one data directory.

    Small jobs spend most of their time waiting, so running them concurrently saves minutes.
    """

    def __init__(self, spark, data_dir, job_names, out_root):
        self.folder = data_dir
        self._out_root = out_root
        with ThreadPoolExecutor(max_workers=6) as pool:
            self._results = {
                name: pool.submit(self._run, spark, name) for name in job_names
            }

    def __getitem__(self, name) -> pa.Table:
        return self._results[name].result()

    def out_dir(self, name) -> Path:
        return self._out_root / name

    def _run(self, spark, name):
        job = discover_jobs()[name]
        accepts_out_dir = "out_dir" in inspect.signature(job).parameters
        options = {"out_dir": str(self.out_dir(name))} if accepts_out_dir else {}
        return job(spark, self.folder, **options).toArrow()


def get_selected_jobs(request):
    """Return the ``job`` parameters of selected tests in the requesting module using its fixture."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return sorted(
        {
            item.callspec.params["job"]
            for item in dependent_tests
            if item.module is request.module
        }
    )
