"""Tests for ingesting text files from disk. All malformed records are synthetic."""

import csv
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from starloom.plans import preparation
from starloom.schemas import PAIR_KEY
from starloom.sources import readers
from starloom.sources.lines import read_ordered_lines
from starloom.sources.tables import read_table
from tests.deliveries import DELIVERY
from tests.support import (
    as_if_large,
    settings,
    sql,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture
def delivery(tmp_path):
    return write_files(tmp_path / "in", DELIVERY)


def read_csv_records(directory, expected_header):
    """Read data rows from CSV part files in filename order, checking each file's header."""
    records = []
    for part_path in sorted(Path(directory).glob("part-*")):
        with part_path.open(newline="") as file:
            header, *rows = csv.reader(file)
        assert ",".join(header) == expected_header
        records += rows
    return records


def test_line_numbers_are_correct_with_many_splits_and_special_filenames(
    spark, tmp_path
):
    line_counts = {"a_10.txt": 700, "a_2.txt": 3, "sub dir/b+%20.txt": 400}
    lines = [
        (name, n, f"{name} {n}")
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]
    write_files(
        tmp_path,
        {
            f: "\n".join(text for name, _, text in lines if name == f)
            for f in line_counts
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        assert collect_sorted_rows(read_ordered_lines(spark, str(tmp_path))) == lines


def test_blocks_span_files_in_lexicographic_order(spark, tmp_path):
    files = {
        "ratings_10.txt": "1:\n",
        "ratings_2.txt": "5,3,x\n2:\n",
        "ratings_3.txt": "6,3,x\n",
    }
    ratings = readers.read_rating_blocks(spark, write_files(tmp_path, files))
    assert collect_sorted_rows(ratings, *PAIR_KEY) == [(1, 5), (2, 6)]


def test_read_movies_decodes_latin1_and_preserves_commas_and_quotes(spark, delivery):
    assert collect_sorted_rows(
        readers.read_movies(spark, delivery), "movie_id", "year", "title"
    ) == [
        (1, 1999, "Plain Title"),
        (2, None, "No Year"),
        (3, 2001, 'One, Two, "Three"'),
        (4, 2002, "Caf\xe9"),
        (5, None, "Padded Year"),
        (6, 2004, ""),
    ]


def test_read_qualifying_preserves_input_order(spark, delivery):
    requests = readers.read_qualifying(spark, f"{delivery}/qualifying.txt")
    assert collect_sorted_rows(requests, "row_id", *PAIR_KEY) == [
        (0, 3, 11),
        (1, 3, 99),
        (2, 9, 10),
        (3, 2, 12),
    ]


def test_lenient_reader_does_not_assign_orphan_lines_to_previous_movie(spark, tmp_path):
    files = {"probe_1.txt": "1:\n5\nabc\nx:\n6\n2:\n7\n", "probe_2.txt": "8\n"}
    pairs = readers.read_probe_lenient(spark, write_files(tmp_path, files))
    assert collect_sorted_rows(pairs, *PAIR_KEY) == [(1, 5), (2, 7)]


def test_recent_holdout_round_trips_through_strict_reader(spark, odd_dir, out_dir):
    with as_if_large(spark):
        pairs = preparation.build_recent_holdout(spark, odd_dir, out_dir)
    reloaded_pairs = readers.read_probe_strict(
        spark, f"{out_dir}/recent_holdout/part-*"
    )
    assert reloaded_pairs.select("file_name").distinct().count() > 1
    assert collect_sorted_rows(reloaded_pairs, *PAIR_KEY) == collect_sorted_rows(
        pairs, *PAIR_KEY
    )


def test_numeric_columns_with_date_names_are_not_cast(spark, tmp_path):
    timestamps = pa.array([datetime(2019, 6, 14)], "timestamp[ns]")
    columns = {
        "date": [20190614],
        "load_date": [1560470400000],
        "rating_date": timestamps,
    }
    pq.write_table(pa.table(columns), tmp_path / "a 100%.parquet")
    actual = collect_sorted_rows(read_table(spark, str(tmp_path / "a 100%.parquet")))
    assert actual == [(20190614, 1560470400000, date(2019, 6, 14))]


def test_read_ratings_csv_ignores_movie_catalog(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"movie_titles.csv": DELIVERY["movie_titles.csv"]}
    )
    with pytest.raises(FileNotFoundError):
        readers.read_ratings_csv(spark, input_dir)
    write_files(
        input_dir,
        {"ratings_full.csv": "movie_id,user_id,rating,date\n1,2,3,2019-06-14\n"},
    )
    assert collect_sorted_rows(
        readers.read_ratings_csv(spark, input_dir), "file_name"
    ) == [("ratings_full.csv",)]
