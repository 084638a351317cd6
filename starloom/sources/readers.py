"""Convenience readers for raw text input, for use in notebooks and other programs.

``source`` is a file, a glob pattern or a folder. Strict readers raise ``DataQualityError`` on any
invalid input. The jobs in :mod:`starloom.plans.ingest` also record the errors.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.blocks import PROBE, QUALIFYING, RATING, parse_blocks
from starloom.operators.catalog import parse_titles, refused_title_files
from starloom.operators.checks import check_any_present, enforce
from starloom.operators.csv_records import parse_rating_csv
from starloom.operators.faults import first_faults, raise_if_refused, sound_lines
from starloom.operators.ordering import with_row_id
from starloom.sources import lines
from starloom.sources.workspace import materialize


def read_rating_blocks(spark: SparkSession, source: str) -> DataFrame:
    """Read rating logs as one row per rating, skipping malformed lines."""
    return sound_lines(parse_blocks(lines.RATING_LOGS.read(spark, source), RATING))


def read_ratings_csv(spark: SparkSession, source: str) -> DataFrame:
    """Read rating CSV files as one row per rating, matching columns by header name."""
    return parse_rating_csv(lines.RATING_CSVS.read(spark, source))


def read_probe_lenient(spark: SparkSession, source: str) -> DataFrame:
    """Read the holdout movie-user pairs, skipping malformed lines."""
    return sound_lines(parse_blocks(lines.PROBE_LISTS.read(spark, source), PROBE))


def read_probe_strict(spark: SparkSession, source: str) -> DataFrame:
    """Read the holdout movie-user pairs, raising on malformed lines."""
    parsed = materialize(parse_blocks(lines.PROBE_LISTS.read(spark, source), PROBE))
    raise_if_refused(first_faults(parsed))
    return sound_lines(parsed)


def read_qualifying(spark: SparkSession, source: str) -> DataFrame:
    """Read the pairs to predict with a ``row_id`` in input order, raising on malformed lines."""
    parsed = materialize(
        parse_blocks(lines.QUALIFYING_LISTS.read(spark, source), QUALIFYING)
    )
    raise_if_refused(first_faults(parsed))
    return with_row_id(sound_lines(parsed), ["seq"])


def read_movies(spark: SparkSession, source: str) -> DataFrame:
    """Read the Latin-1 movie catalog, raising if it is invalid or has no release years."""
    parsed = materialize(parse_titles(lines.TITLE_LISTS.read(spark, source)))
    raise_if_refused(refused_title_files(parsed))
    enforce(check_any_present(parsed, "year", "any_year_present"))
    return sound_lines(parsed)
