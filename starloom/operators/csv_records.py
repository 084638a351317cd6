"""Parse rating CSV files, resolving columns by name from each file's header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import split_csv_line, null_if_empty, to_integer
from starloom.operators.blocks import drop_blank_lines
from starloom.operators.projection import evaluate_once
from starloom.operators.skew import attach, materialize_for_size_estimate
from starloom.schemas import LINE_ORDER, RATINGS_CSV


def parse_rating_csv(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into a rating log. The first non-blank line of each file is its header.

    Spark's CSV reader is not used because it would apply one file's column order to all files.
    Missing columns or fields and non-integer ids or ratings are parsed as null.
    """
    non_blank_lines = drop_blank_lines(lines)
    # Find the header's line number first, since aggregating the text would force a sort aggregate.
    header_keys = non_blank_lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    headers = drop_blank_lines(
        lines.join(materialize_for_size_estimate(header_keys), LINE_ORDER, "left_semi")
    )
    column_names = split_csv_line(F.col("line_text"))
    column_positions = headers.select(
        "file_name",
        F.col("line_no").alias("header_no"),
        *[
            F.array_position(column_names, name).cast("int").alias(name)
            for name in RATINGS_CSV.names
        ],
    )
    records = attach(
        non_blank_lines,
        {"file_name": materialize_for_size_estimate(column_positions)},
        "inner",
    ).filter("line_no > header_no")

    def get_field(name: str) -> Column:
        return F.get("fields", F.col(name) - 1)

    parsed = evaluate_once(
        records.withColumn("fields", split_csv_line(F.col("line_text"))),
        movie_id=to_integer(get_field("movie_id")),
        user_id=to_integer(get_field("user_id")),
        rating=to_integer(get_field("rating")),
        date_text=null_if_empty(get_field("date")),
    )
    return parsed.select(*LINE_ORDER, "movie_id", "user_id", "rating", "date_text")
