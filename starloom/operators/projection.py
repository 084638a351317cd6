"""Column projection and reshaping helpers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Raise if a column is missing."""
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that are expensive to compute, such as parsed text.

    With ``withColumns``, the optimizer would inline each expression into every filter that uses it.
    A single-row generator prevents this while still supporting code generation.
    """
    struct_col = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, F.inline(F.array(struct_col)))


def aggregate_to_rows(df: DataFrame, row_structs: list[Column]) -> DataFrame:
    """Return one row per struct of aggregates. Unlike ``groupBy``, this keeps empty groups."""
    return df.agg(F.array(*row_structs).alias("rows")).select(F.inline("rows"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_sides(pairs: DataFrame) -> DataFrame:
    """Explode each row into a movie row and a user row, identified by ``side`` and ``id``."""
    return pairs.selectExpr(
        "*", "stack(2, 'movie', movie_id, 'user', user_id) AS (side, id)"
    )


def union_sides(movies: DataFrame, users: DataFrame) -> DataFrame:
    """Union a movie-keyed and a user-keyed table into one keyed by ``side`` and ``id``."""

    def with_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(F.lit(side).alias("side"), "*").withColumnRenamed(
            f"{side}_id", "id"
        )

    return with_side(movies, "movie").unionByName(with_side(users, "user"))


def select_side(df: DataFrame, side: str) -> DataFrame:
    """Filter to one ``side`` and rename ``id`` back to ``movie_id`` or ``user_id``."""
    return (
        df.filter(F.col("side") == side)
        .drop("side")
        .withColumnRenamed("id", f"{side}_id")
    )
