"""A snapshot of an incremental job's initial ratings, stored so later runs avoid a full scan."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.dates import month_number
from starloom.schemas import RATINGS
from starloom.sources.filesystem import read_json, write_json
from starloom.sources.tables import JobOutput, get_table_path

_TABLE_NAME = "rating_history"


class RatingHistory:
    """Cleaned ratings, partitioned by month and written to a job's output on its first run."""

    def __init__(
        self, output: JobOutput, load_initial_ratings: Callable[[], DataFrame]
    ):
        marker_path = output.path("_finished", f"{_TABLE_NAME}.json")
        if not read_json(output.spark, marker_path):
            ratings_with_month = load_initial_ratings().withColumn(
                "month", month_number("date")
            )
            writer = ratings_with_month.hint("rebalance", "month").write.partitionBy(
                "month"
            )
            writer.mode("overwrite").parquet(get_table_path(output.folder, _TABLE_NAME))
            write_json(output.spark, marker_path, True)
        self._table = output.read(
            _TABLE_NAME, StructType([*RATINGS]).add("month", "integer")
        )

    @property
    def ratings(self) -> DataFrame:
        return self._table.drop("month")

    def around(self, new_ratings: DataFrame) -> DataFrame:
        """Return historical ratings for the months in ``new_ratings``, which should be materialized."""
        # Safe to collect: valid dates have four-digit years, so there are fewer than 120,000 months.
        months = [
            month
            for (month,) in new_ratings.select(month_number("date"))
            .distinct()
            .collect()
        ]
        return self._table.filter(F.col("month").isin(months)).drop("month")
