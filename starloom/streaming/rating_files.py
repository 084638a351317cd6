"""Streaming ingestion of rating log files.

Spark batches files by arrival time, but movie blocks span files in name order. A micro-batch
therefore only sets the end position, and all unprocessed lines up to it are read from the source.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators import blocks, faults
from starloom.operators.checks import DataQualityError
from starloom.operators.profiling import count_by_value
from starloom.schemas import LINE_ORDER
from starloom.sources.lines import (
    RATING_LOGS,
    relative_file_name,
    build_text_reader_options,
)
from starloom.sources.workspace import materialize
from starloom.streaming.runner import TriggerSettings, StreamJob

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_END_OF_FILE = 2**63 - 1
_START_POSITION = ["", -_END_OF_FILE]


def stream_rating_files(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Append incoming rating logs to ``flat_ratings``, handling blocks that span files.

    Files must be complete on arrival. The job fails if a file arrives after one with a later name
    was ingested, because its lines and those stored after it could be assigned to the wrong movie.
    """
    job = StreamJob(spark, out_dir, pace)
    ratings_table = job.versioned("flat_ratings", schema=schemas.FLAT_RATINGS)
    skipped_table = job.versioned("skipped_rating_lines")
    ingested_files_table = job.versioned("ingested_files")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        position = ratings_table.notes.get("position", _START_POSITION)
        if ingested_files_table.version:
            _reject_late_files(batch_df, ingested_files_table.read(), position)
        end_position = list(
            batch_df.agg(F.max(F.struct(*LINE_ORDER))).first()[0] or _START_POSITION
        )
        if end_position <= position:
            return
        lines = RATING_LOGS.read(
            spark, source, lambda name: name.between(position[0], end_position[0])
        )
        lines = lines.filter(
            _is_after_position(position) & ~_is_after_position(end_position)
        )
        open_block = ratings_table.notes.get("open_block")
        parsed = materialize(blocks.parse_blocks(lines, blocks.RATING, open_block))

        ingested_files_table.commit(lines.select("file_name").distinct())
        rejected = faults.rejected_lines(parsed)
        rejected = rejected.filter(
            _is_after_position(skipped_table.notes.get("position", _START_POSITION))
        )
        reason_counts = Counter(count_by_value(rejected, "reason")) + Counter(
            skipped_table.notes.get("reasons")
        )
        skipped_table.commit(rejected, position=end_position, reasons=reason_counts)
        job.report("skipped_rating_lines", **reason_counts)
        # Commit the position and open block atomically with the rows, so restarts are consistent.
        ratings_table.commit(
            faults.sound_lines(parsed).drop("seq"),
            position=end_position,
            open_block=blocks.find_last_header(lines) or open_block,
        )

    job.run(
        job.to_handler(
            _stream_arrivals(job, source),
            "flat_ratings",
            process_batch,
            prepare=_get_last_line_numbers,
        )
    )
    return ratings_table.read()


def _stream_arrivals(job: StreamJob, source: str) -> DataFrame:
    """Return a stream of ``file_name`` and ``line_no``. Text files are listed but not opened."""
    spark = job.spark
    if RATING_LOGS.is_table(spark, source):
        return job.read_stream(source, RATING_LOGS.table, schemas.TEXT_LINES).select(
            *LINE_ORDER
        )
    reader = job.reader().options(
        **build_text_reader_options(RATING_LOGS.names_in(spark, source))
    )
    files = (
        reader.format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
        .load(source)
        .filter("length > 0")
    )
    return files.select(relative_file_name(spark, source), F.lit(_END_OF_FILE)).toDF(
        *LINE_ORDER
    )


def _get_last_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(F.max("line_no").alias("line_no"))


def _reject_late_files(
    batch_df: DataFrame, ingested_files: DataFrame, position: list
) -> None:
    earlier_files = batch_df.filter(F.col("file_name") < position[0])
    late_file = earlier_files.join(ingested_files, "file_name", "left_anti").first()
    if late_file:
        raise DataQualityError(
            f"{late_file.file_name} arrived after {position[0]}, out of name order"
        )


def _is_after_position(position: list) -> Column:
    file_name, line_no = position
    is_later_in_file = (F.col("file_name") == file_name) & (F.col("line_no") > line_no)
    return (F.col("file_name") > file_name) | is_later_in_file
