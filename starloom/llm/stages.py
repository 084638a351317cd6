"""Pipeline stages that turn a raw corpus into training sequences.

Each stage takes a Spark session, the previous stage's output and the directory containing the
auxiliary tables. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import packing, quality
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.documents import is_held_out, temp_column_name
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.span_dedup import remove_repeated_spans
from starloom.operators.skew import will_broadcast
from starloom.sources.tables import read_table, get_table_path

QUALITY_THRESHOLD = 0.3
QUALITY_FOLDS = 5
SEQUENCE_LENGTH = 1_024
END_ID = 2


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality model on ``labels`` and drop documents that score below the threshold.

    Null text is treated as empty, and duplicate rows get the same result. If there are no usable
    labels, all rows are kept.
    """
    statistics = quality.document_statistics(F.col("text")).alias("statistics")
    labels_df = load_table(spark, data_dir, "labels")
    # Joining first avoids computing statistics for unlabelled texts. Only do so when the labels
    # can be broadcast, since the join would otherwise shuffle every text.
    if will_broadcast(labels_df):
        labelled_df = with_training_labels(docs.select("doc_id", "text"), labels_df)
        examples_df = labelled_df.select(statistics, "label")
    else:
        examples_df = with_training_labels(docs.select("doc_id", statistics), labels_df)
    return quality.drop_low_quality(
        docs, quality.train_quality_model(examples_df), QUALITY_THRESHOLD
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near-duplicates.

    Exact duplicate rows share a group, as do all null and blank texts.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate passages and drop any documents left empty as a result.

    Updates ``n_chars`` if the column exists. Null and empty input texts pass through unchanged.
    """
    removed_col = temp_column_name()
    cleaned_df = remove_repeated_spans(docs, removed=removed_col)
    is_unchanged = F.col(removed_col) == 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(length)
        cleaned_df = cleaned_df.withColumn("n_chars", n_chars)
    return cleaned_df.filter(is_unchanged | (F.col("text") != "")).drop(removed_col)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def plan_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize documents into pieces and pack them into training sequences.

    Returns each piece's sequence, its position in that sequence and the CRC-32 of its token ids.
    A null or empty text produces one token. Duplicate rows are each packed.
    """
    pieces_df = packing.tokenize_pieces(docs, capacity, end_id, tokenizer_file)
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, get_table_path(data_dir, name))


def with_training_labels(docs: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join ``quality`` onto the documents as ``label``, excluding unlabelled and held-out rows."""
    train_df = labels_df.filter(~is_held_out(QUALITY_FOLDS)).selectExpr(
        "doc_id", "quality AS label"
    )
    return docs.join(train_df.distinct(), "doc_id")
