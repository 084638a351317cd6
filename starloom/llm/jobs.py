"""Jobs that run the corpus operators on a directory of Parquet tables.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``),
``benchmark`` (``item_id``, ``text``), ``embeddings`` (``vec_id``, ``embedding``, ``label``),
``pages`` (``page_id``, ``url``, ``html``) and ``conversations`` (``conv_id``, ``turn``, ``role``,
``text``). Each job requires only the tables it reads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import chat, licenses, packing, quality, stages
from starloom.llm.decontamination import SeedSettings, flag_contaminated
from starloom.llm.documents import is_held_out
from starloom.llm.embedding_dedup import CellSettings, embedding_groups
from starloom.llm.html_extraction import (
    ExtractionSettings,
    extract_main_text,
    train_extractor,
)
from starloom.llm.license_texts import PROPRIETARY, UNKNOWN
from starloom.llm.sentences import SpanSettings
from starloom.llm.simhash import simhash_groups
from starloom.llm.span_dedup import remove_repeated_spans
from starloom.llm.stages import load_table
from starloom.llm.suffix_tree import TreeSettings, score_texts, train_suffix_tree
from starloom.sources.workspace import materialize


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash_groups(
        load_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", hex_fingerprint, "component_id")


def score_quality(
    spark: SparkSession,
    data_dir: str,
    threshold: float = stages.QUALITY_THRESHOLD,
    settings: quality.QualitySettings = quality.QualitySettings(),
) -> DataFrame:
    """Predict the probability that each document is high quality.

    One in five documents is marked ``held_out``, and its label is excluded from training.
    """
    statistics = quality.document_statistics(F.col("text")).alias("statistics")
    features = materialize(
        load_table(spark, data_dir, "documents").select("doc_id", statistics)
    )
    examples = stages.with_training_labels(
        features, load_table(spark, data_dir, "labels")
    )
    score = quality.train_quality_model(examples, settings).probability(
        F.col("statistics")
    )
    held_out = is_held_out(stages.QUALITY_FOLDS).alias("held_out")
    scored = features.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def score_likelihood(
    spark: SparkSession,
    data_dir: str,
    folds: int = 10,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Score each document with a language model trained on the corpus and with a unigram baseline.

    One in ``folds`` documents is marked ``held_out`` and excluded from training.
    """
    docs = load_table(spark, data_dir, "documents")
    tree = train_suffix_tree(docs.filter(~is_held_out(folds)), settings)
    return score_texts(docs, tree).select(
        "doc_id",
        is_held_out(folds).alias("held_out"),
        *("n_tokens", "n_known"),
        F.lit(tree.n_tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score"),
    )


def format_conversations(
    spark: SparkSession, data_dir: str, max_turns: int = 512
) -> DataFrame:
    """Format conversations as training examples, with the loss applied only to assistant text."""
    formatted = chat.format_turns(load_table(spark, data_dir, "conversations"))
    return chat.assemble_examples(formatted, max_turns)


def group_similar_embeddings(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.98,
    settings: CellSettings = CellSettings(),
) -> DataFrame:
    """Group embeddings by cosine similarity within each label and mark one per group as kept."""
    return embedding_groups(
        load_table(spark, data_dir, "embeddings"), threshold, settings
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = stages.SEQUENCE_LENGTH,
    end_id: int = stages.END_ID,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return the sequence packing plan, with the position and checksum of each document chunk."""
    docs = load_table(spark, data_dir, "documents")
    return stages.plan_sequences(
        spark, docs, data_dir, capacity, end_id, tokenizer_file
    )


def build_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = stages.SEQUENCE_LENGTH,
    end_id: int = stages.END_ID,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize the documents and pack them into training sequences of token ids."""
    docs = load_table(spark, data_dir, "documents")
    pieces = packing.tokenize_pieces(docs, capacity, end_id, tokenizer_file)
    return packing.assemble_sequences(packing.pack_pieces(pieces, capacity))


def flag_benchmark_overlaps(
    spark: SparkSession, data_dir: str, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Flag documents that contain part of a benchmark item, allowing a few word substitutions."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark, settings)


def cut_repeated_passages(
    spark: SparkSession, data_dir: str, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs, settings)


def extract_page_text(
    spark: SparkSession,
    data_dir: str,
    settings: ExtractionSettings = ExtractionSettings(),
) -> DataFrame:
    """Extract each web page's main text, removing menus, ads, comments and other boilerplate."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, train_extractor(pages, settings))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def identify_licenses(
    spark: SparkSession,
    data_dir: str,
    settings: licenses.LicenseSettings = licenses.LicenseSettings(),
) -> DataFrame:
    """Identify each document's license family, or "unknown" if no license notice is confirmed.

    ``license``, ``probability`` and ``similarity`` come from the first confirmed notice, since a
    document states its own license before any that it cites or bundles. "All rights reserved" is
    only a fallback when no license grant is found, as many open-source licenses also start with it.
    ``families`` lists the families of all confirmed notices. ``n_unconfirmed`` counts the candidate
    paragraphs that may need manual review.
    """
    docs = load_table(spark, data_dir, "documents")
    scanned = licenses.scan_licenses(docs, licenses.train_license_model(docs, settings))
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    non_proprietary = F.filter(
        confirmed, lambda finding: finding["family"] != PROPRIETARY
    )
    primary_finding = F.coalesce(F.get(non_proprietary, 0), F.get(confirmed, 0))
    return scanned.select(
        "doc_id",
        F.coalesce(primary_finding["family"], F.lit(UNKNOWN)).alias("license"),
        primary_finding["probability"].alias("probability"),
        primary_finding["similarity"].alias("similarity"),
        F.array_join(F.sort_array(F.array_distinct(confirmed["family"])), ",").alias(
            "families"
        ),
        (F.size("findings") - F.size(confirmed)).alias("n_unconfirmed"),
    )
