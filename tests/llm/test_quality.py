import zlib
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import jobs, quality
from tests.llm.corpus import documents, make_prose, make_words
from tests.support import create_dataframe, read_output_table, collect_sorted_rows

EXAMPLES_SCHEMA = "statistics array<double>, label int"


def make_spam(seed):
    """Generate synthetic spam: uppercase text, symbol-heavy text or a single repeated word."""
    words = make_words(seed, 20 + seed % 150)
    return ("!! ".join(words).upper(), "$$$ ".join(words), f"{words[0]} " * len(words))[
        seed % 3
    ]


def make_examples_df(spark, rows):
    labeled_df = create_dataframe(spark, rows, "text string, label int")
    return labeled_df.withColumn(
        "statistics", quality.document_statistics(F.col("text"))
    )


def score_texts(spark, model, texts):
    docs_df = documents(spark, list(enumerate(texts)))
    score_col = model.probability(quality.document_statistics(F.col("text")))
    return [
        score for _, score in collect_sorted_rows(docs_df.select("doc_id", score_col))
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(make_prose(n, 2 + n % 20), 1) for n in range(200)] + [
        (make_spam(n), 0) for n in range(90)
    ]
    edge_case_rows = [
        (None, 0),
        ("", 0),
        ("", 0),
        (" ", 0),
        (make_spam(1), None),
        (make_spam(2), 7),
    ]
    return quality.train_quality_model(make_examples_df(spark, rows + edge_case_rows))


def test_model_separates_unseen_prose_from_spam(spark, model):
    assert (
        min(
            score_texts(
                spark, model, [make_prose(n, 3 + n % 15) for n in range(1000, 1050)]
            )
        )
        > 0.9
    )
    assert (
        max(score_texts(spark, model, [make_spam(n) for n in range(1000, 1050)])) < 0.3
    )


def test_edge_case_texts_get_valid_probabilities(spark, model):
    null_score, empty_score, *other_scores = score_texts(
        spark, model, [None, "", "x", "\x00", "日本語", make_prose(1, 30_000)]
    )
    assert null_score == empty_score < 0.3
    assert all(0 <= score <= 1 for score in other_scores)


def test_filter_preserves_schema_and_duplicate_rows(spark, model):
    clean_text = make_prose(5000, 10)
    docs_df = documents(
        spark,
        [
            (1, clean_text),
            (1, clean_text),
            (None, clean_text),
            (2, make_spam(5000)),
            (3, None),
        ],
    )
    filtered_df = quality.drop_low_quality(docs_df, model, 0.3)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,), (1,), (None,)]
    assert quality.drop_low_quality(documents(spark, []), model, 0.3).count() == 0


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 0.5), ([("a", 1)], 1), ([("a", 0)] * 2, 0)]
)
def test_insufficient_labels_yield_constant_score(spark, rows, expected):
    model = quality.train_quality_model(make_examples_df(spark, rows))
    assert score_texts(spark, model, ["some text", None]) == [expected] * 2


def test_distributed_normal_equations_match_local_solution(spark, monkeypatch):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_TASK", 50)
    points = np.random.default_rng(1).normal(size=(300, quality.N_STATISTICS))
    labels = (np.abs(points[:, 0]) > 0.7).astype(int)
    examples_df = create_dataframe(
        spark, list(zip(points.tolist(), labels.tolist())), EXAMPLES_SCHEMA
    ).repartition(6)
    model = quality.train_quality_model(
        examples_df, quality.QualitySettings(n_features=40, ridge=0.5)
    )
    features = model.features(points)
    normal_equations = features.T @ features + 0.5 * np.eye(40), features.T @ (
        labels - labels.mean()
    )
    np.testing.assert_allclose(
        model.weights, np.linalg.solve(*normal_equations), atol=1e-9
    )


def test_fourier_features_approximate_gaussian_kernel():
    settings = quality.QualitySettings(n_features=20_000, bandwidth=2.0)
    points = np.random.default_rng(1).normal(size=(8, 5))
    features = quality.FourierFeatures.draw(np.ones(5), settings)(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T, np.exp(-squared_distances / 8), atol=0.03
    )


def test_isotonic_calibration_matches_max_min_formula():
    rng = Random(1)
    rates = np.array([rng.random() * n / 30 for n in range(30)])
    counts = np.array([rng.randint(1, 9) for _ in rates])

    def weighted_mean(first, last):
        return np.average(rates[first : last + 1], weights=counts[first : last + 1])

    expected = [
        max(min(weighted_mean(a, b) for b in range(n, 30)) for a in range(n + 1))
        for n in range(30)
    ]
    _, fitted = quality.fit_isotonic_curve(np.arange(30.0), rates, counts)
    np.testing.assert_allclose(fitted, np.unique(expected))


def test_job_is_accurate_on_held_out_labels(spark, sample_dir):
    data_dir = Path(sample_dir).with_name("sf0.01")
    scored_pdf = jobs.score_quality(spark, str(data_dir)).toPandas()
    assert sorted(scored_pdf.doc_id) == sorted(
        read_output_table(data_dir, "documents").doc_id
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    assert list(scored_pdf.predicted) == list(scored_pdf.score >= 0.3)
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        read_output_table(data_dir, "labels")
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.95
