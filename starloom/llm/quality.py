"""Document quality classifier using calibrated kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, NeurIPS 2007), so training
reduces to one small linear system aggregated across partitions. Isotonic regression then calibrates
the ridge scores into probabilities. It is fitted on leave-one-out scores, so no held-out
calibration set is needed.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.vectors import from_matrix, gram_matrix, map_batches, to_matrix
from starloom.llm.texts import (
    split_ascii_words,
    byte_class,
    iter_texts,
    limit_arrow_batch_size,
)
from starloom.sources.workspace import materialize, release

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_BYTE_CLASSES = np.column_stack(
    [
        byte_class(members.encode())
        for members in (
            string.ascii_uppercase,
            string.digits,
            _PROSE_PUNCTUATION,
            "".join(set(string.punctuation) - set(_PROSE_PUNCTUATION)),
            " \t",
            "\n",
        )
    ]
).astype(float)
N_STATISTICS = _BYTE_CLASSES.shape[1] + 7

_EXAMPLES_PER_TASK = 20_000
# Bin width for calibrating ridge scores. Binning limits the rows collected to the driver.
_SCORE_STEP = 0.005
_SCORE_RANGE = (-1.0, 2.0)


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters. ``bandwidth`` is the kernel width in standard deviations of a statistic."""

    n_features: int = 384
    bandwidth: float = 4.0
    ridge: float = 0.05
    seed: int = 7


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, stddevs: np.ndarray, settings: QualitySettings) -> FourierFeatures:
        rng = np.random.default_rng(settings.seed)
        directions = rng.normal(size=(len(stddevs), settings.n_features))
        phases = rng.uniform(0, 2 * np.pi, settings.n_features)
        return cls(directions / (settings.bandwidth * stddevs[:, None]), phases)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.cos(statistics @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted ridge model with intercept ``prior`` and a probability calibration ``curve``."""

    features: FourierFeatures
    weights: np.ndarray
    prior: float
    curve: tuple[np.ndarray, np.ndarray]

    def probability(self, statistics: Column) -> Column:
        """Predict the probability of label 1 from a :func:`document_statistics` column."""

        @F.arrow_udf("double")
        def calibrated_score(rows: pa.Array) -> pa.Array:
            scores = (
                self.prior + self.features(to_matrix(rows, N_STATISTICS)) @ self.weights
            )
            return pa.array(np.interp(scores, *self.curve))

        return calibrated_score(statistics)


def document_statistics(text: Column) -> Column:
    """Compute an array of length, character class and repetition statistics over the full text.

    The statistics are language-independent. Null, empty and blank texts produce all zeros.
    """
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        rows = [_compute_text_statistics(text) for text in iter_texts(texts)]
        return from_matrix(np.array(rows).reshape(-1, N_STATISTICS))

    return compute_statistics(text)


def train_quality_model(
    examples: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a model to the :func:`document_statistics` of all rows whose ``label`` is 0 or 1.

    Examples are not deduplicated. With no labelled rows, the model always predicts 0.5. With only
    one class, it always predicts that label.
    """
    labelled_df = examples.filter(F.col("label").isin(0, 1))
    row_col = F.concat("statistics", F.array(F.col("label").cast("double"))).alias(
        "row"
    )
    training_df = materialize(labelled_df.select(row_col))
    stddev_exprs = [
        F.zeroifnull(F.stddev_pop(F.col("row")[i])) for i in range(N_STATISTICS)
    ]
    n_examples, prior, *stddevs = training_df.agg(
        F.count("*"), F.avg(F.col("row")[N_STATISTICS]), *stddev_exprs
    ).first()
    features = FourierFeatures.draw(np.maximum(stddevs, 0.01), settings)
    if n_examples:
        coalesced_df = training_df.coalesce(math.ceil(n_examples / _EXAMPLES_PER_TASK))
        model = _fit(coalesced_df, features, prior, settings.ridge)
    else:
        baseline = np.array([0.5])
        model = QualityModel(
            features, np.zeros(settings.n_features), 0.5, (baseline, baseline)
        )
    release(training_df)
    return model


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold``, preserving all columns.

    Rows are scored independently, without a shuffle. Null text is treated as empty.
    """
    return docs.filter(
        model.probability(document_statistics(F.col("text"))) >= threshold
    )


def fit_isotonic_curve(
    scores: np.ndarray, rates: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm and return each pool's mean score and rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, rates * counts, counts])[
        np.argsort(scores)
    ]:
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, sizes = np.transpose(pools)
    return score_sums / sizes, (label_sums / sizes).clip(0, 1)


def _fit(
    rows: DataFrame, features: FourierFeatures, prior: float, ridge: float
) -> QualityModel:
    def expand_features(block: np.ndarray) -> np.ndarray:
        return np.column_stack([features(block[:, :-1]), block[:, -1] - prior])

    gram = gram_matrix(rows, "row", N_STATISTICS + 1, expand_features)
    inverse = np.linalg.inv(gram[:-1, :-1] + ridge * np.eye(len(gram) - 1))
    weights = inverse @ gram[:-1, -1]

    def score_leave_one_out(batch: pa.RecordBatch) -> dict:
        block = to_matrix(batch["row"], N_STATISTICS + 1)
        design_matrix = features(block[:, :-1])
        labels = block[:, -1]
        leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
        scores = (prior + design_matrix @ weights - leverage * labels) / (1 - leverage)
        return {"score": scores.clip(*_SCORE_RANGE), "label": labels}

    score_bins_df = (
        map_batches(rows, score_leave_one_out, "score double, label double")
        .groupBy(F.floor(F.col("score") / _SCORE_STEP))
        .agg(F.avg("score"), F.avg("label"), F.count("*"))
    )
    _, scores, rates, counts = np.transpose(score_bins_df.collect())
    return QualityModel(
        features, weights, prior, fit_isotonic_curve(scores, rates, counts)
    )


def _compute_text_statistics(text: bytes) -> list[float]:
    words = split_ascii_words(text)
    if not words:
        return [0.0] * N_STATISTICS
    word_counts = Counter(words)
    lines = [line for line in text.splitlines() if line.strip()]
    n_trigrams = len(words) - 2
    n_distinct_trigrams = len(set(zip(words, words[1:], words[2:])))
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASSES
    )
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [
        *np.sqrt(class_counts / len(text)),
        math.log(len(words)),
        math.log(word_lengths.mean()),
        np.mean(word_lengths <= 3),
        len(word_counts) / len(words),
        math.sqrt((max(word_counts.values()) - 1) / len(words)),
        1 - n_distinct_trigrams / n_trigrams if n_trigrams > 0 else 0.0,
        1 - len(set(lines)) / len(lines),
    ]
