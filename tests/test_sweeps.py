"""Test that iterating over per-user rows matches reference results without shuffling user vectors."""

import re
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.recommendation import ALS

from starloom import schemas
from starloom.models import least_squares
from starloom.models.als import AlsTrainer, train_als
from starloom.models.factors import score_pairs
from starloom.models.settings import AlsSettings
from starloom.operators.skew import SkewJoin
from starloom.operators.spectrum import singular_values
from starloom.sources.workspace import materialize
from tests.support import create_dataframe, collect_sorted_rows


@pytest.fixture(scope="module")
def ratings(spark):
    """Short and long user histories over several movie blocks, with duplicate pairs and 64-bit IDs."""
    rng = np.random.default_rng(0)
    users = np.repeat(
        [*range(-5, 295), 2**40], [*rng.choice([1, 2, 3, 12, 45], 300), 70]
    )
    movies = rng.choice([*range(200), -(2**50)], len(users))
    rows = zip(movies.tolist(), users.tolist(), rng.integers(1, 6, len(users)).tolist())
    return materialize(create_dataframe(spark, rows, schemas.RATINGS))


@pytest.fixture(scope="module")
def crowd(spark):
    columns = (
        "id % 7 AS movie_id",
        "id DIV 2 AS user_id",
        "tinyint(1 + id % 5) AS rating",
    )
    return materialize(spark.range(60_000).selectExpr(*columns))


@pytest.fixture
def mllib_fits(monkeypatch):
    """Record the max iterations and checkpoint interval of each MLlib ALS.fit call."""
    fit_calls, original_fit = [], ALS.fit

    def spy_fit(estimator, df):
        fit_calls.append((estimator.getMaxIter(), estimator.getCheckpointInterval()))
        return original_fit(estimator, df)

    monkeypatch.setattr(ALS, "fit", spy_fit)
    return fit_calls


@pytest.mark.parametrize(
    "settings",
    [
        AlsSettings(max_iter=3),
        AlsSettings(max_iter=2, nonnegative=False),
        AlsSettings(
            rank=5, max_iter=2, nonnegative=False, implicit=True, alpha=10.0, blocks=3
        ),
    ],
)
def test_sweep_based_als_matches_mllib(ratings, settings, monkeypatch):
    def fit_and_score(use_sweeps):
        monkeypatch.setattr(AlsTrainer, "_sums_are_lighter", lambda *_: use_sweeps)
        model = trainer.fit(settings)
        counts = [
            collect_sorted_rows(factors_df.drop("factors"))
            for factors_df in (model.users, model.movies)
        ]
        return counts, collect_sorted_rows(
            score_pairs(model, ratings), *schemas.PAIR_KEY, "prediction"
        )

    trainer = AlsTrainer(ratings)
    (counts, actual), (expected_counts, expected) = fit_and_score(True), fit_and_score(
        False
    )
    assert counts == expected_counts
    assert_allclose(actual, expected, rtol=0, atol=1e-4)


def test_als_avoids_per_iteration_factor_shuffle_for_many_users(crowd, mllib_fits):
    model = train_als(crowd, AlsSettings(rank=3, max_iter=2))
    assert [iterations for iterations, _ in mllib_fits] == [0]
    assert (model.users.count(), model.movies.count()) == (30_000, 7)


def test_oversized_catalog_falls_back_to_mllib_with_checkpointing(
    crowd, mllib_fits, monkeypatch
):
    monkeypatch.setattr("starloom.operators.user_rows.MAX_SUMS", 10)
    assert train_als(crowd, AlsSettings(rank=3, max_iter=3)).users.count() == 30_000
    assert mllib_fits == [(3, 2)]


@pytest.mark.parametrize("bulk_exchanges", [1, 20])
@pytest.mark.parametrize("nonnegative", [False, True])
def test_short_history_solver_matches_full_normal_equations(
    monkeypatch, bulk_exchanges, nonnegative
):
    monkeypatch.setattr(least_squares, "_BULK_EXCHANGES", bulk_exchanges)
    settings = replace(AlsSettings(rank=8), nonnegative=nonnegative)
    augmented = np.random.default_rng(1).normal(size=(200, 4, 9))
    gram_matrices = augmented.transpose(0, 2, 1) @ augmented
    expected = least_squares.solve_products(
        gram_matrices, np.full(200, 4), settings, None
    )
    actual = least_squares.solve_from_vectors(
        augmented[..., :-1], augmented[..., -1], settings, None
    )
    assert_allclose(actual, expected, atol=1e-8)


@pytest.mark.parametrize("block_fits", [True, False])
def test_spectrum_joins_ratings_only_when_block_is_too_large(
    spark, block_fits, monkeypatch
):
    monkeypatch.setattr("starloom.operators.user_rows.RATINGS_AT_ONCE", 20)
    if block_fits:
        monkeypatch.delattr(SkewJoin, "join")
    else:
        monkeypatch.setattr("starloom.operators.user_rows.MAX_SUMS", 0)
    matrix = np.random.default_rng(2).integers(0, 6, (12, 90))
    rows = [
        (3 * movie, user, int(rating))
        for (movie, user), rating in np.ndenumerate(matrix)
        if rating
    ]
    spectrum_df = singular_values(
        materialize(create_dataframe(spark, rows, schemas.RATINGS)), 3
    )
    expected = np.linalg.svd(np.where(matrix, matrix - matrix[matrix > 0].mean(), 0))[
        1
    ][:3]
    assert_allclose(
        [row[1] for row in collect_sorted_rows(spectrum_df)], expected, rtol=1e-6
    )
