"""Test graph, matrix and sketch operators against brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict
from contextlib import nullcontext
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from starloom.operators import graph, holdout, sketches
from starloom.operators.similar_users import similar_users
from starloom.operators.spectrum import singular_values
from starloom.plans import analytics, preparation, structure
from starloom.schemas import PROBE_PAIRS
from tests.support import (
    as_if_large,
    create_dataframe,
    get_physical_plan,
    sql,
    collect_sorted_rows,
)


@pytest.fixture(params=["sample", "odd"])
def folder(request, spark):
    """Yield the sample data directory, or the edge-case one with large-data code paths forced."""
    with as_if_large(spark) if request.param == "odd" else nullcontext():
        yield request.getfixturevalue(f"{request.param}_dir")


def neighbours(data_dir):
    adjacency = defaultdict(set)
    for movie, user in sql(
        data_dir, "SELECT movie_id, user_id FROM training"
    ).values.tolist():
        adjacency["movie", movie].add(("user", user))
        adjacency["user", user].add(("movie", movie))
    return adjacency


def test_dense_core(spark, folder):
    adjacency = neighbours(folder)
    while low_degree := {
        node for node, adjacent in adjacency.items() if len(adjacent) < 10
    }:
        adjacency = {
            node: adjacent - low_degree
            for node, adjacent in adjacency.items()
            if node not in low_degree
        }
    assert adjacency
    expected = sorted((*node, len(adjacent)) for node, adjacent in adjacency.items())
    assert collect_sorted_rows(structure.dense_rating_core(spark, folder)) == expected


def test_dense_core_prunes_dangling_path_and_can_be_empty(spark):
    cycle_edges = [(0, 0), (0, -1), (-1, 0), (-1, -1)]
    path_edges = [((i + 1) // 2, i // 2 + 1) for i in range(6)]
    edges_df = create_dataframe(spark, cycle_edges + path_edges, PROBE_PAIRS)
    assert collect_sorted_rows(graph.dense_core(edges_df, 2), "id", "n_links") == [
        (-1, 2),
        (-1, 2),
        (0, 2),
        (0, 2),
    ]
    assert graph.dense_core(edges_df, 3).isEmpty()


def test_partition_pruning_skips_most_edges_in_later_iterations(spark, monkeypatch):
    core_edges = [(-movie, -user) for movie in range(40) for user in range(40)]
    path_edges = [((i + 1) // 2, i // 2 + 1) for i in range(4)]
    leaf_edges = [(0, user) for user in range(100, 2_000)]
    read_counts = []
    original_in_buckets = graph.Adjacency.in_buckets

    def spy_in_buckets(adjacency, buckets):
        edges_df = original_in_buckets(adjacency, buckets)
        assert re.search(
            r"PartitionFilters: \[[^]]*bucket", get_physical_plan(edges_df, "formatted")
        )
        read_counts.append(edges_df.count())
        return edges_df

    monkeypatch.setattr(graph.Adjacency, "in_buckets", spy_in_buckets)
    core_df = graph.dense_core(
        create_dataframe(spark, core_edges + path_edges + leaf_edges, PROBE_PAIRS), 2
    )
    assert collect_sorted_rows(core_df, "n_links") == [(40,)] * 80
    assert len(read_counts) >= 3 and max(read_counts) < len(core_edges) / 2


def test_connected_components(spark, folder):
    adjacency, expected = neighbours(folder), []
    while adjacency:
        members, frontier = set(), {next(iter(adjacency))}
        while frontier:
            members |= frontier
            frontier = set().union(*map(adjacency.pop, frontier)) - members
        sizes = Counter(side for side, _ in members)
        expected += [
            (*node, min(members)[1], sizes["movie"], sizes["user"]) for node in members
        ]
    assert collect_sorted_rows(
        structure.rating_graph_components(spark, folder)
    ) == sorted(expected)


def test_long_chain_is_a_single_component(spark):
    chain_df = create_dataframe(
        spark, [(i // 2, (i + 1) // 2) for i in range(600)], PROBE_PAIRS
    )
    components_df = graph.connected_components(chain_df).drop("side", "id")
    assert Counter(collect_sorted_rows(components_df)) == {(0, 300, 301): 601}


def compute_exact_singular_values(cells):
    movies, users, ratings = map(np.array, zip(*cells))
    rows, columns = (np.unique(ids, return_inverse=True)[1] for ids in (users, movies))
    matrix = np.zeros((rows.max() + 1, columns.max() + 1))
    matrix[rows, columns] = ratings - ratings.mean()
    return np.linalg.svd(matrix, compute_uv=False)


def test_spectrum_matches_exact_svd(spark, folder):
    values = compute_exact_singular_values(
        sql(folder, "FROM current_training").values.tolist()
    )
    expected = np.column_stack(
        [range(1, 11), values[:10], values[:10] ** 2 / (values**2).sum()]
    )
    actual = collect_sorted_rows(structure.rating_matrix_spectrum(spark, folder))
    np.testing.assert_allclose(actual, expected, rtol=1e-3)


@pytest.mark.parametrize(
    "cells",
    [
        pytest.param(
            [(n, n, 1 + 4 * (n % 2)) for n in range(60)], id="all values equal"
        ),
        pytest.param(
            [(m, u, 1 + m % 5) for m in range(40) for u in range(12)], id="rank one"
        ),
        pytest.param(
            [(m, u, 1 + m * u % 5) for m in range(3) for u in range(30)], id="narrow"
        ),
        pytest.param(
            [(m, u, 1 + m * u % 5) for m in range(30) for u in range(3)], id="flat"
        ),
    ],
)
def test_spectrum_of_degenerate_matrices(spark, cells):
    spectrum_df = singular_values(
        create_dataframe(spark, cells, "movie_id bigint, user_id bigint, rating int"),
        10,
    )
    values = [value for _, value, _ in collect_sorted_rows(spectrum_df)]
    np.testing.assert_allclose(
        values, compute_exact_singular_values(cells)[:10], rtol=1e-3, atol=1e-9
    )


def test_explained_variance_ratio_is_null_for_constant_ratings(spark):
    ratings_df = create_dataframe(
        spark, [(1, 1, 4), (2, 2, 4)], "movie_id bigint, user_id bigint, rating int"
    )
    assert collect_sorted_rows(singular_values(ratings_df, 10)) == [
        (1, 0.0, None),
        (2, 0.0, None),
    ]


def assert_finds_similar_users(actual, edges):
    user_movies = defaultdict(set)
    for movie, user in edges:
        user_movies[user].add(movie)
    users = sorted(user for user, movies in user_movies.items() if len(movies) >= 10)
    similarities = [
        (
            a,
            b,
            len(user_movies[a] & user_movies[b]),
            len(user_movies[a] & user_movies[b]) / len(user_movies[a] | user_movies[b]),
        )
        for a, b in combinations(users, 2)
    ]
    matches = {row for row in similarities if row[3] >= 0.6}
    assert matches
    assert len(actual) == len(set(actual)) >= int(0.95 * len(matches))
    assert {row for row in matches if row[3] == 1} <= set(actual) <= matches


def test_similar_users(spark, folder):
    edges = sql(folder, "SELECT movie_id, user_id FROM clean").values.tolist()
    assert_finds_similar_users(
        collect_sorted_rows(structure.approx_similar_users(spark, folder)), edges
    )


def test_recall_holds_for_pairs_exactly_on_the_threshold(spark):
    rng, edges = random.Random(3), []
    for user in range(0, 600, 2):
        movies = rng.sample(range(2000), 20)
        edges += [(m, user) for m in movies[:16]] + [(m, user + 1) for m in movies[4:]]
    pairs_df = similar_users(create_dataframe(spark, edges, PROBE_PAIRS), 0.6, 10)
    assert_finds_similar_users(collect_sorted_rows(pairs_df), edges)


def test_approx_distinct_counts_and_range_queries_on_saved_sketches(
    spark, folder, out_dir
):
    count_exprs = "count(*), count(DISTINCT user_id), count(DISTINCT movie_id)"
    periods_query = "SELECT *, unnest([(date::TEXT)[:7], (date::TEXT)[:4], 'all']) AS period FROM valid"
    exact = sql(
        folder,
        f"SELECT period, {count_exprs} FROM ({periods_query}) GROUP BY 1 ORDER BY 1",
    )
    actual = collect_sorted_rows(analytics.approx_active_users(spark, folder, out_dir))
    assert [list(row[:2]) for row in actual] == exact.values[:, :2].tolist()
    for estimate, expected in zip(actual, exact.values):
        assert estimate[2:] == pytest.approx(tuple(expected[2:]), rel=0.05, abs=2)

    sketches_df = spark.read.parquet(f"{out_dir}/monthly_sketches.parquet")
    estimate = sketches.estimate_range(
        sketches_df, date(2018, 11, 15), date(2019, 2, 3)
    ).first()
    range_clause = "valid WHERE date BETWEEN '2018-11-01' AND '2019-02-28'"
    expected = sql(folder, f"SELECT {count_exprs} FROM {range_clause}")
    assert list(estimate) == pytest.approx(expected.values[0].tolist(), rel=0.05, abs=2)


def test_activity_quantiles(spark, folder):
    actual = collect_sorted_rows(analytics.approx_activity_quantiles(spark, folder))
    assert [percentile for _, percentile, *_ in actual] == [10, 25, 50, 75, 90, 99] * 2
    for side, percentile, n_ids, value in actual:
        counts = np.sort(
            sql(folder, f"SELECT count(*) AS n FROM clean GROUP BY {side}_id").n
        )
        ranks = np.flatnonzero(counts == value) + 1
        assert n_ids == len(counts)
        assert np.abs(ranks - n_ids * percentile / 100).min() <= 0.001 * n_ids + 1


def test_sampled_users_keep_their_whole_history(spark, folder):
    sample_df = preparation.sample_user_histories(spark, folder)
    sampled_users = {user for _, user, *_ in collect_sorted_rows(sample_df)}
    all_rows = collect_sorted_rows(
        preparation.mark_probe_ratings(spark, folder), *sample_df.columns
    )
    assert sampled_users
    assert collect_sorted_rows(sample_df) == [
        row for row in all_rows if row[1] in sampled_users
    ]


def test_sampling_is_uniform_for_strided_ids_and_depends_on_seed(spark):
    users_df = spark.range(0, 10**6, 100).toDF("user_id")
    sample_df, reseeded_df = (
        holdout.sample_users(users_df, 0.1, seed) for seed in (123, 124)
    )
    assert sample_df.count() == pytest.approx(1000, abs=121)
    assert sample_df.intersect(reseeded_df).count() < 150
