import math
from itertools import product

import numpy as np
import pytest

from starloom.llm import jobs
from starloom.llm.embedding_dedup import CellSettings, embedding_groups, fit_centres
from tests.llm.corpus import (
    as_if_huge,
    in_order,
    min_reachable_ids,
    with_conflicting_columns,
)
from tests.support import create_dataframe, read_output_table, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, label int, embedding array<double>"


def reference_groups(rows, threshold):
    def normalize(vec_id, label, vector):
        if None in (vec_id, label) or not vector or None in vector:
            return None
        norm = math.hypot(*vector)
        return np.array(vector) / norm if 0 < norm < math.inf else None

    unit_vectors = [normalize(*row) for row in rows]

    def is_similar(a, b):
        if (
            a == b
            or unit_vectors[a] is None
            or unit_vectors[b] is None
            or rows[a][1] != rows[b][1]
        ):
            return False
        return (
            len(unit_vectors[a]) == len(unit_vectors[b])
            and unit_vectors[a] @ unit_vectors[b] >= threshold
        )

    ids = [row[0] for row in rows]
    degrees = [
        sum(is_similar(a, b) for b in range(len(rows))) for a in range(len(rows))
    ]
    component_ids = min_reachable_ids(ids, is_similar)
    return in_order(
        (*row, row[0] == row[2]) for row in zip(ids, degrees, component_ids)
    )


def test_finds_all_similar_pairs_across_boundaries_and_in_skewed_cells(spark):
    rng = np.random.default_rng(1)
    # In three dimensions, many similar pairs span a cell boundary.
    scattered = rng.normal(size=(330, 3)).tolist()
    clustered = (np.array([1, 2, 3]) + rng.normal(scale=0.3, size=(120, 3))).tolist()
    rows = [
        (n, n % 2, vector)
        for n, vector in enumerate(scattered + clustered + [[1.0, 0, 0]] * 150)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0],
        [1.0, None, 0],
        [math.nan, 1, 0],
        [math.inf, 1, 0],
    ]
    rows += [(1000 + n, 1, vector) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (2000, None, [1.0, 0, 0]),
        (2001, None, [1.0, 0, 0]),
        (None, 1, [1.0, 0, 0]),
    ]
    rows += [
        (-5, 1, [1.0, 0]),
        (2002, 1, [1e300, 1e290]),
        (2003, 1, [1e-300, -0.0]),
        rows[7],
    ]
    with as_if_huge(spark):
        vectors_df = with_conflicting_columns(
            create_dataframe(spark, rows, VECTORS_SCHEMA)
        )
        actual = collect_sorted_rows(
            embedding_groups(vectors_df, 0.98, CellSettings(cell_size=16, iterations=2))
        )
    assert actual == reference_groups(rows, 0.98)


def test_pair_with_midpoint_on_cell_boundary_is_counted_once(spark, monkeypatch):
    centroids = np.eye(3)[[0, 1, 2, 1]]
    monkeypatch.setattr(
        "starloom.llm.embedding_dedup.fit_centres", lambda *_: centroids
    )
    rows = [
        (n, 1, list(vector))
        for n, vector in enumerate(product((9.0, 10.0, 11.0), repeat=3))
    ]
    assert collect_sorted_rows(
        embedding_groups(create_dataframe(spark, rows, VECTORS_SCHEMA))
    ) == reference_groups(rows, 0.98)


def test_centroids_are_normalized_mean_directions(spark):
    angles = [
        base + offset
        for base in (0, math.pi / 2)
        for offset in np.linspace(-0.1, 0.1, 20)
    ]
    rows = [
        (n, 1, 2, [(n + 1) * math.cos(a), (n + 1) * math.sin(a)])
        for n, a in enumerate(angles)
    ]
    vectors_df = create_dataframe(
        spark, rows, "node bigint, label int, dimension int, embedding array<double>"
    )
    centroids = fit_centres(vectors_df, CellSettings(cell_size=20))
    assert np.array(sorted(centroids.tolist())) == pytest.approx(
        np.array([[0, 1], [1, 0]]), abs=1e-9
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(create_dataframe(spark, [], VECTORS_SCHEMA)).count() == 0


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    embeddings_pdf = read_output_table(sample_dir, "embeddings")
    rows = [
        (row.vec_id, row.label, row.embedding.tolist())
        for row in embeddings_pdf.itertuples()
    ]
    groups_df = jobs.group_similar_embeddings(
        spark, sample_dir, 0.3, CellSettings(cell_size=20)
    )
    assert collect_sorted_rows(groups_df) == reference_groups(rows, 0.3)
