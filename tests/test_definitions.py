"""Every job with a reference SQL query must return exactly the same result as that query."""

import pytest
from starloom.definitions import list_sql_jobs
from tests.support import (
    ConcurrentJobRunner,
    as_if_large,
    assert_matches_reference_sql,
    get_selected_jobs,
)


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir, request, tmp_path_factory):
    return ConcurrentJobRunner(
        spark, sample_dir, get_selected_jobs(request), tmp_path_factory.mktemp("out")
    )


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_dir, request, tmp_path_factory):
    with as_if_large(spark):
        return ConcurrentJobRunner(
            spark, odd_dir, get_selected_jobs(request), tmp_path_factory.mktemp("out")
        )


@pytest.fixture(scope="module")
def on_no_rows(spark, empty_dir, request, tmp_path_factory):
    return ConcurrentJobRunner(
        spark, empty_dir, get_selected_jobs(request), tmp_path_factory.mktemp("out")
    )


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_reference_sql_on_sample_data(job, on_sample):
    assert_matches_reference_sql(on_sample[job], job, on_sample.folder)


@pytest.mark.parametrize("job", list_sql_jobs())
def test_large_data_code_paths_match_reference_sql_on_edge_cases(job, on_odd_rows):
    assert on_odd_rows[job].num_rows > 0
    assert_matches_reference_sql(on_odd_rows[job], job, on_odd_rows.folder)
