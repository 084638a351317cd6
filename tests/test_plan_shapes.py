"""Check physical plans for regressions that only matter at scale and that other tests would miss."""

import re

import pytest

from starloom.models.factors import FactorModel, score_pairs
from starloom.models.settings import AlsSettings
from starloom.operators import audits, blocks, features
from starloom.sources.dataset import open_dataset
from starloom.sources.lines import RATING_LOGS
from tests.support import get_physical_plan, settings

# The JVM does not JIT-compile methods above this bytecode size, so they run many times slower.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture(scope="module")
def data(spark, sample_dir):
    return open_dataset(spark, sample_dir)


def test_cleaning_uses_predicate_pushdown_partial_aggregation_and_one_shuffle(data):
    plan = get_physical_plan(data.ratings, "formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(rating,1\)", plan)
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "partial_min_by" in plan and "Sort" not in plan


def test_per_user_reports_avoid_sorts_and_windows(data):
    ratings = data.ratings
    for report in (
        features.user_features(ratings),
        audits.find_suspicious_raters(ratings, 1, 1),
    ):
        assert not re.search("Sort|Window", get_physical_plan(report))


def test_parse_blocks_avoids_shuffle_with_few_headers(spark, sample_dir):
    parsed = blocks.parse_blocks(RATING_LOGS.read(spark, sample_dir), blocks.RATING)
    assert not re.search(
        "partitioning|SinglePartition|Window", get_physical_plan(parsed)
    )


def test_generated_methods_stay_below_jit_size_limit(spark, sample_dir, data):
    def create_factors(id_col):
        return data.requests.selectExpr(
            id_col, "array_repeat(float(seq), 50) AS factors"
        )

    model = FactorModel(
        create_factors("user_id"),
        create_factors("movie_id"),
        AlsSettings(rank=50),
        3.0,
        1,
    )
    parsed = blocks.parse_blocks(RATING_LOGS.read(spark, sample_dir), blocks.RATING)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        scored = score_pairs(model, data.requests)
        for df in (parsed, features.user_features(data.training), scored):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")
            )
            assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT
