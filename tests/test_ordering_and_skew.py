import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from starloom.functions.dates import floor_div
from starloom.operators import ordering
from starloom.operators.skew import HotKeys, PrepartitionedTable, SkewJoin, attach
from tests.support import (
    as_if_large,
    create_dataframe,
    get_physical_plan,
    settings,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def large(spark):
    with as_if_large(spark), settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        yield


def create_shuffled_dataframe(spark, rows, schema):
    return create_dataframe(spark, random.Random(1).sample(rows, len(rows)), schema)


@pytest.mark.parametrize("max_runs", [2, 100])
def test_row_ids_are_consecutive_for_sparse_64_bit_keys(spark, monkeypatch, max_runs):
    monkeypatch.setattr(ordering, "MAX_RUNS", max_runs)
    keys = [-(2**63), *range(-(10**15), 10**15, 10**13), 2**63 - 1]
    df = create_shuffled_dataframe(spark, [(key,) for key in keys], "key bigint")
    numbered = ordering.with_row_id(df, ["key"])
    assert collect_sorted_rows(numbered, "row_id", "key") == list(enumerate(keys))


def test_row_ids_are_stable_after_filter_or_join(spark):
    numbered = ordering.with_row_id(spark.range(100), [F.desc("id")])
    assert collect_sorted_rows(numbered.filter("id = 40")) == [(40, 59)]
    filter_keys = F.broadcast(spark.range(40, 41))
    assert collect_sorted_rows(numbered.join(filter_keys, "id", "left_semi")) == [
        (40, 59)
    ]
    assert (
        collect_sorted_rows(numbered.union(numbered).coalesce(1).filter("id = 40"))
        == [(40, 59)] * 2
    )


def test_forward_fill_spans_all_null_partitions(spark):
    rows = [(n, f"at {n}" if n in (3, 4, 180) else None) for n in range(200)]
    sorted_df = ordering.sort_into_partitions(
        create_shuffled_dataframe(spark, rows, "n int, value string"), ["n"]
    )
    expected = [None] * 3 + ["at 3"] + ["at 4"] * 176 + ["at 180"] * 20
    filled = ordering.forward_fill(
        ordering.with_partition_id(sorted_df), ["n"], "value"
    )
    assert collect_sorted_rows(filled, "n", "value") == list(enumerate(expected))


def test_running_sum_spans_partitions(spark):
    sizes = [n % 7 for n in range(200)]
    df = create_shuffled_dataframe(spark, list(enumerate(sizes)), "n int, size int")
    running_sums = ordering.with_running_sum(df, ["n"], "size", "sum")
    assert collect_sorted_rows(running_sums, "n", "sum") == list(
        enumerate(accumulate(sizes))
    )


def test_rank_within_handles_groups_spanning_partitions(spark):
    rows = [(1, n) for n in range(150)] + [(2, 5), (2, 9), (None, 1)]
    ranked = ordering.rank_within(
        create_shuffled_dataframe(spark, rows, "key int, n int"), "key", ["n"], "place"
    )
    expected = [(1, n, n + 1, 150) for n in range(150)] + [(2, 5, 1, 2), (2, 9, 2, 2)]
    assert collect_sorted_rows(ranked) == [*expected, (None, 1, None, None)]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where keys 0 and 1 each hold a third of the rows and some keys are null."""
    return spark.range(6000).selectExpr(
        "IF(id < 4000, id % 2, nullif(id % 500, 7)) AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = create_dataframe(
        spark, [(0, "a"), (0, "b"), (9, "c"), (None, "d")], "key int, value string"
    )
    assert collect_sorted_rows(
        attach(skewed, {"key": lookup}, how)
    ) == collect_sorted_rows(skewed.join(lookup, "key", how))


@pytest.mark.parametrize("buckets", [1, 1 << 20])
def test_salting_distributes_hot_keys_across_partitions(
    spark, skewed, monkeypatch, buckets
):
    monkeypatch.setattr("starloom.operators.skew.KEY_BUCKETS", buckets)

    def get_max_partition_rows(df):
        return max(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )

    lookup = spark.range(500).toDF("key")
    assert get_max_partition_rows(skewed.join(lookup, "key")) > 2000
    assert get_max_partition_rows(SkewJoin(skewed, "key").join(lookup)) < 1300


def test_estimated_salt_counts_track_key_frequency_and_preserve_rows(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id < 120000, -1 - id div 100000, id) AS key", "id"
    )
    keys = spark.range(-2, 300_000).toDF("key")
    salt_counts_df = HotKeys(df, "key", 10_000).with_slices(keys, "slices")
    salt_counts = dict(salt_counts_df.filter("slices > 1").collect())
    assert salt_counts == {-1: pytest.approx(10, abs=2), -2: pytest.approx(2, abs=1)}
    assert SkewJoin(df, "key", 10_000).join(keys).count() == 300_000


@pytest.mark.parametrize("key", ["key", "id"])
def test_join_does_not_reshuffle_prepartitioned_table(spark, skewed, key):
    lookup = spark.range(1000).selectExpr(f"id div 2 AS {key}")
    with PrepartitionedTable(skewed, key) as prepartitioned:
        prepartitioned.rows.count()
        joined = prepartitioned.join(lookup)
        plan_above_cache = get_physical_plan(joined).split("InMemoryTableScan")[0]
        assert (
            "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache
        )
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            skewed.join(lookup, key)
        )


def test_small_lookup_is_broadcast_without_counting_keys(spark, skewed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        failing_df = skewed.filter(F.assert_true(F.col("id") < 0).isNull())
        assert attach(failing_df, {"key": spark.range(5).toDF("key")}).columns == [
            "key",
            "id",
        ]


def test_floor_div_is_exact_and_rounds_down(spark):
    values = [-(2**63), -11, -10, -1, 0, 9, 2**63 - 1]
    df = create_dataframe(spark, [(value,) for value in values], "value bigint")
    assert collect_sorted_rows(df.select(floor_div(F.col("value"), 10))) == [
        (value // 10,) for value in values
    ]
