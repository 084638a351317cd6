from datetime import date, datetime

import pytest

from starloom import schemas
from starloom.operators import cleaning, features, holdout
from starloom.plans import preparation, quality
from tests.deliveries import CLEAN_RATINGS, TRAINING_MEAN
from tests.support import (
    create_dataframe,
    read_output_table,
    collect_sorted_rows,
    write_tables,
)

DAY = date(2019, 9, 6)


def test_deduplication_keeps_first_valid_record_across_date_formats(spark):
    rows = [
        (1, 1, 1, 6, "2019-09-06"),
        (3, 1, 1, 2, "2019-09-06"),
        (2, 1, 1, 4, "2019-9-6"),
    ]
    raw_df = create_dataframe(spark, rows, schemas.RAW_RATINGS)
    assert collect_sorted_rows(cleaning.clean_ratings(raw_df)) == [(1, 1, 4, DAY)]


def test_clean_ratings_is_idempotent(spark, odd_dir):
    cleaned_df = preparation.clean_ratings(spark, odd_dir)
    raw_df = cleaned_df.selectExpr(
        "0 AS seq", *schemas.PAIR_KEY, "rating", "string(date) AS date_text"
    )
    assert collect_sorted_rows(cleaning.clean_ratings(raw_df)) == collect_sorted_rows(
        cleaned_df
    )


def test_coerce_dates_supports_custom_formats_and_timestamps(spark):
    string_df = create_dataframe(
        spark, [("06/09/2019",), ("31/02/2019",), (None,)], "day string"
    )
    assert collect_sorted_rows(
        cleaning.coerce_dates(string_df, "day", "dd/MM/yyyy")
    ) == [(DAY,)]
    timestamp_df = create_dataframe(
        spark, [(datetime(2019, 9, 6, 23),), (None,)], "date timestamp_ntz"
    )
    assert collect_sorted_rows(cleaning.coerce_dates(timestamp_df, "date")) == [(DAY,)]


def test_training_features_match_hand_computed_values(spark):
    rows_with_nulls = [(None, None, 5, DAY), (1, 10, 5, None)]
    ratings = create_dataframe(spark, CLEAN_RATINGS + rows_with_nulls, schemas.RATINGS)
    pairs = create_dataframe(spark, [(2, 11), (2, 11), (8, 8)], schemas.PROBE_PAIRS)
    training = holdout.remove_probe(ratings, pairs)
    assert features.global_mean(training.dropna()) == TRAINING_MEAN
    assert collect_sorted_rows(features.movie_features(training)) == [
        (1, 3, 3.0, 2.0, 1, 5, date(2005, 9, 6), date(2005, 11, 11)),
        (2, 1, 1.0, None, 1, 1, date(2005, 9, 16), date(2005, 9, 16)),
        (3, 1, 4.0, None, 4, 4, date(2005, 11, 1), date(2005, 11, 1)),
    ]
    user_features = features.user_features(training)
    assert collect_sorted_rows(user_features, "user_id", "rating_span_days") == [
        (10, 10),
        (11, 0),
        (12, 10),
    ]


def test_label_probe_attaches_the_true_rating(spark):
    pairs = create_dataframe(spark, [(2, 11)], schemas.PROBE_PAIRS)
    labelled = holdout.label_probe(
        pairs, create_dataframe(spark, CLEAN_RATINGS, schemas.RATINGS)
    )
    assert collect_sorted_rows(labelled) == [(2, 11, 2, date(2005, 10, 1))]


def test_enforced_quality_checks_pass_on_valid_data(spark, tmp_path, out_dir):
    input_dir = write_tables(
        tmp_path,
        raw_ratings=[(1, 1, 1, 5, "2019-1-1")],
        probe_pairs=[(1, 1)],
        movies=[(1, 1999, "")],
    )
    report = quality.data_quality_checks(spark, input_dir, out_dir, enforce=True)
    assert collect_sorted_rows(report, "passed") == [(True,)] * 6
    assert len(read_output_table(out_dir, "ratings_full")) == 1
