"""Split clean ratings into training and holdout sets. The list of holdout pairs is the *probe*.

The join key is the (movie, user) pair. Each pair has at most one clean rating per day, and the
probe is deduplicated before joining, so neither side has hot keys.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators import checks
from starloom.operators.ordering import rank_within
from starloom.operators.projection import conform_to_schema, union_all
from starloom.operators.skew import HotKeys
from starloom.schemas import PAIR_KEY, RATINGS, STARS
from starloom.sources.workspace import store_ratings


def mark_probe(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add an ``is_probe`` flag for ratings whose pair appears in the probe at least once."""
    probe_flags = pairs.select(*PAIR_KEY).distinct().withColumn("is_probe", F.lit(True))
    return ratings.join(probe_flags, PAIR_KEY, "left").fillna(False, ["is_probe"])


def remove_probe(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the training set by removing all ratings of probe pairs, regardless of date."""
    return ratings.join(pairs.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_anti")


class ProbeMatch(NamedTuple):
    """The match ``status`` of each distinct probe pair, and the holdout check report."""

    matches: DataFrame
    report: DataFrame

    @property
    def labelled(self) -> DataFrame:
        """The pairs with status ``ok``, conformed to the ratings schema."""
        return conform_to_schema(self.matches.filter(F.col("status") == "ok"), RATINGS)


def match_probe(pairs: DataFrame, ratings: DataFrame) -> ProbeMatch:
    """Match probe pairs to ratings, labelling only pairs that appear exactly once in each input.

    The match and the pair uniqueness check over all ratings share a single shuffle.
    """
    is_probe_row = F.col("is_listing")
    combined = union_all(
        pairs.select(*PAIR_KEY, F.lit(True).alias("is_listing")),
        ratings.withColumn("is_listing", F.lit(False)),
    )
    pair_counts = combined.groupBy(*PAIR_KEY).agg(
        F.count_if(is_probe_row).alias("n_listed"),
        F.count_if(~is_probe_row).alias("n_matches"),
        F.max("rating").alias("rating"),
        F.max("date").alias("date"),
    )
    n_listed = F.col("n_listed")
    n_matches = F.col("n_matches")
    pairs_to_check = store_ratings(pair_counts.filter((n_listed > 0) | (n_matches > 1)))

    is_ok = (n_listed == 1) & (n_matches == 1)
    report = checks.check_counts(
        pairs_to_check,
        probe_pairs_unique=F.count_if(n_listed > 1),
        rating_pairs_unique=F.count_if(n_matches > 1),
        probe_all_matched=F.sum(F.when(n_matches == 0, n_listed)),
        labels_in_range=F.count_if(
            is_ok & checks.is_outside("rating", STARS[0], STARS[-1])
        ),
        labels_dated=F.count_if(is_ok & F.isnull("date")),
    )
    status = (
        F.when(is_ok, "ok")
        .when(n_listed > 1, "repeated")
        .when(n_matches > 1, "ambiguous")
    )
    matches = pairs_to_check.filter(n_listed > 0).select(
        *PAIR_KEY,
        n_listed,
        n_matches,
        status.otherwise("unmatched").alias("status"),
        *[F.when(is_ok, F.col(name)).alias(name) for name in ("rating", "date")],
    )
    return ProbeMatch(matches, report)


def label_probe(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each probe pair with its rating and date, or raise if a holdout check fails."""
    match = match_probe(pairs, ratings)
    checks.enforce(match.report)
    return match.labelled


def select_recent_pairs(ratings: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Select the most recently rated 1/``holdout_divisor`` of each user's movies, rounded down.

    Most users are ranked with a single shuffle by user. Only hot users, who have too many ratings
    for one task, are range-sorted.
    """
    order = [F.desc("last_date"), "movie_id"]

    def aggregate_last_dates(df: DataFrame) -> DataFrame:
        return df.groupBy(*PAIR_KEY).agg(F.max("date").alias("last_date"))

    hot_keys = HotKeys(ratings, "user_id")
    sliced = hot_keys.with_slices(ratings.filter(F.isnotnull("user_id")), "slices")
    user_window = Window.partitionBy("user_id")
    ranked = (
        aggregate_last_dates(sliced.filter("slices = 1").repartition("user_id"))
        .withColumn("recency", F.row_number().over(user_window.orderBy(*order)))
        .withColumn("group_size", F.count("*").over(user_window))
    )
    if hot_keys:
        hot_ranked = rank_within(
            aggregate_last_dates(sliced.filter("slices > 1")),
            "user_id",
            order,
            "recency",
        )
        ranked = ranked.unionByName(hot_ranked)
    recency = F.col("recency").cast("bigint")
    holdout = ranked.filter(recency * holdout_divisor <= F.col("group_size"))
    return holdout.select(*PAIR_KEY, "last_date", recency)


def sample_users(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all rows for a random fraction of users, determined only by user id and seed."""
    n_buckets = 1 << 32
    bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("bigint"), F.col("user_id").cast("bigint")),
        n_buckets,
    )
    return df.filter(bucket < fraction * n_buckets)
