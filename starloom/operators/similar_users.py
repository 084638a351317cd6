"""Find users who rated nearly the same movies, using MinHash LSH followed by exact verification.

Users with identical movie sets are deduplicated first, so a group of duplicate accounts costs the
same as one account until matches are expanded. A very active user's movies are hashed in chunks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.vectors import from_matrix, map_batches, min_arrays, to_matrix
from starloom.operators.projection import union_all
from starloom.operators.skew import HotKeys, SkewJoin, attach
from starloom.schemas import PAIR_KEY
from starloom.session import in_small_tasks
from starloom.sources.workspace import frees_scratch, materialize

# Probability of missing a match exactly at the threshold. It drops quickly at higher similarity.
FALSE_NEGATIVE_RATE = 0.005
_SKETCH_BITS = 256
_SKETCH_TOLERANCE_SIGMAS = 4
# Large buckets and large groups of duplicate users are joined in slices of this many users.
USERS_PER_SLICE = 2_000
MOVIES_PER_PIECE = 5_000


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: the number of ``bands`` and of MinHash values (``hashes``) per band.

    Two users become a candidate pair if all their values match in at least one band.
    """

    hashes: int
    bands: int

    @classmethod
    def for_threshold(cls, threshold: float, hashes: int) -> LshBanding:
        """Choose enough bands to stay within ``FALSE_NEGATIVE_RATE`` at ``threshold``."""
        collision_prob = min(threshold**hashes, 0.5)
        return cls(
            hashes,
            math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-collision_prob)),
        )

    @property
    def length(self) -> int:
        """The number of MinHash values per user, enough for all bands and for the sketch."""
        return max(self.hashes * self.bands, _SKETCH_BITS)


@in_small_tasks
@frees_scratch
def similar_users(
    ratings: DataFrame,
    threshold: float,
    min_movies: int,
    band_length: int = 5,
    seed: int = 123,
) -> DataFrame:
    """Find pairs of users whose Jaccard similarity is at least ``threshold``.

    Only users with at least ``min_movies`` movies are considered. There are no false positives,
    the reported metrics are exact, and identical sets are always found. A larger ``band_length``
    requires more hashing but reduces random collisions at the same recall. Use about 7 for a
    million users and 9 for a hundred million.
    """
    user_movies = materialize(ratings.select(*PAIR_KEY).distinct())
    members = _group_equal_sets(user_movies, min_movies)
    leaders = members.filter(F.col("user_id") == F.col("leader")).drop("leader")

    banding = LshBanding.for_threshold(threshold, band_length)
    leader_movies = attach(
        user_movies, {"user_id": leaders.select("user_id", "size")}, "inner"
    )
    signatures = _compute_minhash_signatures(leader_movies, banding, seed).join(
        leaders, "user_id"
    )
    candidates = _find_candidate_pairs(materialize(signatures), threshold)
    duplicate_matches = leaders.filter(F.col("copies") > 1).selectExpr(
        "user_id AS leader_a",
        "user_id AS leader_b",
        "size AS n_shared",
        "1.0D AS jaccard",
    )
    matches = union_all(
        _verify_candidates(candidates, user_movies, threshold), duplicate_matches
    )
    return _expand_to_members(materialize(matches), members)


def _group_equal_sets(user_movies: DataFrame, min_movies: int) -> DataFrame:
    """Assign each user a ``leader``: the lowest id with equal set size and 128-bit fingerprint."""
    fingerprints = [
        F.bit_xor(F.xxhash64(F.lit(n), "movie_id")).alias(f"print_{n}") for n in (1, 2)
    ]
    movie_sets = user_movies.groupBy("user_id").agg(
        F.count("*").alias("size"), *fingerprints
    )
    movie_sets = materialize(movie_sets.filter(F.col("size") >= min_movies))
    dedup_key = ("size", "print_1", "print_2")
    groups = movie_sets.groupBy(*dedup_key).agg(
        F.min("user_id").alias("leader"), F.count("*").alias("copies")
    )
    return materialize(
        attach(movie_sets, {dedup_key: groups}).drop("print_1", "print_2")
    )


def _compute_minhash_signatures(
    user_movies: DataFrame, banding: LshBanding, seed: int
) -> DataFrame:
    """Compute each user's LSH bucket per band and a 1-bit MinHash ``sketch``."""
    multipliers, offsets = np.random.default_rng(seed).integers(
        2**64, size=(2, banding.length), dtype=np.uint64
    )

    def get_minhashes(batch: pa.RecordBatch) -> np.ndarray:
        if "minima" in batch.schema.names:
            return to_matrix(batch["minima"], banding.length).astype(np.uint64)
        sizes = batch["movies"].value_lengths().to_numpy()
        movies = batch["movies"].flatten().to_numpy().view(np.uint64)
        starts = sizes.cumsum() - sizes
        minhashes = [
            np.minimum.reduceat(movies * a + b, starts)
            for a, b in zip(multipliers, offsets)
        ]
        # Chunk results are merged as doubles, so keep only the upper 52 bits, which fit exactly.
        return np.column_stack(minhashes) >> np.uint64(12)

    def hash_chunks(batch: pa.RecordBatch) -> dict:
        return {
            "user_id": batch["user_id"],
            "minima": from_matrix(get_minhashes(batch).astype(float)),
        }

    def build_signatures(batch: pa.RecordBatch) -> dict:
        minhashes = get_minhashes(batch)
        mixed = (minhashes * multipliers)[:, : banding.hashes * banding.bands]
        buckets = mixed.reshape(-1, banding.bands, banding.hashes).sum(axis=2)
        sketch = np.packbits(minhashes[:, :_SKETCH_BITS] % 2 == 1, axis=1)
        return {
            "user_id": batch["user_id"],
            "buckets": from_matrix(buckets.view(np.int64)),
            "sketch": from_matrix(sketch.view(np.int64)),
        }

    chunk_id = F.pmod("movie", F.ceil(F.col("size") / MOVIES_PER_PIECE))
    chunks = (
        user_movies.withColumn("movie", F.xxhash64("movie_id"))
        .groupBy("user_id", "size", chunk_id)
        .agg(F.collect_list("movie").alias("movies"))
    )
    is_single_chunk = F.col("size") <= MOVIES_PER_PIECE
    partial_minhashes = map_batches(
        chunks.filter(~is_single_chunk),
        hash_chunks,
        "user_id bigint, minima array<double>",
    )
    merged = partial_minhashes.groupBy("user_id").agg(
        min_arrays("minima").alias("minima")
    )
    schema = "user_id bigint, buckets array<bigint>, sketch array<bigint>"
    single_chunk_signatures = map_batches(
        chunks.filter(is_single_chunk), build_signatures, schema
    )
    return single_chunk_signatures.unionByName(
        map_batches(merged, build_signatures, schema)
    )


@in_small_tasks
def _find_candidate_pairs(signatures: DataFrame, threshold: float) -> DataFrame:
    """Find user pairs that share an LSH bucket and pass the set size and sketch distance filters.

    Both filters are part of the join condition, so random bucket collisions produce no rows.
    """

    def explode_buckets(side: str) -> DataFrame:
        return signatures.selectExpr(
            "explode(buckets) AS bucket",
            f"user_id AS leader_{side}",
            f"size AS size_{side}",
            f"sketch AS sketch_{side}",
        )

    # Each sketch bit differs with probability (1 - similarity) / 2.
    p_diff, n_bits = (1 - threshold) / 2, _SKETCH_BITS
    max_distance = n_bits * p_diff + _SKETCH_TOLERANCE_SIGMAS * math.sqrt(
        n_bits * p_diff * (1 - p_diff)
    )
    word_indices = range(_SKETCH_BITS // 64)
    hamming_distance = F.expr(
        " + ".join(f"bit_count(sketch_a[{n}] ^ sketch_b[{n}])" for n in word_indices)
    )
    is_candidate = (
        (F.col("leader_a") < F.col("leader_b"))
        & (F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold)
        & (hamming_distance <= max_distance)
    )
    candidates = _self_join_on_bucket(
        explode_buckets("a"), explode_buckets("b")
    ).filter(is_candidate)
    return materialize(
        candidates.select("leader_a", "leader_b", "size_a", "size_b").distinct()
    )


def _self_join_on_bucket(left: DataFrame, right: DataFrame) -> DataFrame:
    """Self-join on ``bucket``, given the same rows under two sets of column aliases.

    Only hot buckets are salted. For all other buckets, both sides reuse the same shuffle.
    """
    hot_keys = HotKeys(left, "bucket", USERS_PER_SLICE)
    if not hot_keys:
        return left.join(right.hint("merge"), "bucket")
    sliced = [hot_keys.with_slices(side, "slices") for side in (left, right)]
    regular_left, regular_right = (
        side.filter("slices = 1").drop("slices") for side in sliced
    )
    hot_left, hot_right = (side.filter("slices > 1") for side in sliced)
    salted = hot_left.withColumn("slice", F.pmod(F.xxhash64("leader_a"), "slices"))
    replicated = hot_right.withColumn(
        "slice", F.explode(F.expr("sequence(0L, slices - 1)"))
    )
    hot_pairs = salted.drop("slices").join(
        replicated.drop("slices").hint("merge"), ["bucket", "slice"]
    )
    return regular_left.join(regular_right.hint("merge"), "bucket").unionByName(
        hot_pairs.drop("slice")
    )


def _verify_candidates(
    candidates: DataFrame, user_movies: DataFrame, threshold: float
) -> DataFrame:
    movies_a = user_movies.withColumnRenamed("user_id", "leader_a")
    candidate_movies = attach(movies_a, {"leader_a": candidates}, "inner")
    movies_b = user_movies.withColumnRenamed("user_id", "leader_b")
    overlap_counts = (
        candidate_movies.join(movies_b, ["leader_b", "movie_id"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_shared"))
    )
    jaccard = F.col("n_shared") / (
        F.col("size_a") + F.col("size_b") - F.col("n_shared")
    )
    scored = overlap_counts.select(
        "leader_a", "leader_b", "n_shared", jaccard.alias("jaccard")
    )
    return scored.filter(F.col("jaccard") >= threshold)


def _expand_to_members(matches: DataFrame, members: DataFrame) -> DataFrame:
    for side in "ab":
        users = members.selectExpr(
            f"leader AS leader_{side}", f"user_id AS member_{side}"
        )
        matches = SkewJoin(users, f"leader_{side}", USERS_PER_SLICE).fan_out(matches)
    return matches.filter("leader_a != leader_b OR member_a < member_b").select(
        F.least("member_a", "member_b").alias("user_a"),
        F.greatest("member_a", "member_b").alias("user_b"),
        "n_shared",
        "jaccard",
    )
