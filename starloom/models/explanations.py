"""Explain recommendations by attributing their scores to the user's ratings.

A user's vector solves A p = sum of r q over their ratings r and those movies' vectors q. The score
of a movie with vector m therefore decomposes into one term per rating, r * q' inv(A) m (Hu, Koren
and Volinsky, "Collaborative filtering for implicit feedback datasets", ICDM 2008). In a
non-negative model the same holds over the factors in which the user's vector is positive.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.vectors import (
    from_matrix,
    map_batches,
    positions_within_groups,
    to_matrix,
)
from starloom.models import least_squares
from starloom.models.factors import FactorModel
from starloom.models.settings import AlsSettings
from starloom.operators.ordering import top_per_group
from starloom.operators.skew import SkewJoin, attach
from starloom.sources.workspace import materialize

MAX_BROADCAST_VALUES = 1 << 23
_EXPLANATION_SCHEMA = (
    "user_id bigint, list_rank int, movie_id bigint, score double, "
    "rated_movie_id bigint, rated_date date, rating tinyint, contribution double, reason_rank int"
)


def top_contributions(
    model: FactorModel, training: DataFrame, recommendations: DataFrame, n_reasons: int
) -> DataFrame:
    """Return the top contributing ratings for each recommendation, ranked by ``reason_rank``."""
    settings = model.settings
    if settings.implicit:
        raise ValueError("Only a model fitted to stars can be explained by ratings")
    movies = model.movies.select("movie_id", "factors")
    movie_lookup, broadcast_factors = movies, None
    # Broadcast the movie factors if they fit in memory, to avoid shuffling a vector with every row.
    if movies.count() * settings.rank <= MAX_BROADCAST_VALUES:
        table = movies.toArrow().sort_by("movie_id")
        ids_and_factors = table["movie_id"].to_numpy(), to_matrix(
            table["factors"], settings.rank
        )
        movie_lookup = movies.drop("factors")
        broadcast_factors = movies.sparkSession.sparkContext.broadcast(ids_and_factors)

    def explain(batch: pa.RecordBatch) -> dict:
        return _explain_batch(
            (
                _attach_movie_factors(batch, *broadcast_factors.value)
                if broadcast_factors
                else batch
            ),
            settings,
            n_reasons,
        )

    user_recs = (
        attach(recommendations, {"movie_id": movie_lookup}, "inner")
        .groupBy("user_id")
        .agg(
            F.collect_list(F.struct("list_rank", "score", *movie_lookup.columns)).alias(
                "listed"
            )
        )
        .join(model.users.select("user_id", "factors"), "user_id")
    )
    short_histories = least_squares.build_histories(
        training, "user_id", movie_lookup
    ).filter(~least_squares.is_long_history())
    short_history_reasons = map_batches(
        short_histories.join(user_recs, "user_id"), explain, _EXPLANATION_SCHEMA
    )

    heavy_users = training.groupBy("user_id").agg(F.count("*").alias("n_ratings"))
    heavy_users = materialize(
        heavy_users.filter(least_squares.is_long_history()).select("user_id")
    )
    if heavy_users.isEmpty():
        return short_history_reasons
    heavy_user_ratings = materialize(
        attach(training, {"user_id": heavy_users}, "left_semi")
    )
    long_histories = least_squares.build_histories(
        heavy_user_ratings, "user_id", movies
    )
    user_products = least_squares.sum_long_history_products(
        long_histories, "user_id", settings.rank
    )
    recs_with_products = user_recs.join(user_products.drop("n_ratings"), "user_id")
    history_chunks = SkewJoin(heavy_user_ratings, "user_id").join(
        recs_with_products, rows=long_histories
    )
    candidates = map_batches(history_chunks, explain, _EXPLANATION_SCHEMA)
    order = [F.desc("contribution"), "rated_movie_id", "rated_date"]
    candidates = candidates.drop("reason_rank").withColumnRenamed("list_rank", "place")
    long_history_reasons = top_per_group(
        candidates, ["user_id", "place"], order, n_reasons
    )
    long_history_reasons = long_history_reasons.withColumnsRenamed(
        {"list_rank": "reason_rank", "place": "list_rank"}
    )
    return short_history_reasons.unionByName(long_history_reasons)


def _attach_movie_factors(
    batch: pa.RecordBatch, movie_ids: np.ndarray, factors: np.ndarray
) -> pa.RecordBatch:
    """Add movie ``factors`` to the ``listed`` and ``history`` structs if the field is missing."""
    columns = dict(zip(batch.schema.names, batch.columns))
    for name in ("listed", "history"):
        entries = batch[name].flatten()
        fields = {field.name: entries.field(field.name) for field in entries.type}
        if "factors" not in fields:
            indices = np.searchsorted(movie_ids, fields["movie_id"].to_numpy())
            fields["factors"] = from_matrix(factors[indices])
            offsets = np.append(0, np.cumsum(batch[name].value_lengths().to_numpy()))
            enriched = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            columns[name] = pa.ListArray.from_arrays(offsets.astype(np.int32), enriched)
    return pa.record_batch(columns)


def _explain_batch(
    batch: pa.RecordBatch, settings: AlsSettings, n_reasons: int
) -> dict:
    """Compute each history chunk's top contributions to each of its user's recommendations."""
    recs = batch["listed"].flatten()
    history = batch["history"].flatten()
    list_lengths = batch["listed"].value_lengths().to_numpy()
    # rec_positions[u, k] is the flattened index of row u's k-th recommendation, or -1 for padding.
    rec_positions = np.full((batch.num_rows, list_lengths.max()), -1)
    parent_rows = np.repeat(np.arange(batch.num_rows), list_lengths)
    rec_positions[parent_rows, positions_within_groups(list_lengths)] = np.arange(
        len(recs)
    )

    products = least_squares.batch_products(batch, settings.rank)
    matrices, _ = least_squares.normal_equations(
        products, batch["n_ratings"].to_numpy(), settings
    )
    free_mask = (to_matrix(batch["factors"], settings.rank) > 0) | (
        not settings.nonnegative
    )
    rec_factors = to_matrix(recs.field("factors"), settings.rank)[
        rec_positions
    ].transpose(0, 2, 1)
    influence = least_squares.solve_restricted(matrices, rec_factors, free_mask)

    ratings = history.field("rating").to_numpy()
    weighted_factors = (
        to_matrix(history.field("factors"), settings.rank) * ratings[:, None]
    )
    epoch_days = history.field("date").cast(pa.int32())
    tiebreakers = [epoch_days.to_numpy(), history.field("movie_id").to_numpy()]
    results = []
    for rows, positions in least_squares.group_by_length(batch["history"]):
        positions = np.take_along_axis(
            positions, np.lexsort([key[positions] for key in tiebreakers]), 1
        )
        terms = weighted_factors[positions] @ influence[rows]
        top_idx = np.argsort(-terms, axis=1, kind="stable")[:, :n_reasons]
        rec_idx = np.broadcast_to(rec_positions[rows, None, :], top_idx.shape)
        rating_idx = np.take_along_axis(positions[:, :, None], top_idx, 1)
        is_valid = rec_idx >= 0
        reason_idx = np.broadcast_to(
            np.arange(top_idx.shape[1], dtype=np.int32)[:, None], top_idx.shape
        )
        top_terms = np.take_along_axis(terms, top_idx, 1)
        results.append(
            (
                rec_idx[is_valid],
                rating_idx[is_valid],
                top_terms[is_valid],
                reason_idx[is_valid],
            )
        )
    rec_idx, rating_idx, contribution, reason_idx = map(np.concatenate, zip(*results))
    return {
        "user_id": batch["user_id"].take(parent_rows[rec_idx]),
        **{
            name: recs.field(name).take(rec_idx)
            for name in ("list_rank", "movie_id", "score")
        },
        "rated_movie_id": history.field("movie_id").take(rating_idx),
        "rated_date": history.field("date").take(rating_idx),
        "rating": history.field("rating").take(rating_idx),
        "contribution": contribution,
        "reason_rank": reason_idx + 1,
    }
