"""Confidence intervals for prediction errors, using a Poisson bootstrap over users.

A user's weight in a resample is derived from a hash of the user and the resample. All resamples
are therefore computed in one pass over per-user aggregates, and results are deterministic across
reruns and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.vectors import from_matrix, sum_arrays, to_matrix
from starloom.sources.tables import create_small_dataframe
from starloom.sources.workspace import materialize, release

_DRAWS_PER_BATCH = 1 << 20
_POISSON_CDF = np.cumsum([1 / math.factorial(k) for k in range(18)]) / math.e
_INTERVALS_SCHEMA = (
    "predictor string, n_scored bigint, n_users bigint, rmse double, rmse_low double, "
    "rmse_high double, gap_low double, gap_high double"
)


def bootstrap_rmse_intervals(
    scored: DataFrame,
    predictors: Mapping[str, Column],
    n_resamples: int,
    seed: int = 123,
) -> DataFrame:
    """Compute each predictor's RMSE with a 95% confidence interval.

    Also returns an interval for the RMSE difference from the first predictor.
    """
    squared_error_sums = [
        F.sum((F.col("rating") - prediction) ** 2) for prediction in predictors.values()
    ]
    sums = F.array(F.count("*").cast("double"), *squared_error_sums).alias("sums")
    user_sums = materialize(scored.groupBy("user_id").agg(sums))
    n_users = user_sums.count()
    rows = [
        {"predictor": name, "n_scored": 0, "n_users": n_users} for name in predictors
    ]
    if n_users:
        n_scored, *totals = user_sums.agg(sum_arrays("sums")).first()[0]
        resampled = _resampled_sums(user_sums, len(predictors) + 1, n_resamples, seed)
        resampled = resampled[resampled[:, 0] > 0]
        rmse_samples = np.sqrt(resampled[:, 1:] / resampled[:, :1]).T
        for row, total, samples in zip(rows, totals, rmse_samples):
            row.update(n_scored=round(n_scored), rmse=math.sqrt(total / n_scored))
            row["rmse_low"], row["rmse_high"] = np.percentile(samples, (2.5, 97.5))
            row["gap_low"], row["gap_high"] = np.percentile(
                samples - rmse_samples[0], (2.5, 97.5)
            )
    release(user_sums)
    return create_small_dataframe(scored.sparkSession, rows, _INTERVALS_SCHEMA)


def _resampled_sums(
    user_sums: DataFrame, width: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Return the Poisson-weighted total of the per-user ``sums`` for each resample."""
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=n_resamples, dtype=np.uint64)
        | 1
    )
    chunk_size = math.ceil(_DRAWS_PER_BATCH / n_resamples)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_resamples, width))
        for batch in batches:
            hashes = batch["hash"].to_numpy().view(np.uint64)
            sums = to_matrix(batch["sums"], width)
            for start in range(0, len(hashes), chunk_size):
                uniform = (
                    np.outer(multipliers, hashes[start : start + chunk_size]) / 2.0**64
                )
                totals += (
                    np.searchsorted(_POISSON_CDF, uniform)
                    @ sums[start : start + chunk_size]
                )
        yield pa.record_batch(
            {"resample": np.arange(n_resamples), "sums": from_matrix(totals)}
        )

    hashed = user_sums.select(F.xxhash64("user_id").alias("hash"), "sums")
    partial_sums = hashed.mapInArrow(
        sum_partition, "resample bigint, sums array<double>"
    )
    totals = partial_sums.groupBy("resample").agg(sum_arrays("sums").alias("sums"))
    return to_matrix(totals.toArrow()["sums"], width)
