"""Hyperparameters for the factor model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for alternating least squares (ALS).

    ``reg_param`` is scaled by each user's or movie's rating count. With ``implicit``, rating values
    are ignored: a rated pair is a positive with confidence 1 + ``alpha``, and any other pair is a
    low-confidence negative. Random initialization depends on ``seed`` and on ``blocks``, the number
    of partitions that ids are assigned to by modulo. Use one block per ten million ratings, and
    choose a prime block count if ids are evenly spaced.
    """

    rank: int = 30
    reg_param: float = 0.1
    max_iter: int = 10
    nonnegative: bool = True
    seed: int = 123
    implicit: bool = False
    alpha: float = 1.0
    blocks: int = 10

    def targets(self, ratings: DataFrame) -> DataFrame:
        """Return the training targets: ratings set to 1 if ``implicit``, otherwise unchanged."""
        return ratings.withColumn("rating", F.lit(1)) if self.implicit else ratings
