"""Training of the factor model with alternating least squares (ALS).

MLlib shuffles every user's factors to several movie blocks in each iteration. When users far
outnumber movies, :mod:`starloom.models.sweeps` runs the same updates from the same initial factors
and shuffles per-movie sums instead. Up to rounding, the fit depends only on ratings and settings.

MLlib requires 32-bit ids, called *slots* here. Ids in the int32 range are used as is. Out-of-range
ids are mapped, in ascending order, to the lowest unused int32 values as surrogate ids.
"""

from __future__ import annotations

import logging
from functools import cached_property
from threading import Lock

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.models.factors import FactorModel
from starloom.models.settings import AlsSettings
from starloom.models.sweeps import fit_by_sweeps, sums_per_movie
from starloom.operators.features import compute_activity
from starloom.operators.ordering import with_row_id
from starloom.operators.projection import select_side
from starloom.operators.skew import attach
from starloom.operators.user_rows import (
    UserRows,
    fits_in_tasks,
    estimate_tasks_per_pass,
)
from starloom.sources.workspace import (
    materialize,
    new_scratch_path,
    scratch_scope,
    store_ratings,
)

log = logging.getLogger(__name__)

# With fewer users, the user factors are too small for the shuffle strategy to matter.
MIN_USERS_FOR_SWEEPS = 20_000
# MLlib removes the shuffle files of past iterations only when it checkpoints.
_ITERATIONS_PER_CHECKPOINT = 2
_TARGET_RATINGS_PER_BLOCK = 10_000_000
_INT32_RANGE = range(-(2**31), 2**31)
_SIDES = ("user", "movie")


class AlsTrainer:
    """Preprocesses a materialized ratings table once, for reuse across fits."""

    def __init__(self, ratings: DataFrame):
        self._ratings = ratings
        self._members = store_ratings(compute_activity(ratings))
        overflows_int32 = ~F.col("id").between(_INT32_RANGE[0], _INT32_RANGE[-1])
        is_user = F.col("side") == "user"
        n_ratings_both_sides, self._mean, overflow_sides, *sizes = self._members.agg(
            F.zeroifnull(F.sum("n_ratings")),
            F.sum("total") / F.sum("n_ratings"),
            F.collect_set(F.when(overflows_int32, F.col("side"))),
            F.count_if(is_user),
            F.count_if(~is_user),
            F.max(F.when(is_user, F.col("n_ratings"))),
        ).first()
        self._n_train = n_ratings_both_sides // 2
        self._n_users, self._n_movies, self._longest_history = sizes
        self._moved = {
            side: _assign_surrogate_ids(self._members, side) for side in overflow_sides
        }
        self._user_rows: dict[bool, UserRows] = {}
        self._preparing = Lock()

    def fit(
        self, settings: AlsSettings = AlsSettings(), path: str | None = None
    ) -> FactorModel:
        """Fit a model and save it to ``path``, or to scratch space by default."""
        return self.fit_unsaved(settings).save(
            path or new_scratch_path(self._ratings.sparkSession)
        )

    def fit_unsaved(self, settings: AlsSettings) -> FactorModel:
        """Fit a model without saving it. The model is valid until :meth:`release` is called."""
        fit_fn = (
            self._fit_by_sweeps
            if self._sums_are_lighter(settings)
            else self._fit_by_blocks
        )
        return FactorModel(*fit_fn(settings), settings, self._mean, self._n_train)

    def release(self) -> None:
        """Delete the materialized user rows. A later fit rebuilds them if needed."""
        while self._user_rows:
            self._user_rows.popitem()[1].release()

    def _sums_are_lighter(self, settings: AlsSettings) -> bool:
        """Return whether per-task movie sums are cheaper to shuffle than per-block user factors."""
        width = sums_per_movie(settings.rank)
        if self._n_users < MIN_USERS_FOR_SWEEPS or settings.max_iter < 1:
            return False
        n_doubles = (
            estimate_tasks_per_pass(self._ratings.sparkSession, self._n_train)
            * self._n_movies
            * width
        )
        n_floats = min(self._n_train, self._n_users * settings.blocks) * settings.rank
        return 2 * n_doubles < n_floats and fits_in_tasks(
            self._n_movies, width, self._longest_history
        )

    def _fit_by_sweeps(self, settings: AlsSettings) -> tuple[DataFrame, DataFrame]:
        with self._preparing:
            if settings.implicit not in self._user_rows:
                targets = settings.targets(self._ratings)
                targets = targets.withColumn("rating", F.col("rating").cast("float"))
                self._user_rows[settings.implicit] = UserRows(targets, self._n_train)
        return fit_by_sweeps(
            self._user_rows[settings.implicit], self._start(settings), settings
        )

    def _start(self, settings: AlsSettings) -> DataFrame:
        """Return MLlib's random initial user factors as ``start``. They don't depend on ratings."""
        users = self._with_slots(
            select_side(self._members, "user").select("user_id"), "user"
        )
        dummy_df = users.selectExpr(
            "user", f"user % {settings.blocks} AS movie", "1 AS rating"
        )
        init_model = (
            _build_estimator(settings)
            .setMaxIter(0)
            .setFinalStorageLevel("NONE")
            .fit(dummy_df)
        )
        init_factors = init_model.userFactors.toDF("user", "start")
        if "user" in self._moved:
            return users.join(init_factors, "user").drop("user")
        return init_factors.selectExpr("bigint(user) AS user_id", "start")

    def _fit_by_blocks(self, settings: AlsSettings) -> tuple[DataFrame, DataFrame]:
        if self._n_train > settings.blocks * _TARGET_RATINGS_PER_BLOCK:
            log.warning(
                "%d blocks are too few for %d ratings", settings.blocks, self._n_train
            )
        return tuple(
            self._with_slots(select_side(self._members, side), side)
            .join(factors.toDF(side, "factors"), side)
            .select(f"{side}_id", "n_ratings", "factors")
            for side, factors in zip(_SIDES, self._fit_slots(settings))
        )

    @cached_property
    def _slotted(self) -> DataFrame:
        indexed_ratings = self._with_slots(self._ratings, *_SIDES).select(
            *_SIDES, "rating"
        )
        # MLlib reads its input twice, so materialize it to avoid recomputing the joins.
        return materialize(indexed_ratings) if self._moved else indexed_ratings

    def _with_slots(self, df: DataFrame, *sides: str) -> DataFrame:
        """Add each side's int32 id, in a column named after the side."""
        id_maps = {
            side: mapping for side, mapping in self._moved.items() if side in sides
        }
        indexed_df = attach(
            df, {f"{side}_id": mapping for side, mapping in id_maps.items()}
        )
        for side in sides:
            mllib_id = (
                F.coalesce(side, f"{side}_id")
                if side in id_maps
                else F.col(f"{side}_id")
            )
            indexed_df = indexed_df.withColumn(side, mllib_id.cast("int"))
        return indexed_df

    def _fit_slots(self, settings: AlsSettings) -> tuple[DataFrame, DataFrame]:
        with self._preparing:
            indexed_ratings = self._slotted
        if not self._n_train:
            empty_factors = indexed_ratings.selectExpr(
                "user", "CAST(NULL AS array<float>)"
            )
            return empty_factors, empty_factors
        model = _build_estimator(settings).fit(settings.targets(indexed_ratings))
        return model.userFactors, model.itemFactors


def train_als(
    ratings: DataFrame, settings: AlsSettings = AlsSettings(), path: str | None = None
) -> FactorModel:
    """Train an ALS model on a materialized ratings table, and save it to ``path`` if given.

    Intermediate tables are deleted once the model is saved.
    """
    path = path or new_scratch_path(ratings.sparkSession)
    with scratch_scope(ratings.sparkSession):
        return AlsTrainer(ratings).fit(settings, path)


def _build_estimator(settings: AlsSettings) -> ALS:
    return ALS(
        itemCol="movie",
        rank=settings.rank,
        regParam=settings.reg_param,
        maxIter=settings.max_iter,
        nonnegative=settings.nonnegative,
        seed=settings.seed,
        implicitPrefs=settings.implicit,
        alpha=settings.alpha,
        numUserBlocks=settings.blocks,
        numItemBlocks=settings.blocks,
        checkpointInterval=_ITERATIONS_PER_CHECKPOINT,
    )


def _assign_surrogate_ids(activity: DataFrame, side: str) -> DataFrame:
    """Map each id of ``side`` that is outside the int32 range to an unused int32 surrogate id."""
    ids = activity.filter(F.col("side") == side).select("id")
    n_ids = ids.count()
    if n_ids > len(_INT32_RANGE):
        raise ValueError(f"MLlib cannot fit more than {len(_INT32_RANGE)} {side}s")
    candidate_ids = activity.sparkSession.range(
        _INT32_RANGE[0], _INT32_RANGE[0] + n_ids
    )
    unused_ids = with_row_id(candidate_ids.join(ids, "id", "left_anti"), ["id"]).toDF(
        side, "place"
    )
    overflow_ids = with_row_id(
        ids.filter(~F.col("id").between(_INT32_RANGE[0], _INT32_RANGE[-1])), ["id"]
    )
    return materialize(
        overflow_ids.toDF(f"{side}_id", "place").join(unused_ids, "place").drop("place")
    )
