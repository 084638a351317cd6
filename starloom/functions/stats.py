"""Star rating statistics and prediction error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import STARS

STAR_COUNTS = {stars: f"n_{stars}" for stars in STARS}


def star_counts(weight: int = 1) -> list[Column]:
    """Return aggregates ``n_1`` to ``n_5``: the rating count per star value, times ``weight``."""
    return [
        (F.count_if(F.col("rating") == stars) * weight).alias(name)
        for stars, name in STAR_COUNTS.items()
    ]


def std_from_sums(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation from a count, sum and sum of squares.

    Returns null for fewer than two values. Integer sums are exact, so the result is independent
    of partitioning and exactly 0 for identical ratings. ``stddev_samp`` guarantees neither.
    """
    return F.when(
        count > 1, F.sqrt((sum_squares - total * (total / count)) / (count - 1))
    )


def rating_std() -> Column:
    """Aggregate: the sample standard deviation of ``rating``."""
    rating = F.col("rating").cast("bigint")
    return std_from_sums(F.count(rating), F.sum(rating), F.sum(rating * rating))


def histogram_statistics() -> dict[str, Column]:
    """Compute count, mean, sample standard deviation, min and max from ``n_1`` to ``n_5``."""
    counts = {stars: F.col(name) for stars, name in STAR_COUNTS.items()}
    count, total, sum_squares = (
        sum(n * stars**power for stars, n in counts.items()) for power in range(3)
    )
    observed_ratings = [
        F.when(n > 0, stars).cast("tinyint") for stars, n in counts.items()
    ]
    return {
        "n_ratings": count,
        "mean_rating": F.try_divide(total, count),
        "std_rating": std_from_sums(count, total, sum_squares),
        "min_rating": F.least(*observed_ratings),
        "max_rating": F.greatest(*observed_ratings),
    }


def rmse(prediction: Column) -> Column:
    """Aggregate: root mean squared error against ``rating``, ignoring null predictions."""
    error = F.col("rating") - prediction.cast("double")
    return F.sqrt(F.avg(error * error))


def mae(prediction: Column) -> Column:
    """Aggregate: mean absolute error against ``rating``, ignoring null predictions."""
    return F.avg(F.abs(F.col("rating") - prediction.cast("double")))


def double_literal(value: float | None) -> Column:
    """Return a literal typed as double, even when ``value`` is None."""
    return F.lit(value).cast("double")


def clip_to_rating_scale(prediction: Column) -> Column:
    """Clip a prediction to the rating scale, preserving nulls."""
    min_rating = float(STARS[0])
    max_rating = float(STARS[-1])
    clipped = F.when(prediction < min_rating, min_rating).when(
        prediction > max_rating, max_rating
    )
    return clipped.otherwise(prediction)
