"""Schemas for all tables that the jobs read or write."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STARS = (1, 2, 3, 4, 5)
MIN_LIKED_RATING = 4

PAIR_KEY = ["movie_id", "user_id"]
RATING_KEY = ["movie_id", "user_id", "date"]
LINE_ORDER = ["file_name", "line_no"]
PREDICTION_COLUMNS = ["movie_id", "user_id", "pred_rating"]


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ID_FIELDS = {"movie_id": LongType(), "user_id": LongType()}

# Raw inputs: text files stored as one row per line, and flattened staging tables before cleaning.
TEXT_LINES = _schema(file_name=StringType(), line_no=LongType(), line_text=StringType())
BYTE_LINES = _schema(
    file_name=StringType(), line_no=LongType(), line_bytes=BinaryType()
)
RAW_RATINGS = _schema(
    seq=LongType(), **_ID_FIELDS, rating=IntegerType(), date_text=StringType()
)
RATINGS_CSV = _schema(**_ID_FIELDS, rating=LongType(), date=StringType())
STAGED_MOVIES = _schema(
    movie_id=LongType(), release_year=IntegerType(), title=StringType()
)
STAGED_QUALIFYING = _schema(seq=LongType(), **_ID_FIELDS, rating_date=DateType())
RATING_FEED = _schema(
    feed_id=LongType(),
    **_ID_FIELDS,
    rating=IntegerType(),
    date_text=StringType(),
    received_at=TimestampType(),
)

# Prepared tables.
RATINGS = _schema(**_ID_FIELDS, rating=ByteType(), date=DateType())
PROBE_PAIRS = _schema(**_ID_FIELDS)
QUALIFYING = _schema(row_id=LongType(), **_ID_FIELDS, date=DateType())
MOVIES = _schema(movie_id=LongType(), year=IntegerType(), title=StringType())
PREDICTIONS = _schema(
    row_id=LongType(), **_ID_FIELDS, is_cold=BooleanType(), pred_rating=DoubleType()
)
MOVIE_FEATURES = _schema(
    movie_id=LongType(),
    n_ratings=LongType(),
    mean_rating=DoubleType(),
    std_rating=DoubleType(),
    min_rating=ByteType(),
    max_rating=ByteType(),
    first_rating_date=DateType(),
    last_rating_date=DateType(),
)
USER_FEATURES = _schema(
    user_id=LongType(),
    n_ratings=LongType(),
    mean_rating_given=DoubleType(),
    std_rating_given=DoubleType(),
    min_rating_given=ByteType(),
    max_rating_given=ByteType(),
    first_rating_date=DateType(),
    last_rating_date=DateType(),
    rating_span_days=LongType(),
)

# Tables maintained by streaming jobs.
FLAT_RATINGS = _schema(
    file_name=StringType(),
    line_no=LongType(),
    **_ID_FIELDS,
    rating=LongType(),
    date_text=StringType(),
)
SCORED_REQUESTS = _schema(
    seq=LongType(), **_ID_FIELDS, is_cold=BooleanType(), pred_rating=DoubleType()
)
DAILY_RATINGS = _schema(
    date=DateType(),
    n_on_time=LongType(),
    n_late=LongType(),
    n_early=LongType(),
    total=LongType(),
    mean_rating=DoubleType(),
)
MOVIE_DAYS = _schema(
    day=DateType(), movie_id=LongType(), n_ratings=LongType(), total=LongType()
)
TRENDING = _schema(
    window_start=DateType(),
    list_rank=IntegerType(),
    movie_id=LongType(),
    n_ratings=LongType(),
    mean_rating=DoubleType(),
)
SESSIONS = _schema(
    user_id=LongType(),
    session_start=TimestampType(),
    session_end=TimestampType(),
    n_ratings=LongType(),
    n_movies=LongType(),
    mean_rating=DoubleType(),
)
DRIFT = _schema(
    received_date=DateType(),
    n_ratings=LongType(),
    n_cold=LongType(),
    mean_rating=DoubleType(),
    mean_expected=DoubleType(),
    rmse=DoubleType(),
)
