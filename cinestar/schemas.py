"""Fixed schemas of the warehouse layers. Nothing is ever inferred."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATING = DecimalType(2, 1)
RATING_SUM = DecimalType(12, 1)
MEAN = DecimalType(3, 2)

STAGING_MOVIES = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)

STAGING_RATINGS = StructType(
    [
        StructField("user_id", IntegerType()),
        StructField("movie_id", IntegerType()),
        StructField("rating", RATING),
        StructField("rating_timestamp", LongType()),
    ]
)

CLEAN_RATINGS = StructType(
    [
        StructField("user_id", IntegerType()),
        StructField("movie_id", IntegerType()),
        StructField("rating", RATING),
        StructField("rating_time", TimestampType()),
    ]
)

FACT_RATINGS = StructType([StructField("rating_id", LongType())] + CLEAN_RATINGS.fields)

DIM_DATE = StructType(
    [
        StructField("date", DateType()),
        StructField("date_id", IntegerType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("month_name", StringType()),
        StructField("quarter", StringType()),
        StructField("day_of_week", StringType()),
        StructField("is_weekend", BooleanType()),
    ]
)

MOVIE_REPORT = StructType(
    [
        StructField("rank", IntegerType()),
        StructField("title", StringType()),
        StructField("num_ratings", LongType()),
        StructField("avg_rating", MEAN),
    ]
)

GENRE_REPORT = StructType(
    [
        StructField("rank", IntegerType()),
        StructField("genre", StringType()),
        StructField("total_ratings", LongType()),
    ]
)

REPORT_ROWS = StructType(
    [
        StructField("report", StringType()),
        StructField("rank", IntegerType()),
        StructField("label", StringType()),
        StructField("num_ratings", LongType()),
        StructField("avg_rating", MEAN),
    ]
)

ROW_COUNTS = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
