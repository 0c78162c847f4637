import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cinestar.operators import monthly
from cinestar.operators.clean import clean_movies, clean_ratings
from cinestar.session import configure
from tests.fixture_data import movies_df, ratings_df

EXPECTED = {
    "staging_movies": 9,
    "staging_ratings": 43,
    "clean_movies": 7,
    "clean_ratings": 39,
    "dim_movie": 7,
    "dim_user": 9,
    "dim_date": 5,
    "fact_ratings": 39,
    "reporting_master": 34,
}


def test_tasks_get_small_shares_of_tables(spark, tmp_path):
    configure(spark)
    spark.range(0, 8_000_000, 1, 4).write.parquet(str(tmp_path / "ids"))
    size = sum(p.stat().st_size for p in tmp_path.glob("ids/*.parquet"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # so that only the size of a share counts
    try:
        assert spark.read.parquet(str(tmp_path / "ids")).rdd.getNumPartitions() >= size / 2**24 > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def _rows(table) -> list[str]:
    return sorted(map(str, table.drop("rating_id").collect()))


def test_month_calendar_counts_a_movie_once_without_copies_of_rows(spark):
    twice = movies_df(spark).unionByName(movies_df(spark))  # every id comes twice
    ratings = clean_ratings(ratings_df(spark))
    months = monthly.report_month_calendar(ratings, clean_movies(twice), dt.date(2003, 1, 1), dt.date(2003, 4, 1))
    assert "Expand" not in months._jdf.queryExecution().executedPlan().toString()
    found = {r["month"].month: tuple(r)[1:] for r in months.collect()}
    assert found == {1: (1, 1, 0), 2: (0, 0, 0), 3: (37, 6, 5), 4: (1, 1, 0)}


def test_ratings_of_one_movie_are_joined_by_several_tasks(spark):
    configure(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a catalog too large for every task
    try:
        ratings = spark.range(0, 4_000_000, 1, 8).select(F.when(F.col("id") % 1000 > 0, 7).otherwise(F.col("id") % 997).alias("movie_id"), F.rand(1).alias("x"))
        joined = ratings.join(spark.range(1000).withColumnRenamed("id", "movie_id"), "movie_id").agg(F.sum("x"))
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tasks_read_at_most_four_megabytes(spark, tmp_path):
    configure(spark)
    spark.range(0, 4_000_000, 1, 1).select(F.rand(1)).write.parquet(str(tmp_path / "x"))
    size = sum(p.stat().st_size for p in tmp_path.glob("x/*.parquet"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # so that only the size of a share counts
    try:
        assert spark.read.parquet(str(tmp_path / "x")).rdd.getNumPartitions() >= size / 2**22 > 4
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
