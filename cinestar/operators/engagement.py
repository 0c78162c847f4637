"""Monthly user engagement beside the genre trend, and how long users stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestar.functions import month_start
from cinestar.operators import monthly


def user_engagement(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per month: active, new and returning users, ratings per active user, and the month's top genre.

    ``month, active_users, new_users, returning_users, ratings_per_user,
    top_genre, top_genre_share``. A user is new in the month of their first
    clean rating. Users are reduced to one row per (user, month) before
    anything else, so a hot user costs one row per month.
    """
    rated = ratings.where(F.col("user_id").isNotNull())
    user_months = rated.groupBy("user_id", month_start("rating_time").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    firsts = user_months.groupBy("user_id").agg(F.min("month").alias("first_month"))
    per_month = (
        user_months.join(firsts, "user_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count(F.when(F.col("month") == F.col("first_month"), 1)).alias("new_users"),
            F.sum("n").alias("_ratings"),
        )
        .select(
            "month",
            "active_users",
            "new_users",
            (F.col("active_users") - F.col("new_users")).alias("returning_users"),
            F.round(F.col("_ratings") / F.col("active_users"), 2).alias("ratings_per_user"),
        )
    )
    trend = monthly.monthly_genre_trend(ratings, movies)
    w = Window.partitionBy("month").orderBy(F.col("total_ratings").desc(), F.col("genre").asc())
    top = (
        trend.withColumn("_all", F.sum("total_ratings").over(Window.partitionBy("month")))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(
            "month",
            F.col("genre").alias("top_genre"),
            F.round(F.col("total_ratings") / F.col("_all"), 4).alias("top_genre_share"),
        )
    )
    return per_month.join(top, "month", "left")


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Per month of first rating and later month: how many of the users who began then still rate.

    ``cohort_month, months_since, active_users, cohort_size``. Ratings are reduced to one row per
    (user, month) first, so what is held per user is bounded by the months of history.
    """
    user_months = ratings.where(F.col("user_id").isNotNull()).select("user_id", month_start("rating_time").alias("month")).distinct()
    began = user_months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    active = began.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_users"))
    return active.withColumn("cohort_size", F.max("active_users").over(Window.partitionBy("cohort_month")))
