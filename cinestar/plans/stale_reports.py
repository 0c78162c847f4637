"""Finding reported months whose ratings changed since, and reporting on them again.

Beside the reports lies a record per month: how many ratings of known movies it held and two sums of hashes
over them. The sums don't depend on the order of rows, and a changed, added or removed rating alters them even
if the month's count and mean stay the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.functions import month_start
from cinestar.plans.report_runs import monthly_runs
from cinestar.session import stored
from cinestar.sinks.tables import current_version, replace_table

RECORD = "month date, ratings bigint, a decimal(38,0), b decimal(38,0)"


def month_records(ratings: DataFrame, movies: DataFrame, before: dt.date) -> DataFrame:
    """``month, ratings, a, b`` of the months before ``before`` that hold clean ratings of clean movies."""
    known = ratings.join(movies.select("movie_id"), "movie_id", "left_semi")
    sums = [F.sum(F.xxhash64(F.lit(seed), F.col("movie_id").cast("long"), "rating").cast("decimal(20,0)")).cast("decimal(38,0)").alias(n) for seed, n in ((1, "a"), (2, "b"))]
    months = known.groupBy(month_start("rating_time").alias("month")).agg(F.count("*").alias("ratings"), *sums)
    return months.where(F.col("month") < F.lit(before))


def refresh_stale_reports(ratings: DataFrame, movies: DataFrame, before: dt.date, out_dir: str) -> DataFrame:
    """Report again on every month before ``before`` whose ratings differ from its record in ``out_dir``.

    Without records, all months with ratings are reported. Records are saved once the files are complete, so
    a run that fails finds the same months again. Returns ``report_month, ratings_then, ratings_now``.
    """
    spark, folder = ratings.sparkSession, f"{out_dir}/month_records"
    last = current_version(folder)
    then = spark.read.schema(RECORD).parquet(last) if last else spark.createDataFrame([], RECORD)
    now = stored(month_records(ratings, movies, before), "month-records")
    old, new = then.where(F.col("month") < F.lit(before)).alias("old"), now.alias("new")
    same = F.col("old.a").eqNullSafe(F.col("new.a")) & F.col("old.b").eqNullSafe(F.col("new.b")) & F.col("old.ratings").eqNullSafe(F.col("new.ratings"))
    counts = [F.coalesce(f"{side}.ratings", F.lit(0)).cast("long").alias(name) for side, name in (("old", "ratings_then"), ("new", "ratings_now"))]
    month = F.coalesce("old.month", "new.month")
    stale = stored(old.join(new, F.col("old.month") == F.col("new.month"), "full").where(~same).select(month.alias("report_month"), *counts), "stale-months")
    if not stale.isEmpty():
        start = F.col("report_month")
        windows = stale.select(F.date_format(start, "yyyy-MM-dd").alias("window_id"), start.alias("window_start"), F.add_months(start, 1).alias("window_end"))
        changed = ratings.withColumn("report_month", month_start("rating_time")).join(F.broadcast(stale.select("report_month")), "report_month", "left_semi")
        monthly_runs(changed, movies, windows, out_dir)
        kept = then.where(F.col("month") >= F.lit(before))
        replace_table(spark, folder, lambda path: now.union(kept).write.parquet(path))
    return stale
