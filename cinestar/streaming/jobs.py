"""Streaming jobs over rating rows and zip deliveries landing in a folder.

Sources are file streams (``readStream``): Parquet files of rating rows, or zip
archives (``binaryFile`` of a landing folder, or Parquet files of archive rows).
Jobs that append rows write through Spark's own file sink, whose log lets readers
see each micro-batch as a whole and once. Aggregates are kept as streaming state
per month and movie; every micro-batch that changes them puts a complete new
result table in place of the last one, so that a replayed batch writes the same
again. Late rows count in their own month, however old.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamWriter
from pyspark.sql.types import StructType

from cinestar import schemas
from cinestar.functions import month_start, rounded_mean
from cinestar.operators import clean, reports
from cinestar.sinks import files
from cinestar.sinks.tables import current_version, replace_table
from cinestar.sources import archives, csv_fields

ARCHIVE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
REJECTED = "user_id int, movie_id int, rating decimal(2,1), rating_timestamp bigint, reason string"
ALERTS = "user_id int, movie_id int, rating decimal(2,1), rating_time timestamp, rating_month date, cursor_month date"
STAGED_ROWS = "path string, user_id int, movie_id bigint, rating decimal(2,1), rating_timestamp bigint, title string, genres string, kind string"


def file_stream(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """A stream of the rows of the files at ``path`` and of those that land there later.

    With a pattern such as ``ratings[.]parquet`` the table may be one file or a folder of part files.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(path)


def _run(writer: DataStreamWriter, out: str, name: str) -> None:
    """Process all files that have landed; progress is kept below ``out``."""
    writer.option("checkpointLocation", f"{out}/checkpoints/{name}").trigger(availableNow=True).start().awaitTermination()


def _append(rows: DataFrame, out: str, name: str, schema: StructType | str, *partitions: str) -> DataFrame:
    """Append the stream to the table ``name`` in ``out`` and return the whole table."""
    spark, path = rows.sparkSession, f"{out}/{name}"
    _run(rows.writeStream.format("parquet").option("path", path).partitionBy(*partitions), out, name)
    return spark.read.schema(schema).parquet(path) if files.exists(path) else spark.createDataFrame([], schema)


def ingest_ratings(stream: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Clean arriving staged ratings: kept rows go to ``fact``, dropped rows with a reason to ``quarantine``."""
    quarantine = _append(clean.rejected_ratings(stream), out, "quarantine", REJECTED)
    return _append(clean.clean_ratings(stream), out, "fact", schemas.CLEAN_RATINGS), quarantine


def _keep_current(stream: DataFrame, out: str, name: str, result: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """Keep the table ``name`` equal to ``result`` of the ratings counted per month and movie so far."""
    spark, folder = stream.sparkSession, f"{out}/{name}"
    counts = reports.per_movie_counts(clean.clean_ratings(stream).withColumn("month", month_start("rating_time")), ["month"])

    def publish(all_counts: DataFrame, batch_id: int) -> None:
        replace_table(spark, folder, lambda path: result(all_counts).write.parquet(path))

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), out, name)
    current = current_version(folder)
    return spark.read.schema(schema).parquet(current) if current else spark.createDataFrame([], schema)


def monthly_movie_stats(stream: DataFrame, movies: DataFrame, out: str) -> DataFrame:
    """``month, movie_id, num_ratings, rating_sum, avg_rating`` of clean movies, kept current."""
    known = movies.select(F.col("movie_id").cast("long").alias("movie_id"))

    def result(counts: DataFrame) -> DataFrame:
        total = F.col("rating_sum").cast(schemas.RATING_SUM).alias("rating_sum")
        mean = rounded_mean("rating_sum", "num_ratings").alias("avg_rating")
        return counts.join(known, "movie_id", "left_semi").select("month", "movie_id", "num_ratings", total, mean)

    schema = "month date, movie_id bigint, num_ratings bigint, rating_sum decimal(12,1), avg_rating decimal(3,2)"
    return _keep_current(stream, out, "monthly_movie_stats", result, schema)


def monthly_genre_counts(stream: DataFrame, movies: DataFrame, out: str) -> DataFrame:
    """``month, genre, total_ratings``, kept current."""
    schema = "month date, genre string, total_ratings bigint"
    return _keep_current(stream, out, "monthly_genre_counts", lambda counts: reports.genres_of_counts(counts, movies, ["month"]), schema)


def late_rating_alerts(stream: DataFrame, cursor_month, out: str) -> DataFrame:
    """Arriving clean ratings dated in a month the scheduled reports have already covered.

    ``cursor_month`` is the first day of the last reported month (None: nothing
    reported yet, so nothing is late). Alerts carry the rating and its month.
    """
    cursor = F.lit(cursor_month).cast("date")
    rated = clean.clean_ratings(stream).withColumn("rating_month", month_start("rating_time"))
    return _append(rated.where(F.col("rating_month") <= cursor).withColumn("cursor_month", cursor), out, "alerts", ALERTS)


def ingest_archives(stream: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse each arriving archive's selected movie and rating files and append them to staging.

    Both kinds of rows go to one table, so that an archive is added as a whole. A malformed rating line
    fails the micro-batch, which then adds no row, and the stream stops there.
    """
    parsed = csv_fields.parse_rating_lines(csv_fields.rating_lines(archives.rating_chunks(stream)))
    problem = F.concat("path", F.lit(" line "), F.col("line_no") + 1, F.lit(": "), "problem")
    checked = F.when(F.col("problem").isNotNull(), F.raise_error(problem).cast("string")).otherwise(F.col("path"))
    rated = parsed.select(checked.alias("path"), "user_id", F.col("movie_id").cast("long"), "rating", "rating_timestamp", F.lit("rating").alias("kind"))
    listed = csv_fields.movie_rows(archives.movie_records(stream)).withColumn("kind", F.lit("movie"))
    staged = _append(rated.unionByName(listed, allowMissingColumns=True), out, "staging", STAGED_ROWS, "kind")
    ratings = staged.where("kind = 'rating'").select("path", "user_id", F.col("movie_id").cast("int"), "rating", "rating_timestamp")
    return ratings, staged.where("kind = 'movie'").select("path", "movie_id", "title", "genres")
