"""Raw input tables, read with fixed schemas from ``{root}/{name}.parquet``.

Only the listed columns are selected, so Parquet scans prune to what a job uses,
and casts to the fixed schema are no-ops the optimizer removes when the stored
types already match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinestar import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` and project it onto ``schema`` (by name, cast to its types)."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def staging_movies(spark: SparkSession, root: str) -> DataFrame:
    """The movie catalog as loaded: ``movie_id bigint, title string, genres string``."""
    return read_with_schema(spark, table_path(root, "movies"), schemas.STAGING_MOVIES)


def staging_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating events as loaded: ``user_id, movie_id, rating decimal(2,1), rating_timestamp`` (epoch s)."""
    return read_with_schema(spark, table_path(root, "ratings"), schemas.STAGING_RATINGS)


def report_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Saved report progress: ``state_key, cursor_month, updated_at``."""
    return spark.read.parquet(table_path(root, "report_cursor")).select("state_key", "cursor_month", "updated_at")


def report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Manual report requests: ``request_id, requested_at, start_date, end_date``."""
    return spark.read.parquet(table_path(root, "report_requests")).select(
        "request_id", "requested_at", "start_date", "end_date"
    )


def source_archives(spark: SparkSession, root: str) -> DataFrame:
    """Zip deliveries, one row per archive: ``path, modification_time, length, content``.

    The same columns as Spark's ``binaryFile`` source, so a landing folder of zip
    files read with ``spark.read.format("binaryFile")`` works in its place.
    """
    return spark.read.parquet(table_path(root, "source_archives")).select(
        "path", "modification_time", "length", "content"
    )
