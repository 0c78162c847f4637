"""Table writers for the warehouse layers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.operators.model import with_rating_month
from cinestar.sinks import files


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a new folder ``path``."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def current_version(folder: str) -> str | None:
    """Folder of the version that readers of ``folder`` see, if there is one."""
    name = files.read_text(files.join(folder, "CURRENT"))
    return files.join(folder, "versions", name.strip()) if name else None


def replace_table(spark: SparkSession, folder: str, write: Callable[[str], None]) -> DataFrame:
    """Let ``write`` fill a new version of the table in ``folder``, then show it to readers in place of the last.

    Readers never see half a table, and a failed run replaces nothing. Older versions stay on disk.
    """
    name = uuid.uuid4().hex
    write(files.join(folder, "versions", name))
    files.write_text(files.join(folder, "CURRENT"), name)
    return spark.read.parquet(files.join(folder, "versions", name))


def write_month_layout(
    df: DataFrame,
    path: str,
    sort_col: str = "movie_id",
    tie_cols: Sequence[str] = (),
    time_col: str = "rating_time",
    laid_out: bool = False,
    append: bool = False,
) -> None:
    """Write ``df`` partitioned by ``rating_month``, rows sorted by ``sort_col`` within each month.

    Reads of a month range then open only those month folders, and Parquet
    min/max statistics on the sorted column let movie lookups skip row groups.
    Rows are range-partitioned on ``(rating_month, sort_col, *tie_cols)``: each
    task writes a contiguous slice of one or a few months, a big month is
    spread over many tasks, and with a unique tie column (the fact's id) even a
    single hot movie within a month is split. With no tie column given, a
    small running number is used so that repeated identical rows split too.
    Rows that come from a table in this layout (``laid_out``) need no shuffle.
    With ``append``, the rows join those that ``path`` already holds.
    A Bloom filter on ``sort_col`` tells lookups which row groups lack a value.
    Times take 8 bytes, and numbers that rise steadily are stored as differences.
    """
    laid = with_rating_month(df, time_col) if "rating_month" not in df.columns else df
    ties = list(tie_cols)
    if not ties:
        laid = laid.withColumn("_pos", (F.monotonically_increasing_id() % 4096).cast("int"))
        ties = ["_pos"]
    keys = ["rating_month", sort_col, *ties]
    out = (laid if laid_out else laid.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    if "_pos" in out.columns:
        out = out.drop("_pos")
    # Adaptive filters are as large as the values of a file need, not a megabyte each.
    filters = {f"parquet.bloom.filter.enabled#{sort_col}": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
    writer = out.write.mode("append" if append else "errorifexists").options(compression="zstd", **filters, **{"parquet.writer.version": "PARQUET_2_0"})
    conf, key = df.sparkSession.conf, "spark.sql.parquet.outputTimestampType"
    before = conf.get(key)
    conf.set(key, "TIMESTAMP_MICROS")
    try:
        writer.partitionBy("rating_month").parquet(path)
    finally:
        conf.set(key, before)
