"""Positions of rows within their groups, also where one group holds much of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestar.session import stored


def with_position(rows: DataFrame, key: str, order: list[Column], name: str = "position") -> DataFrame:
    """Adds ``name``: the place of each row, from 1, among the rows of the same ``key`` in the given order.

    Rows are sorted over all tasks, so that a large group spreads over many of them; each task's part of a
    group then starts after the parts before it. Rows that tie get different places. Rows without a key
    are left out.
    """
    laid = rows.where(F.col(key).isNotNull()).repartitionByRange(F.col(key), *order).sortWithinPartitions(F.col(key), *order)
    at = F.monotonically_increasing_id()  # the number of the task and, in the lower 33 bits, of the row
    placed = stored(laid.withColumn("_at", at), "sorted").withColumn("_task", F.shiftright("_at", 33))
    parts = placed.groupBy(key, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # a row per task
    starts = parts.select(key, "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(starts, [key, "_task"]).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(name))
