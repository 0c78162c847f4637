"""Key checks. A violated key fails the build before anything is published; nothing is repaired."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolationError(ValueError):
    """A primary-key or unique check found NULL or repeated key values."""


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL or held by more than one row, with ``occurrences``.

    A grouped count with partial aggregation: a hot key costs one row per map
    task in the shuffle, not all of its rows.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(any_null | (F.col("occurrences") > 1))
    )


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row; NULLs are never violations."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (the only way a distinct column can break its key)."""
    return df.where(F.col(column).isNull())


def require_empty(violations: DataFrame, what: str, sample: int = 5) -> None:
    """Raise ``KeyViolationError`` if ``violations`` has any row; only a few rows reach the driver."""
    rows = violations.limit(sample).collect()
    if rows:
        shown = ", ".join(str(r.asDict()) for r in rows)
        raise KeyViolationError(f"{what} violated: {shown}")


def require_key(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Fail unless ``keys`` is a primary key of ``df`` (no NULL, no repeat)."""
    require_empty(key_violations(df, keys), f"primary key {what}({', '.join(keys)})")


def require_unique(df: DataFrame, column: str, what: str) -> None:
    """Fail if a non-NULL value of ``column`` repeats."""
    require_empty(unique_violations(df, column), f"unique {what}({column})")


def require_dense_ids(df: DataFrame, column: str, what: str) -> None:
    """Fail unless ``column`` holds exactly the numbers 1 to N, each once, for N rows.

    Every task marks its ids in bitmaps, so a bit per id is shuffled instead of the ids. A missing number
    makes another one repeat or exceed N.
    """
    ids = df.select(F.col(column).cast("long").alias("id"))
    maps = ids.groupBy(F.bitmap_bucket_number("id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits"),
        F.count("*").alias("rows"),
        F.count("id").alias("known"),
        F.min("id").alias("least"),
        F.max("id").alias("most"),
    )
    found = maps.agg(F.sum(F.bitmap_count("bits")).alias("distinct"), *[f(c).alias(c) for f, c in ((F.sum, "rows"), (F.sum, "known"), (F.min, "least"), (F.max, "most"))]).first()
    rows = found["rows"] or 0
    if rows and not (found["distinct"] == found["known"] == found["most"] == rows and found["least"] == 1):
        raise KeyViolationError(f"{what}({column}) is not 1 to {rows}: {found.asDict()}")
