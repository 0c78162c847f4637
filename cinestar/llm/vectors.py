"""Which rows of an embedding table can be compared, and bounded samples of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.session import stored


def comparable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that take part in comparisons.

    Vectors that are null, empty, all zero or hold a null or non-finite number are left out.
    """
    vector = F.col("embedding").cast("array<double>")
    good = embeddings.select("vec_id", vector.alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    )
    return stored(good, "vectors")


def lengths(vectors: DataFrame) -> list[int]:
    """The different lengths of ``vector``; usually one. Only vectors of the same length compare."""
    return sorted(r["n"] for r in vectors.select(F.size("vector").alias("n")).distinct().collect())


def _lowest(ordered: DataFrame, rows: int, total: int) -> DataFrame:
    """Rows that can be among the ``rows`` lowest by ``order``, a hash: about twice as many.

    Without this, each task would send ``rows`` of its own to the driver.
    """
    share = 2 * (rows + 100) / max(total, 1)
    return ordered if share >= 1 else ordered.where(F.col("order") < int((share - 0.5) * 2**64))


def sample_vectors(vectors: DataFrame, rows: int, seed: str) -> np.ndarray:
    """At most ``rows`` distinct vectors, the same ones each time."""
    chosen = _lowest(vectors.select("vector", F.xxhash64("vector", F.lit(seed)).alias("order")), rows, vectors.count()).orderBy("order").limit(rows).toPandas()
    return np.unique(matrix(chosen["vector"]), axis=0)


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), float) if len(vectors) else np.empty((0, 0))
