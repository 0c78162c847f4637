"""Near-duplicate embeddings through a pivot-permutation index.

Each vector is described by the reference points (pivots) nearest to it, in order. Vectors that point
the same way share the first of these, so candidates come from inverted lists, here one for every two
pivots that stand early in a vector's order. Every candidate pair is then compared exactly. Pivots keep
a distance from each other: if a large group of near copies supplied many, its members would have all
their nearest among these, in an almost random choice.

Large groups of near copies are not compared pair by pair. All vectors within half the linking angle of
one direction are linked to each other, so the members of such a ball are only counted. What is
compared are vectors outside balls, with all others, and those of different balls.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cinestar.llm.components import connected_components
from cinestar.llm.vectors import comparable_vectors, lengths, matrix, sample_vectors
from cinestar.session import stored

#: Pivots kept of each vector, and the largest sum of the ranks (from 1) of two that name a list.
NEAREST = 6
RANKS = 7
#: The number of pivots grows with the root of the table, so that lists keep about this many rows.
LIST_ROWS = 400
MOST_PIVOTS = 16_384
#: Longer lists are compared in blocks of this many rows, each two blocks in a task of their own.
BLOCK_ROWS = 512
#: How often the direction of a ball is moved to the mean of the vectors near it.
CENTRE_ROUNDS = 3


def spread_pivots(sample: np.ndarray, least_cosine: float) -> np.ndarray:
    """Unit vectors of ``sample``, without those within one and a half times the linking angle of an earlier one."""
    unit = sample / np.linalg.norm(sample, axis=-1, keepdims=True) if len(sample) else sample
    apart = math.cos(min(math.pi, 1.5 * math.acos(max(-1.0, min(1.0, least_cosine)))))
    kept = np.ones(len(unit), bool)
    for i in range(len(unit)):
        if kept[i]:
            kept[i + 1 :] &= unit[i + 1 :] @ unit[i] < apart
    return unit[kept]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the ``NEAREST`` pivots of each vector, the nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :NEAREST].astype(np.int32)


def list_keys(near: np.ndarray) -> np.ndarray:
    """The lists that vectors belong to, by their nearest pivots: one key for every two early ones."""
    ranks = range(1, near.shape[1] + 1)
    pairs = [(near[:, a - 1].astype(np.int64), near[:, b - 1].astype(np.int64)) for a in ranks for b in ranks if a < b and a + b <= RANKS]
    if not pairs:  # with a single pivot all vectors share one list
        return np.zeros((len(near), 1), np.int64)
    return np.stack([np.minimum(p, q) * MOST_PIVOTS + np.maximum(p, q) for p, q in pairs], 1)


def pivots_for(rows: int) -> int:
    """How many vectors to draw as pivots for a table of so many distinct ones."""
    pairs = NEAREST * (NEAREST - 1) / 2
    return min(MOST_PIVOTS, max(NEAREST + 2, math.ceil(math.sqrt(2 * pairs * rows / LIST_ROWS))))


def ball_centres(described: DataFrame, least_cosine: float) -> np.ndarray:
    """Directions around which many vectors lie, at most one for each pivot, as rows.

    Vectors with the same nearest pivot share a mean direction. It moves to the mean of those within the
    linking angle, and counts if more than a block of them are near it in the end.
    """
    centres: dict[int, np.ndarray] = {}
    session = described.sparkSession
    for _ in range(CENTRE_ROUNDS):
        sent = session.sparkContext.broadcast(centres)  # at most one row for each pivot

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    x = matrix(batch["vector"])
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    cells, place = np.unique(batch["cell"].to_numpy(), return_inverse=True)
                    if sent.value:
                        none = np.zeros(x.shape[1])
                        centre = np.array([sent.value.get(c, none) for c in cells.tolist()])
                        close = (x * centre[place]).sum(1) >= least_cosine
                        x, place = x[close], place[close]
                    total = np.zeros((len(cells), x.shape[1]))
                    np.add.at(total, place, x)
                    yield pd.DataFrame({"cell": cells, "rows": np.bincount(place, minlength=len(cells)), "total": list(total)})

        def add(parts: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"cell": parts["cell"].iloc[:1], "rows": [parts["rows"].sum()], "total": [matrix(parts["total"]).sum(0)]})

        shape = "cell int, rows long, total array<double>"
        cells = described.select("cell", "vector").mapInPandas(sums, shape).groupBy("cell").applyInPandas(add, shape)
        found = cells.where(F.col("rows") > BLOCK_ROWS).orderBy(F.desc("rows"), "cell").toPandas()
        centres = {int(c): t / np.linalg.norm(t) for c, t in zip(found["cell"], found["total"]) if np.linalg.norm(t) > 0}
        if not centres:
            return np.empty((0, 0))
    # Cells that share a group find nearly the same direction; the one with most rows stays.
    kept: list[np.ndarray] = []
    for centre in centres.values():
        if not kept or (np.array(kept) @ centre).max() < math.sqrt((1 + least_cosine) / 2):
            kept.append(centre)
    return np.array(kept)


def near_duplicates(embeddings: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``least_cosine``, for every row of ``embeddings``.

    Columns: vec_id, n_links (other rows linked directly), component_id (the smallest vec_id reachable
    over links, itself included), kept (whether that is the row's own). Equal vectors count as one
    in the search and as many in ``n_links``. Vectors of different lengths do not link, nor do rows that
    cannot be compared, such as null or zero vectors. The index can miss links, but none reported is
    below the limit.
    """
    good = comparable_vectors(embeddings)
    compared = good.select(F.col("vec_id").alias("_id")).distinct()
    ends = embeddings.select("vec_id").join(compared, F.col("vec_id") == F.col("_id"), "left_anti").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for length in lengths(good):
        ends = ends.union(_links(good.where(F.size("vector") == length), least_cosine))
    return ends.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _links(good: DataFrame, least_cosine: float) -> DataFrame:
    """vec_id, n_links and component_id of vectors of one length."""
    context = good.sparkSession.sparkContext
    classes = stored(good.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).where("first is not null"), "distinct-vectors")
    pivots = context.broadcast(spread_pivots(sample_vectors(classes, pivots_for(classes.count()), "pivots"), least_cosine))  # at most MOST_PIVOTS rows

    @pandas_udf("struct<cell:int,keys:array<long>>")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = nearest_pivots(matrix(batch), pivots.value) if len(batch) else np.empty((0, 1), np.int32)
            yield pd.DataFrame({"cell": near[:, 0], "keys": list(list_keys(near))})

    described = stored(classes.withColumn("at", place("vector")).select("first", "copies", "vector", "at.cell", "at.keys"), "described-vectors")
    centres = context.broadcast(ball_centres(described, least_cosine))  # at most MOST_PIVOTS rows
    within = math.cos(math.acos(max(-1.0, min(1.0, least_cosine))) / 2 - 1e-7)

    @pandas_udf("int")
    def ball_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """The ball a vector lies in, or -1."""
        for batch in batches:
            if len(batch) == 0 or len(centres.value) == 0:
                yield pd.Series(np.full(len(batch), -1, np.int32))
                continue
            x = matrix(batch)
            cosine = x @ centres.value.T / np.linalg.norm(x, axis=1, keepdims=True)
            yield pd.Series(np.where(cosine.max(1) >= within, cosine.argmax(1), -1).astype(np.int32))

    described = stored(described.withColumn("ball", ball_of("vector")), "vectors-in-balls")
    balls = described.where("ball >= 0").groupBy("ball").agg(F.min("first").alias("low"), F.sum("copies").alias("total"))
    inside = described.join(F.broadcast(balls), "ball").select("first", "low", (F.col("total") - F.col("copies")).alias("links"))

    posted = stored(described.select(F.explode("keys").alias("key"), "first", "copies", "vector", "keys", "ball"), "pivot-lists")
    # A ball that fills blocks of a list has blocks of its own there, which need not meet each other.
    sizes = posted.groupBy("key", "ball").agg(F.count("*").alias("rows")).withColumn("part", F.when(F.col("rows") >= BLOCK_ROWS, F.col("ball")).otherwise(-1))
    parts = sizes.groupBy("key", "part").agg(F.sum("rows").alias("rows")).withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int"))
    by_list = Window.partitionBy("key")
    parts = parts.withColumns({"start": F.sum("blocks").over(by_list.orderBy("part")) - F.col("blocks"), "all": F.sum("blocks").over(by_list), "listed": F.sum("rows").over(by_list)})
    layout = sizes.select("key", "ball", "part").join(parts.where("listed > 1"), ["key", "part"]).select("key", "ball", "part", "blocks", "start", "all")
    dealt = (
        posted.join(layout, ["key", "ball"])
        .withColumn("own", (F.col("start") + F.pmod(F.xxhash64("first"), "blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, cast(all as int) - 1)")))
        .where("part < 0 or other < start or other >= start + blocks")
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "first", "copies", "vector", "keys", "ball")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x = matrix(rows["vector"])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        own, ball, first = (rows[c].to_numpy() for c in ("own", "ball", "first"))
        linked = (x @ x.T >= least_cosine) & ((ball[:, None] != ball) | (ball < 0))
        np.fill_diagonal(linked, False)
        if rows["i"].iloc[0] != rows["j"].iloc[0]:  # pairs within a block are another task's
            linked &= own[:, None] != own
        low = first
        while len(low):  # spread the smallest id over this task's links
            lower = np.minimum(low, np.where(linked, low, np.iinfo(np.int64).max).min(1))
            if (lower == low).all():
                break
            low = lower
        # A pair in several lists counts in the one with the smallest key.
        some = linked.any(1)
        keys = matrix(rows["keys"][some]).astype(np.int64) if some.any() else np.empty((0, 1), np.int64)
        earlier, at, times = np.unique(keys, return_inverse=True, return_counts=True)
        shared = np.flatnonzero((earlier < rows["key"].iloc[0]) & (times > 1))
        column = np.full(len(earlier), -1)
        column[shared] = np.arange(len(shared))
        at = column[at.reshape(keys.shape)]
        has = np.zeros((len(keys), len(shared)), np.float32)
        row, slot = np.nonzero(at >= 0)
        has[row, at[row, slot]] = 1
        once = linked[np.ix_(some, some)] & (has @ has.T == 0)
        links = np.where(once, rows["copies"].to_numpy()[some], 0).sum(1)
        return pd.DataFrame({"first": first[some], "low": low[some], "links": links})

    found = stored(dealt.groupBy("key", "i", "j").applyInPandas(compare, "first long, low long, links long").union(inside), "near-vectors")
    groups = connected_components(found.select(F.col("first").alias("a"), F.col("low").alias("b")))
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    named = classes.join(counts, "first", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
    ends = named.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    return good.join(ends, "vector").where("vec_id is not null").select("vec_id", "n_links", "component_id")
