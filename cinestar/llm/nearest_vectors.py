"""Nearest neighbours through a forest of random-projection trees.

Each tree halves a sample of the vectors again and again at the median of a random projection. All
vectors are filed under their leaf in every tree. A query walks all trees through one shared priority
queue, so the leaves nearest to it come first, whichever tree they are in; what they hold is then
ranked by exact distance. How many leaves a query opens is measured: a few queries are also answered
by comparing all vectors, and the smallest number that finds the wanted share of neighbours is used.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cinestar.llm.vectors import comparable_vectors, lengths, matrix, sample_vectors
from cinestar.session import stored

TREES = 4
#: Vectors that the trees are grown from.
SAMPLE_ROWS = 20_000
#: Rows a leaf holds on average, as far as the sample allows.
LEAF_ROWS = 400
#: Rows of a leaf that one task compares; fuller leaves are dealt over several tasks.
PART_ROWS = 2_000
#: Vectors compared with each query first, to leave out what cannot be among its nearest.
MARKS = 1_000
TRIAL_QUERIES = 60
WANTED_RECALL = 0.96
ANSWER = "query_id long, rank int, vec_id long, score double"


class Forest:
    """Trees as flat arrays: a node that splits has two children and a cut, which is a direction and a threshold."""

    def __init__(self, sample: np.ndarray, leaf: int, seed: int = 5):
        self.random = np.random.default_rng(seed)
        self.directions, self.thresholds, self.children, self.cuts = [], [], [], []
        self.roots = [self._grow(sample, max(1, leaf)) for _ in range(TREES)]
        self.directions, self.thresholds = np.array(self.directions).reshape(-1, sample.shape[1]), np.array(self.thresholds)
        self.children, self.cuts = np.array(self.children), np.array(self.cuts)
        #: A few vectors that tell how near the neighbours of a query are at least.
        self.marks = sample[self.random.permutation(len(sample))[:MARKS]]

    def _grow(self, rows: np.ndarray, leaf: int) -> int:
        node = len(self.children)
        self.children.append((-1, -1))
        self.cuts.append(-1)
        if len(rows) > leaf:
            direction = self.random.normal(size=rows.shape[1])
            along = rows @ direction
            middle = float(np.median(along))
            left = along < middle
            if left.any() and not left.all():
                self.cuts[node] = len(self.directions)
                self.directions.append(direction / np.linalg.norm(direction))
                self.thresholds.append(middle / np.linalg.norm(direction))
                self.children[node] = self._grow(rows[left], leaf), self._grow(rows[~left], leaf)
        return node

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree."""
        found = np.tile(self.roots, (len(x), 1))
        for tree in range(TREES):
            at = found[:, tree]
            while (inner := self.children[at, 0] >= 0).any():
                own = at[inner]
                cut = self.cuts[own]
                right = np.einsum("ij,ij->i", x[inner], self.directions[cut]) >= self.thresholds[cut]
                at[inner] = self.children[own, right.astype(int)]
        return found

    def walk(self, x: np.ndarray) -> Iterator[int]:
        """Leaves of all trees, the nearest first."""
        margins = (self.directions @ x - self.thresholds).tolist()
        queue = [(-np.inf, root) for root in self.roots]
        heapq.heapify(queue)
        while queue:
            distance, node = heapq.heappop(queue)
            left, right = self.children[node].tolist()
            if left < 0:
                yield node
            else:
                margin = margins[self.cuts[node]]
                heapq.heappush(queue, (max(distance, margin), left))
                heapq.heappush(queue, (max(distance, -margin), right))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``a`` to each of ``b``, from their differences."""
    return np.sqrt(np.stack([((b - row) ** 2).sum(1) for row in a])) if len(a) else np.empty((0, len(b)))


def _leaves_to_open(forest: Forest, queries: np.ndarray, candidates: DataFrame, k: int) -> int:
    """Leaves that a query must open to find ``WANTED_RECALL`` of its neighbours, measured on ``queries``."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["vector"])
            far = distances(queries, x)
            near = np.argsort(far, axis=1)[:, : k + 1]
            for q, own in enumerate(near):
                yield pd.DataFrame({"q": q, "far": far[q, own], "vector": list(x[own])})

    order = Window.partitionBy("q").orderBy("far")
    truth = candidates.select("vector").mapInPandas(scan, "q int, far double, vector array<double>").withColumn("place", F.row_number().over(order)).where(F.col("place").between(2, k + 1)).toPandas()
    needed = []
    for q, rows in truth.groupby("q"):
        place = {leaf: i for i, leaf in enumerate(forest.walk(queries[q]), 1)}
        needed += [min(place[leaf] for leaf in own) for own in forest.leaves(matrix(rows["vector"])).tolist()]
    return int(np.quantile(needed, WANTED_RECALL, method="higher")) if needed else TREES


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of ``embeddings`` (vec_id, embedding) for each row of ``queries``.

    Nearness is Euclidean distance in double precision; ties go to the smaller vec_id. Columns:
    query_id, rank (from 1), vec_id, score (the distance). Null, zero and non-finite vectors neither
    ask nor answer; null ids do not either. Vectors of different lengths are no neighbours. Of equal
    vectors only the first k + 1 can be among the nearest, so the others are not searched.
    """
    good = comparable_vectors(embeddings).where("vec_id is not null")
    found = embeddings.sparkSession.createDataFrame([], ANSWER)
    for length in lengths(good):
        found = found.union(_nearest(good.where(F.size("vector") == length), queries, k))
    return found


def _nearest(good: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The same for comparable vectors of one length."""
    alike = Window.partitionBy("vector").orderBy("vec_id")
    candidates = stored(good.distinct().withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).drop("copy"), "candidates")
    asked = stored(good.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").distinct().select(F.col("vec_id").alias("query_id"), "vector"), "queries")
    questions = stored(asked.groupBy("vector").agg(F.min("query_id").alias("q")), "questions")
    rows = candidates.count()
    sample = sample_vectors(candidates, SAMPLE_ROWS, "forest")
    if rows < 2 or questions.isEmpty():
        return good.sparkSession.createDataFrame([], ANSWER)
    forest = Forest(sample, LEAF_ROWS * len(sample) // rows)
    opened = _leaves_to_open(forest, sample_vectors(questions, TRIAL_QUERIES, "trial"), candidates, k)
    sent = good.sparkSession.sparkContext.broadcast(forest)  # its size follows SAMPLE_ROWS

    @pandas_udf("array<int>")
    def filed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(sent.value.leaves(matrix(batch)).astype(np.int32)))

    @pandas_udf("leaves array<int>, reach double")
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        """The leaves to open, and a distance within which there are enough neighbours."""
        forest = sent.value
        for batch in batches:
            x = matrix(batch)
            leaves = [[leaf for leaf, _ in zip(forest.walk(row), range(opened))] for row in x]
            far = np.sort(distances(x, forest.marks), axis=1)
            yield pd.DataFrame({"leaves": leaves, "reach": far[:, k] if far.shape[1] > k else np.inf})

    index = stored(candidates.withColumn("leaf", F.explode(filed("vector"))), "leaves")
    # A row per leaf. The other side of the joins is larger by far, though Spark can't tell before it expands the lists.
    parts = F.broadcast(index.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")))
    members = index.join(parts, "leaf").select("leaf", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), "vec_id", "vector")
    plan = questions.repartition(good.sparkSession.sparkContext.defaultParallelism, "q").withColumn("plan", searched("vector"))
    opening = plan.select("q", "vector", "plan.reach", F.posexplode("plan.leaves").alias("turn", "leaf")).withColumn("reach", F.when(F.col("turn") == 0, float("inf")).otherwise(F.col("reach"))).drop("turn").join(parts, "leaf")
    opening = opening.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("parts")

    def rank(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(there):
            return pd.DataFrame({"q": [], "vec_id": [], "score": []})
        there = there.sort_values("vec_id")
        ids, x = there["vec_id"].to_numpy(), matrix(there["vector"])
        found = []
        for q, row, reach in zip(asking["q"], matrix(asking["vector"]), asking["reach"]):
            far = distances(row[None], x)[0]
            near = np.argsort(far, kind="stable")[: k + 1]
            near = near[far[near] <= reach]
            found.append(pd.DataFrame({"q": q, "vec_id": ids[near], "score": far[near]}))
        return pd.concat(found)

    ranked = opening.groupBy("leaf", "part").cogroup(members.groupBy("leaf", "part")).applyInPandas(rank, "q long, vec_id long, score double")
    nearest = Window.partitionBy("q").orderBy("score", "vec_id")
    # A vector comes once from each tree at most; the first limit is applied before the shuffle.
    short = ranked.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= TREES * (k + 1)).drop("place").distinct()
    answers = questions.join(short, "q").select("vector", "vec_id", "score")
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return asked.join(answers, "vector").where("query_id <> vec_id").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
