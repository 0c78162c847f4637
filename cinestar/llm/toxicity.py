"""Toxicity of texts, learned from confirmed toxic examples and unlabelled texts.

Most toxic texts are never labelled, so texts without a label can't serve as clean examples. Their mean
loss as clean texts is corrected instead: the share that toxic texts contribute, which the confirmed ones
estimate, is taken off, and where that would turn the remainder negative (the sign of overfitting) the step
goes the other way. Features are the distinct words of a text and the first letters of each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cinestar.llm.language_id import OUTSIDE
from cinestar.llm.shingles import WordHasher, mix
from cinestar.llm.texts import text_blocks
from cinestar.session import stored

#: Distinct texts that are learned from, at most; the choice goes by a hash of the text.
CONFIRMED_TEXTS = 5_000
UNLABELLED_TEXTS = 20_000
#: Bytes at the start of a word that count as features, besides the whole word.
STEMS = (3, 4, 5, 6)
#: A feature is used if this share of the confirmed texts has it, and so many times the share of the others.
LEAST_SHARE = 0.01
LEAST_LIFT = 3
BLOCK_CHARS = 1_000_000
STEPS = 200
PENALTY = 1e-3


class FeatureReader:
    """Finds which of the ``known`` features (sorted 64-bit numbers; all, if none are given) texts have."""

    def __init__(self, known: np.ndarray | None = None):
        self.hasher, self.known = WordHasher(), known
        if known is not None:
            # A small table rules out nearly all features before the exact search.
            self.table = np.zeros(1 << 20, bool)
            self.table[(known >> np.uint64(44)).astype(np.int64)] = True

    def _hashes(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        starts, stops, words = self.hasher.words(data, OUTSIDE[data])
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
        yield words, text
        stem = np.zeros(len(starts), np.uint64)
        for n in range(max(STEMS)):
            long = stops - starts > n
            starts, stops, text = starts[long], stops[long], text[long]
            stem = stem[long] * np.uint64(0x100000001B3) + data[starts + n] + np.uint64(1)
            if n + 1 in STEMS:
                yield mix(stem), text

    def features(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of texts and of their distinct features (places in ``known``, or the hashes)."""
        found = []
        for hashes, text in self._hashes([(t or "").lower().encode("utf-8", "replace") for t in texts]):
            if self.known is not None:
                likely = np.flatnonzero(self.table[(hashes >> np.uint64(44)).astype(np.int64)])
                hashes, text = hashes[likely], text[likely]
                at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
                same = self.known[at] == hashes if len(self.known) else np.zeros(0, bool)
                hashes, text = at[same].astype(np.uint64), text[same]
            found.append(np.stack([text.astype(np.uint64), hashes], 1))
        pairs = np.concatenate(found)
        pairs = pairs[np.lexsort(pairs.T[::-1])]
        new = np.r_[True, (pairs[1:] != pairs[:-1]).any(1)] if len(pairs) else np.zeros(0, bool)
        return pairs[new, 0].astype(np.int64), pairs[new, 1]


def chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Features with their weights; without any, every text scores 0."""

    known: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, reader: FeatureReader, texts: list[str | None]) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(texts))
        text, feature = reader.features(texts)
        return chance(np.bincount(text, self.weights[feature.astype(np.int64)], len(texts)) + self.bias)


def fit(confirmed: list[np.ndarray], unlabelled: list[np.ndarray], size: int, share: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier by the corrected risk, where ``share`` of all texts are toxic.

    Each text is an array of the features it has, out of ``size``.
    """
    texts = [*confirmed, *unlabelled]
    row, feature = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts).astype(np.int64)
    n, weights, past = len(confirmed), np.zeros(size + 1), np.full(size + 1, 1e-8)
    for _ in range(STEPS):
        score = np.bincount(row, weights[feature], len(texts)) + weights[size]
        likely = chance(score)
        as_clean = np.logaddexp(0, score)
        rest = as_clean[n:].mean() - share * as_clean[:n].mean()
        sign = 1 if rest >= 0 else -1
        slope = sign * np.r_[-share * likely[:n] / n, likely[n:] / len(unlabelled)]
        if rest >= 0:
            slope[:n] -= share * (1 - likely[:n]) / n
        step = np.r_[np.bincount(feature, slope[row], size) + PENALTY * weights[:size], slope.sum()]
        past += step**2
        weights -= 0.3 * step / np.sqrt(past)
    return weights[:size], float(weights[size])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 1, 0 or null).

    Only rows labelled 1 serve as examples; those labelled 0 merely count towards the share of toxic texts.
    Copies count once. If no text is labelled 1, the model knows nothing and scores 0.
    """
    names = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("hash"))
    told = labels.where("toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    marked = names.join(told, "doc_id")
    share = marked.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if not share:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    first = F.min("doc_id").alias("doc_id")
    confirmed = marked.where("toxic").groupBy("hash").agg(first).orderBy("hash").limit(CONFIRMED_TEXTS)
    others = names.groupBy("hash").agg(first).orderBy("hash").limit(UNLABELLED_TEXTS)
    chosen = confirmed.withColumn("toxic", F.lit(True)).union(others.withColumn("toxic", F.lit(False)))
    texts = docs.withColumn("hash", F.xxhash64("text")).join(F.broadcast(chosen), ["doc_id", "hash"])
    texts = stored(texts.select("toxic", "text"), "toxicity-examples")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader()
        for _, block in text_blocks(batches, "text", BLOCK_CHARS):
            feature, times = np.unique(reader.features(block)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(feature.view(np.int64)), pa.array(times)], ["feature", "times"])

    examples = texts.where("toxic").select("text")
    common = examples.mapInArrow(count, "feature long, times long").groupBy("feature").agg(F.sum("times").alias("times"))
    # Each text has a limited share of them, so their number depends on the length of texts only.
    common = common.where(F.col("times") >= max(3, LEAST_SHARE * examples.count())).select("feature").toPandas()
    known = np.sort(common["feature"].to_numpy(np.int64).view(np.uint64))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader(known)
        for part, block in text_blocks(batches, "text", BLOCK_CHARS):
            text, feature = reader.features(block)
            cuts = np.searchsorted(text, np.arange(len(block) + 1))
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part["toxic"], lists], ["toxic", "features"])

    rows = stored(texts.mapInArrow(read, "toxic boolean, features array<int>"), "toxicity-features")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    lift = F.count_if("toxic") / sizes[True] > LEAST_LIFT * F.count_if(~F.col("toxic")) / sizes[False]
    useful = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(lift.alias("useful"))
    useful = sorted(r["feature"] for r in useful.where("useful").collect())
    # Only what the classifier uses leaves the tasks.
    few = rows.select("toxic", F.array_intersect("features", F.lit(useful).cast("array<int>")).alias("features"))
    place = np.full(len(known), -1)
    place[useful] = np.arange(len(useful))
    kept: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for r in few.toLocalIterator():
        kept[r["toxic"]].append(place[np.array(r["features"], int)])
    return ToxicityModel(known[useful], *fit(kept[True], kept[False], len(useful), share))


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """From 0 to 1, how likely the whole text is toxic. A null text counts as empty."""
    sent = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = FeatureReader(sent.value.known)
        for texts in batches:
            blocks = text_blocks([pa.RecordBatch.from_arrays([texts], ["text"])], "text", BLOCK_CHARS)
            yield pa.array(np.concatenate([np.zeros(0), *(sent.value.score(reader, block) for _, block in blocks)]))

    return score(text)
