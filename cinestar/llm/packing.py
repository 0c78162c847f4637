"""Pack documents into training sequences of a fixed length with as little padding as possible.

A grouping genetic algorithm searches for good packings. A solution is an assignment of documents to
sequences. Crossover takes whole well-filled sequences of one parent into the other, drops the
sequences that held the same documents, and puts the displaced documents where they fit best.

The corpus is dealt at random into blocks of a few thousand documents. Several islands, each a task,
evolve solutions for a block; between epochs every island's best solution migrates to the next
island. What little room is left at the end is closed by packing the loosest sequences of all blocks
once more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestar.llm.texts import text_blocks
from cinestar.llm.token_ids import ByteLevelEncoder
from cinestar.session import stored

BLOCK_ITEMS = 4096
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 30
POPULATION = 6
#: Sequences that are at least this full are final after the first pass.
FULL_SHARE = 0.99


def place(lengths: np.ndarray, order: np.ndarray, bins: np.ndarray, room: list[int], capacity: int) -> None:
    """Put the documents in ``order`` into the fullest sequence that has room, else into a new one.

    ``room`` has the free tokens of each sequence; both it and ``bins`` are changed in place.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r is set if some sequence has r tokens of room
    for b, r in enumerate(room):
        if r > 0:
            by_room[r].append(b)
            free |= 1 << r
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = free >> length
        if fitting:
            r = length + (fitting & -fitting).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                free ^= 1 << r
        else:
            r, b = capacity, len(room)
            room.append(r)
        room[b] = r = r - length
        bins[item] = b
        if r:
            by_room[r].append(b)
            free |= 1 << r


class Island:
    """A population of packings of the same documents."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: int):
        self.lengths, self.capacity = lengths, capacity
        self.random = np.random.default_rng(seed)
        self.least = -(-int(lengths.sum()) // capacity)

    def fresh(self, noise: float) -> np.ndarray:
        """Best-fit packing in falling order of length, disturbed by ``noise``."""
        bins = np.empty(len(self.lengths), np.int64)
        order = np.argsort(-self.lengths * (1 + noise * self.random.random(len(self.lengths))), kind="stable")
        place(self.lengths, order, bins, [], self.capacity)
        return bins

    def fitness(self, bins: np.ndarray) -> tuple[int, float]:
        """Fewer sequences first, then fuller full ones."""
        fill = np.bincount(bins, self.lengths)
        return -len(fill), float((fill**2).sum())

    def cross(self, into: np.ndarray, giver: np.ndarray) -> np.ndarray:
        fill = np.bincount(giver, self.lengths)
        chosen = np.argsort(-fill + self.random.random(len(fill)))[: self.random.integers(1, len(fill) // 2 + 2)]
        given = np.isin(giver, chosen)
        dropped = np.isin(into, into[given])
        child = np.full(len(into), -1)
        kept = ~dropped
        _, child[kept] = np.unique(into[kept], return_inverse=True)
        n = child.max(initial=-1) + 1
        _, at = np.unique(giver[given], return_inverse=True)
        child[given] = n + at
        n = child.max() + 1
        placed = child >= 0
        room = (self.capacity - np.bincount(child[placed], self.lengths[placed], n)).astype(np.int64).tolist()
        displaced = np.flatnonzero(~placed)
        place(self.lengths, displaced[np.argsort(-self.lengths[displaced], kind="stable")], child, room, self.capacity)
        return child

    def evolve(self, solutions: list[np.ndarray], generations: int) -> np.ndarray:
        """The best packing found from ``solutions`` and fresh ones."""
        while len(solutions) < POPULATION:
            solutions.append(self.fresh(0.1 * len(solutions)))
            if -self.fitness(solutions[-1])[0] == self.least:
                return max(solutions, key=self.fitness)
        for _ in range(generations):
            solutions.sort(key=self.fitness, reverse=True)
            if -self.fitness(solutions[0])[0] == self.least:
                break
            a, b = self.random.choice(len(solutions), 2, False)
            solutions[-1] = self.cross(solutions[a], solutions[b])
        return max(solutions, key=self.fitness)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's tokens in pieces of at most ``capacity``: doc_id, piece, start, length, ids_crc32.

    Only longer documents are cut; all their pieces but the first have the full length.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(tokenizer, end_id)
        for part, texts in text_blocks(batches, "text"):
            rows = []
            for doc, ids in zip(part["doc_id"].to_pylist(), encoder.encode(texts)):
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece long, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int, name: str) -> DataFrame:
    """``pieces`` (item, length, at most ``capacity``) with ``block``, ``bin`` and ``fill``."""
    blocks = max(1, round(pieces.count() / BLOCK_ITEMS))
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("item", F.lit(name)), F.lit(blocks)))
    columns = [f.name for f in dealt.schema]
    schema = dealt.schema.add("bin", "long").add("fill", "long").add("island", "integer")

    def epoch(number: int):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            at = int(rows["island"].iloc[0])
            own = rows[rows["origin"] == at].sort_values("item").reset_index(drop=True)
            island = Island(own["length"].to_numpy(np.int64), capacity, 1000 * number + at)
            packed = [g.sort_values("item")["bin"].to_numpy(np.int64) for _, g in rows.groupby("origin")] if number else []
            bins = island.evolve(packed, GENERATIONS)
            return own[columns].assign(bin=bins, fill=np.bincount(bins, own["length"])[bins].astype(np.int64), island=at)

        return run

    islands = dealt.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))).withColumns({"origin": F.col("island"), "bin": F.lit(0).cast("long")})
    best = islands.groupBy("block", "island").applyInPandas(epoch(0), schema)
    for number in range(1, EPOCHS):
        elites = stored(best, name)
        migrated = elites.withColumn("origin", F.col("island")).withColumn("island", F.explode(F.array("island", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).cast("int"))))
        best = migrated.groupBy("block", "island").applyInPandas(epoch(number), schema)
    best = stored(best, name)
    winners = best.groupBy("block", "island").agg(F.max("bin").alias("bins"), F.sum("fill").alias("full")).groupBy("block").agg(F.min_by("island", F.struct("bins", -F.col("full"))).alias("island"))
    return best.join(winners, ["block", "island"]).drop("island")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Sequences of at most ``capacity`` tokens that together hold every row of ``docs`` (doc_id, text).

    One row per piece of a document: doc_id, piece (from 0), start (tokens of the document before it),
    length, ids_crc32, sequence_id and offset (its place there; the places have no gaps). Null texts
    count as empty and consist of the end token. Repeated rows are packed like any other.
    """
    pieces = stored(cut_documents(docs, tokenizer, end_id, capacity), "pieces").withColumn("item", F.monotonically_increasing_id())
    pieces = stored(pieces, "numbered-pieces")
    whole = pieces.where(F.col("length") == capacity).select("*", F.lit(0).alias("round"), F.lit(-1).cast("long").alias("block"), F.col("item").alias("bin"))
    first = stored(pack(pieces.where(F.col("length") < capacity), capacity, "packed"), "packed")
    tight = F.col("fill") >= FULL_SHARE * capacity
    second = pack(first.where(~tight).select(*pieces.columns), capacity, "repacked")
    shape = [*pieces.columns, "round", "block", "bin"]
    placed = whole.union(first.where(tight).withColumn("round", F.lit(1)).select(shape)).union(second.withColumn("round", F.lit(2)).select(shape))
    # Whole pieces keep their own number; other sequences count down from -1 by block, bin and round. A block
    # holds a few thousand pieces, far fewer than the bins it has room for here.
    place = ((F.col("block") * (1 << 20) + F.col("bin")) * 2 + F.col("round") - 1).cast("long")
    number = F.when(F.col("round") == 0, F.col("item")).otherwise(-1 - place)
    return number_places(placed.withColumn("sequence_id", number)).drop("item", "round", "block", "bin")


def number_places(placed: DataFrame) -> DataFrame:
    """Adds each piece's ``offset`` in its sequence, longest pieces first."""
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "item").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
