"""Documents whose word shingles overlap: an exact, size-aware heavy-light Jaccard join.

A document's set are its distinct word shingles, ordered from rare to common ones. Two sets that are
alike enough must share members near the start of this order, so only a short prefix is posted:

* light (small) sets post every pair of members of their prefix, so that a shared line or phrase
  alone brings no two of them together;
* heavy (large) sets post single members, and their partners are found by scanning inverted lists.

Where light ends and heavy begins follows from the estimated cost of either form.

Large families of copies are never expanded into all pairs. Equal sets count as one. Each posted key
first compares its members with one central member; what that links is one component. Only then are
members of *different* components under a key compared, if their sizes and positions allow a link.
All links found are checked on the whole texts.

Sets are told apart by 64-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.llm.components import connected_components
from cinestar.llm.shingles import SKETCH_WORDS, Shingler, mix, signature, sketch
from cinestar.llm.texts import text_blocks
from cinestar.session import stored

#: How many of the most common shingles are known by name when a set is ordered. They only steer the
#: cost: any order that all sets share finds the same links.
COMMON_SHINGLES = 1_000_000
#: Largest size for which pairs of members are considered at all.
LARGEST_LIGHT = 40
#: Rows of ids that may be broadcast (16 bytes each); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Rows of one inverted list held in memory at once.
LIST_ROWS = 1_000_000
#: Texts compared with one central text in the same task.
COMPARED_AT_ONCE = 500


def least_overlap(n, percent: int):
    """Members that a set of size ``n`` shares at least with any set alike enough."""
    return -(-n * percent // 100)


def needed_overlap(a, b, percent: int):
    """Members that sets of sizes ``a`` and ``b`` must share: 100 * shared >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_length(n: int, percent: int, shared: int) -> int:
    """Of two sets alike enough, prefixes of this length share at least ``shared`` members."""
    return min(n, n - least_overlap(n, percent) + shared)


def light_boundary(costs: pd.DataFrame, percent: int) -> int:
    """The size up to which posting pairs costs less than posting and scanning single members.

    ``costs`` has a row per size: ``n``, ``sets`` and ``met``, the sets met in a list on average.
    """
    gain = best = boundary = 0
    for row in costs.sort_values("n").itertuples():
        pairs, single = prefix_length(row.n, percent, 2), prefix_length(row.n, percent, 1)
        gain += row.sets * (single * (1 + row.met) - pairs * (pairs - 1) / 2)
        if gain > best:
            best, boundary = gain, int(row.n)
    return boundary


def size_has_partner(keys: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each row, whether another row of its key has a size that allows a link."""
    order = np.lexsort((sizes, keys))
    key, size = keys[order], sizes[order]
    near = (key[1:] == key[:-1]) & (100 * size[:-1] >= percent * size[1:])
    found = np.zeros(len(keys), bool)
    found[order[1:]] = near
    found[order[:-1]] |= near
    return found


def _features(docs: DataFrame, width: int) -> DataFrame:
    """One scan of the texts: a row per document (kind 0: id, size, signature, sketch), the shingles that are
    common in a task's share of the corpus (kind 1) and what small sets meet in lists (kind 2)."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        shingler, small, seen = Shingler(width), [], 0
        names, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for part, _ in text_blocks(batches, "text"):
            sets = shingler.sets(part["text"])
            yield pd.DataFrame({"kind": 0, "a": part["doc_id"].to_pandas(integer_object_nulls=True), "n": [len(s) for s in sets], "b": [signature(s) for s in sets], "sketch": [sketch(s) for s in sets]})
            small += [s for s in sets if 5 < len(s) <= LARGEST_LIGHT]
            seen += len(sets)
            found, times = np.unique(np.concatenate(sets), return_counts=True)
            often = times > 1
            names, at = np.unique(np.r_[names, found[often]], return_inverse=True)
            counts = np.bincount(at, np.r_[counts, times[often]]).astype(np.int64)
        often = counts >= max(2, seen / 2000)
        yield pd.DataFrame({"kind": 1, "a": names[often].astype(np.int64), "n": counts[often], "b": 0})
        if small:
            _, at, times = np.unique(np.concatenate(small), return_inverse=True, return_counts=True)
            sizes = np.array([len(s) for s in small])
            met = np.add.reduceat(times[at] - 1, np.r_[0, np.cumsum(sizes)[:-1]])
            table = pd.DataFrame({"a": sizes, "n": met // sizes, "b": 1}).groupby("a", as_index=False).sum()
            yield table.assign(kind=2)

    schema = pa.schema([("kind", pa.int32()), ("a", pa.int64()), ("n", pa.int64()), ("b", pa.int64()), ("sketch", pa.list_(pa.int64()))])

    def as_arrow(batches):
        for frame in scan(batches):
            yield pa.RecordBatch.from_pandas((frame if "sketch" in frame else frame.assign(sketch=None))[schema.names], schema, preserve_index=False)

    return docs.mapInArrow(as_arrow, "kind int, a long, n long, b long, sketch array<long>")


def _postings(docs: DataFrame, width: int, percent: int, common: np.ndarray, boundary: int) -> DataFrame:
    """Keys under which each distinct set looks for partners: key, sig, n and pos.

    If a key holds the first members that two sets share, they share ``n - pos + 1`` members at most.
    Copies within a task post once.
    """
    known = docs.sparkSession.sparkContext.broadcast(common)  # at most COMMON_SHINGLES names and ranks

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, posted = Shingler(width), set()
        names, ranks = known.value
        for part, _ in text_blocks(batches, "text"):
            keys, spots, sets = [], [], []
            for members in shingler.sets(part["text"]):
                n = len(members)
                if 100 * n < percent * (n + 1):
                    continue  # only an equal set is alike enough
                sig = signature(members)
                if sig in posted:
                    continue
                posted.add(sig)
                at = np.minimum(np.searchsorted(names, members), max(0, len(names) - 1))
                often = names[at] == members if len(names) else np.zeros(n, bool)
                rare = members[~often]
                size = prefix_length(n, percent, 2)
                order = rare[:size] if len(rare) >= size else np.r_[rare, members[often][np.lexsort((members[often], ranks[at[often]]))]][:size]
                before = len(keys)
                if n <= boundary:
                    i, j = np.triu_indices(len(order), 1)
                    keys.append(mix(order[i] ^ mix(order[j])))
                    spots.append(j)
                if least_overlap(boundary + 1, percent) <= n:  # a heavy partner is possible
                    single = prefix_length(n, percent, 1)
                    keys.append(order[:single])
                    spots.append(np.arange(1, single + 1))
                sets.append((sig, n, sum(map(len, keys[before:]))))
            if sets:
                own, size, count = (np.array(x, np.int64) for x in zip(*sets))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).astype(np.int64)), pa.array(np.repeat(own, count)), pa.array(np.repeat(size, count).astype(np.int32)), pa.array(np.concatenate(spots).astype(np.int32))],
                    ["key", "sig", "n", "pos"],
                )

    return docs.mapInArrow(post, "key long, sig long, n int, pos int")


def _lists(postings: DataFrame, percent: int) -> DataFrame:
    """Postings whose key other sets share too, each with the key's central member.

    The centre is the set that has the key earliest in its order: it has the fewest members of its
    own, as the original of a family of edited copies has.
    """

    def shared(rows: pd.DataFrame, centre: tuple | None, whole: bool) -> tuple[pd.DataFrame, tuple | None]:
        """Rows (sorted by key, pos, sig) that may have a partner; ``centre`` of a list begun before."""
        rows = rows[~((rows["key"] == rows["key"].shift()) & (rows["sig"] == rows["sig"].shift()))]
        if whole:
            rows = rows[rows["key"].duplicated(keep=False)]
            smallest = rows.groupby("key", sort=False)["n"].transform("min")
            rows = rows[rows["n"] - rows["pos"] + 1 >= needed_overlap(rows["n"].astype("int64"), smallest, percent)]
            rows = rows[size_has_partner(rows["key"].to_numpy(), rows["n"].to_numpy(np.int64), percent)]
        heads = rows.groupby("key", sort=False)[["sig", "n", "pos"]].transform("first")
        rows = rows.assign(c_sig=heads["sig"], c_n=heads["n"], c_pos=heads["pos"])
        if centre is not None:
            rows["c_sig"], rows["c_n"], rows["c_pos"] = centre
        return rows, None if whole or rows.empty else tuple(rows.iloc[0][["c_sig", "c_n", "c_pos"]])

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, centre, long = [], None, None  # rows of the last key; centre and key of a list begun before

        def out(rows):
            return pa.RecordBatch.from_pandas(rows, shape, preserve_index=False)

        for batch in batches:
            rows = batch.to_pandas()
            if not len(rows):
                continue
            last = rows["key"].iloc[-1]
            ready = pd.concat([*held, rows])
            held, ready = [ready[ready["key"] == last]], ready[ready["key"] != last]
            if centre is not None and (len(ready) or last != long):
                yield out(shared(ready[ready["key"] == long], centre, False)[0])
                ready, centre = ready[ready["key"] != long], None
            yield out(shared(ready, None, True)[0])
            if len(held[0]) > LIST_ROWS:
                found, centre = shared(held[0], centre, False)
                held, long = [], last
                yield out(found)
        if held:
            yield out(shared(held[0], centre, centre is None)[0])

    shape = pa.schema([("key", pa.int64()), ("sig", pa.int64()), ("n", pa.int32()), ("pos", pa.int32()), ("c_sig", pa.int64()), ("c_n", pa.int32()), ("c_pos", pa.int32())])
    return postings.repartition("key").sortWithinPartitions("key", "pos", "sig").mapInArrow(gather, "key long, sig long, n int, pos int, c_sig long, c_n int, c_pos int")


def _may_link(a: str, b: str, percent: int):
    """Whether sizes and positions of the key in both sets allow a link (columns ``{a}n``, ``{a}pos``)."""
    n, m = F.col(f"{a}n").cast("long"), F.col(f"{b}n").cast("long")
    most = F.least(n - F.col(f"{a}pos"), m - F.col(f"{b}pos")) + 1
    return (F.lit(100 + percent) * most >= F.lit(percent) * (n + m)) & (F.lit(100) * F.least(n, m) >= F.lit(percent) * F.greatest(n, m))


def _few_differ(a: str, b: str, percent: int):
    """Whether the sketches allow a link: sets alike enough have few members of their own.

    Compares the highest level that both sketches have.
    """
    n, m = F.col(f"{a}n").cast("long"), F.col(f"{b}n").cast("long")
    end = F.least(F.size(f"{a}sketch"), F.size(f"{b}sketch"))
    start = ((end - SKETCH_WORDS) / 4).cast("int")  # where the level below ends
    level = [F.slice(f"{side}sketch", start + 1, end - start) for side in (a, b)]
    differ = F.aggregate(F.zip_with(*level, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    return F.lit(100 + percent) * differ <= F.lit(100 - percent) * (n + m)


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of signatures whose whole texts are alike enough.

    Texts travel to the tasks of their pair's set ``a``; one with many partners is copied to several
    tasks.
    """
    crowd = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED_AT_ONCE).cast("int").alias("tasks"))
    centres = crowd.select(F.col("a").alias("sig"), "a", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"), F.lit(0).alias("role"))
    others = pairs.join(crowd, "a").select(F.col("b").alias("sig"), "a", F.pmod(F.xxhash64("b"), "tasks").cast("int").alias("task"), F.lit(1).alias("role"))
    sent = stored(centres.union(others).join(classes.select("sig", F.col("first").alias("doc_id")), "sig"), "compared")
    texts = docs.join(F.broadcast(sent) if sent.count() <= BROADCAST_ROWS else sent, "doc_id")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, centre, members = Shingler(width), None, None
        for part, _ in text_blocks(batches, "text"):
            linked = []
            for a, sig, role, own in zip(part["a"].to_pylist(), part["sig"].to_pylist(), part["role"].to_pylist(), shingler.sets(part["text"])):
                if signature(own) != sig:
                    continue  # another text under the same doc_id
                if role == 0:
                    centre, members = a, own
                elif centre == a:
                    shared = len(np.intersect1d(members, own, True))
                    if 100 * shared >= percent * (len(members) + len(own) - shared):
                        linked.append((a, sig))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in linked], pa.int64()) for k in (0, 1)], ["a", "b"])

    return texts.repartition("a", "task").sortWithinPartitions("a", "task", "role").mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    ``docs`` needs doc_id and text; other columns are ignored. Returns a row per row of ``docs``:

    * ``doc_id``
    * ``n_shingles``: distinct shingles of ``width`` words; a shorter text counts as one shingle
    * ``component_id``: the smallest doc_id reachable over links, itself included

    Texts that are null, empty or without words have no shingles and link with nothing. Repeated rows
    stay. A row without an id only links with equal texts; if none has an id, its component is null.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = stored(_features(docs, width), "shingle-features")
    counted = features.where("kind = 1").groupBy("a").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "a").limit(COMMON_SHINGLES).toPandas()
    names = counted["a"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(names)
    common = names[order], (len(names) - np.arange(len(names)))[order]  # the most common come last
    costs = features.where("kind = 2").groupBy(F.col("a").alias("n")).agg(F.sum("b").alias("sets"), (F.sum("n") / F.sum("b") * F.count("*")).alias("met")).toPandas()
    own = features.where("kind = 0").select(F.col("a").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("b").alias("sig"), "sketch")
    classes = stored(own.where("n_shingles > 0").groupBy("sig").agg(F.min("doc_id").alias("first"), F.max("sketch").alias("sketch")), "equal-sets")
    lists = stored(_lists(_postings(docs, width, percent, common, light_boundary(costs, percent)), percent), "shared-keys")

    sketches = classes.select("sig", "sketch")
    near_centre = lists.where("sig <> c_sig").where(_may_link("", "c_", percent)).select("sig", "n", "c_sig", "c_n").distinct()
    near_centre = near_centre.join(sketches, "sig").join(sketches.select(F.col("sig").alias("c_sig"), F.col("sketch").alias("c_sketch")), "c_sig")
    near_centre = stored(near_centre.where(_few_differ("", "c_", percent)).select(F.col("c_sig").alias("a"), F.col("sig").alias("b")), "near-centres")
    links = stored(_verified(near_centre, docs, classes, width, percent), "links")
    grouped = connected_components(links)

    # What is still apart under a shared key, compared across components only. Every set has met the
    # key's centre already, so a key matters only if the others come from several components.
    apart = lists.where("sig <> c_sig").join(grouped.withColumnRenamed("node", "sig"), "sig", "left")
    apart = stored(apart.select("key", "sig", "n", "pos", F.coalesce("component", "sig").alias("component")), "apart")
    split = apart.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    apart = stored(apart.join(split, "key").join(sketches, "sig"), "split-keys")
    left, right = (apart.select("key", *[F.col(c).alias(side + c) for c in ("sig", "n", "pos", "component", "sketch")]) for side in ("a_", "b_"))
    crossing = left.join(right, "key").where("a_component < b_component").where(_may_link("a_", "b_", percent) & _few_differ("a_", "b_", percent))
    # Stored by itself, the join reads both of its sides from one shuffle.
    crossing = stored(crossing.select(F.col("a_sig").alias("a"), F.col("b_sig").alias("b")).distinct(), "crossing")
    more = stored(_verified(crossing, docs, classes, width, percent), "more-links")
    if not more.isEmpty():
        grouped = connected_components(links.union(more))

    named = stored(classes.join(grouped.withColumnRenamed("node", "sig"), "sig", "left").select("sig", "first", F.coalesce("component", "sig").alias("component")), "named-sets")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ends = named.join(smallest, "component").select("sig", "component_id")
    return own.drop("sketch").join(ends, "sig", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
