"""A trie of the openings that conversations share, with totals of every subtree.

Turns are cut at half the greatest depth, the upper and the lower half again at theirs, and so on; each
round names the openings that end at all cuts of one level at once. Totals then go up the same way: the
trees below a cut are summed first and grafted onto the leaves of the tree above it. So the number of
rounds grows with the logarithm of the longest conversation, and no task ever holds a whole one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.llm.positions import with_position
from cinestar.session import stored


def hashes(*parts: Column | str) -> list[Column]:
    """Two independent 64-bit hashes, which together name a value."""
    return [F.xxhash64(F.lit(seed), *parts).alias(name) for seed, name in ((1, "a"), (2, "b"))]


def named_openings(turns: DataFrame, longest: int) -> DataFrame:
    """``conv_id, depth, a, b`` for each turn, where ``a`` and ``b`` name the whole opening up to there.

    ``turns`` holds the same columns with hashes of each turn by itself; ``longest`` is the greatest depth.
    """
    named = turns.where("depth = 1").select("conv_id", F.lit(0).cast("long").alias("depth"), *hashes(F.lit("root")))
    step = (1 << longest.bit_length()) >> 1
    while step:
        # On this level, cuts lie at the odd multiples of ``step``. The turns between a cut and the one above
        # it are hashed with their places, so that they can be combined in any order.
        above = (F.floor((F.col("depth") - 1) / step) * step).cast("long")
        stretches = (
            turns.withColumn("above", above)
            .where(F.col("above") % (2 * step) == 0)
            .groupBy("conv_id", "above")
            .agg(*[F.bit_xor(F.xxhash64(F.lit(seed), h, "depth")).alias(f"{h}_more") for seed, h in ((1, "a"), (2, "b"))], F.count("*").alias("n"))
            .where(F.col("n") == step)
        )
        cut = stretches.join(named.withColumnRenamed("depth", "above"), ["conv_id", "above"]).select(
            "conv_id", (F.col("above") + step).alias("depth"), F.xxhash64(F.lit(1), "a", "a_more").alias("a"), F.xxhash64(F.lit(2), "b", "b_more").alias("b")
        )
        named = stored(named.union(cut), "openings")
        step //= 2
    return named.where("depth > 0")


def totals_of_subtrees(nodes: DataFrame, paths: DataFrame, longest: int, columns: list[str]) -> DataFrame:
    """Sums each of ``columns`` over every node's subtree.

    ``nodes`` are ``node, depth`` and the columns; ``paths`` (conv_id, depth, node) leads from the
    conversation that a node is called after to the nodes above it.
    """
    step = 1
    while step <= longest:
        # Totals cover ``step`` levels so far. Roots of trees at a cut pass theirs to the levels above it.
        roots = nodes.where((F.col("depth") % step == 0) & (F.col("depth") % (2 * step) != 0))
        roots = roots.select(F.col("node").alias("conv_id"), (F.col("depth") / step - 1).cast("long").alias("band"), *columns)
        higher = paths.withColumn("band", F.floor(F.col("depth") / step))
        grafted = roots.join(higher, ["conv_id", "band"]).select("node", "depth", *columns)
        summed = nodes.select("node", "depth", *columns).union(grafted).groupBy("node", "depth")
        nodes = stored(summed.agg(*[F.sum(c).alias(c) for c in columns]), "subtrees")
        step *= 2
    return nodes


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (conv_id, turn, role, text) and the node at which each conversation ends.

    Turns are ordered by ``turn``, null first, then by role and text; a null role or text counts as empty,
    repeated rows are repeated turns, and rows without ``conv_id`` are left out. ``conversations`` may
    name more ids (conv_id), which then count even if they have no turn. Without any conversation both
    tables are empty.

    A node stands for a distinct opening of ``depth`` turns and is called after the smallest conversation
    that begins with it: ``conv_id, depth, parent_conv_id, n_convs`` (that begin with it), ``n_children``,
    ``n_leaves`` (below it, or itself) and ``saved_chars``: the characters in its subtree, itself included,
    that need no second encoding when conversations with the same opening share it. The root has depth 0.
    The second table holds ``conv_id, depth, node`` with the node's ``conv_id``.
    """
    blank = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *blank)
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = with_position(rows, "conv_id", order, "depth")
    spots = stored(placed.select("conv_id", "depth", *hashes("role", "text"), F.length("text").cast("long").alias("size")), "turns")
    everyone = spots.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    everyone = stored(everyone.distinct(), "conversations")
    longest = spots.agg(F.max("depth")).first()[0] or 0
    first = F.lit(everyone.agg(F.min("conv_id")).first()[0]).cast("long")

    named = named_openings(spots.drop("size"), longest)
    groups = named.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"))
    groups = stored(groups, "nodes")
    paths = named.join(groups, ["depth", "a", "b"]).select("conv_id", "depth", "node")
    paths = stored(everyone.select("conv_id", F.lit(0).cast("long").alias("depth"), first.alias("node")).union(paths), "paths")

    above = paths.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    sizes = spots.select(F.col("conv_id").alias("node"), "depth", "size")
    inner = groups.select("node", "depth", "n_convs").join(above, ["node", "depth"]).join(sizes, ["node", "depth"])
    top = everyone.agg(F.count("*").alias("n_convs")).where("n_convs > 0")
    top = top.select(first.alias("node"), F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(None).cast("long"), F.lit(0).cast("long"))
    children = inner.groupBy(F.col("parent_conv_id").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = stored(inner.union(top).join(children, ["node", "depth"], "left").fillna(0, "n_children"), "nodes")

    own = nodes.select("node", "depth", F.expr("cast(n_children = 0 as long)").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_chars"))
    totals = totals_of_subtrees(own, paths, longest, ["n_leaves", "saved_chars"])
    trie = nodes.drop("size").join(totals, ["node", "depth"]).withColumnRenamed("node", "conv_id")
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv_id", "end.depth", "end.node")
    return trie.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"), ends
