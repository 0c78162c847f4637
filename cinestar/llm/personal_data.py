"""Find and mask personal data: emails, IP addresses, card and phone numbers.

Well-formed identifiers are found by their form and check digits. They are the seeds of a bootstrap:
the words before them become patterns; a pattern is as reliable as the instances it introduces are
certain; an instance is as certain as the patterns before it are reliable. After a few rounds over this
graph, reliable patterns reveal identifiers whose form alone says little, such as a phone number
without a country code. All of it runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.session import stored

KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers keep long runs from being tried again from every character; ``\G`` lets a
#: match begin right where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What may be an identifier if the words before it say so: six or more digits in groups, or an email
#: address with its sign spelled out.
UNCERTAIN = r"(?<![\p{L}0-9+])[0-9](?:[ ().-]{0,2}[0-9]){5,}+(?![\p{L}0-9])|(?:\G|(?<![A-Za-z0-9._-]))[A-Za-z0-9._-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
SPAN = "array<struct<start:int,end:int,value:string,context:string>>"

#: Finds of a text are handled in blocks of this many.
BLOCK = 64
ROUNDS = 3
#: A pattern counts if it introduces at least so many different seeds, and is used if it is this reliable.
LEAST_SEEDS = 5
RELIABLE = 0.8
#: Rows of found spans that may be broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 100_000


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once, however often ``use`` or a lambda in it names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items; an empty one gives one empty block."""
    starts = lambda a: F.sequence(F.lit(0), F.greatest(F.size(a) - 1, F.lit(0)), F.lit(BLOCK))
    return once(items, lambda a: F.transform(starts(a), lambda i: F.slice(a, i + 1, F.lit(BLOCK))))


def words_before(gap: Column) -> Column:
    """The last two words of a text in lower case, if no digit stands between or after them."""
    backwards = F.regexp_extract(F.reverse(gap), r"^[^\p{L}0-9]*+(\p{L}++[^\p{L}0-9]++\p{L}++)", 1)
    return F.regexp_replace(F.lower(F.reverse(backwards)), r"[^\p{L}]+", " ")


def matches(text: Column, pattern: str) -> Column:
    """Every match from the left: start and end in characters, its value, and the two words before it.

    Places are summed up block by block, as an array that grows by one match at a time would be copied
    for each of them.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), F.coalesce(F.length(value), F.lit(0)).alias("length"), value.alias("value"), F.when(value.isNotNull(), words_before(gap)).alias("context")),
    )

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + piece["length"]
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"), piece["context"].alias("context"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(SPAN).alias("spans"))

    def place(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), F.array().cast(SPAN).alias("spans")), add, lambda done: done["spans"])

    def starts(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, piece: n + piece["gap"] + piece["length"]))
        none = F.array(F.lit(0)).cast("array<int>")
        return F.slice(F.aggregate(lengths, none, lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)).cast("array<int>")), F.lit(1), F.size(blocks))

    spans = once(in_blocks(pieces), lambda blocks: F.flatten(F.zip_with(blocks, starts(blocks), place)))
    return F.filter(spans, lambda s: s["value"].isNotNull())


def apart_from(found: Column, spans: Column) -> Column:
    """The spans of ``found`` that overlap none of ``spans``."""

    def meets(m: Column, s: Column) -> Column:
        return (s["start"] < m["end"]) & (m["start"] < s["end"])

    def around(block: Column) -> Column:
        return F.struct(F.array_min(F.transform(block, lambda s: s["start"])).alias("start"), F.array_max(F.transform(block, lambda s: s["end"])).alias("end"), block.alias("spans"))

    blocks = F.transform(in_blocks(spans), around)
    return once(blocks, lambda held: F.filter(found, lambda m: ~F.exists(held, lambda b: meets(m, b) & F.exists(b["spans"], lambda s: meets(m, s)))))


def valid(kind: str, value: Column) -> Column:
    """Whether a match passes the checks of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def well_formed(text: Column, kind: str) -> Column:
    """The valid matches of a kind, each with the kind's position in ``KINDS``."""
    found = F.filter(matches(text, PATTERNS[kind]), lambda s: valid(kind, s["value"]))
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"), s["value"].alias("value"), s["context"].alias("context")))


def with_spans(docs: DataFrame) -> DataFrame:
    """Adds ``spans`` (well-formed data, by start and kind), ``maybe`` (uncertain ones elsewhere) and
    ``row_key``, the same for equal documents only."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.withColumns({f"_{kind}": well_formed(text, kind) for kind in KINDS})
    docs = docs.withColumn("spans", F.array_sort(F.concat(*[f"_{kind}" for kind in KINDS]))).drop(*[f"_{kind}" for kind in KINDS])
    return docs.withColumn("maybe", apart_from(matches(text, UNCERTAIN), F.col("spans"))).withColumn("row_key", F.xxhash64("doc_id", "text"))


def discovered(scanned: DataFrame) -> DataFrame:
    """Uncertain spans that reliable patterns introduce: ``row_key`` and ``more``, an array of spans."""
    seeds = scanned.select(F.explode("spans").alias("s")).select("s.context", "s.value", "s.kind")
    maybe = scanned.select("row_key", F.explode("maybe").alias("s")).select("row_key", "s.*").where("context <> ''")
    known = stored(seeds.where("context <> ''").distinct(), "seeds")
    unsure = stored(maybe.select("context", "value").distinct(), "uncertain")
    sizes = known.select("context", "value").union(unsure).groupBy("context").agg(F.count_distinct("value").alias("instances"))
    support = known.groupBy("context", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
    patterns = stored(support.join(sizes, "context"), "patterns")
    certain = known.select("context", "kind", "value", F.lit(1.0).alias("certainty"))
    scores = certain
    for step in range(ROUNDS):
        graded = scores.groupBy("context", "kind").agg(F.sum("certainty").alias("sum"))
        reliable = stored(patterns.join(graded, ["context", "kind"]).withColumn("reliable", F.col("sum") / (F.col("instances") + 1)), "reliable")
        if step < ROUNDS - 1:
            doubt = F.log1p(-F.least(F.col("reliable"), F.lit(0.99)))
            instances = unsure.join(reliable, "context").groupBy("value", "kind").agg((1 - F.exp(F.sum(doubt))).alias("certainty"))
            scores = certain.union(unsure.join(instances, "value").select("context", "kind", "value", "certainty"))
    best = reliable.where(F.col("reliable") >= RELIABLE).groupBy("context").agg(F.max_by("kind", "reliable").alias("kind"))
    span = F.struct("start", "kind", "end", "value", "context")
    return stored(maybe.join(best, "context").groupBy("row_key").agg(F.collect_set(span).alias("more")), "discovered")


def _add_discovered(scanned: DataFrame, more: DataFrame) -> DataFrame:
    more = F.broadcast(more) if more.count() <= BROADCAST_ROWS else more
    joined = scanned.join(more, "row_key", "left")
    return joined.withColumn("all_spans", F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "more")))).drop("maybe", "more", "row_key")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text): ``spans`` by form alone and ``all_spans``.

    Both are arrays of start, kind (a position in ``KINDS``), end, value and context, sorted by start
    and kind. Null texts count as empty; repeated rows stay.
    """
    scanned = stored(with_spans(docs.select("doc_id", "text")).drop("text"), "personal-data")
    return _add_discovered(scanned, discovered(scanned))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def span_report(docs: DataFrame) -> DataFrame:
    """Counts of well-formed data by kind, a checksum of where it is, and the places of all data found."""
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return find_personal_data(docs).select("doc_id", *counts, F.sha2(listed(F.col("spans")), 256).alias("base_sha256"), listed(F.col("all_spans")).alias("spans"))


def with_kinds(text: Column, spans: Column) -> Column:
    """``text`` with the kind of each span in its place; of overlapping spans the first names the kind."""
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    none = F.array().cast("array<string>")

    def add_block(done: Column, block: Column) -> Column:
        stop = F.array_max(F.transform(block, lambda s: s["end"]))
        part = F.substring(text, done["at"] + 1, stop - done["at"])

        def add(inner: Column, s: Column) -> Column:
            before = F.substring(inner["part"], inner["at"] - done["at"] + 1, s["start"] - inner["at"])
            parts = F.when(s["start"] >= inner["at"], F.concat(inner["parts"], F.array(before, F.get(names, s["kind"])))).otherwise(inner["parts"])
            return F.struct(F.greatest(inner["at"], s["end"]).alias("at"), parts.cast("array<string>").alias("parts"), inner["part"].alias("part"))

        start = F.struct(done["at"].alias("at"), none.alias("parts"), part.alias("part"))
        new = F.aggregate(block, start, add, lambda inner: F.struct(inner["at"].alias("at"), F.array_join(inner["parts"], "").alias("text")))
        return once(new, lambda n: F.struct(n["at"].alias("at"), F.concat(done["parts"], F.array(n["text"])).cast("array<string>").alias("parts")))

    start = F.struct(F.lit(0).alias("at"), none.alias("parts"))
    return F.aggregate(in_blocks(spans), start, add_block, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, such as ``[email]``.

    All columns and rows stay; null texts stay null.
    """
    columns = docs.columns
    scanned = with_spans(docs.select("doc_id", "text"))
    more = discovered(stored(scanned.drop("text"), "personal-data"))
    held = docs.select("doc_id", "text", F.struct(*columns).alias("row"))
    text = F.col("text").cast("string")
    found = _add_discovered(with_spans(held), more)
    return found.withColumn("text", F.when(F.size("all_spans") > 0, with_kinds(text, F.col("all_spans"))).otherwise(text)).select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns])
