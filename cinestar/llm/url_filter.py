"""Block or allow URLs by a few rules and a large block list.

The block list is a cascade of Bloom filters. The first level holds the listed keys; the second the
unlisted keys that the first one lets through by mistake; the third the listed keys that the second
takes by mistake; and so on until a level makes no mistake. As the cascade is built over every key of
the corpus, its answers for them are exact, and rows are judged where they lie, without a join.
"""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cinestar.session import stored

#: Keys of the corpus that one cascade answers for. At about two bits a key it takes 75 MB at most; more
#: keys are dealt by their hash to several cascades, which are built and sent one after the other.
KEYS_PER_CASCADE = 300_000_000


def key_hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(key, F.lit(1))


def positions(first: np.ndarray, second: np.ndarray, level: int, bits: int, hashes: int) -> np.ndarray:
    """Bits of each key at a level, one row per hash function."""
    step = second.astype(np.uint64) | np.uint64(1)
    turn = np.arange(1, hashes + 1, dtype=np.uint64)[:, None] + np.uint64(64 * level)
    mixed = first.astype(np.uint64) + turn * step
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(16)) % np.uint64(bits)


class Level:
    """One Bloom filter: ``words`` of 64 bits, tested at ``hashes`` positions."""

    def __init__(self, number: int, bits: int, hashes: int):
        self.number, self.hashes = number, hashes
        self.words = np.zeros(-(-bits // 64), np.uint64)

    def has(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        at = positions(first, second, self.number, 64 * len(self.words), self.hashes)
        return (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(0)


def listed_in(levels: list[Level], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether keys are listed: the first level without a key decides by its number."""
    answer = np.full(len(first), len(levels) % 2 == 1)
    open_ = np.ones(len(first), bool)
    for level in levels:
        absent = open_.copy()
        absent[open_] = ~level.has(first[open_], second[open_])
        answer[absent] = level.number % 2 == 1
        open_ &= ~absent
    return answer


def build_cascade(universe: DataFrame, listed: DataFrame) -> list[Level]:
    """Levels for the distinct ``key`` values of ``universe``, of which those in ``listed`` are listed.

    Keys that are only listed are left out, as no row will ask for them. Null keys are ignored.
    """
    keys = universe.select("key").where("key is not null").distinct()
    own = listed.select("key").distinct().withColumn("listed", F.lit(True))
    first, second = key_hashes(F.col("key"))
    left = stored(keys.join(own, "key", "left").select(first.alias("first"), second.alias("second"), F.coalesce("listed", F.lit(False)).alias("listed")), "keys")
    levels: list[Level] = []
    while True:
        inside = len(levels) % 2 == 0  # odd levels hold listed keys
        counts = {r["listed"]: r["count"] for r in left.groupBy("listed").count().collect()}
        n, others = counts.get(inside, 0), counts.get(not inside, 0)
        if n == 0:
            return levels
        hashes = max(1, math.ceil(math.log2(max(2, others / n)))) if not levels else 1
        bits = max(64, math.ceil(n * hashes / math.log(2)))
        level = Level(len(levels), bits, hashes)
        number, size = level.number, 64 * len(level.words)

        @pandas_udf("array<long>")
        def spots(a: pd.Series, b: pd.Series) -> pd.Series:
            return pd.Series(list(positions(a.to_numpy(), b.to_numpy(), number, size, hashes).T.astype(np.int64)))

        spot = left.where(F.col("listed") == inside).select(F.explode(spots("first", "second")).alias("spot"))
        words = spot.groupBy(F.shiftright("spot", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(spot % 64 as int))")).alias("bits")).toPandas()
        level.words[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint64)
        levels.append(level)
        sent = left.sparkSession.sparkContext.broadcast(level)

        @pandas_udf("boolean")
        def taken(a: pd.Series, b: pd.Series) -> pd.Series:
            return pd.Series(sent.value.has(a.to_numpy(), b.to_numpy()))

        left = stored(left.where(F.col("listed") == inside).union(left.where(F.col("listed") != inside).where(taken("first", "second"))), "keys")


def mark_listed(rows: DataFrame, key: str, listed: DataFrame, name: str = "is_listed") -> DataFrame:
    """``rows`` with a boolean column: whether ``key`` is among ``listed.key``. A null key is not."""
    cascades = max(1, math.ceil(rows.agg(F.approx_count_distinct(key)).first()[0] / KEYS_PER_CASCADE))
    if cascades == 1:
        return _mark(rows, key, listed, name)

    def share(table: DataFrame, column: str, number: int) -> DataFrame:
        return table.where(F.pmod(F.xxhash64(column, F.lit(2)), F.lit(cascades)) == number)

    parts = [stored(_mark(share(rows, key, i), key, share(listed, "key", i), name), "marked") for i in range(cascades)]
    return reduce(DataFrame.union, parts)


def _mark(rows: DataFrame, key: str, listed: DataFrame, name: str) -> DataFrame:
    """The same by a single cascade."""
    levels = rows.sparkSession.sparkContext.broadcast(build_cascade(rows.select(F.col(key).alias("key")), listed))  # see KEYS_PER_CASCADE

    @pandas_udf("boolean")
    def found(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(listed_in(levels.value, a.to_numpy(), b.to_numpy()))

    return rows.withColumn(name, F.col(key).isNotNull() & found(*key_hashes(F.col(key))))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule ``host/path`` that fits, or null: it holds for its host and all subdomains, and
    for every path that starts with its own."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def filter_urls(pages: DataFrame, rules: dict[str, str], listed_urls: DataFrame) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url).

    ``rules`` maps a rule to ``allow`` or ``block``. Where none fits, urls in ``listed_urls.key`` are
    blocked and all others allowed. Urls that are null or have no ``://`` have an empty host and path.
    Columns: page_id, host, path, rule, verdict. Repeated rows stay; an empty table gives an empty result.
    """
    judged = mark_listed(pages.select("page_id", "url"), "url", listed_urls).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    verdict = F.when(F.col("is_listed"), "block").otherwise("allow")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def urls_of_copies(pages: DataFrame) -> DataFrame:
    """A block list from the pages (url, html) themselves: ``key``, every url that only repeats others.

    Pages are alike if their articles are, or all of their html where there is no article. Of the urls
    with the same content the first in the alphabet is the original; a url is listed if it is the
    original of none of its pages. Null urls and null or empty pages are left out.
    """
    article = F.regexp_extract("html", r"(?s)<article[^>]*+>(.*)</article>", 1)
    content = F.when(article != "", article).otherwise(F.col("html"))
    seen = pages.where("url is not null and html <> ''").select("url", F.xxhash64(content).alias("a"), F.xxhash64(content, F.lit(1)).alias("b")).distinct()
    seen = stored(seen, "page-contents")
    originals = seen.groupBy("a", "b").agg(F.min("url").alias("url")).select("url").distinct()
    return seen.select("url").distinct().join(originals, "url", "left_anti").select(F.col("url").alias("key"))
