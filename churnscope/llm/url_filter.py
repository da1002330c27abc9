"""Verdicts on URLs from lists of hosts and paths, held in exact Bloom filter cascades."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash functions of a filter, and bits for each key in it.
HASHES, BITS_PER_KEY = 4, 12
#: Keys that one filter may hold: a filter is handed to every task.
MAX_KEYS = 50_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bit(key: Column, level: int, i: int, words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(64 * words))


@dataclass
class Cascade:
    """Exact membership in a list of keys, for every key of a known universe.

    Filter 0 holds the listed keys, filter 1 the unlisted ones that filter 0
    lets through, filter 2 the listed ones that filter 1 lets through, and so
    on until none is let through. The first filter that stops a key tells on
    which side it is, so no key is looked up in the list itself.
    """

    filters: list[DataFrame]
    words: list[int]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> "Cascade":
        """``listed`` and ``universe`` have one column, ``key``; the universe need not hold the listed keys."""
        cascade = cls([], [])
        held = listed.filter("key IS NOT NULL").distinct().checkpoint()
        others = universe.filter("key IS NOT NULL").distinct().join(held, "key", "left_anti").checkpoint()
        while n := held.count():
            if n > MAX_KEYS:
                raise ValueError(f"{n} keys exceed the {MAX_KEYS} of one filter")
            level, words = len(cascade.words), -(-n * BITS_PER_KEY // 64)
            bits = F.explode(F.array(*(_bit(F.col("key"), level, i, words) for i in range(HASHES))))
            masks = held.select(bits.alias("bit")).selectExpr("bit div 64 AS word", "shiftleft(1L, cast(bit % 64 AS int)) AS mask")
            used = masks.union(held.sparkSession.range(words).selectExpr("id", "0L"))
            packed = used.groupBy("word").agg(F.bit_or("mask").alias("mask")).agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "mask"))), lambda w: w["mask"]).alias("bits"))
            cascade.filters.append(packed.checkpoint())
            cascade.words.append(words)
            passed = cascade._with_filters(others, "filter", [level]).filter(cascade._passes(F.col("key"), level, F.col("filter")[0])).select("key")
            held, others = passed.checkpoint(), held
        return cascade

    def _with_filters(self, rows: DataFrame, name: str, levels: Sequence[int]) -> DataFrame:
        return rows.withColumn(name, F.array(*(self.filters[i].scalar() for i in levels)) if levels else F.array().cast("array<array<bigint>>"))

    def _passes(self, key: Column, level: int, bits: Column) -> Column:
        through = F.lit(True)
        for i in range(HASHES):
            bit = _bit(key, level, i, self.words[level])
            through = through & (F.getbit(F.get(bits, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1)
        return through

    def attach(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the filters as a column, read once and shared by all rows, for ``contains``."""
        return self._with_filters(rows, name, range(len(self.filters)))

    def contains(self, key: Column, filters: Column) -> Column:
        answer = F.lit(len(self.words) % 2 == 1)
        for level in reversed(range(len(self.words))):
            answer = F.when(self._passes(key, level, filters[level]), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, block: Sequence[tuple[str, str]], allow: Sequence[tuple[str, str]], otherwise: str = "allow") -> DataFrame:
    """Judge each page's URL by the longest rule that fits it.

    A rule is a host and the start of a path. It fits the host and all its
    subdomains if the path starts like the rule's. Returns ``page_id``,
    ``host``, ``path``, ``rule`` (host and path joined, NULL if none fits)
    and ``verdict`` (``block`` or ``allow``; ``otherwise`` where no rule fits).
    A URL that is NULL or has no ``://`` has neither host nor path.

    Each URL is cut into the keys that could be rules: its host and parent
    domains with the starts of its path, in the lengths that rules have. Two
    cascades, built over all such keys of all pages, tell which are listed.
    """
    rules = [*block, *allow]
    shapes = sorted({(host.count(".") + 1, len(path)) for host, path in rules})
    urls = pages.select("page_id", host_of(F.col("url").cast("string")).alias("host"), path_of(F.col("url").cast("string")).alias("path"))
    labels = F.split("host", r"\.")
    keys = F.filter(F.array(*(F.when((F.size(labels) >= n) & (F.length("path") >= size), F.concat(
        F.substring_index("host", ".", -n), F.substring("path", 1, size))) for n, size in shapes)) if shapes else F.array().cast("array<string>"), lambda k: k.isNotNull())
    keyed = urls.withColumn("keys", keys)
    universe = keyed.select(F.explode("keys").alias("key")).distinct().checkpoint()
    spark = pages.sparkSession
    found, hits = keyed, []
    for verdict, listed in (("block", block), ("allow", allow)):
        cascade = Cascade.build(spark.createDataFrame([(host + path,) for host, path in listed], "key string"), universe)
        found = cascade.attach(found, f"{verdict}_filters")
        hits.append(_hits(cascade, verdict))
    return found.withColumn("hit", F.array_max(F.concat(*hits))).select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(otherwise)).alias("verdict"))


def _hits(cascade: Cascade, verdict: str) -> Column:
    """The keys of a URL that a list holds, with their lengths."""
    listed = F.filter("keys", lambda key: cascade.contains(key, F.col(f"{verdict}_filters")))
    return F.transform(listed, lambda key: F.struct(F.length(key).alias("size"), key.alias("rule"), F.lit(verdict).alias("verdict")))
