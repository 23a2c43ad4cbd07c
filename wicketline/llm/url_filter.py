"""URL allow and block lists as Bloom filter cascades.

A list entry is a host and a path prefix written together, such as ``example.com/en/``; it
fits the host and all its subdomains when the URL's path starts with the prefix. Every URL
yields one key per shape of entry (number of host labels, length of path). All keys that occur
in the corpus are known, so membership can be made exact without keeping the list: a first
Bloom filter encodes the listed keys, a second one the corpus keys that the first wrongly
accepts, a third the listed keys that the second wrongly accepts, and so on until none is left.
Judging URLs then needs only the filters, no join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.functions.shipping import by_value
from wicketline.llm import corpus

by_value(__name__)

#: Entry and verdict.
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
BITS_PER_KEY, PROBES = 10, 7
#: Filters are broadcast, so their size is bounded: at 10 bits a key, 256 MB hold 200 million keys.
MAX_FILTER_BYTES = 256 << 20


def slots(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bits of each key at one level, an array of shape (keys, PROBES)."""
    # Unsigned arithmetic wraps around, as the mixing intends.
    start = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
    start ^= start >> np.uint64(31)
    step = second.astype(np.uint64) | np.uint64(1)
    return (start[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) % np.uint64(size)


def accepts(words: np.ndarray, first: np.ndarray, second: np.ndarray, level: int) -> np.ndarray:
    """Whether all bits of each key are set in one level's filter."""
    bits = slots(first, second, level, 64 * len(words))
    return ((words[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1)).astype(bool).all(axis=1)


@dataclass
class Cascade:
    """Filters of alternating meaning; ``words`` of each level are its bits in 64-bit groups."""

    levels: list[np.ndarray]

    def has(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for the keys that the cascade was built over."""
        listed = np.zeros(len(first), bool)
        left = np.arange(len(first))
        for level, words in enumerate(self.levels):
            left = left[accepts(words, first[left], second[left], level)]
            listed[left] = level % 2 == 0
        return listed


def key_hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("first"), F.xxhash64(key, F.lit(1)).alias("second")]


def bits_of(level: int, size: int) -> Callable[..., Column]:
    @F.pandas_udf("array<bigint>")
    def bits(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(list(slots(first.to_numpy(), second.to_numpy(), level, size).astype(np.int64)))

    return bits


def accepted(level: int, words: np.ndarray) -> Callable[..., Column]:
    @F.pandas_udf("boolean")
    def passes(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(accepts(words, first.to_numpy(), second.to_numpy(), level))

    return passes


def build(universe: DataFrame, listed: DataFrame) -> Cascade:
    """A cascade for the keys of ``listed(key)`` among the distinct keys of ``universe(key)``."""
    known = universe.join(listed.select("key", F.lit(True).alias("hit")).distinct(), "key", "left")
    known = corpus.saved(known.select(*key_hashes(F.col("key")), F.col("hit").isNotNull().alias("listed")), "url_filter")
    include, exclude = known.filter("listed"), known.filter("not listed")
    levels: list[np.ndarray] = []
    while n := include.count():
        size, level = 64 * -(-n * BITS_PER_KEY // 64), len(levels)
        if size // 8 > MAX_FILTER_BYTES:
            raise ValueError(f"{n} keys need a filter over {MAX_FILTER_BYTES} bytes; split the list by host")
        words = (
            include.select(F.explode(bits_of(level, size)("first", "second")).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
            .toPandas()
        )
        filled = np.zeros(size // 64, np.int64)
        filled[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
        levels.append(filled.view(np.uint64))
        wrong = exclude.filter(accepted(level, levels[-1])("first", "second"))
        include, exclude = corpus.saved(wrong, "url_filter"), include
    return Cascade(levels)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds ``host, path, rule, verdict`` to ``urls(url, ...)``; ``rules`` has ``key, verdict``.

    The longest fitting rule decides, then the one with the longer host. Without one the rule is
    null and the verdict ``default``: the cascades prove that no list names the URL. A null URL has an empty host and path. Of
    input columns named like an output, the output replaces them.
    """
    host, path = host_and_path(F.col("url"))
    urls = urls.withColumns({"host": host, "path": path})
    prefix = F.length(F.substring_index("key", "/", 1))
    shapes = rules.select(
        F.size(F.split(F.substring_index("key", "/", 1), r"\.")).alias("labels"),
        (F.length("key") - prefix).alias("chars"),
    ).distinct().orderBy(F.desc("labels"), F.desc("chars")).collect()
    if not shapes:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = F.array_distinct(F.array(*[
        F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)) for s in shapes
    ]))
    universe = urls.select(F.explode(keys).alias("key")).distinct()
    verdicts = [r.verdict for r in rules.select("verdict").distinct().orderBy("verdict").collect()]
    cascades = urls.sparkSession.sparkContext.broadcast(
        [build(universe, rules.filter(F.col("verdict") == v)) for v in verdicts]
    )

    @F.pandas_udf("array<int>")
    def lists(first: pd.Series, second: pd.Series) -> pd.Series:
        """For each key the position of the list that has it, or -1."""
        ends = np.cumsum([len(x) for x in first])
        a, b = np.concatenate(first.to_list()), np.concatenate(second.to_list())
        found = np.full(len(a), -1, np.int32)
        for i, cascade in enumerate(cascades.value):
            found[cascade.has(a, b)] = i
        return pd.Series(np.split(found, ends[:-1]))

    hashes = F.transform("keys", lambda k: F.xxhash64(k)), F.transform("keys", lambda k: F.xxhash64(k, F.lit(1)))
    hits = F.filter(F.arrays_zip("keys", "found"), lambda x: x["found"] >= 0)
    best = F.array_max(F.transform(hits, lambda x: F.struct(
        F.length(x["keys"]).alias("chars"), F.length(F.substring_index(x["keys"], "/", 1)).alias("host_chars"),
        x["keys"].alias("key"), x["found"].alias("found"),
    )))
    judged = urls.withColumn("keys", keys).withColumn("found", lists(*hashes)).withColumn("best", best)
    verdict = F.lit(default)
    for i, known in enumerate(verdicts):
        verdict = F.when(F.col("best.found") == i, known).otherwise(verdict)
    return judged.withColumns({
        "rule": F.col("best.key"), "verdict": verdict,
    }).drop("keys", "found", "best")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages of the crawl the URL lists allow or block."""
    rules = spark.createDataFrame(RULES, "key string, verdict string")
    pages = corpus.table(spark, root, "pages").select("page_id", "url")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
