"""Similarity join of documents on word shingles, by equal parts of their sets and prefix filtering.

All shingles are cut into more parts than two similar sets can have differences, so similar sets agree
on a whole part. Documents that agree on one form families, and only families are compared. A part holds
several shingles: a phrase that many documents share does not make them a family.

Two sets of Jaccard similarity ``t`` or more also share a shingle among the first
``n - ceil(t * n) + 1`` of each, whatever order all shingles are put in. Inside a family a pair must
do so under every one of several orders before its whole sets are compared.

Documents with equal sets are one class from the start. Links are reported as a spanning forest,
so that a large group of near copies gives one row per document, not one per pair.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.functions.shipping import by_value
from wicketline.llm import corpus
from wicketline.llm.components import components

by_value(__name__)
by_value(corpus.__name__)

#: Orders that a pair must pass, the first by rarity and the others by different hashes.
ORDERS = 3
#: Documents and shingles in a block of a family. Larger families are compared block by block, two in a task.
BLOCK, BLOCK_SHINGLES = 1_500, 1_000_000
#: Words whose hash a task remembers.
REMEMBERED = 300_000


class Shingler:
    """Turns a text into its set of shingles, as sorted 64-bit hashes."""

    def __init__(self, words: int):
        self.words = words
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        found = text.encode("utf-8", "replace").lower().split()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in set(found).difference(self.known):
            self.known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        hashes = np.fromiter(map(self.known.__getitem__, found), np.uint64, len(found))
        width = min(self.words, len(found))
        if not width:
            return hashes
        mixed = np.full(len(found) - width + 1, width, np.uint64)
        for i in range(width):
            mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def prefix_size(size: int, percent: int) -> int:
    """How many first shingles of a set must hold one of any similar set."""
    return size - -(-size * percent // 100) + 1


class Signer:
    """Names the parts of a set, so that any two similar sets have a name in common.

    Sizes are cut into bands. Similar sets lie in the same band or in neighbouring ones and meet in the parts of
    the larger one's, so a set is cut for its own band and for the next.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.starts = [1]

    def __call__(self, found: np.ndarray) -> np.ndarray:
        if not len(found):
            return found
        while len(self.starts) < 3 or self.starts[-3] <= len(found):
            self.starts.append(100 * self.starts[-1] // self.percent + 1)
        own = bisect_right(self.starts, len(found)) - 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found, dtype=np.uint64)])
        names = []
        for band in (own, own + 1):
            most = self.starts[band + 1] - 1
            differences = 2 * most * (100 - self.percent) // (100 + self.percent)
            # One part more than differences would do, but a part may be empty. So many more agree than are spare.
            spare = 1 + differences // 10
            parts = differences + 1 + spare
            cuts = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)
            ends = np.concatenate([[0], np.searchsorted(found, cuts), [len(found)]])
            held = np.flatnonzero(np.diff(ends))
            name = sums[ends[held + 1]] - sums[ends[held]]
            name = (name ^ (held.astype(np.uint64) + np.uint64(band << 32))) * np.uint64(0x9E3779B97F4A7C15)
            names.append(name ^ name >> np.uint64(29))
            if parts - len(held) > spare:
                # Sets with more empty parts than that may agree on these alone.
                names.append(np.array([band], np.uint64))
        return np.unique(np.concatenate(names))


def similar(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links between sets of different blocks, or of all if there is one block."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    names, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    firsts = np.array([prefix_size(n, percent) for n in sizes])
    orders = []
    for k in range(ORDERS):
        mixed = (names ^ np.uint64(k)) * np.uint64(0xD6E8FEB86659FD93)
        rank = np.empty(len(names), np.int64)
        rank[np.lexsort((mixed, counts)) if k == 0 else np.argsort(mixed ^ mixed >> np.uint64(32))] = np.arange(len(names))
        by_rank = np.lexsort((rank[tokens], owners))
        place = np.arange(len(tokens)) - starts[owners]
        chosen = by_rank[place < firsts[owners]]
        own, token = owners[chosen], tokens[chosen]
        inverted = np.argsort(token, kind="stable")
        spans = np.searchsorted(token[inverted], np.arange(len(names) + 1))
        orders.append((np.split(token, np.cumsum(firsts)[:-1]), own[inverted], spans))
    group = np.arange(len(sets))
    held = np.zeros(len(names), bool)
    one_block = len(set(blocks.tolist())) == 1
    for x in range(len(sets)):
        open_pairs = (group != group[x]) & (one_block | (blocks != blocks[x]))
        open_pairs &= (100 * sizes >= percent * sizes[x]) & (100 * sizes[x] >= percent * sizes)
        open_pairs[: x + 1] = False
        for prefixes, own, spans in orders:
            if not open_pairs.any():
                break
            shares = np.zeros(len(sets), bool)
            for token in prefixes[x]:
                shares[own[spans[token] : spans[token + 1]]] = True
            open_pairs &= shares
        others = np.flatnonzero(open_pairs)
        if not len(others):
            continue
        held[tokens[starts[x] : starts[x + 1]]] = True
        for y in others:
            if group[y] != group[x]:
                common = int(held[tokens[starts[y] : starts[y + 1]]].sum())
                if 100 * common >= percent * (int(sizes[x] + sizes[y]) - common):
                    group[group == group[y]] = group[x]
                    yield x, int(y)
        held[tokens[starts[x] : starts[x + 1]]] = False


def families(sets: DataFrame) -> DataFrame:
    """``doc_id, family`` of documents that agree on a part with another, from ``doc_id, parts``."""
    parts = sets.select("doc_id", F.explode("parts").alias("part"))
    hubs = corpus.saved(
        parts.groupBy("part").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("hub < last").select("part", "hub"),
        "shingle_join",
    )
    edges = corpus.saved(parts.join(hubs, "part").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct(), "shingle_join")
    found = components(edges)
    return found.select(F.col("node").alias("doc_id"), F.col("component").alias("family")).unionByName(
        found.select(F.col("component").alias("doc_id"), F.col("component").alias("family")).distinct()
    )


def join(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id``, the smallest ``doc_id`` that links lead to. A text
    with fewer than ``words`` words is one shingle; one without words, or null, is linked with nothing.
    Rows that share a ``doc_id`` count as one document; a null ``doc_id`` stays null.
    """
    texts = docs.select("doc_id", corpus.text_or_empty().alias("text"))
    tools: list[tuple[Shingler, Signer]] = []

    def summarize(batch: pa.RecordBatch) -> dict[str, list]:
        if not tools:
            tools.append((Shingler(words), Signer(percent)))
        shingle, sign = tools[0]
        sizes, digests, parts = [], [], []
        for text in batch["text"]:
            found = shingle(text.as_py())
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            parts.append(sign(found).view(np.int64))
        return {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests, "parts": parts}

    rows = corpus.saved(
        corpus.map_batches(texts, summarize, "doc_id bigint, n_shingles bigint, digest binary, parts array<bigint>"),
        "shingle_join",
    )
    classes = corpus.saved(
        rows.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("class")), "shingle_join"
    )
    # A set is most similar to one that holds a single shingle more. Where even that is too little, only equal sets are similar.
    large = rows.filter(100 * F.col("n_shingles") >= percent * (F.col("n_shingles") + 1)).select("doc_id", "digest", "parts")
    copies = corpus.saved(
        large.select("doc_id", "digest").join(classes, "digest").groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("class").alias("class")).filter("rows > 1 or doc_id != class")
        .select("doc_id", "class", "rows"),
        "shingle_join",
    )
    single = large.join(corpus.short(copies.select("doc_id")), "doc_id", "left_anti")
    repeated = large.join(corpus.short(copies.filter("doc_id = class").select("doc_id")), "doc_id", "left_semi")
    members = corpus.saved(families(single.unionByName(repeated.dropDuplicates(["doc_id"])).filter("doc_id is not null")), "shingle_join")
    sizes = rows.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    blocks = members.join(sizes, "doc_id").groupBy("family").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = corpus.saved(members.select(
        "doc_id", "family", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    ), "shingle_join")
    schema = corpus.arrow_schema("a bigint, b bigint")

    def link(family: pa.Table) -> pa.Table:
        family = family.sort_by("doc_id")
        shingle, ids = Shingler(words), family["doc_id"].to_pylist()
        found = list(similar([shingle(t.as_py()) for t in family["text"]], family["block"].to_numpy(), percent))
        return pa.table([[ids[x] for x, _ in found], [ids[y] for _, y in found]], schema=schema)

    links = texts.join(corpus.short(members), "doc_id").groupBy("family", "low", "high").applyInArrow(link, "a bigint, b bigint")
    linked = components(corpus.saved(links, "shingle_join"))
    classes = corpus.saved(
        classes.join(linked, classes["class"] == linked["node"], "left")
        .select("digest", F.coalesce("component", "class").alias("component_id")),
        "shingle_join",
    )
    return rows.join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return join(corpus.table(spark, root, "documents"), words=3, percent=90)
