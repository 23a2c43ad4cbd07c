"""Ranked lexical search: the best documents for every item of a query table, by dense products.

Only words that occur in items can score, so documents are first reduced to the counts of those
words. What a word adds to a document's score (its impact) then depends on the document alone. A tile
of items is a small matrix of word counts over the tile's own compact vocabulary, a tile of documents
is a matrix of impacts over the same words, and one BLAS product of the two scores every pair.

Scores are integers. A row of an item tile stands for at most ``ROW_WORDS`` words, a weight is below
``TOP_WEIGHT`` and the other factor of an impact below 10^6, so all partial sums stay below 2^53 and
float64 adds them exactly, in any order. Longer items take several rows, which are added as integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketline.functions.shipping import by_value
from wicketline.llm import corpus

by_value(__name__)

#: 1000 * ln(2^64) is the most that a weight can be.
ROW_WORDS, TOP_WEIGHT = 100_000, 44_362
assert ROW_WORDS * TOP_WEIGHT * 10**6 < 2**53
#: Items and documents that meet in one product.
ITEM_TILE, DOCUMENT_TILE = 32, 1_024
#: Bytes of item text for which the documents are read once; more items take more passes.
ITEM_BYTES = 32_000_000
#: Bytes of a text that are cut into words at a time.
PIECE = 1_000_000
#: Of UTF-8 bytes, ASCII letters are lower-cased and all other ASCII but digits separates words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

COUNTED = "doc_id bigint, n bigint, words array<int>, counts array<bigint>"
FOUND = "item int, doc_id bigint, score bigint"


def word_lists(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size."""
    data = (text or "").encode().translate(WORD_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def item_rows(texts: list[str | None]) -> list[tuple[int, Counter]]:
    """Each item's number with the counts of at most ``ROW_WORDS`` of its words; long items give several."""
    rows = []
    for item, text in enumerate(texts):
        words = [word for part in word_lists(text) for word in part]
        rows += [(item, Counter(words[i : i + ROW_WORDS])) for i in range(0, len(words), ROW_WORDS)]
    return rows


def item_tiles(rows: list[tuple[int, Counter]], vocabulary: dict[bytes, int]) -> list[tuple[np.ndarray, ...]]:
    """For every ``ITEM_TILE`` items: their numbers, each row's item, the words used and each row's counts of them."""
    tiles = []
    for first in range(0, max((item for item, _ in rows), default=-1) + 1, ITEM_TILE):
        own = [(item, counts) for item, counts in rows if first <= item < first + ITEM_TILE]
        if own:
            items, owner = np.unique([item for item, _ in own], return_inverse=True)
            used = np.array(sorted({vocabulary[word] for _, counts in own for word in counts}))
            matrix = np.zeros((len(own), len(used)))
            for row, (_, counts) in enumerate(own):
                matrix[row, np.searchsorted(used, [vocabulary[word] for word in counts])] = list(counts.values())
            tiles.append((items, owner, used, matrix))
    return tiles


def counted(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Length and item-word counts of each document that has a word."""
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batch: pa.RecordBatch) -> dict[str, list]:
        ids, lengths, words, counts = [], [], [], []
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            length, own = 0, Counter()
            for part in word_lists(text.as_py()):
                length += len(part)
                own.update(filter(known.value.__contains__, part))
            if length:
                ids.append(doc.as_py())
                lengths.append(length)
                words.append([known.value[word] for word in own])
                counts.append(list(own.values()))
        return {"doc_id": ids, "n": lengths, "words": words, "counts": counts}

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return corpus.map_batches(texts, count, COUNTED)


def best(items: np.ndarray, docs: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each item's ``k`` highest scores, ties by the smaller document."""
    order = np.lexsort((docs, -scores, items))
    starts = np.searchsorted(items[order], items[order])
    return order[np.arange(len(order)) - starts < k]


def impacts(batch: pa.RecordBatch, weights: np.ndarray, documents: int, total: int) -> tuple[np.ndarray, ...]:
    """For all counts of a batch: the document's position, the word and what the word adds to the score."""
    words, counts = batch["words"], batch["counts"].flatten().to_numpy().astype(np.int64)
    sizes = np.diff(words.offsets.to_numpy())
    length = np.array([75 + 25 * n * documents // total for n in batch["n"].to_pylist()], np.int64)
    at, word = np.repeat(np.arange(len(sizes)), sizes), words.flatten().to_numpy()
    return at, word, weights[word] * (1_000_000_000 * counts // (1000 * counts + 12 * length[at]))


def search_pass(documents: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """The ``k`` best documents of each of ``texts``, by the text's position in the list."""
    rows = item_rows(texts)
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*(counts for _, counts in rows))))}
    docs = corpus.saved(counted(documents, vocabulary), "item_words")
    size = docs.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in docs.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
        holding[row["word"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * size.documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    shared = documents.sparkSession.sparkContext.broadcast((item_tiles(rows, vocabulary), weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, weights = shared.value
        held = [np.empty(0, np.int64)] * 3
        least = np.ones(len(texts), np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, DOCUMENT_TILE):
                # A slice of an Arrow list keeps its parent's values, so the rows are taken over.
                batch = whole.take(pa.array(range(start, min(start + DOCUMENT_TILE, whole.num_rows))))
                names = batch["doc_id"].to_numpy()
                at, word, impact = impacts(batch, weights, size.documents, size.total)
                found = [held]
                for items, owner, used, matrix in tiles:
                    place = np.minimum(np.searchsorted(used, word), len(used) - 1)
                    own = used[place] == word
                    dense = np.zeros((len(used), len(names)))
                    dense[place[own], at[own]] = impact[own]
                    scores = np.zeros((len(items), len(names)), np.int64)
                    np.add.at(scores, owner, (matrix @ dense).astype(np.int64))
                    # Scores equal to an item's k-th best stay in, for the smaller doc_id to decide.
                    item, doc = np.nonzero(scores >= least[items][:, None])
                    found.append([items[item], names[doc], scores[item, doc]])
                held = [np.concatenate(part) for part in zip(*found, strict=True)]
                kept = best(*held, k)
                held = [part[kept] for part in held]
                full = np.flatnonzero(np.bincount(held[0], minlength=len(texts)) == k)
                least[full] = held[2][np.searchsorted(held[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([part.astype(kind) for part, kind in zip(held, ("i4", "i8", "i8"), strict=True)], schema=schema)

    schema = corpus.arrow_schema(FOUND)
    found = docs.filter("doc_id is not null and size(words) > 0").mapInArrow(score, FOUND)
    # Tasks are joined in groups first, so that no task sorts the findings of all others.
    found = ranked(found.withColumn("tasks", F.spark_partition_id() % 256), k, "item", "tasks")
    return ranked(found, k, "item").select("item", "rank", "doc_id", "score")


def ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0))


def search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best of ``documents(doc_id, text)`` for each row of ``items(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lower-cased.
    Returns ``item_id, rank, doc_id, score`` with scores above 0, highest first and ties by ``doc_id``.
    Missing texts have no words and give nothing. Documents without a ``doc_id`` count in the
    statistics but cannot be named. Rows that repeat an ``item_id`` are ranked each by itself under the
    same id, and repeated rows of documents each take a rank. Other columns are ignored.
    """
    items = items.select("item_id", F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(text_bytes())).first()[0] or 0
    passes = 1 + size // ITEM_BYTES
    results = []
    for number in range(passes):
        asked = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).orderBy("item_id", "text").collect()
        names = items.sparkSession.createDataFrame(
            [(i, row["item_id"]) for i, row in enumerate(asked)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(search_pass(documents, [row["text"] for row in asked], k).join(F.broadcast(names), "item"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(corpus.table(spark, root, "documents"), corpus.table(spark, root, "benchmark"))
