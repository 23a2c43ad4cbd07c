"""Approximate nearest neighbours by multi-index hashing.

A rotation learned from a sample turns each vector into 64 bits, so that near vectors differ in few
of them. The code is split into four substrings, each with an index of its own. If two codes
differ in at most ``r`` bits, then by the pigeonhole principle they differ in at most ``r // 4`` in some
substring; probing all four indexes that far retrieves every code within ``r``. What is found is
ranked by the exact cosine of the original vectors.

The radius is measured: some of the queries are compared with every vector, and it is set to cover the wanted
share of their true neighbours. Queries may differ from most vectors, so these could not stand in for them.
Vectors are indexed in blocks and searched with blocks of queries, each pair of blocks by a task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketline.functions.shipping import by_value
from wicketline.llm import corpus

by_value(__name__)
by_value(corpus.__name__)

BITS, TABLES = 64, 4
#: Vectors to learn the rotation from, queries that measure the radius, and the share of true neighbours to cover.
SAMPLE, TRIALS, COVER = 20_000, 500, 0.97
TURNS = 25
INDEX_BLOCK, QUERY_BLOCK = 16_384, 2_048
FOUND = "query_id bigint, vec_id bigint, score double"


@dataclass
class Codes:
    mean: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    @classmethod
    def learn(cls, vectors: np.ndarray, seed: int = 7) -> Codes:
        """Turns the principal axes so that signs lose least."""
        random = np.random.default_rng(seed)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        mean = unit.mean(axis=0)
        centred = unit - mean
        axes = np.linalg.svd(centred, full_matrices=False)[2][:BITS].T
        axes = np.pad(axes, ((0, 0), (0, BITS - axes.shape[1])))
        projected = centred @ axes
        turn = np.linalg.qr(random.standard_normal((BITS, BITS)))[0]
        for _ in range(TURNS):
            left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
            turn = (left @ right).T
        return cls(mean, axes @ turn)

    def encode(self, unit: np.ndarray) -> np.ndarray:
        """One 64-bit number for each vector."""
        return np.packbits((unit - self.mean) @ self.rotation > 0, axis=1).view(np.uint64)[:, 0]


class MultiIndex:
    """A block of codes with, for each substring, its values and who has them."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        self.tables = []
        for part in self.parts(codes).T:
            order = np.argsort(part, kind="stable")
            values, starts = np.unique(part[order], return_index=True)
            self.tables.append((values, order, np.diff(np.append(starts, len(codes)))))

    @staticmethod
    def parts(codes: np.ndarray) -> np.ndarray:
        return codes[:, None].view(np.dtype(f"u{BITS // TABLES // 8}"))

    def within(self, code: np.ndarray) -> np.ndarray:
        """Positions of all codes that differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        for value, (values, order, sizes) in zip(self.parts(code[None])[0], self.tables, strict=True):
            found[order[np.repeat(np.bitwise_count(values ^ value) <= self.radius // TABLES, sizes)]] = True
        found = np.flatnonzero(found)
        return found[np.bitwise_count(self.codes[found] ^ code) <= self.radius]


def matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block, in order of id and each id once."""
    ids, at = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    flat = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(len(rows), -1)[at].astype(np.float64)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and not only zeros."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def numbers(count: int) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1))


def radius(vectors: DataFrame, queries: DataFrame, codes: Codes, k: int) -> int:
    """In how many bits codes may differ to cover the wanted share of the true ``k`` nearest of ``TRIALS`` queries."""
    names, points = matrix(queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIALS).toArrow())
    if not len(names):
        return 0
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    shared = vectors.sparkSession.sparkContext.broadcast((names, points, codes, codes.encode(points)))

    def nearest(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        names, points, codes, asked = shared.value
        ids, data = matrix(pa.Table.from_batches([batch]))
        data /= np.linalg.norm(data, axis=1, keepdims=True)
        scores = points @ data.T
        scores[names[:, None] == ids] = -2
        best = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
        apart = np.bitwise_count(asked[:, None] ^ codes.encode(data)[best])
        found = {"query_id": np.repeat(names, best.shape[1]), "vec_id": ids[best].ravel(),
                 "score": np.take_along_axis(scores, best, axis=1).ravel(), "apart": apart.ravel().astype(np.int32)}
        other = found["query_id"] != found["vec_id"]
        return {name: column[other] for name, column in found.items()}

    found = corpus.map_batches(vectors.select("vec_id", "embedding"), nearest, f"{FOUND}, apart int").dropDuplicates(["query_id", "vec_id"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return int(np.ceil(near.agg(F.percentile("apart", F.lit(COVER))).first()[0] or 0))


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest of ``vectors(vec_id, embedding)`` found for each of ``queries``, itself left out.

    Returns ``query_id, rank, vec_id, score``, nearest first and ties by ``vec_id``. Vectors that are
    null, zero, hold null or non-finite components or have another length than most take no part.
    Of rows that repeat a ``vec_id``, one counts. Empty tables give no rows.
    """
    vectors, queries = (
        df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        .filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        for df in (vectors, queries)
    )
    width = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return queries.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    vectors, queries = (df.filter(F.size("embedding") == width["width"]) for df in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    learned = Codes.learn(matrix(sample)[1])
    learned.radius = radius(vectors, queries, learned, k)
    codes = vectors.sparkSession.sparkContext.broadcast(learned)
    blocks = 1 + width["count"] // INDEX_BLOCK
    query_blocks = 1 + queries.count() // QUERY_BLOCK

    def nearest(block: pa.Table, asked: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if len(block) and len(asked):
            (ids, data), (names, points) = matrix(block), matrix(asked)
            norms, lengths = np.linalg.norm(data, axis=1), np.linalg.norm(points, axis=1)
            index = MultiIndex(codes.value.encode(data / norms[:, None]), codes.value.radius)
            for name, point, length, code in zip(
                names, points, lengths, codes.value.encode(points / lengths[:, None]), strict=True
            ):
                found = index.within(code)
                found = found[ids[found] != name]
                if len(found) < k:
                    found = np.flatnonzero(ids != name)
                scores = data[found] @ point / (norms[found] * length)
                best = np.lexsort((ids[found], -scores))[:k]
                rows += [(int(name), int(ids[found[b]]), float(scores[b])) for b in best]
        return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)

    schema = corpus.arrow_schema(FOUND)
    # Both sides need keys of one type, as equal numbers of different types go to different partitions.
    own_block, own_asked = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (blocks, query_blocks))
    block = vectors.withColumn("block", own_block).withColumn("asked", F.explode(numbers(query_blocks)))
    asked = queries.withColumn("asked", own_asked).withColumn("block", F.explode(numbers(blocks)))
    found = (
        block.groupBy("block", "asked").cogroup(asked.groupBy("block", "asked")).applyInArrow(nearest, FOUND)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = corpus.table(spark, root, "embeddings")
    return search(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
