"""Centroid clustering on whole numbers with an incremental distance matrix.

Each vector keeps its exact dot product with every centroid. When a centroid moves, only the
components that changed are multiplied: their change times the vector's components is added to the
stored product. The squared distance is ``|x|^2 - 2 x.c + |c|^2``, so the nearest centroid follows from
the products alone. The first centroids are a move away from zero.

Vectors and products are written to shared storage after each round and read for the next; the sums
that give the new centroids are ordinary aggregates, of which one row for each cluster reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.functions.shipping import by_value
from wicketline.llm import corpus

by_value(__name__)

#: Whole numbers stand for 1/256 of a component.
SCALE = 256
#: Below this size of whole numbers, squared distances of 64 components fit 64 bits.
TOP = 2**27
STATE = "vec_id bigint, point array<int>, products array<bigint>, cluster int, distance bigint"


def whole_points(vectors: DataFrame, width: int) -> DataFrame:
    """``vec_id, point`` for each vector that has ``width`` finite components, as whole numbers."""
    vector = F.col("embedding").cast("array<double>")
    inside = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (x >= -TOP / SCALE) & (x < TOP / SCALE))
    kept = vectors.filter((F.size(vector) == width) & inside)
    return kept.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(vector, lambda x: F.floor(x * SCALE).cast("int")).alias("point"))


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` points whose seeded hash of ``vec_id`` comes first."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.filter("vec_id is not null").orderBy(drawn, "point").select("point").limit(k).collect()
    return np.array([row["point"] for row in rows], np.int64)


def moved(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """The state after centroids moved: products brought up to date, and the nearest centroid found again."""
    change, lengths = after - before, (after**2).sum(axis=1)
    changed = [(c, np.flatnonzero(row)) for c, row in enumerate(change) if row.any()]
    width = after.shape[1]

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["point"].flatten().to_numpy().reshape(-1, width).astype(np.int64)
            products = batch["products"].flatten().to_numpy().reshape(-1, len(lengths)).copy()
            for centroid, parts in changed:
                products[:, centroid] += points[:, parts] @ change[centroid, parts]
            distances = lengths - 2 * products
            nearest = distances.argmin(axis=1)
            distance = distances[np.arange(len(nearest)), nearest] + (points**2).sum(axis=1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(nearest) + 1, dtype=np.int32) * len(lengths)), products.ravel())
            columns = [batch["vec_id"], batch["point"], lists, pa.array(nearest.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    schema = corpus.arrow_schema(STATE)
    return state.mapInArrow(update, STATE)


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the floor of its vectors' mean; one without vectors stays."""
    sums = [F.sum(F.get("point", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])]
    after = centroids.copy()
    for cluster, size, *total in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        after[cluster] = [part // size for part in total]
    return after


def digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def zeros(count: int) -> Column:
    return F.array_repeat(F.lit(0).cast("bigint"), count)


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, seed: int = 2) -> DataFrame:
    """Assigns ``vectors(vec_id, embedding)`` to ``k`` centroids that move ``rounds`` times.

    Returns ``vec_id, cluster, distance`` (squared, in units of 1/256), the sum of distances over the
    vector's cluster and over all (``cluster_inertia``, ``inertia``) and ``centroid_sha256``, the digest of
    the final centroid. Ties go to the smaller cluster. Vectors that are null, have another length or
    hold null or non-finite components are left out, as are those with a component of 524,288 or more, whose
    distances would not fit 64 bits. Repeated rows each count. A vector without a ``vec_id`` is assigned
    but is no first centroid. With fewer vectors than ``k`` there are fewer centroids; an empty table gives no rows.
    """
    points = corpus.saved(whole_points(vectors, width), "points")
    centroids = first_centroids(points, k, seed)
    if not len(centroids):
        return points.limit(0).selectExpr(
            "vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    start = points.withColumn("products", zeros(len(centroids)))
    state = corpus.saved(moved(start, np.zeros_like(centroids), centroids), "distances")
    for _ in range(rounds):
        after = means(state, centroids)
        state = corpus.saved(moved(state.select("vec_id", "point", "products"), centroids, after), "distances")
        centroids = after
    sums = state.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()
    inertia = sum(row["sum"] for row in sums)
    clusters = vectors.sparkSession.createDataFrame(
        [(row["cluster"], row["sum"], inertia, digest(centroids[row["cluster"]])) for row in sums],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return state.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters all embeddings around 40 centroids."""
    return cluster(corpus.table(spark, root, "embeddings"))
