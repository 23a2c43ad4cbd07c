import hashlib
import math

import numpy as np

from wicketline.llm import centroids


def by_hand(rows, k, rounds):
    """Computes every distance anew in each round, with plain integers."""
    points = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    order = sorted(points, key=lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest())
    centres = [list(point) for _, point in order[:k]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, centre)), c) for c, centre in enumerate(centres))

    for _ in range(rounds):
        own = [nearest(point)[1] for _, point in points]
        for c in set(own):
            members = [point for (_, point), mine in zip(points, own) if mine == c]
            centres[c] = [sum(column) // len(members) for column in zip(*members)]
    last = [(i, *nearest(point)) for i, point in points]
    total = sum(distance for _, distance, _ in last)
    return sorted(
        (i, c, distance, sum(d for _, d, other in last if other == c), total,
         hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
        for i, distance, c in last
    )


def test_equals_distances_by_hand(spark):
    random = np.random.default_rng(5)
    data = random.standard_normal((300, 64)).astype(np.float32)
    data[50:90] = data[50]
    data[100, 0], data[101, 3] = -524_287.5, 30_000.25
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(900, None), (901, [0.5]), (902, [None] + [1.0] * 63), (903, [float("nan")] * 64), (904, [float("inf")] * 64), (905, []),
           (906, [1e30] * 64)]
    vectors = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id bigint, embedding array<float>, cluster string").repartition(4)
    found = centroids.cluster(vectors, k=12, rounds=3)
    assert [name for name, _ in found.dtypes] == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 12, 3)


def test_few_repeated_and_unnamed_vectors(spark):
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [0.0, 0.9])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = sorted((r.vec_id or 0, r.cluster, r.distance) for r in centroids.cluster(vectors, width=2, rounds=0).collect())
    assert found == [(0, 0, 26**2), (1, 0, 0), (1, 0, 0)]
    assert centroids.cluster(vectors.limit(0), width=2).collect() == []


def test_query_over_the_whole_table(spark, scratch_dir):
    random = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(random.standard_normal((90, 64)))]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert sorted(map(tuple, centroids.embedding_clusters(spark, scratch_dir).collect())) == by_hand(rows, 40, 5)
