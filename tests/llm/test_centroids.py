import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from callgrid.llm import centroids

VECTORS = "vec_id long, embedding array<float>, label int, cluster string"


def plain_clusters(rows, clusters, rounds):
    """Clusters from distances computed anew for every vector and centroid."""
    points = [(i, [math.floor(256 * float(np.float32(v))) for v in e]) for i, e, *_ in rows
              if e is not None and len(e) == 64 and all(v is not None and math.isfinite(v) for v in e)]
    centres = [p for _, p in sorted(points, key=lambda x: (hashlib.sha256(f"2:{x[0]}".encode()).hexdigest(), x[1]))[:clusters]]
    away = lambda p, c: sum((a - b)**2 for a, b in zip(p, c))
    for _ in range(rounds):
        own = [min(range(len(centres)), key=lambda k: (away(p, centres[k]), k)) for _, p in points]
        for k in set(own):
            members = [p for (_, p), o in zip(points, own) if o == k]
            centres[k] = [sum(column) // len(members) for column in zip(*members)]
    for i, p in points:
        k = min(range(len(centres)), key=lambda k: (away(p, centres[k]), k))
        yield i, k, away(p, centres[k]), tuple(centres[k])


def cluster(table, clusters, rounds):
    points = centroids.whole_vectors(table)
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    rows, centres = centroids.cluster_vectors(points, centroids.first_centroids(points, order, clusters), rounds)
    return sorted((r.vec_id, r.cluster, r.distance, tuple(centres[r.cluster].tolist())) for r in rows.collect())


@pytest.mark.parametrize("clusters, rounds", [(7, 4), (1, 1), (500, 2)])
def test_clusters_equal_brute_force(spark, clusters, rounds):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=64) / 8 + i % 5 / 4).tolist(), 1, "x") for i in range(120)]
    rows += rows[:6] + [(900 + i, rows[3][1], None, "x") for i in range(5)]
    rows += [(1000, None, 1, "x"), (1001, [], 1, "x"), (1002, [0.0] * 64, 1, "x"), (1003, [None] + [1.0] * 63, 1, "x"),
             (1004, [float("nan")] * 64, 1, "x"), (1005, [float("-inf")] * 64, 1, "x"), (1006, [1.0] * 63, 1, "x"),
             (1007, [3e5 * (-1)**i for i in range(64)], 1, "x")]
    got = cluster(spark.createDataFrame(rows, VECTORS).repartition(3), clusters, rounds)
    assert got == sorted(plain_clusters(rows[:-1], clusters, rounds))


def test_products_stay_exact_where_floats_are_not():
    rng = np.random.default_rng(1)
    points = rng.integers(-2**26, 2**26, (50, 64), np.int64)
    before, after = rng.integers(-2**26, 2**26, (2, 9, 64), np.int64)
    after[3:6] = before[3:6]
    assert (centroids.move_centroids(points, points @ before.T, before, after) == points @ after.T).all()


def test_empty_table(spark):
    assert cluster(spark.createDataFrame([], VECTORS), 40, 2) == []
