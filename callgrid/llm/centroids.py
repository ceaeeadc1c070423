"""Clusters of integer vectors around centroids, with distances kept up to date instead of computed anew.

Every vector keeps its exact dot product with every centroid.  When a centroid
moves, only the components that changed are multiplied and added; the squared
distance follows as |x|^2 - 2 x.c + |c|^2, and the nearest centroid is chosen
again.  Each round's rows are written to the shared checkpoint folder, so a lost
executor costs part of one round.  A new centroid needs only a sum and a count
for each cluster, which every task adds up before the shuffle.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.llm.common import checkpoint_dir, read_table
from callgrid.sources.files import remove_folder

CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
#: Squared distances of vectors with larger components may not fit 64 bits.
LARGEST_COMPONENT = 2**26

_STATE = "vec_id long, point binary, dots binary, cluster int, distance long"


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Rows (vec_id, point): each component times ``scale``, rounded down.

    Vectors of another length, with null or non-finite components, or with
    components beyond ``LARGEST_COMPONENT`` after scaling are left out.
    """
    values = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    fits = F.forall("embedding", lambda v: F.coalesce(F.abs(v.cast("double") * scale) < LARGEST_COMPONENT, F.lit(False)))
    return vectors.where((F.size("embedding") == components) & fits).select("vec_id", values.cast("array<int>").alias("point"))


def first_centroids(points: DataFrame, order: Column, clusters: int) -> np.ndarray:
    """The points that come first by ``order``; equal ones are told apart by their components."""
    rows = points.orderBy(order, "point").limit(clusters).collect()
    return np.array([r.point for r in rows], np.int64) if rows else np.zeros((0, 0), np.int64)


def _product(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """x @ y for integers.  Floats are faster and as exact while all sums stay below 2**53."""
    if x.size and y.size and float(np.abs(x).max()) * float(np.abs(y).max()) * len(y) < 2**53:
        return (x.astype(np.float64) @ y.astype(np.float64)).astype(np.int64)
    return x.astype(np.int64) @ y


def move_centroids(points: np.ndarray, dots: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The dot products of ``points`` with the centroids ``after``, from those with the centroids ``before``."""
    dots, change = dots.copy(), after - before
    for k in np.flatnonzero(change.any(axis=1)):
        moved = np.flatnonzero(change[k])
        dots[:, k] += _product(points[:, moved], change[k, moved])
    return dots


def _assign(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            points = np.frombuffer(b"".join(batch["point"]), np.int32).reshape(len(batch), -1)
            dots = np.frombuffer(b"".join(batch["dots"]), np.int64).reshape(len(batch), -1)
            dots = move_centroids(points, dots, before, after)
            away = (after**2).sum(axis=1) - 2 * dots  # |x|^2 is the same for all centroids
            batch["cluster"] = away.argmin(axis=1).astype(np.int32)
            batch["distance"] = away.min(axis=1) + (points.astype(np.int64)**2).sum(axis=1)
            batch["dots"] = [row.tobytes() for row in dots]
            yield batch

    return state.mapInPandas(assign, _STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's component means, rounded down; a cluster without vectors keeps its centroid."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            points = np.frombuffer(b"".join(batch["point"]), np.int32).reshape(len(batch), -1)
            np.add.at(sums, batch["cluster"].to_numpy(), np.pad(points, ((0, 0), (0, 1)), constant_values=1))
        cluster, component = np.nonzero(sums)
        yield pd.DataFrame({"cluster": cluster, "component": component, "total": sums[cluster, component]})

    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for r in (state.select("cluster", "point").mapInPandas(add, "cluster int, component int, total long")
              .groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect()):
        sums[r.cluster, r.component] = r.total
    return np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)


def cluster_vectors(points: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Rows (vec_id, cluster, distance) after ``rounds`` moves of the centroids, and the final centroids.

    ``points`` has vec_id and point (integers).  Ties go to the centroid with the
    smaller number.  Repeated rows count as separate vectors.
    """
    spark, folder = points.sparkSession, f"{checkpoint_dir(points.sparkSession)}/centroids-{uuid.uuid4().hex}"

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"vec_id": batch["vec_id"].array, "point": [np.array(p, np.int32).tobytes() for p in batch["point"]],
                                "dots": bytes(8 * len(centroids)), "cluster": 0, "distance": 0})

    state, before = points.mapInPandas(start, _STATE), np.zeros_like(centroids)
    for done in range(rounds + 1):
        _assign(state, before, centroids).write.parquet(f"{folder}/{done}")
        state = spark.read.schema(_STATE).parquet(f"{folder}/{done}")
        if done:
            remove_folder(spark, f"{folder}/{done - 1}")
        if done < rounds:
            before, centroids = centroids, _means(state, centroids)
    return state.select("vec_id", "cluster", "distance"), centroids


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster and squared distance, with the sums of these distances and the centroid's digest."""
    points = whole_vectors(read_table(spark, data_dir, "embeddings"))
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    rows, centroids = cluster_vectors(points, first_centroids(points, order, CLUSTERS))
    sums = {r.cluster: r.total for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = [(k, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
                for k, total in sums.items()]
    clusters = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (rows.join(F.broadcast(clusters), "cluster")  # at most a row for each centroid
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
