"""Near-duplicate embeddings by cross-polytope hashing with multiprobe buckets.

Equal vectors of one label are compared once, as one representative.  Each
table turns a vector by random sign changes and fast Hadamard transforms and
hashes it to the nearest axes: its largest coordinate with its sign, under two
independent turns.  The vector is put in the bucket of its nearest axes and in
the next nearest ones, so close vectors meet even at a border.  Vectors that
meet are verified by their exact cosine; a pair that meets in several buckets
counts in the first one only.

A bucket larger than a block is split, and every two blocks are compared in
their own task.  Tasks report a count and one link per vector, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.llm.common import checkpointed, read_table
from callgrid.llm.components import connected_components
from callgrid.llm.simhash_dedup import merge_roots

LEAST_COSINE = 0.93
TABLES = 12
BLOCK_VECTORS = 2_000


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the width is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(x.shape)
        step *= 2
    return x / np.sqrt(x.shape[1])


def bucket_codes(vectors: np.ndarray, tables: int) -> np.ndarray:
    """For each vector and table three buckets: the nearest axes, then each turn's second nearest one instead."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    rng, codes = np.random.default_rng(width), np.zeros((len(vectors), tables, 3), np.int64)
    for table in range(tables):
        near = []
        for _ in range(2):
            turned = padded
            for signs in rng.choice([-1.0, 1.0], (3, width)):
                turned = _hadamard(turned * signs)
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            near.append(2 * axes + (np.take_along_axis(turned, axes, axis=1) < 0))
        (a, b), size = near, 2 * width
        for probe, (i, j) in enumerate(((0, 0), (1, 0), (0, 1))):
            codes[:, table, probe] = (table * size + a[:, i]) * size + b[:, j]
    return codes.reshape(len(vectors), -1)


def _close_pairs(units: np.ndarray, codes: np.ndarray, left: np.ndarray, right: np.ndarray, here: int,
                 least: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of ``left`` and ``right`` rows that share no bucket before ``here``."""
    i, j = np.nonzero(units[left] @ units[right].T >= least)
    i, j = left[i], right[j]
    i, j = i[i != j], j[i != j]
    first = np.ones(len(i), bool)
    for at in range(0, len(i), 50_000):
        part = slice(at, at + 50_000)
        p, q = codes[i[part]], codes[j[part]]
        for column in range(codes.shape[1]):
            own = p[:, column:column + 1]
            first[part] &= ~((q == own) & (own < here)).any(axis=1)
    return i[first], j[first]


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE, tables: int = TABLES,
                 block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept) for rows with vec_id, embedding and label.

    Vectors link at a cosine of ``least`` or more within a label.  A vector that is
    null, empty or zero, has null or non-finite components, or has no label links
    with nothing.  Repeated rows count as separate vectors.
    """
    values = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.coalesce(F.exists(values, lambda v: v != 0), F.lit(False))
              & F.coalesce(F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False)))
    rows = checkpointed(vectors.select("vec_id", "label", values.alias("embedding"), usable.alias("usable"),
                                       F.monotonically_increasing_id().alias("row")))
    classes = checkpointed(rows.where("usable").groupBy("label", "embedding")
                           .agg(F.min("row").alias("class"), F.min("vec_id").alias("least_id"), F.count("*").alias("copies")))

    @F.pandas_udf("unit array<double>, codes array<long>")
    def hashed(embeddings: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"unit": [None] * len(embeddings), "codes": [None] * len(embeddings)})
        for _, same in embeddings.groupby(embeddings.map(len)):
            x = np.stack(same.to_numpy())
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            for i, unit, codes in zip(same.index, x, bucket_codes(x, tables)):
                out.at[i, "unit"], out.at[i, "codes"] = unit, codes
        return out

    met = (checkpointed(classes.select("label", "class", "copies", F.size("embedding").alias("width"), hashed("embedding").alias("h")))
           .select("label", "width", "class", "copies", "h.*").withColumn("code", F.explode(F.array_distinct("codes"))))
    bucket = ["label", "width", "code"]
    sizes = met.groupBy(bucket).agg(F.ceil(F.count("*") / block_vectors).cast("int").alias("blocks"), F.count("*").alias("n"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (met.join(sizes.where("n > 1"), bucket).withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
             .withColumn("other", other).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = list(batches)
        if not batches:
            return
        rows = pd.concat(batches, ignore_index=True)
        copies, classes = rows["copies"].to_numpy(), rows["class"].to_numpy()
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for (_, width, here, low, high), same in rows.groupby([*bucket, "low", "high"]).indices.items():
            if len(same) < 2:
                continue
            units, codes = np.stack(rows["unit"].to_numpy()[same]), np.stack(rows["codes"].to_numpy()[same])
            block, every = rows["block"].to_numpy()[same], np.arange(len(same))
            left, right = (every, every) if low == high else (every[block == low], every[block == high])
            i, j = _close_pairs(units, codes, left, right, here, least)
            i, j = same[i], same[j]
            np.add.at(links, i, copies[j])
            if low != high:
                np.add.at(links, j, copies[i])
            merge_roots(root, i, j)
        found = pd.DataFrame({"class": classes, "links": links, "root": classes[root]})
        yield found[(found["links"] > 0) | (found["root"] != found["class"])]

    found = checkpointed(dealt.repartition(*bucket, "low", "high").mapInPandas(compare, "class long, links long, root long"))
    roots = connected_components(found.select("class", "root")).toDF("class", "root")
    linked = (classes.select("class", "least_id", "copies").join(found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
              .join(roots, "class", "left").withColumn("root", F.coalesce("root", "class")))
    groups = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    linked = checkpointed(linked.join(groups, "root").join(classes.select("class", "label", "embedding"), "class"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    joined = rows.where("usable").join(linked, ["label", "embedding"]).select("vec_id", n_links.alias("n_links"), "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return joined.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its group."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
