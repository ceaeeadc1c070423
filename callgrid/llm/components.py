"""Connected components of a link table, computed with joins and grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.llm.common import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    around = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = around.toDF("node", "near")
    least = around.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
    return (around.where("near > node").join(least, "node")
            .select(F.col("near").alias("high"), "low").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"),
                                                                  F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (two long columns) that is not its own root.

    The root is the smallest node that the links reach.  Alternates the large-star
    and small-star steps until the links no longer change; every node then hangs on
    its root.  Groups are only ever reduced to their minimum, which Spark combines
    before the shuffle, so no task holds a component.
    """
    first, second = links.columns
    links = (links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
             .where("high > low").distinct())
    links, before = checkpointed(links), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before or not now[0]:
            return links.toDF("node", "root")
        before = now
        links = checkpointed(_small_star(_large_star(links)))
