"""Rows of a stream stored by day and micro-batch, so that a batch reads back only the days it touches.

A batch replayed after a failure overwrites exactly the partitions it wrote
before, so every row lands once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def overwrite_partitions(df: DataFrame, path: str, *parts: str) -> None:
    """Replace the partitions present in ``df`` under ``path`` (others untouched)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def days_of(rows: DataFrame, day: str) -> list[date]:
    """The dates in column ``day``: a handful for a batch, used as a partition filter."""
    return [r[0] for r in rows.where(F.col(day).isNotNull()).select(day).distinct().collect()]


def land(rows: DataFrame, path: str, epoch: int, day: str = "day") -> None:
    """Store a batch's rows under ``path`` by ``day`` and ``epoch``."""
    overwrite_partitions(rows.withColumn("epoch", F.lit(epoch).cast("bigint")), path, day, "epoch")


def _stored(spark: SparkSession, path: str, schema: T.StructType, day: str) -> DataFrame:
    fields = [f for f in schema.fields if f.name != day]
    stored = T.StructType([*fields, T.StructField(day, T.DateType()), T.StructField("epoch", T.LongType())])
    if not exists(spark, path):
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).parquet(path)


def landed(spark: SparkSession, path: str, schema: T.StructType, days: list[date], day: str = "day") -> DataFrame:
    """Everything landed for ``days``, with its ``epoch``; no other day's files are read."""
    return _stored(spark, path, schema, day).where(F.col(day).isin(days))


def landed_in(spark: SparkSession, path: str, schema: T.StructType, epoch: int, day: str = "day") -> DataFrame:
    """What the micro-batch ``epoch`` landed; no other batch's files are read."""
    return _stored(spark, path, schema, day).where(F.col("epoch") == epoch)


def tagged_union(feeds: dict[str, DataFrame]) -> DataFrame:
    """One stream of several feeds: a row holds its feed's columns as a struct named after the feed.

    The feeds then share one query and one checkpoint, so their batches
    never rewrite the same stored partition at once.  Such a batch should be
    landed, not cached: Spark caches structs uncompressed, at several times
    the size of the arrived files.
    """
    kinds = {name: df.schema for name, df in feeds.items()}
    out = None
    for name, df in feeds.items():
        row = df.select(*[F.struct(*df.columns).alias(k) if k == name else F.lit(None).cast(t).alias(k)
                          for k, t in kinds.items()])
        out = row if out is None else out.unionByName(row)
    return out


def rows_of_feed(batch: DataFrame, name: str) -> DataFrame:
    return batch.where(F.col(name).isNotNull()).select(f"{name}.*")
