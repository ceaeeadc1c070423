"""Delivering a report's result set to files.

A report is written by the executors in parallel, one file per partition
(never gathered on the driver).  CSV gets a header row and ISO timestamps,
and keeps leading and trailing spaces of text (names here may end in one),
so loaders read it back unchanged.

Sorted reports are divided among the executors by ranges of their order, so no
task holds more than its share, and rows are numbered from the ranges' sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FORMATS = ("parquet", "csv", "json")


def export_report(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
    """Write ``df`` under ``path`` as Parquet, CSV or JSON lines."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = (writer.option("header", "true")
                  .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    writer.format(fmt).save(path)


def export_in_order(df: DataFrame, path: str, order: list[str | Column], position: str = "position", fmt: str = "parquet") -> None:
    """Write ``df`` sorted by ``order`` within and across files, with each row's ``position`` from 1.

    Files read by name give the rows in order; there are about as many as the session
    has shuffle partitions.  Nulls come first, and text sorts by
    its UTF-8 bytes.  ``order`` should tell all rows apart.
    """
    # A partition's rows are numbered in the lower 33 bits of the id; the checkpoint keeps rows and partitions as they are.
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    part, before, starts = F.shiftright("_at", 33), 0, []
    for r in ranged.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect():
        starts.append((r.part, before))
        before += r.n
    starts = df.sparkSession.createDataFrame(starts, "_part long, _before long")  # a row for each partition
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = ranged.join(F.broadcast(starts), part == F.col("_part")).select((F.col("_before") + within + 1).alias(position), *df.columns)
    export_report(numbered, path, fmt, mode="errorifexists")
