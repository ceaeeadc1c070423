"""Split a corpus into shards of nearly equal bytes through fixed virtual slots.

Records are hashed into thousands of slots.  A small map says which shard owns
each slot; it is made from the slots' bytes, largest first, each to the shard
with the fewest bytes so far.  Rebalancing edits the map and leaves records in
all other slots where they are.  Maps are stored by version, and records are placed
by a stored map.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrid.llm.common import checkpoint_dir, checkpointed, read_table

VIRTUAL_SLOTS = 8192
SHARDS = 24


def weigh_slots(records: DataFrame) -> DataFrame:
    """Rows (virtual_slot, bytes, records) from records with a virtual_slot and a size."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))


def assign_slots(slots: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``slots`` with the shard that owns each; their number is fixed, so one row holds them all."""
    order = F.sort_array(F.collect_list(F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "bytes", "records")))
    lightest = lambda loads: F.array_position(loads, F.array_min(loads)).cast("int") - 1
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
                     F.array().cast("array<int>").alias("owners"))
    place = lambda done, slot: F.struct(
        F.transform(done["loads"], lambda load, i: load + F.when(i == lightest(done["loads"]), slot["bytes"]).otherwise(0)).alias("loads"),
        F.concat(done["owners"], F.array(lightest(done["loads"]))).alias("owners"))
    return (slots.agg(order.alias("slots"))
            .select("slots", F.aggregate("slots", start, place, lambda done: done["owners"]).alias("owners"))
            .select(F.explode(F.arrays_zip("slots", "owners")).alias("s"))
            .select("s.slots.virtual_slot", "s.slots.bytes", "s.slots.records", F.col("s.owners").alias("shard")))


def add_shard(owned: DataFrame, shards: int) -> DataFrame:
    """The slot map edited for one more shard than ``shards``: each gives up slots beyond its new even share."""
    total = owned.agg((F.sum("bytes") / (shards + 1)).alias("share"))
    running = F.sum("bytes").over(Window.partitionBy("shard").orderBy("virtual_slot"))
    return (owned.withColumn("running", running).join(F.broadcast(total))
            .withColumn("shard", F.when(F.col("running") > F.col("share"), shards).otherwise(F.col("shard")))
            .drop("running", "share"))


def store_map(owned: DataFrame, folder: str, version: int) -> None:
    """Add a version of the slot map; an existing version is never overwritten."""
    owned.coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/version={version}")


def place_records(records: DataFrame, owned: DataFrame) -> DataFrame:
    """``records`` with their shard and their place in it, counted from 0 without gaps.

    A shard's places run slot by slot, so numbering needs one virtual slot at a time.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = owned.select("virtual_slot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (records.withColumn("inside", inside).join(starts, "virtual_slot")
            .withColumn("slot", F.col("start") + F.col("inside") - 1).drop("inside", "start"))


def size_records(docs: DataFrame, virtual_slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """Rows (doc_id, size, text_crc32, virtual_slot); a record is its text's UTF-8 bytes and 8 for its id.

    Null texts count as empty.  The row's number takes part in the hash, so repeated rows spread
    over all slots too.  A record's slot is therefore kept with it: write or checkpoint the rows
    before using them.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    crc = F.crc32(text)
    return docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), crc.alias("text_crc32"),
                       F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(virtual_slots)).cast("int").alias("virtual_slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place, with shards of nearly equal bytes.

    The slot map is stored as version 1 in a new folder under the checkpoint folder.
    """
    records = checkpointed(size_records(read_table(spark, data_dir, "documents")))
    maps = f"{checkpoint_dir(spark)}/shard-maps-{uuid4().hex}"
    store_map(assign_slots(weigh_slots(records)), maps, 1)
    return place_records(records, load_map(spark, maps, 1)).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                                F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
