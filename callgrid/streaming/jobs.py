"""Structured Streaming twins of the live reports and upkeep jobs.

Every job reads its source folder as a file stream with the declared schema
and writes through ``foreachBatch``.  Sinks are idempotent per micro-batch:
a batch replayed after a failure rewrites exactly the partitions it wrote
before (dynamic partition overwrite on the epoch or on the touched days),
so together with the checkpointed offsets each row lands once.

* ``agent_state``: a stateful max per (agent, skill) in update mode; each
  batch's updated keys are merged into a stored snapshot with one row per key.
* ``campaign_attempts``: rows are landed by day; the days a batch touches are
  recomputed from everything landed for them, so late rows update their day
  and repeated exports are counted once.
* ``loaded_records``: distinct (day, campaign, contact) are landed and the
  touched days recounted from them; a distinct count over a set that only
  grows never falls, so the table is a high-water mark by construction.
* ``call_legs_ingest``: validated legs are appended to a date-partitioned
  table unless their recovery key is already stored in that date.
* ``ivr_labels``: menu elements and their details arrive as one stream; the
  labels of every call that a batch touches are rebuilt and stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from callgrid.operators import dialer, states
from callgrid.sources import ingest
from callgrid.sources.ivr_labels import LabelTable, flatten_ivr_labels
from callgrid.sources.tables import SCHEMAS
from callgrid.streaming.landing import (days_of, exists, land, landed, landed_in, overwrite_partitions,
                                        rows_of_feed, tagged_union)

LOADED = T.StructType([T.StructField("campaign_id", T.LongType()), T.StructField("contact_id", T.LongType())])


def read_stream(spark: SparkSession, table: str, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
         output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- live agent state ---------------------------------------------------------

def start_agent_state(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the latest state per (agent, skill); late older rows never replace it."""
    changes = read_stream(spark, "agent_states", source_dir, files_per_batch)
    latest = changes.groupBy("agent_id", "skill_id").agg(
        F.max(F.struct("date_time", "agent_state", "reason_code")).alias("s"))

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.select("agent_id", "skill_id", "s")
        before = f"{out_dir}/snapshot_{(epoch + 1) % 2}"
        if exists(spark, f"{before}/_SUCCESS"):
            rows = rows.unionByName(spark.read.parquet(before))
        (rows.groupBy("agent_id", "skill_id").agg(F.max("s").alias("s"))
         .write.mode("overwrite").parquet(f"{out_dir}/snapshot_{epoch % 2}"))

    return _run(latest, handle, checkpoint, available_now, output_mode="update")


def agent_state_snapshot(spark: SparkSession, out_dir: str, agents: DataFrame | None = None,
                         name_lookup: DataFrame | None = None) -> DataFrame:
    """Current state per (agent, skill), decoded and named.

    Batches write two snapshots in turn, each built from the other, so one
    of them is always whole; the later state of the two is the current one.
    """
    whole = [p for p in (f"{out_dir}/snapshot_0", f"{out_dir}/snapshot_1") if exists(spark, f"{p}/_SUCCESS")]
    log = spark.read.parquet(*whole)
    cur = (log.groupBy("agent_id", "skill_id").agg(F.max("s").alias("s"))
           .select("agent_id", "skill_id", F.col("s.date_time").alias("state_time"),
                   F.col("s.agent_state").alias("agent_state"), F.col("s.reason_code").alias("reason_code")))
    if agents is not None and name_lookup is not None:
        return states.name_states(cur, agents, name_lookup)
    return cur.withColumn("state_name", states.decode_agent_state("agent_state"))


# --- running dialer outcomes ---------------------------------------------------

def start_campaign_attempts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                            files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Daily outcome counts per campaign, recomputed for the days each batch touches."""
    landing, result = f"{out_dir}/landing", f"{out_dir}/daily"

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.withColumn("day", F.to_date("time_from"))
        land(rows, landing, epoch)
        attempts = (landed(spark, landing, SCHEMAS["dial_log"], days_of(rows, "day"))
                    .dropDuplicates(["contact_log_id"]).where(F.col("client_dial_start").isNotNull()))
        counts = dialer.dial_outcome_counts(attempts.select("day", "campaign_id", "phone_result_id"),
                                            ["day", "campaign_id"])
        overwrite_partitions(counts, result, "day")

    return _run(read_stream(spark, "dial_log", source_dir, files_per_batch), handle, checkpoint, available_now)


def campaign_attempts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/daily")


# --- loaded records ------------------------------------------------------------

def start_loaded_records(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Per-day, per-campaign distinct loaded contacts, kept as a never-falling table."""
    seen, result = f"{out_dir}/seen", f"{out_dir}/records"

    def handle(batch: DataFrame, epoch: int) -> None:
        def on(c):
            return batch.where(F.col(c).isNotNull()).select(
                F.to_date(c).alias("day"), "campaign_id", "contact_id")
        loaded = on("insert_date").unionByName(on("last_return_to_work")).distinct()
        land(loaded, seen, epoch)
        counts = (landed(spark, seen, LOADED, days_of(loaded, "day"))
                  .select("day", "campaign_id", "contact_id").distinct()
                  .groupBy("day", "campaign_id").agg(F.count(F.lit(1)).alias("records")))
        overwrite_partitions(counts, result, "day")

    return _run(read_stream(spark, "contacts", source_dir, files_per_batch), handle, checkpoint, available_now)


def loaded_records_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/records").select("day", "campaign_id", "records")


# --- call-leg ingest -----------------------------------------------------------

def start_call_legs_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Validate arriving legs and append each recovery key once to the date-partitioned table."""
    table, quarantine = f"{out_dir}/table", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, epoch: int) -> None:
        valid, bad = ingest.prepare_call_legs(batch)
        overwrite_partitions(bad.withColumn("epoch", F.lit(epoch)), quarantine, "epoch")
        stored = (landed(spark, table, SCHEMAS["call_legs"], days_of(valid, "end_date"), "end_date")
                  .where(F.col("epoch") != epoch).select("recovery_key"))
        land(valid.join(stored, "recovery_key", "left_anti"), table, epoch, "end_date")

    return _run(read_stream(spark, "call_legs", source_dir, files_per_batch), handle, checkpoint, available_now)


def call_legs_ingest_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/table").drop("epoch")


# --- voice-menu labels -----------------------------------------------------------

def _latest_export(elements: DataFrame) -> DataFrame:
    """One row per menu element: an export with the call's end wins over one without."""
    cols = SCHEMAS["ivr_elements"].fieldNames()
    best = F.max(F.struct(F.col("call_end").isNotNull().alias("_done"), *cols)).alias("_e")
    return elements.groupBy("element_id").agg(best).select(*[F.col(f"_e.{c}").alias(c) for c in cols])


def start_ivr_labels(spark: SparkSession, elements_dir: str, details_dir: str, landing: str, store: LabelTable,
                     checkpoint: str, files_per_batch: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Keep ``store`` equal to a full rebuild of the labels from everything that has arrived.

    Elements and details may arrive in any order, and an element is exported
    again when its call ends.  Both are landed under ``landing`` by the
    call's start date.  The labels of every call that a batch touches are
    rebuilt from the landed rows of those dates, so a late detail adds its
    label and a late region reaches the labels stored before it.
    """
    feeds = {"ivr_elements": elements_dir, "ivr_details": details_dir}

    def handle(batch: DataFrame, epoch: int) -> None:
        for feed in feeds:
            land(rows_of_feed(batch, feed), f"{landing}/{feed}", epoch, "call_start_date")
        key = ["element_id", "call_start_date"]
        arrived = [landed_in(spark, f"{landing}/{feed}", SCHEMAS[feed], epoch, "call_start_date").select(*key)
                   for feed in feeds]
        touched = arrived[0].unionByName(arrived[1]).distinct()
        days = days_of(touched, "call_start_date")
        elements, details = [landed(spark, f"{landing}/{feed}", SCHEMAS[feed], days, "call_start_date").drop("epoch")
                             for feed in feeds]
        elements = _latest_export(elements).persist()
        calls = elements.join(touched, key, "left_semi").select("call_guid").distinct()
        store.replace_labels(flatten_ivr_labels(elements.join(calls, "call_guid", "left_semi"), details))
        elements.unpersist()

    stream = tagged_union({feed: read_stream(spark, feed, path, files_per_batch) for feed, path in feeds.items()})
    return _run(stream, handle, checkpoint, available_now)
