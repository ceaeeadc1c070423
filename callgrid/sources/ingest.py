"""Ingest jobs: load raw exports, validate, drop repeats, quarantine, store by day.

Each job reads its files with the declared schema (a drifting export fails
at the scan), splits rows into valid and quarantined ones with a reason,
removes repeated exports, and writes the valid rows partitioned by day so
that reports reading a date range prune whole folders.

Writes go to paths given by the caller; quarantine rows go beside them.
The output keeps every input column, plus the partition column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.columns import EPOCH
from callgrid.sources.tables import SCHEMAS

LEG_DURATIONS = ["duration", "ring_time", "talk_time", "hold_time", "work_time", "time_to_aband"]

SKILL_COUNTERS = [f.name for f in SCHEMAS["skill_intervals"].fields if f.name not in ("date_time", "skill_id")]
AGENT_SKILL_COUNTERS = [f.name for f in SCHEMAS["agent_skill_intervals"].fields
                        if f.name not in ("date_time", "agent_id", "skill_id")]


def _reason(checks: list[tuple[Column, str]]) -> Column:
    """The first failing check's reason, else null."""
    expr = None
    for cond, why in reversed(checks):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(why)).otherwise(
            expr if expr is not None else F.lit(None).cast("string"))
    return expr


def split_valid(df: DataFrame, checks: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reject_reason``)."""
    tagged = df.withColumn("reject_reason", _reason(checks))
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    bad = tagged.where(F.col("reject_reason").isNotNull())
    return valid, bad


def leg_checks() -> list[tuple[Column, str]]:
    checks = [(F.col("router_call_key").isNull(), "null router_call_key"),
              (F.col("date_time").isNull(), "null date_time")]
    checks += [(F.col(c) < 0, f"negative {c}") for c in LEG_DURATIONS]
    return checks


def dial_log_checks() -> list[tuple[Column, str]]:
    return [(F.col("contact_log_id").isNull(), "null contact_log_id"),
            (F.col("campaign_id").isNull(), "null campaign_id"),
            (F.col("time_from").isNull(), "null time_from"),
            (F.col("client_dial_end") < F.col("client_dial_start"), "dial end before dial start")]


def slot_checks(counters: list[str]) -> list[tuple[Column, str]]:
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("date_time"))
    checks = [(F.col("date_time").isNull(), "null date_time"),
              (F.pmod(micros, F.lit(900 * 1_000_000)) != 0, "slot not on a quarter hour")]
    checks += [(F.col(c) < 0, f"negative {c}") for c in counters]
    return checks


def prepare_call_legs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid legs, one per recovery_key, with ``end_date``; and quarantined rows."""
    valid, bad = split_valid(raw, leg_checks())
    return valid.dropDuplicates(["recovery_key"]).withColumn("end_date", F.to_date("date_time")), bad


def prepare_dial_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid log rows, one per contact_log_id, with ``day``; and quarantined rows."""
    valid, bad = split_valid(raw, dial_log_checks())
    return valid.dropDuplicates(["contact_log_id"]).withColumn("day", F.to_date("time_from")), bad


def prepare_interval_counters(raw: DataFrame, counters: list[str]) -> tuple[DataFrame, DataFrame]:
    """Valid counter rows (identical rows once) with ``day``; and quarantined rows."""
    valid, bad = split_valid(raw, slot_checks(counters))
    return valid.distinct().withColumn("day", F.to_date("date_time")), bad


def _write(valid: DataFrame, bad: DataFrame, out_path: str, quarantine_path: str, part: str,
           mode: str) -> None:
    # gathered by day first, so that a day gets a few large files and a hot day is split
    valid.hint("rebalance", part).write.mode(mode).partitionBy(part).parquet(out_path)
    bad.write.mode(mode).parquet(quarantine_path)


def ingest(spark: SparkSession, table: str, source_path: str, out_path: str,
           quarantine_path: str, mode: str = "errorifexists") -> DataFrame:
    """Run the ingest job of ``table`` from ``source_path``; return the stored rows."""
    raw = spark.read.schema(SCHEMAS[table]).parquet(source_path)
    if table == "call_legs":
        valid, bad = prepare_call_legs(raw)
        part = "end_date"
    elif table == "dial_log":
        valid, bad = prepare_dial_log(raw)
        part = "day"
    elif table == "skill_intervals":
        valid, bad = prepare_interval_counters(raw, SKILL_COUNTERS)
        part = "day"
    elif table == "agent_skill_intervals":
        valid, bad = prepare_interval_counters(raw, AGENT_SKILL_COUNTERS)
        part = "day"
    else:
        raise ValueError(f"no ingest job for {table}")
    _write(valid, bad, out_path, quarantine_path, part, mode)
    return spark.read.parquet(out_path)
