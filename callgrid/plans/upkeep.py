"""Upkeep jobs: ingest raw exports, keep the loaded-records table, purge old labels.

Each job writes to storage under the shared folder named by
``spark.checkpoint.dir`` (a fresh location per run unless one is given) and
returns the stored result.  ``*_SQL`` constants state the expected stored
rows in plain SQL over the raw tables.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from callgrid.functions.columns import parse_ts
from callgrid.sources import ingest
from callgrid.sources.ivr_labels import LabelTable, flatten_ivr_labels, store_database
from callgrid.sources.loaded_records import LoadedRecordsTable, upsert_loaded_records as run_loaded
from callgrid.sources.tables import Catalog, table_path
from callgrid.session import scratch_path


def _run_dir(spark: SparkSession, job: str) -> str:
    return scratch_path(spark, "ingest", f"{job}_{uuid.uuid4().hex[:10]}")


def ingest_call_legs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, de-duplicate and store call legs by end date; bad rows to quarantine."""
    out = out_dir or _run_dir(spark, "call_legs")
    return ingest.ingest(spark, "call_legs", table_path(data_dir, "call_legs"),
                         f"{out}/table", f"{out}/quarantine")


INGEST_CALL_LEGS_SQL = """
WITH v AS (SELECT DISTINCT *, CAST(date_time AS DATE) AS end_date FROM call_legs
           WHERE router_call_key IS NOT NULL AND date_time IS NOT NULL
             AND NOT coalesce(duration < 0, false) AND NOT coalesce(ring_time < 0, false)
             AND NOT coalesce(talk_time < 0, false) AND NOT coalesce(hold_time < 0, false)
             AND NOT coalesce(work_time < 0, false) AND NOT coalesce(time_to_aband < 0, false))
SELECT * FROM v
"""


def ingest_dial_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, de-duplicate and store the dialer log by day; bad rows to quarantine."""
    out = out_dir or _run_dir(spark, "dial_log")
    return ingest.ingest(spark, "dial_log", table_path(data_dir, "dial_log"),
                         f"{out}/table", f"{out}/quarantine")


INGEST_DIAL_LOG_SQL = """
WITH v AS (SELECT DISTINCT *, CAST(time_from AS DATE) AS day FROM dial_log
           WHERE contact_log_id IS NOT NULL AND campaign_id IS NOT NULL AND time_from IS NOT NULL
             AND NOT coalesce(client_dial_end < client_dial_start, false))
SELECT * FROM v
"""


def ingest_interval_counters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store skill and agent-skill counters by day after alignment and sign checks.

    Returns the stored skill counters.
    """
    out = out_dir or _run_dir(spark, "intervals")
    ingest.ingest(spark, "agent_skill_intervals", table_path(data_dir, "agent_skill_intervals"),
                  f"{out}/agent_skill/table", f"{out}/agent_skill/quarantine")
    stored = ingest.ingest(spark, "skill_intervals", table_path(data_dir, "skill_intervals"),
                           f"{out}/skill/table", f"{out}/skill/quarantine")
    return stored.select("date_time", "day", "skill_id", "calls_answered", "calls_handled",
                         "router_calls_aband_q", "service_level_calls", "answer_wait_time",
                         "handled_calls_time")


def _no_negative(cols: list[str]) -> str:
    return " AND ".join(f"NOT coalesce({c} < 0, false)" for c in cols)


INGEST_INTERVAL_COUNTERS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM skill_intervals
           WHERE date_time IS NOT NULL AND epoch_us(date_time) % 900000000 = 0
             AND {_no_negative(ingest.SKILL_COUNTERS)})
SELECT date_time, CAST(date_time AS DATE) AS day, skill_id, calls_answered, calls_handled,
       router_calls_aband_q, service_level_calls, answer_wait_time, handled_calls_time FROM v
"""


def upsert_loaded_records(spark: SparkSession, data_dir: str,
                          first_day: date = date(2025, 3, 1), last_day: date = date(2025, 3, 31),
                          table: str | None = None) -> DataFrame:
    """Run the daily loaded-records job over a range of days and return the stored table."""
    db = store_database(spark)
    store = LoadedRecordsTable(spark, table or f"{db}.loaded_records_{uuid.uuid4().hex[:10]}")
    run_loaded(store, Catalog(spark, data_dir).contacts, first_day, last_day)
    return store.read()


UPSERT_LOADED_RECORDS_SQL = """
WITH x AS (SELECT CAST(insert_date AS DATE) AS day, campaign_id, contact_id FROM contacts
           WHERE insert_date >= TIMESTAMP '2025-03-01' AND insert_date < TIMESTAMP '2025-04-01'
           UNION
           SELECT CAST(last_return_to_work AS DATE), campaign_id, contact_id FROM contacts
           WHERE last_return_to_work >= TIMESTAMP '2025-03-01' AND last_return_to_work < TIMESTAMP '2025-04-01')
SELECT day, campaign_id, count(*) AS records FROM x GROUP BY 1, 2
"""


def apply_label_retention(spark: SparkSession, data_dir: str,
                          as_of: datetime | str = datetime(2025, 9, 15, 12), months: int = 6,
                          table: str | None = None) -> DataFrame:
    """Store the labels, purge those older than ``months`` before ``as_of``, return the rest."""
    db = store_database(spark)
    store = LabelTable(spark, table or f"{db}.ivr_labels_{uuid.uuid4().hex[:10]}")
    if not store.exists():
        cat = Catalog(spark, data_dir)
        store.create(flatten_ivr_labels(cat.ivr_elements, cat.ivr_details))
    store.apply_retention(parse_ts(as_of), months)
    return store.read()


def _retention_sql() -> str:
    from callgrid.plans.ivr_reports import BUILD_IVR_LABELS_SQL
    return (f"SELECT * FROM ({BUILD_IVR_LABELS_SQL}) b "
            "WHERE b.event_dt IS NULL OR b.event_dt > TIMESTAMP '2025-03-15 12:00:00'")


APPLY_LABEL_RETENTION_SQL = _retention_sql()
