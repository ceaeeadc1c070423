"""Declared schemas of the raw tables and a catalog that reads them.

Every table is read with its declared schema, so a file whose types drift
fails at the scan instead of deep inside a report.  The raw exports repeat
rows; the catalog removes those repeats once per table and hands the same
logical plan to every report that asks for the table again.

Repeats are removed by the table's natural key where the feed guarantees that
rows sharing the key are copies (call legs, routing records, the dialer log),
and over the whole row elsewhere.  De-duplicating by a key lets Catalyst prune
columns the report never reads; a whole-row ``distinct`` has to read them all.
Tables written by the ingest jobs are already free of repeats and can be
opened with ``clean=True`` to skip the extra shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, TS, D = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "call_legs": _schema(
        ("recovery_key", L), ("date_time", TS), ("start_utc", TS), ("router_call_key_day", I),
        ("router_call_key", L), ("router_call_key_seq", I), ("agent_id", L), ("routed_agent_id", L),
        ("skill_id", L), ("call_type_id", I), ("peripheral_call_type", I), ("call_disposition", I),
        ("instrument_port", I), ("duration", L), ("ring_time", L), ("delay_time", L), ("talk_time", L),
        ("hold_time", L), ("work_time", L), ("time_to_aband", L), ("network_queue_time", L),
        ("local_queue_time", L), ("ani", S), ("dnis", S), ("digits_dialed", S), ("call_guid", S),
        ("call_reference_id", S), ("variable1", S), ("variable4", S), ("variable7", S)),
    "route_calls": _schema(
        ("recovery_key", L), ("date_time", TS), ("began_routing", TS), ("router_call_key_day", I),
        ("router_call_key", L), ("router_call_key_seq", I), ("call_type_id", I),
        ("router_queue_time", L), ("label", S), ("dialed_number_string", S)),
    "agent_events": _schema(
        ("date_time", TS), ("login_date_time", TS), ("agent_id", L), ("event", I),
        ("reason_code", I), ("duration", L)),
    "agent_skill_intervals": _schema(
        ("date_time", TS), ("agent_id", L), ("skill_id", L), ("calls_handled", I),
        ("calls_answered", I), ("agent_out_calls", I), ("abandon_ring_calls", I),
        ("logged_on_time", L), ("avail_time", L), ("not_ready_time", L), ("hold_time", L),
        ("reserved_state_time", L), ("talk_in_time", L), ("talk_out_time", L),
        ("talk_other_time", L), ("talk_auto_out_time", L), ("talk_preview_time", L),
        ("talk_reserve_time", L), ("handled_calls_time", L), ("handled_calls_talk_time", L),
        ("incoming_calls_on_hold_time", L), ("answer_wait_time", L), ("work_ready_time", L),
        ("work_not_ready_time", L), ("agent_out_calls_time", L)),
    "agent_intervals": _schema(
        ("date_time", TS), ("agent_id", L), ("logged_on_time", L), ("avail_time", L),
        ("not_ready_time", L), ("talk_other_time", L)),
    "skill_intervals": _schema(
        ("date_time", TS), ("skill_id", L), ("calls_answered", I), ("calls_handled", I),
        ("router_calls_aband_q", I), ("router_calls_aband_to_agent", I), ("abandon_ring_calls", I),
        ("abandon_hold_calls", I), ("service_level_calls", I), ("router_max_calls_queued", I),
        ("answer_wait_time", L), ("abandon_ring_time", L), ("router_delay_q_aband_time", L),
        ("handled_calls_time", L), ("reserved_state_time", L)),
    "agent_states": _schema(
        ("date_time", TS), ("agent_id", L), ("skill_id", L), ("agent_state", I), ("reason_code", I)),
    "dial_log": _schema(
        ("contact_log_id", L), ("contact_id", L), ("contact_detail_id", L), ("campaign_id", L),
        ("phone_result_id", I), ("phone_state_id", I), ("contact_state_id", I), ("attempt", I),
        ("skill_id", L), ("agent_peripheral", S), ("phone_number", S), ("disconnect_reason", S),
        ("time_from", TS), ("time_to", TS), ("next_call_time", TS), ("client_dial_start", TS),
        ("client_dial_end", TS), ("client_answer", TS), ("agent_dial_start", TS),
        ("agent_dial_end", TS), ("agent_approve", TS), ("agent_distributed", TS)),
    "contacts": _schema(
        ("contact_id", L), ("contact_gid", S), ("campaign_id", L), ("time_zone_id", I),
        ("priority", I), ("first_name", S), ("middle_name", S), ("last_name", S),
        ("insert_date", TS), ("last_return_to_work", TS)),
    "ivr_elements": _schema(
        ("element_id", L), ("session_id", L), ("call_guid", S), ("call_start_date", D),
        ("app_name", S), ("element_name", S), ("enter_ts", TS), ("call_start", TS),
        ("call_end", TS), ("ani", S), ("dnis", S)),
    "ivr_details": _schema(
        ("element_id", L), ("call_start_date", D), ("var_name", S), ("var_value", S), ("event_ts", TS)),
    "agents": _schema(
        ("agent_id", L), ("person_id", L), ("peripheral_number", S), ("enterprise_name", S),
        ("first_name", S), ("last_name", S), ("login_name", S), ("team_id", L), ("extension", I)),
    "name_lookup": _schema(
        ("kind", S), ("code", L), ("name", S), ("parent_code", L), ("detail", S)),
}

# Key whose equal values mark copies of one row; None = compare whole rows.
# Tables missing here (contacts, agents, ivr_elements, name_lookup) hold no
# repeats: their first column is unique.
DEDUP_KEYS: dict[str, list[str] | None] = {
    "call_legs": ["recovery_key"],
    "route_calls": ["recovery_key"],
    "dial_log": ["contact_log_id"],
    "agent_events": None,
    "agent_skill_intervals": None,
    "agent_intervals": ["date_time", "agent_id"],
    "skill_intervals": ["date_time", "skill_id"],
    "agent_states": None,
    "ivr_details": None,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table as stored, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def drop_repeats(df: DataFrame, name: str) -> DataFrame:
    """Remove repeated export rows of table ``name``."""
    if name not in DEDUP_KEYS:
        return df
    key = DEDUP_KEYS[name]
    return df.dropDuplicates(key) if key else df.distinct()


class Catalog:
    """Tables of one data folder, read once each, with repeated rows removed.

    ``clean=True`` marks tables that an ingest job already de-duplicated.
    """

    def __init__(self, spark: SparkSession, data_dir: str, clean: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.clean = clean
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def table(self, name: str, where: Column | None = None) -> DataFrame:
        """Table ``name`` without repeated rows; with ``where``, only the rows it keeps.

        Copies share every column, so filtering before removing repeats gives
        the same rows as filtering after.  Filtering first lets the predicate
        reach the Parquet scan: Spark cannot push a filter on a non-key column
        below a de-duplication by key, so a report that filters the
        de-duplicated table afterwards would read the whole table.
        """
        if where is not None:
            df = self.raw(name).where(where)
            return df if self.clean else drop_repeats(df, name)
        if name not in self._cache:
            df = self.raw(name)
            self._cache[name] = df if self.clean else drop_repeats(df, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
