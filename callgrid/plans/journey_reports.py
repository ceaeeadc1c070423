"""Whole-call reports: the path of each inbound call, and callers who had to call again.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callgrid.functions import rules
from callgrid.functions.columns import add_seconds, epoch_seconds, last_chars, parse_ts, ratio, seconds_between, ts_lit, zero
from callgrid.operators import legs as lg
from callgrid.plans import REPORT_BEGIN, REPORT_END, in_range
from callgrid.sources.ivr_labels import flatten_ivr_labels, last_label_per_call
from callgrid.sources.tables import Catalog

IVR_CALL_TYPE = 1
HOUR = 3600


# --- Call journeys ------------------------------------------------------------

def _skill_path(visits: Column) -> Column:
    """Skills of ``visits`` joined with '>', a skill that follows itself written once."""
    changes = F.filter(visits, lambda v, i: ~v["skill_id"].eqNullSafe(F.get(visits, i - 1)["skill_id"]))
    path = F.array_join(F.transform(changes, lambda v: v["skill_id"].cast("string")), ">")
    return F.when(F.size(visits) > 0, path)


def call_journeys_report(legs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per call with a voice-menu or inbound leg, built from all legs of the call.

    ``labels`` are flattened voice-menu labels.  The wait runs from the
    call's start until the first agent leg with talk was answered, or to the
    call's end if none was.  Of several last labels the smallest text is shown.
    """
    talked = F.col("agent_id").isNotNull() & (F.col("talk_time") > 0)
    answered = add_seconds("date_time", -(zero("talk_time") + zero("hold_time") + zero("work_time")))
    visit = F.when(F.col("skill_id").isNotNull(), F.struct("date_time", "recovery_key", "skill_id"))
    incoming = F.col("peripheral_call_type").isin(IVR_CALL_TYPE, *rules.INBOUND_CALL_TYPES)
    calls = (legs.groupBy(*lg.CALL_KEY)
             .agg(F.bool_or(incoming).alias("_incoming"),
                  F.min(lg.leg_start()).alias("call_start"), F.max("date_time").alias("call_end"),
                  F.min(F.when(talked, answered)).alias("answered_at"),
                  F.count_if(lg.is_transfer()).alias("transfers"),
                  F.countDistinct("agent_id").alias("agents"),
                  F.sum(zero("talk_time")).alias("talk_seconds"),
                  F.array_sort(F.collect_list(visit)).alias("_visits"))
             .where("_incoming"))

    last = last_label_per_call(labels).select("call_guid", "event").distinct()
    guids = legs.where(F.col("call_guid").isNotNull()).select("call_guid", *lg.CALL_KEY).distinct()
    call_labels = guids.join(last, "call_guid").groupBy(*lg.CALL_KEY).agg(F.min("event").alias("last_label"))
    return calls.join(call_labels, lg.CALL_KEY, "left").select(
        *lg.CALL_KEY, "call_start", "call_end", "answered_at",
        seconds_between("call_start", F.coalesce("answered_at", "call_end")).alias("wait_seconds"),
        "transfers", "agents", "talk_seconds", _skill_path(F.col("_visits")).alias("skill_path"), "last_label")


def call_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole path of each inbound call in one row: menu, skills, wait, transfers, agents, talk."""
    cat = Catalog(spark, data_dir)
    return call_journeys_report(cat.call_legs, flatten_ivr_labels(cat.ivr_elements, cat.ivr_details, False))


CALL_JOURNEYS_SQL = """
WITH l AS (SELECT DISTINCT ON (recovery_key) * FROM call_legs),
c AS (SELECT router_call_key_day, router_call_key, min(date_time - to_seconds(duration)) AS call_start,
        max(date_time) AS call_end,
        min(date_time - to_seconds(coalesce(talk_time, 0) + coalesce(hold_time, 0) + coalesce(work_time, 0)))
          FILTER (agent_id IS NOT NULL AND talk_time > 0) AS answered_at,
        count(*) FILTER (call_disposition IN (28, 29)) AS transfers, count(DISTINCT agent_id) AS agents,
        CAST(sum(coalesce(talk_time, 0)) AS BIGINT) AS talk_seconds
      FROM l GROUP BY 1, 2
      HAVING count(*) FILTER (peripheral_call_type IN (1, 2, 3, 4, 5, 6, 12)) > 0),
s AS (SELECT *, lag(skill_id) OVER (PARTITION BY router_call_key_day, router_call_key
                                    ORDER BY date_time, recovery_key) AS before
      FROM l WHERE skill_id IS NOT NULL),
p AS (SELECT router_call_key_day, router_call_key,
        string_agg(CAST(skill_id AS VARCHAR), '>' ORDER BY date_time, recovery_key) AS skill_path
      FROM s WHERE before IS DISTINCT FROM skill_id GROUP BY 1, 2),
v AS (SELECT e.call_guid, d.event_ts, left(d.var_value, 255) AS event FROM ivr_details d
      JOIN ivr_elements e ON e.element_id = d.element_id AND e.call_start_date = d.call_start_date
      WHERE d.var_name IN ('ReportData', 'EndCall')),
t AS (SELECT router_call_key_day, router_call_key, min(v.event) AS last_label
      FROM l JOIN v ON v.call_guid = l.call_guid
      WHERE v.event_ts = (SELECT max(w.event_ts) FROM v w WHERE w.call_guid = v.call_guid)
      GROUP BY 1, 2)
SELECT c.*, date_diff('second', date_trunc('second', call_start),
                      date_trunc('second', coalesce(answered_at, call_end))) AS wait_seconds, skill_path, last_label
FROM c LEFT JOIN p USING (router_call_key_day, router_call_key)
LEFT JOIN t USING (router_call_key_day, router_call_key)
"""


# --- Repeat calls within a day ------------------------------------------------

def _inbound_calls(legs: DataFrame) -> DataFrame:
    """Calls of each caller (last ten characters of the number) with start and last agent."""
    caller = last_chars("ani")
    took = F.when(F.col("agent_id").isNotNull(), F.struct("date_time", "recovery_key", "agent_id"))
    return (legs.where(F.col("peripheral_call_type").isin(rules.INBOUND_CALL_TYPES))
            .withColumn("caller", caller).where(~F.col("caller").rlike("^0*$"))
            .groupBy("caller", *lg.CALL_KEY)
            .agg(F.min(lg.leg_start()).alias("start"), F.max(took)["agent_id"].alias("agent_id")))


def with_previous_call(calls: DataFrame, within_seconds: int = 24 * HOUR) -> DataFrame:
    """Calls of a caller that follow a strictly earlier one by at most ``within_seconds`` (an hour or more).

    One number may carry a large share of all calls, so no window holds a
    caller's calls.  They are reduced to the first and last start of each
    hour; an earlier call is either the hour's first, or the last start of
    the caller's latest earlier hour.
    """
    hourly = calls.withColumn("_hour", F.floor(epoch_seconds("start") / HOUR))
    spans = hourly.groupBy("caller", "_hour").agg(F.min("start").alias("_first"), F.max("start").alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("caller").orderBy("_hour"))
    spans = spans.select("caller", "_hour", "_first", before.alias("_before"))
    recent = F.col("_before") >= add_seconds("start", -within_seconds)
    return (hourly.join(spans, ["caller", "_hour"])
            .where((F.col("_first") < F.col("start")) | recent)
            .drop("_hour", "_first", "_before"))


def repeat_calls_report(legs: DataFrame, slots: DataFrame, begin: datetime, end: datetime) -> DataFrame:
    """Per agent: callers whose latest repeat call the agent took, and their share of offered calls.

    A repeat starts in [begin, end), was taken by an agent and follows
    another call of the caller, answered or not, within 24 hours.  ``slots``
    are the agent counters of the period.
    """
    repeats = with_previous_call(_inbound_calls(legs)).where(
        F.col("agent_id").isNotNull() & (F.col("start") >= ts_lit(begin)) & (F.col("start") < ts_lit(end)))
    credited = (repeats.groupBy("caller").agg(F.max(F.struct("start", *lg.CALL_KEY, "agent_id"))["agent_id"]
                                              .alias("agent_id"))
                .groupBy("agent_id").agg(F.count(F.lit(1)).alias("callers")))
    offered = slots.groupBy("agent_id").agg(
        F.sum(zero("calls_answered") + zero("abandon_ring_calls")).cast("bigint").alias("offered"))
    return (offered.join(credited, "agent_id", "full").na.fill(0, ["callers", "offered"])
            .select("agent_id", "callers", "offered", ratio(F.col("callers"), F.col("offered")).alias("share")))


def repeat_calls_within_day(spark: SparkSession, data_dir: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    """Callers who called again within 24 hours, credited to the agent of their latest repeat call."""
    cat = Catalog(spark, data_dir)
    return repeat_calls_report(cat.call_legs, cat.table("agent_skill_intervals", in_range("date_time", begin, end)),
                               parse_ts(begin), parse_ts(end))


REPEAT_CALLS_WITHIN_DAY_SQL = """
WITH l AS (SELECT DISTINCT ON (recovery_key) *, right(ani, 10) AS caller FROM call_legs
           WHERE peripheral_call_type IN (2, 3, 4, 5, 6, 12)),
c AS (SELECT caller, router_call_key_day AS d, router_call_key AS k, min(date_time - to_seconds(duration)) AS start,
        arg_max(agent_id, (date_time, recovery_key)) FILTER (agent_id IS NOT NULL) AS agent_id
      FROM l WHERE replace(caller, '0', '') <> '' GROUP BY 1, 2, 3),
r AS (SELECT * FROM c WHERE agent_id IS NOT NULL AND start >= TIMESTAMP '2025-03-01' AND start < TIMESTAMP '2025-04-01'
        AND EXISTS (SELECT 1 FROM c o WHERE o.caller = c.caller AND o.start < c.start
                      AND o.start >= c.start - INTERVAL 24 HOUR)),
a AS (SELECT agent_id, count(*) AS callers
      FROM (SELECT caller, arg_max(agent_id, (start, d, k)) AS agent_id FROM r GROUP BY 1) GROUP BY 1),
o AS (SELECT agent_id, CAST(sum(coalesce(calls_answered, 0) + coalesce(abandon_ring_calls, 0)) AS BIGINT) AS offered
      FROM (SELECT DISTINCT * FROM agent_skill_intervals
            WHERE date_time >= TIMESTAMP '2025-03-01' AND date_time < TIMESTAMP '2025-04-01') GROUP BY 1)
SELECT agent_id, coalesce(callers, 0) AS callers, coalesce(offered, 0) AS offered,
  CASE WHEN coalesce(offered, 0) = 0 THEN 0.0 ELSE coalesce(callers, 0) * 1.0 / offered END AS share
FROM o FULL JOIN a USING (agent_id)
"""
