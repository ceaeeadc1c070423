"""Call-leg reports: channel flags, milestones, manual calls, roll-ups, call paths.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.functions.columns import (add_seconds, epoch_seconds, floor_to_seconds, int_div,
                                        parse_ts, ratio, ts_lit, whole_number)
from callgrid.operators import legs as lg
from callgrid.operators.dialer import lookup_names
from callgrid.plans import REPORT_BEGIN, REPORT_END, scope_agents, scope_ids
from callgrid.sources.tables import Catalog


def _in_period(c: str, begin, end):
    return (F.col(c) >= ts_lit(parse_ts(begin))) & (F.col(c) < ts_lit(parse_ts(end)))


def classify_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leg flagged manual outbound, inbound, outbound and transfer."""
    cat = Catalog(spark, data_dir)
    return lg.classify_legs(cat.call_legs).select(
        "recovery_key", "is_manual", "is_inbound", "is_outbound", "is_transfer")


CLASSIFY_LEGS_SQL = """
SELECT DISTINCT recovery_key,
  coalesce(peripheral_call_type = 9, false) AS is_manual,
  coalesce(peripheral_call_type IN (2,3,4,5,6,12) AND talk_time > 0
           AND (variable1 IS NULL OR variable1 <> 'Исходящий'), false) AS is_inbound,
  coalesce(peripheral_call_type = 9 OR (peripheral_call_type = 10 AND length(digits_dialed) >= 10), false) AS is_outbound,
  coalesce(call_disposition IN (28, 29), false) AS is_transfer
FROM call_legs
"""


def extract_contact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dialer contact id carried in each leg's free-text variable (0 when absent)."""
    cat = Catalog(spark, data_dir)
    return cat.call_legs.select("recovery_key", "variable4", whole_number("variable4").alias("contact_id"))


EXTRACT_CONTACT_IDS_SQL = r"""
SELECT DISTINCT recovery_key, variable4,
  coalesce(TRY_CAST(nullif(regexp_extract(variable4, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT), 0) AS contact_id
FROM call_legs
"""


def leg_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Begin, connect, alert, answer and disconnect moments of every leg."""
    cat = Catalog(spark, data_dir)
    return lg.leg_milestones(cat.call_legs).select(
        "recovery_key", "begin_ts", "connect_ts", "alert_ts", "answer_ts", "disconnect_ts")


LEG_MILESTONES_SQL = """
SELECT DISTINCT recovery_key,
  date_time - to_seconds(duration) AS begin_ts,
  date_time - to_seconds(duration) + to_seconds(delay_time) AS connect_ts,
  date_time - to_seconds(duration) + to_seconds(ring_time + delay_time) AS alert_ts,
  date_time - to_seconds(talk_time + hold_time + work_time) AS answer_ts,
  date_time - to_seconds(work_time) AS disconnect_ts
FROM call_legs
"""


def manual_outbound_calls(spark: SparkSession, data_dir: str,
                          begin=REPORT_BEGIN, end=REPORT_END, teams: list[int] | None = None) -> DataFrame:
    """Manual outbound legs: number prefix and ten-digit number, begin, connect, disconnect."""
    cat = Catalog(spark, data_dir)
    legs = cat.table("call_legs", (F.col("peripheral_call_type") == rules.CALL_TYPE_MANUAL_OUT)
                               & _in_period("date_time", begin, end))
    legs = scope_agents(legs, cat.agents, teams)
    digits = F.rtrim("digits_dialed")
    begin_ts = add_seconds("date_time", -F.col("duration"))
    logins = cat.agents.select(F.col("agent_id").alias("_a"), F.col("login_name").alias("agent_login"))
    out = legs.join(logins, legs["agent_id"] == logins["_a"], "left")
    return out.select(
        "recovery_key", "agent_id", "agent_login",
        F.expr("left(rtrim(digits_dialed), greatest(length(rtrim(digits_dialed)) - 10, 0))").alias("prefix"),
        F.right(digits, F.lit(10)).alias("number"),
        begin_ts.alias("begin_ts"),
        add_seconds(begin_ts, F.col("delay_time")).alias("connect_ts"),
        add_seconds("date_time", -F.col("work_time")).alias("disconnect_ts"),
        "talk_time")


MANUAL_OUTBOUND_CALLS_SQL = """
WITH l AS (SELECT DISTINCT * FROM call_legs WHERE peripheral_call_type = 9
           AND date_time >= TIMESTAMP '2025-03-01' AND date_time < TIMESTAMP '2025-04-01')
SELECT l.recovery_key, l.agent_id, a.login_name AS agent_login,
  left(rtrim(digits_dialed), greatest(length(rtrim(digits_dialed)) - 10, 0)) AS prefix,
  right(rtrim(digits_dialed), 10) AS number,
  date_time - to_seconds(duration) AS begin_ts,
  date_time - to_seconds(duration) + to_seconds(delay_time) AS connect_ts,
  date_time - to_seconds(work_time) AS disconnect_ts,
  talk_time
FROM l LEFT JOIN agents a ON a.agent_id = l.agent_id
"""


def manual_talk_thresholds(spark: SparkSession, data_dir: str,
                           begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    """Per agent: manual calls with talk of at least 1 s and 5 s, and talk of the former."""
    cat = Catalog(spark, data_dir)
    legs = cat.table("call_legs", (F.col("peripheral_call_type") == rules.CALL_TYPE_MANUAL_OUT)
                               & _in_period("date_time", begin, end))
    t = F.col("talk_time")
    agg = legs.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(t >= 1).alias("calls_1s"),
        F.count_if(t >= 5).alias("calls_5s"),
        F.coalesce(F.sum(F.when(t >= 1, t)), F.lit(0).cast("bigint")).alias("talk_1s"))
    return agg.withColumn("avg_talk", int_div(F.col("talk_1s"), F.col("calls_1s")))


MANUAL_TALK_THRESHOLDS_SQL = """
WITH l AS (SELECT DISTINCT * FROM call_legs WHERE peripheral_call_type = 9
           AND date_time >= TIMESTAMP '2025-03-01' AND date_time < TIMESTAMP '2025-04-01')
SELECT agent_id, count(*) AS calls,
  count(*) FILTER (WHERE talk_time >= 1) AS calls_1s,
  count(*) FILTER (WHERE talk_time >= 5) AS calls_5s,
  coalesce(sum(talk_time) FILTER (WHERE talk_time >= 1), 0) AS talk_1s,
  CASE WHEN count(*) FILTER (WHERE talk_time >= 1) = 0 THEN 0
       ELSE coalesce(sum(talk_time) FILTER (WHERE talk_time >= 1), 0)
            // count(*) FILTER (WHERE talk_time >= 1) END AS avg_talk
FROM l GROUP BY agent_id
"""


def rollup_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per call, dialed number and caller: span, lowest call type, longest leg."""
    cat = Catalog(spark, data_dir)
    return lg.rollup_calls(cat.call_legs)


ROLLUP_CALLS_SQL = """
WITH l AS (SELECT DISTINCT * FROM call_legs)
SELECT coalesce(digits_dialed, dnis) AS dn, ani, router_call_key_day, router_call_key,
  min(date_time - to_seconds(duration)) AS first_start, max(date_time) AS last_end,
  min(call_type_id) AS call_type_id, max(duration) AS full_duration, count(*) AS legs
FROM l GROUP BY 1, 2, 3, 4
"""


def next_agent_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leg with the next leg of its call that reached an agent."""
    cat = Catalog(spark, data_dir)
    legs = cat.call_legs.select("recovery_key", *lg.CALL_KEY, "date_time", "agent_id", "skill_id")
    return lg.next_agent_leg(legs).select(
        F.col("recovery_key").alias("leg_key"), "next_leg_key", "next_end", "next_skill_id", "next_agent_id")


NEXT_AGENT_LEG_SQL = """
WITH l AS (SELECT DISTINCT * FROM call_legs),
n AS (SELECT a.recovery_key, (SELECT min(b.date_time) FROM l b
        WHERE b.router_call_key_day = a.router_call_key_day AND b.router_call_key = a.router_call_key
          AND b.agent_id IS NOT NULL AND b.date_time > a.date_time) AS next_end,
        a.router_call_key_day, a.router_call_key
      FROM l a)
SELECT n.recovery_key AS leg_key, c.recovery_key AS next_leg_key, c.date_time AS next_end,
       c.skill_id AS next_skill_id, c.agent_id AS next_agent_id
FROM n LEFT JOIN l c ON c.router_call_key_day = n.router_call_key_day
   AND c.router_call_key = n.router_call_key AND c.agent_id IS NOT NULL AND c.date_time = n.next_end
"""


def attach_route_to_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent leg with the routing decision(s) that delivered it."""
    cat = Catalog(spark, data_dir)
    legs = cat.table("call_legs", F.col("agent_id").isNotNull()).select(
        "recovery_key", *lg.CALL_KEY, "date_time", "instrument_port",
        "ring_time", "talk_time", "hold_time", "work_time")
    return lg.attach_route_to_leg(legs, cat.route_calls).select(
        F.col("recovery_key").alias("leg_key"), "route_key", "router_queue_time", "route_time")


ATTACH_ROUTE_TO_LEG_SQL = """
WITH l AS (SELECT DISTINCT * FROM call_legs WHERE agent_id IS NOT NULL),
r AS (SELECT DISTINCT * FROM route_calls)
SELECT l.recovery_key AS leg_key, r.recovery_key AS route_key, r.router_queue_time,
       r.date_time AS route_time
FROM l LEFT JOIN r ON r.router_call_key_day = l.router_call_key_day
  AND r.router_call_key = l.router_call_key AND r.label = CAST(l.instrument_port AS VARCHAR)
  AND r.date_time >= l.date_time - to_seconds(coalesce(l.ring_time,0) + coalesce(l.talk_time,0)
                                               + coalesce(l.hold_time,0) + coalesce(l.work_time,0) + 1)
  AND r.date_time < l.date_time
"""


def transfer_source_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call and arrival skill, the skill of the latest earlier transferred leg."""
    cat = Catalog(spark, data_dir)
    legs = cat.call_legs.select(*lg.CALL_KEY, "date_time", "skill_id", "call_disposition")
    return lg.transfer_source_skill(legs)


TRANSFER_SOURCE_SKILL_SQL = """
WITH l AS (SELECT DISTINCT * FROM call_legs),
t AS (SELECT router_call_key_day, router_call_key, skill_id AS target_skill_id, max(date_time) AS last_t
      FROM l WHERE skill_id IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT t.router_call_key_day, t.router_call_key, t.target_skill_id, x.skill_id AS source_skill_id,
             x.date_time AS source_end
      FROM t JOIN l x ON x.router_call_key_day = t.router_call_key_day AND x.router_call_key = t.router_call_key
       AND x.call_disposition IN (28, 29) AND x.skill_id IS NOT NULL AND x.date_time < t.last_t)
SELECT DISTINCT router_call_key_day, router_call_key, target_skill_id, source_skill_id, source_end
FROM s WHERE source_end = (SELECT max(s2.source_end) FROM s s2
   WHERE s2.router_call_key_day = s.router_call_key_day AND s2.router_call_key = s.router_call_key
     AND s2.target_skill_id = s.target_skill_id)
"""


def approx_daily_callers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct callers per day and dialed number, with exact leg counts.

    Distinct callers use HyperLogLog++ sketches (relative standard deviation
    ``rsd``), merged across partitions, so memory per group stays fixed no
    matter how many callers the hotline receives.
    """
    legs = Catalog(spark, data_dir).raw("call_legs")
    return legs.groupBy(F.to_date("date_time").alias("day"), "dnis").agg(
        F.approx_count_distinct("ani", rsd).alias("callers"), F.count(F.lit(1)).alias("legs"))


def inbound_service_level(spark: SparkSession, data_dir: str,
                          begin=REPORT_BEGIN, end=REPORT_END, skills: list[int] | None = None) -> DataFrame:
    """Per skill: routed legs entered, handled, handled within 30 s, and talk averages."""
    cat = Catalog(spark, data_dir)
    legs = cat.table("call_legs", _in_period("date_time", begin, end) & F.col("skill_id").isNotNull())
    legs = scope_ids(legs, "skill_id", skills)
    routes = cat.raw("route_calls").select(*[F.col(k).alias(f"_r_{k}") for k in lg.CALL_KEY],
                                           "router_queue_time", "dialed_number_string").distinct()
    cond = ([legs[k] == routes[f"_r_{k}"] for k in lg.CALL_KEY]
            + [routes["dialed_number_string"] == F.coalesce(legs["digits_dialed"], legs["dnis"])])
    matched = legs.join(routes, cond)
    handled = F.coalesce(F.col("agent_id").isNotNull() & (F.col("time_to_aband") == 0), F.lit(False))
    answered_at = add_seconds("date_time", -(F.col("talk_time") + F.coalesce(F.col("work_time"), F.lit(0))))
    queued = epoch_seconds(answered_at) - epoch_seconds(add_seconds("start_utc", rules.UTC_OFFSET_HOURS * 3600))
    in_30 = handled & F.coalesce(queued < 30, F.lit(False))
    agg = matched.groupBy("skill_id").agg(
        F.count(F.lit(1)).alias("entered"), F.count_if(handled).alias("handled"),
        F.count_if(in_30).alias("handled_30s"), F.sum("talk_time").alias("talk"))
    names = lookup_names(cat.name_lookup, "skill", "_sk", "skill_name")
    return (agg.join(names, agg["skill_id"] == names["_sk"], "left")
            .select("skill_id", "skill_name", "entered", "handled", "handled_30s", "talk",
                    ratio(F.col("handled"), F.col("entered")).alias("p_handled"),
                    ratio(F.col("handled_30s"), F.col("entered")).alias("sl30"),
                    ratio(F.col("talk"), F.col("handled")).alias("avg_talk")))


INBOUND_SERVICE_LEVEL_SQL = """
WITH l AS (SELECT DISTINCT * FROM call_legs WHERE date_time >= TIMESTAMP '2025-03-01'
             AND date_time < TIMESTAMP '2025-04-01' AND skill_id IS NOT NULL),
r AS (SELECT DISTINCT router_call_key_day, router_call_key, router_queue_time, dialed_number_string FROM route_calls),
m AS (SELECT l.* FROM l JOIN r ON r.router_call_key_day = l.router_call_key_day
        AND r.router_call_key = l.router_call_key AND r.dialed_number_string = coalesce(l.digits_dialed, l.dnis)),
f AS (SELECT skill_id, talk_time,
        coalesce(agent_id IS NOT NULL AND time_to_aband = 0, false) AS handled,
        coalesce(agent_id IS NOT NULL AND time_to_aband = 0, false)
          AND coalesce(CAST(epoch(date_trunc('second', date_time - to_seconds(talk_time + coalesce(work_time, 0)))) AS BIGINT)
              - CAST(epoch(date_trunc('second', start_utc + INTERVAL 3 HOUR)) AS BIGINT) < 30, false) AS in30
      FROM m),
g AS (SELECT skill_id, count(*) AS entered, count(*) FILTER (WHERE handled) AS handled,
        count(*) FILTER (WHERE in30) AS handled_30s, sum(talk_time) AS talk FROM f GROUP BY skill_id)
SELECT g.skill_id, n.name AS skill_name, entered, handled, handled_30s, talk,
  handled * 1.0 / entered AS p_handled, handled_30s * 1.0 / entered AS sl30,
  CASE WHEN handled = 0 THEN 0 ELSE coalesce(talk * 1.0 / handled, 0) END AS avg_talk
FROM g LEFT JOIN name_lookup n ON n.kind = 'skill' AND n.code = g.skill_id
"""


def outbound_legs_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound legs assigned to the agent-skill counter slot they ended in."""
    cat = Catalog(spark, data_dir)
    legs = cat.table("call_legs", lg.is_outbound() & F.col("agent_id").isNotNull()
                               & F.col("skill_id").isNotNull()).select(
        "agent_id", "skill_id", floor_to_seconds("date_time", rules.SLOT_SECONDS).alias("slot"), "talk_time")
    slots = cat.agent_skill_intervals.select(
        F.col("agent_id").alias("_a"), F.col("skill_id").alias("_s"), F.col("date_time").alias("_slot"),
        "agent_out_calls_time")
    joined = legs.join(slots, (legs["agent_id"] == slots["_a"]) & (legs["skill_id"] == slots["_s"])
                       & (legs["slot"] == slots["_slot"]))
    success = F.coalesce((F.col("talk_time") != 0) & (F.col("agent_out_calls_time") > 0), F.lit(False))
    return joined.groupBy("agent_id", "skill_id", "slot").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(success).alias("successes"),
        F.coalesce(F.sum(F.when(success, F.col("talk_time"))), F.lit(0).cast("bigint")).alias("talk"))


OUTBOUND_LEGS_BY_SLOT_SQL = """
WITH l AS (SELECT DISTINCT * FROM call_legs),
o AS (SELECT agent_id, skill_id, talk_time,
        TIMESTAMP '1970-01-01' + to_seconds(CAST(epoch(date_trunc('second', date_time)) AS BIGINT)
                     - CAST(epoch(date_trunc('second', date_time)) AS BIGINT) % 900) AS slot
      FROM l WHERE (peripheral_call_type = 9 OR (peripheral_call_type = 10 AND length(digits_dialed) >= 10))
        AND agent_id IS NOT NULL AND skill_id IS NOT NULL),
s AS (SELECT DISTINCT * FROM agent_skill_intervals),
j AS (SELECT o.*, s.agent_out_calls_time,
        coalesce(o.talk_time <> 0 AND s.agent_out_calls_time > 0, false) AS succ
      FROM o JOIN s ON s.agent_id = o.agent_id AND s.skill_id = o.skill_id AND s.date_time = o.slot)
SELECT agent_id, skill_id, slot, count(*) AS attempts, count(*) FILTER (WHERE succ) AS successes,
  coalesce(sum(talk_time) FILTER (WHERE succ), 0) AS talk
FROM j GROUP BY 1, 2, 3
"""
