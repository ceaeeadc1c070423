"""Agent timeline reports: whole not-ready spells and the per-agent event timeline."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.functions.columns import parse_ts, ts_lit
from callgrid.operators import timeline
from callgrid.operators.dialer import lookup_names
from callgrid.operators.legs import leg_start
from callgrid.plans import REPORT_BEGIN, REPORT_END, in_range, legs_ended_since
from callgrid.sources.not_ready_spells import NotReadySpells
from callgrid.sources.tables import Catalog


def stitch_not_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole not-ready spells rebuilt from their quarter-hour pieces, with each spell's true start."""
    return timeline.stitch_not_ready(Catalog(spark, data_dir).agent_events)


def scope_agents(agents: DataFrame, teams: list[int] | None = None,
                 agent_ids: list[int] | None = None) -> DataFrame:
    """Agents of the chosen teams and ids; an empty or missing list means all."""
    if teams:
        agents = agents.where(F.col("team_id").isin(list(teams)))
    if agent_ids:
        agents = agents.where(F.col("agent_id").isin(list(agent_ids)))
    return agents


def activity_timeline(events: DataFrame, legs: DataFrame, agents: DataFrame, name_lookup: DataFrame,
                      begin: datetime, end: datetime, teams: list[int] | None = None,
                      agent_ids: list[int] | None = None, spells: DataFrame | None = None) -> DataFrame:
    """Per-agent timeline of state changes and calls in [begin, end).

    Logins and logouts at their stamp; each whole not-ready spell that starts in
    the period, though it may end later; READY where a spell ends in the period and
    nothing else happens; a start and an end row for each agent leg starting in
    [begin, end].  Spells are rebuilt from ``events``, unless given.  ``sort_order``
    ranks rows that share a second (login, call start, call end, not-ready,
    ready, logout).
    """
    scope = scope_agents(agents, teams, agent_ids)
    members = scope.select("agent_id")
    ev = (events.where((F.col("date_time") >= ts_lit(begin)) & (F.col("date_time") < ts_lit(end)))
          .join(members, "agent_id", "left_semi"))
    whole = (timeline.stitch_not_ready(events) if spells is None else spells).join(members, "agent_id", "left_semi")
    touching = whole.where((F.col("spell_end") >= ts_lit(begin)) & (F.col("spell_start") < ts_lit(end)))
    states = timeline.state_events(ev, touching)
    ready = timeline.infer_ready(states).where(in_range("ts", begin, end))
    states = states.where(in_range("ts", begin, end))
    reasons = lookup_names(name_lookup, "reason", "_rc", "_reason_text")
    state_rows = (states.join(reasons, states["reason_code"] == reasons["_rc"], "left")
                  .select("agent_id", "ts", "event",
                          F.when(F.coalesce(F.col("reason_code"), F.lit(0)) == 0, F.lit(""))
                          .otherwise(F.col("_reason_text")).alias("detail")))
    ready_rows = ready.select("agent_id", "ts", "event", F.lit("").alias("detail"))
    start = leg_start()
    pushable = (F.col("date_time") >= ts_lit(begin)) | (F.col("duration") < 0)
    call_legs = (legs.where(F.col("agent_id").isNotNull() & pushable
                            & (start >= ts_lit(begin)) & (start <= ts_lit(end)))
                 .join(members, "agent_id", "left_semi"))
    rows = state_rows.unionByName(ready_rows).unionByName(timeline.call_events(call_legs))
    teams_dict = lookup_names(name_lookup, "team", "_tm", "team")
    people = scope.select(F.col("agent_id").alias("_ag"), F.col("enterprise_name").alias("agent"),
                          F.col("team_id").alias("_team"))
    out = (rows.join(people, rows["agent_id"] == people["_ag"], "left")
           .join(teams_dict, F.col("_team") == teams_dict["_tm"], "left"))
    return out.select("team", "agent", "agent_id", "ts", "event", "detail",
                      timeline.event_order("event").alias("sort_order"))


def agent_activity_timeline(spark: SparkSession, data_dir: str, begin=REPORT_BEGIN, end=REPORT_END,
                            teams: list[int] | None = None,
                            agent_ids: list[int] | None = None, spells: NotReadySpells | None = None) -> DataFrame:
    """Per-agent timeline of logins, logouts, whole not-ready spells, READY moments and calls.

    Stored ``spells`` are whole whatever their length.  Without them, spells are rebuilt from
    the period's events and those of a day before and after it.
    """
    cat = Catalog(spark, data_dir)
    b, e = parse_ts(begin), parse_ts(end)
    near = (in_range("date_time", b, e) & (F.col("event") != rules.EVENT_NOT_READY) if spells
            else in_range("date_time", b - timedelta(days=1), e + timedelta(days=1)))
    return activity_timeline(cat.table("agent_events", near),
                             cat.table("call_legs", legs_ended_since(b)), cat.agents, cat.name_lookup,
                             b, e, teams, agent_ids, spells.spells_touching(b, e) if spells else None)


STITCH_NOT_READY_SQL = """
WITH nr AS (SELECT agent_id, login_date_time, reason_code, date_time, duration,
              CAST(epoch(date_trunc('second', date_time)) AS BIGINT) AS end_s
            FROM (SELECT DISTINCT * FROM agent_events) WHERE event = 3),
w AS (SELECT *, lag(end_s) OVER o AS prev_end, lag(date_time) OVER o AS prev_dt,
        lag(reason_code) OVER o AS prev_reason, row_number() OVER o AS rn
      FROM nr WINDOW o AS (PARTITION BY agent_id, login_date_time
                           ORDER BY date_time, duration, reason_code NULLS FIRST)),
f AS (SELECT *, CASE WHEN rn > 1 AND minute(prev_dt) % 15 = 0 AND second(prev_dt) = 0
                      AND prev_reason IS NOT DISTINCT FROM reason_code
                      AND abs(end_s - duration - prev_end) <= 1 THEN 0 ELSE 1 END AS new_spell
      FROM w),
s AS (SELECT *, sum(new_spell) OVER (PARTITION BY agent_id, login_date_time
                                     ORDER BY date_time, duration, reason_code NULLS FIRST
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
      FROM f)
SELECT agent_id, login_date_time, max(reason_code) AS reason_code,
       max(date_time) - to_seconds(sum(duration)) AS spell_start, max(date_time) AS spell_end,
       sum(duration) AS seconds, count(*) AS pieces
FROM s GROUP BY agent_id, login_date_time, spell
"""


def _timeline_sql() -> str:
    order = " ".join(f"WHEN '{k}' THEN {v}" for k, v in timeline.EVENT_ORDER.items())
    stitched = STITCH_NOT_READY_SQL.replace(
        "FROM (SELECT DISTINCT * FROM agent_events) WHERE event = 3", "FROM ev WHERE event = 3")
    return f"""
WITH ev AS (SELECT * FROM (SELECT DISTINCT * FROM agent_events)
            WHERE date_time >= TIMESTAMP '2025-03-01' - INTERVAL 1 DAY AND date_time < TIMESTAMP '2025-04-01' + INTERVAL 1 DAY
              AND agent_id IN (SELECT agent_id FROM agents)),
spells AS (SELECT * FROM ({stitched.strip()}) x
           WHERE spell_end >= TIMESTAMP '2025-03-01' AND spell_start < TIMESTAMP '2025-04-01'),
states AS (SELECT agent_id, date_trunc('second', date_time) AS ts, date_time AS closes_at,
             CASE event WHEN 1 THEN 'LOGIN' ELSE 'LOGOUT' END AS event, reason_code
           FROM ev WHERE event IN (1, 2) AND date_time >= TIMESTAMP '2025-03-01' AND date_time < TIMESTAMP '2025-04-01'
           UNION ALL
           SELECT agent_id, date_trunc('second', spell_start), spell_end, 'NOT_READY', reason_code FROM spells),
ready AS (SELECT c.agent_id, date_trunc('second', c.closes_at) AS ts FROM states c
          WHERE c.event = 'NOT_READY' AND NOT EXISTS (
            SELECT 1 FROM states o WHERE o.agent_id = c.agent_id AND o.closes_at = c.closes_at
              AND (o.event <> 'NOT_READY' OR o.reason_code IS DISTINCT FROM c.reason_code))),
ready_kept AS (SELECT r.* FROM ready r WHERE NOT EXISTS (
                 SELECT 1 FROM states o WHERE o.agent_id = r.agent_id
                   AND (o.ts = r.ts OR o.ts + INTERVAL 1 SECOND = r.ts))),
legs AS (SELECT * FROM (SELECT DISTINCT * FROM call_legs)
         WHERE agent_id IS NOT NULL AND agent_id IN (SELECT agent_id FROM agents)
           AND date_time - to_seconds(duration) >= TIMESTAMP '2025-03-01'
           AND date_time - to_seconds(duration) <= TIMESTAMP '2025-04-01'),
calls AS (SELECT agent_id, date_trunc('second', date_time - to_seconds(duration)) AS ts,
            CASE peripheral_call_type WHEN 9 THEN 'CALLOUT' WHEN 2 THEN 'CALLIN' ELSE 'CALLOTHER' END AS event,
            CASE peripheral_call_type WHEN 9 THEN digits_dialed WHEN 2 THEN ani
                 ELSE digits_dialed || '/' || ani END AS detail
          FROM legs
          UNION ALL
          SELECT agent_id, date_trunc('second', date_time - to_seconds(coalesce(work_time, 0))), 'CALLEND',
            CASE peripheral_call_type WHEN 9 THEN digits_dialed WHEN 2 THEN ani
                 ELSE digits_dialed || '/' || ani END
          FROM legs),
rows AS (SELECT s.agent_id, s.ts, s.event,
           CASE WHEN coalesce(s.reason_code, 0) = 0 THEN '' ELSE rn.name END AS detail
         FROM states s LEFT JOIN name_lookup rn ON rn.kind = 'reason' AND rn.code = s.reason_code
         WHERE s.ts >= TIMESTAMP '2025-03-01'
         UNION ALL SELECT agent_id, ts, 'READY', '' FROM ready_kept
         WHERE ts >= TIMESTAMP '2025-03-01' AND ts < TIMESTAMP '2025-04-01'
         UNION ALL SELECT agent_id, ts, event, detail FROM calls)
SELECT tm.name AS team, g.enterprise_name AS agent, r.agent_id, r.ts, r.event, r.detail,
  CASE r.event {order} END AS sort_order
FROM rows r LEFT JOIN agents g ON g.agent_id = r.agent_id
LEFT JOIN name_lookup tm ON tm.kind = 'team' AND tm.code = g.team_id
"""


AGENT_ACTIVITY_TIMELINE_SQL = _timeline_sql()
