"""Agent reports: sessions, state time, interval-counter KPIs and live state.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.columns import parse_ts, trunc_ts, ts_lit
from callgrid.operators import agent_time, counters, states
from callgrid.operators.dialer import lookup_names
from callgrid.plans import REPORT_BEGIN, REPORT_END, scope_agents, scope_ids
from callgrid.sources.tables import Catalog


def _in_period(c: str, begin, end):
    return (F.col(c) >= ts_lit(parse_ts(begin))) & (F.col(c) < ts_lit(parse_ts(end)))


def open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins not followed by any later logout of the same agent."""
    return agent_time.open_sessions(Catalog(spark, data_dir).agent_events)


OPEN_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM agent_events)
SELECT DISTINCT agent_id, date_time AS login_ts FROM e a
WHERE event = 1 AND NOT EXISTS (SELECT 1 FROM e b WHERE b.event = 2 AND b.agent_id = a.agent_id
                                 AND b.date_time > a.date_time)
"""


def accrue_open_sessions(spark: SparkSession, data_dir: str, as_of=REPORT_END) -> DataFrame:
    """Logged-on seconds per agent and day, open sessions counted up to the run time."""
    return agent_time.accrue_open_sessions(Catalog(spark, data_dir).agent_events, parse_ts(as_of))


ACCRUE_OPEN_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM agent_events),
o AS (SELECT DISTINCT agent_id, date_time AS login_ts FROM e a
      WHERE event = 1 AND NOT EXISTS (SELECT 1 FROM e b WHERE b.event = 2 AND b.agent_id = a.agent_id
                                       AND b.date_time > a.date_time)),
s AS (SELECT agent_id, CAST(epoch(date_trunc('second', date_time)) AS BIGINT) - duration AS s0,
             CAST(epoch(date_trunc('second', date_time)) AS BIGINT) AS s1
      FROM e WHERE event = 2
      UNION ALL
      SELECT agent_id, CAST(epoch(date_trunc('second', login_ts)) AS BIGINT),
             greatest(CAST(epoch(TIMESTAMP '2025-04-01') AS BIGINT), CAST(epoch(date_trunc('second', login_ts)) AS BIGINT))
      FROM o),
d AS (SELECT agent_id, s0, s1, unnest(range(least(s0, s1) - (least(s0, s1) % 86400), s1 - (s1 % 86400) + 1, 86400)) AS b FROM s)
SELECT agent_id, CAST(TIMESTAMP '1970-01-01' + to_seconds(b) AS DATE) AS day,
       sum(least(s1, b + 86400) - greatest(least(s0, s1), b)) AS logged_on
FROM d GROUP BY 1, 2
"""


def daily_login_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First login and last logout per agent and day."""
    return agent_time.daily_login_bounds(Catalog(spark, data_dir).agent_events)


DAILY_LOGIN_BOUNDS_SQL = """
WITH e AS (SELECT DISTINCT * FROM agent_events)
SELECT agent_id, CAST(date_time AS DATE) AS day,
  min(CASE WHEN event = 1 THEN date_time END) AS first_login,
  max(CASE WHEN event = 2 THEN login_date_time + to_seconds(duration) END) AS last_logout
FROM e GROUP BY 1, 2
"""


def reason_time_totals(spark: SparkSession, data_dir: str,
                       begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    """Unclipped seconds and event count per agent and reason code over the period."""
    events = Catalog(spark, data_dir).agent_events.where(_in_period("date_time", begin, end))
    return agent_time.reason_time_totals(events)


REASON_TIME_TOTALS_SQL = """
WITH e AS (SELECT DISTINCT * FROM agent_events
           WHERE date_time >= TIMESTAMP '2025-03-01' AND date_time < TIMESTAMP '2025-04-01')
SELECT agent_id, reason_code, sum(duration) AS seconds, count(*) AS events FROM e GROUP BY 1, 2
"""


def allocate_state_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-ready seconds per agent, hour and reason, fragments clipped to hours."""
    return agent_time.allocate_state_time(Catalog(spark, data_dir).agent_events)


ALLOCATE_STATE_TIME_SQL = """
WITH e AS (SELECT DISTINCT * FROM agent_events WHERE event = 3),
f AS (SELECT agent_id, reason_code, CAST(epoch(date_trunc('second', date_time)) AS BIGINT) AS s1, duration FROM e),
g AS (SELECT agent_id, reason_code, least(s1 - duration, s1) AS s0, s1 FROM f),
d AS (SELECT *, unnest(range(s0 - (s0 % 3600), s1 - (s1 % 3600) + 1, 3600)) AS b FROM g)
SELECT agent_id, TIMESTAMP '1970-01-01' + to_seconds(b) AS hour_start, reason_code,
       sum(least(s1, b + 3600) - greatest(s0, b)) AS seconds
FROM d GROUP BY 1, 2, 3
"""


def agent_time_budget(spark: SparkSession, data_dir: str,
                      begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    """Per agent: logged-on, ready, not-ready and busy seconds from interval counters."""
    slots = Catalog(spark, data_dir).agent_skill_intervals.where(_in_period("date_time", begin, end))
    return counters.agent_time_budget(slots)


AGENT_TIME_BUDGET_SQL = """
WITH s AS (SELECT DISTINCT * FROM agent_skill_intervals
           WHERE date_time >= TIMESTAMP '2025-03-01' AND date_time < TIMESTAMP '2025-04-01'),
p AS (SELECT agent_id, date_time, max(coalesce(logged_on_time, 0)) lo, max(coalesce(avail_time, 0)) rd,
             max(coalesce(not_ready_time, 0)) nr FROM s GROUP BY 1, 2),
a AS (SELECT agent_id, sum(lo) AS logged_on, sum(rd) AS ready, sum(nr) AS not_ready FROM p GROUP BY 1)
SELECT agent_id, logged_on, ready, not_ready, logged_on - ready - not_ready AS busy,
  CASE WHEN logged_on = 0 THEN 0 ELSE not_ready * 1.0 / logged_on END AS not_ready_share
FROM a
"""


def handling_kpis(spark: SparkSession, data_dir: str,
                  begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    """Per agent and skill: handled calls, handle time, occupancy and utilization."""
    slots = Catalog(spark, data_dir).agent_skill_intervals.where(_in_period("date_time", begin, end))
    return counters.handling_kpis(slots, ["agent_id", "skill_id"])


HANDLING_KPIS_SQL = """
WITH s AS (SELECT DISTINCT * FROM agent_skill_intervals
           WHERE date_time >= TIMESTAMP '2025-03-01' AND date_time < TIMESTAMP '2025-04-01'),
a AS (SELECT agent_id, skill_id,
        sum(coalesce(calls_handled, 0)) AS handled, sum(coalesce(handled_calls_time, 0)) AS hct,
        sum(coalesce(avail_time,0)) + sum(coalesce(hold_time,0)) + sum(coalesce(reserved_state_time,0))
        + sum(coalesce(work_ready_time,0)) + sum(coalesce(work_not_ready_time,0))
        + sum(coalesce(talk_in_time,0)) + sum(coalesce(talk_out_time,0)) + sum(coalesce(talk_other_time,0))
        + sum(coalesce(talk_auto_out_time,0)) + sum(coalesce(talk_preview_time,0))
        + sum(coalesce(talk_reserve_time,0)) AS busy,
        sum(coalesce(logged_on_time, 0)) AS lo, sum(coalesce(not_ready_time, 0)) AS nr
      FROM s GROUP BY 1, 2)
SELECT agent_id, skill_id, handled,
  CASE WHEN handled = 0 THEN 0 ELSE hct // handled END AS aht,
  CASE WHEN busy = 0 THEN NULL ELSE hct * 1.0 / busy END AS occ,
  CASE WHEN lo = 0 THEN NULL ELSE (lo - nr) * 1.0 / lo END AS utz
FROM a
"""


def skill_interval_kpis(spark: SparkSession, data_dir: str,
                        begin=REPORT_BEGIN, end=REPORT_END, skills: list[int] | None = None,
                        grain: str = "hour") -> DataFrame:
    """Queue KPIs per skill from the 15-minute skill counters, per ``slot``, ``hour``, ``day`` or whole ``period``."""
    starts = {"slot": F.col("date_time"), "hour": trunc_ts("hour", "date_time"), "day": trunc_ts("day", "date_time"),
              "period": ts_lit(parse_ts(begin))}
    cat = Catalog(spark, data_dir)
    slots = scope_ids(cat.skill_intervals.where(_in_period("date_time", begin, end)), "skill_id", skills).withColumn(
        "period_start", starts[grain])
    kpis = counters.queue_kpis(slots, ["period_start", "skill_id"])
    names = lookup_names(cat.name_lookup, "skill", "_sk", "skill_name")
    out = kpis.join(names, kpis["skill_id"] == names["_sk"], "left")
    return out.select("period_start", "skill_id", "skill_name", "offered", "answered", "handled",
                      "abandons", "answer_speed", "abandon_wait", "sl30", "lcr", "aht", "peak_queued")


SKILL_INTERVAL_KPIS_SQL = """
WITH s AS (SELECT DISTINCT * FROM skill_intervals
           WHERE date_time >= TIMESTAMP '2025-03-01' AND date_time < TIMESTAMP '2025-04-01'),
a AS (SELECT date_trunc('hour', date_time) AS period_start, skill_id,
        sum(coalesce(calls_answered,0)) AS answered, sum(coalesce(calls_handled,0)) AS handled,
        sum(coalesce(router_calls_aband_q,0)) + sum(coalesce(router_calls_aband_to_agent,0)) AS abandons,
        sum(coalesce(service_level_calls,0)) AS slc, sum(coalesce(answer_wait_time,0)) AS awt,
        sum(coalesce(abandon_ring_time,0)) + sum(coalesce(router_delay_q_aband_time,0)) AS abt,
        sum(coalesce(handled_calls_time,0)) + sum(coalesce(reserved_state_time,0)) AS ht,
        max(router_max_calls_queued) AS peak_queued
      FROM s GROUP BY 1, 2)
SELECT period_start, skill_id, n.name AS skill_name, answered + abandons AS offered, answered, handled,
  abandons,
  awt // CASE WHEN answered = 0 THEN 1 ELSE answered END AS answer_speed,
  abt // CASE WHEN abandons = 0 THEN 1 ELSE abandons END AS abandon_wait,
  slc * 1.0 / CASE WHEN answered + abandons = 0 THEN 1 ELSE answered + abandons END AS sl30,
  abandons * 1.0 / CASE WHEN answered + abandons = 0 THEN 1 ELSE answered + abandons END AS lcr,
  ht * 1.0 / CASE WHEN handled = 0 THEN 1 ELSE handled END AS aht,
  peak_queued
FROM a LEFT JOIN name_lookup n ON n.kind = 'skill' AND n.code = a.skill_id
"""


def agent_state_snapshot(spark: SparkSession, data_dir: str, teams: list[int] | None = None,
                         agent_ids: list[int] | None = None) -> DataFrame:
    """Current state of every agent in every skill, decoded and named."""
    cat = Catalog(spark, data_dir)
    changes = scope_agents(cat.raw("agent_states"), cat.agents, teams, agent_ids)  # repeats cannot change a latest row
    return states.name_states(states.latest_state(changes), cat.agents, cat.name_lookup)


def _state_names_sql() -> str:
    from callgrid.functions.rules import AGENT_STATES
    return " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(AGENT_STATES))


AGENT_STATE_SNAPSHOT_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM agent_states),
r AS (SELECT *, row_number() OVER (PARTITION BY agent_id, skill_id
        ORDER BY date_time DESC, agent_state DESC, reason_code DESC NULLS LAST) AS rn FROM s)
SELECT r.agent_id, r.skill_id, r.date_time AS state_time, r.agent_state,
  CASE r.agent_state {_state_names_sql()} END AS state_name,
  r.reason_code,
  CASE WHEN r.reason_code = 0 THEN '' ELSE rc.name END AS reason_text,
  a.first_name || ' ' || a.last_name AS agent_name,
  rtrim(sk.name) AS skill_name
FROM r
LEFT JOIN name_lookup rc ON rc.kind = 'reason' AND rc.code = r.reason_code
LEFT JOIN agents a ON a.agent_id = r.agent_id
LEFT JOIN name_lookup sk ON sk.kind = 'skill' AND sk.code = r.skill_id
WHERE rn = 1
"""
