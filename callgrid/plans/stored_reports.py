"""Jobs that keep or deliver whole tables: login sessions, traffic tables and the call register.

Each writes under the shared folder that ``spark.checkpoint.dir`` names, unless a
folder is given, and returns what it stored.  ``*_SQL`` constants state the same
rows in plain SQL over the raw tables.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.columns import add_seconds, last_chars, parse_ts, ts_lit, zero
from callgrid.plans import REPORT_BEGIN, REPORT_END, in_range
from callgrid.plans.timeline_reports import STITCH_NOT_READY_SQL
from callgrid.session import scratch_path
from callgrid.sources.agent_sessions import AgentSessions, describe_sessions
from callgrid.sources.export import export_in_order
from callgrid.sources.files import staged
from callgrid.sources.not_ready_spells import NotReadySpells
from callgrid.sources.tables import Catalog


def _folder(spark: SparkSession, folder: str | None, job: str) -> str:
    return folder or scratch_path(spark, job, uuid4().hex)


# --- Login sessions and not-ready spells --------------------------------------

def _add_days(catalog: Catalog, store: AgentSessions | NotReadySpells) -> None:
    """Take each day of the event log that ``store`` lacks into it."""
    last = store.journal.last()
    log = catalog.raw("agent_events")
    if last:
        log = log.where(F.col("date_time") >= ts_lit(parse_ts(last.position) + timedelta(days=1)))
    for r in log.select(F.to_date("date_time").alias("day")).distinct().orderBy("day").collect():  # one row a day
        store.add_day(r.day, catalog.table("agent_events", in_range("date_time", str(r.day), str(r.day + timedelta(days=1)))))


def maintain_agent_sessions(spark: SparkSession, data_dir: str, as_of: datetime | str = REPORT_END,
                            folder: str | None = None) -> DataFrame:
    """Take in each day of the event log that the stored sessions lack, and describe all sessions as of ``as_of``."""
    catalog, store = Catalog(spark, data_dir), AgentSessions(spark, _folder(spark, folder, "agent_sessions"))
    _add_days(catalog, store)
    return describe_sessions(store.sessions(), catalog.table("agent_intervals"), parse_ts(as_of))


MAINTAIN_AGENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM agent_events),
s AS (SELECT agent_id, login_date_time, max(date_time) FILTER (event = 2) AS logout_at,
             CAST(coalesce(sum(duration) FILTER (event = 3), 0) AS BIGINT) AS not_ready_seconds
      FROM e GROUP BY 1, 2),
t AS (SELECT s.*, CASE WHEN logout_at IS NOT NULL THEN 'closed'
                       WHEN EXISTS (SELECT 1 FROM e WHERE e.agent_id = s.agent_id AND event = 2 AND date_time > s.login_date_time)
                       THEN 'lost' ELSE 'open' END AS status FROM s),
b AS (SELECT *, CAST(epoch(date_trunc('second', login_date_time)) AS BIGINT) AS a,
             CASE WHEN status <> 'lost' THEN CAST(epoch(date_trunc('second', coalesce(logout_at, TIMESTAMP '2025-04-01'))) AS BIGINT) END AS z
      FROM t),
c AS (SELECT *, make_timestamp(a // 900 * 900 * 1000000) AS slot_from, make_timestamp((z + 899) // 900 * 900 * 1000000) AS slot_to FROM b)
SELECT agent_id, login_date_time, status, logout_at, greatest(z - a, 0) * (z - z + 1) AS logged_seconds, not_ready_seconds, slot_from, slot_to,
       CASE WHEN status <> 'lost' THEN CAST(coalesce((SELECT sum(avail_time) FROM (SELECT DISTINCT * FROM agent_intervals) i
            WHERE i.agent_id = c.agent_id AND i.date_time >= slot_from AND i.date_time < slot_to), 0) AS BIGINT) END AS ready_seconds
FROM c
"""


def maintain_not_ready_spells(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Take in each day of the event log that the stored not-ready spells lack, and return all spells."""
    store = NotReadySpells(spark, _folder(spark, folder, "not_ready_spells"))
    _add_days(Catalog(spark, data_dir), store)
    return store.spells()


MAINTAIN_NOT_READY_SPELLS_SQL = STITCH_NOT_READY_SQL


# --- Traffic tables -----------------------------------------------------------

def build_traffic_mart(spark: SparkSession, data_dir: str, begin: datetime | str = REPORT_BEGIN, end: datetime | str = REPORT_END,
                       folder: str | None = None) -> DataFrame:
    """Legs, answered legs, callers and talk time by agent, skill, dialed number and day.

    The period's legs are read once into a staged slice, which all four tables are
    made from and which is removed afterwards.  Callers are told apart by the last ten
    characters of their number; null, empty and all-zero numbers are none.
    """
    folder = _folder(spark, folder, "traffic")
    caller = F.when(~F.col("ani").rlike("^0*$"), last_chars("ani"))
    legs = Catalog(spark, data_dir).table("call_legs", in_range("date_time", begin, end)).select(
        F.col("agent_id").cast("string").alias("agent"), F.col("skill_id").cast("string").alias("skill"), F.col("dnis").alias("number"),
        F.to_date("date_time").cast("string").alias("day"), caller.alias("caller"), zero("talk_time").alias("talk_time"),
        F.coalesce(F.col("agent_id").isNotNull() & (F.col("talk_time") > 0), F.lit(False)).cast("int").alias("answered"))
    with staged(legs) as slice_:
        for summary in ("agent", "skill", "number", "day"):
            (slice_.groupBy(F.col(summary).alias("item"))
             .agg(F.count("*").alias("legs"), F.sum("answered").alias("answered"), F.countDistinct("caller").alias("callers"),
                  F.sum("talk_time").alias("talk_seconds"))
             .write.parquet(f"{folder}/summary={summary}"))
    stored = "item string, legs bigint, answered bigint, callers bigint, talk_seconds bigint, summary string"
    return spark.read.schema(stored).parquet(folder).select("summary", "item", "legs", "answered", "callers", "talk_seconds")


def _traffic_sql(summary: str, item: str) -> str:
    return f"""SELECT '{summary}' AS summary, {item} AS item, count(*) AS legs,
       count(*) FILTER (agent_id IS NOT NULL AND talk_time > 0) AS answered,
       count(DISTINCT right(ani, 10)) FILTER (NOT regexp_full_match(ani, '0*')) AS callers,
       CAST(coalesce(sum(talk_time), 0) AS BIGINT) AS talk_seconds FROM l GROUP BY 2"""


BUILD_TRAFFIC_MART_SQL = """
WITH l AS (SELECT DISTINCT * FROM call_legs WHERE date_time >= TIMESTAMP '2025-03-01' AND date_time < TIMESTAMP '2025-04-01')
""" + " UNION ALL ".join(_traffic_sql(*x) for x in (("agent", "CAST(agent_id AS VARCHAR)"), ("skill", "CAST(skill_id AS VARCHAR)"),
                                                   ("number", "dnis"), ("day", "CAST(CAST(date_time AS DATE) AS VARCHAR)")))


# --- Call register ------------------------------------------------------------

def export_call_register(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All call legs, numbered and written in order of team, agent and time across all files."""
    catalog, folder = Catalog(spark, data_dir), _folder(spark, folder, "call_register")
    teams = catalog.name_lookup.where("kind = 'team'").select(F.col("code").alias("team_id"), F.col("name").alias("team_name"))
    people = catalog.agents.select("agent_id", "team_id", F.col("enterprise_name").alias("agent_name")).join(teams, "team_id", "left")
    legs = catalog.call_legs.join(people, "agent_id", "left").select(
        "recovery_key", "team_name", "agent_name", "agent_id", add_seconds("date_time", -F.col("duration")).alias("call_start"))
    export_in_order(legs, folder, ["team_name", "agent_name", "agent_id", "call_start", "recovery_key"])
    return spark.read.parquet(folder)


EXPORT_CALL_REGISTER_SQL = """
WITH l AS (SELECT DISTINCT * FROM call_legs),
r AS (SELECT recovery_key, t.name AS team_name, enterprise_name AS agent_name, l.agent_id,
             date_time - to_seconds(duration) AS call_start
      FROM l LEFT JOIN agents a ON a.agent_id = l.agent_id LEFT JOIN name_lookup t ON t.kind = 'team' AND t.code = a.team_id)
SELECT row_number() OVER (ORDER BY team_name NULLS FIRST, agent_name NULLS FIRST, agent_id NULLS FIRST, call_start NULLS FIRST,
                          recovery_key NULLS FIRST) AS position, * FROM r
"""
