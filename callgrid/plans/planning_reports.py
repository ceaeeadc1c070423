"""Reports for planning: counters against the event log, lines in use, menu paths, staffing and expected calls.

``*_SQL`` constants state the same rows in plain SQL over the raw tables.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.functions.columns import epoch_seconds, from_epoch_seconds, parse_ts, trunc_ts, ts_lit, zero
from callgrid.operators.agent_time import explode_buckets
from callgrid.session import scratch_path
from callgrid.sources.tables import Catalog

QUARTER, HOUR = 900, 3_600


# --- Counters against the event log ---------------------------------------------

def reconcile_agent_time(spark: SparkSession, data_dir: str, tolerance: int = 1) -> DataFrame:
    """Quarter hours in which an agent's counters and events differ by more than ``tolerance`` seconds.

    Compared are logged-on and not-ready time.  Sessions without a logout have no
    time in the event log yet, so they appear.
    """
    catalog, none = Catalog(spark, data_dir), F.lit(0).cast("long")
    counted = catalog.agent_intervals.select("agent_id", F.col("date_time").alias("slot"), zero("logged_on_time").alias("counted_login"),
                                             none.alias("event_login"), zero("not_ready_time").alias("counted_not_ready"), none.alias("event_not_ready"))
    events = catalog.agent_events.where(F.col("event").isin(rules.EVENT_LOGOUT, rules.EVENT_NOT_READY))
    end = epoch_seconds("date_time")
    covered = explode_buckets(events.select("agent_id", "event", end.alias("_end"), "duration"), F.col("_end") - F.col("duration"),
                              F.col("_end"), QUARTER, "slot")
    of = lambda event: F.when(F.col("event") == event, F.col("seconds")).otherwise(none)
    covered = covered.select("agent_id", "slot", none, of(rules.EVENT_LOGOUT), none, of(rules.EVENT_NOT_READY))
    measures = counted.columns[2:]
    both = counted.union(covered).groupBy("agent_id", "slot").agg(*[F.sum(c).alias(c) for c in measures])
    differ = lambda kind: F.abs(F.col(f"counted_{kind}") - F.col(f"event_{kind}")) > tolerance
    return both.where(differ("login") | differ("not_ready"))


RECONCILE_AGENT_TIME_SQL = """
WITH e AS (SELECT agent_id, event, CAST(epoch(date_trunc('second', date_time)) AS BIGINT) AS z, duration
           FROM (SELECT DISTINCT * FROM agent_events) WHERE event IN (2, 3)),
q AS (SELECT *, unnest(range((z - duration) // 900, z // 900 + 1)) * 900 AS s FROM e),
u AS (SELECT agent_id, make_timestamp(s * 1000000) AS slot, 0 AS cl, 0 AS cn,
             CASE WHEN event = 2 THEN least(z, s + 900) - greatest(z - duration, s) ELSE 0 END AS el,
             CASE WHEN event = 3 THEN least(z, s + 900) - greatest(z - duration, s) ELSE 0 END AS en FROM q
      UNION ALL SELECT agent_id, date_time, coalesce(logged_on_time, 0), coalesce(not_ready_time, 0), 0, 0
      FROM (SELECT DISTINCT * FROM agent_intervals))
SELECT agent_id, slot, CAST(sum(cl) AS BIGINT) AS counted_login, CAST(sum(el) AS BIGINT) AS event_login,
       CAST(sum(cn) AS BIGINT) AS counted_not_ready, CAST(sum(en) AS BIGINT) AS event_not_ready
FROM u GROUP BY 1, 2 HAVING abs(sum(cl) - sum(el)) > 1 OR abs(sum(cn) - sum(en)) > 1
"""


# --- Lines in use ---------------------------------------------------------------

def peak_line_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour: the most lines held at one moment, the first such moment, and the seconds lines were held.

    A leg holds a line until its wrap-up begins.  Starts and ends are added up by
    second first, so an hour has at most 3,600 rows to run through, however busy it is.
    """
    end = epoch_seconds("date_time")
    legs = Catalog(spark, data_dir).call_legs.select((end - F.col("duration")).alias("_from"), (end - zero("work_time")).alias("_to"))
    held = (explode_buckets(legs.where("_to > _from"), F.col("_from"), F.col("_to"), HOUR, "hour_start", "held").where("held > 0")
            .select("hour_start", "held", F.greatest("_from", epoch_seconds("hour_start")).alias("start")))
    change = lambda at, lines, seconds: F.struct(at.alias("at"), F.lit(lines).alias("lines"), seconds.alias("held"))
    changes = (held.select("hour_start", F.explode(F.array(change(F.col("start"), 1, F.col("held")),
                                                           change(F.col("start") + F.col("held"), -1, F.lit(0).cast("long")))).alias("c"))
               .groupBy("hour_start", "c.at").agg(F.sum("c.lines").alias("lines"), F.sum("c.held").alias("held")))
    running = changes.withColumn("lines", F.sum("lines").over(Window.partitionBy("hour_start").orderBy("at")))
    top = F.max(F.struct("lines", (-F.col("at")).alias("earliest")))
    return (running.groupBy("hour_start").agg(top.alias("top"), F.sum("held").alias("line_seconds"))
            .select("hour_start", F.col("top.lines").alias("peak"), from_epoch_seconds(-F.col("top.earliest")).alias("peak_at"), "line_seconds"))


PEAK_LINE_LOAD_SQL = """
WITH l AS (SELECT CAST(epoch(date_trunc('second', date_time)) AS BIGINT) - duration AS a,
                  CAST(epoch(date_trunc('second', date_time)) AS BIGINT) - coalesce(work_time, 0) AS z
           FROM (SELECT DISTINCT * FROM call_legs)),
h AS (SELECT greatest(a, hr) AS a, least(z, hr + 3600) AS z, hr
      FROM (SELECT *, unnest(range(a // 3600, (z - 1) // 3600 + 1)) * 3600 AS hr FROM l WHERE z > a)),
p AS (SELECT hr, a AS t, (SELECT count(*) FROM h o WHERE o.hr = h.hr AND o.a <= h.a AND o.z > h.a) AS lines FROM h)
SELECT make_timestamp(hr * 1000000) AS hour_start, max(lines) AS peak,
       make_timestamp(arg_min(t, (-lines, t)) * 1000000) AS peak_at,
       (SELECT CAST(sum(z - a) AS BIGINT) FROM h WHERE h.hr = p.hr) AS line_seconds
FROM p GROUP BY hr
"""


# --- Menu paths -----------------------------------------------------------------

def menu_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps from each voice-menu label to the next one of the call, or out of the menu (null).

    ``share`` is the part of all steps from that label, in the script where it was reached.
    """
    catalog = Catalog(spark, data_dir)
    labels = catalog.table("ivr_details", F.col("var_name").isin("ReportData", "EndCall") & F.col("var_value").isNotNull())
    visits = labels.join(catalog.ivr_elements.select("element_id", "call_start_date", "call_guid", "app_name"), ["element_id", "call_start_date"])
    path = Window.partitionBy("call_guid").orderBy("event_ts", "element_id", "var_value")
    steps = visits.select(F.col("app_name").alias("script_name"), F.col("var_value").alias("from_label"), "call_guid",
                          F.lead("var_value").over(path).alias("to_label"),
                          F.timestamp_diff("MICROSECOND", "event_ts", F.lead("event_ts").over(path)).alias("micros"))
    flow = steps.groupBy("script_name", "from_label", "to_label").agg(
        F.count("*").alias("steps"), F.countDistinct("call_guid").alias("calls"), (F.avg("micros") / 1e6).alias("mean_seconds"))
    return flow.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("script_name", "from_label")))


MENU_FLOW_SQL = """
WITH v AS (SELECT e.app_name, d.var_value, e.call_guid, lead(d.var_value) OVER w AS nxt, epoch_us(lead(d.event_ts) OVER w) - epoch_us(d.event_ts) AS us
           FROM (SELECT DISTINCT * FROM ivr_details WHERE var_name IN ('ReportData', 'EndCall') AND var_value IS NOT NULL) d
           JOIN ivr_elements e ON e.element_id = d.element_id AND e.call_start_date = d.call_start_date
           WINDOW w AS (PARTITION BY e.call_guid ORDER BY d.event_ts, d.element_id, d.var_value))
SELECT app_name AS script_name, var_value AS from_label, nxt AS to_label, count(*) AS steps, count(DISTINCT call_guid) AS calls,
       avg(us) / 1e6 AS mean_seconds, count(*) / sum(count(*)) OVER (PARTITION BY app_name, var_value) AS share
FROM v GROUP BY 1, 2, 3
"""


# --- Staffing -------------------------------------------------------------------

def _offered() -> Column:
    return zero("calls_answered") + zero("router_calls_aband_q") + zero("router_calls_aband_to_agent")


def agents_needed(load: Column, handle_time: Column, answer_within: int, least_share: float) -> Column:
    """The fewest agents (n) above ``load`` that answer ``least_share`` of calls in time, and the share they reach.

    Follows the Erlang C model: the chance that all lines are busy is built up agent by
    agent.  With two standard deviations and five agents above the load, fewer than one
    call in five waits at all, so the search needs to go no further for a share of 0.8.
    """
    most = F.ceil(load + 2 * F.sqrt(load) + 5).cast("int")

    def add_agent(state: Column, n: Column) -> Column:
        busy = load * state["busy"] / (n + load * state["busy"])
        waits = busy / (1 - load / n * (1 - busy))
        level = 1 - waits * F.exp(-(n - load) * answer_within / handle_time)
        enough = state["agents"].isNull() & (n > load) & (level >= least_share)
        return F.struct(busy.alias("busy"), F.when(enough, n).otherwise(state["agents"]).alias("agents"),
                        F.when(enough, level).otherwise(state["level"]).alias("level"))

    start = F.struct(F.lit(1.0).alias("busy"), F.lit(None).cast("int").alias("agents"), F.lit(None).cast("double").alias("level"))
    none = F.struct(F.lit(1.0).alias("busy"), F.lit(0).alias("agents"), F.lit(1.0).alias("level"))
    return F.when(load == 0, none).when(load > 0, F.aggregate(F.sequence(F.lit(1), most), start, add_agent))


def staffing_plan(spark: SparkSession, data_dir: str, answer_within: int = 30, least_share: float = 0.8) -> DataFrame:
    """Agents needed per skill, weekday (1 is Monday) and quarter hour of the day to answer calls in time."""
    slots = Catalog(spark, data_dir).skill_intervals
    minute = (epoch_seconds("date_time") % 86_400 / 60).cast("int")
    handled = slots.groupBy("skill_id").agg(
        F.try_divide(F.sum(zero("handled_calls_time") + zero("reserved_state_time")), F.sum(zero("calls_handled"))).alias("aht"))
    plan = (slots.groupBy("skill_id", (F.weekday("date_time") + 1).alias("weekday"), minute.alias("minute"))
            .agg(F.avg(_offered()).alias("offered")).join(handled, "skill_id").withColumn("load", F.col("offered") * F.col("aht") / QUARTER)
            .withColumn("need", agents_needed(F.col("load"), F.col("aht"), answer_within, least_share)))
    return plan.select("skill_id", "weekday", "minute", "offered", "aht", "load", "need.agents", F.col("need.level").alias("service_level"))


# --- Expected calls -------------------------------------------------------------

FORECAST_FROM = datetime(2025, 3, 25)


def learn_call_pattern(hours: DataFrame) -> DataFrame:
    """Rows (skill_id, weekday, hour, expected) from rows (skill_id, hour_start, offered).

    A skill's mean for each hour of the day is raised or lowered as all skills' calls
    are on that weekday.  An hour of one weekday alone has too few weeks to learn from.
    """
    hours = hours.withColumn("weekday", F.weekday("hour_start")).withColumn("hour", F.hour("hour_start"))
    mean = hours.agg(F.avg("offered")).first()[0]
    days = {r.weekday: r.mean / mean for r in hours.groupBy("weekday").agg(F.avg("offered").alias("mean")).collect()} if mean else {}
    weekdays = F.array(*[F.struct(F.lit(d).alias("weekday"), F.lit(float(days.get(d, 1.0))).alias("factor")) for d in range(7)])
    return (hours.groupBy("skill_id", "hour").agg(F.avg("offered").alias("mean")).withColumn("day", F.explode(weekdays))
            .select("skill_id", "day.weekday", "hour", (F.col("mean") * F.col("day.factor")).alias("expected")))


def call_volume_forecast(spark: SparkSession, data_dir: str, start: datetime | str = FORECAST_FROM, days: int = 7,
                         model: str | None = None) -> DataFrame:
    """Calls expected for each skill in every hour of the ``days`` from ``start``, and those that came.

    The pattern is learned from the slots before ``start``, stored in the folder ``model``
    (by default a new one under the session's shared folder) and read back.  Hours of the
    day without any slots so far expect no calls.
    """
    start, model = parse_ts(start), model or scratch_path(spark, "call_pattern", uuid4().hex)
    hours = (Catalog(spark, data_dir).table("skill_intervals", F.col("date_time") < ts_lit(start + timedelta(days=days)))
             .groupBy("skill_id", trunc_ts("hour", "date_time").alias("hour_start")).agg(F.sum(_offered()).alias("offered")))
    learn_call_pattern(hours.where(F.col("hour_start") < ts_lit(start))).write.parquet(model)
    pattern = spark.read.parquet(model)
    ahead = F.explode(F.sequence(ts_lit(start), ts_lit(start + timedelta(days=days, hours=-1)), F.expr("interval 1 hour")))
    coming = (pattern.select("skill_id").distinct().withColumn("hour_start", ahead)
              .withColumn("weekday", F.weekday("hour_start")).withColumn("hour", F.hour("hour_start")))
    return (coming.join(pattern, ["skill_id", "weekday", "hour"], "left").join(hours, ["skill_id", "hour_start"], "left")
            .select("skill_id", "hour_start", F.coalesce("expected", F.lit(0.0)).alias("forecast"), F.col("offered").cast("long").alias("actual")))
