"""Outbound dialer reports: attempts, outcomes, distinct counts, ordinals.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables (registered as views under their table names); the tests run it on
DuckDB and compare.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.functions.columns import client_type, parse_ts, period_start, ratio, ts_lit
from callgrid.operators import dialer
from callgrid.plans import REPORT_BEGIN, REPORT_END, in_range, legs_ended_since, scope_ids
from callgrid.sources.tables import Catalog


def campaign_daily_attempts_report(log: DataFrame, name_lookup: DataFrame,
                                   as_of: datetime, period: str = "month",
                                   campaigns: list[int] | None = None) -> DataFrame:
    """Period-to-date attempts per day and campaign with nine outcome classes."""
    begin = period_start(as_of, period)
    rows = log.where((F.col("time_from") >= ts_lit(begin)) & (F.col("time_from") < ts_lit(as_of))
                     & F.col("client_dial_start").isNotNull())
    if campaigns:
        rows = rows.where(F.col("campaign_id").isin(campaigns))
    counts = dialer.dial_outcome_counts(
        rows.select(F.to_date("time_from").alias("day"), "campaign_id", "phone_result_id"),
        ["day", "campaign_id"])
    named = counts.join(dialer.campaign_names(name_lookup), "campaign_id", "left")
    classes = list(rules.DIAL_OUTCOMES)
    return named.select("day", "campaign_id", "campaign_name", "attempts",
                        *[f"n_{c}" for c in classes], *[f"share_{c}" for c in classes])


def campaign_daily_attempts(spark: SparkSession, data_dir: str,
                            as_of: datetime | str = REPORT_END, period: str = "month",
                            campaigns: list[int] | None = None) -> DataFrame:
    """Month-to-date dialer attempts per day and campaign, with outcome counts and shares."""
    cat = Catalog(spark, data_dir)
    run = parse_ts(as_of)
    log = cat.table("dial_log", in_range("time_from", period_start(run, period), run))
    return campaign_daily_attempts_report(log, cat.name_lookup, run, period, campaigns)


def _classes_sql() -> str:
    out = []
    for c, codes in rules.DIAL_OUTCOMES.items():
        out.append(f"count(*) FILTER (WHERE phone_result_id IN ({', '.join(map(str, codes))})) AS n_{c}")
    return ",\n       ".join(out)


CAMPAIGN_DAILY_ATTEMPTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM dial_log
           WHERE time_from >= TIMESTAMP '2025-03-01' AND time_from < TIMESTAMP '2025-04-01'
             AND client_dial_start IS NOT NULL),
c AS (SELECT CAST(time_from AS DATE) AS day, campaign_id, count(*) AS attempts,
       {_classes_sql()}
      FROM d GROUP BY 1, 2)
SELECT c.day, c.campaign_id, n.name AS campaign_name, c.attempts,
       {', '.join(f'c.n_{k}' for k in rules.DIAL_OUTCOMES)},
       {', '.join(f'c.n_{k} * 1.0 / c.attempts AS share_{k}' for k in rules.DIAL_OUTCOMES)}
FROM c LEFT JOIN name_lookup n ON n.kind = 'campaign' AND n.code = c.campaign_id
"""


def campaign_client_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client type of each campaign read from its name: private, corporate or unknown."""
    cat = Catalog(spark, data_dir)
    return (dialer.campaign_names(cat.name_lookup)
            .select("campaign_id", "campaign_name", client_type("campaign_name").alias("client_type")))


CAMPAIGN_CLIENT_TYPE_SQL = """
SELECT code AS campaign_id, name AS campaign_name,
       CASE WHEN upper(name) LIKE '%MIX%' OR upper(name) LIKE '%B2C%' THEN 'ФЛ'
            WHEN upper(name) LIKE '%B2B%' OR upper(name) LIKE '%В2В%' THEN 'ЮЛ'
            ELSE '' END AS client_type
FROM name_lookup WHERE kind = 'campaign'
"""


def dial_attempt_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dialer log row: dialing attempt, success and lost-call flags."""
    cat = Catalog(spark, data_dir)
    return dialer.flag_dial_attempts(cat.dial_log).select("contact_log_id", "attempt", "success", "lost")


DIAL_ATTEMPT_FLAGS_SQL = """
SELECT DISTINCT contact_log_id,
       client_dial_start IS NOT NULL AS attempt,
       agent_peripheral IS NOT NULL OR coalesce(phone_result_id = 209, false) AS success,
       agent_peripheral IS NULL AND coalesce(phone_result_id = 209, false) AS lost
FROM dial_log
"""


def campaign_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and campaign: distinct agents, numbers dialed and numbers reached."""
    cat = Catalog(spark, data_dir)
    attempts = cat.dial_log.where(F.col("client_dial_start").isNotNull()).select(
        F.to_date("time_from").alias("day"), "campaign_id", "agent_peripheral",
        "phone_number", "phone_result_id")
    return dialer.distinct_counts(attempts, ["day", "campaign_id"])


CAMPAIGN_DISTINCT_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM dial_log WHERE client_dial_start IS NOT NULL)
SELECT CAST(time_from AS DATE) AS day, campaign_id,
       count(DISTINCT agent_peripheral) AS agents,
       count(DISTINCT phone_number) AS dialed,
       count(DISTINCT CASE WHEN phone_result_id IN (0, 1) THEN phone_number END) AS reached
FROM d GROUP BY 1, 2
"""


def attempt_ordinal(spark: SparkSession, data_dir: str,
                    begin: datetime | str = REPORT_BEGIN, end: datetime | str = REPORT_END) -> DataFrame:
    """Ordinal of each dial among dials to the same number within the period."""
    cat = Catalog(spark, data_dir)
    rows = cat.table("dial_log", in_range("time_from", begin, end)).where(
        F.col("client_dial_start").isNotNull()
    ).select("contact_log_id", "phone_number", "client_dial_start")
    return dialer.attempt_ordinal(rows)


ATTEMPT_ORDINAL_SQL = """
WITH d AS (SELECT DISTINCT * FROM dial_log
           WHERE time_from >= TIMESTAMP '2025-03-01' AND time_from < TIMESTAMP '2025-04-01'
             AND client_dial_start IS NOT NULL)
SELECT a.contact_log_id, a.phone_number, a.client_dial_start,
       CASE WHEN a.phone_number IS NULL THEN 1
            ELSE 1 + (SELECT count(*) FROM d b WHERE b.phone_number = a.phone_number
                                                 AND b.client_dial_start < a.client_dial_start)
       END AS ordinal
FROM d a
"""


def contact_day_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact and day: when it entered the dialer and when it was closed."""
    cat = Catalog(spark, data_dir)
    return dialer.contact_day_lifecycle(cat.dial_log.select("contact_id", "time_to", "contact_state_id"))


CONTACT_DAY_LIFECYCLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM dial_log WHERE time_to IS NOT NULL)
SELECT contact_id, CAST(time_to AS DATE) AS day,
       min(CASE WHEN contact_state_id = 1 THEN time_to END) AS entered,
       max(CASE WHEN contact_state_id IN (110, 111, 112, 113, 114, 115, 121) THEN time_to END) AS closed
FROM d GROUP BY 1, 2
"""


# --- Linking dialer attempts to call legs -----------------------------------

def _legs_starting_in(legs: DataFrame, begin: datetime, end: datetime) -> DataFrame:
    """Legs whose start (end - duration) lies in [begin, end).

    The start is derived, so it cannot reach the Parquet scan; the extra
    ``date_time >= begin OR duration < 0`` is implied by it and can, which
    lets the scan skip row groups that ended before the period.
    """
    from callgrid.operators.legs import leg_start
    start = leg_start()
    pushable = (F.col("date_time") >= ts_lit(begin)) | (F.col("duration") < 0)
    return legs.where(pushable & (start >= ts_lit(begin)) & (start < ts_lit(end)))


def link_attempts_to_legs(spark: SparkSession, data_dir: str,
                          begin: datetime | str = REPORT_BEGIN, end: datetime | str = REPORT_END) -> DataFrame:
    """Every dialer log row with the legs it produced, linked across the two clocks."""
    from callgrid.operators.linking import link_attempts_to_legs as link
    cat = Catalog(spark, data_dir)
    legs = cat.table("call_legs", in_range("date_time", begin, end))
    linked = link(cat.dial_log, legs, cat.agents)
    return linked.select("contact_log_id", "recovery_key", "router_call_key_day", "router_call_key", "anchor")


_LINK_SQL_PARTS = r"""
k AS (SELECT l.*, a.anchor, ag.peripheral_number,
        coalesce(TRY_CAST(nullif(regexp_extract(l.variable4, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT), 0) AS leg_contact,
        right(l.ani, 10) AS p10
      FROM l JOIN a ON a.router_call_key_day = l.router_call_key_day AND a.router_call_key = l.router_call_key
      JOIN agents ag ON ag.agent_id = l.agent_id),
d AS (SELECT DISTINCT * FROM dial_log),
x AS (SELECT d.*, k.recovery_key, k.router_call_key_day, k.router_call_key, k.anchor, k.talk_time
      FROM d LEFT JOIN k ON k.peripheral_number = d.agent_peripheral AND k.leg_contact = d.contact_id
        AND k.p10 = right(d.phone_number, 10)
        AND d.client_dial_end - INTERVAL 2 SECOND <= k.anchor AND k.anchor < d.agent_distributed + INTERVAL 2 SECOND)
"""

LINK_ATTEMPTS_TO_LEGS_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM call_legs
           WHERE date_time >= TIMESTAMP '2025-03-01' AND date_time < TIMESTAMP '2025-04-01'),
a AS (SELECT router_call_key_day, router_call_key, min(date_time - to_seconds(duration)) AS anchor
      FROM l GROUP BY 1, 2),
""" + _LINK_SQL_PARTS + """
SELECT contact_log_id, recovery_key, router_call_key_day, router_call_key, anchor FROM x
"""


def campaign_call_duration(spark: SparkSession, data_dir: str,
                           begin: datetime | str = REPORT_BEGIN, end: datetime | str = REPORT_END,
                           campaigns: list[int] | None = None) -> DataFrame:
    """Talk minutes of linked dialer calls by macro-region, branch and client type."""
    from callgrid.operators.linking import link_attempts_to_legs as link
    cat = Catalog(spark, data_dir)
    legs = _legs_starting_in(cat.table("call_legs", legs_ended_since(begin)), parse_ts(begin), parse_ts(end))
    linked = link(scope_ids(cat.dial_log, "campaign_id", campaigns), legs, cat.agents, leg_cols=["talk_time"]).where(F.col("leg_talk_time") > 0)
    contacts = cat.contacts.select(F.col("contact_id").alias("_c"), F.col("first_name").alias("macro_region"),
                                   F.col("middle_name").alias("branch"))
    names = dialer.campaign_names(cat.name_lookup).withColumnRenamed("campaign_id", "_cmp")
    rows = (linked.join(contacts, linked["contact_id"] == contacts["_c"], "left")
            .join(names, linked["campaign_id"] == names["_cmp"], "left")
            .select("macro_region", "branch", client_type("campaign_name").alias("client_type"),
                    "leg_talk_time"))
    agg = rows.groupBy("macro_region", "branch", "client_type").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("leg_talk_time").alias("_talk"))
    minutes = F.round(F.col("_talk").cast("decimal(38,0)") / F.lit(60), 2).cast("decimal(38,2)")
    return agg.select("macro_region", "branch", "client_type", "calls", minutes.alias("talk_minutes"))


CAMPAIGN_CALL_DURATION_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM call_legs
           WHERE date_time - to_seconds(duration) >= TIMESTAMP '2025-03-01'
             AND date_time - to_seconds(duration) < TIMESTAMP '2025-04-01'),
a AS (SELECT router_call_key_day, router_call_key, min(date_time - to_seconds(duration)) AS anchor
      FROM l GROUP BY 1, 2),
""" + _LINK_SQL_PARTS + """
SELECT c.first_name AS macro_region, c.middle_name AS branch,
  CASE WHEN upper(n.name) LIKE '%MIX%' OR upper(n.name) LIKE '%B2C%' THEN 'ФЛ'
       WHEN upper(n.name) LIKE '%B2B%' OR upper(n.name) LIKE '%В2В%' THEN 'ЮЛ' ELSE '' END AS client_type,
  count(*) AS calls, CAST(round(sum(x.talk_time) / 60.0, 2) AS DECIMAL(38, 2)) AS talk_minutes
FROM x LEFT JOIN contacts c ON c.contact_id = x.contact_id
LEFT JOIN name_lookup n ON n.kind = 'campaign' AND n.code = x.campaign_id
WHERE x.talk_time > 0
GROUP BY 1, 2, 3
"""


def outbound_campaign_calls(spark: SparkSession, data_dir: str,
                            begin: datetime | str = REPORT_BEGIN, end: datetime | str = REPORT_END,
                            campaigns: list[int] | None = None) -> DataFrame:
    """Each dialer log row with its longest exactly matched leg and derived end time."""
    from callgrid.functions.columns import add_seconds
    from callgrid.operators.linking import link_attempts_exact, longest_legs
    cat = Catalog(spark, data_dir)
    log = scope_ids(cat.table("dial_log", in_range("time_from", begin, end)), "campaign_id", campaigns)
    named = cat.contacts.where(F.col("last_name").isNotNull() & F.col("middle_name").isNotNull()) \
        .select(F.col("contact_id").alias("_c"))
    log = log.join(named, log["contact_id"] == named["_c"], "left_semi")
    best = link_attempts_exact(log, longest_legs(cat.call_legs), ["recovery_key", "duration"])
    names = dialer.campaign_names(cat.name_lookup).withColumnRenamed("campaign_id", "_cmp")
    out = best.join(names, best["campaign_id"] == names["_cmp"], "left")
    return out.select("contact_log_id", F.col("leg_recovery_key").alias("recovery_key"), "contact_id",
                      "campaign_name", "phone_number", "phone_result_id",
                      F.col("leg_duration"), add_seconds("time_to", F.col("leg_duration")).alias("end_ts"))


OUTBOUND_CAMPAIGN_CALLS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM dial_log
           WHERE time_from >= TIMESTAMP '2025-03-01' AND time_from < TIMESTAMP '2025-04-01'
             AND contact_id IN (SELECT contact_id FROM contacts WHERE last_name IS NOT NULL AND middle_name IS NOT NULL)),
l AS (SELECT DISTINCT * FROM call_legs),
k AS (SELECT recovery_key, duration, ani,
        coalesce(TRY_CAST(nullif(regexp_extract(variable4, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT), 0) AS leg_contact
      FROM l),
x AS (SELECT d.*, k.recovery_key, k.duration AS leg_duration,
        max(k.duration) OVER (PARTITION BY d.contact_log_id) AS top
      FROM d LEFT JOIN k ON k.leg_contact = d.contact_id AND k.ani = d.phone_number)
SELECT x.contact_log_id, x.recovery_key, x.contact_id, n.name AS campaign_name, x.phone_number,
  x.phone_result_id, x.leg_duration, x.time_to + to_seconds(x.leg_duration) AS end_ts
FROM x LEFT JOIN name_lookup n ON n.kind = 'campaign' AND n.code = x.campaign_id
WHERE x.top IS NULL OR x.leg_duration = x.top
"""


def campaign_contact_funnel_report(contacts: DataFrame, log: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Per campaign: contacts loaded, dialed, reached and closed, and the attempts it took.

    A contact is followed through its whole log, whichever campaign a log row
    names.  Attempts until a contact was first reached are counted by joining
    its first reaching dial back to its dials, so a contact with a huge log
    is aggregated in parts and never held in one window.
    """
    dial = F.col("client_dial_start")
    reaching = F.col("phone_result_id").isin(rules.REACHED_RESULTS)
    closed = F.col("contact_state_id").isin(rules.CONTACT_STATES_CLOSED)
    history = log.groupBy("contact_id").agg(
        F.count(dial).alias("_attempts"), F.min(F.when(reaching, dial)).alias("_reached_at"),
        F.coalesce(F.bool_or(closed), F.lit(False)).alias("_closed"))
    until = (log.select("contact_id", "client_dial_start")
             .join(history.select("contact_id", "_reached_at"), "contact_id")
             .where(dial <= F.col("_reached_at"))
             .groupBy("contact_id").agg(F.count(F.lit(1)).alias("_until")))
    per_campaign = (contacts.select("contact_id", "campaign_id")
                    .join(history, "contact_id", "left").join(until, "contact_id", "left")
                    .groupBy("campaign_id").agg(
                        F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("_attempts") > 0).alias("dialed"),
                        F.count("_reached_at").alias("reached"), F.count_if(F.col("_closed")).alias("closed"),
                        F.coalesce(F.sum("_attempts"), F.lit(0)).alias("attempts"),
                        F.avg("_until").alias("attempts_to_reach")))
    return per_campaign.join(dialer.campaign_names(name_lookup), "campaign_id", "left").select(
        "campaign_id", "campaign_name", "contacts", "dialed", "reached", "closed", "attempts", "attempts_to_reach",
        ratio(F.col("reached"), F.col("dialed")).alias("reached_share"))


def campaign_contact_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each campaign has worked through its contact list."""
    cat = Catalog(spark, data_dir)
    return campaign_contact_funnel_report(cat.contacts, cat.dial_log, cat.name_lookup)


CAMPAIGN_CONTACT_FUNNEL_SQL = """
WITH d AS (SELECT DISTINCT ON (contact_log_id) * FROM dial_log),
k AS (SELECT c.campaign_id, c.contact_id,
        (SELECT count(*) FROM d WHERE d.contact_id = c.contact_id AND client_dial_start IS NOT NULL) AS attempts,
        (SELECT min(client_dial_start) FROM d WHERE d.contact_id = c.contact_id AND phone_result_id IN (0, 1)) AS hit,
        (SELECT count(*) FROM d WHERE d.contact_id = c.contact_id
           AND (contact_state_id BETWEEN 110 AND 115 OR contact_state_id = 121)) AS closings
      FROM contacts c),
u AS (SELECT k.contact_id, count(*) AS n FROM k JOIN d ON d.contact_id = k.contact_id AND client_dial_start <= hit
      GROUP BY 1)
SELECT k.campaign_id, (SELECT any_value(name) FROM name_lookup n WHERE n.kind = 'campaign' AND n.code = k.campaign_id)
    AS campaign_name,
  count(*) AS contacts, count(*) FILTER (attempts > 0) AS dialed, count(hit) AS reached,
  count(*) FILTER (closings > 0) AS closed, CAST(sum(attempts) AS BIGINT) AS attempts, avg(u.n) AS attempts_to_reach,
  CASE WHEN count(*) FILTER (attempts > 0) = 0 THEN 0.0
       ELSE count(hit) * 1.0 / count(*) FILTER (attempts > 0) END AS reached_share
FROM k LEFT JOIN u USING (contact_id) GROUP BY 1
"""
