"""Dialer reports built on linked attempts: campaign scorecards, per-row call detail,
per-agent channel mix and the since-midnight agent scorecard.

Every report stages the dialer log by ``time_from`` and the legs by their
start, links them across the two clocks (equi-join on agent, contact and
phone tail, with a two-second band on the call's anchor), aggregates each
subject on its own and stacks the small aggregates (see
:func:`callgrid.operators.channels.combine_metrics`).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.functions.columns import (add_seconds, parse_ts, ratio, seconds_between, ts_lit, zero)
from callgrid.operators import channels as ch
from callgrid.operators import dialer
from callgrid.operators.legs import leg_start
from callgrid.operators.linking import link_attempts_to_legs
from callgrid.plans import REPORT_BEGIN, REPORT_END, in_range, legs_ended_since, since, switch_start_from
from callgrid.sources.loaded_records import daily_counts
from callgrid.sources.tables import Catalog

DAY_CAMPAIGN = ["day", "campaign_id"]

# Run time of the since-midnight scorecard when none is given: late on the
# last day of the bundled examples.
LIVE_AS_OF = datetime(2025, 3, 31, 20, 0)


def stage_attempts(log: DataFrame, begin: datetime, end: datetime,
                   campaigns: list[int] | None = None) -> DataFrame:
    """Dialer log rows with ``time_from`` in [begin, end), with their ``day``."""
    rows = log.where((F.col("time_from") >= ts_lit(begin)) & (F.col("time_from") < ts_lit(end)))
    if campaigns:
        rows = rows.where(F.col("campaign_id").isin(list(campaigns)))
    return rows.withColumn("day", F.to_date("time_from"))


def stage_legs(legs: DataFrame, begin: datetime, end: datetime) -> DataFrame:
    """Legs starting (end - duration) in [begin, end].

    ``date_time >= begin OR duration < 0`` is implied by the start bound and
    reaches the Parquet scan, so row groups that ended before the period are
    skipped.
    """
    start = leg_start()
    pushable = (F.col("date_time") >= ts_lit(begin)) | (F.col("duration") < 0)
    return legs.where(pushable & (start >= ts_lit(begin)) & (start <= ts_lit(end)))


def stage_legs_by_utc_start(legs: DataFrame, begin: datetime, end: datetime) -> DataFrame:
    """Legs whose switch start (UTC stamp shifted to local time) lies in [begin, end]."""
    shift = timedelta(hours=rules.UTC_OFFSET_HOURS)
    return legs.where((F.col("start_utc") >= ts_lit(begin - shift)) & (F.col("start_utc") <= ts_lit(end - shift)))


def loaded_records(contacts: DataFrame, begin: datetime, end: datetime,
                   campaigns: list[int] | None = None) -> DataFrame:
    """Records loaded or returned to work per day and campaign, from the day of ``begin``."""
    first_day = datetime(begin.year, begin.month, begin.day)
    counts = daily_counts(contacts, first_day, end)
    if campaigns:
        counts = counts.where(F.col("campaign_id").isin(list(campaigns)))
    return counts


def _named(df: DataFrame, name_lookup: DataFrame) -> DataFrame:
    names = dialer.campaign_names(name_lookup).withColumnRenamed("campaign_id", "_cmp")
    return df.join(names, df["campaign_id"] == names["_cmp"], "left").drop("_cmp")


# --- Campaign performance -----------------------------------------------------

def campaign_performance_report(log: DataFrame, legs: DataFrame, agents: DataFrame, contacts: DataFrame,
                                name_lookup: DataFrame, begin: datetime, end: datetime,
                                campaigns: list[int] | None = None) -> DataFrame:
    """Per day and campaign: records, agents, attempts, successes, lost calls, agent and talk time.

    Voice calls count every log row of the period once per linked leg (rows
    without a leg once); campaign time sums each row's dialing duration;
    agent time sums talk, hold and wrap of linked legs.
    """
    tcl = stage_attempts(log, begin, end, campaigns)
    linked = link_attempts_to_legs(tcl, stage_legs(legs, begin, end), agents, anchor="start",
                                   leg_cols=["talk_time", "hold_time", "work_time", "date_time"])
    per_row = linked.select(
        *DAY_CAMPAIGN, "leg_talk_time",
        (zero("leg_talk_time") + zero("leg_hold_time") + zero("leg_work_time")).alias("_agent_time"),
        ch.dial_duration(linked).alias("_dial"))
    talk = per_row.groupBy(*DAY_CAMPAIGN).agg(
        F.count(F.lit(1)).alias("voice_calls"),
        F.coalesce(F.sum("leg_talk_time"), F.lit(0)).cast("bigint").alias("talk_time"),
        *ch.talk_thresholds("leg_talk_time", ""),
        F.sum("_agent_time").cast("bigint").alias("agent_time"),
        F.sum(zero("_dial")).cast("bigint").alias("campaign_time"))
    staff = (tcl.where(F.col("agent_peripheral").isNotNull()).groupBy(*DAY_CAMPAIGN)
             .agg(F.countDistinct("agent_peripheral").alias("agents")))
    tries = ch.attempt_counts(tcl, DAY_CAMPAIGN)
    records = loaded_records(contacts, begin, end, campaigns)
    comb = _named(ch.combine_metrics(DAY_CAMPAIGN, records, staff, talk, tries), name_lookup)
    return comb.select(
        "day", "campaign_id", "campaign_name", "records", "agents", "campaign_time", "attempts",
        "successes", "lost", ratio(F.col("lost"), F.col("successes")).alias("lost_share"),
        "agent_time", ratio(F.col("agent_time"), F.col("agents")).alias("agent_time_per_agent"),
        "voice_calls", "talk_time", ratio(F.col("talk_time"), F.col("calls_1s")).alias("avg_talk"),
        ratio(F.col("talk_time"), F.col("campaign_time")).alias("talk_share"),
        "calls_1s", "calls_1s_time", "calls_5s")


def campaign_performance(spark: SparkSession, data_dir: str, begin=REPORT_BEGIN, end=REPORT_END,
                         campaigns: list[int] | None = None) -> DataFrame:
    """Per day and campaign: records, agents, successes, lost calls, agent time and talk share."""
    cat = Catalog(spark, data_dir)
    return campaign_performance_report(cat.table("dial_log", in_range("time_from", begin, end)),
                                       cat.table("call_legs", legs_ended_since(begin)), cat.agents, cat.contacts,
                                       cat.name_lookup, parse_ts(begin), parse_ts(end), campaigns)


# --- Campaign call summary ----------------------------------------------------

def campaign_call_summary_report(log: DataFrame, legs: DataFrame, agents: DataFrame, contacts: DataFrame,
                                 name_lookup: DataFrame, begin: datetime, end: datetime,
                                 campaigns: list[int] | None = None) -> DataFrame:
    """Per day and campaign: loaded records, attempts, nine outcome counts, talk and three shares.

    Legs link on the call's earliest leg end (not start).  Talk measures
    cover log rows taken by an agent, once per linked leg; ``avg_talk_hold``
    adds the truncated average talk and the truncated average hold.
    """
    tcl = stage_attempts(log, begin, end, campaigns)
    linked = link_attempts_to_legs(tcl, stage_legs(legs, begin, end), agents, anchor="end",
                                   leg_cols=["talk_time", "hold_time"])
    taken = linked.where(F.col("agent_peripheral").isNotNull())
    talk = taken.groupBy(*DAY_CAMPAIGN).agg(
        F.coalesce(F.sum("leg_talk_time"), F.lit(0)).cast("bigint").alias("talk_time"),
        (ch.int_avg("leg_talk_time") + ch.int_avg("leg_hold_time")).alias("avg_talk_hold"),
        F.count(F.lit(1)).alias("voice_calls"))
    outcomes = rules.DIAL_OUTCOMES
    tries = (tcl.where(F.col("client_dial_start").isNotNull()).groupBy(*DAY_CAMPAIGN)
             .agg(F.count(F.lit(1)).alias("attempts"),
                  *[F.count_if(dialer.outcome_flag(c, outcomes)).alias(f"n_{c}") for c in outcomes]))
    records = loaded_records(contacts, begin, end, campaigns)
    comb = _named(ch.combine_metrics(DAY_CAMPAIGN, records, tries, talk), name_lookup)
    return comb.select(
        "day", "campaign_id", "campaign_name", "records", "attempts", "talk_time", "avg_talk_hold",
        "voice_calls", *[f"n_{c}" for c in outcomes],
        ratio(F.col("n_voice"), F.col("attempts")).alias("share_voice"),
        ratio(F.col("n_wrong_number"), F.col("attempts")).alias("share_wrong_number"),
        ratio(F.col("n_fax_machine"), F.col("attempts")).alias("share_fax_machine"))


def campaign_call_summary(spark: SparkSession, data_dir: str, begin=REPORT_BEGIN, end=REPORT_END,
                          campaigns: list[int] | None = None) -> DataFrame:
    """Per day and campaign: loaded records, attempts, outcomes, talk, average talk plus hold, shares."""
    cat = Catalog(spark, data_dir)
    return campaign_call_summary_report(cat.table("dial_log", in_range("time_from", begin, end)),
                                        cat.table("call_legs", legs_ended_since(begin)), cat.agents, cat.contacts,
                                        cat.name_lookup, parse_ts(begin), parse_ts(end), campaigns)


# --- Calls by agent -----------------------------------------------------------

def campaign_calls_by_agent_report(log: DataFrame, legs: DataFrame, agents: DataFrame, name_lookup: DataFrame,
                                   begin: datetime, end: datetime, campaigns: list[int] | None = None) -> DataFrame:
    """Each dialer log row of the period with each leg it produced.

    Gives the moments the call was dialed, passed to the agent, answered and
    ended, the seconds spent dialing, queueing and talking, the attempt's
    ordinal among dials to its number, and when the contact entered and left
    the dialer that day.  A row without a leg ends with its dial.
    """
    attempts = stage_attempts(log, begin, end, campaigns)
    ordinals = dialer.attempt_ordinal(attempts.select("contact_log_id", "phone_number", "client_dial_start")) \
        .select("contact_log_id", F.col("ordinal").alias("attempt_ordinal"))
    days = dialer.contact_day_lifecycle(attempts.select("contact_id", "time_to", "contact_state_id")).select(
        "contact_id", F.col("day").alias("_end_day"), F.col("entered").alias("entered_at"), F.col("closed").alias("excluded_at"))
    people = agents.select(F.col("peripheral_number").alias("agent_peripheral"), F.col("enterprise_name").alias("agent"))
    linked = link_attempts_to_legs(attempts, stage_legs(legs, begin, end), agents, anchor="start",
                                   leg_cols=["date_time", "duration", "talk_time", "hold_time", "work_time"])
    rows = (_named(linked, name_lookup).withColumn("_end_day", F.to_date("time_to"))
            .join(people, "agent_peripheral", "left").join(ordinals, "contact_log_id", "left")
            .join(days, ["contact_id", "_end_day"], "left"))
    dial_end = F.coalesce("client_dial_end", "time_to")
    passed = add_seconds("leg_date_time", -F.col("leg_duration"))
    answered = add_seconds("leg_date_time", -(F.col("leg_talk_time") + F.col("leg_hold_time") + F.col("leg_work_time")))
    ended = F.coalesce(add_seconds("leg_date_time", -F.col("leg_work_time")), dial_end)
    return rows.select(
        "contact_log_id", "recovery_key", "contact_id", "campaign_name", "agent",
        F.col("client_dial_start").alias("dialed_at"), passed.alias("passed_at"), answered.alias("answered_at"),
        ended.alias("ended_at"), seconds_between("client_dial_start", F.coalesce(passed, dial_end)).alias("dialing_seconds"),
        seconds_between(passed, answered).alias("queue_seconds"), F.col("leg_talk_time").alias("talk_seconds"),
        "attempt_ordinal", "entered_at", "excluded_at")


def campaign_calls_by_agent(spark: SparkSession, data_dir: str, begin=REPORT_BEGIN, end=REPORT_END,
                            campaigns: list[int] | None = None) -> DataFrame:
    """Each dialer log row with its matched legs, milestones, durations, ordinal and day lifecycle."""
    cat = Catalog(spark, data_dir)
    return campaign_calls_by_agent_report(cat.table("dial_log", in_range("time_from", begin, end)),
                                          cat.table("call_legs", legs_ended_since(begin)), cat.agents,
                                          cat.name_lookup, parse_ts(begin), parse_ts(end), campaigns)


# --- Per-agent channel mix ----------------------------------------------------

def _scoped(agents: DataFrame, teams: list[int] | None) -> DataFrame:
    return agents.where(F.col("team_id").isin(list(teams))) if teams else agents


def leg_local_start() -> Column:
    """A leg's switch start on the local clock."""
    return F.timestamp_add("HOUR", F.lit(rules.UTC_OFFSET_HOURS), F.col("start_utc"))


def channel_metrics(log: DataFrame, legs: DataFrame, agents: DataFrame, begin: datetime | None,
                    end: datetime | None, teams: list[int] | None = None,
                    by_day: bool = False) -> list[DataFrame]:
    """Per-agent aggregates of dialer attempts, linked dialer calls, manual and inbound calls.

    Log rows count for the agent whose peripheral took them; legs (by
    switch start in [begin, end]) for the agent on the leg.  With
    ``by_day`` every aggregate is also keyed by day (the log row's day, the
    leg's local start day; legs without a switch start belong to no day) and
    calls are anchored within their day; with no bounds the inputs are taken
    whole.
    """
    scope = _scoped(agents, teams)
    periph = scope.select(F.col("peripheral_number").alias("_per"), F.col("agent_id").alias("log_agent_id"))
    if begin is None:
        tcl, tcd = log.withColumn("day", F.to_date("time_from")), legs
    else:
        tcl, tcd = stage_attempts(log, begin, end), stage_legs_by_utc_start(legs, begin, end)
    tcl = tcl.join(periph, tcl["agent_peripheral"] == periph["_per"]).drop("_per")
    tcd = tcd.join(scope.select("agent_id"), "agent_id", "left_semi").withColumn("leg_day", F.to_date(leg_local_start()))
    if by_day:
        tcd = tcd.where(F.col("leg_day").isNotNull())
    keys = ["day", "agent_id"] if by_day else ["agent_id"]
    linked = link_attempts_to_legs(tcl, tcd, agents, anchor="start", leg_cols=["agent_id", "talk_time"],
                                   anchor_keys=["leg_day"] if by_day else None)
    tries = ch.attempt_counts(tcl.withColumnRenamed("log_agent_id", "agent_id"), keys) \
        .select(*keys, "successes")
    dialed = ch.linked_talk(linked.where(F.col("leg_agent_id").isNotNull())
                            .withColumnRenamed("leg_agent_id", "agent_id"), keys)
    tcd = tcd.withColumnRenamed("leg_day", "day")
    return [tries, dialed, ch.manual_calls(tcd, keys), ch.inbound_calls(tcd, keys)]


def _channel_columns() -> list[Column]:
    total_1s = F.col("calls_1s") + F.col("manual_calls_1s")
    total_talk = F.col("talk_time") + F.col("manual_talk_time")
    return [
        "voice_calls", "successes", "calls_1s", "calls_1s_time", "calls_5s", "talk_time",
        ratio(F.col("talk_time"), F.col("calls_1s")).alias("avg_talk"),
        "manual_calls", "manual_calls_1s", "manual_calls_1s_time", "manual_calls_5s", "manual_talk_time",
        ratio(F.col("manual_talk_time"), F.col("manual_calls_1s")).alias("avg_manual_talk"),
        total_1s.alias("total_calls_1s"), (F.col("calls_5s") + F.col("manual_calls_5s")).alias("total_calls_5s"),
        total_talk.alias("total_talk_time"), ratio(total_talk, total_1s).alias("avg_total_talk"),
        "inbound_calls", "inbound_talk_time", "inbound_avg_talk"]


def _agent_labels(df: DataFrame, agents: DataFrame, name_lookup: DataFrame) -> DataFrame:
    people = agents.select(F.col("agent_id").alias("_ag"), F.col("enterprise_name").alias("agent"),
                           F.col("team_id").alias("_team"))
    teams = dialer.lookup_names(name_lookup, "team", "_tm", "team")
    return (df.join(people, df["agent_id"] == people["_ag"], "left")
            .join(teams, F.col("_team") == teams["_tm"], "left"))


def agent_channel_performance_report(log: DataFrame, legs: DataFrame, agents: DataFrame,
                                     name_lookup: DataFrame, begin: datetime, end: datetime,
                                     teams: list[int] | None = None) -> DataFrame:
    """Per agent: dialer, manual and inbound counts and talk, 1 s and 5 s thresholds, totals."""
    comb = ch.combine_metrics(["agent_id"], *channel_metrics(log, legs, agents, begin, end, teams))
    return _agent_labels(comb, agents, name_lookup).select("team", "agent", "agent_id", *_channel_columns())


def agent_channel_performance(spark: SparkSession, data_dir: str, begin=REPORT_BEGIN, end=REPORT_END,
                              teams: list[int] | None = None) -> DataFrame:
    """Per-agent dialer, manual and inbound call counts and talk time with thresholds and totals."""
    cat = Catalog(spark, data_dir)
    return agent_channel_performance_report(cat.table("dial_log", in_range("time_from", begin, end)),
                                            cat.table("call_legs", switch_start_from(begin)), cat.agents,
                                            cat.name_lookup,
                                            parse_ts(begin), parse_ts(end), teams)


# --- Since-midnight agent scorecard -------------------------------------------

# Not-ready reasons shown on the live scorecard: column -> reason code.
TODAY_REASONS = {"break_time": 10, "lunch_time": 20, "mentoring_time": 50,
                 "post_processing_time": rules.REASON_POST_PROCESSING, "outbound_time": rules.REASON_OUTBOUND}


def state_metrics(events: DataFrame, slots: DataFrame, agents: DataFrame, begin: datetime | None,
                  end: datetime | None, teams: list[int] | None = None, by_day: bool = False) -> list[DataFrame]:
    """Per-agent reason times (event durations) and logged-on / not-ready seconds (counters).

    Agent-level counters repeat on every skill row of a slot, so each slot
    contributes its largest value once.  ``by_day`` keys both by day.
    """
    scope = _scoped(agents, teams).select("agent_id")
    if begin is not None:
        events = events.where((F.col("date_time") >= ts_lit(begin)) & (F.col("date_time") < ts_lit(end)))
        slots = slots.where((F.col("date_time") >= ts_lit(begin)) & (F.col("date_time") < ts_lit(end)))
    keys = ["day", "agent_id"] if by_day else ["agent_id"]
    ev = events.join(scope, "agent_id", "left_semi").withColumn("day", F.to_date("date_time"))
    reasons = ev.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col("reason_code") == code, F.col("duration"))), F.lit(0)).cast("bigint").alias(name)
        for name, code in TODAY_REASONS.items()])
    per_slot = (slots.join(scope, "agent_id", "left_semi").withColumn("day", F.to_date("date_time"))
                .groupBy(*keys, "date_time")
                .agg(F.max(zero("logged_on_time")).alias("_lo"), F.max(zero("not_ready_time")).alias("_nr")))
    time = per_slot.groupBy(*keys).agg(F.sum("_lo").cast("bigint").alias("logged_on_time"),
                                            F.sum("_nr").cast("bigint").alias("not_ready_time"))
    return [reasons, time]


def agent_team_today_report(log: DataFrame, legs: DataFrame, events: DataFrame, slots: DataFrame,
                            agents: DataFrame, name_lookup: DataFrame, as_of: datetime,
                            teams: list[int] | None = None) -> DataFrame:
    """Per agent since midnight of ``as_of``: channel mix, five reason times and three shares."""
    begin = datetime(as_of.year, as_of.month, as_of.day)
    frames = (channel_metrics(log, legs, agents, begin, as_of, teams)
              + state_metrics(events, slots, agents, begin, as_of, teams))
    comb = ch.combine_metrics(["agent_id"], *frames)
    logged = F.col("logged_on_time")
    return _agent_labels(comb, agents, name_lookup).select(
        "team", "agent", "agent_id", *_channel_columns(), *TODAY_REASONS, "logged_on_time", "not_ready_time",
        ratio(F.col("post_processing_time"), logged).alias("post_processing_share"),
        ratio(F.col("outbound_time"), logged).alias("outbound_share"),
        ratio(F.col("not_ready_time"), logged).alias("not_ready_share"))


def daily_agent_scorecard_report(log: DataFrame, legs: DataFrame, events: DataFrame, slots: DataFrame,
                                 agents: DataFrame, name_lookup: DataFrame, begin: datetime | None = None,
                                 end: datetime | None = None, teams: list[int] | None = None) -> DataFrame:
    """The since-midnight scorecard for every whole day at once, keyed by (day, agent).

    Each day's row equals :func:`agent_team_today_report` run at that day's
    end.  Without bounds the inputs are taken whole (the stream twin passes
    only the rows of the days it recomputes).
    """
    frames = (channel_metrics(log, legs, agents, begin, end, teams, by_day=True)
              + state_metrics(events, slots, agents, begin, end, teams, by_day=True))
    comb = ch.combine_metrics(["day", "agent_id"], *frames)
    logged = F.col("logged_on_time")
    return _agent_labels(comb, agents, name_lookup).select(
        "day", "team", "agent", "agent_id", *_channel_columns(), *TODAY_REASONS, "logged_on_time",
        "not_ready_time", ratio(F.col("post_processing_time"), logged).alias("post_processing_share"),
        ratio(F.col("outbound_time"), logged).alias("outbound_share"),
        ratio(F.col("not_ready_time"), logged).alias("not_ready_share"))


def daily_agent_scorecard(spark: SparkSession, data_dir: str, begin=REPORT_BEGIN, end=REPORT_END,
                          teams: list[int] | None = None) -> DataFrame:
    """The since-midnight agent scorecard of every whole day of the period, keyed by (day, agent)."""
    cat = Catalog(spark, data_dir)
    return daily_agent_scorecard_report(cat.table("dial_log", in_range("time_from", begin, end)),
                                        cat.table("call_legs", switch_start_from(begin)),
                                        cat.table("agent_events", in_range("date_time", begin, end)),
                                        cat.table("agent_skill_intervals", in_range("date_time", begin, end)),
                                        cat.agents, cat.name_lookup, parse_ts(begin), parse_ts(end), teams)


def agent_team_today(spark: SparkSession, data_dir: str, as_of=LIVE_AS_OF,
                     teams: list[int] | None = None) -> DataFrame:
    """Since-midnight scorecard per agent: dialer, manual and inbound calls, reason times, shares."""
    cat = Catalog(spark, data_dir)
    run = parse_ts(as_of)
    midnight = datetime(run.year, run.month, run.day)
    return agent_team_today_report(cat.table("dial_log", in_range("time_from", midnight, run)),
                                   cat.table("call_legs", switch_start_from(midnight)),
                                   cat.table("agent_events", in_range("date_time", midnight, run)),
                                   cat.table("agent_skill_intervals", in_range("date_time", midnight, run)),
                                   cat.agents, cat.name_lookup, parse_ts(as_of), teams)


CAMPAIGN_PERFORMANCE_SQL = r"""
WITH d AS (SELECT DISTINCT *, CAST(time_from AS DATE) AS day FROM dial_log
           WHERE time_from >= TIMESTAMP '2025-03-01' AND time_from < TIMESTAMP '2025-04-01'),
l AS (SELECT DISTINCT * FROM call_legs
      WHERE date_time - to_seconds(duration) >= TIMESTAMP '2025-03-01'
        AND date_time - to_seconds(duration) <= TIMESTAMP '2025-04-01'),
k AS (SELECT l.*, ag.peripheral_number,
        (SELECT min(s.date_time - to_seconds(s.duration)) FROM l s
          WHERE s.router_call_key_day = l.router_call_key_day AND s.router_call_key = l.router_call_key) AS anchor,
        coalesce(TRY_CAST(nullif(regexp_extract(l.variable4, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT), 0) AS leg_contact
      FROM l JOIN agents ag ON ag.agent_id = l.agent_id),
x AS (SELECT d.*, k.talk_time AS lt, k.hold_time AS lh, k.work_time AS lw, k.date_time AS le
      FROM d LEFT JOIN k ON k.peripheral_number = d.agent_peripheral AND k.leg_contact = d.contact_id
        AND right(k.ani, 10) = right(d.phone_number, 10)
        AND d.client_dial_end - INTERVAL 2 SECOND <= k.anchor AND k.anchor < d.agent_distributed + INTERVAL 2 SECOND),
t AS (SELECT day, campaign_id, count(*) AS voice_calls, coalesce(sum(lt), 0) AS talk_time,
        count(*) FILTER (WHERE lt >= 1) AS calls_1s, coalesce(sum(lt) FILTER (WHERE lt >= 1), 0) AS calls_1s_time,
        count(*) FILTER (WHERE lt >= 5) AS calls_5s,
        sum(coalesce(lt, 0) + coalesce(lh, 0) + coalesce(lw, 0)) AS agent_time,
        sum(coalesce(CASE WHEN agent_peripheral IS NULL
              THEN CAST(epoch(date_trunc('second', coalesce(client_dial_end, time_to))) AS BIGINT)
              ELSE CAST(epoch(date_trunc('second', coalesce(le, client_dial_end))) AS BIGINT) END
            - CAST(epoch(date_trunc('second', client_dial_start)) AS BIGINT), 0)) AS campaign_time
      FROM x GROUP BY 1, 2),
g AS (SELECT day, campaign_id, count(DISTINCT agent_peripheral) AS agents FROM d
      WHERE agent_peripheral IS NOT NULL GROUP BY 1, 2),
a AS (SELECT day, campaign_id, count(*) AS attempts,
        count(*) FILTER (WHERE agent_peripheral IS NOT NULL OR phone_result_id = 209) AS successes,
        count(*) FILTER (WHERE agent_peripheral IS NULL AND phone_result_id = 209) AS lost
      FROM d WHERE client_dial_start IS NOT NULL GROUP BY 1, 2),
r AS (SELECT day, campaign_id, count(*) AS records FROM (
        SELECT DISTINCT CAST(insert_date AS DATE) AS day, campaign_id, contact_id FROM contacts
         WHERE insert_date >= TIMESTAMP '2025-03-01' AND insert_date < TIMESTAMP '2025-04-01'
        UNION
        SELECT DISTINCT CAST(last_return_to_work AS DATE), campaign_id, contact_id FROM contacts
         WHERE last_return_to_work >= TIMESTAMP '2025-03-01' AND last_return_to_work < TIMESTAMP '2025-04-01')
      GROUP BY 1, 2),
keys AS (SELECT day, campaign_id FROM t UNION SELECT day, campaign_id FROM g
         UNION SELECT day, campaign_id FROM a UNION SELECT day, campaign_id FROM r),
m AS (SELECT keys.day, keys.campaign_id, coalesce(r.records, 0) AS records, coalesce(g.agents, 0) AS agents,
        coalesce(t.campaign_time, 0) AS campaign_time, coalesce(a.attempts, 0) AS attempts,
        coalesce(a.successes, 0) AS successes, coalesce(a.lost, 0) AS lost,
        coalesce(t.agent_time, 0) AS agent_time, coalesce(t.voice_calls, 0) AS voice_calls,
        coalesce(t.talk_time, 0) AS talk_time, coalesce(t.calls_1s, 0) AS calls_1s,
        coalesce(t.calls_1s_time, 0) AS calls_1s_time, coalesce(t.calls_5s, 0) AS calls_5s
      FROM keys LEFT JOIN t USING (day, campaign_id) LEFT JOIN g USING (day, campaign_id)
      LEFT JOIN a USING (day, campaign_id) LEFT JOIN r USING (day, campaign_id))
SELECT m.day, m.campaign_id, n.name AS campaign_name, records, agents, campaign_time, attempts, successes, lost,
  CASE WHEN successes = 0 THEN 0 ELSE lost * 1.0 / successes END AS lost_share, agent_time,
  CASE WHEN agents = 0 THEN 0 ELSE agent_time * 1.0 / agents END AS agent_time_per_agent,
  voice_calls, talk_time, CASE WHEN calls_1s = 0 THEN 0 ELSE talk_time * 1.0 / calls_1s END AS avg_talk,
  CASE WHEN campaign_time = 0 THEN 0 ELSE talk_time * 1.0 / campaign_time END AS talk_share,
  calls_1s, calls_1s_time, calls_5s
FROM m LEFT JOIN name_lookup n ON n.kind = 'campaign' AND n.code = m.campaign_id
"""


def _channel_sql(begin: str, end: str, by_day: bool = False) -> str:
    """DuckDB statement of the per-agent channel mix for log rows in [begin, end)
    and legs whose local switch start lies in [begin, end]; with ``by_day``
    keyed by (day, agent), calls anchored within their day, and with the
    day's reason times, counters and shares added."""
    def share(num: str, den: str) -> str:
        return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num}) * 1.0 / ({den}) END"

    inbound = ("peripheral_call_type IN (2, 3, 4, 5, 6, 12) AND talk_time > 0 "
               "AND (variable1 IS NULL OR variable1 <> 'Исходящий')")
    day = "day, " if by_day else ""
    same_day = "AND s.leg_day = l.leg_day" if by_day else ""
    key_cols = ["day", "agent_id"] if by_day else ["agent_id"]
    keys = ", ".join(key_cols)
    using = f"USING ({keys})"
    states = ""
    state_cols = ""
    state_join = ""
    state_ids = ""
    if by_day:
        reason_sums = ", ".join(f"coalesce(sum(duration) FILTER (WHERE reason_code = {code}), 0) AS {name}"
                                for name, code in TODAY_REASONS.items())
        states = f""",
ev AS (SELECT CAST(date_time AS DATE) AS day, agent_id, {reason_sums}
       FROM (SELECT DISTINCT * FROM agent_events)
       WHERE date_time >= TIMESTAMP '{begin}' AND date_time < TIMESTAMP '{end}'
         AND agent_id IN (SELECT agent_id FROM agents) GROUP BY 1, 2),
sl AS (SELECT day, agent_id, sum(lo) AS logged_on_time, sum(nr) AS not_ready_time FROM (
         SELECT CAST(date_time AS DATE) AS day, agent_id, date_time, max(coalesce(logged_on_time, 0)) AS lo,
                max(coalesce(not_ready_time, 0)) AS nr
         FROM (SELECT DISTINCT * FROM agent_skill_intervals)
         WHERE date_time >= TIMESTAMP '{begin}' AND date_time < TIMESTAMP '{end}'
           AND agent_id IN (SELECT agent_id FROM agents) GROUP BY 1, 2, 3) GROUP BY 1, 2)"""
        state_ids = f" UNION SELECT {keys} FROM ev UNION SELECT {keys} FROM sl"
        state_join = f" LEFT JOIN ev {using} LEFT JOIN sl {using}"
        state_cols = ", " + ", ".join(f"coalesce({name}, 0) AS {name}" for name in TODAY_REASONS) + \
            ", coalesce(logged_on_time, 0) AS logged_on_time, coalesce(not_ready_time, 0) AS not_ready_time"
    tail = ""
    if by_day:
        tail = (", " + ", ".join(TODAY_REASONS) + ", logged_on_time, not_ready_time, "
                + share("post_processing_time", "logged_on_time") + " AS post_processing_share, "
                + share("outbound_time", "logged_on_time") + " AS outbound_share, "
                + share("not_ready_time", "logged_on_time") + " AS not_ready_share")
    return rf"""
WITH tcl AS (SELECT d.*, g.agent_id AS log_agent_id, CAST(d.time_from AS DATE) AS day
             FROM (SELECT DISTINCT * FROM dial_log) d
             JOIN agents g ON g.peripheral_number = d.agent_peripheral
             WHERE d.time_from >= TIMESTAMP '{begin}' AND d.time_from < TIMESTAMP '{end}'),
tcd AS (SELECT *, CAST(start_utc + INTERVAL 3 HOUR AS DATE) AS leg_day FROM (SELECT DISTINCT * FROM call_legs)
        WHERE start_utc + INTERVAL 3 HOUR >= TIMESTAMP '{begin}' AND start_utc + INTERVAL 3 HOUR <= TIMESTAMP '{end}'
          AND agent_id IN (SELECT agent_id FROM agents)),
k AS (SELECT l.*, ag.peripheral_number,
        (SELECT min(s.date_time - to_seconds(s.duration)) FROM tcd s
          WHERE s.router_call_key_day = l.router_call_key_day AND s.router_call_key = l.router_call_key {same_day}) AS anchor,
        coalesce(TRY_CAST(nullif(regexp_extract(l.variable4, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT), 0) AS leg_contact
      FROM tcd l JOIN agents ag ON ag.agent_id = l.agent_id),
x AS (SELECT tcl.*, k.agent_id AS leg_agent, k.talk_time AS lt
      FROM tcl LEFT JOIN k ON k.peripheral_number = tcl.agent_peripheral AND k.leg_contact = tcl.contact_id
        AND right(k.ani, 10) = right(tcl.phone_number, 10)
        AND tcl.client_dial_end - INTERVAL 2 SECOND <= k.anchor AND k.anchor < tcl.agent_distributed + INTERVAL 2 SECOND),
tries AS (SELECT {day}log_agent_id AS agent_id,
            count(*) FILTER (WHERE agent_peripheral IS NOT NULL OR phone_result_id = 209) AS successes
          FROM tcl WHERE client_dial_start IS NOT NULL GROUP BY ALL),
dialed AS (SELECT {day}leg_agent AS agent_id, count(*) AS voice_calls, coalesce(sum(lt), 0) AS talk_time,
             count(*) FILTER (WHERE lt >= 1) AS calls_1s, coalesce(sum(lt) FILTER (WHERE lt >= 1), 0) AS calls_1s_time,
             count(*) FILTER (WHERE lt >= 5) AS calls_5s
           FROM x WHERE leg_agent IS NOT NULL GROUP BY ALL),
manual AS (SELECT {"leg_day AS day, " if by_day else ""}agent_id, count(*) AS manual_calls,
             count(*) FILTER (WHERE talk_time >= 1) AS manual_calls_1s,
             coalesce(sum(talk_time) FILTER (WHERE talk_time >= 1), 0) AS manual_calls_1s_time,
             count(*) FILTER (WHERE talk_time >= 5) AS manual_calls_5s, coalesce(sum(talk_time), 0) AS manual_talk_time
           FROM tcd WHERE peripheral_call_type = 9 GROUP BY ALL),
inb AS (SELECT {"leg_day AS day, " if by_day else ""}agent_id, count(*) AS inbound_calls,
          sum(talk_time) AS inbound_talk_time, CAST(trunc(avg(talk_time)) AS BIGINT) AS inbound_avg_talk
        FROM tcd WHERE {inbound} GROUP BY ALL){states},
ids AS (SELECT {keys} FROM tries UNION SELECT {keys} FROM dialed UNION SELECT {keys} FROM manual
        UNION SELECT {keys} FROM inb{state_ids}),
m AS (SELECT {", ".join("ids." + k for k in key_cols)}, coalesce(voice_calls, 0) AS voice_calls,
        coalesce(successes, 0) AS successes,
        coalesce(calls_1s, 0) AS calls_1s, coalesce(calls_1s_time, 0) AS calls_1s_time,
        coalesce(calls_5s, 0) AS calls_5s, coalesce(talk_time, 0) AS talk_time,
        coalesce(manual_calls, 0) AS manual_calls, coalesce(manual_calls_1s, 0) AS manual_calls_1s,
        coalesce(manual_calls_1s_time, 0) AS manual_calls_1s_time, coalesce(manual_calls_5s, 0) AS manual_calls_5s,
        coalesce(manual_talk_time, 0) AS manual_talk_time, coalesce(inbound_calls, 0) AS inbound_calls,
        coalesce(inbound_talk_time, 0) AS inbound_talk_time, coalesce(inbound_avg_talk, 0) AS inbound_avg_talk
        {state_cols}
      FROM ids LEFT JOIN tries {using} LEFT JOIN dialed {using}
      LEFT JOIN manual {using} LEFT JOIN inb {using}{state_join})
SELECT {day}tm.name AS team, g.enterprise_name AS agent, m.agent_id, voice_calls, successes, calls_1s, calls_1s_time,
  calls_5s, talk_time, {share("talk_time", "calls_1s")} AS avg_talk,
  manual_calls, manual_calls_1s, manual_calls_1s_time, manual_calls_5s, manual_talk_time,
  {share("manual_talk_time", "manual_calls_1s")} AS avg_manual_talk,
  calls_1s + manual_calls_1s AS total_calls_1s, calls_5s + manual_calls_5s AS total_calls_5s,
  talk_time + manual_talk_time AS total_talk_time,
  {share("talk_time + manual_talk_time", "calls_1s + manual_calls_1s")} AS avg_total_talk,
  inbound_calls, inbound_talk_time, inbound_avg_talk{tail}
FROM m LEFT JOIN agents g ON g.agent_id = m.agent_id
LEFT JOIN name_lookup tm ON tm.kind = 'team' AND tm.code = g.team_id
"""


AGENT_CHANNEL_PERFORMANCE_SQL = _channel_sql("2025-03-01", "2025-04-01")
DAILY_AGENT_SCORECARD_SQL = _channel_sql("2025-03-01", "2025-04-01", by_day=True)


def _call_summary_sql() -> str:
    outcomes = rules.DIAL_OUTCOMES
    counts = ",\n        ".join(
        f"count(*) FILTER (WHERE phone_result_id IN ({', '.join(map(str, codes))})) AS n_{c}"
        for c, codes in outcomes.items())

    def share(num: str) -> str:
        return f"CASE WHEN attempts = 0 THEN 0.0 ELSE {num} * 1.0 / attempts END"

    return rf"""
WITH d AS (SELECT DISTINCT *, CAST(time_from AS DATE) AS day FROM dial_log
           WHERE time_from >= TIMESTAMP '2025-03-01' AND time_from < TIMESTAMP '2025-04-01'),
l AS (SELECT DISTINCT * FROM call_legs
      WHERE date_time - to_seconds(duration) >= TIMESTAMP '2025-03-01'
        AND date_time - to_seconds(duration) <= TIMESTAMP '2025-04-01'),
k AS (SELECT l.*, ag.peripheral_number,
        (SELECT min(s.date_time) FROM l s
          WHERE s.router_call_key_day = l.router_call_key_day AND s.router_call_key = l.router_call_key) AS anchor,
        coalesce(TRY_CAST(nullif(regexp_extract(l.variable4, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT), 0) AS leg_contact
      FROM l JOIN agents ag ON ag.agent_id = l.agent_id),
x AS (SELECT d.day, d.campaign_id, d.agent_peripheral, k.talk_time AS lt, k.hold_time AS lh
      FROM d LEFT JOIN k ON k.peripheral_number = d.agent_peripheral AND k.leg_contact = d.contact_id
        AND right(k.ani, 10) = right(d.phone_number, 10)
        AND d.client_dial_end - INTERVAL 2 SECOND <= k.anchor AND k.anchor < d.agent_distributed + INTERVAL 2 SECOND),
t AS (SELECT day, campaign_id, coalesce(sum(lt), 0) AS talk_time,
        CAST(trunc(avg(lt)) AS BIGINT) + CAST(trunc(avg(lh)) AS BIGINT) AS avg_talk_hold, count(*) AS voice_calls
      FROM x WHERE agent_peripheral IS NOT NULL GROUP BY 1, 2),
a AS (SELECT day, campaign_id, count(*) AS attempts,
        {counts}
      FROM d WHERE client_dial_start IS NOT NULL GROUP BY 1, 2),
r AS (SELECT day, campaign_id, count(*) AS records FROM (
        SELECT DISTINCT CAST(insert_date AS DATE) AS day, campaign_id, contact_id FROM contacts
         WHERE insert_date >= TIMESTAMP '2025-03-01' AND insert_date < TIMESTAMP '2025-04-01'
        UNION
        SELECT DISTINCT CAST(last_return_to_work AS DATE), campaign_id, contact_id FROM contacts
         WHERE last_return_to_work >= TIMESTAMP '2025-03-01' AND last_return_to_work < TIMESTAMP '2025-04-01')
      GROUP BY 1, 2),
keys AS (SELECT day, campaign_id FROM t UNION SELECT day, campaign_id FROM a UNION SELECT day, campaign_id FROM r),
m AS (SELECT keys.day, keys.campaign_id, coalesce(r.records, 0) AS records, coalesce(a.attempts, 0) AS attempts,
        coalesce(t.talk_time, 0) AS talk_time, coalesce(t.avg_talk_hold, 0) AS avg_talk_hold,
        coalesce(t.voice_calls, 0) AS voice_calls,
        {", ".join(f"coalesce(a.n_{c}, 0) AS n_{c}" for c in outcomes)}
      FROM keys LEFT JOIN t USING (day, campaign_id) LEFT JOIN a USING (day, campaign_id)
      LEFT JOIN r USING (day, campaign_id))
SELECT m.day, m.campaign_id, n.name AS campaign_name, records, attempts, talk_time, avg_talk_hold, voice_calls,
  {", ".join(f"n_{c}" for c in outcomes)},
  {share("n_voice")} AS share_voice, {share("n_wrong_number")} AS share_wrong_number,
  {share("n_fax_machine")} AS share_fax_machine
FROM m LEFT JOIN name_lookup n ON n.kind = 'campaign' AND n.code = m.campaign_id
"""


CAMPAIGN_CALL_SUMMARY_SQL = _call_summary_sql()


AGENT_TEAM_TODAY_SQL = _channel_sql(LIVE_AS_OF.strftime("%Y-%m-%d 00:00:00"),
                                    LIVE_AS_OF.strftime("%Y-%m-%d %H:%M:%S"), by_day=True)
