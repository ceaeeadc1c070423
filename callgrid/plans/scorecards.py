"""Agent scorecards: period performance, agent x skill with summary rows, and the
period x agent report by location.

Inputs are the event log (sessions and not-ready pieces), the agent x skill
15-minute counters and the call legs.  Agent-level counters (logged on,
ready, not ready) repeat on every skill row of a slot, so each slot gives
its largest value once; skill-level counters add up across skills.  Every
subject is aggregated on its own, per agent (and skill, or period), and the
small aggregates are joined on those keys.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.functions.columns import floor_to_seconds, int_div, parse_ts, ratio, ts_lit, zero
from callgrid.operators import legs as lg
from callgrid.operators.agent_time import daily_login_bounds
from callgrid.operators.counters import TALK_COUNTERS
from callgrid.operators.dialer import lookup_names
from callgrid.operators.state_time import period_key, state_time_pivot
from callgrid.plans import REPORT_BEGIN, REPORT_END, align_to_slots, in_range, scope_agents
from callgrid.sources.agent_sessions import AgentSessions
from callgrid.sources.tables import Catalog

# Reason codes summed by the period scorecard: column -> code.  Code 0 counts
# only on not-ready rows (the state right after a login).
SCORECARD_REASONS = ({f"{name}_time": code for code, name in rules.BUSINESS_REASONS.items()}
                     | {f"{name}_time": code for code, name in rules.SYSTEM_REASONS.items()}
                     | {"non_queue_call_time": 50005})

SKILL_COUNTERS = ["calls_handled", "calls_answered", "agent_out_calls", "abandon_ring_calls", "hold_time",
                  "reserved_state_time", "handled_calls_time", "handled_calls_talk_time",
                  "incoming_calls_on_hold_time", "agent_out_calls_time", *TALK_COUNTERS]


def _between(c: str, begin: datetime, end: datetime) -> Column:
    return (F.col(c) >= ts_lit(begin)) & (F.col(c) < ts_lit(end))


def _wrap() -> Column:
    """Wrap seconds of a counter row; a null in either part zeroes both."""
    return F.coalesce(F.col("work_ready_time") + F.col("work_not_ready_time"), F.lit(0))


def slot_counters(slots: DataFrame, keys: list) -> DataFrame:
    """Counters per key in one two-level aggregation.

    Per (agent, slot, keys): the largest agent-level value (logged on,
    ready, not ready; repeated on every skill row) and the null-as-zero
    sums of the per-skill counters, wrap included.  Then everything is
    summed per key.
    """
    per_slot_keys = list(dict.fromkeys(["agent_id", "date_time", *keys]))
    per_slot = slots.groupBy(*per_slot_keys).agg(
        F.max(zero("logged_on_time")).alias("_lo"), F.max(zero("avail_time")).alias("_rd"),
        F.max(zero("not_ready_time")).alias("_nr"),
        *[F.sum(zero(c)).alias(c) for c in SKILL_COUNTERS], F.sum(_wrap()).alias("wrap_time"),
        F.sum(zero("work_ready_time") + zero("work_not_ready_time")).alias("work_time"))
    return per_slot.groupBy(*keys).agg(
        F.sum("_lo").cast("bigint").alias("logged_on_time"), F.sum("_rd").cast("bigint").alias("ready_time"),
        F.sum("_nr").cast("bigint").alias("not_ready_time"),
        *[F.sum(c).cast("bigint").alias(c) for c in SKILL_COUNTERS + ["wrap_time", "work_time"]])


def _agent_display(agents: DataFrame, first_last: bool) -> DataFrame:
    name = (F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")) if first_last
            else F.concat(F.col("last_name"), F.lit(" "), F.col("first_name")))
    return agents.select(F.col("agent_id").alias("_ag"), name.alias("agent_name"),
                         F.col("enterprise_name").alias("agent_login"), F.col("team_id").alias("_team"))


# --- Period scorecard per agent ---------------------------------------------

def agent_performance_report(events: DataFrame, slots: DataFrame, agents: DataFrame, begin: datetime,
                             end: datetime, teams: list[int] | None = None,
                             agent_ids: list[int] | None = None) -> DataFrame:
    """Per agent with events and counters in [begin, end): state time, reason sums, averages, OCC, UTZ.

    Reason sums are unclipped event durations of every event type; the
    outbound average runs over all of the agent's events.  Per-call
    averages divide by handled + outbound calls (0 when none); occupancy is
    work / (work + ready + reserved) and utilization (work + ready +
    reserved) / (logged on - lunch), where work = hold + wrap +
    post-processing + outbound reasons + inbound and outbound talk.
    """
    sl = scope_agents(slots.where(_between("date_time", begin, end)), agents, teams, agent_ids)
    ev = events.where(_between("date_time", begin, end)).join(sl.select("agent_id").distinct(), "agent_id", "left_semi")
    reason_cols = []
    for name, code in SCORECARD_REASONS.items():
        hit = F.col("reason_code") == code
        if code == 0:
            hit = hit & (F.col("event") == rules.EVENT_NOT_READY)
        reason_cols.append(F.sum(F.when(hit, F.col("duration")).otherwise(0)).cast("bigint").alias(name))
    outbound_avg = F.avg(F.when(F.col("reason_code") == rules.REASON_OUTBOUND, F.col("duration")).otherwise(0))
    reasons = ev.groupBy("agent_id").agg(*reason_cols, outbound_avg.cast("bigint").alias("outbound_avg_time"))
    out = slot_counters(sl, ["agent_id"]).join(reasons, "agent_id")
    handled, out_calls = F.col("calls_handled"), F.col("agent_out_calls")
    n = handled + out_calls
    in_talk = F.col("talk_in_time") + F.col("talk_other_time") + F.col("talk_reserve_time")
    out_talk = F.col("talk_out_time") + F.col("talk_auto_out_time") + F.col("talk_preview_time")
    r120, r80, lunch = F.col("post_processing_time"), F.col("outbound_time"), F.col("lunch_time")
    ready, reserved, logged = F.col("ready_time"), F.col("reserved_state_time"), F.col("logged_on_time")
    work = F.col("hold_time") + F.col("wrap_time") + r120 + r80 + in_talk + out_talk
    utz = F.when(logged - F.col("not_ready_time") == 0, F.lit(0.0)).otherwise(
        F.try_divide((work + ready + reserved).cast("double"), (logged - lunch).cast("double")))
    people = _agent_display(agents, first_last=True)
    return (out.join(people, out["agent_id"] == people["_ag"], "left")
            .select("agent_id", "agent_name", "agent_login", "logged_on_time", "ready_time", "not_ready_time",
                    (logged - ready - F.col("not_ready_time")).alias("busy_time"),
                    ratio(r120, logged).alias("post_processing_share"), ratio(r80, logged).alias("outbound_share"),
                    ratio(F.col("not_ready_time"), logged).alias("not_ready_share"),
                    F.col("calls_handled").alias("handled"), F.col("agent_out_calls").alias("out_calls"),
                    int_div(in_talk + out_talk, n).alias("avg_talk"), int_div(F.col("wrap_time"), n).alias("avg_wrap"),
                    int_div(F.col("hold_time"), n).alias("avg_hold"), int_div(r120, n).alias("avg_post_processing"),
                    int_div(ready + reserved, n).alias("avg_ready"), int_div(in_talk, handled).alias("avg_in_talk"),
                    int_div(out_talk, out_calls).alias("avg_out_talk"),
                    ratio(work, work + ready + reserved).alias("occ"), utz.alias("utz"),
                    *SCORECARD_REASONS, "outbound_avg_time"))


def agent_performance(spark: SparkSession, data_dir: str, begin=REPORT_BEGIN, end=REPORT_END,
                      teams: list[int] | None = None, agent_ids: list[int] | None = None) -> DataFrame:
    """Per-agent period scorecard: state times, reason sums, per-call averages, occupancy, utilization."""
    cat, (begin, end) = Catalog(spark, data_dir), align_to_slots(begin, end)
    return agent_performance_report(cat.table("agent_events", in_range("date_time", begin, end)),
                                    cat.table("agent_skill_intervals", in_range("date_time", begin, end)),
                                    cat.agents, begin, end, teams, agent_ids)


# --- Agent x skill with agent summary rows ------------------------------------


def _scorecard_inputs(cat: Catalog, begin: datetime, end: datetime,
                      sessions: AgentSessions | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Events, counters of the period, and legs up to the repeat-call look-ahead.

    A login may be open since long before the period, and a later logout closes it.  The
    stored ``sessions`` know both; without them, logins and logouts of any age are read.
    Not-ready rows end within a quarter hour of their start, so those of the period and the
    day after are enough.
    """
    near = in_range("date_time", begin, end + timedelta(days=1))
    if sessions:
        events = (cat.table("agent_events", near & (F.col("event") == rules.EVENT_NOT_READY))
                  .unionByName(sessions.logins_and_logouts(begin, end), allowMissingColumns=True))
    else:
        events = cat.table("agent_events", near | (F.col("event") != rules.EVENT_NOT_READY))
    return (events,
            cat.table("agent_skill_intervals", in_range("date_time", begin, end)),
            cat.table("call_legs", in_range("date_time", begin, end + timedelta(minutes=480))))


def _handling(df: DataFrame) -> list[Column]:
    busy = (F.col("ready_time") + F.col("hold_time") + F.col("reserved_state_time") + F.col("wrap_time")
            + sum(F.col(c) for c in TALK_COUNTERS))
    login, nr = F.col("login_time"), F.col("not_ready_time")
    return [int_div(F.col("handled_calls_time"), F.col("calls_handled")).alias("aht"),
            ratio(F.col("handled_calls_time"), busy, None).alias("occ"),
            ratio(login - nr, login, None).alias("utz")]


def repeat_served(legs: DataFrame, begin: datetime, end: datetime, lookahead_minutes: int = 480) -> DataFrame:
    """Distinct (agent, skill, caller) of period legs whose caller is a multi-leg caller."""
    ahead = legs.where(_between("date_time", begin, end + timedelta(minutes=lookahead_minutes)))
    callers = lg.multi_leg_callers(ahead.select("ani", *lg.CALL_KEY, "date_time", "duration"))
    return (legs.where(_between("date_time", begin, end) & F.col("agent_id").isNotNull() & F.col("ani").isNotNull())
            .select("agent_id", "skill_id", "ani").distinct().join(callers, "ani", "left_semi"))


REASON_COLUMNS = [f"{name}_time" for name in rules.BUSINESS_REASONS.values()] + ["other_time"]

SKILL_REPORT_COLUMNS = ["agent_id", "agent_name", "order_id", "skill_id", "skill_name", "login_time",
                        "not_ready_time", "ready_time", "calls_handled", "handled_calls_time", "aht", "occ", "utz",
                        "calls_answered", "abandon_ring_calls", "hold_time", "wrap_time", "reserved_state_time",
                        "talk_time", *REASON_COLUMNS, "repeat_anis", "repeat_share"]


def agent_skill_rows(events: DataFrame, slots: DataFrame, legs: DataFrame, agents: DataFrame,
                     name_lookup: DataFrame, begin: datetime, end: datetime, as_of: datetime | None,
                     skills: list[int] | None = None, agent_ids: list[int] | None = None,
                     teams: list[int] | None = None, hide_default: bool = False,
                     require_events: bool = False) -> DataFrame:
    """Agent x skill rows (order 0) and one summary row per agent (order 1).

    Without a skill list, skills are those the agents worked in the period,
    minus the default skill.  Skill rows take time and calls from that
    skill's counters; the summary row takes logged-on and not-ready time
    from the event log (clipped to the period, open sessions counted up to
    ``as_of`` unless it is None), ready time from the counters, and calls
    from all skills.  Both carry the agent's clipped reason times and the
    distinct multi-leg callers served, with their share of answered plus
    ring-abandoned calls.
    """
    skill_dict = name_lookup.where(F.col("kind") == "skill")
    default = skill_dict.where(F.col("name").contains(rules.DEFAULT_SKILL_MARKER)).select(F.col("code").alias("skill_id"))
    in_period = scope_agents(slots.where(_between("date_time", begin, end)), agents, teams, agent_ids)
    chosen = (in_period.where(F.col("skill_id").isin(list(skills))) if skills
              else in_period.join(default, "skill_id", "left_anti"))
    if hide_default:
        chosen = chosen.join(default, "skill_id", "left_anti")
    members = chosen.select("agent_id").distinct()
    if require_events:
        members = members.join(events.where(_between("date_time", begin, end)).select("agent_id"),
                               "agent_id", "left_semi")
        chosen = chosen.join(members, "agent_id", "left_semi")
    all_skills = in_period.join(members, "agent_id", "left_semi")

    ev = events.join(members, "agent_id", "left_semi")
    states = state_time_pivot(ev, 0, begin, end, as_of).drop("period")
    breaks = states.select("agent_id", *REASON_COLUMNS)

    served = repeat_served(legs, begin, end)
    skill_repeat = served.groupBy("agent_id", "skill_id").agg(F.count(F.lit(1)).alias("repeat_anis"))
    agent_repeat = (served.select("agent_id", "ani").distinct()
                    .groupBy("agent_id").agg(F.count(F.lit(1)).alias("repeat_anis")))
    skill_rows = (slot_counters(chosen, ["agent_id", "skill_id"])
                  .withColumnRenamed("logged_on_time", "login_time")
                  .join(breaks, "agent_id", "left")
                  .join(skill_repeat, ["agent_id", "skill_id"], "left")
                  .withColumn("order_id", F.lit(0)))
    agent_rows = (slot_counters(all_skills, ["agent_id"]).drop("logged_on_time", "not_ready_time")
                  .join(states.select("agent_id", "login_time", "not_ready_time", *REASON_COLUMNS), "agent_id", "left")
                  .join(agent_repeat, "agent_id", "left")
                  .withColumn("skill_id", F.lit(None).cast("bigint"))
                  .withColumn("order_id", F.lit(1)))

    def finish(df: DataFrame) -> DataFrame:
        df = df.na.fill(0, ["login_time", "not_ready_time", "repeat_anis", *REASON_COLUMNS])
        offered = F.col("calls_answered") + F.col("abandon_ring_calls")
        return df.select("*", *_handling(df), sum(F.col(c) for c in TALK_COUNTERS).alias("talk_time"),
                         ratio(F.col("repeat_anis"), offered).alias("repeat_share"))

    rows = finish(skill_rows).unionByName(finish(agent_rows), allowMissingColumns=True)
    return rows


def agent_skill_report(rows: DataFrame, agents: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """The rows of :func:`agent_skill_rows` with agent and skill names."""
    names = lookup_names(name_lookup, "skill", "_sk", "skill_name", rtrim=True)
    people = _agent_display(agents, first_last=False)
    out = (rows.join(names, rows["skill_id"] == names["_sk"], "left")
           .join(people, rows["agent_id"] == people["_ag"], "left"))
    return out.select(*SKILL_REPORT_COLUMNS)


def report_totals_report(rows: DataFrame, agents: DataFrame) -> DataFrame:
    """Total rows over the output of :func:`agent_skill_rows`: per team, and one for the whole report.

    Call measures add up over skill rows; logged-on and not-ready time over
    agent rows, so an agent with several skills counts once.  Ratios are
    formed from the sums.  Agents without a team, or unknown, share the team
    row whose team is null.  No input rows give no total rows.
    """
    def total(c: str, order: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("order_id") == order, F.col(c))), F.lit(0))

    counted = rows.join(agents.select("agent_id", "team_id"), "agent_id", "left")
    busy = ["ready_time", "hold_time", "reserved_state_time", "work_time", *TALK_COUNTERS]
    sums = counted.rollup("team_id").agg(
        F.grouping("team_id").alias("_all"), F.count_if(F.col("order_id") == 1).alias("agents"),
        total("calls_handled", 0).alias("handled"),
        (total("calls_answered", 0) + total("abandon_ring_calls", 0)).alias("offered"),
        total("repeat_anis", 0).alias("repeat_anis"), total("login_time", 1).alias("login_time"),
        total("not_ready_time", 1).alias("not_ready_time"), total("handled_calls_time", 0).alias("_handle"),
        sum(total(c, 0) for c in busy).alias("_busy"))
    login = F.col("login_time")
    return sums.select(
        F.when(F.col("_all") == 1, "report").otherwise("team").alias("level"), "team_id", "agents", "handled",
        "offered", "repeat_anis", "login_time", "not_ready_time",
        int_div(F.col("_handle"), F.col("handled")).alias("aht"), ratio(F.col("_handle"), F.col("_busy"), None).alias("occ"),
        ratio(login - F.col("not_ready_time"), login, None).alias("utz"),
        ratio(F.col("repeat_anis"), F.col("offered")).alias("repeat_share"))


def report_totals(spark: SparkSession, data_dir: str, begin=REPORT_BEGIN, end=REPORT_END,
                  skills: list[int] | None = None, agent_ids: list[int] | None = None,
                  as_of=REPORT_END, sessions: AgentSessions | None = None) -> DataFrame:
    """Totals of the agent x skill report, per team and overall."""
    cat = Catalog(spark, data_dir)
    begin, end = align_to_slots(begin, end)
    events, slots, legs = _scorecard_inputs(cat, begin, end, sessions)
    rows = agent_skill_rows(events, slots, legs, cat.agents, cat.name_lookup, begin, end,
                            parse_ts(as_of), skills, agent_ids)
    return report_totals_report(rows, cat.agents)


def agent_skill_performance(spark: SparkSession, data_dir: str, begin=REPORT_BEGIN, end=REPORT_END,
                            skills: list[int] | None = None, agent_ids: list[int] | None = None,
                            as_of=REPORT_END, sessions: AgentSessions | None = None) -> DataFrame:
    """Agent x skill rows plus an agent summary row: state times, handling KPIs, repeat-call shares."""
    cat = Catalog(spark, data_dir)
    begin, end = align_to_slots(begin, end)
    events, slots, legs = _scorecard_inputs(cat, begin, end, sessions)
    rows = agent_skill_rows(events, slots, legs, cat.agents, cat.name_lookup, begin, end,
                            parse_ts(as_of), skills, agent_ids)
    return agent_skill_report(rows, cat.agents, cat.name_lookup)


def team_skill_performance(spark: SparkSession, data_dir: str, begin=REPORT_BEGIN, end=REPORT_END,
                           teams: list[int] | None = None, skills: list[int] | None = None,
                           agent_ids: list[int] | None = None, sessions: AgentSessions | None = None) -> DataFrame:
    """The agent x skill report scoped by team: default skill hidden, open sessions not counted,
    and agents without events in the period left out."""
    cat = Catalog(spark, data_dir)
    begin, end = align_to_slots(begin, end)
    events, slots, legs = _scorecard_inputs(cat, begin, end, sessions)
    rows = agent_skill_rows(events, slots, legs, cat.agents, cat.name_lookup, begin, end,
                            None, skills, agent_ids, teams, hide_default=True, require_events=True)
    return agent_skill_report(rows, cat.agents, cat.name_lookup)


# --- Period x agent by location -----------------------------------------------

def location_teams(name_lookup: DataFrame, locations: list[int] | None, teams: list[int] | None) -> DataFrame:
    """Team ids of the chosen locations (teams carry their location as parent), narrowed by ``teams``."""
    t = name_lookup.where(F.col("kind") == "team").select(F.col("code").alias("team_id"),
                                                          F.col("parent_code").alias("location_id"))
    if locations:
        t = t.where(F.col("location_id").isin(list(locations)))
    if teams:
        t = t.where(F.col("team_id").isin(list(teams)))
    return t


def team_intervals_report(events: DataFrame, slots: DataFrame, legs: DataFrame, agents: DataFrame,
                          name_lookup: DataFrame, begin: datetime, end: datetime, grain: int,
                          as_of: datetime | None, locations: list[int] | None = None,
                          teams: list[int] | None = None, agent_ids: list[int] | None = None) -> DataFrame:
    """Period x agent rows for the teams of the chosen locations.

    Inbound: entered (answered + ring abandons), handled, AHT, OCC, UTZ and
    inbound wrap from the counters of slots starting in the period.
    Outbound: legs matched to their agent-skill slot; attempts, successes
    (talk and slot outbound time), talk, distinct numbers dialed and
    reached.  State: clipped logged-on, not-ready and reason seconds.
    Counter rows are kept only where the agent has state time in the period
    (inner join).  First login and last logout come from the period's day.
    """
    scope = agents.join(location_teams(name_lookup, locations, teams), "team_id")
    if agent_ids:
        scope = scope.where(F.col("agent_id").isin(list(agent_ids)))
    members = scope.select("agent_id")
    sl = (slots.where(_between("date_time", begin, end)).join(members, "agent_id", "left_semi")
          .withColumn("period", period_key("date_time", grain, begin)))
    inbound = slot_counters(sl, ["agent_id", "period"]).drop("logged_on_time", "not_ready_time")

    out_legs = (legs.where(_between("date_time", begin, end) & lg.is_outbound()
                           & F.col("agent_id").isNotNull() & F.col("skill_id").isNotNull())
                .join(members, "agent_id", "left_semi")
                .select("agent_id", "skill_id", floor_to_seconds("date_time", rules.SLOT_SECONDS).alias("_slot"),
                        "talk_time", "work_time", "digits_dialed"))
    slot_time = sl.select("agent_id", "skill_id", F.col("date_time").alias("_slot"), "period",
                          "agent_out_calls_time")
    matched = out_legs.join(slot_time, ["agent_id", "skill_id", "_slot"])
    success = F.coalesce((F.col("talk_time") != 0) & (F.col("agent_out_calls_time") > 0), F.lit(False))
    outbound = matched.groupBy("agent_id", "period").agg(
        F.count(F.lit(1)).alias("out_attempts"), F.count_if(success).alias("out_successes"),
        F.coalesce(F.sum(F.when(success, F.col("talk_time"))), F.lit(0)).cast("bigint").alias("out_talk_time"),
        F.coalesce(F.sum(F.when(success, zero("work_time"))), F.lit(0)).cast("bigint").alias("out_wrap_time"),
        F.countDistinct("digits_dialed").alias("numbers_dialed"),
        F.countDistinct(F.when(success, F.col("digits_dialed"))).alias("numbers_reached"))

    ev = events.join(members, "agent_id", "left_semi")
    states = state_time_pivot(ev, grain, begin, end, as_of)
    bounds = (daily_login_bounds(events.where(_between("date_time", begin, end)).join(members, "agent_id", "left_semi"))
              .select(F.col("agent_id").alias("_b_agent"), F.col("day").alias("_b_day"), "first_login", "last_logout"))

    rows = (states.join(inbound, ["agent_id", "period"])
            .join(outbound, ["agent_id", "period"], "left")
            .join(bounds, (F.col("agent_id") == F.col("_b_agent")) & (F.to_date("period") == F.col("_b_day")), "left")
            .na.fill(0, ["out_attempts", "out_successes", "out_talk_time", "out_wrap_time",
                         "numbers_dialed", "numbers_reached"]))
    entered = F.col("calls_answered") + F.col("abandon_ring_calls")
    busy = (F.col("ready_time") + F.col("hold_time") + F.col("reserved_state_time") + F.col("wrap_time")
            + sum(F.col(c) for c in TALK_COUNTERS))
    login = F.col("login_time")
    people = _agent_display(agents, first_last=False)
    team_names = lookup_names(name_lookup, "team", "_tm", "team")
    loc_names = lookup_names(name_lookup, "location", "_loc", "location")
    team_loc = name_lookup.where(F.col("kind") == "team").select(F.col("code").alias("_tl"),
                                                                 F.col("parent_code").alias("_loc_id"))
    out = (rows.join(people, rows["agent_id"] == people["_ag"], "left")
           .join(team_names, F.col("_team") == team_names["_tm"], "left")
           .join(team_loc, F.col("_team") == team_loc["_tl"], "left")
           .join(loc_names, F.col("_loc_id") == loc_names["_loc"], "left"))
    return out.select(
        "period", "location", "team", "agent_id", "agent_name", entered.alias("entered"),
        F.col("calls_handled").alias("handled"), int_div(F.col("handled_calls_time"), F.col("calls_handled")).alias("aht"),
        ratio(F.col("handled_calls_time"), busy, None).alias("occ"),
        ratio(login - F.col("not_ready_time"), login, None).alias("utz"),
        (F.col("handled_calls_time") - F.col("handled_calls_talk_time") - F.col("incoming_calls_on_hold_time"))
        .alias("inbound_wrap_time"),
        int_div(F.col("handled_calls_talk_time") + F.col("incoming_calls_on_hold_time"), F.col("calls_handled"))
        .alias("inbound_aht_no_wrap"),
        "out_attempts", "out_successes", "out_talk_time",
        int_div(F.col("out_talk_time") + F.col("wrap_time"), F.col("out_attempts")).alias("out_aht"),
        int_div(F.col("out_talk_time"), F.col("out_attempts")).alias("out_aht_no_wrap"),
        "numbers_dialed", "numbers_reached",
        ratio(F.col("numbers_reached"), F.col("numbers_dialed"), None).alias("reach"),
        "login_time", "ready_time", "not_ready_time", *REASON_COLUMNS, "first_login", "last_logout")


def team_intervals_by_location(spark: SparkSession, data_dir: str, begin=REPORT_BEGIN, end=REPORT_END,
                               grain: int = 1, locations: list[int] | None = None,
                               teams: list[int] | None = None, agent_ids: list[int] | None = None,
                               as_of=REPORT_END, sessions: AgentSessions | None = None) -> DataFrame:
    """Period x agent report by location: inbound and outbound KPIs, clipped state time, login bounds."""
    cat = Catalog(spark, data_dir)
    begin, end = align_to_slots(begin, end)
    events, slots, legs = _scorecard_inputs(cat, begin, end, sessions)
    return team_intervals_report(events, slots, legs, cat.agents,
                                 cat.name_lookup, begin, end, grain, parse_ts(as_of),
                                 locations, teams, agent_ids)


def _int_div_sql(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0 ELSE CAST(trunc(({num}) / ({den})) AS BIGINT) END"


def _agent_performance_sql() -> str:
    reasons = []
    for name, code in SCORECARD_REASONS.items():
        extra = " AND event = 3" if code == 0 else ""
        reasons.append(f"sum(CASE WHEN reason_code = {code}{extra} THEN duration ELSE 0 END) AS {name}")
    sums = [f"sum(coalesce({c}, 0)) AS {c}" for c in SKILL_COUNTERS]
    n = "(calls_handled + agent_out_calls)"
    in_talk = "(talk_in_time + talk_other_time + talk_reserve_time)"
    out_talk = "(talk_out_time + talk_auto_out_time + talk_preview_time)"
    work = f"(hold_time + wrap_time + post_processing_time + outbound_time + {in_talk} + {out_talk})"

    def share(num: str, den: str) -> str:
        return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num}) * 1.0 / ({den}) END"

    return f"""
WITH s AS (SELECT DISTINCT * FROM agent_skill_intervals
           WHERE date_time >= TIMESTAMP '2025-03-01' AND date_time < TIMESTAMP '2025-04-01'),
e AS (SELECT DISTINCT * FROM agent_events
      WHERE date_time >= TIMESTAMP '2025-03-01' AND date_time < TIMESTAMP '2025-04-01'
        AND agent_id IN (SELECT agent_id FROM s)),
lvl AS (SELECT agent_id, date_time, max(coalesce(logged_on_time, 0)) AS lo, max(coalesce(avail_time, 0)) AS rd,
          max(coalesce(not_ready_time, 0)) AS nr FROM s GROUP BY 1, 2),
a AS (SELECT agent_id, sum(lo) AS logged_on_time, sum(rd) AS ready_time, sum(nr) AS not_ready_time
      FROM lvl GROUP BY 1),
k AS (SELECT agent_id, {", ".join(sums)},
        sum(coalesce(work_ready_time + work_not_ready_time, 0)) AS wrap_time FROM s GROUP BY 1),
r AS (SELECT agent_id, {", ".join(reasons)},
        CAST(trunc(avg(CASE WHEN reason_code = 80 THEN duration ELSE 0 END)) AS BIGINT) AS outbound_avg_time
      FROM e GROUP BY 1),
x AS (SELECT * FROM a JOIN k USING (agent_id) JOIN r USING (agent_id))
SELECT x.agent_id, g.first_name || ' ' || g.last_name AS agent_name, g.enterprise_name AS agent_login,
  logged_on_time, ready_time, not_ready_time, logged_on_time - ready_time - not_ready_time AS busy_time,
  {share("post_processing_time", "logged_on_time")} AS post_processing_share,
  {share("outbound_time", "logged_on_time")} AS outbound_share,
  {share("not_ready_time", "logged_on_time")} AS not_ready_share,
  calls_handled AS handled, agent_out_calls AS out_calls,
  {_int_div_sql(f"{in_talk} + {out_talk}", n)} AS avg_talk, {_int_div_sql("wrap_time", n)} AS avg_wrap,
  {_int_div_sql("hold_time", n)} AS avg_hold, {_int_div_sql("post_processing_time", n)} AS avg_post_processing,
  {_int_div_sql("ready_time + reserved_state_time", n)} AS avg_ready,
  {_int_div_sql(in_talk, "calls_handled")} AS avg_in_talk, {_int_div_sql(out_talk, "agent_out_calls")} AS avg_out_talk,
  {share(work, f"{work} + ready_time + reserved_state_time")} AS occ,
  CASE WHEN logged_on_time - not_ready_time = 0 THEN 0.0
       WHEN logged_on_time - lunch_time = 0 THEN NULL
       ELSE ({work} + ready_time + reserved_state_time) * 1.0 / (logged_on_time - lunch_time) END AS utz,
  {", ".join(SCORECARD_REASONS)}, outbound_avg_time
FROM x LEFT JOIN agents g ON g.agent_id = x.agent_id
"""


AGENT_PERFORMANCE_SQL = _agent_performance_sql()


def _agent_skill_sql(as_of: str | None, hide_default: bool, require_events: bool) -> str:
    """DuckDB statement of the agent x skill report over March 2025 (skills inferred, all agents)."""
    b, e = "TIMESTAMP '2025-03-01'", "TIMESTAMP '2025-04-01'"
    secs = "CAST(epoch(date_trunc('second', {})) AS BIGINT)"
    b_s, e_s = secs.format(b), secs.format(e)
    opened = ""
    if as_of is not None:
        as_s = secs.format(f"TIMESTAMP '{as_of}'")
        opened = f"""
      UNION ALL
      SELECT DISTINCT agent_id, {secs.format('date_time')} AS s, greatest({as_s}, {secs.format('date_time')}) AS t
      FROM ev i WHERE event = 1 AND NOT EXISTS (
        SELECT 1 FROM ev o WHERE o.agent_id = i.agent_id AND o.event = 2 AND o.date_time > i.date_time)"""
    business = ", ".join(str(c) for c in rules.BUSINESS_REASONS)
    reasons = ", ".join(f"coalesce(sum(sec) FILTER (WHERE reason_code = {code}), 0) AS {name}_time"
                        for code, name in rules.BUSINESS_REASONS.items())
    members = "SELECT DISTINCT agent_id FROM chosen0"
    if require_events:
        members += (" WHERE agent_id IN (SELECT agent_id FROM (SELECT DISTINCT * FROM agent_events) "
                    f"WHERE date_time >= {b} AND date_time < {e})")
    hide = "AND skill_id NOT IN (SELECT code FROM dflt)" if hide_default else ""
    counters = ", ".join(f"sum(coalesce({c}, 0)) AS {c}" for c in SKILL_COUNTERS)
    per_slot = f"""max(coalesce(logged_on_time, 0)) AS lo, max(coalesce(avail_time, 0)) AS rd,
        max(coalesce(not_ready_time, 0)) AS nr, {counters},
        sum(coalesce(work_ready_time + work_not_ready_time, 0)) AS wrap_time"""
    sums = "sum(lo) AS login_time, sum(rd) AS ready_time, sum(nr) AS not_ready_time, " + \
        ", ".join(f"sum({c}) AS {c}" for c in SKILL_COUNTERS + ["wrap_time"])
    reason_cols = [f"{name}_time" for name in rules.BUSINESS_REASONS.values()] + ["other_time"]

    def finish(alias: str) -> str:
        busy = f"({alias}.ready_time + {alias}.hold_time + {alias}.reserved_state_time + {alias}.wrap_time + " + \
            " + ".join(f"{alias}.{c}" for c in TALK_COUNTERS) + ")"
        return f"""CASE WHEN {alias}.calls_handled = 0 THEN 0
            ELSE CAST(trunc({alias}.handled_calls_time / {alias}.calls_handled) AS BIGINT) END AS aht,
          CASE WHEN {busy} = 0 THEN NULL ELSE {alias}.handled_calls_time * 1.0 / {busy} END AS occ,
          CASE WHEN {alias}.login_time = 0 THEN NULL
            ELSE ({alias}.login_time - {alias}.not_ready_time) * 1.0 / {alias}.login_time END AS utz,
          {" + ".join(f"{alias}.{c}" for c in TALK_COUNTERS)} AS talk_time,
          CASE WHEN {alias}.calls_answered + {alias}.abandon_ring_calls = 0 THEN 0.0
            ELSE {alias}.repeat_anis * 1.0 / ({alias}.calls_answered + {alias}.abandon_ring_calls) END AS repeat_share"""

    common = ("login_time, not_ready_time, ready_time, calls_handled, handled_calls_time, aht, occ, utz, "
              "calls_answered, abandon_ring_calls, hold_time, wrap_time, reserved_state_time, talk_time, "
              + ", ".join(reason_cols) + ", repeat_anis, repeat_share")
    return f"""
WITH dflt AS (SELECT code FROM name_lookup WHERE kind = 'skill' AND contains(name, '{rules.DEFAULT_SKILL_MARKER}')),
inp AS (SELECT * FROM (SELECT DISTINCT * FROM agent_skill_intervals) WHERE date_time >= {b} AND date_time < {e}),
chosen0 AS (SELECT * FROM inp WHERE skill_id NOT IN (SELECT code FROM dflt) {hide}),
mem AS ({members}),
chosen AS (SELECT * FROM chosen0 WHERE agent_id IN (SELECT agent_id FROM mem)),
allsk AS (SELECT * FROM inp WHERE agent_id IN (SELECT agent_id FROM mem)),
ev AS (SELECT * FROM (SELECT DISTINCT * FROM agent_events)
       WHERE date_time >= {b} - INTERVAL 2 DAY AND agent_id IN (SELECT agent_id FROM mem)),
sess AS (SELECT agent_id, {secs.format('date_time')} - duration AS s, {secs.format('date_time')} AS t
         FROM ev WHERE event = 2{opened}),
lg AS (SELECT agent_id, sum(least(t, {e_s}) - greatest(s, {b_s})) AS login_time FROM sess
       WHERE least(t, {e_s}) >= greatest(s, {b_s}) GROUP BY 1),
nrs AS (SELECT agent_id, reason_code, least({secs.format('date_time')}, {e_s})
          - greatest({secs.format('date_time')} - duration, {b_s}) AS sec
        FROM ev WHERE event = 3
          AND least({secs.format('date_time')}, {e_s}) >= greatest({secs.format('date_time')} - duration, {b_s})),
nr AS (SELECT agent_id, sum(sec) AS not_ready_time, {reasons},
         coalesce(sum(sec) FILTER (WHERE reason_code NOT IN ({business})), 0) AS other_time
       FROM nrs GROUP BY 1),
st AS (SELECT coalesce(lg.agent_id, nr.agent_id) AS agent_id, coalesce(lg.login_time, 0) AS login_time,
         coalesce(nr.not_ready_time, 0) AS not_ready_time,
         {", ".join(f"coalesce(nr.{c}, 0) AS {c}" for c in reason_cols)}
       FROM lg FULL JOIN nr ON nr.agent_id = lg.agent_id),
legs AS (SELECT DISTINCT * FROM call_legs),
callers AS (SELECT ani FROM legs WHERE date_time >= {b} AND date_time < {e} + INTERVAL 480 MINUTE AND ani IS NOT NULL
            GROUP BY ani, router_call_key_day, router_call_key
            HAVING count(*) > 1 AND max(floor({secs.format('date_time')} / 60.0))
                   - min(floor(({secs.format('date_time')} - duration) / 60.0)) BETWEEN 1 AND 1439),
served AS (SELECT DISTINCT agent_id, skill_id, ani FROM legs
           WHERE date_time >= {b} AND date_time < {e} AND agent_id IS NOT NULL AND ani IN (SELECT ani FROM callers)),
skrep AS (SELECT agent_id, skill_id, count(*) AS repeat_anis FROM served GROUP BY 1, 2),
agrep AS (SELECT agent_id, count(DISTINCT ani) AS repeat_anis FROM served GROUP BY 1),
sk AS (SELECT agent_id, skill_id, {sums} FROM (
         SELECT agent_id, skill_id, date_time, {per_slot} FROM chosen GROUP BY 1, 2, 3) GROUP BY 1, 2),
ag AS (SELECT agent_id, {sums} FROM (
         SELECT agent_id, date_time, {per_slot} FROM allsk GROUP BY 1, 2) GROUP BY 1),
skr AS (SELECT sk.*, {", ".join(f"coalesce(st.{c}, 0) AS {c}" for c in reason_cols)},
          coalesce(skrep.repeat_anis, 0) AS repeat_anis
        FROM sk LEFT JOIN st ON st.agent_id = sk.agent_id
        LEFT JOIN skrep ON skrep.agent_id = sk.agent_id AND skrep.skill_id = sk.skill_id),
agr AS (SELECT ag.agent_id, ag.ready_time, {", ".join(f"ag.{c}" for c in SKILL_COUNTERS + ["wrap_time"])},
          coalesce(st.login_time, 0) AS login_time, coalesce(st.not_ready_time, 0) AS not_ready_time,
          {", ".join(f"coalesce(st.{c}, 0) AS {c}" for c in reason_cols)},
          coalesce(agrep.repeat_anis, 0) AS repeat_anis
        FROM ag LEFT JOIN st ON st.agent_id = ag.agent_id LEFT JOIN agrep ON agrep.agent_id = ag.agent_id),
rows AS (SELECT agent_id, 0 AS order_id, skill_id, {finish("skr")}, skr.*
           EXCLUDE (agent_id, skill_id) FROM skr
         UNION ALL BY NAME
         SELECT agent_id, 1 AS order_id, CAST(NULL AS BIGINT) AS skill_id, {finish("agr")}, agr.* EXCLUDE (agent_id)
         FROM agr)
SELECT r.agent_id, g.last_name || ' ' || g.first_name AS agent_name, r.order_id, r.skill_id,
  rtrim(n.name) AS skill_name, {common}
FROM rows r LEFT JOIN agents g ON g.agent_id = r.agent_id
LEFT JOIN name_lookup n ON n.kind = 'skill' AND n.code = r.skill_id
"""


AGENT_SKILL_PERFORMANCE_SQL = _agent_skill_sql("2025-04-01 00:00:00", hide_default=False, require_events=False)
TEAM_SKILL_PERFORMANCE_SQL = _agent_skill_sql(None, hide_default=True, require_events=True)


def _team_intervals_sql(as_of: str) -> str:
    """DuckDB statement of the period x agent report: March 2025, day grain, all locations."""
    b, e = "TIMESTAMP '2025-03-01'", "TIMESTAMP '2025-04-01'"
    secs = "CAST(epoch(date_trunc('second', {})) AS BIGINT)"
    b_s, e_s, as_s = secs.format(b), secs.format(e), secs.format(f"TIMESTAMP '{as_of}'")
    dt = secs.format("date_time")
    business = ", ".join(str(c) for c in rules.BUSINESS_REASONS)
    reason_cols = [f"{name}_time" for name in rules.BUSINESS_REASONS.values()] + ["other_time"]
    reasons = ", ".join(f"coalesce(sum(sec) FILTER (WHERE reason_code = {code}), 0) AS {name}_time"
                        for code, name in rules.BUSINESS_REASONS.items())
    counters = ", ".join(f"sum(coalesce({c}, 0)) AS {c}" for c in SKILL_COUNTERS)
    sums = ", ".join(f"sum({c}) AS {c}" for c in SKILL_COUNTERS + ["wrap_time"])
    busy = "(ready_time + hold_time + reserved_state_time + wrap_time + " + " + ".join(TALK_COUNTERS) + ")"

    def spread(src: str, extra: str) -> str:
        """Clip (agent, [s, t]) rows of ``src`` to the range and explode them over days."""
        return f"""(SELECT agent_id{extra}, to_timestamp(p)::TIMESTAMP AS period,
                 least(t2, p + 86400) - greatest(s2, p) AS sec
          FROM (SELECT agent_id{extra}, greatest(s, {b_s}) AS s2, least(t, {e_s}) AS t2 FROM {src}) c,
               unnest(generate_series(least(s2, t2) - (least(s2, t2) % 86400), t2 - (t2 % 86400), 86400)) AS g(p)
          WHERE t2 >= s2 AND p < {e_s})"""

    return f"""
WITH mem AS (SELECT agent_id FROM agents WHERE team_id IN (SELECT code FROM name_lookup WHERE kind = 'team')),
sl AS (SELECT *, to_timestamp({dt} - {dt} % 86400)::TIMESTAMP AS period
       FROM (SELECT DISTINCT * FROM agent_skill_intervals)
       WHERE date_time >= {b} AND date_time < {e} AND agent_id IN (SELECT agent_id FROM mem)),
inb AS (SELECT agent_id, period, sum(rd) AS ready_time, {sums} FROM (
          SELECT agent_id, date_time, period, max(coalesce(avail_time, 0)) AS rd, {counters},
                 sum(coalesce(work_ready_time + work_not_ready_time, 0)) AS wrap_time
          FROM sl GROUP BY 1, 2, 3) GROUP BY 1, 2),
ol AS (SELECT agent_id, skill_id, to_timestamp({dt} - {dt} % 900)::TIMESTAMP AS slot, talk_time, work_time,
         digits_dialed
       FROM (SELECT DISTINCT * FROM call_legs)
       WHERE date_time >= {b} AND date_time < {e}
         AND (peripheral_call_type = 9 OR (peripheral_call_type = 10 AND length(digits_dialed) >= 10))
         AND agent_id IS NOT NULL AND skill_id IS NOT NULL AND agent_id IN (SELECT agent_id FROM mem)),
om AS (SELECT ol.*, sl.period, coalesce(ol.talk_time <> 0 AND sl.agent_out_calls_time > 0, false) AS ok
       FROM ol JOIN sl ON sl.agent_id = ol.agent_id AND sl.skill_id = ol.skill_id AND sl.date_time = ol.slot),
outb AS (SELECT agent_id, period, count(*) AS out_attempts, count(*) FILTER (WHERE ok) AS out_successes,
           coalesce(sum(talk_time) FILTER (WHERE ok), 0) AS out_talk_time,
           count(DISTINCT digits_dialed) AS numbers_dialed,
           count(DISTINCT CASE WHEN ok THEN digits_dialed END) AS numbers_reached
         FROM om GROUP BY 1, 2),
ev AS (SELECT * FROM (SELECT DISTINCT * FROM agent_events)
       WHERE date_time >= {b} - INTERVAL 2 DAY AND agent_id IN (SELECT agent_id FROM mem)),
sess AS (SELECT agent_id, {dt} - duration AS s, {dt} AS t FROM ev WHERE event = 2
         UNION ALL
         SELECT DISTINCT agent_id, {dt} AS s, greatest({as_s}, {dt}) AS t
         FROM ev i WHERE event = 1 AND NOT EXISTS (
           SELECT 1 FROM ev o WHERE o.agent_id = i.agent_id AND o.event = 2 AND o.date_time > i.date_time)),
nrsp AS (SELECT agent_id, reason_code, {dt} - duration AS s, {dt} AS t FROM ev WHERE event = 3),
lg AS (SELECT agent_id, period, sum(sec) AS login_time FROM {spread("sess", "")} GROUP BY 1, 2),
nr AS (SELECT agent_id, period, sum(sec) AS not_ready_time, {reasons},
         coalesce(sum(sec) FILTER (WHERE reason_code NOT IN ({business})), 0) AS other_time
       FROM (SELECT agent_id, reason_code, period, sum(sec) AS sec FROM {spread("nrsp", ", reason_code")}
             GROUP BY 1, 2, 3) GROUP BY 1, 2),
st AS (SELECT coalesce(lg.agent_id, nr.agent_id) AS agent_id, coalesce(lg.period, nr.period) AS period,
         coalesce(lg.login_time, 0) AS login_time, coalesce(nr.not_ready_time, 0) AS not_ready_time,
         {", ".join(f"coalesce(nr.{c}, 0) AS {c}" for c in reason_cols)}
       FROM lg FULL JOIN nr ON nr.agent_id = lg.agent_id AND nr.period = lg.period),
bd AS (SELECT agent_id, CAST(date_time AS DATE) AS day,
         min(date_time) FILTER (WHERE event = 1) AS first_login,
         max(login_date_time + to_seconds(duration)) FILTER (WHERE event = 2) AS last_logout
       FROM (SELECT DISTINCT * FROM agent_events)
       WHERE date_time >= {b} AND date_time < {e} AND agent_id IN (SELECT agent_id FROM mem) GROUP BY 1, 2),
r AS (SELECT st.*, inb.* EXCLUDE (agent_id, period), coalesce(outb.out_attempts, 0) AS out_attempts,
        coalesce(outb.out_successes, 0) AS out_successes, coalesce(outb.out_talk_time, 0) AS out_talk_time,
        coalesce(outb.numbers_dialed, 0) AS numbers_dialed, coalesce(outb.numbers_reached, 0) AS numbers_reached,
        bd.first_login, bd.last_logout
      FROM st JOIN inb ON inb.agent_id = st.agent_id AND inb.period = st.period
      LEFT JOIN outb ON outb.agent_id = st.agent_id AND outb.period = st.period
      LEFT JOIN bd ON bd.agent_id = st.agent_id AND bd.day = CAST(st.period AS DATE))
SELECT r.period, loc.name AS location, tm.name AS team, r.agent_id, g.last_name || ' ' || g.first_name AS agent_name,
  calls_answered + abandon_ring_calls AS entered, calls_handled AS handled,
  CASE WHEN calls_handled = 0 THEN 0 ELSE CAST(trunc(handled_calls_time / calls_handled) AS BIGINT) END AS aht,
  CASE WHEN {busy} = 0 THEN NULL ELSE handled_calls_time * 1.0 / {busy} END AS occ,
  CASE WHEN login_time = 0 THEN NULL ELSE (login_time - not_ready_time) * 1.0 / login_time END AS utz,
  handled_calls_time - handled_calls_talk_time - incoming_calls_on_hold_time AS inbound_wrap_time,
  CASE WHEN calls_handled = 0 THEN 0
    ELSE CAST(trunc((handled_calls_talk_time + incoming_calls_on_hold_time) / calls_handled) AS BIGINT)
  END AS inbound_aht_no_wrap,
  out_attempts, out_successes, out_talk_time,
  CASE WHEN out_attempts = 0 THEN 0 ELSE CAST(trunc((out_talk_time + wrap_time) / out_attempts) AS BIGINT) END AS out_aht,
  CASE WHEN out_attempts = 0 THEN 0 ELSE CAST(trunc(out_talk_time / out_attempts) AS BIGINT) END AS out_aht_no_wrap,
  numbers_dialed, numbers_reached,
  CASE WHEN numbers_dialed = 0 THEN NULL ELSE numbers_reached * 1.0 / numbers_dialed END AS reach,
  login_time, ready_time, not_ready_time, {", ".join(reason_cols)}, first_login, last_logout
FROM r LEFT JOIN agents g ON g.agent_id = r.agent_id
LEFT JOIN name_lookup tm ON tm.kind = 'team' AND tm.code = g.team_id
LEFT JOIN name_lookup loc ON loc.kind = 'location' AND loc.code = tm.parent_code
"""


TEAM_INTERVALS_BY_LOCATION_SQL = _team_intervals_sql("2025-04-01 00:00:00")
