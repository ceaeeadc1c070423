"""Call-leg operators: channel flags, milestones, call roll-ups and call paths.

A call is the set of legs sharing a call key (router_call_key_day,
router_call_key).  Calls have a handful of legs, so windows and self-joins
partitioned by the call key stay small and evenly spread; unrouted calls
(day 0) still carry distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callgrid.functions import rules
from callgrid.functions.columns import EPOCH, add_seconds, epoch_seconds, zero

CALL_KEY = ["router_call_key_day", "router_call_key"]


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def is_manual() -> Column:
    return _flag(F.col("peripheral_call_type") == rules.CALL_TYPE_MANUAL_OUT)


def is_inbound() -> Column:
    return _flag(F.col("peripheral_call_type").isin(rules.INBOUND_CALL_TYPES)
                 & (F.col("talk_time") > 0)
                 & (F.col("variable1").isNull() | (F.col("variable1") != rules.OUTGOING_MARK)))


def is_outbound() -> Column:
    dialer_out = ((F.col("peripheral_call_type") == rules.CALL_TYPE_DIALER)
                  & (F.length("digits_dialed") >= 10))
    return _flag((F.col("peripheral_call_type") == rules.CALL_TYPE_MANUAL_OUT) | dialer_out)


def is_transfer() -> Column:
    return _flag(F.col("call_disposition").isin(rules.TRANSFER_DISPOSITIONS))


def classify_legs(legs: DataFrame) -> DataFrame:
    """Add manual, inbound, outbound and transfer flags; a null input gives false."""
    return legs.select("*", is_manual().alias("is_manual"), is_inbound().alias("is_inbound"),
                       is_outbound().alias("is_outbound"), is_transfer().alias("is_transfer"))


def leg_start(end: str = "date_time") -> Column:
    """Start of a leg: its end stamp minus its whole duration."""
    return add_seconds(end, -F.col("duration"))


def leg_milestones(legs: DataFrame) -> DataFrame:
    """Begin, connect, alert, answer and disconnect moments of each leg."""
    begin = add_seconds("date_time", -F.col("duration"))
    return legs.select(
        "*",
        begin.alias("begin_ts"),
        add_seconds(begin, F.col("delay_time")).alias("connect_ts"),
        add_seconds(begin, F.col("ring_time") + F.col("delay_time")).alias("alert_ts"),
        add_seconds("date_time", -(F.col("talk_time") + F.col("hold_time") + F.col("work_time"))).alias("answer_ts"),
        add_seconds("date_time", -F.col("work_time")).alias("disconnect_ts"))


def dialed_number() -> Column:
    """Dialed number of a leg: digits dialed, else DNIS."""
    return F.coalesce(F.col("digits_dialed"), F.col("dnis"))


def rollup_calls(legs: DataFrame) -> DataFrame:
    """One row per (dialed number, caller, call key) with span, lowest type and longest leg."""
    return (legs.groupBy(dialed_number().alias("dn"), "ani", *CALL_KEY)
            .agg(F.min(leg_start()).alias("first_start"),
                 F.max("date_time").alias("last_end"),
                 F.min("call_type_id").alias("call_type_id"),
                 F.max("duration").alias("full_duration"),
                 F.count(F.lit(1)).alias("legs")))


def _micros(c: str) -> Column:
    """Microseconds since the zone-less epoch (no session time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(c))


def next_agent_leg(legs: DataFrame, eligible: Column | None = None) -> DataFrame:
    """Each leg with the eligible legs of its call at the earliest strictly later end.

    Eligible legs default to those that reached an agent.  Ties at that end
    give one row each; a leg with none gets one row of nulls.  The earliest
    later end is a running minimum over a range frame of the call's window,
    and the candidates are joined back on the call key, which the window
    already partitions by.
    """
    eligible = F.col("agent_id").isNotNull() if eligible is None else eligible
    w = (Window.partitionBy(*CALL_KEY).orderBy(_micros("date_time"))
         .rangeBetween(1, Window.unboundedFollowing))
    src = legs.withColumn("_next_end", F.min(F.when(eligible, F.col("date_time"))).over(w))
    cand = legs.where(eligible).select(
        *[F.col(k).alias(f"_c_{k}") for k in CALL_KEY],
        F.col("recovery_key").alias("next_leg_key"), F.col("date_time").alias("next_end"),
        F.col("skill_id").alias("next_skill_id"), F.col("agent_id").alias("next_agent_id"))
    cond = [src[k] == cand[f"_c_{k}"] for k in CALL_KEY] + [src["_next_end"] == cand["next_end"]]
    return (src.join(cand, cond, "left")
            .drop(*[f"_c_{k}" for k in CALL_KEY], "_next_end"))


def attach_route_to_leg(legs: DataFrame, routes: DataFrame) -> DataFrame:
    """Each leg with the routing decisions that delivered it.

    A route matches when it belongs to the same call, its label is the leg's
    extension, and its time lies in [end - (ring + talk + hold + work + 1) s,
    end).  Legs without a match keep one row with null route columns.
    """
    window = zero("ring_time") + zero("talk_time") + zero("hold_time") + zero("work_time") + 1
    lg = legs.select("*", add_seconds("date_time", -window).alias("_from"),
                     F.col("instrument_port").cast("string").alias("_port"))
    rt = routes.select(*[F.col(k).alias(f"_r_{k}") for k in CALL_KEY],
                       F.col("recovery_key").alias("route_key"), "router_queue_time",
                       F.col("call_type_id").alias("route_call_type_id"),
                       F.col("label").alias("_label"), F.col("date_time").alias("route_time"))
    cond = ([lg[k] == rt[f"_r_{k}"] for k in CALL_KEY]
            + [lg["_port"] == rt["_label"], rt["route_time"] >= lg["_from"],
               rt["route_time"] < lg["date_time"]])
    return lg.join(rt, cond, "left").drop(*[f"_r_{k}" for k in CALL_KEY], "_from", "_port", "_label")


def transfer_source_skill(legs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Per (call, target skill): skill(s) of the latest transferred leg before the target.

    Sources must end strictly before the latest target leg of that skill in
    the call; ties at the latest source end give one row per distinct source
    skill.  Pairs without a source are absent.  Targets come from ``legs``;
    sources from ``history`` when given (a report limits its targets to the
    period but looks for sources in all stored legs), else from ``legs``.
    """
    history = legs if history is None else history
    targets = (legs.where(F.col("skill_id").isNotNull())
               .groupBy(*CALL_KEY, F.col("skill_id").alias("target_skill_id"))
               .agg(F.max("date_time").alias("_last_target")))
    sources = history.where(is_transfer() & F.col("skill_id").isNotNull()).select(
        *[F.col(k).alias(f"_s_{k}") for k in CALL_KEY],
        F.col("skill_id").alias("source_skill_id"), F.col("date_time").alias("source_end"))
    cond = [targets[k] == sources[f"_s_{k}"] for k in CALL_KEY] + [
        sources["source_end"] < targets["_last_target"]]
    pairs = targets.join(sources, cond).drop(*[f"_s_{k}" for k in CALL_KEY])
    w = Window.partitionBy(*CALL_KEY, "target_skill_id")
    return (pairs.withColumn("_latest", F.max("source_end").over(w))
            .where(F.col("source_end") == F.col("_latest"))
            .select(*CALL_KEY, "target_skill_id", "source_skill_id", "source_end")
            .distinct())


def with_transfer_source(legs: DataFrame) -> DataFrame:
    """Add ``transferred_from``: the skill of the latest leg of the call that ended in a transfer before this leg's end.

    Null where the call had no such leg; of several at the same moment, the largest skill id counts.
    """
    before = (Window.partitionBy(*CALL_KEY).orderBy(_micros("date_time"))
              .rangeBetween(Window.unboundedPreceding, -1))
    source = F.when(is_transfer() & F.col("skill_id").isNotNull(), F.struct("date_time", "skill_id"))
    return legs.withColumn("transferred_from", F.max(source).over(before)["skill_id"])


def with_neighbour_ends(legs: DataFrame, eligible: Column | None = None) -> DataFrame:
    """Add ``prev_end`` and ``next_eligible_end`` to every leg.

    prev_end: the latest end of a leg of the same call strictly before this
    leg's end.  next_eligible_end: the earliest strictly later end of an
    eligible leg of the call (default: legs that an agent with a skill took).  Both are range
    frames over one window partitioned by the call key, so Spark sorts each
    call once for the pair.
    """
    eligible = F.col("skill_id").isNotNull() & F.col("agent_id").isNotNull() if eligible is None else eligible
    order = Window.partitionBy(*CALL_KEY).orderBy(_micros("date_time"))
    before = order.rangeBetween(Window.unboundedPreceding, -1)
    after = order.rangeBetween(1, Window.unboundedFollowing)
    return legs.select("*", F.max("date_time").over(before).alias("prev_end"),
                       F.min(F.when(eligible, F.col("date_time"))).over(after).alias("next_eligible_end"))


def transfer_targets(marked: DataFrame, sources: DataFrame, eligible: Column | None = None) -> DataFrame:
    """Each source leg with the eligible legs of its call at ``next_eligible_end``.

    ``marked`` is the output of :func:`with_neighbour_ends` over all legs of
    the period; ``sources`` a subset of it.  Adds ``target_key``,
    ``target_end``, ``target_skill_id`` and ``wait_seconds``: whole seconds
    from the source leg's end to the latest leg end before the target's end
    (null without a target).  Ties at the target end give one row each.
    """
    eligible = F.col("skill_id").isNotNull() & F.col("agent_id").isNotNull() if eligible is None else eligible
    targets = marked.where(eligible).select(
        *[F.col(k).alias(f"_t_{k}") for k in CALL_KEY],
        F.col("recovery_key").alias("target_key"), F.col("date_time").alias("target_end"),
        F.col("skill_id").alias("target_skill_id"), F.col("prev_end").alias("_target_prev"))
    cond = ([sources[k] == targets[f"_t_{k}"] for k in CALL_KEY]
            + [sources["next_eligible_end"] == targets["target_end"]])
    return (sources.join(targets, cond, "left")
            .withColumn("wait_seconds", epoch_seconds("_target_prev") - epoch_seconds("date_time"))
            .drop(*[f"_t_{k}" for k in CALL_KEY], "_target_prev"))


def call_full_duration(legs: DataFrame) -> DataFrame:
    """Per call key: the longest leg's duration, which spans the whole call."""
    return legs.groupBy(*CALL_KEY).agg(F.max("duration").alias("full_duration"))


def minute_number(ts: Column) -> Column:
    """Whole minutes since the epoch (the minute boundary a stamp lies after)."""
    return F.floor(ts / F.lit(60))


def multi_leg_callers(legs: DataFrame, min_span: int = 1, max_span: int = 1439) -> DataFrame:
    """Callers (ani) with a call of more than one leg spanning a bounded number of minutes.

    A call's span counts the minute boundaries between its earliest leg start
    (end - duration) and its latest leg end; it must lie in
    [``min_span``, ``max_span``].  Null callers are never returned.  The
    per-call aggregate is partial before the shuffle, and only distinct
    callers leave it, so a caller with a huge number of calls costs one row.
    """
    end_s = epoch_seconds("date_time")
    calls = (legs.where(F.col("ani").isNotNull())
             .groupBy("ani", *CALL_KEY)
             .agg(F.count(F.lit(1)).alias("_legs"),
                  F.min(minute_number(end_s - F.col("duration"))).alias("_first"),
                  F.max(minute_number(end_s)).alias("_last")))
    span = F.col("_last") - F.col("_first")
    return (calls.where((F.col("_legs") > 1) & (span >= min_span) & (span <= max_span))
            .select("ani").distinct())
