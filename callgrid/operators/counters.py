"""KPIs from the 15-minute interval counters.

Counter tables are already aggregated by the switch, so every KPI is a sum
(or max) per key followed by column arithmetic: one shuffle, with partial
aggregation before it.  Null counters read as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.functions.columns import int_div, ratio, zero

TALK_COUNTERS = ["talk_in_time", "talk_out_time", "talk_other_time", "talk_auto_out_time",
                 "talk_preview_time", "talk_reserve_time"]


def sum_counters(df: DataFrame, keys: list, counters: list[str]) -> DataFrame:
    """Null-as-zero sums of ``counters`` per key."""
    return df.groupBy(*keys).agg(*[F.sum(zero(c)).alias(c) for c in counters])


def agent_time_budget(slots: DataFrame) -> DataFrame:
    """Per agent: logged-on, ready, not-ready and busy seconds.

    Agent counters repeat on every skill row of a slot, so each slot takes
    the maximum over its skills before the per-agent sum.
    """
    per_slot = slots.groupBy("agent_id", "date_time").agg(
        F.max(zero("logged_on_time")).alias("lo"), F.max(zero("avail_time")).alias("rd"),
        F.max(zero("not_ready_time")).alias("nr"))
    per_agent = per_slot.groupBy("agent_id").agg(
        F.sum("lo").alias("logged_on"), F.sum("rd").alias("ready"), F.sum("nr").alias("not_ready"))
    return per_agent.select(
        "agent_id", "logged_on", "ready", "not_ready",
        (F.col("logged_on") - F.col("ready") - F.col("not_ready")).alias("busy"),
        ratio(F.col("not_ready"), F.col("logged_on")).alias("not_ready_share"))


def handling_kpis(slots: DataFrame, keys: list[str]) -> DataFrame:
    """Handled calls, average handle time, occupancy and utilization per key.

    aht = handled time div handled calls (0 when none); occ = handled time /
    (ready + hold + reserved + both wrap counters + six talk counters) and
    utz = (logged on - not ready) / logged on, each null on a zero divisor.
    """
    counters = (["calls_handled", "handled_calls_time", "avail_time", "hold_time",
                 "reserved_state_time", "work_ready_time", "work_not_ready_time",
                 "logged_on_time", "not_ready_time"] + TALK_COUNTERS)
    s = sum_counters(slots, keys, counters)
    busy = (F.col("avail_time") + F.col("hold_time") + F.col("reserved_state_time")
            + F.col("work_ready_time") + F.col("work_not_ready_time")
            + sum(F.col(c) for c in TALK_COUNTERS))
    return s.select(
        *keys,
        F.col("calls_handled").cast("bigint").alias("handled"),
        int_div(F.col("handled_calls_time"), F.col("calls_handled")).alias("aht"),
        ratio(F.col("handled_calls_time"), busy, None).alias("occ"),
        ratio(F.col("logged_on_time") - F.col("not_ready_time"), F.col("logged_on_time"), None).alias("utz"))


def queue_kpis(slots: DataFrame, keys: list) -> DataFrame:
    """Queue KPIs per key; every zero divisor is replaced by 1.

    abandons = in queue + to agent; offered = answered + abandons;
    answer_speed = wait div answered; abandon_wait = (ring + queue abandon
    time) div abandons; sl30 = service-level calls / offered; lcr = abandons
    / offered; aht = (handled time + reserved) / handled; peak = max queued.
    """
    counters = ["calls_answered", "calls_handled", "router_calls_aband_q",
                "router_calls_aband_to_agent", "service_level_calls", "answer_wait_time",
                "abandon_ring_time", "router_delay_q_aband_time", "handled_calls_time",
                "reserved_state_time"]
    s = slots.groupBy(*keys).agg(*[F.sum(zero(c)).alias(c) for c in counters],
                                 F.max("router_max_calls_queued").alias("peak_queued"))

    def one(c):
        return F.when(c == 0, F.lit(1)).otherwise(c)

    abandons = F.col("router_calls_aband_q") + F.col("router_calls_aband_to_agent")
    offered = F.col("calls_answered") + abandons
    return s.select(
        *[k if isinstance(k, str) else k for k in keys],
        offered.cast("bigint").alias("offered"),
        F.col("calls_answered").cast("bigint").alias("answered"),
        F.col("calls_handled").cast("bigint").alias("handled"),
        abandons.cast("bigint").alias("abandons"),
        int_div(F.col("answer_wait_time"), one(F.col("calls_answered"))).alias("answer_speed"),
        int_div(F.col("abandon_ring_time") + F.col("router_delay_q_aband_time"), one(abandons)).alias("abandon_wait"),
        (F.col("service_level_calls").cast("double") / one(offered)).alias("sl30"),
        (abandons.cast("double") / one(offered)).alias("lcr"),
        ((F.col("handled_calls_time") + F.col("reserved_state_time")).cast("double")
         / one(F.col("calls_handled"))).alias("aht"),
        "peak_queued")
