"""Per-channel call measures and the stacking combinator that joins them.

Reports that mix subjects (dialer attempts, linked legs, manual calls,
inbound calls, agent state time) aggregate each subject on its own, then
stack the small aggregates, padded with zeros, and sum them per key.  A key
present in any subject survives, and the stack costs one shuffle of
already-aggregated rows instead of a chain of outer joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.operators.legs import is_inbound, is_manual


def combine_metrics(keys: list[str], *frames: DataFrame) -> DataFrame:
    """Stack per-key aggregates, padding absent measures with 0, and sum them per key."""
    measures: list[str] = []
    types: dict[str, str] = {}
    for f in frames:
        for field in f.schema.fields:
            if field.name not in keys and field.name not in types:
                measures.append(field.name)
                types[field.name] = field.dataType.simpleString()
    padded = [f.select(*keys, *[(F.col(m) if m in f.columns else F.lit(0)).cast(types[m]).alias(m)
                                for m in measures]) for f in frames]
    stacked = padded[0]
    for f in padded[1:]:
        stacked = stacked.unionByName(f)
    return stacked.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def int_avg(c: str | Column) -> Column:
    """Average of whole numbers truncated toward zero; nulls skipped; null when none."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.sum(col) / F.count(col)).cast("bigint")


def talk_thresholds(talk: str, prefix: str) -> list[Column]:
    """Calls with talk >= 1 s and >= 5 s, and talk seconds of the former."""
    t = F.col(talk)
    return [F.count_if(t >= 1).alias(f"{prefix}calls_1s"),
            F.coalesce(F.sum(F.when(t >= 1, t)), F.lit(0)).cast("bigint").alias(f"{prefix}calls_1s_time"),
            F.count_if(t >= 5).alias(f"{prefix}calls_5s")]


def attempt_counts(log: DataFrame, keys: list[str]) -> DataFrame:
    """Dialing attempts, successes and lost calls per key (rows with a dial start)."""
    lost_code = F.coalesce(F.col("phone_result_id") == rules.LOST_RESULT, F.lit(False))
    has_agent = F.col("agent_peripheral").isNotNull()
    return (log.where(F.col("client_dial_start").isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(has_agent | lost_code).alias("successes"),
                 F.count_if(~has_agent & lost_code).alias("lost")))


def linked_talk(linked: DataFrame, keys: list[str]) -> DataFrame:
    """Linked rows, their talk and talk thresholds per key (unlinked rows count as rows)."""
    return linked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("voice_calls"),
        F.coalesce(F.sum("leg_talk_time"), F.lit(0)).cast("bigint").alias("talk_time"),
        *talk_thresholds("leg_talk_time", ""))


def manual_calls(legs: DataFrame, keys: list[str]) -> DataFrame:
    """Manual outbound legs per key: count, thresholds and talk."""
    return (legs.where(is_manual()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("manual_calls"), *talk_thresholds("talk_time", "manual_"),
        F.coalesce(F.sum("talk_time"), F.lit(0)).cast("bigint").alias("manual_talk_time")))


def inbound_calls(legs: DataFrame, keys: list[str]) -> DataFrame:
    """Answered inbound legs per key: count, talk and truncated average talk."""
    return (legs.where(is_inbound()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("inbound_calls"),
        F.sum("talk_time").cast("bigint").alias("inbound_talk_time"),
        int_avg("talk_time").alias("inbound_avg_talk")))


def dial_duration(linked: DataFrame, leg_end: str = "leg_date_time") -> Column:
    """Seconds the dialer spent on an attempt.

    Without an agent: dial start to dial end (or the row's end when the dial
    end is missing).  With one: dial start to the linked leg's end, else to
    the dial end.
    """
    from callgrid.functions.columns import seconds_between
    no_agent = F.col("agent_peripheral").isNull()
    return F.when(no_agent, seconds_between("client_dial_start",
                                            F.coalesce(F.col("client_dial_end"), F.col("time_to")))) \
        .otherwise(seconds_between("client_dial_start", F.coalesce(F.col(leg_end), F.col("client_dial_end"))))
