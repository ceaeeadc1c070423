"""Live agent state: latest change per agent and skill, decoded and named."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.operators.dialer import lookup_names


def decode_agent_state(code: str | Column = "agent_state") -> Column:
    """Name of an agent state code 0-31; null for any other code."""
    c = F.col(code) if isinstance(code, str) else code
    names = F.array(*[F.lit(n) for n in rules.AGENT_STATES])
    return F.when((c >= 0) & (c < len(rules.AGENT_STATES)), F.element_at(names, (c + 1).cast("int")))


def latest_state(changes: DataFrame) -> DataFrame:
    """The latest change per (agent, skill); ties go to the highest state, then reason.

    A max over a struct ordered (time, state, reason) is an ordinary
    aggregate, so it is computed partially before the shuffle and no group
    is ever held whole in one task.
    """
    best = F.max(F.struct("date_time", "agent_state", "reason_code")).alias("_s")
    return (changes.groupBy("agent_id", "skill_id").agg(best)
            .select("agent_id", "skill_id", F.col("_s.date_time").alias("state_time"),
                    F.col("_s.agent_state").alias("agent_state"),
                    F.col("_s.reason_code").alias("reason_code")))


def name_states(latest: DataFrame, agents: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Add state name, reason text, agent name and skill name."""
    reasons = lookup_names(name_lookup, "reason", "_rc", "_reason_name")
    skills = lookup_names(name_lookup, "skill", "_sk", "skill_name", rtrim=True)
    people = agents.select(F.col("agent_id").alias("_ag"),
                           F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("agent_name"))
    out = (latest
           .join(reasons, latest["reason_code"] == reasons["_rc"], "left")
           .join(people, latest["agent_id"] == people["_ag"], "left")
           .join(skills, latest["skill_id"] == skills["_sk"], "left"))
    return out.select(
        "agent_id", "skill_id", "state_time", "agent_state",
        decode_agent_state("agent_state").alias("state_name"), "reason_code",
        F.when(F.col("reason_code") == 0, F.lit("")).otherwise(F.col("_reason_name")).alias("reason_text"),
        "agent_name", "skill_name")
