"""Outbound dialer operators: attempt flags, outcome classes and counts.

Every aggregate here is a single ``groupBy`` whose partial aggregation runs
before the shuffle, so the exchange carries one row per (key, map task)
rather than the log rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callgrid.functions import rules
from callgrid.functions.columns import ratio


def flag_dial_attempts(log: DataFrame) -> DataFrame:
    """Add ``attempt``, ``success`` and ``lost`` flags to dialer log rows.

    attempt: the dialer started dialing the client.  success: an agent took
    the call, or the result is the lost-call code.  lost: that code without
    an agent.  A null result is never the lost-call code.
    """
    lost_code = F.coalesce(F.col("phone_result_id") == rules.LOST_RESULT, F.lit(False))
    has_agent = F.col("agent_peripheral").isNotNull()
    return (log
            .withColumn("attempt", F.col("client_dial_start").isNotNull())
            .withColumn("success", has_agent | lost_code)
            .withColumn("lost", ~has_agent & lost_code))


def outcome_flag(cls: str, outcomes: dict[str, list[int]] | None = None) -> Column:
    """True when ``phone_result_id`` falls in outcome class ``cls`` (null is in none)."""
    codes = (outcomes or rules.DIAL_OUTCOMES)[cls]
    return F.coalesce(F.col("phone_result_id").isin(codes), F.lit(False))


def dial_outcome_counts(attempts: DataFrame, keys: list[str],
                        outcomes: dict[str, list[int]] | None = None) -> DataFrame:
    """Attempts per key with one count and one share per outcome class.

    Unclassified result codes stay in the attempt count, so shares need not
    add up to one.
    """
    outcomes = outcomes or rules.DIAL_OUTCOMES
    aggs = [F.count(F.lit(1)).alias("attempts")]
    aggs += [F.count_if(outcome_flag(c, outcomes)).alias(f"n_{c}") for c in outcomes]
    counted = attempts.groupBy(*keys).agg(*aggs)
    shares = [ratio(F.col(f"n_{c}"), F.col("attempts")).alias(f"share_{c}") for c in outcomes]
    return counted.select("*", *shares)


def campaign_names(name_lookup: DataFrame) -> DataFrame:
    """(campaign_id, campaign_name) from the id -> name dictionary."""
    return (name_lookup.where(F.col("kind") == "campaign")
            .select(F.col("code").alias("campaign_id"), F.col("name").alias("campaign_name")))


def lookup_names(name_lookup: DataFrame, kind: str, id_col: str, name_col: str,
                 rtrim: bool = False) -> DataFrame:
    """(id, name) pairs of one dictionary kind, optionally without trailing spaces."""
    name = F.rtrim(F.col("name")) if rtrim else F.col("name")
    return (name_lookup.where(F.col("kind") == kind)
            .select(F.col("code").alias(id_col), name.alias(name_col)))


def distinct_counts(attempts: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct agents, numbers dialed and numbers reached per key."""
    reached = F.when(F.col("phone_result_id").isin(rules.REACHED_RESULTS), F.col("phone_number"))
    return attempts.groupBy(*keys).agg(
        F.countDistinct("agent_peripheral").alias("agents"),
        F.countDistinct("phone_number").alias("dialed"),
        F.countDistinct(reached).alias("reached"))


def attempt_ordinal(attempts: DataFrame) -> DataFrame:
    """1 + number of dials to the same phone number that started strictly earlier.

    Equal starts share an ordinal; a null number or start is always 1.

    A single number (a test line, a hot prospect) may carry a large share of
    all dials, so the rank is not taken over one window per number.  Each
    (number, hour) group is ranked on its own, and the count of that
    number's dials in earlier hours comes from a small per-(number, hour)
    aggregate (at most one row per hour of the period per number).  Rows
    with a null number never enter a window.
    """
    keyed = F.col("phone_number").isNotNull() & F.col("client_dial_start").isNotNull()
    base = attempts.where(keyed).withColumn("_hour", F.date_trunc("hour", F.col("client_dial_start")))
    per_hour = base.groupBy("phone_number", "_hour").agg(F.count(F.lit(1)).alias("_n"))
    prior = per_hour.select(
        "phone_number", "_hour",
        F.coalesce(F.sum("_n").over(
            Window.partitionBy("phone_number").orderBy("_hour")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_prior"))
    in_hour = Window.partitionBy("phone_number", "_hour").orderBy("client_dial_start")
    ranked = (base.withColumn("_rank", F.rank().over(in_hour))
              .join(prior, ["phone_number", "_hour"])
              .withColumn("ordinal", (F.col("_prior") + F.col("_rank")).cast("bigint"))
              .drop("_hour", "_rank", "_prior"))
    unkeyed = attempts.where(~keyed | keyed.isNull()).withColumn("ordinal", F.lit(1).cast("bigint"))
    return ranked.unionByName(unkeyed)


def contact_day_lifecycle(log: DataFrame) -> DataFrame:
    """Per contact and day of ``time_to``: first entry into the dialer and last closing."""
    entered = F.when(F.col("contact_state_id") == rules.CONTACT_STATE_ENTERED, F.col("time_to"))
    closed = F.when(F.col("contact_state_id").isin(rules.CONTACT_STATES_CLOSED), F.col("time_to"))
    return (log.where(F.col("time_to").isNotNull())
            .groupBy("contact_id", F.to_date("time_to").alias("day"))
            .agg(F.min(entered).alias("entered"), F.max(closed).alias("closed")))
