"""Linking dialer log rows to the call legs they produced.

The dialer and the switch keep separate clocks and share no call id.  A log
row and a leg belong together when the same agent handled them, the leg's
free-text variable carries the log row's contact id, the last ten characters
of the phone numbers agree, and the call's anchor time falls inside the log
row's dial window widened by a tolerance on each side.

The three equalities make this an equi-join with a residual range test, so
Spark hash-partitions both sides on (agent, contact, phone) and never builds
a product.  The anchor is the earliest start (or end) among the call's legs,
computed by a grouped aggregate on the call key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.functions.columns import add_seconds, last_chars, whole_number
from callgrid.operators.legs import CALL_KEY, leg_start


def anchor_calls(legs: DataFrame, anchor: str = "start", extra_keys: list[str] | None = None) -> DataFrame:
    """Add ``anchor``: the earliest leg start (or end) of each call among ``legs``.

    ``extra_keys`` (say, a day column) split a call's legs into groups that
    are anchored separately.
    """
    keys = CALL_KEY + (extra_keys or [])
    point = leg_start() if anchor == "start" else F.col("date_time")
    anchors = legs.groupBy(*keys).agg(F.min(point).alias("anchor"))
    return legs.join(anchors, keys)


def link_attempts_to_legs(log: DataFrame, legs: DataFrame, agents: DataFrame,
                          tolerance: int = rules.LINK_TOLERANCE_SECONDS,
                          anchor: str = "start", leg_cols: list[str] | None = None,
                          anchor_keys: list[str] | None = None) -> DataFrame:
    """Every log row with every leg it links to; unlinked rows once with null leg columns.

    ``legs`` must already be limited to the report's staged slice: the
    anchor is taken over those legs only.  ``leg_cols`` lists leg columns to
    carry (prefixed ``leg_`` when they clash with log columns).
    """
    leg_cols = leg_cols or []
    anchored = anchor_calls(legs, anchor, anchor_keys)
    peripherals = agents.select(F.col("agent_id").alias("_agent"),
                                F.col("peripheral_number").alias("_periph"))
    lk = (anchored.join(peripherals, anchored["agent_id"] == peripherals["_agent"])
          .select(F.col("_periph"), whole_number("variable4").alias("_contact"),
                  last_chars(F.col("ani")).alias("_phone10"), "anchor",
                  F.col("recovery_key"), *CALL_KEY,
                  *[F.col(c).alias(f"leg_{c}") for c in leg_cols]))
    lg = log.withColumn("_log_phone10", last_chars(F.col("phone_number")))
    cond = [lg["agent_peripheral"] == lk["_periph"], lg["contact_id"] == lk["_contact"],
            lg["_log_phone10"] == lk["_phone10"],
            add_seconds(lg["client_dial_end"], -tolerance) <= lk["anchor"],
            lk["anchor"] < add_seconds(lg["agent_distributed"], tolerance)]
    return lg.join(lk, cond, "left").drop("_periph", "_contact", "_phone10", "_log_phone10")


def link_attempts_exact(log: DataFrame, legs: DataFrame, leg_cols: list[str]) -> DataFrame:
    """Log rows with legs carrying the same contact id and exactly the same phone number."""
    lk = legs.select(whole_number("variable4").alias("_contact"), F.col("ani").alias("_ani"),
                     *[F.col(c).alias(f"leg_{c}") for c in leg_cols])
    cond = [log["contact_id"] == lk["_contact"], log["phone_number"] == lk["_ani"]]
    return log.join(lk, cond, "left").drop("_contact", "_ani")


def longest_legs(legs: DataFrame) -> DataFrame:
    """Of the legs with the same contact id and phone number, those of greatest duration (ties kept).

    Reducing the legs before linking them keeps a contact with many dials
    and many legs from giving a row for every pair.
    """
    keyed = legs.where(F.col("ani").isNotNull()).withColumn("_contact", whole_number("variable4"))
    top = keyed.groupBy("_contact", "ani").agg(F.max("duration").alias("duration"))
    return keyed.join(top, ["_contact", "ani", "duration"]).drop("_contact")
