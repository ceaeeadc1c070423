"""Voice-menu funnel operators over flattened label rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.functions.columns import ratio


def labels_after_marker(labels: DataFrame, marker: str = rules.WELCOME_MARKER) -> DataFrame:
    """For every marker label of a call, each label of that call at or after it.

    A label that follows two markers appears twice.  The pairing is an
    equi-join on the call guid with a time residual; a call has one marker
    in practice, so the output is about the size of the input.
    """
    marks = (labels.where(F.col("event").ilike(marker))
             .select(F.col("call_guid").alias("_m_guid"), F.col("event_dt").alias("marker_dt")))
    cond = [labels["call_guid"] == marks["_m_guid"], labels["event_dt"] >= marks["marker_dt"]]
    return labels.join(marks, cond).drop("_m_guid")


def milestone_match(milestone: tuple[str, str, bool]) -> Column:
    """Label matches a milestone: case-insensitive LIKE, or case-insensitive equality."""
    _, pattern, exact = milestone
    return (F.lower(F.col("event")) == F.lit(pattern.lower())) if exact else F.col("event").ilike(pattern)


def milestone_counts(labels: DataFrame, keys: list[str],
                     milestones: list[tuple[str, str, bool]] | None = None) -> DataFrame:
    """Label rows matching each milestone pattern, per key.

    Rows are first counted per (key, label), so each pattern is tested once
    per distinct label rather than once per row.  Patterns overlap: one
    label can count towards several milestones.
    """
    milestones = milestones or rules.IVR_MILESTONES
    per_label = labels.groupBy(*keys, "event").agg(F.count(F.lit(1)).alias("_n"))
    sums = [F.coalesce(F.sum(F.when(milestone_match(m), F.col("_n"))), F.lit(0)).cast("bigint").alias(m[0])
            for m in milestones]
    return per_label.groupBy(*keys).agg(*sums)


def conversion_ratios(counts: DataFrame) -> DataFrame:
    """Transfer conversion and the six topic shares (each 0 on a zero divisor)."""
    entered_in_hours = F.col("entered") - F.col("out_of_hours")
    transfers = F.col("client_to_agent") + F.col("installer_to_agent")
    topics = sum(F.col(t) for t in rules.IVR_TOPICS)
    cols = [ratio(transfers, entered_in_hours).alias("p_transferred")]
    cols += [ratio(F.col(t), topics).alias(f"p_{t}") for t in rules.IVR_TOPICS]
    return counts.select("*", *cols)


def location_numbers(name_lookup: DataFrame) -> DataFrame:
    """Script dialed numbers mapped to their location, with the location's public number."""
    nums = name_lookup.where(F.col("kind") == "location_number")
    script = nums.where(F.col("detail") == "script").select(
        F.col("name").alias("dnis"), F.col("parent_code").alias("location_id"))
    pstn = (nums.where(F.col("detail") == "pstn").groupBy(F.col("parent_code").alias("_loc"))
            .agg(F.min("name").alias("pstn_dnis")))
    locs = name_lookup.where(F.col("kind") == "location").select(
        F.col("code").alias("_l"), F.col("name").alias("location"))
    return (script.join(pstn, script["location_id"] == pstn["_loc"], "left")
            .join(locs, script["location_id"] == locs["_l"], "left")
            .select("dnis", "location_id", "location", "pstn_dnis"))
