"""Live since-midnight agent scorecard over four arriving feeds.

Call legs, the dialer log, agent events and the 15-minute counters arrive as
file streams read by one query.  Every micro-batch lands its rows by feed and
day, then rebuilds the scorecard of the days it touched once, from everything
landed for those days across all four feeds.  Late rows therefore update
their own day, and repeated exports count once because each rebuild drops
repeats of the landed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callgrid.plans.campaign_reports import daily_agent_scorecard_report, leg_local_start
from callgrid.sources.tables import SCHEMAS, drop_repeats
from callgrid.streaming.jobs import _run, read_stream
from callgrid.streaming.landing import (days_of, land, landed, landed_in, overwrite_partitions, rows_of_feed,
                                        tagged_union)

FEEDS = ["call_legs", "dial_log", "agent_events", "agent_skill_intervals"]


def feed_day(feed: str) -> Column:
    """The scorecard day a row of ``feed`` belongs to."""
    if feed == "call_legs":
        return F.to_date(leg_local_start())
    if feed == "dial_log":
        return F.to_date("time_from")
    return F.to_date("date_time")


def recompute_days(spark: SparkSession, out_dir: str, days: list, agents: DataFrame,
                   name_lookup: DataFrame) -> None:
    """Rebuild the scorecard of ``days`` (a list of dates) from the landed rows."""
    if not days:
        return
    rows = {feed: drop_repeats(landed(spark, f"{out_dir}/landing/{feed}", SCHEMAS[feed], days)
                               .select(*SCHEMAS[feed].fieldNames()), feed) for feed in FEEDS}
    card = daily_agent_scorecard_report(rows["dial_log"], rows["call_legs"], rows["agent_events"],
                                        rows["agent_skill_intervals"], agents, name_lookup)
    overwrite_partitions(card.where(F.col("day").isin(days)), f"{out_dir}/daily", "day")


def start_agent_today(spark: SparkSession, source_dirs: dict[str, str], out_dir: str, checkpoint: str,
                      agents: DataFrame, name_lookup: DataFrame, files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start the scorecard over all feeds; ``source_dirs`` maps each of ``FEEDS`` to its folder."""
    def handle(batch: DataFrame, epoch: int) -> None:
        days = set()
        for feed in FEEDS:
            landing = f"{out_dir}/landing/{feed}"
            land(rows_of_feed(batch, feed).withColumn("day", feed_day(feed)), landing, epoch)
            days.update(days_of(landed_in(spark, landing, SCHEMAS[feed], epoch), "day"))
        recompute_days(spark, out_dir, sorted(days), agents, name_lookup)

    stream = tagged_union({feed: read_stream(spark, feed, source_dirs[feed], files_per_batch) for feed in FEEDS})
    return _run(stream, handle, checkpoint, available_now)


def agent_today_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored scorecard: one row per (day, agent)."""
    return spark.read.parquet(f"{out_dir}/daily")
