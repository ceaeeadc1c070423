"""Agent login sessions and state time.

agent_events rows: 1 login, 2 logout, 3 not-ready.  Logout and not-ready
rows are stamped at their end; a logout's duration covers the whole session
and not-ready spells are cut into quarter-hour fragments.

Time is allocated to periods by exploding each interval over the period
buckets it touches (a fragment touches at most two hours, a session a few
days) and summing the clipped seconds per bucket: an equi-grouping, never a
range join against a period table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.functions.columns import add_seconds, epoch_seconds, from_epoch_seconds, ts_lit


def open_sessions(events: DataFrame) -> DataFrame:
    """Logins with no logout of the same agent stamped strictly later.

    The anti join with an inequality is replaced by one aggregate: a login is
    open exactly when it is at or after the agent's last logout.
    """
    last_logout = (events.where(F.col("event") == rules.EVENT_LOGOUT)
                   .groupBy("agent_id").agg(F.max("date_time").alias("_last_logout")))
    logins = (events.where(F.col("event") == rules.EVENT_LOGIN)
              .select("agent_id", F.col("date_time").alias("login_ts")).distinct())
    return (logins.join(last_logout, "agent_id", "left")
            .where(F.col("_last_logout").isNull() | (F.col("_last_logout") <= F.col("login_ts")))
            .select("agent_id", "login_ts"))


def explode_buckets(df: DataFrame, start_s: Column, end_s: Column, width: int,
                    bucket: str, seconds: str = "seconds") -> DataFrame:
    """One row per ``width``-second bucket an interval [start_s, end_s] touches.

    ``start_s`` and ``end_s`` are epoch seconds.  ``seconds`` is the overlap
    of the interval with the bucket; an interval ending exactly on a bucket
    start yields a zero-second row for that bucket.
    """
    lo = F.least(start_s, end_s)
    first = lo - F.pmod(lo, F.lit(width))
    last = end_s - F.pmod(end_s, F.lit(width))
    b = F.col("_b")
    return (df.withColumn("_lo", lo).withColumn("_hi", end_s)
            .withColumn("_b", F.explode(F.sequence(first, last, F.lit(width).cast("bigint"))))
            .withColumn(seconds, (F.least(F.col("_hi"), b + width) - F.greatest(F.col("_lo"), b)).cast("bigint"))
            .withColumn(bucket, from_epoch_seconds(b))
            .drop("_lo", "_hi", "_b"))


def allocate_state_time(events: DataFrame, width: int = 3600, bucket: str = "hour_start") -> DataFrame:
    """Not-ready seconds per agent, bucket and reason, clipped to the buckets."""
    frags = events.where(F.col("event") == rules.EVENT_NOT_READY).select(
        "agent_id", "reason_code", epoch_seconds("date_time").alias("_end"), "duration")
    exploded = explode_buckets(frags, F.col("_end") - F.col("duration"), F.col("_end"), width, bucket)
    return exploded.groupBy("agent_id", bucket, "reason_code").agg(F.sum("seconds").alias("seconds"))


def session_intervals(events: DataFrame, as_of: datetime) -> DataFrame:
    """Logged-on intervals in epoch seconds: closed sessions and open ones up to ``as_of``."""
    closed = events.where(F.col("event") == rules.EVENT_LOGOUT).select(
        "agent_id", (epoch_seconds("date_time") - F.col("duration")).alias("_start"),
        epoch_seconds("date_time").alias("_end"))
    stop = epoch_seconds(ts_lit(as_of))
    opened = open_sessions(events).select(
        "agent_id", epoch_seconds("login_ts").alias("_start"),
        F.greatest(stop, epoch_seconds("login_ts")).alias("_end"))
    return closed.unionByName(opened)


def accrue_open_sessions(events: DataFrame, as_of: datetime) -> DataFrame:
    """Logged-on seconds per agent and day, open sessions counted up to ``as_of``."""
    spans = session_intervals(events, as_of)
    per_day = explode_buckets(spans, F.col("_start"), F.col("_end"), 86400, "_day_ts", "_secs")
    return (per_day.groupBy("agent_id", F.to_date("_day_ts").alias("day"))
            .agg(F.sum("_secs").alias("logged_on")))


def daily_login_bounds(events: DataFrame) -> DataFrame:
    """Per agent and day: first login, and last logout end (login + session length)."""
    login = F.when(F.col("event") == rules.EVENT_LOGIN, F.col("date_time"))
    logout = F.when(F.col("event") == rules.EVENT_LOGOUT,
                    add_seconds("login_date_time", F.col("duration")))
    return (events.groupBy("agent_id", F.to_date("date_time").alias("day"))
            .agg(F.min(login).alias("first_login"), F.max(logout).alias("last_logout")))


def reason_time_totals(events: DataFrame) -> DataFrame:
    """Unclipped seconds and row count per agent and reason code (all event types)."""
    return events.groupBy("agent_id", "reason_code").agg(
        F.sum("duration").alias("seconds"), F.count(F.lit(1)).alias("events"))
