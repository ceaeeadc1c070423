"""State time allocated to report periods, and period keys for counters.

Report periods have a grain: 0 the whole range, 1 day, 2 hour, 3 quarter
hour.  Counter slots are bucketed by arithmetic on their start (a computed
key, then an equi-grouping), never by a range join against a period table.
Session and not-ready time is clipped to the report range and exploded over
the periods it touches, so each interval yields at most a handful of rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.functions.columns import epoch_seconds, from_epoch_seconds, ts_lit
from callgrid.operators.agent_time import explode_buckets, open_sessions

GRAIN_SECONDS = {1: 86400, 2: 3600, 3: 900}


def period_key(ts: str | Column, grain: int, begin: datetime) -> Column:
    """Start of the period holding ``ts``: ``begin`` for grain 0, else the day, hour or quarter hour."""
    if grain == 0:
        return ts_lit(begin)
    s = epoch_seconds(ts)
    width = GRAIN_SECONDS[grain]
    return from_epoch_seconds(s - F.pmod(s, F.lit(width)))


def allocate(intervals: DataFrame, keys: list[str], grain: int, begin: datetime, end: datetime,
             seconds: str = "seconds") -> DataFrame:
    """Seconds of [_start, _end] (epoch seconds) inside [begin, end), per key and period.

    Intervals are clipped to the range first; one that ends exactly at the
    start of a period gives a zero-second row there.
    """
    b, e = epoch_seconds(ts_lit(begin)), epoch_seconds(ts_lit(end))
    clipped = (intervals.select(*keys, F.greatest(F.col("_start"), b).alias("_s"),
                                F.least(F.col("_end"), e).alias("_e"))
               .where(F.col("_e") >= F.col("_s")))
    if grain == 0:
        rows = clipped.select(*keys, ts_lit(begin).alias("period"), (F.col("_e") - F.col("_s")).alias(seconds))
    else:
        rows = explode_buckets(clipped, F.col("_s"), F.col("_e"), GRAIN_SECONDS[grain], "period", seconds)
        rows = rows.where(F.col("period") < ts_lit(end)).select(*keys, "period", seconds)
    return rows.groupBy(*keys, "period").agg(F.sum(seconds).alias(seconds))


def session_spans(events: DataFrame, as_of: datetime | None) -> DataFrame:
    """Logged-on spans (_start, _end in epoch seconds) per agent.

    Closed sessions run from logout - duration to the logout stamp.  With
    ``as_of``, a login with no later logout counts up to ``as_of`` (never
    negative); without it, open sessions are left out.
    """
    closed = events.where(F.col("event") == rules.EVENT_LOGOUT).select(
        "agent_id", (epoch_seconds("date_time") - F.col("duration")).alias("_start"),
        epoch_seconds("date_time").alias("_end"))
    if as_of is None:
        return closed
    stop = epoch_seconds(ts_lit(as_of))
    opened = open_sessions(events).select(
        "agent_id", epoch_seconds("login_ts").alias("_start"),
        F.greatest(stop, epoch_seconds("login_ts")).alias("_end"))
    return closed.unionByName(opened)


def not_ready_spans(events: DataFrame) -> DataFrame:
    """Not-ready pieces as spans with their reason."""
    return events.where(F.col("event") == rules.EVENT_NOT_READY).select(
        "agent_id", "reason_code", (epoch_seconds("date_time") - F.col("duration")).alias("_start"),
        epoch_seconds("date_time").alias("_end"))


def state_time_pivot(events: DataFrame, grain: int, begin: datetime, end: datetime,
                     as_of: datetime | None, keys: list[str] | None = None) -> DataFrame:
    """Per agent and period: logged-on, not-ready, each business reason and other seconds.

    Clipped seconds.  A null reason counts as not-ready but in no reason
    column; ``other_time`` holds codes outside the business reasons.
    """
    keys = keys or ["agent_id"]
    login = allocate(session_spans(events, as_of), keys, grain, begin, end, "login_time")
    nr = allocate(not_ready_spans(events), keys + ["reason_code"], grain, begin, end, "_secs")
    business = list(rules.BUSINESS_REASONS)
    cols = [F.sum("_secs").alias("not_ready_time")]
    cols += [F.coalesce(F.sum(F.when(F.col("reason_code") == code, F.col("_secs"))), F.lit(0)).alias(f"{name}_time")
             for code, name in rules.BUSINESS_REASONS.items()]
    cols += [F.coalesce(F.sum(F.when(~F.col("reason_code").isin(business), F.col("_secs"))), F.lit(0))
             .alias("other_time")]
    reasons = nr.groupBy(*keys, "period").agg(*cols)
    return login.join(reasons, keys + ["period"], "full").na.fill(0)
