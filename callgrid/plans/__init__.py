"""Reports and jobs, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding one Parquet table per raw log.  Report
parameters (period, run time) are keyword arguments; their defaults describe
the reporting month of the bundled examples and are meant to be overridden.

The bound helpers below state, on stored columns, a condition implied by a
report's period.  Report wrappers pass them to ``Catalog.table(name, where)``
so the Parquet scan skips what the report can never use.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.functions.columns import parse_ts, ts_lit

# Default reporting period [REPORT_BEGIN, REPORT_END) and run time.
REPORT_BEGIN = datetime(2025, 3, 1)
REPORT_END = datetime(2025, 4, 1)


def in_range(c: str, begin, end) -> Column:
    """``begin <= c < end`` on a stored timestamp column."""
    return (F.col(c) >= ts_lit(parse_ts(begin))) & (F.col(c) < ts_lit(parse_ts(end)))


def align_to_slots(begin, end, minutes: int = 15) -> tuple[datetime, datetime]:
    """A period widened to whole counter slots, so that counters and events cover the same time.

    Counters are stored by quarter hour; a report from 10:07 starts at 10:00.
    """
    begin, end, day = parse_ts(begin), parse_ts(end), datetime(1970, 1, 1)
    slot = timedelta(minutes=minutes)
    return begin - (begin - day) % slot, end + (day - end) % slot


def since(c: str, begin) -> Column:
    """``c >= begin`` on a stored timestamp column."""
    return F.col(c) >= ts_lit(parse_ts(begin))


def legs_ended_since(begin) -> Column:
    """Stored leg ends implied by "the leg started at or after ``begin``"."""
    return (F.col("date_time") >= ts_lit(parse_ts(begin))) | (F.col("duration") < 0)


def switch_start_from(begin) -> Column:
    """Stored UTC starts implied by "the local switch start is at or after ``begin``"."""
    return F.col("start_utc") >= ts_lit(parse_ts(begin) - timedelta(hours=rules.UTC_OFFSET_HOURS))


def call_days(begin, end) -> Column:
    """Voice-menu rows of calls that started on the days from ``begin`` to ``end`` (inclusive)."""
    return ((F.col("call_start_date") >= F.lit(parse_ts(begin).date()))
            & (F.col("call_start_date") <= F.lit(parse_ts(end).date())))


def scope_agents(rows: DataFrame, agents: DataFrame, teams: list[int] | None = None,
                 agent_ids: list[int] | None = None) -> DataFrame:
    """Rows of the chosen teams' members and of the chosen agents; a missing or empty list means all."""
    if teams:
        rows = rows.join(agents.where(F.col("team_id").isin(list(teams))).select("agent_id"), "agent_id", "left_semi")
    if agent_ids:
        rows = rows.where(F.col("agent_id").isin(list(agent_ids)))
    return rows


def scope_ids(rows: DataFrame, column: str, ids: list[int] | None) -> DataFrame:
    """Rows whose ``column`` is one of ``ids``; a missing or empty list means all."""
    return rows.where(F.col(column).isin(list(ids))) if ids else rows
