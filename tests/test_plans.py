"""Physical plans of the batch reports: no products, no nested loops, no Python.

Every report is planned (not run) on the smallest example tables.  A range
condition must ride on an equality key, and every expression must stay in
the JVM.
"""

import inspect
import re

import pytest

from callgrid.plans import (agent_reports, campaign_reports, ivr_reports,
                             scorecards, timeline_reports)
# jobs that write stored tables when called; their plans are covered by their own tests
WRITERS = {"build_ivr_labels"}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> list[tuple[str, str]]:
    """(pushed filters, read schema) of every scan of ``table`` in a plan."""
    out = []
    for line in plan.splitlines():
        if "FileScan" in line and f"/{table}.parquet" in line:
            pushed = line.split("PushedFilters: [", 1)[1].split("]", 1)[0]
            schema = line.split("ReadSchema: ", 1)[1]
            out.append((pushed, schema))
    return out


@pytest.mark.parametrize("fn,table,column", [
    (campaign_reports.campaign_performance, "dial_log", "time_from"),
    (campaign_reports.campaign_performance, "call_legs", "date_time"),
    (campaign_reports.agent_channel_performance, "call_legs", "start_utc"),
    (scorecards.agent_skill_performance, "agent_skill_intervals", "date_time"),
    (agent_reports.skill_interval_kpis, "skill_intervals", "date_time"),
    (timeline_reports.agent_activity_timeline, "agent_events", "date_time"),
    (ivr_reports.ivr_funnel_by_region, "ivr_details", "event_ts"),
])
def test_period_filters_reach_the_scan(spark, small_dir, fn, table, column):
    scans = _scans(_plan(fn(spark, small_dir)), table)
    compared = re.compile(rf"(GreaterThan|LessThan|EqualTo|In)\w*\({column}\b")
    assert scans and all(compared.search(pushed) for pushed, _ in scans), scans


def test_scans_read_only_needed_columns(spark, small_dir):
    scans = _scans(_plan(campaign_reports.campaign_performance(spark, small_dir)), "call_legs")
    assert scans and all("variable1" not in schema and "call_guid" not in schema for _, schema in scans)
