from datetime import datetime

import pytest
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.operators.state_time import state_time_pivot
from callgrid.plans import agent_reports as ar
from callgrid.plans import align_to_slots
from callgrid.plans import scorecards as sc
from callgrid.sources.tables import Catalog
from rowcompare import assert_same_rows


CASES = [
    (sc.agent_performance, sc.AGENT_PERFORMANCE_SQL),
    (sc.agent_skill_performance, sc.AGENT_SKILL_PERFORMANCE_SQL),
    (sc.team_skill_performance, sc.TEAM_SKILL_PERFORMANCE_SQL),
    (sc.team_intervals_by_location, sc.TEAM_INTERVALS_BY_LOCATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_performance_counters_agree_with_time_budget(spark, request, which):
    data_dir = request.getfixturevalue(which)
    perf = {r["agent_id"]: (r["logged_on_time"], r["ready_time"], r["not_ready_time"])
            for r in sc.agent_performance(spark, data_dir).collect()}
    budget = {r["agent_id"]: (r["logged_on"], r["ready"], r["not_ready"])
              for r in ar.agent_time_budget(spark, data_dir).collect()}
    assert perf and all(budget[a] == v for a, v in perf.items())


def test_clipped_time_is_the_same_at_every_grain(spark, odd_dir):
    events = Catalog(spark, odd_dir).agent_events
    begin, end, as_of = datetime(2025, 3, 3, 7, 30), datetime(2025, 3, 20, 12, 10), datetime(2025, 4, 1)
    totals = []
    for grain in (0, 1, 2, 3):
        p = state_time_pivot(events, grain, begin, end, as_of)
        totals.append(tuple(p.agg(F.sum("login_time"), F.sum("not_ready_time"), F.sum("lunch_time")).first()))
    assert totals[0][0] > 0 and all(t == totals[0] for t in totals)
    periods = state_time_pivot(events, 2, begin, end, as_of).agg(F.min("period"), F.max("period")).first()
    assert periods[0] >= datetime(2025, 3, 3, 7) and periods[1] < end


@pytest.mark.parametrize("query", [sc.agent_skill_performance, sc.team_skill_performance])
def test_summary_rows_cover_skill_rows(spark, odd_dir, query):
    df = query(spark, odd_dir)
    skills = df.where("order_id = 0").groupBy("agent_id").agg(F.sum("calls_handled").alias("s"))
    summary = df.where("order_id = 1").select("agent_id", F.col("calls_handled").alias("a"))
    joined = summary.join(skills, "agent_id").collect()
    assert joined and all(r["a"] >= r["s"] for r in joined)
    assert df.where("order_id = 1 AND skill_id IS NOT NULL").count() == 0
    if query is sc.team_skill_performance:
        assert df.where(F.col("skill_name").contains(rules.DEFAULT_SKILL_MARKER)).count() == 0


def test_location_report_keys_and_bounds(spark, odd_dir):
    df = sc.team_intervals_by_location(spark, odd_dir)
    assert df.count() == df.select("period", "agent_id").distinct().count() > 0
    assert df.where("login_time < 0 OR not_ready_time < 0 OR handled < 0").count() == 0
    # a session closed by a logout row never shows more not-ready than logged-on time
    closed = df.where("last_logout IS NOT NULL AND not_ready_time > login_time + 900")
    assert closed.count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_totals_add_up_over_the_report(spark, request, which):
    data_dir = request.getfixturevalue(which)
    totals = sc.report_totals(spark, data_dir).collect()
    whole = [r for r in totals if r["level"] == "report"]
    assert len(whole) == 1 and whole[0]["team_id"] is None and len(totals) > 2
    for c in ["agents", "handled", "offered", "repeat_anis", "login_time", "not_ready_time"]:
        assert sum(r[c] for r in totals if r["level"] == "team") == whole[0][c], c
    rows = sc.agent_skill_performance(spark, data_dir).collect()
    skill, agent = [r for r in rows if r["order_id"] == 0], [r for r in rows if r["order_id"] == 1]
    assert whole[0]["agents"] == len(agent)
    assert whole[0]["login_time"] == sum(r["login_time"] for r in agent)
    assert whole[0]["handled"] == sum(r["calls_handled"] for r in skill)
    assert whole[0]["aht"] == sum(r["handled_calls_time"] for r in skill) // whole[0]["handled"]


def test_period_is_widened_to_whole_counter_slots(spark, small_dir):
    rows = lambda begin, end: sorted(map(tuple, sc.agent_performance(spark, small_dir, begin=begin, end=end).collect()))
    assert align_to_slots("2025-03-05 10:00", "2025-03-05 12:15") == (datetime(2025, 3, 5, 10), datetime(2025, 3, 5, 12, 15))
    whole = rows("2025-03-05 10:00", "2025-03-05 12:15")
    assert whole and rows("2025-03-05 10:07", "2025-03-05 12:00:01") == whole
