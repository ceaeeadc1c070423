import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from callgrid.plans import planning_reports as pr
from rowcompare import assert_same_rows, duck

CASES = [(pr.reconcile_agent_time, pr.RECONCILE_AGENT_TIME_SQL), (pr.peak_line_load, pr.PEAK_LINE_LOAD_SQL), (pr.menu_flow, pr.MENU_FLOW_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def plain_need(load, aht):
    """Erlang C by its textbook sum."""
    n = math.floor(load) + 1
    while True:
        top = load**n / math.factorial(n) * n / (n - load)
        level = 1 - top / (sum(load**k / math.factorial(k) for k in range(n)) + top) * math.exp(-(n - load) * 30 / aht)
        if level >= 0.8:
            return n, level
        n += 1


def test_agents_needed_equals_the_textbook_formula(spark):
    cases = [(load / 7, aht) for load in (1, 3, 7, 20, 70, 400) for aht in (5.0, 180.0, 100_000.0)]
    rows = spark.createDataFrame(cases, "load double, aht double").withColumn("need", pr.agents_needed(F.col("load"), F.col("aht"), 30, 0.8))
    for r in rows.collect():
        agents, level = plain_need(r.load, r.aht)
        assert r.need.agents == agents and r.need.level == pytest.approx(level, abs=1e-9)


def test_staffing_covers_every_slot_of_the_week(spark, odd_dir):
    plan = pr.staffing_plan(spark, odd_dir).collect()
    slots = duck(odd_dir).sql("SELECT count(DISTINCT (skill_id, isodow(date_time), date_time::TIME)) FROM skill_intervals").fetchall()[0][0]
    assert len(plan) == slots
    assert all((r.aht is None) == (r.agents is None) and (r.agents is None or r.service_level >= 0.8) for r in plan)
    assert all(r.agents == 0 and r.service_level == 1 for r in plan if r.load == 0)


def test_forecast_beats_last_week_and_never_looks_ahead(spark, small_dir, tmp_path):
    rows = pr.call_volume_forecast(spark, small_dir).collect()
    hours = dict(((skill, hour), n) for skill, hour, n in duck(small_dir).sql(
        """SELECT skill_id, date_trunc('hour', date_time)::TIMESTAMP, sum(coalesce(calls_answered, 0) + coalesce(router_calls_aband_q, 0)
           + coalesce(router_calls_aband_to_agent, 0)) FROM (SELECT DISTINCT * FROM skill_intervals) GROUP BY 1, 2""").fetchall())
    known = [r for r in rows if r.actual is not None]
    assert all(r.actual == hours[r.skill_id, r.hour_start] for r in known) and len(known) > 100
    week_before = [abs(r.actual - hours[r.skill_id, r.hour_start.replace(day=r.hour_start.day - 7)]) for r in known]
    assert sum(abs(r.forecast - r.actual) for r in known) <= 0.8 * sum(week_before)

    earlier = spark.read.parquet(f"{small_dir}/skill_intervals.parquet").where(F.col("date_time") < F.lit(datetime(2025, 3, 25)))
    earlier.write.parquet(f"{tmp_path}/skill_intervals.parquet")
    again = pr.call_volume_forecast(spark, str(tmp_path)).collect()
    assert {(r.skill_id, r.hour_start, r.forecast) for r in again} == {(r.skill_id, r.hour_start, r.forecast) for r in rows}
    assert all(r.actual is None for r in again)
