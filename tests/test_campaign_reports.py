import pytest
from pyspark.sql import functions as F

from callgrid.operators.channels import combine_metrics
from callgrid.plans import campaign_reports as cr
from callgrid.plans import dialer_reports as dr
from callgrid.sources.tables import Catalog
from rowcompare import assert_same_rows


CASES = [
    (cr.campaign_performance, cr.CAMPAIGN_PERFORMANCE_SQL),
    (cr.agent_channel_performance, cr.AGENT_CHANNEL_PERFORMANCE_SQL),
    (cr.campaign_call_summary, cr.CAMPAIGN_CALL_SUMMARY_SQL),
    (cr.daily_agent_scorecard, cr.DAILY_AGENT_SCORECARD_SQL),
    (cr.agent_team_today, cr.AGENT_TEAM_TODAY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_call_summary_outcomes_agree_with_daily_attempts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cols = ["day", "campaign_id", "attempts", "n_voice", "n_busy", "n_fax_machine", "n_system_error"]
    summary = sorted(tuple(r) for r in cr.campaign_call_summary(spark, data_dir)
                     .where("attempts > 0").select(*cols).collect())
    daily = sorted(tuple(r) for r in dr.campaign_daily_attempts(spark, data_dir).select(*cols).collect())
    assert summary == daily and summary


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_calls_by_agent_keeps_every_log_row(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = cr.campaign_calls_by_agent(spark, data_dir)
    per_row = rows.select("contact_log_id").distinct().count()
    staged = cr.stage_attempts(Catalog(spark, data_dir).dial_log, cr.REPORT_BEGIN, cr.REPORT_END)
    assert per_row == staged.count() > 0
    assert rows.where(F.col("attempt_ordinal") < 1).count() == 0


def test_agent_scorecards_share_channel_columns(spark, odd_dir):
    chan = cr.agent_channel_performance(spark, odd_dir)
    today = cr.agent_team_today(spark, odd_dir)
    assert chan.columns[:3] == ["team", "agent", "agent_id"]
    assert set(chan.columns) <= set(today.columns)
    bad = today.where((F.col("not_ready_share") < 0) | (F.col("not_ready_share") > 1)).count()
    assert bad == 0 and today.count() > 0


def test_combine_metrics_pads_and_sums(spark):
    a = spark.createDataFrame([(1, 2), (2, 3)], "k int, x long")
    b = spark.createDataFrame([(2, 5.5), (3, 1.0)], "k int, y double")
    got = sorted(tuple(r) for r in combine_metrics(["k"], a, b).collect())
    assert got == [(1, 2, 0.0), (2, 3, 5.5), (3, 0, 1.0)]


def test_daily_scorecard_day_equals_since_midnight_report(spark, odd_dir):
    from datetime import datetime
    day = datetime(2025, 3, 12)
    whole_day = cr.daily_agent_scorecard(spark, odd_dir).where(F.col("day") == day.date()).drop("day")
    just_before_midnight = cr.agent_team_today(spark, odd_dir, as_of=datetime(2025, 3, 12, 23, 59, 59, 999999))
    got = sorted((tuple(r) for r in whole_day.collect()), key=repr)
    want = sorted((tuple(r) for r in just_before_midnight.select(*whole_day.columns).collect()), key=repr)
    assert got and got == want
