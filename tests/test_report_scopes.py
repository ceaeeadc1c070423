"""A report's scope lists keep exactly the rows of the chosen campaigns, skills or agents."""

import pytest
from pyspark.sql import functions as F

from callgrid.plans import agent_reports as ar
from callgrid.plans import dialer_reports as dr
from callgrid.plans import leg_reports as lr
from callgrid.sources.tables import Catalog


@pytest.mark.parametrize("report,argument,column", [
    (dr.campaign_daily_attempts, "campaigns", "campaign_id"),
    (lr.inbound_service_level, "skills", "skill_id"),
    (ar.skill_interval_kpis, "skills", "skill_id"),
    (ar.agent_state_snapshot, "agent_ids", "agent_id"),
])
def test_scope_keeps_the_chosen_rows(spark, small_dir, report, argument, column):
    rows = report(spark, small_dir).collect()
    one = rows[0][column]
    want = [r for r in rows if r[column] == one]
    got = report(spark, small_dir, **{argument: [one]}).collect()
    assert len(want) < len(rows) and sorted(map(repr, got)) == sorted(map(repr, want))


@pytest.mark.parametrize("report", [lr.manual_outbound_calls, ar.agent_state_snapshot])
def test_team_scope(spark, small_dir, report):
    teams = {r["agent_id"]: r["team_id"] for r in Catalog(spark, small_dir).agents.collect()}
    rows = report(spark, small_dir).collect()
    team = next(t for t in (teams.get(r["agent_id"]) for r in rows) if t is not None)
    got = report(spark, small_dir, teams=[team]).count()
    assert 0 < got == sum(teams.get(r["agent_id"]) == team for r in rows) < len(rows)


@pytest.mark.parametrize("report", [dr.campaign_call_duration, dr.outbound_campaign_calls])
def test_campaign_scopes_add_up(spark, small_dir, report):
    ids = [r[0] for r in Catalog(spark, small_dir).dial_log.select("campaign_id").distinct().collect()]
    count = F.sum("calls") if report is dr.campaign_call_duration else F.count(F.lit(1))
    parts = [report(spark, small_dir, campaigns=half).agg(count).first()[0] for half in (ids[::2], ids[1::2])]
    assert sum(p or 0 for p in parts) == report(spark, small_dir).agg(count).first()[0] > 0


def test_skill_kpis_add_up_at_every_grain(spark, odd_dir):
    offered = {g: ar.skill_interval_kpis(spark, odd_dir, grain=g).agg(F.sum("offered")).first()[0]
               for g in ("slot", "hour", "day", "period")}
    assert len(set(offered.values())) == 1 and offered["hour"] > 0
