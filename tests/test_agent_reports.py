from datetime import datetime

import pytest

from callgrid.operators import agent_time
from callgrid.plans import agent_reports as ar
from rowcompare import assert_same_rows

CASES = [
    (ar.open_sessions, ar.OPEN_SESSIONS_SQL),
    (ar.accrue_open_sessions, ar.ACCRUE_OPEN_SESSIONS_SQL),
    (ar.daily_login_bounds, ar.DAILY_LOGIN_BOUNDS_SQL),
    (ar.reason_time_totals, ar.REASON_TIME_TOTALS_SQL),
    (ar.allocate_state_time, ar.ALLOCATE_STATE_TIME_SQL),
    (ar.agent_time_budget, ar.AGENT_TIME_BUDGET_SQL),
    (ar.handling_kpis, ar.HANDLING_KPIS_SQL),
    (ar.skill_interval_kpis, ar.SKILL_INTERVAL_KPIS_SQL),
    (ar.agent_state_snapshot, ar.AGENT_STATE_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def test_allocation_keeps_totals_and_zero_rows(spark):
    rows = [  # agent, end stamp, duration: one fragment crossing an hour, one ending on it
        (1, datetime(2025, 3, 1, 10, 5, 0, 300000), 600),
        (1, datetime(2025, 3, 1, 11, 0, 0), 900),
    ]
    ev = spark.createDataFrame(
        [(t, t, a, 3, 10, d) for a, t, d in rows],
        "date_time timestamp_ntz, login_date_time timestamp_ntz, agent_id long, event int, "
        "reason_code int, duration long")
    got = {(r["hour_start"], r["seconds"]) for r in agent_time.allocate_state_time(ev).collect()}
    assert got == {(datetime(2025, 3, 1, 9), 300), (datetime(2025, 3, 1, 10), 300 + 900),
                   (datetime(2025, 3, 1, 11), 0)}


def test_open_session_accrues_to_run_time(spark):
    ev = spark.createDataFrame(
        [(datetime(2025, 3, 31, 22), datetime(2025, 3, 31, 22), 7, 1, None, 0)],
        "date_time timestamp_ntz, login_date_time timestamp_ntz, agent_id long, event int, "
        "reason_code int, duration long")
    got = {(str(r["day"]), r["logged_on"])
           for r in agent_time.accrue_open_sessions(ev, datetime(2025, 4, 1, 1)).collect()}
    assert got == {("2025-03-31", 7200), ("2025-04-01", 3600)}
