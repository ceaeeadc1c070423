import pytest

from callgrid.plans import leg_reports as lr
from rowcompare import assert_same_rows, duck

CASES = [
    (lr.classify_legs, lr.CLASSIFY_LEGS_SQL),
    (lr.extract_contact_ids, lr.EXTRACT_CONTACT_IDS_SQL),
    (lr.leg_milestones, lr.LEG_MILESTONES_SQL),
    (lr.manual_outbound_calls, lr.MANUAL_OUTBOUND_CALLS_SQL),
    (lr.manual_talk_thresholds, lr.MANUAL_TALK_THRESHOLDS_SQL),
    (lr.rollup_calls, lr.ROLLUP_CALLS_SQL),
    (lr.next_agent_leg, lr.NEXT_AGENT_LEG_SQL),
    (lr.attach_route_to_leg, lr.ATTACH_ROUTE_TO_LEG_SQL),
    (lr.transfer_source_skill, lr.TRANSFER_SOURCE_SKILL_SQL),
    (lr.inbound_service_level, lr.INBOUND_SERVICE_LEVEL_SQL),
    (lr.outbound_legs_by_slot, lr.OUTBOUND_LEGS_BY_SLOT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_daily_callers_within_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r["day"], r["dnis"]): (r["callers"], r["legs"])
           for r in lr.approx_daily_callers(spark, data_dir).collect()}
    exact = duck(data_dir).sql(
        "SELECT CAST(date_time AS DATE) d, dnis, count(DISTINCT ani), count(*) FROM call_legs GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for d, dnis, callers, legs in exact:
        approx, n = got[(d, dnis)]
        assert n == legs
        assert abs(approx - callers) <= max(1, 0.05 * callers)


def test_contact_id_parsing(spark):
    from callgrid.functions.columns import whole_number
    values = [" 42 ", "+7", "-3", "1.5", "", None, "12a", "99999999999999999999", "\t8\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(whole_number("v")).collect()]
    assert got == [42, 7, -3, 0, 0, 0, 0, 0, 8]
