from datetime import datetime, timedelta

import pytest

from callgrid.plans import dialer_reports as dr
from callgrid.plans import journey_reports as jr
from rowcompare import assert_same_rows

CASES = [
    (jr.call_journeys, jr.CALL_JOURNEYS_SQL),
    (jr.repeat_calls_within_day, jr.REPEAT_CALLS_WITHIN_DAY_SQL),
    (dr.campaign_contact_funnel, dr.CAMPAIGN_CONTACT_FUNNEL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def test_repeat_needs_a_strictly_earlier_call_within_a_day(spark):
    noon = datetime(2025, 3, 5, 12)
    starts = {"exactly a day": [0, 86400], "a second too late": [0, 86401], "same start": [0, 0],
              "same hour": [0, 5], "in between": [0, 80000, 160000]}
    rows = [(caller, noon + timedelta(seconds=s)) for caller, seconds in starts.items() for s in seconds]
    calls = spark.createDataFrame(rows, "caller string, start timestamp_ntz")
    got = sorted((r["caller"], int((r["start"] - noon).total_seconds())) for r in jr.with_previous_call(calls).collect())
    assert got == [("exactly a day", 86400), ("in between", 80000), ("in between", 160000), ("same hour", 5)]
