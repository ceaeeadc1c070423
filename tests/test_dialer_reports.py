from datetime import datetime

import pytest

from callgrid.functions.columns import period_start
from callgrid.plans import dialer_reports as dr
from rowcompare import assert_same_rows

CASES = [
    (dr.campaign_daily_attempts, dr.CAMPAIGN_DAILY_ATTEMPTS_SQL),
    (dr.campaign_client_type, dr.CAMPAIGN_CLIENT_TYPE_SQL),
    (dr.dial_attempt_flags, dr.DIAL_ATTEMPT_FLAGS_SQL),
    (dr.campaign_distinct_counts, dr.CAMPAIGN_DISTINCT_COUNTS_SQL),
    (dr.attempt_ordinal, dr.ATTEMPT_ORDINAL_SQL),
    (dr.contact_day_lifecycle, dr.CONTACT_DAY_LIFECYCLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    df = query(spark, data_dir)
    assert_same_rows(df, sql, data_dir)


def test_daily_attempts_not_empty(spark, small_dir):
    assert dr.campaign_daily_attempts(spark, small_dir).count() > 0


def test_period_start_on_boundary_reports_previous_period():
    assert period_start(datetime(2025, 4, 1), "month") == datetime(2025, 3, 1)
    assert period_start(datetime(2025, 4, 1, 0, 0, 1), "month") == datetime(2025, 4, 1)
    # Sunday 2025-03-16 belongs to the week that began on Monday 2025-03-10.
    assert period_start(datetime(2025, 3, 16, 12), "week") == datetime(2025, 3, 10)
    assert period_start(datetime(2025, 3, 16, 12), "day") == datetime(2025, 3, 16)


def test_client_type_rules(spark):
    from callgrid.functions.columns import client_type
    # Made-up campaign names for the test.
    names = ["Retail MIX spring", "b2c promo", "Corp B2B", "Корп В2В", "other", None, "mixB2B"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(client_type("name")).collect()]
    assert got == ["ФЛ", "ФЛ", "ЮЛ", "ЮЛ", "", "", "ФЛ"]


LINK_CASES = [
    (dr.link_attempts_to_legs, dr.LINK_ATTEMPTS_TO_LEGS_SQL),
    (dr.campaign_call_duration, dr.CAMPAIGN_CALL_DURATION_SQL),
    (dr.outbound_campaign_calls, dr.OUTBOUND_CAMPAIGN_CALLS_SQL),
]


@pytest.mark.parametrize("query,sql", LINK_CASES, ids=[q.__name__ for q, _ in LINK_CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_linking_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def test_links_exist(spark, small_dir):
    from pyspark.sql import functions as F
    linked = dr.link_attempts_to_legs(spark, small_dir)
    assert linked.where(F.col("recovery_key").isNotNull()).count() > 0
