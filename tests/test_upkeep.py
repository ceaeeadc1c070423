from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from callgrid.plans import upkeep
from callgrid.sources.ivr_labels import months_before
from rowcompare import assert_same_rows

CASES = [
    (upkeep.ingest_call_legs, upkeep.INGEST_CALL_LEGS_SQL),
    (upkeep.ingest_dial_log, upkeep.INGEST_DIAL_LOG_SQL),
    (upkeep.ingest_interval_counters, upkeep.INGEST_INTERVAL_COUNTERS_SQL),
    (upkeep.upsert_loaded_records, upkeep.UPSERT_LOADED_RECORDS_SQL),
    (upkeep.apply_label_retention, upkeep.APPLY_LABEL_RETENTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    df = query(spark, data_dir)
    cols = [c for c in df.columns]
    assert_same_rows(df.select(*cols), sql, data_dir)


def test_loaded_records_never_fall_and_rerun_is_idempotent(spark, small_dir):
    from callgrid.sources.ivr_labels import store_database
    from callgrid.sources.loaded_records import LoadedRecordsTable
    name = f"{store_database(spark)}.loaded_records_idem"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    first = upkeep.upsert_loaded_records(spark, small_dir, table=name).collect()
    again = upkeep.upsert_loaded_records(spark, small_dir, date(2025, 3, 5), date(2025, 3, 5),
                                         table=name).collect()
    assert sorted(first) == sorted(again)
    # A smaller recount for one day (made-up rows) never lowers the stored value.
    row = first[0]
    store = LoadedRecordsTable(spark, name)
    store.merge(spark.createDataFrame([(row["day"], row["campaign_id"], 0)],
                                      "day date, campaign_id bigint, records bigint"))
    after = store.read().where((F.col("day") == row["day"]) & (F.col("campaign_id") == row["campaign_id"]))
    assert after.first()["records"] == row["records"]


def test_ingest_quarantines_with_reason(spark, tmp_path):
    from callgrid.sources.ingest import prepare_call_legs
    from callgrid.sources.tables import SCHEMAS
    base = {f.name: None for f in SCHEMAS["call_legs"].fields}
    ok = dict(base, recovery_key=1, router_call_key=5, date_time=datetime(2025, 3, 1, 10), duration=10)
    neg = dict(ok, recovery_key=2, talk_time=-1)
    nokey = dict(ok, recovery_key=3, router_call_key=None)
    df = spark.createDataFrame([ok, ok, neg, nokey], SCHEMAS["call_legs"])
    valid, bad = prepare_call_legs(df)
    assert [r["recovery_key"] for r in valid.collect()] == [1]
    assert {(r["recovery_key"], r["reject_reason"]) for r in bad.collect()} == {
        (2, "negative talk_time"), (3, "null router_call_key")}


def test_months_before_clips_day():
    assert months_before(datetime(2025, 9, 15, 12), 6) == datetime(2025, 3, 15, 12)
    assert months_before(datetime(2025, 8, 31), 6) == datetime(2025, 2, 28)
