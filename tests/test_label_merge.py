import uuid
from datetime import datetime

from pyspark.sql import functions as F

from callgrid.sources.ivr_labels import LABEL_COLUMNS, LabelTable, store_database

SCHEMA = ", ".join(f"{c} {'timestamp_ntz' if c.endswith('_dt') else 'long' if c in ('element_id', 'session_id') else 'string'}"
                   for c in LABEL_COLUMNS)


def _label(spark, guid: str, start: datetime, event: datetime):
    return spark.createDataFrame([(guid, 1, "Menu", start, event, event, None, None, "app", None, None, 1)], SCHEMA)


def test_merge_keeps_stored_rows_of_an_old_event_date(spark):
    store = LabelTable(spark, f"{store_database(spark, 'merge_test')}.labels")
    old = datetime(2025, 3, 10, 12)
    store.create(_label(spark, "a", old, old).union(_label(spark, "b", old, old)))
    store.upsert(_label(spark, "c", datetime(2025, 3, 28), old), datetime(2025, 3, 28))
    assert sorted(r.call_guid for r in store.read().collect()) == ["a", "b", "c"]


def test_merge_finds_a_call_on_any_date_and_reads_no_others(spark):
    def labels(*rows):  # made-up labels: call, event day, whether the call has ended
        return spark.createDataFrame(
            [(call, "el", "menu", datetime(2025, 3, 1), datetime(2025, 3, 9) if ended else None, datetime(2025, 3, day), *[None] * 6)
             for call, day, ended in rows],
            "call_guid string, element_id string, event string, start_dt timestamp_ntz, end_dt timestamp_ntz, event_dt timestamp_ntz, "
            "region_id string, region string, script_name string, ani string, dnis string, session_id string")

    store = LabelTable(spark, f"{store_database(spark)}.labels_by_call_{uuid.uuid4().hex[:8]}")
    store.create(labels(("a", 1, False), ("b", 2, True), ("c", 3, True)))
    late = labels(("a", 5, True), ("d", 6, True))
    assert {r.call_guid for r in store._read_days_of(late).collect()} == {"a"}
    for _ in range(2):
        store.upsert(late, datetime(2025, 3, 1))
    assert sorted((r.call_guid, r.event_dt.day) for r in store.read().collect()) == [("a", 5), ("b", 2), ("c", 3), ("d", 6)]
    assert {r.call_guid for r in store._read_days_of(labels(("d", 9, True))).collect()} == {"d"}


def test_label_without_a_time_moves_to_its_date(spark):
    store = LabelTable(spark, f"{store_database(spark)}.labels_moved_{uuid.uuid4().hex[:8]}")
    start, event = datetime(2025, 3, 28), datetime(2025, 3, 28, 1)
    store.create(_label(spark, "a", start, event).withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("end_dt", "event_dt")}))
    store.upsert(_label(spark, "a", start, event), start)
    assert [r.event_dt for r in store.read().collect()] == [event]


def test_rebuilt_labels_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def compute(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    times = {c: "timestamp_ntz '2025-03-01 10:00:00'" for c in ("start_dt", "end_dt", "event_dt")}
    labels = spark.range(5).selectExpr(*[f"{times.get(c, 'cast(id as string)')} as {c}" for c in LABEL_COLUMNS])
    store = LabelTable(spark, f"{store_database(spark)}.labels_once_{uuid.uuid4().hex[:8]}")
    store.replace_labels(labels.mapInArrow(compute, labels.schema))
    assert store.read().count() == 5 and computed.value == 5
