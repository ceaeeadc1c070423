from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from callgrid.plans import scorecards, timeline_reports
from callgrid.plans import stored_reports as sr
from callgrid.session import shared_dir
from callgrid.sources.agent_sessions import AgentSessions
from callgrid.sources.export import export_in_order
from callgrid.sources.files import list_folder, staged
from callgrid.sources.not_ready_spells import NotReadySpells
from rowcompare import assert_same_rows

CASES = [(sr.build_traffic_mart, sr.BUILD_TRAFFIC_MART_SQL), (sr.export_call_register, sr.EXPORT_CALL_REGISTER_SQL),
         (sr.maintain_agent_sessions, sr.MAINTAIN_AGENT_SESSIONS_SQL), (sr.maintain_not_ready_spells, sr.MAINTAIN_NOT_READY_SPELLS_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)


def test_files_read_by_name_are_in_order(spark, tmp_path):
    words = spark.range(3_000).select(F.when(F.col("id") % 3 > 0, F.hash("id") % 50).cast("string").alias("word"), "id").repartition(7)
    export_in_order(words, f"{tmp_path}/out", ["word", F.desc("id")])
    files = [f for f in list_folder(spark, f"{tmp_path}/out") if f.startswith("part-")]
    rows = [tuple(r) for f in files for r in spark.read.parquet(f"{tmp_path}/out/{f}").coalesce(1).collect()]
    expected = sorted(((r.word, r.id) for r in words.collect()), key=lambda r: (r[0] is not None, r[0] or "", -r[1]))
    assert len(files) > 1 and rows == [(n, *r) for n, r in enumerate(expected, 1)]


def test_staged_slice_is_released_after_a_failure(spark):
    before = list_folder(spark, f"{shared_dir(spark)}/staged")
    with pytest.raises(ValueError), staged(spark.range(5)) as rows:
        assert rows.count() == 5 and len(list_folder(spark, f"{shared_dir(spark)}/staged")) == len(before) + 1
        raise ValueError
    assert list_folder(spark, f"{shared_dir(spark)}/staged") == before


def test_open_session_is_completed_when_its_logout_arrives(spark, tmp_path):
    day, at = date(2025, 3, 1), lambda d, h: datetime(2025, 3, d, h)
    events = spark.createDataFrame([  # made-up events: agent 1 stays on for two nights, agent 2 never logs out
        (1, at(1, 9), at(1, 9), 1, 0), (1, at(1, 12), at(1, 9), 3, 60), (1, at(3, 8), at(1, 9), 2, 169_200),
        (1, at(3, 9), at(1, 9), 3, 30), (2, at(1, 9), at(1, 9), 1, 0)],
        "agent_id long, date_time timestamp_ntz, login_date_time timestamp_ntz, event int, duration long")
    store = AgentSessions(spark, str(tmp_path))
    rows = lambda: sorted((r.agent_id, r.logout_at, r.not_ready_seconds) for r in store.sessions().collect())
    for n in range(2):
        store.add_day(day + timedelta(days=n), events)
    assert rows() == [(1, None, 60), (2, None, 0)]
    for n in (1, 2, 2, 3):  # a day is taken in once
        store.add_day(day + timedelta(days=n), events)
    assert rows() == [(1, at(3, 8), 90), (2, None, 0)]


def test_reports_from_stored_tables_equal_those_from_the_log(spark, small_dir, tmp_path):
    sr.maintain_agent_sessions(spark, small_dir, folder=f"{tmp_path}/sessions")
    sr.maintain_not_ready_spells(spark, small_dir, folder=f"{tmp_path}/spells")
    sessions, spells = AgentSessions(spark, f"{tmp_path}/sessions"), NotReadySpells(spark, f"{tmp_path}/spells")
    period = {"begin": "2025-03-10 11:00", "end": "2025-03-12 13:00"}
    rows = lambda df: sorted(map(repr, df.collect()))
    for report, stored in ((scorecards.agent_skill_performance, {"sessions": sessions}), (scorecards.team_skill_performance, {"sessions": sessions}),
                           (scorecards.team_intervals_by_location, {"sessions": sessions}), (timeline_reports.agent_activity_timeline, {"spells": spells})):
        expected = rows(report(spark, small_dir, **period))
        assert expected and rows(report(spark, small_dir, **period, **stored)) == expected


def test_spell_over_midnight_is_whole(spark, tmp_path):
    login = datetime(2025, 3, 1, 20)
    piece = lambda d, h, m, secs: (1, datetime(2025, 3, d, h, m), login, 3, 10, secs)  # made-up pieces of one night's spell
    events = spark.createDataFrame([piece(1, 23, 45, 300), piece(2, 0, 0, 900), piece(2, 0, 15, 900), piece(2, 0, 20, 300), piece(2, 9, 0, 60)],
                                   "agent_id long, date_time timestamp_ntz, login_date_time timestamp_ntz, event int, reason_code int, duration long")
    store = NotReadySpells(spark, str(tmp_path))
    for n in (1, 2, 3):
        store.add_day(date(2025, 3, n), events)
    night, morning = (datetime(2025, 3, 1, 23, 40), datetime(2025, 3, 2, 0, 20), 4), (datetime(2025, 3, 2, 8, 59), datetime(2025, 3, 2, 9), 1)
    rows = lambda df: sorted((r.spell_start, r.spell_end, r.pieces) for r in df.collect())
    assert rows(store.spells()) == [night, morning]
    assert rows(store.spells_touching(datetime(2025, 3, 1, 12), datetime(2025, 3, 1, 23, 50))) == [night]
    assert rows(store.spells_touching(datetime(2025, 3, 2, 1), datetime(2025, 3, 3))) == [morning]
