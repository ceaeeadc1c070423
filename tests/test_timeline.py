import random
from datetime import datetime, timedelta

from callgrid.operators import timeline
from callgrid.plans import timeline_reports as tr
from rowcompare import assert_same_rows, duck

EVENT_SCHEMA = ("date_time timestamp_ntz, login_date_time timestamp_ntz, agent_id long, event int, "
                "reason_code int, duration long")
LOGIN = datetime(2025, 3, 3, 8, 0, 0, 120000)


def _pieces(start: datetime, end: datetime):
    """Cut [start, end] at every quarter hour, as the switch does."""
    out, t = [], start
    while True:
        q = (t.replace(second=0, microsecond=0) - timedelta(minutes=t.minute % 15)) + timedelta(minutes=15)
        if q >= end:
            out.append((end, round((end - t).total_seconds())))
            return out
        out.append((q, round((q - t).total_seconds())))
        t = q


def _brute_force(rows):
    """Spells from (end, duration, reason) rows of one session, by the stitching rule."""
    rows = sorted(rows, key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2]))
    spells, prev = [], None
    for end, dur, reason in rows:
        start_s = int(end.replace(microsecond=0).timestamp()) - dur
        cont = (prev is not None and prev[0].minute % 15 == 0 and prev[0].second == 0
                and prev[2] == reason and abs(start_s - int(prev[0].replace(microsecond=0).timestamp())) <= 1)
        if cont:
            spells[-1] = (spells[-1][0], end, spells[-1][2] + dur, reason)
        else:
            spells.append((end, end, dur, reason))
        prev = (end, dur, reason)
    return sorted((e, s, r) for _, e, s, r in spells)


def test_stitching_matches_brute_force(spark):
    rnd = random.Random(7)
    rows, t = [], LOGIN + timedelta(minutes=3)
    for _ in range(60):  # made-up spells: random reasons (some null), lengths and gaps
        length = timedelta(seconds=rnd.choice([5, 40, 400, 899, 900, 1800, 2700, 3000]))
        start = t.replace(microsecond=rnd.choice([0, 250000, 999000]))
        end = start + length
        if rnd.random() < 0.15:  # a spell that truly ends on a quarter hour
            end = end.replace(second=0, microsecond=0) - timedelta(minutes=end.minute % 15)
            end = max(end, start + timedelta(seconds=1))
        reason = rnd.choice([10, 20, 120, None])
        rows += [(e, d, reason) for e, d in _pieces(start, end)]
        t = end + timedelta(seconds=rnd.choice([0, 1, 30, 600]))
    df = spark.createDataFrame([(e, LOGIN, 5, 3, r, d) for e, d, r in rows], EVENT_SCHEMA)
    got = sorted((r["spell_end"], r["seconds"], r["reason_code"])
                 for r in timeline.stitch_not_ready(df).collect())
    assert got == _brute_force(rows)


def test_stitching_keeps_totals(spark, odd_dir):
    got = {r["agent_id"]: (r["s"], r["n"]) for r in
           tr.stitch_not_ready(spark, odd_dir).groupBy("agent_id")
           .agg({"seconds": "sum", "pieces": "sum"}).withColumnsRenamed({"sum(seconds)": "s", "sum(pieces)": "n"})
           .collect()}
    want = {a: (s, n) for a, s, n in duck(odd_dir).sql(
        "SELECT agent_id, sum(duration), count(*) FROM (SELECT DISTINCT * FROM agent_events) "
        "WHERE event = 3 GROUP BY 1").fetchall()}
    assert got == want


def test_timeline_rows(spark):
    login = datetime(2025, 3, 3, 9, 0, 0, 500000)
    ev = [  # made-up session: a 20-minute break cut at 09:15, a short spell, then logout
        (login, login, 1, 1, 0, 0),
        (datetime(2025, 3, 3, 9, 15), login, 1, 3, 10, 600),
        (datetime(2025, 3, 3, 9, 25, 0, 300000), login, 1, 3, 10, 600),
        (datetime(2025, 3, 3, 9, 40), login, 1, 3, 20, 60),
        (datetime(2025, 3, 3, 9, 40), login, 1, 2, 20003, 2400),
    ]
    events = spark.createDataFrame(ev, EVENT_SCHEMA)
    legs = spark.createDataFrame(
        [(1, datetime(2025, 3, 3, 9, 35), 120, 9, "89001234567", "100", 30)],
        "agent_id long, date_time timestamp_ntz, duration long, peripheral_call_type int, "
        "digits_dialed string, ani string, work_time long")
    agents = spark.createDataFrame([(1, "op1", 2)], "agent_id long, enterprise_name string, team_id long")
    names = spark.createDataFrame(
        [("reason", 10, "Break"), ("reason", 20, "Lunch"), ("reason", 20003, "Logout"), ("team", 2, "Team A")],
        "kind string, code long, name string")
    got = [(str(r["ts"]), r["event"], r["detail"], r["sort_order"]) for r in
           tr.activity_timeline(events, legs, agents, names, datetime(2025, 3, 3), datetime(2025, 3, 4))
           .orderBy("ts", "sort_order").collect()]
    assert got == [
        ("2025-03-03 09:00:00", "LOGIN", "", 1),
        ("2025-03-03 09:05:00", "NOT_READY", "Break", 5),
        ("2025-03-03 09:25:00", "READY", "", 6),
        ("2025-03-03 09:33:00", "CALLOUT", "89001234567", 3),
        ("2025-03-03 09:34:30", "CALLEND", "89001234567", 4),
        ("2025-03-03 09:39:00", "NOT_READY", "Lunch", 5),
        ("2025-03-03 09:40:00", "LOGOUT", "Logout", 9),
    ]


def test_timeline_on_odd_tables(spark, odd_dir):
    df = tr.agent_activity_timeline(spark, odd_dir)
    counts = {r["event"]: r["count"] for r in df.groupBy("event").count().collect()}
    starts = sum(counts.get(k, 0) for k in ("CALLIN", "CALLOUT", "CALLOTHER"))
    assert starts > 0 and counts["CALLEND"] == starts
    assert counts["NOT_READY"] > 0 and counts["LOGIN"] > 0
    assert 0 < counts["READY"] <= counts["NOT_READY"]
    assert df.where("sort_order IS NULL OR ts IS NULL").count() == 0


def test_stitching_matches_sql(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert_same_rows(tr.stitch_not_ready(spark, data_dir), tr.STITCH_NOT_READY_SQL, data_dir)


def test_timeline_matches_sql(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert_same_rows(tr.agent_activity_timeline(spark, data_dir), tr.AGENT_ACTIVITY_TIMELINE_SQL, data_dir)


def test_spell_that_outlasts_the_period_is_shown_without_its_end(spark):
    login, day = datetime(2025, 3, 3, 9), datetime(2025, 3, 3)
    piece = lambda h, m, s, secs: (day.replace(hour=h, minute=m, second=s), login, 1, 3, 20, secs)
    events = spark.createDataFrame([(login, login, 1, 1, None, 0), piece(9, 15, 0, 488), piece(9, 30, 0, 900),
                                    piece(9, 45, 0, 900), piece(9, 52, 10, 430)], EVENT_SCHEMA)
    legs = spark.createDataFrame([], "agent_id long, date_time timestamp_ntz, duration long, peripheral_call_type int, "
                                     "digits_dialed string, ani string, work_time long")
    agents = spark.createDataFrame([(1, "op1", 2)], "agent_id long, enterprise_name string, team_id long")
    names = spark.createDataFrame([("reason", 20, "Lunch")], "kind string, code long, name string")
    rows = lambda end: [r["event"] for r in tr.activity_timeline(events, legs, agents, names, day, end).orderBy("ts").collect()]
    assert rows(day.replace(hour=9, minute=20)) == ["LOGIN", "NOT_READY"]
    assert rows(day.replace(hour=10)) == ["LOGIN", "NOT_READY", "READY"]
