from datetime import date, datetime

from callgrid.sources.tables import SCHEMAS
from callgrid.streaming import agent_today


def _cached(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs().keySet().toArray())


def test_batch_is_landed_without_being_cached(spark, tmp_path, monkeypatch):
    stamps = {"call_legs": ("start_utc", datetime(2025, 3, 3, 9)), "dial_log": ("time_from", datetime(2025, 3, 4, 9)),
              "agent_events": ("date_time", datetime(2025, 3, 5, 9)), "agent_skill_intervals": ("date_time", None)}
    for feed, (column, at) in stamps.items():
        rows = [tuple(at if f == column else None for f in SCHEMAS[feed].fieldNames())]
        spark.createDataFrame(rows, SCHEMAS[feed]).write.parquet(str(tmp_path / feed))
    before, seen = _cached(spark), []
    monkeypatch.setattr(agent_today, "recompute_days",
                        lambda spark, out_dir, days, *names: seen.append((days, _cached(spark) - before)))
    agent_today.start_agent_today(spark, {feed: str(tmp_path / feed) for feed in stamps}, str(tmp_path / "out"),
                                  str(tmp_path / "checkpoint"), None, None).awaitTermination()
    assert seen == [([date(2025, 3, 3), date(2025, 3, 4), date(2025, 3, 5)], set())]
    for feed in stamps:
        assert spark.read.parquet(str(tmp_path / "out" / "landing" / feed)).count() == 1
