from datetime import datetime

import pytest

from callgrid.sources.export_loads import ExportedLog
from callgrid.sources.journal import LoadJournal
from callgrid.sources.tables import SCHEMAS


def _export(spark, folder, day, rows):
    """Made-up dialer log rows: (contact_log_id, day of March)."""
    base = {f.name: None for f in SCHEMAS["dial_log"].fields}
    spark.createDataFrame([dict(base, contact_log_id=i, time_from=datetime(2025, 3, d, 9)) for i, d in rows],
                          SCHEMAS["dial_log"]).write.parquet(f"{folder}/exports/export_day=2025-03-{day:02}")


def _figures(log):
    return [(r.export_day.day, r.rows_read, r.rows_added, r.rows_stored) for r in log.loads().orderBy("export_day").collect()]


def test_each_run_loads_the_next_export_once(spark, tmp_path, monkeypatch):
    log = ExportedLog(spark, f"{tmp_path}/exports", f"{tmp_path}/table", "dial_log", "contact_log_id", "time_from")
    assert not log.load_next() and log.rows().count() == 0
    _export(spark, tmp_path, 1, [(1, 1), (1, 1), (2, 1)])
    _export(spark, tmp_path, 2, [(1, 1), (2, 1), (3, 2), (4, 1)])
    assert log.load_next() and _figures(log) == [(1, 3, 2, 2)]

    with monkeypatch.context() as broken:  # the run ends after its rows are stored, before its entry
        broken.setattr(LoadJournal, "enter", lambda *a, **k: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            log.load_next()
    assert _figures(log) == [(1, 3, 2, 2)] and log.rows().count() == 2

    assert log.load_next() and not log.load_next()
    assert _figures(log) == [(1, 3, 2, 2), (2, 4, 2, 4)]
    _export(spark, tmp_path, 5, [(4, 1), (4, 1)])
    assert log.load_next() and _figures(log)[-1] == (5, 2, 0, 4)
    assert sorted(r.contact_log_id for r in log.rows().collect()) == [1, 2, 3, 4]
