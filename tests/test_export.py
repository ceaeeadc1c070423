import tempfile
from datetime import datetime

import pytest

from callgrid.sources.export import export_report


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_export_round_trip(spark, fmt):
    rows = [(1, "Сервис ", datetime(2025, 3, 1, 8, 0, 0, 123000), None), (2, None, None, 2.5)]
    df = spark.createDataFrame(rows, "id long, name string, ts timestamp_ntz, share double")
    out = tempfile.mkdtemp(prefix="export-") + "/report"
    export_report(df, out, fmt)
    reader = spark.read.schema(df.schema)
    back = (reader.option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(out)
            if fmt == "csv" else reader.format(fmt).load(out))
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_export_rejects_unknown_format(spark):
    with pytest.raises(ValueError):
        export_report(spark.range(1), "/nonexistent", "xlsx")
