"""Load a log from exports that overlap, one export at a time.

The source sends the last few days again with every export.  Rows with one key
are copies of one record, which is stored once, when it first arrives.  A new
export is compared only with stored rows from its own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callgrid.sources.files import list_folder
from callgrid.sources.journal import LoadJournal
from callgrid.sources.tables import SCHEMAS


class ExportedLog:
    """A log stored under ``folder``, loaded from ``exports``: folders named ``export_day=YYYY-MM-DD``."""

    def __init__(self, spark: SparkSession, exports: str, folder: str, table: str, key: str, time_column: str):
        self.spark, self.exports, self.key, self.time_column = spark, exports.rstrip("/"), key, time_column
        self.schema = SCHEMAS[table]
        self.journal = LoadJournal(spark, folder, T.StructType([*self.schema.fields, T.StructField("day", T.DateType())]), "day")

    def load_next(self) -> bool:
        """Load the first export after the last one loaded; false if there is none, and then nothing is read."""
        last = self.journal.last()
        waiting = [name for name in list_folder(self.spark, self.exports)
                   if name.startswith("export_day=") and (last is None or name > f"export_day={last.position}")]
        if not waiting:
            return False
        export = self.spark.read.schema(self.schema).parquet(f"{self.exports}/{waiting[0]}")
        read, since = export.agg(F.count("*"), F.min(self.time_column)).first()
        new = export.dropDuplicates([self.key]).withColumn("day", F.to_date(self.time_column))
        if last is not None and since is not None:
            stored = self.journal.read(since=str(since.date()))
            new = new.join(stored.select(self.key), self.key, "left_anti").select(*new.columns)
        load = self.journal.write(new)
        added = self.journal.read([load]).count()
        self.journal.enter(waiting[0].removeprefix("export_day="), load, rows_read=read, rows_added=added,
                           rows_stored=added + (last.figures["rows_stored"] if last else 0))
        return True

    def rows(self) -> DataFrame:
        """The loaded log, each record once."""
        return self.journal.read().drop("day")

    def loads(self) -> DataFrame:
        """Rows read and added by each export, and stored after it."""
        figures = [F.col("figures")[name].alias(name) for name in ("rows_read", "rows_added", "rows_stored")]
        return self.journal.entries().select(F.to_date("position").alias("export_day"), *figures)
