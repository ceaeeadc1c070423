"""A journal of completed loads, so that each run continues where the last one stopped.

A load first writes its rows to a folder of its own and then enters itself in
the journal.  Readers open only folders that the journal names.  A load that fails
before its entry leaves rows that nobody reads, and is simply repeated.
"""

from __future__ import annotations

import json
from datetime import datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callgrid.functions.columns import epoch_seconds, ts_lit
from callgrid.sources.files import list_folder, read_text, write_text


class Entry(NamedTuple):
    """A completed load: where the source was read up to, the name of its rows' folders, and its figures."""
    position: str
    load: str
    figures: dict[str, int]


class LoadJournal:
    """Rows and entries of one table under ``folder``; loads are entered in order of ``position``."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, partition_by: str):
        self.spark, self.folder, self.schema, self.partition_by = spark, folder.rstrip("/"), schema, partition_by

    def entries(self) -> DataFrame:
        """One row (position, load, figures) for each completed load."""
        schema = "position string, load string, figures map<string, bigint>"
        if not list_folder(self.spark, f"{self.folder}/entries"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(f"{self.folder}/entries/*.json")

    def last(self) -> Entry | None:
        """The entry of the latest load."""
        names = [n for n in list_folder(self.spark, f"{self.folder}/entries") if n.endswith(".json")]
        return Entry(**json.loads(read_text(self.spark, f"{self.folder}/entries/{names[-1]}"))) if names else None

    def write(self, rows: DataFrame) -> str:
        """Store ``rows`` for a load that is not entered yet, and return the load's name."""
        load = uuid4().hex
        (rows.hint("rebalance", self.partition_by).withColumn("load", F.lit(load)).write.mode("append")
         .partitionBy(self.partition_by, "load").parquet(f"{self.folder}/rows"))
        return load

    def read(self, loads: list[str] | None = None, since: str = "") -> DataFrame:
        """Rows of ``loads``, by default of all completed ones, from the partitions whose value is ``since`` or later."""
        held = {f"load={name}" for name in ([r.load for r in self.entries().select("load").collect()] if loads is None else loads)}
        parts = [p for p in list_folder(self.spark, f"{self.folder}/rows") if p >= f"{self.partition_by}={since}"]
        paths = [f"{self.folder}/rows/{part}/{load}" for part in parts if part.startswith(f"{self.partition_by}=")
                 for load in list_folder(self.spark, f"{self.folder}/rows/{part}") if load in held]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", f"{self.folder}/rows").parquet(*paths).select(*self.schema.names)

    def loads_touching(self, begin: datetime, end: datetime) -> list[str]:
        """Loads of daily journals that may hold rows lasting into [begin, end).

        Each day's load has what ended by then, and its figure ``earliest`` says when the
        first of it began, in epoch seconds.
        """
        began = F.element_at("figures", "earliest") < epoch_seconds(ts_lit(end))
        return [r.load for r in self.entries().where((F.col("position") >= str(begin.date())) & began).collect()]

    def enter(self, position: str, load: str, **figures: int) -> None:
        """Complete ``load``."""
        write_text(self.spark, f"{self.folder}/entries/{position}.json", json.dumps(Entry(position, load, figures)._asdict()))
