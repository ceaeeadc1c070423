"""Whole not-ready spells, kept day by day.

The switch cuts spells at each quarter hour.  Each day's job joins that day's pieces
only.  A spell that may go on after midnight is carried to the next day as one piece,
so a spell over several days is whole, and reports need not go back to the event log.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callgrid.functions.columns import epoch_seconds, ts_lit
from callgrid.operators.timeline import SESSION, join_pieces, not_ready_pieces, on_quarter_hour
from callgrid.sources.journal import LoadJournal

_SPELL = T.StructType([T.StructField("agent_id", T.LongType()), T.StructField("login_date_time", T.TimestampNTZType()),
                       T.StructField("reason_code", T.LongType()), T.StructField("spell_start", T.TimestampNTZType()),
                       T.StructField("spell_end", T.TimestampNTZType()), T.StructField("seconds", T.LongType()),
                       T.StructField("pieces", T.LongType()), T.StructField("state", T.StringType())])
_ENDED, _OPEN = "ended", "open"


class NotReadySpells:
    """The stored spells under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.journal = LoadJournal(spark, folder, _SPELL, "state")

    def add_day(self, day: date, events: DataFrame) -> None:
        """Take in the events of ``day``, without repeated rows.  Days come in order; one taken in already is left alone.

        A piece is shorter than a day, so a spell that nothing continued on the day after it has ended.
        """
        last = self.journal.last()
        if last and last.position >= str(day):
            return
        parts = not_ready_pieces(events.where(F.to_date("date_time") == F.lit(day)))
        if last:
            carried = self.journal.read([last.load], since=_OPEN)
            parts = parts.unionByName(carried.select(*SESSION, "reason_code", F.col("spell_end").alias("date_time"),
                                                     F.col("seconds").alias("duration"), "pieces"))
        latest = F.col("number") == F.max("number").over(Window.partitionBy(*SESSION))
        goes_on = latest & on_quarter_hour("spell_end") & (F.to_date("spell_end") == F.lit(day))
        spells = join_pieces(parts).withColumn("state", F.when(goes_on, _OPEN).otherwise(_ENDED))
        load = self.journal.write(spells.select(*[F.col(f.name).cast(f.dataType) for f in _SPELL]))
        first = self.journal.read([load]).agg(F.min(epoch_seconds("spell_start"))).first()[0]
        self.journal.enter(str(day), load, **({} if first is None else {"earliest": first}))

    def _with_open(self, loads: list[str] | None) -> DataFrame:
        last = self.journal.last()
        ended = self.journal.read(loads).where(F.col("state") == _ENDED)
        return (ended.unionByName(self.journal.read([last.load], since=_OPEN)) if last else ended).drop("state")

    def spells(self) -> DataFrame:
        """All spells, as the event log up to the last day gives them."""
        return self._with_open(None)

    def spells_touching(self, begin: datetime, end: datetime) -> DataFrame:
        """Spells that start before ``end`` and end at or after ``begin``, from the days that can hold them."""
        return (self._with_open(self.journal.loads_touching(begin, end))
                .where((F.col("spell_end") >= ts_lit(begin)) & (F.col("spell_start") < ts_lit(end))))
