"""All login sessions of the agents, kept day by day.

Each day's job reads that day's events only.  Sessions still open are carried
to the next day and completed when their logout arrives, so reports need not go
back to the event log.  A late event of a session that has ended is kept with its
day and joined to the session when the table is read.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callgrid.functions import rules
from callgrid.functions.columns import epoch_seconds, from_epoch_seconds, ts_lit, zero
from callgrid.sources.journal import LoadJournal

SESSION = ["agent_id", "login_date_time"]
SLOT_SECONDS = 900

_STATE = T.StructType([T.StructField("agent_id", T.LongType()), T.StructField("login_date_time", T.TimestampNTZType()),
                       T.StructField("logout_at", T.TimestampNTZType()), T.StructField("not_ready_seconds", T.LongType()),
                       T.StructField("state", T.StringType())])
_ENDED, _OPEN = "ended", "open"


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SESSION).agg(F.max("logout_at").alias("logout_at"), F.sum("not_ready_seconds").alias("not_ready_seconds"))


def _agent_left_later() -> Column:
    """Whether the agent logged out, of any session, after this session's login."""
    last = F.max("logout_at").over(Window.partitionBy("agent_id"))
    return F.coalesce(last > F.col("login_date_time"), F.lit(False))


class AgentSessions:
    """The stored sessions under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.journal = LoadJournal(spark, folder, _STATE, "state")

    def add_day(self, day: date, events: DataFrame) -> None:
        """Take in the events of ``day``, without repeated rows.  Days come in order; one taken in already is left alone."""
        last = self.journal.last()
        if last and last.position >= str(day):
            return
        happened = lambda event, value: F.when(F.col("event") == event, F.col(value))
        parts = events.where(F.to_date("date_time") == F.lit(day)).select(
            *SESSION, happened(rules.EVENT_LOGOUT, "date_time").alias("logout_at"),
            zero(happened(rules.EVENT_NOT_READY, "duration")).alias("not_ready_seconds"))
        if last:
            parts = parts.union(self.journal.read([last.load], since=_OPEN).drop("state"))
        ended = F.col("logout_at").isNotNull() | _agent_left_later()
        sessions = _merged(parts).withColumn("state", F.when(ended, _ENDED).otherwise(_OPEN))
        load = self.journal.write(sessions)
        first = self.journal.read([load]).agg(F.min(epoch_seconds("login_date_time"))).first()[0]
        self.journal.enter(str(day), load, **({} if first is None else {"earliest": first}))

    def sessions(self) -> DataFrame:
        """One row for each session: agent_id, login_date_time, logout_at and not_ready_seconds."""
        last = self.journal.last()
        stored = self.journal.read().where(F.col("state") == _ENDED)
        return _merged(stored.union(self.journal.read([last.load], since=_OPEN)) if last else stored)

    def logins_and_logouts(self, begin: datetime, end: datetime) -> DataFrame:
        """Login and logout rows, as in the event log, of the sessions that last into [begin, end).

        Sessions whose end is unknown have none; one with several logouts ends at the last.
        """
        last = self.journal.last()
        ended = self.journal.read(self.journal.loads_touching(begin, end)).where(F.col("state") == _ENDED)
        parts = ended.union(self.journal.read([last.load], since=_OPEN)) if last else ended
        sessions = (parts.groupBy(*SESSION).agg(F.max("logout_at").alias("logout_at"), F.bool_or(F.col("state") == _OPEN).alias("open"))
                    .where((F.col("login_date_time") < ts_lit(end)) & ((F.col("logout_at") >= ts_lit(begin)) | F.col("open"))))
        row = lambda event, at, duration: F.struct(F.lit(event).alias("event"), F.col(at).alias("date_time"), duration.alias("duration"))
        length = epoch_seconds("logout_at") - epoch_seconds("login_date_time")
        return (sessions.select(*SESSION, F.explode(F.array(row(rules.EVENT_LOGIN, "login_date_time", F.lit(0).cast("long")),
                                                            row(rules.EVENT_LOGOUT, "logout_at", length))).alias("e"))
                .select(*SESSION, "e.*").where(F.col("date_time").isNotNull()))


def describe_sessions(sessions: DataFrame, counters: DataFrame, as_of: datetime) -> DataFrame:
    """Status, length, quarter-hour bounds and ready seconds of each session.

    A session is closed with a logout, open until ``as_of`` if its agent has not
    logged out since, else lost: its end is unknown.  ``counters`` has the agents'
    ready seconds (avail_time) by quarter hour.
    """
    login = epoch_seconds("login_date_time")
    end = F.when(F.col("status") != "lost", epoch_seconds(F.coalesce("logout_at", ts_lit(as_of))))
    status = F.when(F.col("logout_at").isNotNull(), "closed").when(_agent_left_later(), "lost").otherwise("open")
    spans = (sessions.withColumn("status", status).withColumn("logged_seconds", F.when(end.isNotNull(), F.greatest(end - login, F.lit(0))))
             .withColumn("_from", login - F.pmod(login, F.lit(SLOT_SECONDS))).withColumn("_to", end + F.pmod(-end, F.lit(SLOT_SECONDS))))
    # Ready time before the session's last slot ends, less that before its first one starts.
    bounds = spans.where("_to > _from").select(*SESSION, F.explode(F.array(
        F.struct(F.col("_from").alias("at"), F.lit(-1).alias("sign")), F.struct(F.col("_to").alias("at"), F.lit(1).alias("sign")))).alias("b"))
    points = (bounds.select(*SESSION, "b.at", "b.sign", F.lit(0).cast("long").alias("ready"))
              .unionByName(counters.select("agent_id", epoch_seconds("date_time").alias("at"), zero("avail_time").alias("ready")),
                           allowMissingColumns=True))
    before = Window.partitionBy("agent_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    ready = (points.withColumn("before", zero(F.sum("ready").over(before))).where("sign is not null")
             .groupBy(*SESSION).agg(F.sum(F.col("sign") * F.col("before")).alias("ready_seconds")))
    return spans.join(ready, SESSION, "left").select(
        *SESSION, "status", "logout_at", "logged_seconds", "not_ready_seconds", from_epoch_seconds("_from").alias("slot_from"),
        from_epoch_seconds("_to").alias("slot_to"), F.when(F.col("status") != "lost", zero("ready_seconds")).alias("ready_seconds"))
