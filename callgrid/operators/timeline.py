"""Agent timelines: whole not-ready spells, inferred READY moments, call events.

The switch cuts every not-ready spell at each quarter hour and stamps each
piece at its end.  Spells are rebuilt as gaps and islands: within one login
session (agent, login stamp) ordered by time, a not-ready row continues the
previous one when that row ended on a quarter hour, carries the same reason
and this row starts where it ended.  A running sum of "starts a new spell"
flags numbers the spells; one grouped aggregate then closes each.

A session spans one shift, so the window partitions (agent, login) stay
small however large the log grows; no agent's whole history is ever sorted
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callgrid.functions import rules
from callgrid.functions.columns import add_seconds, drop_millis, epoch_seconds, zero

# Sort order of timeline events that share a second.
EVENT_ORDER = {"LOGIN": 1, "CALLIN": 3, "CALLOUT": 3, "CALLOTHER": 3, "CALLEND": 4,
               "NOT_READY": 5, "READY": 6, "LOGOUT": 9}

SESSION = ["agent_id", "login_date_time"]


def on_quarter_hour(ts: str | Column) -> Column:
    """True when a stamp lies on a quarter hour (milliseconds ignored)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.minute(c) % 15 == 0) & (F.second(c) == 0)


def stitch_not_ready(events: DataFrame, tolerance: int = 1) -> DataFrame:
    """One row per whole not-ready spell rebuilt from its quarter-hour pieces.

    Returns agent_id, login_date_time, reason_code, spell_start, spell_end,
    seconds (sum of the pieces) and pieces.  ``spell_end`` is the closing
    piece's stamp and ``spell_start`` = spell_end - seconds.  Pieces continue
    a spell when the previous piece of the session ended on a quarter hour,
    has the same reason (null equals null) and ends within ``tolerance``
    seconds of this piece's start.
    """
    return join_pieces(not_ready_pieces(events), tolerance).drop("number")


def not_ready_pieces(events: DataFrame) -> DataFrame:
    """The log's not-ready rows, each one piece of a spell."""
    return events.where(F.col("event") == rules.EVENT_NOT_READY).select(
        *SESSION, "reason_code", "date_time", "duration", F.lit(1).cast("bigint").alias("pieces"))


def join_pieces(parts: DataFrame, tolerance: int = 1) -> DataFrame:
    """Spells made of ``parts``: single pieces, or runs of pieces joined before.

    ``number`` counts the spells of a session; only the last one can still go on.
    """
    nr = parts.withColumn("_end_s", epoch_seconds("date_time"))
    w = Window.partitionBy(*SESSION).orderBy("date_time", "duration", "reason_code")
    prev_end = F.lag("_end_s").over(w)
    continues = (F.lag(on_quarter_hour("date_time")).over(w)
                 & F.lag("reason_code").over(w).eqNullSafe(F.col("reason_code"))
                 & (F.abs(F.col("_end_s") - F.col("duration") - prev_end) <= tolerance))
    flagged = nr.withColumn("_new", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
    numbered = flagged.withColumn(
        "number", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spells = numbered.groupBy(*SESSION, "number").agg(
        F.max("reason_code").alias("reason_code"), F.max("date_time").alias("spell_end"),
        F.sum("duration").alias("seconds"), F.sum("pieces").alias("pieces"))
    return spells.select(*SESSION, "reason_code",
                         add_seconds("spell_end", -F.col("seconds")).alias("spell_start"),
                         "spell_end", "seconds", "pieces", "number")


def state_events(events: DataFrame, spells: DataFrame) -> DataFrame:
    """LOGIN, LOGOUT and NOT_READY timeline rows with the raw stamp they close on.

    Columns: agent_id, ts (event time), closes_at (raw stamp used to match
    simultaneous events), event, reason_code.  Every ``ts`` is in whole
    seconds: logins and logouts at their stamp, a not-ready row at its
    spell's start.
    """
    edge = events.where(F.col("event").isin(rules.EVENT_LOGIN, rules.EVENT_LOGOUT)).select(
        "agent_id", drop_millis("date_time").alias("ts"), F.col("date_time").alias("closes_at"),
        F.when(F.col("event") == rules.EVENT_LOGIN, F.lit("LOGIN")).otherwise(F.lit("LOGOUT")).alias("event"),
        "reason_code")
    nr = spells.select("agent_id", drop_millis("spell_start").alias("ts"), F.col("spell_end").alias("closes_at"),
                       F.lit("NOT_READY").alias("event"), "reason_code")
    return edge.unionByName(nr)


def infer_ready(states: DataFrame) -> DataFrame:
    """READY rows at the end of each not-ready spell.

    A spell's end is not a READY moment when the same agent has a login,
    logout or not-ready spell of another reason closing at exactly that
    stamp, nor when the agent has any other state event in that second or the
    second before (the switch writes the next state a moment later).
    """
    nr = states.where(F.col("event") == "NOT_READY")
    cands = nr.select("agent_id", F.col("closes_at").alias("at"), F.col("reason_code").alias("_rc"))
    clash = states.select(F.col("agent_id").alias("_a"), F.col("closes_at").alias("_at"),
                          F.col("event").alias("_ev"), F.col("reason_code").alias("_orc"))
    same_stamp = ((cands["agent_id"] == clash["_a"]) & (cands["at"] == clash["_at"])
                  & ((clash["_ev"] != "NOT_READY") | ~clash["_orc"].eqNullSafe(cands["_rc"])))
    ready = cands.join(clash, same_stamp, "left_anti").select(
        "agent_id", drop_millis("at").alias("ts"))
    others = states.select(F.col("agent_id").alias("_a"), drop_millis("ts").alias("_s"))
    near = others.select("_a", F.explode(F.array(F.col("_s"), add_seconds("_s", 1))).alias("_s"))
    kept = ready.join(near, (ready["agent_id"] == near["_a"]) & (ready["ts"] == near["_s"]), "left_anti")
    return kept.select("agent_id", "ts", F.lit("READY").alias("event"),
                       F.lit(None).cast("int").alias("reason_code"))


def call_events(legs: DataFrame) -> DataFrame:
    """Two timeline rows per agent leg: the call's start and its end (before wrap).

    Manual calls show the dialed digits, plain inbound calls the caller,
    others ``digits/caller``.  Both stamps are whole seconds; a missing wrap
    time counts as none.
    """
    kind = (F.when(F.col("peripheral_call_type") == rules.CALL_TYPE_MANUAL_OUT, F.lit("CALLOUT"))
            .when(F.col("peripheral_call_type") == 2, F.lit("CALLIN"))
            .otherwise(F.lit("CALLOTHER")))
    detail = (F.when(F.col("peripheral_call_type") == rules.CALL_TYPE_MANUAL_OUT, F.col("digits_dialed"))
              .when(F.col("peripheral_call_type") == 2, F.col("ani"))
              .otherwise(F.concat(F.col("digits_dialed"), F.lit("/"), F.col("ani"))))
    pair = F.array(
        F.struct(drop_millis(add_seconds("date_time", -F.col("duration"))).alias("ts"), kind.alias("event")),
        F.struct(drop_millis(add_seconds("date_time", -zero("work_time"))).alias("ts"),
                 F.lit("CALLEND").alias("event")))
    return (legs.select("agent_id", detail.alias("detail"), F.explode(pair).alias("_e"))
            .select("agent_id", F.col("_e.ts").alias("ts"), F.col("_e.event").alias("event"), "detail"))


def event_order(event: str | Column = "event") -> Column:
    c = F.col(event) if isinstance(event, str) else event
    return F.create_map(*[F.lit(x) for kv in EVENT_ORDER.items() for x in kv])[c]
