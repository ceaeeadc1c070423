"""Voice-menu milestone labels: flatten the trace, store it, keep it current.

The voice-menu trace is a hierarchy (call, session, element, detail) ending
in name/value rows.  Milestone labels are the values of the ``ReportData``
and ``EndCall`` variables; the caller's region comes from region elements
of the same call.  ``flatten_ivr_labels`` turns the trace into one row per
label, and ``LabelTable`` keeps a stored copy partitioned by event date:

* ``upsert``: merge labels of recent calls (a three-day lookback) into the
  store, completing calls that were unfinished at the last run and adding
  new ones, never deleting.  A small index says on which dates each call has
  labels, so a merge reads only the event-date partitions of its own calls,
  and rewrites only those it changes.
* ``apply_retention``: purge labels older than a number of months; whole
  older partitions are dropped and only the partition holding the cutoff
  is rewritten.

The store is a managed Spark table, so partition replacement and removal go
through Spark's own DDL (dynamic partition overwrite, ``DROP PARTITION``).
"""

from __future__ import annotations

import calendar
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.functions.columns import ts_lit
from callgrid.session import scratch_path

LABEL_COLUMNS = ["call_guid", "element_id", "event", "start_dt", "end_dt", "event_dt", "region_id",
                 "region", "script_name", "ani", "dnis", "session_id"]
LABEL_KEY = ["event", "call_guid", "element_id"]
PARTITION = "event_date"


def region_pairs(elements: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct (call, region name, region id) pairs from the call's region elements.

    Name and id values are paired within one element, an equi-join on the
    element id; an element carries one value of each in practice.
    """
    reg_el = elements.where(F.col("element_name").isin(rules.REGION_ELEMENTS)).select(
        "element_id", "call_start_date", "call_guid")
    names = details.where(F.col("var_name") == rules.REGION_NAME_VAR).select(
        "element_id", "call_start_date", F.col("var_value").alias("region"))
    ids = details.where(F.col("var_name") == rules.REGION_ID_VAR).select(
        "element_id", "call_start_date", F.col("var_value").alias("region_id"))
    key = ["element_id", "call_start_date"]
    return (reg_el.join(names, key).join(ids, key)
            .select("call_guid", F.substring("region", 1, 255).alias("region"),
                    F.substring("region_id", 1, 4).alias("region_id"))
            .distinct())


def flatten_ivr_labels(elements: DataFrame, details: DataFrame, with_region: bool = True) -> DataFrame:
    """One row per milestone label of the trace (identical rows once).

    Each region pair of the call gives its own copy of the label row; a call
    without region elements gets null region columns.
    """
    label_rows = details.where(F.col("var_name").isin(rules.LABEL_VARIABLES)).select(
        "element_id", "call_start_date", F.substring("var_value", 1, 255).alias("event"),
        F.col("event_ts").alias("event_dt"))
    el = elements.select(
        "element_id", "call_start_date", "call_guid", "session_id",
        F.col("call_start").alias("start_dt"), F.col("call_end").alias("end_dt"),
        F.substring("app_name", 1, 51).alias("script_name"),
        F.substring("ani", 1, 32).alias("ani"), F.substring("dnis", 1, 32).alias("dnis"))
    labels = label_rows.join(el, ["element_id", "call_start_date"])
    if with_region:
        labels = labels.join(region_pairs(elements, details), "call_guid", "left")
    else:
        labels = labels.select("*", F.lit(None).cast("string").alias("region"),
                               F.lit(None).cast("string").alias("region_id"))
    return labels.select(*LABEL_COLUMNS).distinct()


def stage_label_source(elements: DataFrame, details: DataFrame, since: datetime) -> DataFrame:
    """Labels of calls that started at or after ``since`` (the lookback slice).

    The call-start-date filter on both inputs reaches the Parquet scans, so
    only the lookback days are read.
    """
    day = F.lit(since.date())
    el = elements.where((F.col("call_start_date") >= day) & (F.col("call_start") >= ts_lit(since)))
    de = details.where(F.col("call_start_date") >= day)
    return flatten_ivr_labels(el, de)


def _best_rows(finished: DataFrame, keys: list[str], prefix: str, name: str) -> DataFrame:
    """Per key, the finished source row with the latest end (then greatest region, region id)."""
    order = F.struct(F.col("end_dt").alias("_o_end"), F.col("region").alias("_o_region"),
                     F.col("region_id").alias("_o_region_id"), *[F.col(c) for c in LABEL_COLUMNS])
    return (finished.groupBy(*keys).agg(F.max(order).alias(name))
            .select(*[F.col(k).alias(f"{prefix}{k}") for k in keys], name))


def _null_safe(a: DataFrame, b: DataFrame, keys: list[str], prefix: str):
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b[f"{prefix}{k}"])
        cond = c if cond is None else cond & c
    return cond


def _merge(stored: DataFrame, source: DataFrame, since: datetime) -> DataFrame:
    """Merged rows with a ``_changed`` flag and the row's previous partition."""
    finished = source.where(F.col("end_dt").isNotNull())
    best = _best_rows(finished, LABEL_KEY, "_s_", "_best")
    joined = stored.join(best, _null_safe(stored, best, LABEL_KEY, "_s_"), "left")
    take = F.col("end_dt").isNull() & F.col("_best").isNotNull()
    updated = joined.select(*[F.when(take, F.col(f"_best.{c}")).otherwise(F.col(c)).alias(c)
                              for c in LABEL_COLUMNS],
                            take.alias("_changed"), F.lit(True).alias("_stored"),
                            F.to_date("event_dt").alias("_old_part"))
    keys = stored.select(*[F.col(k).alias(f"_t_{k}") for k in LABEL_KEY]).distinct()
    insertable = F.col("call_guid").isNotNull() & (F.col("start_dt") >= ts_lit(since))
    fresh = (source.where(insertable)
             .join(keys, _null_safe(source, keys, LABEL_KEY, "_t_"), "left_anti")
             .select(*LABEL_COLUMNS, F.lit(True).alias("_changed"), F.lit(False).alias("_stored"),
                     F.lit(None).cast("date").alias("_old_part")))
    return updated.unionByName(fresh)


def merge_labels(stored: DataFrame, source: DataFrame, since: datetime) -> DataFrame:
    """The stored labels after merging ``source`` (pure; nothing is written).

    Keys (event, call guid, element id) compare null-safe.  A stored row
    whose end is null takes the whole source row of its key with the latest
    non-null end (then greatest region, region id); other stored rows stay
    as they are.  Source keys absent from the store are inserted when the
    call guid is set and the call started at or after ``since``.
    """
    return _merge(stored, source, since).select(*LABEL_COLUMNS)


def with_partition(labels: DataFrame) -> DataFrame:
    return labels.withColumn(PARTITION, F.to_date("event_dt"))


def store_database(spark: SparkSession, name: str = "callgrid_store") -> str:
    """A database for stored tables, located under the shared folder.

    Tables created in it without a path are managed, so Spark itself removes
    the files of partitions that are dropped or overwritten.
    """
    location = scratch_path(spark, "warehouse", f"{name}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


class LabelTable:
    """A stored label table: a managed Spark table partitioned by event date.

    The index, a table of its own, is made by the first merge.  It is added to before
    labels are written and only shrinks with retention, so it may name a date too many
    after a failed merge, but never one too few.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.index = f"{name}_calls"

    def _index_calls(self, labels: DataFrame) -> None:
        """Add the calls and dates of ``labels`` that the index lacks."""
        calls = labels.select("call_guid", PARTITION).distinct()
        if self.spark.catalog.tableExists(self.index):
            held = self.spark.table(self.index).select(F.col("call_guid").alias("_g"), F.col(PARTITION).alias("_d"))
            calls = calls.join(held, F.col("call_guid").eqNullSafe(F.col("_g")) & F.col(PARTITION).eqNullSafe(F.col("_d")), "left_anti")
        calls.hint("rebalance", PARTITION).write.format("parquet").partitionBy(PARTITION).mode("append").saveAsTable(self.index)

    def _read_days_of(self, source: DataFrame) -> DataFrame:
        """The stored labels of every date on which a call of ``source`` has labels, stored or new."""
        if not self.spark.catalog.tableExists(self.index):
            self._index_calls(self.spark.table(self.name))
        calls = source.select(F.col("call_guid").alias("_g")).distinct()
        known = self.spark.table(self.index).join(calls, F.col("call_guid").eqNullSafe(F.col("_g")), "left_semi")
        days = known.select(PARTITION).union(with_partition(source).select(PARTITION)).distinct().collect()  # one row a day
        part = F.col(PARTITION)
        return (self.spark.table(self.name).where(part.isin([d[0] for d in days if d[0] is not None]) | part.isNull())
                .select(*LABEL_COLUMNS))

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, labels: DataFrame) -> None:
        """Write ``labels`` as a new table (fails if the table exists)."""
        (with_partition(labels.select(*LABEL_COLUMNS)).write.format("parquet").partitionBy(PARTITION)
         .mode("errorifexists").saveAsTable(self.name))
        if self.spark.catalog.tableExists(self.index):
            self._index_calls(self.spark.table(self.name))

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*LABEL_COLUMNS)

    def _stage(self, df: DataFrame) -> str:
        """Materialise ``df`` as a managed staging table made in this run."""
        staged = f"{self.name}_stage_{uuid.uuid4().hex[:8]}"
        df.write.format("parquet").partitionBy(PARTITION).saveAsTable(staged)
        return staged

    def _replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows`` with them, via a staged copy.

        The stored table is read by the plan that produced ``rows``, so the
        new content is staged first; dynamic partition overwrite then
        replaces only the partitions it contains.  Partitions whose last rows moved to
        another date (``_old_part`` is where stored rows were) are dropped.
        """
        staged = self._stage(rows)
        mode = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        try:
            if self.spark.catalog.tableExists(self.index):
                self._index_calls(self.spark.table(staged))
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
            cols = ", ".join(LABEL_COLUMNS + [PARTITION])
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({PARTITION}) "
                           f"SELECT {cols} FROM {staged}")
            if "_old_part" in rows.columns:
                moved = self.spark.table(staged)
                emptied = moved.where("_stored").select("_old_part").subtract(moved.select(PARTITION)).collect()  # at most one row a day
                for r in emptied:
                    day = "null" if r[0] is None else f"'{r[0].isoformat()}'"
                    self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({PARTITION}={day})")
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
            self.spark.sql(f"DROP TABLE IF EXISTS {staged}")

    def upsert(self, source: DataFrame, since: datetime) -> None:
        """Merge ``source`` into the table, rewriting only the touched date partitions.

        A source row is matched with its call's labels in all partitions that hold any, and
        a partition that is rewritten keeps all its rows.
        """
        merged = with_partition(_merge(self._read_days_of(source), source, since))
        changed = merged.where("_changed")
        touched = (changed.select(PARTITION)
                   .unionByName(changed.where("_stored").select(F.col("_old_part").alias(PARTITION)))
                   .distinct().withColumnRenamed(PARTITION, "_touched"))
        rows = merged.join(touched, merged[PARTITION].eqNullSafe(touched["_touched"]), "left_semi")
        self._replace_partitions(rows.select(*LABEL_COLUMNS, "_old_part", "_stored", PARTITION))

    def replace_labels(self, labels: DataFrame) -> None:
        """Store rebuilt ``labels``; each takes the place of the stored rows of the same label.

        A label is its call, element, text and time, so only the date
        partitions of ``labels`` are read and rewritten.  Stored labels that
        ``labels`` does not rebuild stay.
        """
        if not self.exists():
            self.create(labels.limit(0))
        fresh = with_partition(labels.where(F.col("call_guid").isNotNull())).persist()
        days = [r[0] for r in fresh.select(PARTITION).distinct().collect()]
        if not days:
            fresh.unpersist()
            return
        part = F.col(PARTITION)
        stored = self.spark.table(self.name).where(part.isin([d for d in days if d is not None]) | part.isNull())
        key = [*LABEL_KEY, "event_dt"]
        rebuilt = fresh.select(*[F.col(k).alias(f"_f_{k}") for k in key]).distinct()
        kept = stored.join(rebuilt, _null_safe(stored, rebuilt, key, "_f_"), "left_anti")
        columns = [*LABEL_COLUMNS, PARTITION]
        self._replace_partitions(kept.select(*columns).unionByName(fresh.select(*columns)))
        fresh.unpersist()

    def apply_retention(self, as_of: datetime, months: int = 6) -> None:
        """Remove labels with event time at or before ``as_of`` minus ``months``.

        Partitions wholly before the cutoff day are dropped; the cutoff day's
        partition is rewritten without its old rows; later partitions and the
        null-time partition are not touched.
        """
        cutoff = months_before(as_of, months)
        day = cutoff.date()
        parts = [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()]
        older = [p for p in parts if _partition_day(p) is not None and _partition_day(p) < day]
        edge = (self.spark.table(self.name).where(F.col(PARTITION) == F.lit(day))
                .where(F.col("event_dt") > ts_lit(cutoff)))
        if any(_partition_day(p) == day for p in parts):
            if edge.limit(1).count() > 0:
                self._replace_partitions(edge.select(*LABEL_COLUMNS, PARTITION))
            else:
                older.append(f"{PARTITION}={day.isoformat()}")
        if older:
            specs = ", ".join(f"PARTITION ({PARTITION}='{_partition_day(p).isoformat()}')" for p in older)
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")
            if self.spark.catalog.tableExists(self.index):
                self.spark.sql(f"ALTER TABLE {self.index} DROP IF EXISTS {specs}")


def _partition_day(spec: str):
    value = spec.split("=", 1)[1]
    try:
        return datetime.strptime(value, "%Y-%m-%d").date()
    except ValueError:
        return None


def months_before(ts: datetime, months: int) -> datetime:
    """``ts`` moved back by calendar months (day clipped to the month's end)."""
    y, m = divmod(ts.year * 12 + (ts.month - 1) - months, 12)
    m += 1
    d = min(ts.day, calendar.monthrange(y, m)[1])
    return ts.replace(year=y, month=m, day=d)


def lookback_start(as_of: datetime, days: int = 3) -> datetime:
    return as_of - timedelta(days=days)


def last_label_per_call(labels: DataFrame) -> DataFrame:
    """Labels at each call guid's latest event time; a null label there gives none.

    The latest time is a grouped maximum (partial before the shuffle) joined
    back, so a call with a huge trace is split by adaptive skew handling
    instead of being sorted whole in one task.
    """
    last = labels.groupBy(F.col("call_guid").alias("_g")).agg(F.max("event_dt").alias("_last"))
    return (labels.join(last, (labels["call_guid"] == last["_g"]) & (labels["event_dt"] == last["_last"]))
            .where(F.col("event").isNotNull())
            .drop("_g", "_last"))


def sync_ivr_labels(store: LabelTable, elements: DataFrame, details: DataFrame, as_of: datetime,
                    lookback_days: int = 3) -> None:
    """The scheduled sync: merge labels of calls from the lookback window into ``store``."""
    since = lookback_start(as_of, lookback_days)
    store.upsert(stage_label_source(elements, details, since), since)
