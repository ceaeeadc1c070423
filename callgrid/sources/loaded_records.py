"""Daily loaded-records table: dialer records loaded or returned to work per day.

A contact counts on a day when it was inserted, or returned to work, that
day.  The job runs after each day (or over a range of days as a backfill),
counts distinct contacts per (day, campaign) and merges the counts into a
stored table that only rises: a lower recount never lowers a stored value,
so reruns and late partial exports change nothing.

The store is a managed Spark table partitioned by day; a run replaces only
the day partitions it counted.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.columns import ts_lit

COLUMNS = ["day", "campaign_id", "records"]


def loaded_contacts(contacts: DataFrame, begin: datetime, end: datetime) -> DataFrame:
    """Distinct (day, campaign, contact) with an insert or return to work in [begin, end)."""
    def on(c):
        return (contacts.where((F.col(c) >= ts_lit(begin)) & (F.col(c) < ts_lit(end)))
                .select(F.to_date(c).alias("day"), "campaign_id", "contact_id"))
    return on("insert_date").unionByName(on("last_return_to_work")).distinct()


def daily_counts(contacts: DataFrame, begin: datetime, end: datetime) -> DataFrame:
    """Distinct loaded contacts per (day, campaign) for the days in [begin, end)."""
    return (loaded_contacts(contacts, begin, end).groupBy("day", "campaign_id")
            .agg(F.count(F.lit(1)).alias("records")))


def keep_higher(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per (day, campaign) the larger of the stored and the fresh count."""
    return (stored.select(*COLUMNS).unionByName(fresh.select(*COLUMNS))
            .groupBy("day", "campaign_id").agg(F.max("records").alias("records")))


class LoadedRecordsTable:
    """The stored high-water table, managed by Spark and partitioned by day."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def ensure(self) -> None:
        if not self.spark.catalog.tableExists(self.name):
            empty = self.spark.createDataFrame([], "campaign_id bigint, records bigint, day date")
            empty.write.format("parquet").partitionBy("day").saveAsTable(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*COLUMNS)

    def merge(self, fresh: DataFrame) -> None:
        """Merge counts of some days; only those day partitions are rewritten."""
        days = fresh.select("day").distinct()
        stored = self.read().join(days, "day", "left_semi")
        merged = keep_higher(stored, fresh).where(F.col("records") > 0)
        staged = f"{self.name}_stage_{uuid.uuid4().hex[:8]}"
        merged.write.format("parquet").partitionBy("day").saveAsTable(staged)
        mode = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        try:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (day) "
                           f"SELECT campaign_id, records, day FROM {staged}")
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
            self.spark.sql(f"DROP TABLE IF EXISTS {staged}")


def upsert_loaded_records(table: LoadedRecordsTable, contacts: DataFrame,
                          first_day: date, last_day: date) -> None:
    """Run the daily job for every day from ``first_day`` to ``last_day`` (inclusive).

    Each day's count depends on that day only, so one pass over the range
    equals running the days one after another.
    """
    begin = datetime.combine(first_day, datetime.min.time())
    end = datetime.combine(last_day + timedelta(days=1), datetime.min.time())
    table.ensure()
    table.merge(daily_counts(contacts, begin, end))
