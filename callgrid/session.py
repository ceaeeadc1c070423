"""Session settings the jobs rely on.

All timestamps are zone-less local wall-clock values (``timestamp_ntz``), and
the library's epoch arithmetic never consults the session time zone; the
zone is still pinned to UTC so that anything a user adds on top behaves the
same on every cluster.  Adaptive query execution is on so that Spark coalesces small
shuffles, splits skewed join partitions and turns a join into a broadcast only
after it has measured the smaller side at run time.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Post-shuffle partitions are coalesced or split towards this size, and
    # Parquet files are read in splits of at most this size: a task then
    # handles a few hundred MB whatever the table size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "callgrid", extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings above.

    ``shuffle_partitions`` should be sized so that one shuffle partition fits
    in an executor's memory at the target data size (roughly total shuffled
    bytes / 128 MB on a cluster); AQE then coalesces the small ones.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``; a job never invents a machine-local
    folder on its own.  Raises when the setting is absent.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; staged tables need a shared folder")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for staged tables and stream state."""
    return os.path.join(shared_dir(spark), *parts)
