"""Folders in whatever storage the cluster uses."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from callgrid.session import scratch_path


def _open(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, sorted; none if it does not exist."""
    path, store = _open(spark, folder)
    return sorted(f.getPath().getName() for f in store.listStatus(path)) if store.exists(path) else []


def read_text(spark: SparkSession, file: str) -> str:
    path, store = _open(spark, file)
    stream = store.open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a small file that readers see whole or not at all."""
    path, store = _open(spark, file)
    draft, _ = _open(spark, f"{file}.{uuid4().hex}.draft")
    stream = store.create(draft)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    store.mkdirs(path.getParent())
    if not store.rename(draft, path):
        raise FileExistsError(file)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job has written itself in this run."""
    path, store = _open(spark, folder)
    store.delete(path, True)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows``, written once to the shared folder for all that is computed inside the ``with`` block.

    The copy is removed at the end of the block, after a failure too.  What the block
    computes must be written or collected inside it.
    """
    spark = rows.sparkSession
    folder = scratch_path(spark, "staged", uuid4().hex)
    try:
        rows.write.parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        remove_folder(spark, folder)
