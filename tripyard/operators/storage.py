"""Parquet sinks: write a table, read it back, test whether it exists.

Every write lands in a path of its own; jobs never overwrite a path they
are reading from. Reading back after a write also cuts the lineage, so a
lost executor only recomputes from the written files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_and_read(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> DataFrame:
    write_table(df, path, mode, partition_by)
    return read_back(df.sparkSession, path)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored table at ``path``, or an empty frame of ``schema``."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def append_table(df: DataFrame, path: str, partition_by=None) -> None:
    write_table(df, path, "append", partition_by)


@contextmanager
def staging_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """A new folder below ``folder`` for rows that one run writes and rereads;
    it is removed when the block ends."""
    path = f"{folder}/_staging/{uuid.uuid4().hex[:12]}"
    try:
        yield path
    finally:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``."""
    if not path_exists(spark, path):
        return None
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(status.getPath().getName() for status in fs.listStatus(hpath))
    done = [n for n in names if n.startswith("version-") and path_exists(spark, f"{path}/{n}/_SUCCESS")]
    return f"{path}/{done[-1]}" if done else None


def write_version(df: DataFrame, path: str, partition_by=None) -> str:
    """Replace the rows of a table: write them as its next version and return
    that version's folder. Older versions stay, so the new rows may be derived
    from them, and a failed write leaves the last complete version current."""
    spark = df.sparkSession
    last = latest_version(spark, path)
    number = int(last.rsplit("-", 2)[1]) + 1 if last else 1
    target = f"{path}/version-{number:08d}-{uuid.uuid4().hex[:8]}"
    write_table(df, target, partition_by=partition_by)
    return target
