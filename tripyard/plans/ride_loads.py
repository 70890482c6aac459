"""Batch loads of daily ride CSV files into the rides table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.rules import broken_rules
from tripyard.operators.storage import append_table, path_exists, staging_folder, write_and_read, write_version
from tripyard.plans.ride_rules import LOADED_RIDES_CTE, RIDE_VALID_SQL, file_rules, first_rides, split_rides
from tripyard.schemas import RIDE_COLUMNS, RIDE_SCHEMA
from tripyard.sources.ride_files import list_ride_files, read_ride_files

AUDIT_COLUMNS = ["filename", "batch_date", "row_count", "processed_at"]

# Ride ids per storage block of a rides table. Ride ids grow over time, so a
# day's files touch few blocks and a redelivery check reads only those
# partitions; blocks are coarse so even a very large table keeps a few
# thousand folders.
RIDE_BLOCK_SIZE = 100_000_000
TARGET_SCHEMA = T.StructType(list(RIDE_SCHEMA.fields) + [T.StructField("ride_block", T.LongType())])


def ride_block(ride_id: str = "ride_id") -> F.Column:
    return F.floor(F.col(ride_id) / F.lit(RIDE_BLOCK_SIZE)).cast("bigint")


def read_blocked_rides(spark: SparkSession, path: str) -> DataFrame:
    """An appended rides table (partitioned by ride_block), table columns only."""
    return spark.read.schema(TARGET_SCHEMA).parquet(path).select(*RIDE_COLUMNS)


def append_new_rides(spark: SparkSession, rides: DataFrame, target: str) -> None:
    """Append rides whose ride_id the target does not hold yet. Only the
    target partitions whose blocks these rides touch are read.

    The ids held already are written first: they are few, so Spark can
    broadcast them and the new rows need no shuffle."""
    new_rows = rides.select(*RIDE_COLUMNS).withColumn("ride_block", ride_block())
    if not path_exists(spark, target):
        append_table(new_rows, target, partition_by=["ride_block"])
        return
    # A table has a few thousand blocks at most, so their numbers fit a filter.
    blocks = [row.ride_block for row in new_rows.select("ride_block").distinct().collect()]
    stored = spark.read.schema(TARGET_SCHEMA).parquet(target).where(F.col("ride_block").isin(blocks))
    with staging_folder(spark, target) as staging:
        held = write_and_read(stored.select("ride_id").join(new_rows.select("ride_id"), "ride_id", "left_semi"), staging)
        append_table(new_rows.join(held, "ride_id", "left_anti"), target, partition_by=["ride_block"])


def batch_date(filename_col) -> F.Column:
    """The date spelled by the eight digits of ``rides_YYYYMMDD.csv``."""
    return F.try_to_date(F.regexp_extract(filename_col, r"(\d{8})", 1), "yyyyMMdd")


def quarantine_rows(rejected: DataFrame) -> DataFrame:
    return rejected.select(*RIDE_COLUMNS, "source_file", "broken_rules")


def truncate_reload(spark: SparkSession, folder: str, target: str, quarantine: str) -> DataFrame:
    """Replace ``target`` with every valid ride of the files in ``folder``,
    one row per ride_id (earliest file name wins); rejected rows go to
    ``quarantine`` with the rules they break. Rerunning gives the same table.

    Both are written as new versions of their tables, so readers of the last
    version are not disturbed. The rides have the layout of the appended loads,
    which can keep appending to the newest version's folder."""
    with staging_folder(spark, quarantine) as staging:
        # The files are parsed once; both tables are made from the parsed rows.
        valid, rejected = split_rides(write_and_read(read_ride_files(spark, folder), f"{staging}/rows"))
        write_version(quarantine_rows(rejected), quarantine)
        first = first_rides(valid, f"{staging}/repeated")
        version = write_version(first.withColumn("ride_block", ride_block()), target, partition_by=["ride_block"])
    return read_blocked_rides(spark, version)


def file_outcomes(rows: DataFrame) -> DataFrame:
    """Per row: ``bad`` when it breaks a rule or shares its ride_id with
    another row of the same file."""
    per_key = rows.groupBy("source_file", "ride_id").agg(F.count(F.lit(1)).alias("_same_id"))
    flagged = rows.withColumn("_broken", F.size(broken_rules(file_rules(rows))) > 0).join(
        per_key, ["source_file", "ride_id"], "left"
    )
    return flagged.withColumn("bad", F.col("_broken") | (F.coalesce(F.col("_same_id"), F.lit(1)) > 1)).drop(
        "_broken", "_same_id"
    )


def load_whole_files(spark: SparkSession, folder: str, target: str, audit: str) -> DataFrame:
    """Load ride files as whole units: a file with any bad row loads
    nothing and is not recorded, so a later run retries it. Files already
    in the audit table are skipped. Returns one outcome row per file seen; a
    file without rows is accepted with none."""
    rows, files = read_ride_files(spark, folder), list_ride_files(spark, folder)
    if path_exists(spark, audit):
        recorded = spark.read.parquet(audit).select("filename")
        files = files.join(recorded, "filename", "left_anti")
        rows = rows.join(recorded.withColumnRenamed("filename", "source_file"), "source_file", "left_anti")
    flagged = file_outcomes(rows)
    counts = flagged.groupBy(F.col("source_file").alias("filename")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("bad").alias("_bad")
    )
    report = write_and_read(
        files.join(counts, "filename", "left").select(
            "filename",
            (F.coalesce("_bad", F.lit(0)) == 0).alias("accepted"),
            F.coalesce("_rows", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("_bad", F.lit(0)).cast("bigint").alias("bad_rows"),
        ),
        f"{audit}_outcomes/run-{uuid.uuid4().hex[:12]}",
    )
    accepted_files = report.where("accepted").select(F.col("filename").alias("source_file"))
    accepted_rows = flagged.join(accepted_files, "source_file", "left_semi").select(*RIDE_COLUMNS, "source_file")
    with staging_folder(spark, f"{audit}_outcomes") as staging:
        accepted_rows = write_and_read(accepted_rows, f"{staging}/rows")
        append_new_rides(spark, first_rides(accepted_rows, f"{staging}/repeated"), target)
    audit_rows = report.where("accepted").select(
        "filename",
        batch_date(F.col("filename")).alias("batch_date"),
        F.col("row_count").cast("int").alias("row_count"),
        F.localtimestamp().alias("processed_at"),
    )
    append_table(audit_rows, audit)
    return report


RELOADED_RIDES_SQL = "WITH " + LOADED_RIDES_CTE + "SELECT * FROM loaded_rides"

FILE_OUTCOMES_SQL = f"""
SELECT source_file AS filename, count(*) FILTER (WHERE bad) = 0 AS accepted,
       count(*) AS row_count, count(*) FILTER (WHERE bad) AS bad_rows
FROM (
  SELECT source_file,
         NOT ({RIDE_VALID_SQL}) OR count(*) OVER (PARTITION BY source_file, ride_id) > 1 AS bad
  FROM rides
) GROUP BY source_file
"""
