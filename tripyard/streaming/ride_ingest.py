"""Stream a landing folder of daily ride files into the rides table.

The stream source is the folder's file listing (``binaryFile`` with only
the path selected, so file contents are not read by the source). Its
checkpoint records which files were handed out, so each file is processed
once and a restarted or rescheduled run resumes where the last one stopped;
``trigger(availableNow=True)`` processes whatever is new and then stops,
which suits a scheduler.

Each micro-batch reads its files with the declared ride schema and:

1. quarantines rows that break a rule, with the rules they break;
2. keeps one row per ride_id (earliest file name, then smallest row) and
   appends only ride_ids the target does not hold yet;
3. records every file of the batch in ``processed_files`` with its row
   count, an empty file getting 0 - written last, after the rows.

The target is partitioned by ``ride_block`` (ride_id divided by a block
size). Ride ids grow over time, so a batch touches few blocks, and the
redelivery check reads only those blocks: the batch's blocks prune the
target's partitions at run time instead of scanning every stored id.

Every write skips what an earlier attempt of the same batch already wrote,
so replaying a batch after a failure adds nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.storage import append_table, path_exists, staging_folder, write_and_read
from tripyard.plans.ride_loads import append_new_rides, batch_date, quarantine_rows, read_blocked_rides
from tripyard.plans.ride_rules import first_rides, split_rides
from tripyard.sources.ride_files import RIDE_FILE_GLOB, read_ride_files


# Schema of the file-listing source; only ``path`` is ever selected.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


@dataclass(frozen=True)
class IngestPaths:
    landing: str
    target: str
    audit: str
    quarantine: str
    checkpoint: str


def _file_name(path_col) -> F.Column:
    return F.regexp_extract(path_col, r"([^/]+)$", 1)


def process_batch(spark: SparkSession, files: DataFrame, paths: IngestPaths) -> None:
    """Load the ride files listed in ``files`` (one row per file path)."""
    listed = files.select("path", _file_name("path").alias("filename")).distinct()
    if path_exists(spark, paths.audit):
        listed = listed.join(spark.read.parquet(paths.audit).select("filename"), "filename", "left_anti")
    # Recorded files are left out by path, so their rows are not even read.
    new_files = listed.select("path", "filename").orderBy("path").collect()
    if not new_files:
        return
    names = spark.createDataFrame([(f.filename,) for f in new_files], "filename string")
    parsed = read_ride_files(spark, [f.path for f in new_files])
    with staging_folder(spark, f"{paths.checkpoint}_batches") as staging:
        # Parse the batch's files once; every step below reads the staged rows.
        rows = write_and_read(parsed, f"{staging}/rows")
        valid, rejected = split_rides(rows)

        quarantined = quarantine_rows(rejected)
        if path_exists(spark, paths.quarantine):
            quarantined = quarantined.join(
                spark.read.parquet(paths.quarantine).select("source_file").distinct(), "source_file", "left_anti"
            )
        append_table(quarantined, paths.quarantine)

        append_new_rides(spark, first_rides(valid, f"{staging}/repeated"), paths.target)

        counts = rows.groupBy(F.col("source_file").alias("filename")).agg(F.count(F.lit(1)).alias("_n"))
        audit_rows = names.join(counts, "filename", "left").select(
            "filename",
            batch_date(F.col("filename")).alias("batch_date"),
            F.coalesce("_n", F.lit(0)).cast("int").alias("row_count"),
            F.localtimestamp().alias("processed_at"),
        )
        append_table(audit_rows, paths.audit)


def ingest_new_files(spark: SparkSession, paths: IngestPaths) -> None:
    """Process every file not seen before, then stop. One run takes all new
    files as one batch, so of a ride delivered twice the row from the earliest
    file name stays, whatever order the files arrived in."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(LISTING_SCHEMA)
        .option("pathGlobFilter", RIDE_FILE_GLOB)
        .load(paths.landing)
        .select("path")
    )
    query = (
        files.writeStream.foreachBatch(lambda batch, _batch_id: process_batch(spark, batch, paths))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_rides(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return read_blocked_rides(spark, paths.target)


def read_audit(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.read.parquet(paths.audit)
