"""Daily ride CSV files (``rides_YYYYMMDD.csv``).

Files carry a header row and the twelve ride columns in table order; an
empty field is NULL. Spark's CSV reader also reads a quoted empty field
(``""``) as NULL, so an empty text cannot be told apart from a missing one.
Files are always read with the declared schema, never inferred, and the
carrying file's name becomes ``source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schemas import RIDE_COLUMNS, RIDE_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
RIDE_FILE_GLOB = "rides_*.csv"
CORRUPT_COLUMN = "_corrupt_record"

CSV_READ_OPTIONS = {
    "header": "true",
    # A quote inside a quoted field is doubled, as databases write it.
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # A quoted name may hold a line feed. Each file is then read by one task,
    # which a day's file allows; many files are read at once.
    "multiLine": "true",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": WRITE_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_SCHEMA = T.StructType(list(RIDE_SCHEMA.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the carrying file's name and drop the parse-error column.

    A line that does not fit the declared types keeps its parsable fields
    and is flagged ``malformed`` so the rule checks can quarantine it.
    """
    return df.select(
        *RIDE_COLUMNS,
        F.col("_metadata.file_name").alias("source_file"),
        F.col(CORRUPT_COLUMN).isNotNull().alias("malformed"),
    )


def read_ride_files(spark: SparkSession, folder_or_paths) -> DataFrame:
    """Rows of every ride file in a folder (or of the given file paths)."""
    reader = spark.read.schema(READ_SCHEMA).options(**CSV_READ_OPTIONS)
    if isinstance(folder_or_paths, str):
        reader = reader.option("pathGlobFilter", RIDE_FILE_GLOB)
        df = reader.csv(folder_or_paths)
    else:
        df = reader.csv(list(folder_or_paths))
    return with_source_file(df)


def list_ride_files(spark: SparkSession, folder: str) -> DataFrame:
    """The name of every ride file in a folder, files without rows included.
    Only the listing is read, not the contents."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", RIDE_FILE_GLOB).load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("filename"))


def write_ride_files(rides: DataFrame, folder: str) -> None:
    """Write rides as one CSV per ``source_file`` value.

    Rows are shuffled by file so each output folder
    ``source_file=<name>/`` holds a single part file.
    """
    (
        rides.select(*RIDE_COLUMNS, "source_file")
        .repartition("source_file")
        .write.mode("errorifexists")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy("source_file")
        .csv(folder)
    )
