"""A landing folder of raw JSON documents, one file per document.

Files are written by the executors, each task writing the documents of its
own partition through ``pyarrow.fs`` (local disks, HDFS or object stores),
so no document passes through the Spark driver. Writing a file again with
the same content is harmless, so a retried task cannot corrupt the folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schemas import MOVIE_RAW_SCHEMA


def write_documents(df: DataFrame, name_column: str, body_column: str, folder: str, suffix: str = ".json") -> int:
    """Write each row's ``body_column`` text, byte for byte as UTF-8, to
    ``<folder>/<name><suffix>``; returns the number of files written. A folder
    without a scheme lies in Spark's default file system, where Spark reads it."""
    folder = qualified(df.sparkSession, folder)

    # The task function refers to nothing in this package, so executors
    # need only pyarrow and pandas, not tripyard itself.
    def write_partition(batches):
        import pandas as pd
        from pyarrow import fs as pafs

        if folder.startswith("file:"):
            fs, base = pafs.LocalFileSystem(), folder.removeprefix("file:")
        else:
            fs, base = pafs.FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        for batch in batches:
            n = 0
            for name, body in zip(batch[name_column], batch[body_column]):
                with fs.open_output_stream(f"{base}/{name}{suffix}") as out:
                    out.write(body.encode("utf-8"))
                n += 1
            yield pd.DataFrame({"written": [n]})

    written = df.select(name_column, body_column).mapInPandas(write_partition, "written long")
    return int(written.agg(F.coalesce(F.sum("written"), F.lit(0))).collect()[0][0])


def qualified(spark: SparkSession, folder: str) -> str:
    """A folder with the scheme and host of the file system it lies in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def is_movie(file_name: Column) -> Column:
    """Whether a landed file holds a movie; the others are search lists."""
    return ~file_name.startswith("search_")


def landed_names(spark: SparkSession, folder: str) -> DataFrame:
    """File names (without the suffix) already in the landing folder."""
    from tripyard.operators.storage import path_exists

    if not path_exists(spark, folder):
        return spark.createDataFrame([], "name string")
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder).select("path")
    return listing.select(F.regexp_extract("path", r"([^/]+)\.json$", 1).alias("name"))


def read_movie_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One movie record per landed file (multi-line JSON, declared schema),
    whatever its id; the ``search_*.json`` files in the same folder are skipped."""
    return (
        spark.read.schema(MOVIE_RAW_SCHEMA)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", "*.json")
        .json(folder)
        .where(is_movie(F.col("_metadata.file_name")))
    )
