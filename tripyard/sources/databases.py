"""Operational tables read straight from a relational database over JDBC.

The read is split into ``num_partitions`` range queries on a numeric key,
so each task pulls one slice of the table in parallel instead of one
connection reading everything; filters and column selections on the
returned DataFrame are pushed into the generated SQL by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` slices of ``partition_column``
    between the bounds (rows outside them land in the first or last slice)."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def append_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10000) -> None:
    """Append rows to a database table, each task writing its partition in
    batches of ``batch_size`` rows."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)
