"""Whole-table ranking without a single-partition window.

``RANK() OVER (ORDER BY v DESC)`` with no partition makes Spark sort every
row in one task. Here the rows are first counted per distinct value
(partial aggregation), values are grouped into coarse buckets (by default
the integer part), buckets are ranked on a table with one row per bucket,
and values are ranked inside their bucket. The ranked distinct values then
join back to the rows; adaptive execution broadcasts that side only when
its measured size is small, and splits skewed values otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_values(
    df: DataFrame,
    value: str,
    rank_column: str = "rank",
    dense_column: str = "dense_rank",
    descending: bool = True,
    coarse: Column | None = None,
) -> DataFrame:
    """Add ``rank`` (1 + rows strictly before, ties share, gaps follow) and
    ``dense_rank`` (1 + distinct values strictly before) for ``value``.
    Rows with a NULL value get NULL ranks."""
    v = F.col(value)
    coarse = coarse if coarse is not None else F.floor(v)
    counts = (
        df.where(v.isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_coarse", coarse)
    )
    buckets = counts.groupBy("_coarse").agg(
        F.sum("_n").alias("_bucket_rows"), F.count(F.lit(1)).alias("_bucket_values")
    )
    bucket_order = F.col("_coarse").desc() if descending else F.col("_coarse").asc()
    before = Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    bucket_offsets = buckets.select(
        "_coarse",
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_bucket_values").over(before), F.lit(0)).alias("_values_before"),
    )
    value_order = v.desc() if descending else v.asc()
    inside = Window.partitionBy("_coarse").orderBy(value_order).rowsBetween(Window.unboundedPreceding, -1)
    ranked_values = (
        counts.select(
            value,
            "_coarse",
            F.coalesce(F.sum("_n").over(inside), F.lit(0)).alias("_rows_in"),
            F.coalesce(F.count(F.lit(1)).over(inside), F.lit(0)).alias("_values_in"),
        )
        .join(bucket_offsets, "_coarse")
        .select(
            value,
            (F.lit(1) + F.col("_rows_before") + F.col("_rows_in")).cast("bigint").alias(rank_column),
            (F.lit(1) + F.col("_values_before") + F.col("_values_in")).cast("bigint").alias(dense_column),
        )
    )
    return df.join(ranked_values, on=value, how="left")
