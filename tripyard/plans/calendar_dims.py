"""Calendar dimensions: one row per day and one per quarter hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.calendar import date_key, day_of_week_sunday0

DIM_DATE_START = "2023-01-01"
DIM_DATE_END = "2026-12-31"


def days(spark: SparkSession, start: str, end) -> DataFrame:
    """Every date from start to end inclusive; ``end`` may be a Column."""
    end_col = end if isinstance(end, F.Column) else F.lit(end).cast("date")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), end_col, F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )


def dim_date(spark: SparkSession, start: str = DIM_DATE_START, end: str = DIM_DATE_END) -> DataFrame:
    d = F.col("full_date")
    dow = day_of_week_sunday0(d)
    return days(spark, start, end).select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        dow.cast("smallint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def time_of_day(hour: F.Column) -> F.Column:
    """Morning 6-11, Afternoon 12-16, Evening 17-20, otherwise Night."""
    return (
        F.when(hour.between(6, 11), "Morning")
        .when(hour.between(12, 16), "Afternoon")
        .when(hour.between(17, 20), "Evening")
        .otherwise("Night")
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """96 quarter hours; rush hours are 7-8 and 17-19 inclusive."""
    q = spark.range(96).select(F.col("id").cast("int").alias("q"))
    hour = (F.col("q") / 4).cast("int")
    minute = (F.col("q") % 4) * 15
    return q.select(
        (hour * 100 + minute).cast("int").alias("time_key"),
        hour.cast("smallint").alias("hour"),
        minute.cast("smallint").alias("minute_bucket"),
        F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.lpad(minute.cast("string"), 2, "0")).alias("time_label"),
        time_of_day(hour).alias("time_of_day"),
        (hour.between(7, 8) | hour.between(17, 19)).alias("is_rush_hour"),
    )
