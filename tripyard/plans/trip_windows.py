"""Window reports over trips: numbering, ranks, running and moving sums,
previous/next values, shares of a group, top n per group, paging.

Per-driver ordered results go through ``operators.sequences`` so that a
driver holding a large share of all trips is split by day instead of
sorted in one task; the whole-table rank goes through
``operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.money import rounded_ratio, trip_fare
from tripyard.operators.ranking import rank_values
from tripyard.operators.sequences import with_neighbours, with_positions, with_trailing_sum
from tripyard.plans.sql_text import rounded_ratio_sql
from tripyard.sources.tables import read_table

FARE_SQL = "CAST(round(base_fare * surge_multiplier + tip_amount - discount_amount, 2) AS DECIMAL(10,2))"


def _trips_with_fare(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips").select(
        "trip_id", "driver_id", "requested_at", trip_fare().alias("fare_amount")
    )


def numbered(trips: DataFrame) -> DataFrame:
    return with_positions(trips, "driver_id", "requested_at", "trip_id", position="trip_number").select(
        "trip_id", "driver_id", "requested_at", "trip_number"
    )


def trip_number(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's 1-based place among its driver's trips by request time."""
    return numbered(read_table(spark, root, "trips").select("trip_id", "driver_id", "requested_at"))


def fare_ranks(trips: DataFrame) -> DataFrame:
    return rank_values(trips, "fare_amount", "fare_rank", "fare_dense_rank").select(
        "trip_id", "fare_amount", "fare_rank", "fare_dense_rank"
    )


def fare_rank(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table fare rank with gaps after ties and without."""
    return fare_ranks(_trips_with_fare(spark, root))


def running(trips: DataFrame) -> DataFrame:
    out = with_positions(trips, "driver_id", "requested_at", "trip_id", value="fare_amount")
    return out.select(
        "trip_id", "driver_id", "requested_at", "fare_amount", F.col("_range_prefix").cast("decimal(20,2)").alias("running_total")
    )


def running_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative fare per driver; trips at the same time share a total."""
    return running(_trips_with_fare(spark, root))


def changes(trips: DataFrame) -> DataFrame:
    both = with_neighbours(trips, "driver_id", "requested_at", "trip_id", "fare_amount", "prev_fare", "next_fare")
    return both.select(
        "trip_id",
        "driver_id",
        "fare_amount",
        "prev_fare",
        (F.col("fare_amount") - F.col("prev_fare")).cast("decimal(11,2)").alias("fare_change"),
        "next_fare",
    )


def fare_change(spark: SparkSession, root: str) -> DataFrame:
    """Previous and next fare of the same driver, and the change."""
    return changes(_trips_with_fare(spark, root))


def shares(trips: DataFrame) -> DataFrame:
    """Driver totals are a partial aggregate joined back, not a window, so
    no driver's trips are gathered into one task."""
    totals = trips.groupBy("driver_id").agg(
        F.sum("fare_amount").alias("driver_total"), F.count(F.lit(1)).alias("driver_trips")
    )
    joined = trips.join(totals, "driver_id")
    return joined.select(
        "trip_id",
        "driver_id",
        "fare_amount",
        F.col("driver_total").cast("decimal(20,2)").alias("driver_total"),
        "driver_trips",
        rounded_ratio("driver_total", "driver_trips", 2, "decimal(12,2)").alias("driver_avg"),
        F.round(F.col("fare_amount") * 100 / F.nullif(F.col("driver_total"), F.lit(0)), 2)
        .cast("decimal(12,2)")
        .alias("pct_of_total"),
    )


def share_of_driver_total(spark: SparkSession, root: str) -> DataFrame:
    return shares(_trips_with_fare(spark, root))


def moving_average(trips: DataFrame, n: int = 3) -> DataFrame:
    """Mean of this trip and the n - 1 before it, fewer for a driver's first trips."""
    if n < 1:
        raise ValueError("n must be at least 1")
    summed = with_trailing_sum(trips, "driver_id", "requested_at", "trip_id", "fare_amount", n, "_sum", "_rows")
    return summed.select("trip_id", "driver_id", "fare_amount", rounded_ratio("_sum", "_rows", 2, "decimal(12,2)").alias("moving_avg"))


def moving_average_fare(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return moving_average(_trips_with_fare(spark, root), n)


def top_per_driver(trips: DataFrame, drivers: DataFrame, n: int = 1) -> DataFrame:
    """First n trips per driver by fare. The rank filter lets Spark keep
    only n rows per driver inside each task before the shuffle."""
    w = Window.partitionBy("driver_id").orderBy(F.col("fare_amount").desc(), F.col("trip_id").asc())
    top = trips.withColumn("place", F.row_number().over(w).cast("int")).where(F.col("place") <= n)
    names = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return top.join(names, "driver_id", "left").select("driver_id", "place", "driver_name", "trip_id", "fare_amount")


def top_trip_per_driver(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    return top_per_driver(_trips_with_fare(spark, root), read_table(spark, root, "drivers"), n)


def page(trips: DataFrame, m: int, n: int) -> DataFrame:
    """Rows m + 1 .. m + n in (requested_at, trip_id) order; trips without a
    request time have no place in it.

    Trips are counted per minute first, which tells the minutes that the page
    touches and how many trips precede them. Only those minutes are sorted, so
    a page deep in the table costs no more than the first one."""
    minute = F.date_trunc("minute", F.col("requested_at")).cast("timestamp_ntz")
    timed = trips.select("trip_id", "requested_at").where(F.col("requested_at").isNotNull())
    counts = timed.groupBy(minute.alias("_minute")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    touched = counts.where((F.col("_before") < m + n) & (F.col("_before") + F.col("_n") > m))
    first, last, skipped = touched.agg(
        F.min("_minute").cast("string"), F.max("_minute").cast("string"), F.coalesce(F.min("_before"), F.lit(m))
    ).first()
    start, last_minute = (F.lit(t).cast("timestamp_ntz") for t in (first, last))
    near = timed.where(
        (F.col("requested_at") >= start) & (F.col("requested_at") < last_minute + F.expr("INTERVAL 1 MINUTE"))
    )
    order = [F.col("requested_at").asc(), F.col("trip_id").asc()]
    rows = near.orderBy(*order).offset(m - skipped).limit(n)
    return rows.select(
        (F.lit(m) + F.row_number().over(Window.orderBy(*order))).cast("bigint").alias("position"), "trip_id", "requested_at"
    )


def page_trips(spark: SparkSession, root: str, m: int = 20, n: int = 10) -> DataFrame:
    return page(read_table(spark, root, "trips"), m, n)


# ------------------------------------------------------------ reference SQL

TRIP_NUMBER_SQL = """
SELECT trip_id, driver_id, requested_at,
       row_number() OVER (PARTITION BY driver_id ORDER BY requested_at, trip_id) AS trip_number
FROM trips
"""

FARE_RANK_SQL = f"""
SELECT trip_id, fare_amount, rank() OVER (ORDER BY fare_amount DESC) AS fare_rank,
       dense_rank() OVER (ORDER BY fare_amount DESC) AS fare_dense_rank
FROM (SELECT trip_id, {FARE_SQL} AS fare_amount FROM trips)
"""

RUNNING_EARNINGS_SQL = f"""
SELECT trip_id, driver_id, requested_at, fare_amount,
       CAST(sum(fare_amount) OVER (PARTITION BY driver_id ORDER BY requested_at) AS DECIMAL(20,2)) AS running_total
FROM (SELECT trip_id, driver_id, requested_at, {FARE_SQL} AS fare_amount FROM trips)
"""

FARE_CHANGE_SQL = f"""
SELECT trip_id, driver_id, fare_amount, prev_fare, CAST(fare_amount - prev_fare AS DECIMAL(11,2)) AS fare_change, next_fare
FROM (
  SELECT trip_id, driver_id, fare_amount,
         lag(fare_amount) OVER w AS prev_fare, lead(fare_amount) OVER w AS next_fare
  FROM (SELECT trip_id, driver_id, requested_at, {FARE_SQL} AS fare_amount FROM trips)
  WINDOW w AS (PARTITION BY driver_id ORDER BY requested_at, trip_id)
)
"""

SHARE_OF_DRIVER_TOTAL_SQL = f"""
SELECT trip_id, driver_id, fare_amount, CAST(driver_total AS DECIMAL(20,2)) AS driver_total, driver_trips,
       {rounded_ratio_sql("driver_total", "driver_trips", 2, 2, "DECIMAL(12,2)")} AS driver_avg,
       {rounded_ratio_sql("fare_amount * 100", "driver_total", 2, 2, "DECIMAL(12,2)", den_scale=2)} AS pct_of_total
FROM (
  SELECT trip_id, driver_id, fare_amount,
         sum(fare_amount) OVER (PARTITION BY driver_id) AS driver_total,
         count(*) OVER (PARTITION BY driver_id) AS driver_trips
  FROM (SELECT trip_id, driver_id, {FARE_SQL} AS fare_amount FROM trips)
)
"""

MOVING_AVERAGE_FARE_SQL = f"""
SELECT trip_id, driver_id, fare_amount,
       {rounded_ratio_sql("s", "c", 2, 2, "DECIMAL(12,2)")} AS moving_avg
FROM (
  SELECT trip_id, driver_id, fare_amount,
         sum(fare_amount) OVER w AS s, count(*) OVER w AS c
  FROM (SELECT trip_id, driver_id, requested_at, {FARE_SQL} AS fare_amount FROM trips)
  WINDOW w AS (PARTITION BY driver_id ORDER BY requested_at, trip_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
"""

TOP_TRIP_PER_DRIVER_SQL = f"""
SELECT t.driver_id, CAST(t.place AS INTEGER) AS place, d.name AS driver_name, t.trip_id, t.fare_amount
FROM (
  SELECT driver_id, trip_id, fare_amount,
         row_number() OVER (PARTITION BY driver_id ORDER BY fare_amount DESC, trip_id) AS place
  FROM (SELECT trip_id, driver_id, {FARE_SQL} AS fare_amount FROM trips)
) t LEFT JOIN drivers d USING (driver_id)
WHERE t.place <= 1
"""

PAGE_TRIPS_SQL = """
SELECT position, trip_id, requested_at FROM (
  SELECT row_number() OVER (ORDER BY requested_at, trip_id) AS position, trip_id, requested_at FROM trips
) WHERE position BETWEEN 21 AND 30
"""
