"""Trips on a time line: drivers' shifts, and trips that overlap.

Both reports look at everything that ran before a trip. Windows run per
driver (or other party) and day only; what earlier days leave behind is one
value per day, so a busy driver's trips never meet in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.calendar import elapsed_microseconds, truncate_ntz
from tripyard.functions.money import rounded_ratio, trip_fare
from tripyard.operators.sequences import with_positions
from tripyard.plans.sql_text import rounded_ratio_sql
from tripyard.plans.trip_windows import FARE_SQL
from tripyard.sources.tables import read_table

PARTIES = {"driver": "driver_id", "passenger": "passenger_id", "vehicle": "vehicle_id"}


def shifts(trips: DataFrame, gap: dt.timedelta = dt.timedelta(hours=4)) -> DataFrame:
    """One row per driver and shift. A trip requested more than ``gap`` after
    the end of all earlier ones opens a shift. A trip without a completion, or
    with one before its request, ends when it is requested. Busy minutes count
    time under several trips once."""
    ended = F.when(F.col("completed_at") >= F.col("requested_at"), F.col("completed_at")).otherwise(F.col("requested_at"))
    moments = (
        trips.select("driver_id", truncate_ntz("day", "requested_at").alias("day"), "requested_at", ended.alias("ended"), trip_fare().alias("fare"))
        .repartition("driver_id", "day")
        .groupBy("driver_id", "day", "requested_at")
        .agg(F.max("ended").alias("ended"), F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("fare"))
    )
    earlier_days = Window.partitionBy("driver_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("driver_id", "day").agg(F.max("ended").alias("day_ended"))
    days = days.select("driver_id", "day", F.max("day_ended").over(earlier_days).alias("days_ended"))
    in_day = Window.partitionBy("driver_id", "day").orderBy("requested_at")
    last_end = F.greatest("days_ended", F.max("ended").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    opens = F.col("last_end").isNull() | (F.col("requested_at") > F.col("last_end") + F.lit(gap))
    parts = (
        moments.join(days, ["driver_id", "day"])
        .withColumn("last_end", last_end)
        .withColumn("opened", F.max(F.when(opens, F.col("requested_at"))).over(in_day))
        .withColumn("busy", elapsed_microseconds(F.greatest("last_end", "requested_at"), F.greatest("last_end", "ended")))
        .groupBy("driver_id", "day", "opened")
        .agg(F.max("ended").alias("ended"), F.sum("trips").alias("trips"), F.sum("busy").alias("busy"), F.sum("fare").alias("fare"))
    )
    # The trips of a day before its first new shift belong to the last one opened.
    up_to_day = Window.partitionBy("driver_id").orderBy("day", F.col("opened").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        parts.withColumn("shift_start", F.max("opened").over(up_to_day))
        .groupBy("driver_id", "shift_start")
        .agg(
            F.max("ended").alias("shift_end"),
            F.sum("trips").alias("trips"),
            rounded_ratio(F.sum("busy").cast("decimal(20,0)"), F.lit(60_000_000), 1, "decimal(12,1)").alias("busy_minutes"),
            F.sum("fare").cast("decimal(20,2)").alias("total_fare"),
        )
    )


def driver_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Shifts of all drivers, separated by pauses of over four hours."""
    return shifts(read_table(spark, root, "trips"))


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Trips requested while the same driver, passenger or vehicle was on
    another trip, with the number of these. A trip runs from its request until
    just before its completion; trips that never ran are left out. Requests
    count 1 and completions -1, so their running sum is the number of trips
    under way and no trip has to be joined with others."""
    ran = trips.where(F.col("completed_at") > F.col("requested_at"))
    parties = F.explode(F.array(*(F.struct(F.lit(name).alias("party"), F.col(column).alias("party_id")) for name, column in PARTIES.items())))
    moments = F.explode(F.array(F.struct(F.col("requested_at").alias("at"), F.lit(1).alias("change")), F.struct(F.col("completed_at").alias("at"), F.lit(-1).alias("change"))))
    events = (
        ran.select("trip_id", "requested_at", "completed_at", parties.alias("p"))
        .where("p.party_id is not null")
        .select("trip_id", "p.party", "p.party_id", F.concat_ws(" ", "p.party", "p.party_id").alias("who"), moments.alias("m"))
        .select("trip_id", "party", "party_id", "who", "m.at", "m.change")
    )
    running = with_positions(events, "who", "at", "trip_id", value="change", range_prefix="running")
    return running.where("change = 1 and running > 1").select("trip_id", "party", "party_id", (F.col("running") - 1).cast("bigint").alias("other_trips"))


def trip_overlap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Overlaps among all stored trips."""
    return overlapping_trips(read_table(spark, root, "trips"))


# ------------------------------------------------------------ reference SQL

DRIVER_SHIFTS_SQL = f"""
WITH ran AS (
  SELECT trip_id, driver_id, requested_at, {FARE_SQL} AS fare,
         CASE WHEN completed_at >= requested_at THEN completed_at ELSE requested_at END AS ended
  FROM trips
), ordered AS (
  SELECT *,
         max(ended) OVER (PARTITION BY driver_id ORDER BY requested_at
                          RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS last_end,
         max(ended) OVER (PARTITION BY driver_id ORDER BY requested_at, trip_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
  FROM ran
), marked AS (
  SELECT *, max(CASE WHEN last_end IS NULL OR requested_at > last_end + INTERVAL 4 HOUR THEN requested_at END)
              OVER (PARTITION BY driver_id ORDER BY requested_at) AS shift_start,
         greatest(0, epoch_us(ended) - epoch_us(greatest(requested_at, coalesce(covered, requested_at)))) AS busy
  FROM ordered
)
SELECT driver_id, shift_start, max(ended) AS shift_end, count(*) AS trips,
       {rounded_ratio_sql("sum(busy)", "60000000", 0, 1, "DECIMAL(12,1)")} AS busy_minutes,
       CAST(sum(fare) AS DECIMAL(20,2)) AS total_fare
FROM marked GROUP BY driver_id, shift_start
"""

TRIP_OVERLAP_AUDIT_SQL = " UNION ALL ".join(
    f"""
SELECT t.trip_id, '{party}' AS party, t.{column} AS party_id, count(*) AS other_trips
FROM trips t JOIN trips o ON o.{column} = t.{column} AND o.trip_id <> t.trip_id
WHERE t.completed_at > t.requested_at AND o.completed_at > o.requested_at
  AND o.requested_at <= t.requested_at AND t.requested_at < o.completed_at
GROUP BY t.trip_id, t.{column}
"""
    for party, column in PARTIES.items()
)
