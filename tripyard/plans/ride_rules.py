"""Declared rules of the flat rides table and the loaded-rides view.

The loaded rides are the valid raw rows, one per ``ride_id``: the copy
from the smallest file name wins, remaining ties go to the smallest row
by columns in table order with NULLs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.keys import first_per_key
from tripyard.operators.rules import Rule, max_length, not_null, split_valid, violations
from tripyard.operators.storage import write_and_read
from tripyard.schemas import RIDE_COLUMNS
from tripyard.session import fresh_folder

RIDE_STATUSES = ["no_show", "completed", "cancelled"]
REQUIRED_COLUMNS = [
    "driver_name",
    "passenger_name",
    "pickup_city",
    "dropoff_city",
    "fare_amount",
    "ride_distance_km",
    "ride_status",
    "requested_at",
]
TEXT_LIMITS = {
    "driver_name": 100,
    "passenger_name": 100,
    "pickup_city": 100,
    "dropoff_city": 100,
    "ride_status": 50,
    "payment_method": 50,
}


def ride_rules() -> list[Rule]:
    rules = [not_null(c, f"not_null_{c}") for c in REQUIRED_COLUMNS]
    rules += [max_length(c, n, f"length_{c}") for c, n in TEXT_LIMITS.items()]
    rules += [
        Rule("fare_amount_check", F.col("fare_amount") >= 0),
        Rule("ride_distance_km_check", F.col("ride_distance_km") >= 0),
        Rule("ride_status_check", F.col("ride_status").isin(RIDE_STATUSES)),
        Rule("rating_check", F.col("rating").between(F.lit("1.0").cast("decimal(2,1)"), F.lit("5.0").cast("decimal(2,1)"))),
    ]
    return rules


def file_rules(df: DataFrame) -> list[Rule]:
    """Ride rules plus, for rows parsed from CSV, a rule for lines that did
    not fit the declared column types."""
    rules = ride_rules()
    if "malformed" in df.columns:
        rules.append(Rule("malformed_row", ~F.col("malformed")))
    return rules


def rule_violations(rides: DataFrame) -> DataFrame:
    """One row per raw ride row and broken rule (repeats repeated)."""
    return violations(rides, ["ride_id", "source_file"], ride_rules())


def split_rides(rides: DataFrame):
    """(valid rows, rejected rows with ``broken_rules``)."""
    return split_valid(rides, file_rules(rides))


def first_rides(valid: DataFrame, repeated_path: str) -> DataFrame:
    """One row per ride_id of valid rides, the twelve table columns.

    Repeated ride ids are found and written to ``repeated_path`` first. Only
    their rows are then compared as a whole; all others pass unshuffled, with
    just the columns that the reader asks for, as long as Spark can broadcast
    the repeated ids. ``valid`` is read several times, so it should be stored."""
    valid = valid.select(*RIDE_COLUMNS, "source_file")
    repeated = valid.groupBy("ride_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("ride_id").alias("repeated_id"))
    repeated = write_and_read(repeated, repeated_path)
    held = valid["ride_id"].eqNullSafe(repeated["repeated_id"])
    first = first_per_key(valid.join(repeated, held, "left_semi"), ["ride_id"], ["source_file"] + [c for c in RIDE_COLUMNS if c != "ride_id"])
    return valid.join(repeated, held, "left_anti").select(*RIDE_COLUMNS).unionByName(first.select(*RIDE_COLUMNS))


def loaded_rides(rides: DataFrame) -> DataFrame:
    """Valid rides, one row per ride_id, the twelve table columns."""
    valid, _ = split_rides(rides)
    return first_rides(valid, fresh_folder(rides.sparkSession, "repeated-rides"))


RULE_VIOLATIONS_SQL = """
SELECT ride_id, source_file, rule FROM (
  SELECT ride_id, source_file, unnest(list_filter([
    CASE WHEN driver_name IS NULL THEN 'not_null_driver_name' END,
    CASE WHEN passenger_name IS NULL THEN 'not_null_passenger_name' END,
    CASE WHEN pickup_city IS NULL THEN 'not_null_pickup_city' END,
    CASE WHEN dropoff_city IS NULL THEN 'not_null_dropoff_city' END,
    CASE WHEN fare_amount IS NULL THEN 'not_null_fare_amount' END,
    CASE WHEN ride_distance_km IS NULL THEN 'not_null_ride_distance_km' END,
    CASE WHEN ride_status IS NULL THEN 'not_null_ride_status' END,
    CASE WHEN requested_at IS NULL THEN 'not_null_requested_at' END,
    CASE WHEN length(driver_name) > 100 THEN 'length_driver_name' END,
    CASE WHEN length(passenger_name) > 100 THEN 'length_passenger_name' END,
    CASE WHEN length(pickup_city) > 100 THEN 'length_pickup_city' END,
    CASE WHEN length(dropoff_city) > 100 THEN 'length_dropoff_city' END,
    CASE WHEN length(ride_status) > 50 THEN 'length_ride_status' END,
    CASE WHEN length(payment_method) > 50 THEN 'length_payment_method' END,
    CASE WHEN fare_amount < 0 THEN 'fare_amount_check' END,
    CASE WHEN ride_distance_km < 0 THEN 'ride_distance_km_check' END,
    CASE WHEN ride_status NOT IN ('no_show', 'completed', 'cancelled') THEN 'ride_status_check' END,
    CASE WHEN NOT (rating BETWEEN 1.0 AND 5.0) THEN 'rating_check' END
  ], lambda x: x IS NOT NULL)) AS rule
  FROM rides
)
"""

# A raw ride row passes every declared rule.
RIDE_VALID_SQL = """
      driver_name IS NOT NULL AND passenger_name IS NOT NULL AND pickup_city IS NOT NULL
      AND dropoff_city IS NOT NULL AND fare_amount IS NOT NULL AND ride_distance_km IS NOT NULL
      AND ride_status IS NOT NULL AND requested_at IS NOT NULL
      AND length(driver_name) <= 100 AND length(passenger_name) <= 100
      AND length(pickup_city) <= 100 AND length(dropoff_city) <= 100
      AND length(ride_status) <= 50 AND coalesce(length(payment_method) <= 50, true)
      AND fare_amount >= 0 AND ride_distance_km >= 0
      AND ride_status IN ('no_show', 'completed', 'cancelled')
      AND coalesce(rating BETWEEN 1.0 AND 5.0, true)
"""

# The loaded rides as a SQL common table expression over the raw table.
LOADED_RIDES_CTE = """
loaded_rides AS (
  SELECT ride_id, driver_name, passenger_name, pickup_city, dropoff_city, fare_amount,
         ride_distance_km, ride_status, requested_at, completed_at, rating, payment_method
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ride_id
      ORDER BY source_file NULLS FIRST, driver_name NULLS FIRST, passenger_name NULLS FIRST,
               pickup_city NULLS FIRST, dropoff_city NULLS FIRST, fare_amount NULLS FIRST,
               ride_distance_km NULLS FIRST, ride_status NULLS FIRST, requested_at NULLS FIRST,
               completed_at NULLS FIRST, rating NULLS FIRST, payment_method NULLS FIRST) AS rn
    FROM rides
    WHERE """ + RIDE_VALID_SQL + """
  ) WHERE rn = 1
)
"""


def with_loaded_rides(select_sql: str) -> str:
    """Prefix a query over ``loaded_rides`` with the loaded-rides CTE."""
    return "WITH " + LOADED_RIDES_CTE + select_sql
