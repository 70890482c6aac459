"""Normalize the flat rides into drivers, passengers, locations, payment
methods and trips.

Lookups are written first and only ever appended to: a rerun inserts only
names not yet present, so every existing surrogate id stays as it was.
Trips then swap their texts for lookup ids by joining the written lookups.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.text import clean_name
from tripyard.operators.keys import insert_if_absent_large, look_up, staged_new_keys
from tripyard.operators.rules import Rule, split_valid
from tripyard.operators.storage import append_table, path_exists, read_or_empty, staging_folder, write_and_read
from tripyard.plans.ride_rules import LOADED_RIDES_CTE, loaded_rides
from tripyard.session import fresh_folder
from tripyard.sources.tables import read_table

NORMALIZED_TABLES = ["drivers", "passengers", "locations", "payment_methods", "trips"]

TRIP_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("passenger_id", T.LongType()),
        T.StructField("pickup_location_id", T.LongType()),
        T.StructField("dropoff_location_id", T.LongType()),
        T.StructField("fare_amount", T.DecimalType(10, 2)),
        T.StructField("distance_km", T.DecimalType(6, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("completed_at", T.TimestampNTZType()),
        T.StructField("rating", T.DecimalType(2, 1)),
        T.StructField("payment_method_id", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Lookup:
    table: str
    id_column: str
    name_column: str
    max_length: int | None

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.id_column, T.LongType()), T.StructField(self.name_column, T.StringType())]
        )


DRIVERS = Lookup("drivers", "driver_id", "name", 100)
PASSENGERS = Lookup("passengers", "passenger_id", "name", 100)
LOCATIONS = Lookup("locations", "location_id", "city_name", 100)
PAYMENT_METHODS = Lookup("payment_methods", "payment_method_id", "name", 30)


def with_clean_names(loaded: DataFrame) -> DataFrame:
    """Loaded rides plus their cleaned driver and passenger names."""
    return loaded.withColumn("_driver_clean", clean_name("driver_name")).withColumn(
        "_passenger_clean", clean_name("passenger_name")
    )


def lookup_candidates(loaded: DataFrame) -> dict[str, DataFrame]:
    """Distinct texts for each lookup, in the form the lookup stores them.
    ``loaded`` carries the cleaned names (``with_clean_names``)."""
    return {
        "drivers": loaded.select(F.col("_driver_clean").alias("name")).distinct(),
        "passengers": loaded.select(F.col("_passenger_clean").alias("name")).distinct(),
        "locations": loaded.select(F.col("pickup_city").alias("city_name"))
        .union(loaded.select(F.col("dropoff_city").alias("city_name")))
        .distinct(),
        "payment_methods": loaded.where(F.col("payment_method").isNotNull())
        .select(F.col("payment_method").alias("name"))
        .distinct(),
    }


def quarantine(spark: SparkSession, bad: DataFrame, key: str, path: str) -> None:
    """Append the rows whose ``key`` the quarantine does not hold yet."""
    if path_exists(spark, path):
        bad = insert_if_absent_large(spark.read.parquet(path), bad, [key])
    append_table(bad, path)


def update_lookup(spark: SparkSession, lookup: Lookup, candidates: DataFrame, folder: str) -> DataFrame:
    """Append names not yet in the lookup with new ids; quarantine names
    over the declared length. Returns the lookup as written."""
    path = f"{folder}/{lookup.table}"
    existing = read_or_empty(spark, path, lookup.schema())
    rules = [Rule(f"length_{lookup.name_column}", F.length(lookup.name_column) <= lookup.max_length)]
    good, bad = split_valid(candidates.where(F.col(lookup.name_column).isNotNull()), rules)
    quarantine(spark, bad, lookup.name_column, f"{folder}/quarantine_{lookup.table}")
    with staging_folder(spark, folder) as staging:
        fresh, n = staged_new_keys(spark, existing, good, [lookup.name_column], lookup.id_column, staging)
        if n or not path_exists(spark, path):
            append_table(fresh.select(lookup.id_column, lookup.name_column), path)
    return spark.read.parquet(path)


def trips_from_rides(loaded: DataFrame, drivers, passengers, locations, payment_methods) -> DataFrame:
    d = drivers.select("driver_id", F.col("name").alias("_driver_clean"))
    p = passengers.select("passenger_id", F.col("name").alias("_passenger_clean"))
    pick = locations.select(F.col("location_id").alias("pickup_location_id"), F.col("city_name").alias("pickup_city"))
    drop = locations.select(F.col("location_id").alias("dropoff_location_id"), F.col("city_name").alias("dropoff_city"))
    pay = payment_methods.select("payment_method_id", F.col("name").alias("payment_method"))
    keyed = (
        (loaded if "_driver_clean" in loaded.columns else with_clean_names(loaded))
        .join(d, "_driver_clean")
        .join(p, "_passenger_clean")
        .join(pick, "pickup_city")
        .join(drop, "dropoff_city")
        .join(pay, "payment_method", "left")
    )
    return keyed.select(
        F.col("ride_id").alias("trip_id"),
        "driver_id",
        "passenger_id",
        "pickup_location_id",
        "dropoff_location_id",
        "fare_amount",
        F.col("ride_distance_km").alias("distance_km"),
        F.col("ride_status").alias("status"),
        "requested_at",
        "completed_at",
        "rating",
        "payment_method_id",
    )


def account_lookup(accounts: DataFrame, id_column: str) -> DataFrame:
    """Cleaned names of accounts with the smallest id that bears each."""
    return accounts.groupBy(clean_name("name").alias("name")).agg(F.min(id_column).alias(id_column))


def with_account_ids(loaded: DataFrame, drivers: DataFrame, passengers: DataFrame) -> DataFrame:
    """ride_id of every loaded ride with the ids that two lookups (name and
    driver_id or passenger_id) hold for its cleaned names. An unknown name
    gives NULL; a ride's name that a lookup holds twice stops the job."""
    named = loaded.select("ride_id", clean_name("driver_name").alias("_driver"), clean_name("passenger_name").alias("_passenger"))
    found = look_up(named, "_driver", drivers, "name", "driver_id", "driver_id")
    found = look_up(found, "_passenger", passengers, "name", "passenger_id", "passenger_id")
    return found.select("ride_id", "driver_id", "passenger_id")


def scalar_lookup(spark: SparkSession, root: str, drivers: DataFrame | None = None, passengers: DataFrame | None = None) -> DataFrame:
    """Account ids of the loaded rides' drivers and passengers, from the
    stored accounts or from other lookups of name and id."""
    drivers = drivers or account_lookup(read_table(spark, root, "drivers"), "driver_id")
    passengers = passengers or account_lookup(read_table(spark, root, "passengers"), "passenger_id")
    return with_account_ids(loaded_rides(read_table(spark, root, "rides")), drivers, passengers)


def normalize_rides(spark: SparkSession, loaded: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the four lookups, then the trips; returns the written tables.
    The lookups are independent, so they load from parallel threads."""
    if "_driver_clean" not in loaded.columns:
        loaded = with_clean_names(loaded)
    candidates = lookup_candidates(loaded)
    lookups = (DRIVERS, PASSENGERS, LOCATIONS, PAYMENT_METHODS)
    with ThreadPoolExecutor(max_workers=len(lookups)) as pool:
        tables = list(pool.map(lambda lk: update_lookup(spark, lk, candidates[lk.table], folder), lookups))
    written = {lk.table: t for lk, t in zip(lookups, tables)}
    trips = trips_from_rides(loaded, written["drivers"], written["passengers"], written["locations"], written["payment_methods"])
    path = f"{folder}/trips"
    with staging_folder(spark, folder) as staging:
        # Written once, so the quarantine, the key check and the load share one join.
        trips = write_and_read(trips, staging)
        good, bad = split_valid(trips, [Rule("fare_amount_check", F.col("fare_amount") > 0)])
        quarantine(spark, bad, "trip_id", f"{folder}/quarantine_trips")
        fresh = insert_if_absent_large(read_or_empty(spark, path, TRIP_TABLE_SCHEMA), good, ["trip_id"])
        append_table(fresh, path)
    written["trips"] = spark.read.parquet(path)
    return written


def materialized_loaded_rides(spark: SparkSession, root: str, path: str) -> DataFrame:
    """The loaded rides with cleaned names, written once, so the lookups and
    the trips all read them instead of repeating the dedupe and the cleaning."""
    loaded = with_clean_names(loaded_rides(read_table(spark, root, "rides")))
    return write_and_read(loaded, path)


def _normalized(spark: SparkSession, root: str, folder: str | None) -> dict[str, DataFrame]:
    folder = folder or fresh_folder(spark, "normalized_rides")
    with staging_folder(spark, folder) as staging:
        return normalize_rides(spark, materialized_loaded_rides(spark, root, staging), folder)


def _one_lookup(spark: SparkSession, root: str, lookup: Lookup, folder: str | None) -> DataFrame:
    folder = folder or fresh_folder(spark, f"normalized_{lookup.table}")
    with staging_folder(spark, folder) as staging:
        loaded = materialized_loaded_rides(spark, root, staging)
        return update_lookup(spark, lookup, lookup_candidates(loaded)[lookup.table], folder)


def normalize_drivers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _one_lookup(spark, root, DRIVERS, folder).select("driver_id", "name")


def normalize_passengers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _one_lookup(spark, root, PASSENGERS, folder).select("passenger_id", "name")


def normalize_locations(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _one_lookup(spark, root, LOCATIONS, folder).select("location_id", "city_name")


def normalize_payment_methods(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _one_lookup(spark, root, PAYMENT_METHODS, folder).select("payment_method_id", "name")


def normalize_trips(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _normalized(spark, root, folder)["trips"]


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in NORMALIZED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rides_normalization(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Whole normalization job; returns each written table's row count."""
    return table_counts(_normalized(spark, root, folder))


RIDES_NORMALIZATION_SQL = (
    "WITH "
    + LOADED_RIDES_CTE
    + """
SELECT 'drivers' AS table_name, count(DISTINCT lower(trim(regexp_replace(driver_name, '\\s+', ' ', 'g')))) AS row_count FROM loaded_rides
UNION ALL SELECT 'passengers', count(DISTINCT lower(trim(regexp_replace(passenger_name, '\\s+', ' ', 'g')))) FROM loaded_rides
UNION ALL SELECT 'locations', count(*) FROM (SELECT pickup_city FROM loaded_rides UNION SELECT dropoff_city FROM loaded_rides)
UNION ALL SELECT 'payment_methods', count(DISTINCT payment_method) FILTER (WHERE length(payment_method) <= 30) FROM loaded_rides
UNION ALL SELECT 'trips', count(*) FILTER (WHERE fare_amount > 0) FROM loaded_rides
"""
)
