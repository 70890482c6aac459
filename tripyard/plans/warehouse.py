"""Ride warehouse: five dimensions, then the trip fact, loaded incrementally.

Dimensions are insert-only on their natural id: a rerun adds only ids not
yet present and never changes existing rows or surrogate keys. The fact
is extracted after the high-water mark (latest ``requested_at`` already
loaded), resolves its seven keys with left joins, sends trips whose keys
do not resolve to a rejects table with the first failing lookup, and
appends only source trips not yet loaded, partitioned by month.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.calendar import date_key, minutes_between
from tripyard.functions.money import rounded_ratio, trip_fare
from tripyard.operators.keys import first_per_key, insert_if_absent_large, max_key, staged_new_keys
from tripyard.operators.storage import (
    append_table,
    latest_version,
    path_exists,
    read_or_empty,
    staging_folder,
    write_and_read,
    write_version,
)
from tripyard.plans.calendar_dims import DIM_DATE_END, DIM_DATE_START, dim_date, dim_time
from tripyard.plans.sql_text import rounded_ratio_sql
from tripyard.schemas import TRIP_COLUMNS
from tripyard.session import fresh_folder
from tripyard.sources.tables import read_table

# US census regions by state name; every other state, and any country
# other than USA, is International.
CENSUS_REGIONS = {
    "Northeast": [
        "Connecticut", "Maine", "Massachusetts", "New Hampshire", "New Jersey", "New York", "Pennsylvania",
        "Rhode Island", "Vermont",
    ],
    "Midwest": [
        "Illinois", "Indiana", "Iowa", "Kansas", "Michigan", "Minnesota", "Missouri", "Nebraska", "North Dakota",
        "Ohio", "South Dakota", "Wisconsin",
    ],
    "South": [
        "Alabama", "Arkansas", "Delaware", "Florida", "Georgia", "Kentucky", "Louisiana", "Maryland", "Mississippi",
        "North Carolina", "Oklahoma", "South Carolina", "Tennessee", "Texas", "Virginia", "West Virginia",
    ],
    "West": [
        "Alaska", "Arizona", "California", "Colorado", "Hawaii", "Idaho", "Montana", "Nevada", "New Mexico",
        "Oregon", "Utah", "Washington", "Wyoming",
    ],
}


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"


def _as_of(as_of) -> F.Column:
    if as_of is None:
        return F.localtimestamp()
    if hasattr(as_of, "isoformat"):
        as_of = as_of.isoformat(sep=" ")
    return F.lit(as_of).cast("timestamp_ntz")


def tenure_bucket(joined_at: F.Column, as_of) -> F.Column:
    """Tenure against ``as_of``; an exact boundary falls in the younger bucket."""
    ref = _as_of(as_of)
    return (
        F.when(joined_at >= ref - F.expr("INTERVAL 6 MONTHS"), "0-6 months")
        .when(joined_at >= ref - F.expr("INTERVAL 1 YEAR"), "6-12 months")
        .when(joined_at >= ref - F.expr("INTERVAL 2 YEARS"), "1-2 years")
        .otherwise("2+ years")
    )


def region(country: F.Column, state: F.Column) -> F.Column:
    expr = F.when(country.isNotNull() & (country != "USA"), "International")
    for name, states in CENSUS_REGIONS.items():
        expr = expr.when(state.isin(states), name)
    return expr.otherwise("International")


def driver_rows(drivers: DataFrame, as_of=None) -> DataFrame:
    return drivers.select(
        "driver_id", "name", "status", "joined_at", tenure_bucket(F.col("joined_at"), as_of).alias("tenure_bucket")
    )


def passenger_rows(passengers: DataFrame) -> DataFrame:
    return passengers.select(
        "passenger_id", "name", "status", F.date_format("created_at", "yyyy-MM").alias("cohort_month"), "created_at"
    )


def location_rows(locations: DataFrame) -> DataFrame:
    return locations.select(
        "location_id",
        "city_name",
        "state_province",
        "country",
        region(F.col("country"), F.col("state_province")).alias("region"),
        "latitude",
        "longitude",
    )


def payment_method_rows(methods: DataFrame) -> DataFrame:
    return methods.select("payment_method_id", "name", "type", "is_active")


def promo_code_rows(codes: DataFrame) -> DataFrame:
    return codes.select("promo_code_id", "code", "discount_type", "discount_value", "is_active")


# (dimension table, natural id, surrogate key, source table, row builder)
DIMENSIONS = [
    ("dim_driver", "driver_id", "driver_key", "drivers", driver_rows),
    ("dim_passenger", "passenger_id", "passenger_key", "passengers", lambda df, as_of=None: passenger_rows(df)),
    ("dim_location", "location_id", "location_key", "locations", lambda df, as_of=None: location_rows(df)),
    ("dim_payment_method", "payment_method_id", "payment_method_key", "payment_methods", lambda df, as_of=None: payment_method_rows(df)),
    ("dim_promo_code", "promo_code_id", "promo_code_key", "promo_codes", lambda df, as_of=None: promo_code_rows(df)),
]


def load_dimension(spark: SparkSession, wh: Warehouse, rows: DataFrame, natural: str, key: str, table: str) -> int:
    """Insert rows whose natural id is new; returns how many were inserted.
    A source repeating an id contributes one deterministic row for it."""
    rows = first_per_key(rows.where(F.col(natural).isNotNull()), [natural], [c for c in rows.columns if c != natural])
    path = wh.path(table)
    existing = spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame(
        [], rows.select(F.lit(None).cast("bigint").alias(key), *rows.columns).schema
    )
    with staging_folder(spark, wh.root) as staging:
        fresh, inserted = staged_new_keys(spark, existing, rows, [natural], key, staging)
        if inserted or not path_exists(spark, path):
            append_table(fresh.select(key, *rows.columns), path)
    return inserted


def ensure_calendar(spark: SparkSession, wh: Warehouse) -> None:
    if not path_exists(spark, wh.path("dim_date")):
        write_and_read(dim_date(spark), wh.path("dim_date"))
    if not path_exists(spark, wh.path("dim_time")):
        write_and_read(dim_time(spark), wh.path("dim_time"))


def load_dimensions(spark: SparkSession, root: str, wh: Warehouse, as_of=None) -> dict[str, int]:
    """Load the five dimensions. They are independent, so their Spark jobs
    are submitted from parallel threads and share the executors."""

    def one(spec):
        table, natural, key, source, build = spec
        return table, load_dimension(spark, wh, build(read_table(spark, root, source), as_of), natural, key, table)

    with ThreadPoolExecutor(max_workers=len(DIMENSIONS) + 1) as pool:
        calendar = pool.submit(ensure_calendar, spark, wh)
        counts = dict(pool.map(one, DIMENSIONS))
        calendar.result()
    return counts


# ------------------------------------------------------------------ fact

FACT_COLUMNS = [
    "trip_key", "source_trip_id", "date_key", "driver_key", "passenger_key", "pickup_location_key",
    "dropoff_location_key", "payment_method_key", "promo_code_key", "base_fare", "tip_amount", "discount_amount",
    "fare_amount", "distance_km", "duration_minutes", "trip_count", "driver_rating", "passenger_rating",
    "surge_multiplier", "requested_at",
]
FACT_SCHEMA = (
    "trip_key bigint, source_trip_id bigint, date_key int, driver_key bigint, passenger_key bigint, "
    "pickup_location_key bigint, dropoff_location_key bigint, payment_method_key bigint, promo_code_key bigint, base_fare decimal(10,2), "
    "tip_amount decimal(8,2), discount_amount decimal(8,2), fare_amount decimal(10,2), distance_km decimal(6,2), duration_minutes decimal(6,1), "
    "trip_count smallint, driver_rating decimal(2,1), passenger_rating decimal(2,1), surge_multiplier decimal(4,2), requested_at timestamp_ntz"
)


def high_water_mark(spark: SparkSession, wh: Warehouse):
    """Latest requested_at in the fact, or None when the fact is empty. Only
    the newest month is read for it."""
    if not path_exists(spark, wh.path("fact_trips")):
        return None
    fact = spark.read.parquet(wh.path("fact_trips"))
    newest = fact.agg(F.max("month_key")).first()[0]
    return fact.where(F.col("month_key") == newest).agg(F.max("requested_at")).first()[0]


# Source columns the fact load extracts (the vehicle is not part of the fact).
EXTRACT_COLUMNS = [c for c in TRIP_COLUMNS if c != "vehicle_id"]


def _ntz_literal(value) -> F.Column:
    """A zone-free timestamp literal. Python datetimes are passed as text
    so the Python process's time zone cannot shift them."""
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def extract_after(trips: DataFrame, cancellations: DataFrame, mark) -> DataFrame:
    """Trips strictly after the mark (all when None) with who cancelled."""
    picked = trips if mark is None else trips.where(F.col("requested_at") > _ntz_literal(mark))
    who = cancellations.select("trip_id", "cancelled_by")
    return picked.join(who, "trip_id", "left").select(*EXTRACT_COLUMNS, "cancelled_by")


REJECT_ORDER = ["date", "driver", "passenger", "pickup_location", "dropoff_location", "payment_method", "promo_code"]


def resolve_keys(spark: SparkSession, wh: Warehouse, extract: DataFrame) -> DataFrame:
    """Left-join the seven dimensions and name the first lookup that fails."""
    dates = spark.read.parquet(wh.path("dim_date")).select("date_key", F.lit(True).alias("_date_ok"))
    dims = {t: spark.read.parquet(wh.path(t)) for t, *_ in DIMENSIONS}
    loc = dims["dim_location"]
    out = (
        extract.withColumn("date_key", date_key(F.to_date("requested_at")))
        .join(F.broadcast(dates), "date_key", "left")
        .join(dims["dim_driver"].select("driver_id", "driver_key"), "driver_id", "left")
        .join(dims["dim_passenger"].select("passenger_id", "passenger_key"), "passenger_id", "left")
        .join(loc.select(F.col("location_id").alias("pickup_location_id"), F.col("location_key").alias("pickup_location_key")), "pickup_location_id", "left")
        .join(loc.select(F.col("location_id").alias("dropoff_location_id"), F.col("location_key").alias("dropoff_location_key")), "dropoff_location_id", "left")
        .join(dims["dim_payment_method"].select("payment_method_id", "payment_method_key"), "payment_method_id", "left")
        .join(dims["dim_promo_code"].select("promo_code_id", "promo_code_key"), "promo_code_id", "left")
    )
    failed = [
        F.col("_date_ok").isNull(),
        F.col("driver_key").isNull(),
        F.col("passenger_key").isNull(),
        F.col("pickup_location_key").isNull(),
        F.col("dropoff_location_key").isNull(),
        F.col("payment_method_id").isNotNull() & F.col("payment_method_key").isNull(),
        F.col("promo_code_id").isNotNull() & F.col("promo_code_key").isNull(),
    ]
    reason = F.lit(None).cast("string")
    for name, test in reversed(list(zip(REJECT_ORDER, failed))):
        reason = F.when(test, F.lit(name)).otherwise(reason)
    return out.withColumn("reason", reason)


def fact_measures(resolved: DataFrame) -> DataFrame:
    """NULL money parts count as 0; the fare rounds half to even; duration
    only for completed trips with a completion time."""
    def z(c, t):
        return F.coalesce(F.col(c), F.lit(0).cast(t))

    fare = trip_fare(z("base_fare", "decimal(10,2)"), z("surge_multiplier", "decimal(4,2)"), z("tip_amount", "decimal(8,2)"), z("discount_amount", "decimal(8,2)"), half_even=True)
    duration = F.when(
        (F.col("status") == "completed") & F.col("completed_at").isNotNull(),
        minutes_between("requested_at", "completed_at", 1, "decimal(6,1)"),
    )
    return resolved.select(
        F.col("trip_id").alias("source_trip_id"),
        "date_key", "driver_key", "passenger_key", "pickup_location_key", "dropoff_location_key",
        "payment_method_key", "promo_code_key", "base_fare", "tip_amount", "discount_amount",
        fare.alias("fare_amount"),
        "distance_km",
        duration.alias("duration_minutes"),
        F.lit(1).cast("smallint").alias("trip_count"),
        "driver_rating", "passenger_rating", "surge_multiplier", "requested_at",
    )


REJECT_SCHEMA = "trip_id bigint, reason string"


def load_fact(spark: SparkSession, wh: Warehouse, extract: DataFrame) -> tuple[int, int]:
    """Append resolvable new trips to the fact (partitioned by month) and put
    the others into the rejects; returns (inserted, skipped)."""
    # Rejects and facts are written by independent jobs from parallel threads.
    with staging_folder(spark, wh.root) as staging, ThreadPoolExecutor(max_workers=1) as pool:
        resolved = write_and_read(resolve_keys(spark, wh, extract), f"{staging}/resolved")
        rejected = pool.submit(_replace_rejects, spark, wh, resolved)
        inserted = _insert_facts(spark, wh, resolved, f"{staging}/facts")
        return inserted, rejected.result()


def _replace_rejects(spark: SparkSession, wh: Warehouse, resolved: DataFrame) -> int:
    """Write the rejects anew: those of this extract, and earlier ones whose
    trips it did not judge again. Returns how many this extract has."""
    rejects = resolved.where(F.col("reason").isNotNull()).select("trip_id", "reason")
    earlier = insert_if_absent_large(resolved, read_rejects(spark, wh), ["trip_id"])
    write_version(earlier.unionByName(rejects), wh.path("fact_rejects"))
    return rejects.count()


def _insert_facts(spark: SparkSession, wh: Warehouse, resolved: DataFrame, staging: str) -> int:
    """Append the resolved trips not yet in the fact; returns how many.

    The highest key of each load is kept in a small table, written before the
    trips: a load that fails in between leaves a gap, never a key used twice."""
    good = fact_measures(resolved.where(F.col("reason").isNull()))
    fact_path, keys_path = wh.path("fact_trips"), wh.path("fact_trip_keys")
    existing = read_fact(spark, wh)
    highest_keys = spark.read.parquet(keys_path) if path_exists(spark, keys_path) else existing
    if path_exists(spark, fact_path):
        # Stored facts of these trips can only sit in months from the
        # extract's first month on: older month partitions are not read.
        first_month = resolved.agg(F.min((F.col("date_key") / 100).cast("int"))).first()[0]
        existing = existing.where(F.col("month_key") >= F.lit(first_month or 0))
    start = max_key(highest_keys, "trip_key")
    fresh, inserted = staged_new_keys(spark, existing, good, ["source_trip_id"], "trip_key", staging, keys_from=highest_keys)
    if inserted:
        append_table(spark.createDataFrame([(start + inserted,)], "trip_key bigint").coalesce(1), keys_path)
        rows = fresh.select(*FACT_COLUMNS).withColumn("month_key", (F.col("date_key") / 100).cast("int"))
        # Tasks hold neighbouring times, so each writes few months and files.
        append_table(rows.repartitionByRange("month_key", "requested_at"), fact_path, partition_by=["month_key"])
    return inserted


def read_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The loaded trips; none before the first trip has been loaded."""
    return read_or_empty(spark, wh.path("fact_trips"), FACT_SCHEMA)


def read_rejects(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Trips that no load could resolve so far, with the reason."""
    current = latest_version(spark, wh.path("fact_rejects"))
    return spark.read.schema(REJECT_SCHEMA).parquet(current) if current else spark.createDataFrame([], REJECT_SCHEMA)


def run_etl(spark: SparkSession, root: str, wh: Warehouse, as_of=None, lookback_days: int = 0) -> DataFrame:
    """Dimensions first, then the fact from the high-water mark.

    ``lookback_days`` re-extracts that many days before the mark, so trips
    that arrive late with an earlier request time are still picked up;
    trips already loaded are skipped by the insert-if-absent load."""
    counts = load_dimensions(spark, root, wh, as_of)
    mark = high_water_mark(spark, wh)
    if mark is not None and lookback_days:
        import datetime as dt

        mark = mark - dt.timedelta(days=lookback_days)
    extract = extract_after(read_table(spark, root, "trips"), read_table(spark, root, "trip_cancellations"), mark)
    inserted, skipped = load_fact(spark, wh, extract)
    rows = [(t, n, 0) for t, n in counts.items()] + [("fact_trips", inserted, skipped)]
    return spark.createDataFrame(rows, "table_name string, inserted bigint, skipped bigint")


def backfill(spark: SparkSession, root: str, wh: Warehouse, as_of=None) -> DataFrame:
    """Load every source trip that the warehouse lacks, however old, earlier
    rejects included, then compare source and warehouse by month."""
    load_dimensions(spark, root, wh, as_of)
    trips = read_table(spark, root, "trips")
    loaded = read_fact(spark, wh).select(F.col("source_trip_id").alias("trip_id"))
    missing = trips.join(loaded, "trip_id", "left_anti")
    load_fact(spark, wh, extract_after(missing, read_table(spark, root, "trip_cancellations"), None))
    return reconcile_months(trips, read_fact(spark, wh), read_rejects(spark, wh))


def reconcile_months(trips: DataFrame, fact: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per month of the request: source trips, loaded and rejected ones, and
    the loaded fares."""
    month = F.date_format("requested_at", "yyyy-MM").alias("month")
    source = trips.groupBy(month).agg(F.count(F.lit(1)).alias("source_trips"))
    loaded = fact.groupBy(month).agg(F.count(F.lit(1)).alias("_loaded"), F.sum("fare_amount").alias("_fare"))
    rejected = trips.join(rejects, "trip_id", "left_semi").groupBy(month).agg(F.count(F.lit(1)).alias("_rejected"))
    return source.join(loaded, "month", "left").join(rejected, "month", "left").select(
        "month",
        "source_trips",
        F.coalesce("_loaded", F.lit(0)).cast("bigint").alias("loaded_trips"),
        F.coalesce("_rejected", F.lit(0)).cast("bigint").alias("rejected_trips"),
        F.coalesce("_fare", F.lit(0)).cast("decimal(20,2)").alias("total_fare"),
    )


def _fresh_warehouse(spark: SparkSession, folder: str | None) -> Warehouse:
    return Warehouse(folder or fresh_folder(spark, "ride_warehouse"))


def _dimension_job(spark, root, table, as_of=None, folder=None) -> DataFrame:
    wh = _fresh_warehouse(spark, folder)
    for t, natural, key, source, build in DIMENSIONS:
        if t == table:
            load_dimension(spark, wh, build(read_table(spark, root, source), as_of), natural, key, t)
    return spark.read.parquet(wh.path(table))


def dim_driver(spark: SparkSession, root: str, as_of=None, folder: str | None = None) -> DataFrame:
    return _dimension_job(spark, root, "dim_driver", as_of, folder)


def dim_passenger(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _dimension_job(spark, root, "dim_passenger", None, folder)


def dim_location(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _dimension_job(spark, root, "dim_location", None, folder)


def dim_payment_method(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _dimension_job(spark, root, "dim_payment_method", None, folder)


def dim_promo_code(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _dimension_job(spark, root, "dim_promo_code", None, folder)


def incremental_trip_extract(spark: SparkSession, root: str, mark=None) -> DataFrame:
    return extract_after(read_table(spark, root, "trips"), read_table(spark, root, "trip_cancellations"), mark)


def _loaded_warehouse(spark, root, as_of=None, folder=None) -> Warehouse:
    wh = _fresh_warehouse(spark, folder)
    run_etl(spark, root, wh, as_of)
    return wh


def fact_trips_load(spark: SparkSession, root: str, as_of=None, folder: str | None = None) -> DataFrame:
    return read_fact(spark, _loaded_warehouse(spark, root, as_of, folder))


def fact_rejects(spark: SparkSession, root: str, as_of=None, folder: str | None = None) -> DataFrame:
    wh = _loaded_warehouse(spark, root, as_of, folder)
    return read_rejects(spark, wh)


def warehouse_etl(spark: SparkSession, root: str, as_of=None, folder: str | None = None) -> DataFrame:
    return run_etl(spark, root, _fresh_warehouse(spark, folder), as_of)


def measure_summary(fact: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    d = dates.select("date_key", "year", "month")
    loc = locations.select(F.col("location_key").alias("pickup_location_key"), "region")
    joined = fact.join(F.broadcast(d), "date_key").join(loc, "pickup_location_key")
    return joined.groupBy("year", "month", "region").agg(
        F.sum("trip_count").cast("bigint").alias("trips"),
        F.sum("fare_amount").cast("decimal(20,2)").alias("total_fare"),
        F.sum("tip_amount").cast("decimal(20,2)").alias("total_tip"),
        F.sum("discount_amount").cast("decimal(20,2)").alias("total_discount"),
        F.sum("distance_km").cast("decimal(20,2)").alias("total_distance_km"),
        rounded_ratio(F.sum("driver_rating"), F.count("driver_rating"), 2, "decimal(4,2)").alias("avg_driver_rating"),
        rounded_ratio(F.sum("surge_multiplier"), F.count("surge_multiplier"), 2, "decimal(6,2)").alias("avg_surge"),
    )


def fact_measure_summary(spark: SparkSession, root: str, as_of=None, folder: str | None = None) -> DataFrame:
    wh = _loaded_warehouse(spark, root, as_of, folder)
    return measure_summary(read_fact(spark, wh), spark.read.parquet(wh.path("dim_date")), spark.read.parquet(wh.path("dim_location")))


# ------------------------------------------------------------ reference SQL

INCREMENTAL_TRIP_EXTRACT_SQL = """
SELECT t.* EXCLUDE (vehicle_id), c.cancelled_by FROM trips t LEFT JOIN trip_cancellations c USING (trip_id)
"""

_REJECT_CASE = f"""
CASE WHEN CAST(t.requested_at AS DATE) NOT BETWEEN DATE '{DIM_DATE_START}' AND DATE '{DIM_DATE_END}' OR t.requested_at IS NULL THEN 'date'
     WHEN NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driver_id = t.driver_id) THEN 'driver'
     WHEN NOT EXISTS (SELECT 1 FROM passengers p WHERE p.passenger_id = t.passenger_id) THEN 'passenger'
     WHEN NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = t.pickup_location_id) THEN 'pickup_location'
     WHEN NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = t.dropoff_location_id) THEN 'dropoff_location'
     WHEN t.payment_method_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_methods m WHERE m.payment_method_id = t.payment_method_id) THEN 'payment_method'
     WHEN t.promo_code_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM promo_codes c WHERE c.promo_code_id = t.promo_code_id) THEN 'promo_code'
END"""

FACT_REJECTS_SQL = f"SELECT trip_id, reason FROM (SELECT t.trip_id, {_REJECT_CASE} AS reason FROM trips t) WHERE reason IS NOT NULL"

WAREHOUSE_ETL_SQL = f"""
SELECT 'dim_driver' AS table_name, count(DISTINCT driver_id) AS inserted, 0 AS skipped FROM drivers
UNION ALL SELECT 'dim_passenger', count(DISTINCT passenger_id), 0 FROM passengers
UNION ALL SELECT 'dim_location', count(DISTINCT location_id), 0 FROM locations
UNION ALL SELECT 'dim_payment_method', count(DISTINCT payment_method_id), 0 FROM payment_methods
UNION ALL SELECT 'dim_promo_code', count(DISTINCT promo_code_id), 0 FROM promo_codes
UNION ALL SELECT 'fact_trips', count(*) FILTER (WHERE reason IS NULL), count(*) FILTER (WHERE reason IS NOT NULL)
FROM (SELECT {_REJECT_CASE} AS reason FROM trips t)
"""

WAREHOUSE_BACKFILL_SQL = f"""
SELECT strftime(requested_at, '%Y-%m') AS month, count(*) AS source_trips,
       count(*) FILTER (WHERE reason IS NULL) AS loaded_trips, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_trips,
       CAST(coalesce(sum(round_even(coalesce(base_fare, 0) * coalesce(surge_multiplier, 0) + coalesce(tip_amount, 0)
                                    - coalesce(discount_amount, 0), 2)) FILTER (WHERE reason IS NULL), 0) AS DECIMAL(20,2)) AS total_fare
FROM (SELECT t.*, {_REJECT_CASE} AS reason FROM trips t) GROUP BY 1
"""

_REGION_CASE = "CASE WHEN country IS NOT NULL AND country <> 'USA' THEN 'International' " + " ".join(
    "WHEN state_province IN (" + ", ".join(f"'{s}'" for s in states) + f") THEN '{name}'"
    for name, states in CENSUS_REGIONS.items()
) + " ELSE 'International' END"

FACT_MEASURE_SUMMARY_SQL = f"""
SELECT CAST(year(t.requested_at) AS SMALLINT) AS year, CAST(month(t.requested_at) AS SMALLINT) AS month, l.region,
       count(*) AS trips,
       CAST(sum(round_even(coalesce(t.base_fare, 0) * coalesce(t.surge_multiplier, 0) + coalesce(t.tip_amount, 0) - coalesce(t.discount_amount, 0), 2)) AS DECIMAL(20,2)) AS total_fare,
       CAST(sum(t.tip_amount) AS DECIMAL(20,2)) AS total_tip,
       CAST(sum(t.discount_amount) AS DECIMAL(20,2)) AS total_discount,
       CAST(sum(t.distance_km) AS DECIMAL(20,2)) AS total_distance_km,
       {rounded_ratio_sql("sum(t.driver_rating)", "count(t.driver_rating)", 1, 2, "DECIMAL(4,2)")} AS avg_driver_rating,
       {rounded_ratio_sql("sum(t.surge_multiplier)", "count(t.surge_multiplier)", 2, 2, "DECIMAL(6,2)")} AS avg_surge
FROM trips t JOIN (SELECT location_id, {_REGION_CASE} AS region FROM locations) l ON l.location_id = t.pickup_location_id
WHERE ({_REJECT_CASE.replace('t.', 't.')}) IS NULL
GROUP BY 1, 2, 3
"""
