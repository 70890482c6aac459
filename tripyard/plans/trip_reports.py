"""Reports over the operational trip store: joins, subqueries, aggregates.

Small fixed lookups (locations, payment methods, promo codes) may be
broadcast; drivers, passengers and trips grow with the business and are
left to adaptive execution, which broadcasts a side only after measuring
it and otherwise shuffles, splitting skewed keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.calendar import day_of_week_sunday0, display_label, elapsed_microseconds, iso_week
from tripyard.functions.calendar import minutes_between, minutes_between_double, quarter_hour_key, truncate_ntz
from tripyard.functions.money import rounded_ratio, trip_fare
from tripyard.plans.sql_text import rounded_ratio_sql
from tripyard.schemas import TRIP_COLUMNS
from tripyard.session import fresh_folder
from tripyard.sources.tables import read_table

# The lookup layout cuts drivers and request times into 2 ** LAYOUT_BITS ranges
# each and deals their cells to LAYOUT_FILES files; raise it with the table.
LAYOUT_BITS = 5
LAYOUT_FILES = 64

OPERATIONAL_TABLES = [
    "drivers",
    "passengers",
    "driver_licenses",
    "vehicles",
    "vehicle_assignments",
    "locations",
    "payment_methods",
    "promo_codes",
    "trips",
    "trip_cancellations",
]


def _t(spark, root, name):
    return read_table(spark, root, name)


# ------------------------------------------------------ anti / semi joins


def drivers_without_trips(spark: SparkSession, root: str) -> DataFrame:
    drivers, trips = _t(spark, root, "drivers"), _t(spark, root, "trips")
    return drivers.join(trips.select("driver_id").distinct(), "driver_id", "left_anti").select("driver_id", "name", "status")


def unused_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    methods, trips = _t(spark, root, "payment_methods"), _t(spark, root, "trips")
    return methods.join(trips.select("payment_method_id").distinct(), "payment_method_id", "left_anti").select(
        "payment_method_id", "name", "is_active"
    )


def idle(vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    used = trips.select("vehicle_id").where(F.col("vehicle_id").isNotNull()).distinct()
    return vehicles.join(used, "vehicle_id", "left_anti").select("vehicle_id", "plate_number")


def idle_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles no trip used; trips without a vehicle are ignored."""
    return idle(_t(spark, root, "vehicles"), _t(spark, root, "trips"))


def idle_not_in(vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    """``vehicle_id NOT IN (SELECT vehicle_id FROM trips)`` in three-valued logic.

    Spark plans a literal NOT IN as a null-aware anti join, which must
    broadcast the whole trips side. The same answer comes from two scalar
    facts (are there trips, does any lack a vehicle) and an ordinary
    anti join that adaptive execution can run as a shuffle join."""
    facts = trips.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("vehicle_id").isNull()).alias("nulls"))
    n_trips = facts.select("n").scalar()
    n_nulls = facts.select("nulls").scalar()
    kept = idle(vehicles.where(F.col("vehicle_id").isNotNull()), trips).where(n_nulls == 0)
    null_ids = vehicles.where(F.col("vehicle_id").isNull() & (n_trips == 0)).select("vehicle_id", "plate_number")
    return kept.unionByName(null_ids)


def idle_vehicles_not_in(spark: SparkSession, root: str) -> DataFrame:
    return idle_not_in(_t(spark, root, "vehicles"), _t(spark, root, "trips"))


def passengers_with_trips(spark: SparkSession, root: str) -> DataFrame:
    passengers, trips = _t(spark, root, "passengers"), _t(spark, root, "trips")
    return passengers.join(trips.select("passenger_id").distinct(), "passenger_id", "left_semi").select(
        "passenger_id", "name", "status"
    )


# ---------------------------------------------------------- outer joins


def big_fare_trips(drivers: DataFrame, trips: DataFrame, threshold=100) -> DataFrame:
    """Every driver with each trip above the fare, or once without a trip.

    The drivers without one are added by an anti join on distinct keys: an
    inner join lets Spark split a driver with very many trips, which a left
    join does not."""
    big = trips.where(F.col("base_fare") > F.lit(threshold)).select("driver_id", "trip_id", "base_fare")
    found = drivers.join(big, "driver_id").select("driver_id", "name", "trip_id", "base_fare")
    others = drivers.join(big.select("driver_id").distinct(), "driver_id", "left_anti").select("driver_id", "name")
    return found.unionByName(others, allowMissingColumns=True)


def driver_big_fare_trips(spark: SparkSession, root: str, threshold=100) -> DataFrame:
    return big_fare_trips(_t(spark, root, "drivers"), _t(spark, root, "trips"), threshold)


def driver_vehicle_full_join(spark: SparkSession, root: str) -> DataFrame:
    drivers = _t(spark, root, "drivers").select("driver_id", "name")
    open_ = (
        _t(spark, root, "vehicle_assignments")
        .where(F.col("unassigned_at").isNull())
        .select("assignment_id", "vehicle_id", F.col("driver_id").alias("assignment_driver_id"))
    )
    return drivers.join(open_, drivers["driver_id"] == open_["assignment_driver_id"], "full").select(
        "driver_id", "name", "assignment_id", "vehicle_id", "assignment_driver_id"
    )


def child_totals(drivers: DataFrame, trips: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate each child table on its own, then join: no fan-out."""
    t = trips.groupBy("driver_id").agg(F.count(F.lit(1)).alias("trips"), F.sum("base_fare").alias("_fare"))
    a = assignments.groupBy("driver_id").agg(F.count(F.lit(1)).alias("assignments"))
    return (
        drivers.select("driver_id")
        .join(t, "driver_id", "left")
        .join(a, "driver_id", "left")
        .select(
            "driver_id",
            F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
            F.coalesce("assignments", F.lit(0)).cast("bigint").alias("assignments"),
            F.coalesce("_fare", F.lit(0)).cast("decimal(20,2)").alias("total_base_fare"),
        )
    )


def driver_child_totals(spark: SparkSession, root: str) -> DataFrame:
    return child_totals(_t(spark, root, "drivers"), _t(spark, root, "trips"), _t(spark, root, "vehicle_assignments"))


def driver_distinct_passengers(spark: SparkSession, root: str) -> DataFrame:
    return (
        _t(spark, root, "trips")
        .groupBy("driver_id")
        .agg(
            F.count_distinct("passenger_id").alias("passengers"),
            F.count_distinct("pickup_location_id").alias("pickup_locations"),
        )
    )


# ------------------------------------------------------------ scorecards


def scorecard(drivers: DataFrame, trips: DataFrame) -> DataFrame:
    per_driver = trips.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("status") == "completed").alias("_completed"),
        F.count_if(F.col("status") == "cancelled").alias("_cancelled"),
        F.sum("driver_rating").alias("_rating_sum"),
        F.count("driver_rating").alias("_rating_n"),
    )
    joined = drivers.select("driver_id", F.col("name").alias("driver_name")).join(per_driver, "driver_id", "left")
    total = F.coalesce("_total", F.lit(0)).cast("bigint")
    cancelled = F.coalesce("_cancelled", F.lit(0)).cast("bigint")
    return joined.select(
        "driver_id",
        "driver_name",
        total.alias("total_trips"),
        F.coalesce("_completed", F.lit(0)).cast("bigint").alias("completed_trips"),
        cancelled.alias("cancelled_trips"),
        rounded_ratio(cancelled * 100, total, 2, "decimal(5,2)").alias("cancellation_rate"),
        rounded_ratio("_rating_sum", "_rating_n", 2, "decimal(3,2)").alias("avg_rating"),
    )


def driver_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per-driver trip counts by outcome, cancellation rate and mean rating."""
    return scorecard(_t(spark, root, "drivers"), _t(spark, root, "trips"))


def high_cancellation(card: DataFrame, threshold=20) -> DataFrame:
    return card.where(F.col("cancellation_rate") > F.lit(threshold)).select(
        "driver_id", "driver_name", "total_trips", "cancelled_trips", "cancellation_rate"
    )


def high_cancellation_drivers(spark: SparkSession, root: str, threshold=20) -> DataFrame:
    return high_cancellation(driver_scorecard(spark, root), threshold)


# ------------------------------------------------------------ trip views


def trip_log(trips, drivers, passengers, locations) -> DataFrame:
    """Completed trips with names and both cities. Spark broadcasts a lookup
    where its size allows and splits busy keys otherwise."""
    t = trips.where(F.col("status") == "completed")
    d = drivers.select("driver_id", F.col("name").alias("driver_name"))
    p = passengers.select("passenger_id", F.col("name").alias("passenger_name"))
    pick = locations.select(F.col("location_id").alias("pickup_location_id"), F.col("city_name").alias("pickup_city"))
    drop = locations.select(F.col("location_id").alias("dropoff_location_id"), F.col("city_name").alias("dropoff_city"))
    return (
        t.join(d, "driver_id")
        .join(p, "passenger_id")
        .join(pick, "pickup_location_id")
        .join(drop, "dropoff_location_id")
        .select(
            "trip_id",
            "driver_name",
            "passenger_name",
            "pickup_city",
            "dropoff_city",
            trip_fare().alias("fare_amount"),
            "requested_at",
        )
    )


def completed_trip_log(spark: SparkSession, root: str) -> DataFrame:
    return trip_log(*(_t(spark, root, n) for n in ("trips", "drivers", "passengers", "locations")))


def enriched(trips: DataFrame, cancellations: DataFrame) -> DataFrame:
    c = cancellations.select("trip_id", "cancelled_at", "cancelled_by", "cancellation_reason")
    return trips.join(c, "trip_id", "left").select(
        *TRIP_COLUMNS,
        trip_fare().alias("fare_amount"),
        minutes_between_double("requested_at", "completed_at").alias("duration_minutes"),
        "cancelled_at",
        "cancelled_by",
        "cancellation_reason",
    )


def trips_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The standard trip view: fare, unrounded duration, cancellation detail."""
    return enriched(_t(spark, root, "trips"), _t(spark, root, "trip_cancellations"))


def promo_usage(spark: SparkSession, root: str) -> DataFrame:
    """Each promo code with its trip count; counted first, then joined."""
    codes, trips = _t(spark, root, "promo_codes"), _t(spark, root, "trips")
    used = trips.where(F.col("promo_code_id").isNotNull()).groupBy("promo_code_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return codes.join(used, "promo_code_id", "left").select(
        *codes.columns, F.coalesce("_n", F.lit(0)).cast("bigint").alias("times_used")
    )


def discount_check(trips: DataFrame, codes: DataFrame) -> DataFrame:
    c = codes.select("promo_code_id", "discount_type", "discount_value")
    base = F.col("base_fare")
    raw = (
        F.when(F.col("discount_type") == "percent", base * F.col("discount_value") / F.lit(100))
        .when(F.col("discount_type") == "flat", F.col("discount_value"))
    )
    # least() skips NULL, so an unknown discount type is kept out of it.
    expected = F.when(raw.isNotNull(), F.round(F.least(raw, base), 2)).cast("decimal(10,2)")
    return (
        trips.join(c, "promo_code_id")
        .withColumn("expected_discount", expected)
        .select(
            "trip_id",
            "promo_code_id",
            "base_fare",
            "discount_amount",
            "expected_discount",
            F.coalesce(F.col("discount_amount") == F.col("expected_discount"), F.lit(False)).alias("matches"),
        )
    )


def promo_discount_check(spark: SparkSession, root: str) -> DataFrame:
    """Recompute promo discounts (capped at the base fare) and flag mismatches."""
    return discount_check(_t(spark, root, "trips"), _t(spark, root, "promo_codes"))


GRAINS = {"day": "day", "week": "week", "month": "month", "hour": "hour"}


def over_time(trips: DataFrame, grain: str = "day") -> DataFrame:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    micros = F.when(F.col("completed_at").isNotNull(), elapsed_microseconds("requested_at", "completed_at"))
    agg = trips.groupBy(truncate_ntz(GRAINS[grain], "requested_at").alias("period_start")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("status") == "completed").alias("completed_trips"),
        F.sum(micros.cast("decimal(20,0)")).cast("decimal(24,0)").alias("_micros"),
        F.count(micros).alias("_timed"),
    )
    return agg.select(
        "period_start",
        "trips",
        "completed_trips",
        rounded_ratio("_micros", F.col("_timed") * 60000000, 2, "decimal(12,2)").alias("avg_duration_minutes"),
    )


def trips_over_time(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    return over_time(_t(spark, root, "trips"), grain)


def time_attributes(trips: DataFrame) -> DataFrame:
    ts = F.col("requested_at")
    return trips.select(
        "trip_id",
        F.hour(ts).cast("int").alias("hour"),
        day_of_week_sunday0(ts).alias("day_of_week"),
        iso_week(ts).alias("iso_week"),
        quarter_hour_key(ts).alias("time_key"),
        display_label(ts).alias("label"),
        minutes_between("requested_at", "completed_at", 1, "decimal(10,1)").alias("duration_minutes"),
    )


def trip_time_attributes(spark: SparkSession, root: str) -> DataFrame:
    return time_attributes(_t(spark, root, "trips"))


# ------------------------------------------------------ parameter lookups

TRIPS_FOR_DRIVER_QUERY = """
SELECT trip_id, status, requested_at, base_fare
FROM {trips}
WHERE driver_id = :driver_id AND (:status IS NULL OR status = :status)
"""


def for_driver(spark: SparkSession, trips: DataFrame, driver_id, status=None) -> DataFrame:
    """Bound parameters, never spliced text: a non-integer driver id is
    rejected before any query runs."""
    if isinstance(driver_id, bool) or not isinstance(driver_id, int):
        raise TypeError(f"driver_id must be an integer, got {driver_id!r}")
    if status is not None and not isinstance(status, str):
        raise TypeError("status must be text or None")
    args = {"driver_id": driver_id, "status": status}
    return spark.sql(TRIPS_FOR_DRIVER_QUERY, args=args, trips=trips)


def trips_for_driver(spark: SparkSession, root: str, driver_id=7, status=None) -> DataFrame:
    return for_driver(spark, _t(spark, root, "trips"), driver_id, status)


def _interleaved(*places: Column) -> Column:
    """Position on a Z-shaped curve: the bits of whole numbers below
    ``2 ** LAYOUT_BITS``, taken in turn, the highest first."""
    bits = [F.shiftright(place, bit).bitwiseAND(1) for bit in reversed(range(LAYOUT_BITS)) for place in places]
    return reduce(lambda out, bit: F.shiftleft(out, 1).bitwiseOR(bit), bits)


def _equal_shares(trips: DataFrame, column: Column) -> Column:
    """Which of ``2 ** LAYOUT_BITS`` ranges with about as many trips each holds
    a value. The limits are approximate, which only makes ranges uneven."""
    shares = [i / 2**LAYOUT_BITS for i in range(1, 2**LAYOUT_BITS)]
    limits = trips.agg(F.percentile_approx(column, shares, 1000)).first()[0] or []
    return F.size(F.filter(F.array(*map(F.lit, limits)), lambda limit: limit < column)) if limits else F.lit(0)


def write_lookup_layout(trips: DataFrame, path: str, files: int = LAYOUT_FILES) -> None:
    """Store trips partitioned by status in about ``files`` files, each sorted
    by driver and request time. Files follow a Z-shaped curve over driver and
    time, so each covers a small range of both: a lookup by status prunes
    folders, and one by driver, by time or by both reads few files and skips
    the others by their statistics. A hot driver is spread over times."""
    driver, time = F.coalesce("driver_id", F.lit(-1)), F.coalesce(F.unix_seconds(F.col("requested_at").cast("timestamp")), F.lit(0))
    (
        trips.repartitionByRange(files, "status", _interleaved(_equal_shares(trips, time), _equal_shares(trips, driver)))
        .sortWithinPartitions("driver_id", "requested_at")
        .write.mode("errorifexists")
        .partitionBy("status")
        .parquet(path)
    )


def lookup(layout: DataFrame, driver_id=None, status=None, time_from=None, time_to=None) -> DataFrame:
    out = layout
    if status is not None:
        out = out.where(F.col("status") == status)
    if driver_id is not None:
        out = out.where(F.col("driver_id") == F.lit(driver_id).cast("bigint"))
    if time_from is not None:
        out = out.where(F.col("requested_at") >= F.lit(time_from).cast("timestamp_ntz"))
    if time_to is not None:
        out = out.where(F.col("requested_at") < F.lit(time_to).cast("timestamp_ntz"))
    return out.select("trip_id", "driver_id", "status", "requested_at", "base_fare")


def trip_layout_for_lookups(
    spark: SparkSession, root: str, driver_id=7, status="completed", time_from=None, time_to=None, path=None
) -> DataFrame:
    path = path or fresh_folder(spark, "trips_by_status")
    write_lookup_layout(_t(spark, root, "trips"), path)
    return lookup(spark.read.parquet(path), driver_id, status, time_from, time_to)


def row_counts(spark: SparkSession, root: str, tables=OPERATIONAL_TABLES) -> DataFrame:
    parts = [_t(spark, root, n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each operational table, as a post-load report."""
    return row_counts(spark, root)


# ------------------------------------------------------------ reference SQL

FARE_SQL = "round(base_fare * surge_multiplier + tip_amount - discount_amount, 2)"

DRIVERS_WITHOUT_TRIPS_SQL = """
SELECT d.driver_id, d.name, d.status FROM drivers d
WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.driver_id = d.driver_id)
"""

UNUSED_PAYMENT_METHODS_SQL = """
SELECT p.payment_method_id, p.name, p.is_active FROM payment_methods p
WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.payment_method_id = p.payment_method_id)
"""

IDLE_VEHICLES_SQL = """
SELECT v.vehicle_id, v.plate_number FROM vehicles v
WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.vehicle_id = v.vehicle_id)
"""

IDLE_VEHICLES_NOT_IN_SQL = """
SELECT vehicle_id, plate_number FROM vehicles WHERE vehicle_id NOT IN (SELECT vehicle_id FROM trips)
"""

PASSENGERS_WITH_TRIPS_SQL = """
SELECT passenger_id, name, status FROM passengers p
WHERE EXISTS (SELECT 1 FROM trips t WHERE t.passenger_id = p.passenger_id)
"""

DRIVER_BIG_FARE_TRIPS_SQL = """
SELECT d.driver_id, d.name, t.trip_id, t.base_fare
FROM drivers d LEFT JOIN trips t ON t.driver_id = d.driver_id AND t.base_fare > 100
"""

DRIVER_VEHICLE_FULL_JOIN_SQL = """
SELECT d.driver_id, d.name, a.assignment_id, a.vehicle_id, a.driver_id AS assignment_driver_id
FROM drivers d FULL JOIN (SELECT * FROM vehicle_assignments WHERE unassigned_at IS NULL) a
ON d.driver_id = a.driver_id
"""

DRIVER_CHILD_TOTALS_SQL = """
SELECT d.driver_id, coalesce(t.n, 0) AS trips, coalesce(a.n, 0) AS assignments,
       CAST(coalesce(t.fare, 0) AS DECIMAL(20,2)) AS total_base_fare
FROM drivers d
LEFT JOIN (SELECT driver_id, count(*) AS n, sum(base_fare) AS fare FROM trips GROUP BY 1) t USING (driver_id)
LEFT JOIN (SELECT driver_id, count(*) AS n FROM vehicle_assignments GROUP BY 1) a USING (driver_id)
"""

DRIVER_DISTINCT_PASSENGERS_SQL = """
SELECT driver_id, count(DISTINCT passenger_id) AS passengers, count(DISTINCT pickup_location_id) AS pickup_locations
FROM trips GROUP BY driver_id
"""

DRIVER_SCORECARD_SQL = f"""
SELECT d.driver_id, d.name AS driver_name,
       coalesce(s.total, 0) AS total_trips, coalesce(s.completed, 0) AS completed_trips,
       coalesce(s.cancelled, 0) AS cancelled_trips,
       {rounded_ratio_sql("s.cancelled * 100", "s.total", 0, 2, "DECIMAL(5,2)")} AS cancellation_rate,
       {rounded_ratio_sql("s.rating_sum", "s.rating_n", 1, 2, "DECIMAL(3,2)")} AS avg_rating
FROM drivers d LEFT JOIN (
  SELECT driver_id, count(*) AS total,
         count(*) FILTER (WHERE status = 'completed') AS completed,
         count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
         sum(driver_rating) AS rating_sum, count(driver_rating) AS rating_n
  FROM trips GROUP BY driver_id) s USING (driver_id)
"""

HIGH_CANCELLATION_DRIVERS_SQL = f"""
SELECT driver_id, driver_name, total_trips, cancelled_trips, cancellation_rate
FROM ({DRIVER_SCORECARD_SQL}) WHERE cancellation_rate > 20
"""

COMPLETED_TRIP_LOG_SQL = f"""
SELECT t.trip_id, d.name AS driver_name, p.name AS passenger_name, pl.city_name AS pickup_city,
       dl.city_name AS dropoff_city, CAST({FARE_SQL} AS DECIMAL(10,2)) AS fare_amount, t.requested_at
FROM trips t
JOIN drivers d ON d.driver_id = t.driver_id
JOIN passengers p ON p.passenger_id = t.passenger_id
JOIN locations pl ON pl.location_id = t.pickup_location_id
JOIN locations dl ON dl.location_id = t.dropoff_location_id
WHERE t.status = 'completed'
"""

TRIPS_ENRICHED_SQL = f"""
SELECT t.*, CAST({FARE_SQL} AS DECIMAL(10,2)) AS fare_amount,
       CASE WHEN t.completed_at IS NOT NULL THEN epoch_us(t.completed_at) - epoch_us(t.requested_at) END / 60000000.0 AS duration_minutes,
       c.cancelled_at, c.cancelled_by, c.cancellation_reason
FROM trips t LEFT JOIN trip_cancellations c USING (trip_id)
"""

PROMO_USAGE_SQL = """
SELECT p.*, coalesce(u.n, 0) AS times_used FROM promo_codes p
LEFT JOIN (SELECT promo_code_id, count(*) AS n FROM trips GROUP BY 1) u USING (promo_code_id)
"""

PROMO_DISCOUNT_CHECK_SQL = f"""
SELECT trip_id, promo_code_id, base_fare, discount_amount, expected_discount,
       coalesce(discount_amount = expected_discount, false) AS matches
FROM (
  SELECT t.trip_id, t.promo_code_id, t.base_fare, t.discount_amount,
         CAST(least(CASE p.discount_type
                      WHEN 'percent' THEN {rounded_ratio_sql("t.base_fare * p.discount_value", "100", 4, 2, "DECIMAL(12,2)")}
                      WHEN 'flat' THEN round(p.discount_value, 2) END, t.base_fare) AS DECIMAL(10,2)) AS expected_discount
  FROM trips t JOIN promo_codes p USING (promo_code_id)
)
"""

TRIPS_OVER_TIME_SQL = f"""
SELECT date_trunc('day', requested_at) AS period_start, count(*) AS trips,
       count(*) FILTER (WHERE status = 'completed') AS completed_trips,
       {rounded_ratio_sql("sum(CASE WHEN completed_at IS NOT NULL THEN epoch_us(completed_at) - epoch_us(requested_at) END)",
                          "count(completed_at) * 60000000", 0, 2, "DECIMAL(12,2)")} AS avg_duration_minutes
FROM trips GROUP BY 1
"""

TRIP_TIME_ATTRIBUTES_SQL = f"""
SELECT trip_id, CAST(hour(requested_at) AS INTEGER) AS hour, CAST(dayofweek(requested_at) AS INTEGER) AS day_of_week,
       CAST(weekofyear(requested_at) AS INTEGER) AS iso_week,
       CAST(hour(requested_at) * 100 + (minute(requested_at) // 15) * 15 AS INTEGER) AS time_key,
       strftime(requested_at, '%b %d, %Y %I:%M %p') AS label,
       {rounded_ratio_sql("epoch_us(completed_at) - epoch_us(requested_at)", "60000000", 0, 1, "DECIMAL(10,1)")} AS duration_minutes
FROM trips
"""

TRIPS_FOR_DRIVER_SQL = "SELECT trip_id, status, requested_at, base_fare FROM trips WHERE driver_id = 7"

TRIP_LAYOUT_FOR_LOOKUPS_SQL = """
SELECT trip_id, driver_id, status, requested_at, base_fare FROM trips WHERE driver_id = 7 AND status = 'completed'
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in OPERATIONAL_TABLES
)


# ------------------------------------------------------- calendar reports


def trip_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day from the first to the last trip request, with its
    trip count, days without trips included (0). The day series is
    generated from the two extreme dates, then left-joined to the daily
    counts, which are a partial aggregate."""
    from tripyard.plans.calendar_dims import days

    trips = _t(spark, root, "trips")
    per_day = trips.groupBy(F.to_date("requested_at").alias("full_date")).agg(F.count(F.lit(1)).alias("trips"))
    bounds = trips.agg(F.min(F.to_date("requested_at")).alias("lo"), F.max(F.to_date("requested_at")).alias("hi")).collect()[0]
    if bounds.lo is None:
        return spark.createDataFrame([], "date_key int, full_date date, day_of_week int, trips bigint")
    series = days(spark, bounds.lo.isoformat(), F.lit(bounds.hi.isoformat()).cast("date"))
    return series.join(per_day, "full_date", "left").select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_key"),
        "full_date",
        day_of_week_sunday0("full_date").alias("day_of_week"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
    )


def trips_by_quarter_hour(spark: SparkSession, root: str) -> DataFrame:
    """Trip counts for each of the 96 quarter hours of the time dimension,
    with its time of day and rush-hour flag; quarters without trips show 0."""
    from tripyard.plans.calendar_dims import dim_time

    counts = _t(spark, root, "trips").groupBy(quarter_hour_key("requested_at").alias("time_key")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    return dim_time(spark).join(counts, "time_key", "left").select(
        "time_key", "time_label", "time_of_day", "is_rush_hour", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")
    )


def payment_method_usage(spark: SparkSession, root: str) -> DataFrame:
    """Trips per payment method with every method kept: the trip counts
    RIGHT JOIN the methods, so unused methods show 0."""
    counts = (
        _t(spark, root, "trips")
        .where(F.col("payment_method_id").isNotNull())
        .groupBy("payment_method_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    methods = _t(spark, root, "payment_methods").select("payment_method_id", "name", "is_active")
    joined = counts.join(methods, "payment_method_id", "right")
    return joined.select("payment_method_id", "name", "is_active", F.coalesce("_n", F.lit(0)).cast("bigint").alias("trips"))


def trips_in_time_range(spark: SparkSession, root: str, start: str = "2025-01-01", end: str = "2025-02-01") -> DataFrame:
    """Trips requested in the half-open range [start, end); the bounds are
    plain comparisons, so they reach the Parquet scan as pushed filters."""
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    t = _t(spark, root, "trips")
    return t.where((F.col("requested_at") >= lo) & (F.col("requested_at") < hi)).select(
        "trip_id", "driver_id", "status", "requested_at", "base_fare"
    )


TRIP_CALENDAR_SQL = """
WITH d AS (SELECT CAST(requested_at AS DATE) AS full_date, count(*) AS n FROM trips GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series((SELECT min(full_date) FROM d), (SELECT max(full_date) FROM d), INTERVAL 1 DAY)) AS DATE) AS full_date)
SELECT CAST(strftime(s.full_date, '%Y%m%d') AS INTEGER) AS date_key, s.full_date,
       CAST(dayofweek(s.full_date) AS INTEGER) AS day_of_week, coalesce(d.n, 0) AS trips
FROM s LEFT JOIN d USING (full_date)
"""

TRIPS_BY_QUARTER_HOUR_SQL = """
WITH q AS (SELECT range AS q FROM range(96)),
t AS (SELECT CAST(q // 4 AS INTEGER) AS h, CAST((q % 4) * 15 AS INTEGER) AS m FROM q),
c AS (SELECT CAST(hour(requested_at) * 100 + (minute(requested_at) // 15) * 15 AS INTEGER) AS time_key, count(*) AS n FROM trips GROUP BY 1)
SELECT CAST(h * 100 + m AS INTEGER) AS time_key, lpad(CAST(h AS VARCHAR), 2, '0') || ':' || lpad(CAST(m AS VARCHAR), 2, '0') AS time_label,
       CASE WHEN h BETWEEN 6 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN h BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_of_day,
       (h BETWEEN 7 AND 8) OR (h BETWEEN 17 AND 19) AS is_rush_hour, coalesce(c.n, 0) AS trips
FROM t LEFT JOIN c ON c.time_key = h * 100 + m
"""

PAYMENT_METHOD_USAGE_SQL = """
SELECT p.payment_method_id, p.name, p.is_active, count(t.trip_id) AS trips
FROM trips t RIGHT JOIN payment_methods p ON t.payment_method_id = p.payment_method_id
GROUP BY p.payment_method_id, p.name, p.is_active
"""

TRIPS_IN_TIME_RANGE_SQL = """
SELECT trip_id, driver_id, status, requested_at, base_fare FROM trips
WHERE requested_at >= TIMESTAMP '2025-01-01' AND requested_at < TIMESTAMP '2025-02-01'
"""
