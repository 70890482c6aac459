"""Reports over the flat rides table.

Transforms take the raw ``rides`` rows (as stored, repeats included) or the
loaded rides (``ride_rules.loaded_rides``); job functions take a Spark
session and the folder holding the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.money import exact_mean, rounded_ratio
from tripyard.functions.text import clean_name
from tripyard.operators.rules import Rule, violations
from tripyard.operators.storage import write_and_read
from tripyard.plans.ride_rules import loaded_rides, rule_violations, with_loaded_rides
from tripyard.plans.sql_text import rounded_mean_sql
from tripyard.schemas import RIDE_COLUMNS
from tripyard.session import fresh_folder
from tripyard.sources.tables import read_table

# Payment methods allowed by the added payment rule, compared exactly.
ALLOWED_PAYMENT_METHODS = ["cash", "esewa", "khalti", "card", "wallet"]


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rides")


def _loaded(spark: SparkSession, root: str) -> DataFrame:
    return loaded_rides(_raw(spark, root))


# ---------------------------------------------------------------- raw rows


def ride_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every broken declared rule of every raw ride row."""
    return rule_violations(_raw(spark, root))


def key_duplicates(rides: DataFrame) -> DataFrame:
    """Ride ids on two or more rows: copies, distinct files, and whether all
    copies agree on every column but source_file (NULL equals NULL)."""
    body = F.struct(*[F.col(c) for c in RIDE_COLUMNS if c != "ride_id"])
    return (
        rides.groupBy("ride_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min(body).alias("_lo"),
            F.max(body).alias("_hi"),
        )
        .where(F.col("copies") > 1)
        .select("ride_id", "copies", "files", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def ride_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return key_duplicates(_raw(spark, root))


def payment_violations(rides: DataFrame, allowed=ALLOWED_PAYMENT_METHODS) -> DataFrame:
    rule = Rule("payment_method_check", F.col("payment_method").isin(list(allowed)))
    return violations(rides, ["ride_id", "source_file", "payment_method"], [rule]).drop("rule")


def payment_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored rides that a five-method payment rule would reject."""
    return payment_violations(_raw(spark, root))


def clean_names(rides: DataFrame, column: str = "driver_name") -> DataFrame:
    raw = rides.where(F.col(column).isNotNull()).select(F.col(column).alias("raw_name")).distinct()
    return raw.select("raw_name", clean_name("raw_name").alias("clean_name"))


def clean_driver_names(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw driver name beside its cleaned form."""
    return clean_names(_raw(spark, root))


def folded_payment_methods(rides: DataFrame) -> DataFrame:
    return rides.groupBy(F.lower("payment_method").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("rides")
    )


def payment_methods_folded(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lower-cased payment methods with their ride counts."""
    return folded_payment_methods(_raw(spark, root))


def payment_reconciliation(rides: DataFrame) -> DataFrame:
    pm = F.col("payment_method")
    return rides.agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.count_if(pm == "cash").alias("cash_rides"),
        F.count_if(pm.isNotNull() & (pm != "cash")).alias("non_cash_rides"),
        F.count_if(pm.isNull()).alias("unrecorded_rides"),
    )


def ride_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Cash, non-cash and unrecorded ride counts, which sum to the total."""
    return payment_reconciliation(_raw(spark, root))


# ------------------------------------------------------------ loaded rides


def after_date(loaded: DataFrame, d: str) -> DataFrame:
    """Rides whose calendar day of request is strictly after ``d``.

    Written as a half-open time bound so the filter reaches the scan."""
    bound = F.date_add(F.lit(d).cast("date"), 1).cast("timestamp_ntz")
    return loaded.where(F.col("requested_at") >= bound).select("ride_id", "requested_at")


def rides_after_date(spark: SparkSession, root: str, d: str = "2026-12-31") -> DataFrame:
    """Rides requested after day ``d`` (default: after the 2024-2026 calendar)."""
    return after_date(_loaded(spark, root), d)


def fare_summary(loaded: DataFrame) -> DataFrame:
    fare = F.col("fare_amount")
    return loaded.agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.sum(fare).cast("decimal(20,2)").alias("total_fare"),
        exact_mean(fare, 2, "decimal(12,2)").alias("avg_fare"),
        F.min(fare).alias("min_fare"),
        F.max(fare).alias("max_fare"),
    )


def ride_fare_summary(spark: SparkSession, root: str) -> DataFrame:
    return fare_summary(_loaded(spark, root))


def not_cash(loaded: DataFrame) -> DataFrame:
    """Rides not paid exactly 'cash'; unrecorded methods are kept."""
    return loaded.where(~F.col("payment_method").eqNullSafe(F.lit("cash"))).select(
        "ride_id", "driver_name", "payment_method"
    )


def not_cash_rides(spark: SparkSession, root: str) -> DataFrame:
    return not_cash(_loaded(spark, root))


def _pickups(loaded):
    return loaded.select(F.col("pickup_city").alias("city"))


def _dropoffs(loaded):
    return loaded.select(F.col("dropoff_city").alias("city"))


def pickup_only(loaded: DataFrame) -> DataFrame:
    return _pickups(loaded).subtract(_dropoffs(loaded))


def pickup_only_cities(spark: SparkSession, root: str) -> DataFrame:
    return pickup_only(_loaded(spark, root))


def both_roles(loaded: DataFrame) -> DataFrame:
    return _pickups(loaded).intersect(_dropoffs(loaded))


def cities_in_both_roles(spark: SparkSession, root: str) -> DataFrame:
    return both_roles(_loaded(spark, root))


def either_role(loaded: DataFrame) -> DataFrame:
    return _pickups(loaded).union(_dropoffs(loaded)).distinct()


def cities_in_either_role(spark: SparkSession, root: str) -> DataFrame:
    return either_role(_loaded(spark, root))


def role_list(loaded: DataFrame) -> DataFrame:
    return loaded.select("ride_id", F.lit("pickup").alias("role"), F.col("pickup_city").alias("city")).unionAll(
        loaded.select("ride_id", F.lit("dropoff").alias("role"), F.col("dropoff_city").alias("city"))
    )


def city_role_list(spark: SparkSession, root: str) -> DataFrame:
    return role_list(_loaded(spark, root))


def routes(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy("pickup_city", "dropoff_city").agg(F.count(F.lit(1)).alias("rides"))


def distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    return routes(_loaded(spark, root))


def coverage(loaded: DataFrame) -> DataFrame:
    return loaded.agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.count("rating").alias("rated_rides"),
        F.count_if(F.col("rating").isNull()).alias("unrated_rides"),
    )


def rating_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage(_loaded(spark, root))


def revenue(loaded: DataFrame) -> DataFrame:
    agg = loaded.groupBy("pickup_city").agg(
        F.count(F.lit(1)).alias("total_rides"), F.sum("fare_amount").cast("decimal(20,2)").alias("total_revenue")
    )
    return agg.select(
        "pickup_city",
        "total_rides",
        "total_revenue",
        rounded_ratio("total_revenue", "total_rides", 2, "decimal(12,2)").alias("avg_fare"),
    ).orderBy(F.col("total_revenue").desc(), F.col("pickup_city").asc())


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per pickup city over rides of every status, highest first."""
    return revenue(_loaded(spark, root))


def outcomes(loaded: DataFrame) -> DataFrame:
    return (
        loaded.groupBy("ride_status")
        .agg(
            F.count(F.lit(1)).alias("ride_count"),
            exact_mean("ride_distance_km", 2, "decimal(8,2)").alias("avg_distance_km"),
        )
        .orderBy(F.col("ride_count").desc(), F.col("ride_status").asc())
    )


def outcomes_by_status(spark: SparkSession, root: str) -> DataFrame:
    return outcomes(_loaded(spark, root))


def loyalty(loaded: DataFrame, n: int = 100) -> DataFrame:
    return (
        loaded.where(F.col("ride_status") == "completed")
        .groupBy("driver_name")
        .agg(F.count(F.lit(1)).alias("completed_rides"))
        .where(F.col("completed_rides") > n)
        .orderBy(F.col("completed_rides").desc(), F.col("driver_name").asc())
    )


def loyalty_drivers(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Drivers (names as stored) with more than ``n`` completed rides."""
    return loyalty(_loaded(spark, root), n)


def above_average(loaded: DataFrame) -> DataFrame:
    """fare > sum / count, tested exactly as fare * count > sum."""
    totals = loaded.agg(F.struct(F.sum("fare_amount").alias("sum"), F.count(F.lit(1)).cast("decimal(20,0)").alias("n"))).scalar()
    return loaded.where(F.col("fare_amount") * totals["n"] > totals["sum"]).select(
        "ride_id", "driver_name", "fare_amount"
    )


def above_average_fare(spark: SparkSession, root: str) -> DataFrame:
    return above_average(_loaded(spark, root))


def max_fare_rides(loaded: DataFrame) -> DataFrame:
    """Rides at their driver's maximum fare, ties kept.

    The maxima are a partial aggregate, so a driver with a tenth of all
    rides is never gathered into one task; the join back is re-planned at
    run time (broadcast when the maxima are small, skew-split otherwise)."""
    maxima = loaded.groupBy("driver_name").agg(F.max("fare_amount").alias("fare_amount"))
    return loaded.join(maxima, ["driver_name", "fare_amount"]).select("driver_name", "ride_id", "fare_amount")


def driver_max_fare_rides(spark: SparkSession, root: str) -> DataFrame:
    return max_fare_rides(_loaded(spark, root))


def fare_range(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy("ride_distance_km").agg(
        F.count(F.lit(1)).alias("rides"), F.min("fare_amount").alias("min_fare"), F.max("fare_amount").alias("max_fare")
    )


def fare_range_by_distance(spark: SparkSession, root: str) -> DataFrame:
    return fare_range(_loaded(spark, root))


def top_k_fares(loaded: DataFrame, k: int = 5) -> DataFrame:
    """The k highest fares, ties by ride_id. The sort is a top-k per task
    followed by a merge of k rows per task."""
    top = loaded.orderBy(F.col("fare_amount").desc(), F.col("ride_id").asc()).limit(k)
    w = Window.orderBy(F.col("fare_amount").desc(), F.col("ride_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank_no"), "ride_id", "driver_name", "passenger_name", "fare_amount"
    )


def top_fares(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return top_k_fares(_loaded(spark, root), k)


def route_rides(loaded: DataFrame, from_city: str | None = None, to_city: str | None = None) -> DataFrame:
    """Completed rides from one city to another (exact texts).

    Without cities, the busiest completed route is checked."""
    completed = loaded.where(F.col("ride_status") == "completed")
    if from_city is not None and to_city is not None:
        picked = completed.where((F.col("pickup_city") == from_city) & (F.col("dropoff_city") == to_city))
    else:
        busiest = (
            routes(completed)
            .orderBy(F.col("rides").desc(), F.col("pickup_city").asc(), F.col("dropoff_city").asc())
            .limit(1)
            .select("pickup_city", "dropoff_city")
        )
        picked = completed.join(F.broadcast(busiest), ["pickup_city", "dropoff_city"])
    return picked.select("ride_id", "driver_name", "passenger_name", "fare_amount")


def completed_route_rides(spark: SparkSession, root: str, from_city: str | None = None, to_city: str | None = None) -> DataFrame:
    return route_rides(_loaded(spark, root), from_city, to_city)


def name_search(loaded: DataFrame, fragment: str) -> DataFrame:
    return loaded.where(F.lower("driver_name").contains(F.lower(F.lit(fragment)))).select(*RIDE_COLUMNS)


def driver_name_search(spark: SparkSession, root: str, fragment: str = "quenthorpe") -> DataFrame:
    """Rides whose driver name contains ``fragment``, ignoring case."""
    return name_search(_loaded(spark, root), fragment)


# ------------------------------------------------------- changes to rides


def delete_below_rating(loaded: DataFrame, r: float) -> DataFrame:
    """Drop rides whose ``rating < r`` is true; unrated rides stay."""
    return loaded.where(~F.coalesce(F.col("rating") < F.lit(r), F.lit(False)))


def delete_low_rated_rides(spark: SparkSession, root: str, r: float = 2.0, target: str | None = None) -> DataFrame:
    """Write the rides without those rated below ``r`` to a new table."""
    target = target or fresh_folder(spark, "rides_without_low_ratings")
    return write_and_read(delete_below_rating(_loaded(spark, root), r), target)


# Phone updates applied in order: (substring of driver_name, rides with a
# larger ride_id only or None for all, phone number).
DEFAULT_PHONE_UPDATES = [
    ("Quenthorpe", None, "987654321"),
    ("Quenthorpe", 1000000005000, "9876543210"),
]


def phone_updates_column(updates) -> F.Column:
    """One CASE expression for an ordered list of updates: the last
    matching update wins, so the list is tested from the end."""
    expr = F.lit(None).cast("string")
    for pattern, min_ride_id, phone in updates:
        cond = F.col("driver_name").contains(pattern)
        if min_ride_id is not None:
            cond = cond & (F.col("ride_id") > F.lit(min_ride_id))
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(phone)).otherwise(expr)
    return expr


def add_phone_column(spark: SparkSession, loaded: DataFrame, updates, folder: str) -> DataFrame:
    snapshot = write_and_read(loaded, f"{folder}/snapshot")
    with_phone = snapshot.withColumn("phone_number", phone_updates_column(updates))
    return write_and_read(with_phone, f"{folder}/with_phone").select("ride_id", "driver_name", "phone_number")


def rides_add_phone_column(spark: SparkSession, root: str, updates=None, folder: str | None = None) -> DataFrame:
    """Snapshot the loaded rides into their own table, add a phone column
    and fill it by driver-name pattern."""
    folder = folder or fresh_folder(spark, "rides_phone_snapshot")
    return add_phone_column(spark, _loaded(spark, root), updates or DEFAULT_PHONE_UPDATES, folder)


# ------------------------------------------------------------ reference SQL

RIDE_KEY_DUPLICATES_SQL = """
SELECT ride_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT (driver_name, passenger_name, pickup_city, dropoff_city, fare_amount, ride_distance_km,
                       ride_status, requested_at, completed_at, rating, payment_method)) = 1 AS identical
FROM rides GROUP BY ride_id HAVING count(*) > 1
"""

PAYMENT_RULE_VIOLATIONS_SQL = """
SELECT ride_id, source_file, payment_method FROM rides
WHERE payment_method NOT IN ('cash', 'esewa', 'khalti', 'card', 'wallet')
"""

PAYMENT_METHODS_FOLDED_SQL = """
SELECT lower(payment_method) AS payment_method, count(*) AS rides FROM rides GROUP BY 1
"""

RIDE_PAYMENT_RECONCILIATION_SQL = """
SELECT count(*) AS total_rides,
       count(*) FILTER (WHERE payment_method = 'cash') AS cash_rides,
       count(*) FILTER (WHERE payment_method <> 'cash') AS non_cash_rides,
       count(*) FILTER (WHERE payment_method IS NULL) AS unrecorded_rides
FROM rides
"""

RIDES_AFTER_DATE_SQL = with_loaded_rides("""
SELECT ride_id, requested_at FROM loaded_rides WHERE CAST(requested_at AS DATE) > DATE '2026-12-31'
""")

# Rounded means use integer cents: half away from zero of a / b for b > 0.
RIDE_FARE_SUMMARY_SQL = with_loaded_rides(f"""
SELECT count(*) AS total_rides, CAST(sum(fare_amount) AS DECIMAL(20,2)) AS total_fare,
       {rounded_mean_sql("fare_amount", 2)} AS avg_fare,
       min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM loaded_rides
""")

NOT_CASH_RIDES_SQL = with_loaded_rides("""
SELECT ride_id, driver_name, payment_method FROM loaded_rides WHERE payment_method IS DISTINCT FROM 'cash'
""")

PICKUP_ONLY_CITIES_SQL = with_loaded_rides("""
SELECT pickup_city AS city FROM loaded_rides EXCEPT SELECT dropoff_city FROM loaded_rides
""")

CITIES_IN_BOTH_ROLES_SQL = with_loaded_rides("""
SELECT pickup_city AS city FROM loaded_rides INTERSECT SELECT dropoff_city FROM loaded_rides
""")

CITIES_IN_EITHER_ROLE_SQL = with_loaded_rides("""
SELECT pickup_city AS city FROM loaded_rides UNION SELECT dropoff_city FROM loaded_rides
""")

CITY_ROLE_LIST_SQL = with_loaded_rides("""
SELECT ride_id, 'pickup' AS role, pickup_city AS city FROM loaded_rides
UNION ALL SELECT ride_id, 'dropoff', dropoff_city FROM loaded_rides
""")

DISTINCT_ROUTES_SQL = with_loaded_rides("""
SELECT pickup_city, dropoff_city, count(*) AS rides FROM loaded_rides GROUP BY 1, 2
""")

RATING_COVERAGE_SQL = with_loaded_rides("""
SELECT count(*) AS total_rides, count(rating) AS rated_rides, count(*) - count(rating) AS unrated_rides
FROM loaded_rides
""")

REVENUE_BY_CITY_SQL = with_loaded_rides(f"""
SELECT pickup_city, count(*) AS total_rides, CAST(sum(fare_amount) AS DECIMAL(20,2)) AS total_revenue,
       {rounded_mean_sql("fare_amount", 2)} AS avg_fare
FROM loaded_rides GROUP BY pickup_city ORDER BY total_revenue DESC, pickup_city
""")

OUTCOMES_BY_STATUS_SQL = with_loaded_rides(f"""
SELECT ride_status, count(*) AS ride_count,
       {rounded_mean_sql("ride_distance_km", 2, 2, "DECIMAL(8,2)")} AS avg_distance_km
FROM loaded_rides GROUP BY ride_status ORDER BY ride_count DESC, ride_status
""")

LOYALTY_DRIVERS_SQL = with_loaded_rides("""
SELECT driver_name, count(*) AS completed_rides FROM loaded_rides WHERE ride_status = 'completed'
GROUP BY driver_name HAVING count(*) > 100 ORDER BY completed_rides DESC, driver_name
""")

ABOVE_AVERAGE_FARE_SQL = with_loaded_rides("""
SELECT ride_id, driver_name, fare_amount FROM loaded_rides
WHERE fare_amount * (SELECT count(*) FROM loaded_rides) > (SELECT sum(fare_amount) FROM loaded_rides)
""")

DRIVER_MAX_FARE_RIDES_SQL = with_loaded_rides("""
SELECT driver_name, ride_id, fare_amount FROM loaded_rides r
WHERE fare_amount = (SELECT max(fare_amount) FROM loaded_rides m WHERE m.driver_name = r.driver_name)
""")

FARE_RANGE_BY_DISTANCE_SQL = with_loaded_rides("""
SELECT ride_distance_km, count(*) AS rides, min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM loaded_rides GROUP BY ride_distance_km
""")

TOP_FARES_SQL = with_loaded_rides("""
SELECT CAST(row_number() OVER (ORDER BY fare_amount DESC, ride_id) AS INTEGER) AS rank_no,
       ride_id, driver_name, passenger_name, fare_amount
FROM loaded_rides ORDER BY fare_amount DESC, ride_id LIMIT 5
""")

COMPLETED_ROUTE_RIDES_SQL = with_loaded_rides("""
, busiest AS (
  SELECT pickup_city, dropoff_city FROM loaded_rides WHERE ride_status = 'completed'
  GROUP BY 1, 2 ORDER BY count(*) DESC, pickup_city, dropoff_city LIMIT 1
)
SELECT r.ride_id, r.driver_name, r.passenger_name, r.fare_amount
FROM loaded_rides r JOIN busiest b ON r.pickup_city = b.pickup_city AND r.dropoff_city = b.dropoff_city
WHERE r.ride_status = 'completed'
""")

DRIVER_NAME_SEARCH_SQL = with_loaded_rides("""
SELECT * FROM loaded_rides WHERE contains(lower(driver_name), 'quenthorpe')
""")

DELETE_LOW_RATED_RIDES_SQL = with_loaded_rides("""
SELECT * FROM loaded_rides WHERE NOT coalesce(rating < 2.0, false)
""")

RIDES_ADD_PHONE_COLUMN_SQL = with_loaded_rides("""
SELECT ride_id, driver_name,
       CASE WHEN contains(driver_name, 'Quenthorpe') AND ride_id > 1000000005000 THEN '9876543210'
            WHEN contains(driver_name, 'Quenthorpe') THEN '987654321' END AS phone_number
FROM loaded_rides
""")


# ------------------------------------------------ name checks before cleaning


def name_collisions(rides: DataFrame, column: str = "driver_name") -> DataFrame:
    """Cleaned names that more than one raw spelling maps to."""
    named = rides.where(F.col(column).isNotNull()).select(clean_name(column).alias("clean_name"), F.col(column).alias("raw"))
    return (
        named.groupBy("clean_name")
        .agg(F.count_distinct("raw").alias("raw_spellings"), F.count(F.lit(1)).alias("rides"))
        .where(F.col("raw_spellings") > 1)
    )


def clean_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Raw driver names that clean to the same name, with how many rides
    carry them: the people a name-keyed lookup will merge."""
    return name_collisions(_raw(spark, root))


def prefix_search(loaded: DataFrame, prefix: str) -> DataFrame:
    """Rides whose driver name starts with ``prefix``, case-sensitive."""
    pattern = prefix.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_") + "%"
    return loaded.where(F.col("driver_name").like(pattern)).select("ride_id", "driver_name", "passenger_name", "fare_amount")


def ride_prefix_search(spark: SparkSession, root: str, prefix: str = "Mar") -> DataFrame:
    return prefix_search(_loaded(spark, root), prefix)


def spacing_problems(rides: DataFrame) -> DataFrame:
    """Raw names holding doubled spaces, tabs or edge spaces, per column."""
    parts = []
    for column in ("driver_name", "passenger_name"):
        bad = F.col(column).rlike(r"\s\s|\t|^\s|\s$")
        parts.append(
            rides.where(bad).groupBy(F.col(column).alias("raw_name")).agg(F.count(F.lit(1)).alias("rides")).select(
                F.lit(column).alias("column_name"), "raw_name", "rides"
            )
        )
    return parts[0].unionByName(parts[1])


def double_space_names(spark: SparkSession, root: str) -> DataFrame:
    return spacing_problems(_raw(spark, root))


RIDE_PREFIX_SEARCH_SQL = with_loaded_rides("""
SELECT ride_id, driver_name, passenger_name, fare_amount FROM loaded_rides WHERE driver_name LIKE 'Mar%'
""")

DOUBLE_SPACE_NAMES_SQL = """
SELECT 'driver_name' AS column_name, driver_name AS raw_name, count(*) AS rides FROM rides
WHERE regexp_matches(driver_name, '\\s\\s|\\t|^\\s|\\s$') GROUP BY driver_name
UNION ALL
SELECT 'passenger_name', passenger_name, count(*) FROM rides
WHERE regexp_matches(passenger_name, '\\s\\s|\\t|^\\s|\\s$') GROUP BY passenger_name
"""
