"""Audits of trips against the records that were valid at request time, and
passenger retention by sign-up month.

Range checks are anti joins on a plain key with the range as a further
condition, so adaptive execution can split the trips of a busy driver over
many tasks; nothing is gathered per driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.money import rounded_ratio
from tripyard.operators.sequences import with_positions
from tripyard.plans.sql_text import rounded_ratio_sql
from tripyard.sources.tables import read_table


def broken_promo_limits(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Trips that used a promo code before or after its validity, or after
    its last allowed use. Uses are numbered by request time, ties by trip id,
    and count whether or not they break a limit themselves."""
    used = trips.where(F.col("promo_code_id").isNotNull()).select(
        "trip_id", "promo_code_id", "requested_at", "discount_amount"
    )
    numbered = with_positions(used, "promo_code_id", "requested_at", "trip_id", position="use_number")
    limits = codes.select("promo_code_id", "valid_from", "valid_until", "max_uses")
    broken = F.array_compact(
        F.array(
            F.when(F.col("requested_at") < F.col("valid_from"), F.lit("valid_from")),
            F.when(F.col("requested_at") > F.col("valid_until"), F.lit("valid_until")),
            F.when(F.col("use_number") > F.col("max_uses"), F.lit("max_uses")),
        )
    )
    return numbered.join(limits, "promo_code_id").select(
        "trip_id", F.explode(broken).alias("broken_limit"), "promo_code_id", "use_number", "discount_amount"
    )


def promo_limit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every promo limit broken by a stored trip."""
    return broken_promo_limits(read_table(spark, root, "trips"), read_table(spark, root, "promo_codes"))


def compliance_findings(trips: DataFrame, licenses: DataFrame, assignments: DataFrame) -> DataFrame:
    """Trips whose driver held no licence on the day of the request, and trips
    whose vehicle was not assigned to the driver at that moment.

    A licence without an issue date has no lower limit, one without an expiry
    date covers nothing; an assignment without an end still runs."""
    t = trips.select("trip_id", "driver_id", "vehicle_id", "requested_at").alias("t")
    day = F.to_date("t.requested_at")
    held = (
        (F.col("l.driver_id") == F.col("t.driver_id"))
        & (F.col("l.issued_date").isNull() | (F.col("l.issued_date") <= day))
        & (F.col("l.expiry_date") >= day)
    )
    assigned = (
        (F.col("a.vehicle_id") == F.col("t.vehicle_id"))
        & (F.col("a.driver_id") == F.col("t.driver_id"))
        & (F.col("a.assigned_at") <= F.col("t.requested_at"))
        & (F.col("a.unassigned_at").isNull() | (F.col("a.unassigned_at") > F.col("t.requested_at")))
    )
    unlicensed = t.join(licenses.alias("l"), held, "left_anti")
    unassigned = t.where(F.col("vehicle_id").isNotNull()).join(assignments.alias("a"), assigned, "left_anti")

    def finding(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("trip_id", F.lit(name).alias("finding"), "driver_id", "vehicle_id")

    return finding(unlicensed, "no_valid_license").unionByName(finding(unassigned, "vehicle_not_assigned"))


def trip_compliance_audit(spark: SparkSession, root: str) -> DataFrame:
    """Licence and vehicle findings over all stored trips."""
    return compliance_findings(*(read_table(spark, root, t) for t in ("trips", "driver_licenses", "vehicle_assignments")))


def cohort_retention(passengers: DataFrame, trips: DataFrame) -> DataFrame:
    """Per sign-up month and month since then: how many of its passengers
    requested a trip. Trips shrink to one row per passenger and month before
    they meet the passengers. Months count from the year 0."""
    def month(c):
        return F.year(c) * 12 + F.month(c) - 1

    signed_up = passengers.where(F.col("created_at").isNotNull()).select(
        "passenger_id", F.date_format("created_at", "yyyy-MM").alias("cohort_month"), month("created_at").alias("_joined")
    )
    sizes = signed_up.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = trips.select("passenger_id", month("requested_at").alias("_month")).distinct()
    active = (
        months.join(signed_up, "passenger_id")
        .where(F.col("_month") >= F.col("_joined"))
        .groupBy("cohort_month", (F.col("_month") - F.col("_joined")).cast("int").alias("month_number"))
        .agg(F.count(F.lit(1)).alias("active_passengers"))
    )
    share = rounded_ratio((F.col("active_passengers") * 100).cast("decimal(20,0)"), "cohort_size", 2, "decimal(5,2)")
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_number", "cohort_size", "active_passengers", share.alias("retention_pct")
    )


def passenger_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention of all stored passengers by sign-up month."""
    return cohort_retention(read_table(spark, root, "passengers"), read_table(spark, root, "trips"))


# ------------------------------------------------------------ reference SQL

PROMO_LIMIT_AUDIT_SQL = """
WITH uses AS (
  SELECT t.trip_id, t.promo_code_id, t.requested_at, t.discount_amount,
         row_number() OVER (PARTITION BY t.promo_code_id ORDER BY t.requested_at, t.trip_id) AS use_number
  FROM trips t
), limited AS (SELECT u.*, c.valid_from, c.valid_until, c.max_uses FROM uses u JOIN promo_codes c USING (promo_code_id))
SELECT trip_id, 'valid_from' AS broken_limit, promo_code_id, use_number, discount_amount FROM limited WHERE requested_at < valid_from
UNION ALL
SELECT trip_id, 'valid_until', promo_code_id, use_number, discount_amount FROM limited WHERE requested_at > valid_until
UNION ALL
SELECT trip_id, 'max_uses', promo_code_id, use_number, discount_amount FROM limited WHERE use_number > max_uses
"""

TRIP_COMPLIANCE_AUDIT_SQL = """
SELECT trip_id, 'no_valid_license' AS finding, driver_id, vehicle_id FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM driver_licenses l WHERE l.driver_id = t.driver_id
                  AND CAST(t.requested_at AS DATE) BETWEEN coalesce(l.issued_date, DATE '0001-01-01') AND l.expiry_date)
UNION ALL
SELECT trip_id, 'vehicle_not_assigned', driver_id, vehicle_id FROM trips t
WHERE vehicle_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vehicle_assignments a WHERE a.vehicle_id = t.vehicle_id AND a.driver_id = t.driver_id
                  AND t.requested_at >= a.assigned_at AND (a.unassigned_at IS NULL OR t.requested_at < a.unassigned_at))
"""

PASSENGER_COHORT_RETENTION_SQL = f"""
WITH cohorts AS (
  SELECT strftime(created_at, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM passengers GROUP BY 1
), active AS (
  SELECT strftime(p.created_at, '%Y-%m') AS cohort_month,
         CAST(datediff('month', p.created_at, t.requested_at) AS INTEGER) AS month_number,
         count(DISTINCT p.passenger_id) AS active_passengers
  FROM passengers p JOIN trips t USING (passenger_id) GROUP BY 1, 2
)
SELECT cohort_month, month_number, cohort_size, active_passengers,
       {rounded_ratio_sql("(active_passengers * 100)", "cohort_size", 0, 2, "DECIMAL(5,2)")} AS retention_pct
FROM active JOIN cohorts USING (cohort_month) WHERE month_number >= 0
"""
