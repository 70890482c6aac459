"""Changes to stored tables, written as new table versions.

Parquet files are immutable, so an update or delete produces a new
version of the table in a new folder; no job overwrites a folder it is
reading. Deletes honour the declared reference actions (refuse, cascade,
set NULL); batch loads validate every row first and append whole units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.keys import first_per_key, insert_if_absent
from tripyard.operators.rules import Rule, broken_rules
from tripyard.operators.storage import append_table, write_and_read
from tripyard.plans.quality import fleet_rules, trip_rules
from tripyard.plans.ride_rules import ride_rules
from tripyard.schemas import DRIVER_SCHEMA, RIDE_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from tripyard.session import fresh_folder
from tripyard.sources.tables import read_table


# ------------------------------------------------------------ delete drivers


def plan_driver_deletes(drivers, licences, assignments, trips, ids: DataFrame):
    """Decide each listed driver: refused while any trip references it,
    otherwise deleted together with its licences and assignments.

    Returns (report, deleted driver ids)."""
    listed = ids.select(F.col("driver_id").cast("bigint")).where(F.col("driver_id").isNotNull()).distinct()
    referenced = listed.join(trips.select("driver_id"), "driver_id", "left_semi")
    existing = listed.join(drivers.select("driver_id"), "driver_id", "left_semi")
    deleted = existing.join(referenced, "driver_id", "left_anti")
    lic = licences.join(deleted, "driver_id", "left_semi").groupBy("driver_id").agg(F.count(F.lit(1)).alias("_l"))
    asg = assignments.join(deleted, "driver_id", "left_semi").groupBy("driver_id").agg(F.count(F.lit(1)).alias("_a"))
    flagged = deleted.withColumn("deleted", F.lit(True))
    report = (
        listed.join(flagged, "driver_id", "left")
        .join(lic, "driver_id", "left")
        .join(asg, "driver_id", "left")
        .select(
            "driver_id",
            F.coalesce("deleted", F.lit(False)).alias("deleted"),
            F.coalesce("_l", F.lit(0)).cast("bigint").alias("licenses_removed"),
            F.coalesce("_a", F.lit(0)).cast("bigint").alias("assignments_removed"),
        )
    )
    return report, deleted


def delete_drivers(spark: SparkSession, root: str, ids: DataFrame, folder: str | None = None) -> DataFrame:
    """Delete the listed drivers with their declared reference actions and
    write new versions of drivers, driver_licenses and vehicle_assignments."""
    folder = folder or fresh_folder(spark, "delete_drivers")
    drivers, licences, assignments, trips = (
        read_table(spark, root, n) for n in ("drivers", "driver_licenses", "vehicle_assignments", "trips")
    )
    report, deleted = plan_driver_deletes(drivers, licences, assignments, trips, ids)
    report = write_and_read(report, f"{folder}/report")
    gone = spark.read.parquet(f"{folder}/report").where("deleted").select("driver_id")
    write_and_read(drivers.join(gone, "driver_id", "left_anti"), f"{folder}/drivers")
    write_and_read(licences.join(gone, "driver_id", "left_anti"), f"{folder}/driver_licenses")
    write_and_read(assignments.join(gone, "driver_id", "left_anti"), f"{folder}/vehicle_assignments")
    return report


# ----------------------------------------------------- retire payment method


def retire_methods(methods: DataFrame, trips: DataFrame, retired: DataFrame):
    """(new payment_methods, new trips): retired methods removed and trips
    that used them set to NULL (ON DELETE SET NULL)."""
    ids = retired.select(F.col("payment_method_id").alias("_retired")).distinct()
    new_methods = methods.join(retired.select("payment_method_id"), "payment_method_id", "left_anti")
    marked = trips.join(ids, trips["payment_method_id"] == ids["_retired"], "left")
    new_trips = marked.withColumn(
        "payment_method_id", F.when(F.col("_retired").isNull(), F.col("payment_method_id"))
    ).drop("_retired")
    return new_methods, new_trips.select(*trips.columns)


def retire_payment_method(spark: SparkSession, root: str, payment_method_id=None, folder: str | None = None) -> DataFrame:
    """Delete a payment method (by default every inactive one) and set the
    trips that used it to NULL; returns the new trips' method column."""
    folder = folder or fresh_folder(spark, "retire_payment_method")
    methods, trips = read_table(spark, root, "payment_methods"), read_table(spark, root, "trips")
    if payment_method_id is None:
        retired = methods.where(~F.col("is_active")).select("payment_method_id")
    else:
        retired = methods.where(F.col("payment_method_id") == F.lit(int(payment_method_id))).select("payment_method_id")
    new_methods, new_trips = retire_methods(methods, trips, retired)
    write_and_read(new_methods, f"{folder}/payment_methods")
    written = write_and_read(new_trips, f"{folder}/trips")
    return written.select("trip_id", "payment_method_id")


# ------------------------------------------------------------ typed batches


def typed_columns(text_rows: DataFrame, schema: T.StructType):
    """Cast text columns to the declared types. Returns the columns to
    select - each typed value plus a ``_typeerr_<column>`` flag computed
    from the raw text - and the rules that reject a value that was given
    but does not fit its type (``99`` for decimal(2,1), ``abc`` for a
    number)."""
    cols, rules = [], []
    for field in schema.fields:
        if field.name not in text_rows.columns:
            continue
        raw = F.col(field.name)
        if field.dataType == T.StringType():
            cols.append(raw.alias(field.name))
            continue
        typed = raw.try_cast(field.dataType)
        cols += [typed.alias(field.name), (raw.isNotNull() & typed.isNull()).alias(f"_typeerr_{field.name}")]
        rules.append(Rule(f"{field.name}_type", ~F.col(f"_typeerr_{field.name}")))
    return cols, rules


def _drop_flags(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_typeerr_")], "_exists", "_copies")


def _id_reuse_rules(rows: DataFrame, id_col: str, existing: DataFrame):
    """Flag ids already stored or repeated within the batch."""
    taken = existing.select(F.col(id_col).alias("_taken")).distinct().withColumn("_exists", F.lit(True))
    repeats = rows.groupBy(id_col).agg(F.count(F.lit(1)).alias("_copies"))
    out = rows.join(taken, rows[id_col] == taken["_taken"], "left").drop("_taken").join(repeats, id_col, "left")
    rules = [
        Rule(f"{id_col}_exists", ~F.coalesce(F.col("_exists"), F.lit(False))),
        Rule(f"{id_col}_repeated", F.col("_copies") <= 1),
    ]
    return out, rules


def check_unit_rows(driver_rows: DataFrame, trip_rows: DataFrame, drivers: DataFrame, trips: DataFrame):
    """Validate a batch of units given as text; returns (drivers with
    ``broken``, trips with ``broken``), both still carrying ``unit_id``."""
    d_cols, d_type_rules = typed_columns(driver_rows, DRIVER_SCHEMA)
    d_typed = driver_rows.select("unit_id", *d_cols)
    d_checked, d_id_rules = _id_reuse_rules(d_typed, "driver_id", drivers)
    d_rules = d_type_rules + d_id_rules + fleet_rules()["drivers"] + [
        Rule(f"{c}_not_null", F.col(c).isNotNull()) for c in ("driver_id", "name", "status", "joined_at")
    ]
    d_out = _drop_flags(d_checked.withColumn("broken", broken_rules(d_rules)))

    t_cols, t_type_rules = typed_columns(trip_rows, TRIP_SCHEMA)
    t_typed = trip_rows.select("unit_id", *t_cols)
    t_checked, t_id_rules = _id_reuse_rules(t_typed, "trip_id", trips)
    t_rules = t_type_rules + t_id_rules + trip_rules()
    t_out = _drop_flags(t_checked.withColumn("broken", broken_rules(t_rules)))
    return d_out, t_out


def unit_report(d_checked: DataFrame, t_checked: DataFrame) -> DataFrame:
    rows = d_checked.select("unit_id", "broken").unionByName(t_checked.select("unit_id", "broken"))
    return rows.groupBy("unit_id").agg(
        (F.count_if(F.size("broken") > 0) == 0).alias("accepted"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("broken") > 0).alias("bad_rows"),
    )


def load_units(
    spark: SparkSession,
    driver_rows: DataFrame,
    trip_rows: DataFrame,
    drivers: DataFrame,
    trips: DataFrame,
    folder: str,
) -> DataFrame:
    """Validate every unit fully, write the report and the rejected rows
    with their rules, then append accepted drivers before their trips."""
    d_checked, t_checked = check_unit_rows(driver_rows, trip_rows, drivers, trips)
    # Checked once; the report and all tables are made from the written rows.
    d_checked = write_and_read(d_checked, f"{folder}/checked_drivers")
    t_checked = write_and_read(t_checked, f"{folder}/checked_trips")
    report = write_and_read(unit_report(d_checked, t_checked), f"{folder}/unit_report")
    accepted = report.where("accepted").select("unit_id")
    rejected_rows = (
        d_checked.where(F.size("broken") > 0)
        .select("unit_id", F.lit("drivers").alias("table_name"), F.col("driver_id").alias("row_id"), "broken")
        .unionByName(
            t_checked.where(F.size("broken") > 0).select(
                "unit_id", F.lit("trips").alias("table_name"), F.col("trip_id").alias("row_id"), "broken"
            )
        )
    )
    write_and_read(rejected_rows, f"{folder}/rejected_rows")
    append_table(d_checked.join(accepted, "unit_id", "left_semi").select(*DRIVER_SCHEMA.fieldNames()), f"{folder}/drivers")
    append_table(t_checked.join(accepted, "unit_id", "left_semi").select(*TRIP_COLUMNS), f"{folder}/trips")
    return report


# ------------------------------------------------------------ trip defaults

# Declared column defaults of trips.
TRIP_DEFAULTS = {
    "tip_amount": ("0.00", "decimal(8,2)"),
    "discount_amount": ("0.00", "decimal(8,2)"),
    "surge_multiplier": ("1.00", "decimal(4,2)"),
}


def with_defaults(batch: DataFrame, defaults=TRIP_DEFAULTS) -> DataFrame:
    """Fill columns absent from the batch with their defaults; a column
    that is present keeps its values, explicit NULLs included."""
    out = batch
    for col, (value, dtype) in defaults.items():
        if col not in batch.columns:
            out = out.withColumn(col, F.lit(value).cast(dtype))
    return out


def append_trip_batch(
    spark: SparkSession, batch: DataFrame, existing: DataFrame, folder: str, order_column: str = "batch_row"
) -> DataFrame:
    """Append new trips: defaults filled, rule breakers reported, existing
    trip ids skipped, and the first valid batch row of a repeated id kept."""
    filled = with_defaults(batch)
    checked = filled.withColumn("broken", broken_rules(trip_rules()))
    write_and_read(
        checked.where(F.size("broken") > 0).select(order_column, "trip_id", "broken"), f"{folder}/rejected"
    )
    good = checked.where(F.size("broken") == 0)
    good = good.drop("broken")
    first = first_per_key(good, ["trip_id"], [order_column])
    fresh = insert_if_absent(existing, first, ["trip_id"]).select(*TRIP_COLUMNS)
    append_table(fresh, f"{folder}/appended")
    return spark.read.parquet(f"{folder}/appended")


# ------------------------------------------------------- ride rating updates


def apply_ride_updates(spark: SparkSession, loaded: DataFrame, updates: DataFrame, new_rows: DataFrame, folder: str) -> DataFrame:
    """Apply (seq, ride_id, rating) updates, the last by seq winning, and
    add valid new rides with unused ids; write the result to ``folder``.

    The last update per ride is a partial aggregate (``max_by``), so a
    ride updated many times is reduced before the shuffle."""
    last = updates.groupBy("ride_id").agg(
        F.max_by("rating", "seq").alias("_new_rating"), F.max("seq").alias("_last_seq")
    )
    updated = loaded.join(last, "ride_id", "left").select(
        *[
            F.when(F.col("_last_seq").isNotNull(), F.col("_new_rating").cast("decimal(2,1)"))
            .otherwise(F.col("rating"))
            .alias("rating")
            if c == "rating"
            else F.col(c)
            for c in RIDE_COLUMNS
        ]
    )
    checked = new_rows.withColumn("broken", broken_rules(ride_rules()))
    present = loaded.select("ride_id").withColumn("_present", F.lit(True))
    checked = checked.join(present, "ride_id", "left").withColumn(
        "broken",
        F.when(F.col("_present"), F.array_append("broken", F.lit("ride_id_exists"))).otherwise(F.col("broken")),
    ).drop("_present")
    # A ride_id sent twice among the new rows: the first valid one (by seq) is
    # added, later ones find it present. The first seq is a partial aggregate.
    firsts = checked.where(F.size("broken") == 0).groupBy("ride_id").agg(F.min("seq").alias("_first_seq"))
    checked = checked.join(firsts, "ride_id", "left").withColumn(
        "broken",
        F.when(F.col("seq") > F.col("_first_seq"), F.array_append("broken", F.lit("ride_id_repeated"))).otherwise(
            F.col("broken")
        ),
    ).drop("_first_seq")
    write_and_read(checked.where(F.size("broken") > 0).select("seq", "ride_id", "broken"), f"{folder}/rejected")
    good = checked.where(F.size("broken") == 0)
    result = updated.unionByName(good.select(*RIDE_COLUMNS))
    return write_and_read(result, f"{folder}/rides")


RETIRE_PAYMENT_METHOD_SQL = """
SELECT trip_id, CASE WHEN payment_method_id IN (SELECT payment_method_id FROM payment_methods WHERE NOT is_active)
                     THEN NULL ELSE payment_method_id END AS payment_method_id
FROM trips
"""
