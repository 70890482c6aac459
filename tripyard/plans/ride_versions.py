"""Changes to the whole rides table: new column types and repaired payment
methods. Each change writes a new version of the table beside the one it
reads, so a failed or refused change leaves the old version as it was.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.storage import write_and_read
from tripyard.plans.ride_reports import ALLOWED_PAYMENT_METHODS
from tripyard.plans.ride_rules import loaded_rides, with_loaded_rides
from tripyard.session import fresh_folder
from tripyard.sources.tables import read_table

DEFAULT_TYPE_CHANGES = {"fare_amount": "decimal(12,2)", "ride_distance_km": "decimal(6,1)"}
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def converted(column: str, new_type: str) -> Column:
    """The column in its new type, NULL where a value does not fit.

    ``new_type`` is a decimal, an integer type or ``varchar(n)``. Numbers are
    rounded to the new number of decimals, halves away from zero; texts longer
    than n characters do not fit."""
    value = F.col(column)
    if length := re.fullmatch(r"varchar\((\d+)\)", new_type):
        text = value.cast("string")
        return F.when(F.length(text) <= int(length[1]), text)
    if new_type in INTEGER_TYPES:
        return value.try_cast("decimal(38,0)").try_cast(new_type)
    if re.fullmatch(r"decimal\(\d+,\d+\)", new_type):
        return value.try_cast(new_type)
    raise ValueError(f"not a decimal, an integer or varchar(n): {new_type}")


def change_column_types(rides: DataFrame, changes: dict[str, str], folder: str) -> DataFrame:
    """The stored rides with the columns in ``changes`` in their new types.

    Every value is checked first. Those that do not fit are written to
    ``folder/misfits`` (ride_id, column_name, value); if there are any, nothing
    changes and the rides are returned as they were."""
    new = {c: converted(c, t) for c, t in changes.items()}
    misfit = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(c).isNotNull() & value.isNull(),
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")),
                )
                for c, value in new.items()
            ]
        )
    )
    misfits = write_and_read(rides.select("ride_id", F.inline(misfit)), f"{folder}/misfits")
    if not misfits.isEmpty():
        return rides
    return write_and_read(rides.select(*[new.get(c, F.col(c)).alias(c) for c in rides.columns]), f"{folder}/changed")


def rides_change_column_types(
    spark: SparkSession, root: str, changes: dict[str, str] | None = None, folder: str | None = None
) -> DataFrame:
    """Store the loaded rides, then change column types of the stored table."""
    folder = folder or fresh_folder(spark, "rides_column_types")
    stored = write_and_read(loaded_rides(read_table(spark, root, "rides")), f"{folder}/rides")
    return change_column_types(stored, changes or DEFAULT_TYPE_CHANGES, folder)


UPPER_CASE, LOWER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def repaired_method(column: str = "payment_method") -> Column:
    """The allowed method that a text spells when case, spaces, tabs and
    hyphens are ignored; any other text stays as it is."""
    # translate() deletes the characters that have no counterpart.
    spelled = F.translate(column, UPPER_CASE + " \t-", LOWER_CASE)
    return F.when(spelled.isin(ALLOWED_PAYMENT_METHODS), spelled).otherwise(F.col(column))


def repair_payment_methods(rides: DataFrame, folder: str) -> DataFrame:
    """Write the rides with repaired payment methods to ``folder/rides``, the
    text before the repair in ``old_payment_method``, and the methods that
    still break the five-method rule with their ride counts to
    ``folder/still_broken``."""
    repaired = write_and_read(
        rides.withColumn("old_payment_method", F.col("payment_method")).withColumn("payment_method", repaired_method()),
        f"{folder}/rides",
    )
    broken = repaired.where(~F.col("payment_method").isin(ALLOWED_PAYMENT_METHODS))
    write_and_read(broken.groupBy("payment_method").agg(F.count(F.lit(1)).alias("rides")), f"{folder}/still_broken")
    return repaired


def payment_method_repair(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Repair the payment methods of all loaded rides."""
    rides = loaded_rides(read_table(spark, root, "rides"))
    repaired = repair_payment_methods(rides, folder or fresh_folder(spark, "payment_method_repair"))
    return repaired.select("ride_id", "old_payment_method", "payment_method")


# ------------------------------------------------------------ reference SQL

RIDES_CHANGE_COLUMN_TYPES_SQL = with_loaded_rides("""
SELECT * REPLACE (CAST(fare_amount AS DECIMAL(12,2)) AS fare_amount,
                  CAST(round(ride_distance_km, 1) AS DECIMAL(6,1)) AS ride_distance_km)
FROM loaded_rides
""")

PAYMENT_METHOD_REPAIR_SQL = with_loaded_rides("""
SELECT ride_id, payment_method AS old_payment_method,
       CASE WHEN spelled IN ('cash', 'esewa', 'khalti', 'card', 'wallet') THEN spelled ELSE payment_method END AS payment_method
FROM (SELECT *, lower(regexp_replace(payment_method, '[ \\t-]', '', 'g')) AS spelled FROM loaded_rides)
""")
