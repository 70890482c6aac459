"""Declared rules of the operational tables, checked as queries.

Parquet tables enforce no constraints, so each declared rule becomes a
check that returns the offending rows: column and row rules in one narrow
scan per table, uniqueness as a grouped count, references as anti joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.rules import Rule, max_length, not_null, one_of, violations
from tripyard.sources.tables import read_table

TRIP_STATUSES = ["completed", "cancelled", "no_show"]
TRIP_REQUIRED = [
    "trip_id",
    "driver_id",
    "passenger_id",
    "pickup_location_id",
    "dropoff_location_id",
    "base_fare",
    "tip_amount",
    "discount_amount",
    "surge_multiplier",
    "distance_km",
    "status",
    "requested_at",
]
CANCELLERS = ["driver", "passenger", "system"]
DRIVER_STATUSES = ["active", "inactive", "suspended"]
PASSENGER_STATUSES = ["active", "inactive", "banned"]
VEHICLE_CATEGORIES = ["economy", "comfort", "xl", "luxury"]
DISCOUNT_TYPES = ["percent", "flat"]


def _d(text: str) -> F.Column:
    return F.lit(text).cast("decimal(2,1)")


def trip_rules() -> list[Rule]:
    c = F.col
    return [
        Rule("base_fare_check", c("base_fare") >= 0),
        Rule("tip_amount_check", c("tip_amount") >= 0),
        Rule("discount_amount_check", c("discount_amount") >= 0),
        Rule("surge_multiplier_check", c("surge_multiplier") >= 1),
        Rule("distance_km_check", c("distance_km") >= 0),
        one_of("status", TRIP_STATUSES, "status_check"),
        Rule("driver_rating_check", c("driver_rating").between(_d("1.0"), _d("5.0"))),
        Rule("passenger_rating_check", c("passenger_rating").between(_d("1.0"), _d("5.0"))),
        Rule("chk_completed_at", (c("status") != "completed") | c("completed_at").isNotNull()),
        Rule("chk_discount_not_exceed_base", c("discount_amount") <= c("base_fare")),
    ] + [not_null(col) for col in TRIP_REQUIRED]


def cancellation_rules() -> list[Rule]:
    return [
        one_of("cancelled_by", CANCELLERS, "cancelled_by_check"),
        max_length("cancellation_reason", 100, "cancellation_reason_length"),
    ] + [not_null(col) for col in ("trip_id", "cancelled_at", "cancelled_by")]


def fleet_rules() -> dict[str, list[Rule]]:
    c = F.col
    return {
        "drivers": [one_of("status", DRIVER_STATUSES, "status_check"), max_length("name", 100, "name_length")],
        "passengers": [one_of("status", PASSENGER_STATUSES, "status_check"), max_length("name", 100, "name_length")],
        "driver_licenses": [Rule("chk_license_dates", c("issued_date") < c("expiry_date"))],
        "vehicles": [Rule("year_check", c("year") > 1980), one_of("category", VEHICLE_CATEGORIES, "category_check")],
        "vehicle_assignments": [Rule("chk_assignment_dates", c("unassigned_at") > c("assigned_at"))],
        "promo_codes": [
            one_of("discount_type", DISCOUNT_TYPES, "discount_type_check"),
            Rule("discount_value_check", c("discount_value") > 0),
            Rule("chk_promo_dates", c("valid_from") < c("valid_until")),
        ],
    }


def table_violations(df: DataFrame, table_name: str, rules: list[Rule]) -> DataFrame:
    first = df.columns[0]
    return violations(df, [F.lit(table_name).alias("table_name"), F.col(first).cast("bigint").alias("row_id")], rules)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def trip_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return _union(
        [
            table_violations(read_table(spark, root, "trips"), "trips", trip_rules()),
            table_violations(read_table(spark, root, "trip_cancellations"), "trip_cancellations", cancellation_rules()),
        ]
    )


def fleet_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return _union([table_violations(read_table(spark, root, t), t, rules) for t, rules in fleet_rules().items()])


# Declared unique keys: (key name, table, key columns).
UNIQUE_KEYS = [
    ("drivers.email", "drivers", ["email"]),
    ("drivers.phone_number", "drivers", ["phone_number"]),
    ("passengers.email", "passengers", ["email"]),
    ("passengers.phone_number", "passengers", ["phone_number"]),
    ("driver_licenses.license_number", "driver_licenses", ["license_number"]),
    ("vehicles.plate_number", "vehicles", ["plate_number"]),
    ("payment_methods.name", "payment_methods", ["name"]),
    ("promo_codes.code", "promo_codes", ["code"]),
    ("locations.city_state_country", "locations", ["city_name", "state_province", "country"]),
]


def duplicate_keys(df: DataFrame, key_name: str, columns: list[str]) -> DataFrame:
    """Key values held by two or more rows; a row with a NULL key part is
    never a duplicate."""
    complete = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    counted = complete.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return counted.select(
        F.lit(key_name).alias("key_name"),
        F.concat_ws("|", *[F.col(c).cast("string") for c in columns]).alias("key_value"),
        "copies",
    )


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return _union([duplicate_keys(read_table(spark, root, t), name, cols) for name, t, cols in UNIQUE_KEYS])


def one_current_violations(spark: SparkSession, root: str) -> DataFrame:
    licences = read_table(spark, root, "driver_licenses").where(F.col("is_current"))
    open_ = read_table(spark, root, "vehicle_assignments").where(F.col("unassigned_at").isNull())

    def many(df, owner, rule):
        return (
            df.groupBy(owner)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(rule).alias("rule"), F.col(owner).alias("owner_id"), "copies")
        )

    return many(licences, "driver_id", "one_current_license").unionByName(
        many(open_, "vehicle_id", "one_open_assignment")
    )


# Declared references: (child table, column, parent table, parent key).
REFERENCES = [
    ("trips", "driver_id", "drivers", "driver_id"),
    ("trips", "passenger_id", "passengers", "passenger_id"),
    ("trips", "vehicle_id", "vehicles", "vehicle_id"),
    ("trips", "pickup_location_id", "locations", "location_id"),
    ("trips", "dropoff_location_id", "locations", "location_id"),
    ("trips", "payment_method_id", "payment_methods", "payment_method_id"),
    ("trips", "promo_code_id", "promo_codes", "promo_code_id"),
    ("trip_cancellations", "trip_id", "trips", "trip_id"),
    ("driver_licenses", "driver_id", "drivers", "driver_id"),
    ("vehicle_assignments", "vehicle_id", "vehicles", "vehicle_id"),
    ("vehicle_assignments", "driver_id", "drivers", "driver_id"),
]


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str, reference: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key."""
    keys = parent.select(F.col(parent_key).alias(column))
    first = child.columns[0]
    return (
        child.where(F.col(column).isNotNull())
        .join(keys, column, "left_anti")
        .select(F.lit(reference).alias("reference"), F.col(first).alias("row_id"), F.col(column).alias("missing_id"))
    )


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    return _union(
        [
            orphans(read_table(spark, root, ct), col, read_table(spark, root, pt), pk, f"{ct}.{col}")
            for ct, col, pt, pk in REFERENCES
        ]
    )


# ------------------------------------------------------------ reference SQL


def _rule_sql(table: str, checks: list[tuple[str, str]]) -> str:
    first = {"trips": "trip_id", "trip_cancellations": "trip_id", "drivers": "driver_id", "passengers": "passenger_id",
             "driver_licenses": "license_id", "vehicles": "vehicle_id", "vehicle_assignments": "assignment_id",
             "promo_codes": "promo_code_id"}[table]
    cases = ",\n    ".join(f"CASE WHEN NOT coalesce({test}, true) THEN '{name}' END" for name, test in checks)
    return (
        f"SELECT '{table}' AS table_name, row_id, rule FROM (SELECT {first} AS row_id, "
        f"unnest(list_filter([\n    {cases}], lambda x: x IS NOT NULL)) AS rule FROM {table})"
    )


TRIP_RULE_VIOLATIONS_SQL = (
    _rule_sql(
        "trips",
        [
            ("base_fare_check", "base_fare >= 0"),
            ("tip_amount_check", "tip_amount >= 0"),
            ("discount_amount_check", "discount_amount >= 0"),
            ("surge_multiplier_check", "surge_multiplier >= 1"),
            ("distance_km_check", "distance_km >= 0"),
            ("status_check", "status IN ('completed', 'cancelled', 'no_show')"),
            ("driver_rating_check", "driver_rating BETWEEN 1.0 AND 5.0"),
            ("passenger_rating_check", "passenger_rating BETWEEN 1.0 AND 5.0"),
            ("chk_completed_at", "status <> 'completed' OR completed_at IS NOT NULL"),
            ("chk_discount_not_exceed_base", "discount_amount <= base_fare"),
        ]
        + [(f"{c}_not_null", f"{c} IS NOT NULL") for c in TRIP_REQUIRED],
    )
    + "\nUNION ALL\n"
    + _rule_sql(
        "trip_cancellations",
        [
            ("cancelled_by_check", "cancelled_by IN ('driver', 'passenger', 'system')"),
            ("cancellation_reason_length", "length(cancellation_reason) <= 100"),
        ]
        + [(f"{c}_not_null", f"{c} IS NOT NULL") for c in ("trip_id", "cancelled_at", "cancelled_by")],
    )
)

FLEET_RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [
        _rule_sql("drivers", [("status_check", "status IN ('active', 'inactive', 'suspended')"), ("name_length", "length(name) <= 100")]),
        _rule_sql("passengers", [("status_check", "status IN ('active', 'inactive', 'banned')"), ("name_length", "length(name) <= 100")]),
        _rule_sql("driver_licenses", [("chk_license_dates", "issued_date < expiry_date")]),
        _rule_sql("vehicles", [("year_check", "year > 1980"), ("category_check", "category IN ('economy', 'comfort', 'xl', 'luxury')")]),
        _rule_sql("vehicle_assignments", [("chk_assignment_dates", "unassigned_at > assigned_at")]),
        _rule_sql(
            "promo_codes",
            [
                ("discount_type_check", "discount_type IN ('percent', 'flat')"),
                ("discount_value_check", "discount_value > 0"),
                ("chk_promo_dates", "valid_from < valid_until"),
            ],
        ),
    ]
)

UNIQUE_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS key_name, concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS key_value, count(*) AS copies "
    f"FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for name, t, cols in UNIQUE_KEYS
)

ONE_CURRENT_VIOLATIONS_SQL = """
SELECT 'one_current_license' AS rule, driver_id AS owner_id, count(*) AS copies
FROM driver_licenses WHERE is_current GROUP BY driver_id HAVING count(*) >= 2
UNION ALL
SELECT 'one_open_assignment', vehicle_id, count(*) FROM vehicle_assignments
WHERE unassigned_at IS NULL GROUP BY vehicle_id HAVING count(*) >= 2
"""

_FIRST = {"trips": "trip_id", "trip_cancellations": "trip_id", "driver_licenses": "license_id", "vehicle_assignments": "assignment_id"}

FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ct}.{col}' AS reference, c.{_FIRST[ct]} AS row_id, c.{col} AS missing_id FROM {ct} c "
    f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pk} = c.{col})"
    for ct, col, pt, pk in REFERENCES
)
