"""Named views over the operational tables.

A view is a saved query: registering it as a temporary view lets SQL users
query it by name, and it always reflects the current tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.plans import trip_reports

VIEWS = {
    "v_trips": trip_reports.trips_enriched,
    "v_promo_usage": trip_reports.promo_usage,
    "completed_trips_detail_view": trip_reports.completed_trip_log,
}
# The column that the registry check adds up for each view.
VIEW_TOTALS = {"v_trips": "fare_amount", "v_promo_usage": "times_used", "completed_trips_detail_view": "fare_amount"}


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Create or replace the named views; returns their names."""
    for name, build in VIEWS.items():
        build(spark, root).createOrReplaceTempView(name)
    return sorted(VIEWS)


def query_view(spark: SparkSession, name: str) -> DataFrame:
    """The current rows of a view, those in files added since it was
    registered included."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def drop_views(spark: SparkSession) -> None:
    """Drop the named views; those not registered are passed over."""
    for name in VIEWS:
        spark.catalog.dropTempView(name)


def trip_view_registry(spark: SparkSession, root: str) -> DataFrame:
    """Register all views, query each by name, drop them: one row per view
    with its row count, its total and whether the name is gone."""
    register_views(spark, root)
    sums = {
        name: query_view(spark, name)
        .agg(F.count(F.lit(1)), F.coalesce(F.sum(total), F.lit(0)).cast("decimal(20,2)"))
        .first()
        for name, total in VIEW_TOTALS.items()
    }
    drop_views(spark)
    rows = [(name, count, total, not spark.catalog.tableExists(name)) for name, (count, total) in sums.items()]
    return spark.createDataFrame(rows, "view_name string, row_count bigint, total decimal(20,2), dropped boolean")


def top_promo_codes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most used promo codes, read through the promo usage view."""
    register_views(spark, root)
    return spark.sql(
        "SELECT code, times_used FROM v_promo_usage ORDER BY times_used DESC, code LIMIT :k", args={"k": k}
    )


TOP_PROMO_CODES_SQL = """
SELECT p.code, count(t.trip_id) AS times_used FROM promo_codes p LEFT JOIN trips t USING (promo_code_id)
GROUP BY p.promo_code_id, p.code ORDER BY times_used DESC, code LIMIT 5
"""

TRIP_VIEW_REGISTRY_SQL = f"""
SELECT 'v_trips' AS view_name, count(*) AS row_count, CAST(coalesce(sum(fare_amount), 0) AS DECIMAL(20,2)) AS total, true AS dropped
FROM ({trip_reports.TRIPS_ENRICHED_SQL})
UNION ALL SELECT 'v_promo_usage', count(*), CAST(coalesce(sum(times_used), 0) AS DECIMAL(20,2)), true
FROM ({trip_reports.PROMO_USAGE_SQL})
UNION ALL SELECT 'completed_trips_detail_view', count(*), CAST(coalesce(sum(fare_amount), 0) AS DECIMAL(20,2)), true
FROM ({trip_reports.COMPLETED_TRIP_LOG_SQL})
"""
