"""Each report against its reference SQL, run by DuckDB over the same tables."""

import pytest

from tests.oracle import assert_same, duck
from tripyard.plans import changes, movies, normalize, quality, ride_reports, ride_rules, ride_versions, trip_audits, trip_reports, trip_timeline, trip_windows, views, warehouse

CASES = {
    "ride_rule_violations": (ride_reports.ride_rule_violations, ride_rules.RULE_VIOLATIONS_SQL),
    "ride_key_duplicates": (ride_reports.ride_key_duplicates, ride_reports.RIDE_KEY_DUPLICATES_SQL),
    "payment_rule_violations": (ride_reports.payment_rule_violations, ride_reports.PAYMENT_RULE_VIOLATIONS_SQL),
    "payment_methods_folded": (ride_reports.payment_methods_folded, ride_reports.PAYMENT_METHODS_FOLDED_SQL),
    "ride_payment_reconciliation": (ride_reports.ride_payment_reconciliation, ride_reports.RIDE_PAYMENT_RECONCILIATION_SQL),
    "rides_after_date": (ride_reports.rides_after_date, ride_reports.RIDES_AFTER_DATE_SQL),
    "ride_fare_summary": (ride_reports.ride_fare_summary, ride_reports.RIDE_FARE_SUMMARY_SQL),
    "not_cash_rides": (ride_reports.not_cash_rides, ride_reports.NOT_CASH_RIDES_SQL),
    "pickup_only_cities": (ride_reports.pickup_only_cities, ride_reports.PICKUP_ONLY_CITIES_SQL),
    "cities_in_both_roles": (ride_reports.cities_in_both_roles, ride_reports.CITIES_IN_BOTH_ROLES_SQL),
    "cities_in_either_role": (ride_reports.cities_in_either_role, ride_reports.CITIES_IN_EITHER_ROLE_SQL),
    "city_role_list": (ride_reports.city_role_list, ride_reports.CITY_ROLE_LIST_SQL),
    "distinct_routes": (ride_reports.distinct_routes, ride_reports.DISTINCT_ROUTES_SQL),
    "rating_coverage": (ride_reports.rating_coverage, ride_reports.RATING_COVERAGE_SQL),
    "revenue_by_city": (ride_reports.revenue_by_city, ride_reports.REVENUE_BY_CITY_SQL),
    "outcomes_by_status": (ride_reports.outcomes_by_status, ride_reports.OUTCOMES_BY_STATUS_SQL),
    "loyalty_drivers": (ride_reports.loyalty_drivers, ride_reports.LOYALTY_DRIVERS_SQL),
    "above_average_fare": (ride_reports.above_average_fare, ride_reports.ABOVE_AVERAGE_FARE_SQL),
    "driver_max_fare_rides": (ride_reports.driver_max_fare_rides, ride_reports.DRIVER_MAX_FARE_RIDES_SQL),
    "fare_range_by_distance": (ride_reports.fare_range_by_distance, ride_reports.FARE_RANGE_BY_DISTANCE_SQL),
    "top_fares": (ride_reports.top_fares, ride_reports.TOP_FARES_SQL),
    "completed_route_rides": (ride_reports.completed_route_rides, ride_reports.COMPLETED_ROUTE_RIDES_SQL),
    "driver_name_search": (ride_reports.driver_name_search, ride_reports.DRIVER_NAME_SEARCH_SQL),
    "delete_low_rated_rides": (ride_reports.delete_low_rated_rides, ride_reports.DELETE_LOW_RATED_RIDES_SQL),
    "rides_add_phone_column": (ride_reports.rides_add_phone_column, ride_reports.RIDES_ADD_PHONE_COLUMN_SQL),
    "drivers_without_trips": (trip_reports.drivers_without_trips, trip_reports.DRIVERS_WITHOUT_TRIPS_SQL),
    "unused_payment_methods": (trip_reports.unused_payment_methods, trip_reports.UNUSED_PAYMENT_METHODS_SQL),
    "idle_vehicles": (trip_reports.idle_vehicles, trip_reports.IDLE_VEHICLES_SQL),
    "idle_vehicles_not_in": (trip_reports.idle_vehicles_not_in, trip_reports.IDLE_VEHICLES_NOT_IN_SQL),
    "passengers_with_trips": (trip_reports.passengers_with_trips, trip_reports.PASSENGERS_WITH_TRIPS_SQL),
    "driver_big_fare_trips": (trip_reports.driver_big_fare_trips, trip_reports.DRIVER_BIG_FARE_TRIPS_SQL),
    "driver_vehicle_full_join": (trip_reports.driver_vehicle_full_join, trip_reports.DRIVER_VEHICLE_FULL_JOIN_SQL),
    "driver_child_totals": (trip_reports.driver_child_totals, trip_reports.DRIVER_CHILD_TOTALS_SQL),
    "driver_distinct_passengers": (trip_reports.driver_distinct_passengers, trip_reports.DRIVER_DISTINCT_PASSENGERS_SQL),
    "driver_scorecard": (trip_reports.driver_scorecard, trip_reports.DRIVER_SCORECARD_SQL),
    "high_cancellation_drivers": (trip_reports.high_cancellation_drivers, trip_reports.HIGH_CANCELLATION_DRIVERS_SQL),
    "completed_trip_log": (trip_reports.completed_trip_log, trip_reports.COMPLETED_TRIP_LOG_SQL),
    "trips_enriched": (trip_reports.trips_enriched, trip_reports.TRIPS_ENRICHED_SQL),
    "promo_usage": (trip_reports.promo_usage, trip_reports.PROMO_USAGE_SQL),
    "promo_discount_check": (trip_reports.promo_discount_check, trip_reports.PROMO_DISCOUNT_CHECK_SQL),
    "trips_over_time": (trip_reports.trips_over_time, trip_reports.TRIPS_OVER_TIME_SQL),
    "trip_time_attributes": (trip_reports.trip_time_attributes, trip_reports.TRIP_TIME_ATTRIBUTES_SQL),
    "trips_for_driver": (trip_reports.trips_for_driver, trip_reports.TRIPS_FOR_DRIVER_SQL),
    "trip_layout_for_lookups": (trip_reports.trip_layout_for_lookups, trip_reports.TRIP_LAYOUT_FOR_LOOKUPS_SQL),
    "table_row_counts": (trip_reports.table_row_counts, trip_reports.TABLE_ROW_COUNTS_SQL),
    "trip_number": (trip_windows.trip_number, trip_windows.TRIP_NUMBER_SQL),
    "fare_rank": (trip_windows.fare_rank, trip_windows.FARE_RANK_SQL),
    "running_earnings": (trip_windows.running_earnings, trip_windows.RUNNING_EARNINGS_SQL),
    "fare_change": (trip_windows.fare_change, trip_windows.FARE_CHANGE_SQL),
    "share_of_driver_total": (trip_windows.share_of_driver_total, trip_windows.SHARE_OF_DRIVER_TOTAL_SQL),
    "moving_average_fare": (trip_windows.moving_average_fare, trip_windows.MOVING_AVERAGE_FARE_SQL),
    "top_trip_per_driver": (trip_windows.top_trip_per_driver, trip_windows.TOP_TRIP_PER_DRIVER_SQL),
    "page_trips": (trip_windows.page_trips, trip_windows.PAGE_TRIPS_SQL),
    "trip_rule_violations": (quality.trip_rule_violations, quality.TRIP_RULE_VIOLATIONS_SQL),
    "fleet_rule_violations": (quality.fleet_rule_violations, quality.FLEET_RULE_VIOLATIONS_SQL),
    "unique_key_violations": (quality.unique_key_violations, quality.UNIQUE_KEY_VIOLATIONS_SQL),
    "one_current_violations": (quality.one_current_violations, quality.ONE_CURRENT_VIOLATIONS_SQL),
    "foreign_key_orphans": (quality.foreign_key_orphans, quality.FOREIGN_KEY_ORPHANS_SQL),
    "retire_payment_method": (changes.retire_payment_method, changes.RETIRE_PAYMENT_METHOD_SQL),
    "rides_normalization": (normalize.rides_normalization, normalize.RIDES_NORMALIZATION_SQL),
    "incremental_trip_extract": (warehouse.incremental_trip_extract, warehouse.INCREMENTAL_TRIP_EXTRACT_SQL),
    "fact_rejects": (warehouse.fact_rejects, warehouse.FACT_REJECTS_SQL),
    "warehouse_etl": (warehouse.warehouse_etl, warehouse.WAREHOUSE_ETL_SQL),
    "fact_measure_summary": (warehouse.fact_measure_summary, warehouse.FACT_MEASURE_SUMMARY_SQL),
    "land_movie_responses": (movies.land_movie_responses, movies.LANDED_SQL),
    "movie_fetch_misses": (movies.movie_fetch_misses, movies.FETCH_MISSES_SQL),
    "movie_request_manifest": (movies.movie_request_manifest, movies.REQUEST_MANIFEST_SQL),
    "pending_movie_requests": (movies.pending_movie_requests, movies.PENDING_REQUESTS_SQL),
    "flatten_search_pages": (movies.flatten_search_pages, movies.FLATTEN_SEARCH_PAGES_SQL),
    "search_total_check": (movies.search_total_check, movies.SEARCH_TOTAL_CHECK_SQL),
    "movie_clean_fields": (movies.movie_clean_fields, movies.CLEAN_FIELDS_SQL),
    "best_movie_per_genre": (movies.best_movie_per_genre, movies.BEST_MOVIE_PER_GENRE_SQL),
    "rating_by_decade": (movies.rating_by_decade, movies.RATING_BY_DECADE_SQL),
    "director_box_office": (movies.director_box_office, movies.DIRECTOR_BOX_OFFICE_SQL),
    "ride_prefix_search": (ride_reports.ride_prefix_search, ride_reports.RIDE_PREFIX_SEARCH_SQL),
    "double_space_names": (ride_reports.double_space_names, ride_reports.DOUBLE_SPACE_NAMES_SQL),
    "top_promo_codes": (views.top_promo_codes, views.TOP_PROMO_CODES_SQL),
    "trip_calendar": (trip_reports.trip_calendar, trip_reports.TRIP_CALENDAR_SQL),
    "trips_by_quarter_hour": (trip_reports.trips_by_quarter_hour, trip_reports.TRIPS_BY_QUARTER_HOUR_SQL),
    "payment_method_usage": (trip_reports.payment_method_usage, trip_reports.PAYMENT_METHOD_USAGE_SQL),
    "trips_in_time_range": (trip_reports.trips_in_time_range, trip_reports.TRIPS_IN_TIME_RANGE_SQL),
    "promo_limit_audit": (trip_audits.promo_limit_audit, trip_audits.PROMO_LIMIT_AUDIT_SQL),
    "trip_compliance_audit": (trip_audits.trip_compliance_audit, trip_audits.TRIP_COMPLIANCE_AUDIT_SQL),
    "passenger_cohort_retention": (trip_audits.passenger_cohort_retention, trip_audits.PASSENGER_COHORT_RETENTION_SQL),
    "driver_shifts": (trip_timeline.driver_shifts, trip_timeline.DRIVER_SHIFTS_SQL),
    "trip_overlap_audit": (trip_timeline.trip_overlap_audit, trip_timeline.TRIP_OVERLAP_AUDIT_SQL),
    "rides_change_column_types": (ride_versions.rides_change_column_types, ride_versions.RIDES_CHANGE_COLUMN_TYPES_SQL),
    "payment_method_repair": (ride_versions.payment_method_repair, ride_versions.PAYMENT_METHOD_REPAIR_SQL),
    "trip_view_registry": (views.trip_view_registry, views.TRIP_VIEW_REGISTRY_SQL),
    "landed_documents": (movies.landed_documents, movies.LANDED_DOCUMENTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    import os

    folder = os.path.join(data_dir, request.param)
    if not os.path.exists(os.path.join(folder, "rides.parquet")):
        pytest.skip(f"no tables at {folder}")
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    assert_same(job(spark, folder), con, sql)
