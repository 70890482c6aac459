"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from tripyard.plans import ride_reports, trip_reports, trip_windows


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_driver_filter_reaches_the_parquet_scan(spark, sf001):
    plan = plan_of(trip_reports.trips_for_driver(spark, sf001, 7))
    assert "PushedFilters: [IsNotNull(driver_id), EqualTo(driver_id,7)]" in plan


def test_layout_lookup_prunes_status_folders(spark, sf001, scratch):
    df = trip_reports.trip_layout_for_lookups(spark, sf001, 7, "completed", path=f"{scratch}/layout")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(status" in plan and "(status" in plan and "= completed)" in plan
    assert "EqualTo(driver_id,7)" in plan


def test_time_range_is_pushed_as_bounds(spark, sf001):
    plan = plan_of(trip_reports.trips_in_time_range(spark, sf001))
    pushed = plan[plan.index("PushedFilters: [") :]
    # Spark shortens long metadata strings, so only the start of the
    # second bound is certain to be printed.
    assert pushed.startswith("PushedFilters: [IsNotNull(requested_at), GreaterThanOrEqual(requested_at,2025-01-01T00:00), LessThan(requested_a")


@pytest.mark.parametrize(
    "job",
    [ride_reports.above_average_fare, trip_reports.idle_vehicles_not_in, trip_windows.fare_rank, trip_windows.running_earnings],
)
def test_no_cross_or_nested_loop_joins(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_not_in_is_not_a_null_aware_broadcast_of_trips(spark, sf001):
    plan = plan_of(trip_reports.idle_vehicles_not_in(spark, sf001))
    assert "isNullAwareAntiJoin=true" not in plan and "NullAware" not in plan
