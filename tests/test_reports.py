"""Reports on small rows built here, with their expected results."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripyard.plans import ride_reports, trip_reports, trip_windows
from tripyard.plans.ride_rules import loaded_rides, rule_violations
from tripyard.schemas import RIDE_SCHEMA
from tripyard.plans.changes import plan_driver_deletes

T0 = dt.datetime(2024, 10, 27, 12, 16, 55)


def ride(ride_id, driver="Anita Rai", fare="100.00", status="completed", rating="4.6", payment="esewa", source="rides_20241027.csv", **kw):
    row = dict(ride_id=ride_id, driver_name=driver, passenger_name="Sabina Dahal", pickup_city="Birgunj", dropoff_city="Kathmandu",
               fare_amount=None if fare is None else Decimal(fare), ride_distance_km=Decimal("31.75"), ride_status=status,
               requested_at=T0, completed_at=None, rating=None if rating is None else Decimal(rating), payment_method=payment)
    row.update(kw)
    row["source_file"] = source
    return row


def rides_df(spark, rows):
    from pyspark.sql import types as T
    schema = T.StructType(list(RIDE_SCHEMA.fields) + [T.StructField("source_file", T.StringType())])
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def test_rejected_rows_break_their_rules(spark):
    df = rides_df(spark, [ride(5000), ride(5000, source="rides_20241028.csv"), ride(5001, fare="-100"), ride(5002, driver=None),
                          ride(5003, status="pending"), ride(5004, rating="9.9")])
    got = sorted((r.ride_id, r.rule) for r in rule_violations(df).collect())
    assert got == [(5001, "fare_amount_check"), (5002, "not_null_driver_name"), (5003, "ride_status_check"), (5004, "rating_check")]
    dups = ride_reports.key_duplicates(df).collect()
    assert [(r.ride_id, r.copies, r.files, r.identical) for r in dups] == [(5000, 2, 2, True)]
    assert [r.payment_method for r in ride_reports.payment_violations(rides_df(spark, [ride(1, payment="paypal"), ride(2, payment=None), ride(3, payment="Cash")])).collect()] == ["paypal", "Cash"]


def test_loaded_rides_keep_earliest_file_then_smallest_row(spark):
    df = rides_df(spark, [
        ride(1, driver="B", source="rides_20240102.csv"),
        ride(1, driver="A", source="rides_20240103.csv"),
        ride(2, driver="Z", source="rides_20240101.csv"),
        ride(2, driver="Y", source="rides_20240101.csv"),
        ride(3, fare="-1", source="rides_20240101.csv"),
        ride(3, driver="ok", source="rides_20240109.csv"),
    ])
    got = sorted((r.ride_id, r.driver_name) for r in loaded_rides(df).collect())
    assert got == [(1, "B"), (2, "Y"), (3, "ok")]


def test_not_cash_keeps_unrecorded_and_reconciles(spark):
    df = rides_df(spark, [ride(1, payment="cash"), ride(2, payment="Cash"), ride(3, payment=None), ride(4, payment="cash ")])
    assert sorted(r.ride_id for r in ride_reports.not_cash(df).collect()) == [2, 3, 4]
    r = ride_reports.payment_reconciliation(df).collect()[0]
    assert (r.total_rides, r.cash_rides, r.non_cash_rides, r.unrecorded_rides) == (4, 1, 2, 1)
    assert r.cash_rides + r.non_cash_rides + r.unrecorded_rides == r.total_rides


def test_after_date_excludes_the_whole_boundary_day(spark):
    df = rides_df(spark, [ride(1, requested_at=dt.datetime(2024, 5, 1, 23, 59, 59)), ride(2, requested_at=dt.datetime(2024, 5, 2))])
    assert [r.ride_id for r in ride_reports.after_date(df, "2024-05-01").collect()] == [2]


def test_ties_are_kept_for_driver_maximum_and_mean_comparison_is_exact(spark):
    df = rides_df(spark, [ride(1, fare="10.00"), ride(2, fare="10.00"), ride(3, fare="3.00"), ride(4, driver="Hari", fare="1.00")])
    assert sorted(r.ride_id for r in ride_reports.max_fare_rides(df).collect()) == [1, 2, 4]
    assert sorted(r.ride_id for r in ride_reports.above_average(df).collect()) == [1, 2]


def test_delete_below_rating_keeps_unrated(spark):
    df = rides_df(spark, [ride(1, rating="1.5"), ride(2, rating=None), ride(3, rating="4.0")])
    assert sorted(r.ride_id for r in ride_reports.delete_below_rating(df, 2.0).collect()) == [2, 3]


def test_phone_updates_later_overwrite_earlier(spark):
    df = rides_df(spark, [ride(999, driver="Anita Rai"), ride(1001, driver="Anita Rai"), ride(1002, driver="anita rai")])
    upd = [("Anita Rai", None, "987654321"), ("Anita Rai", 1000, "9876543210")]
    got = {r.ride_id: r.p for r in df.select("ride_id", ride_reports.phone_updates_column(upd).alias("p")).collect()}
    assert got == {999: "987654321", 1001: "9876543210", 1002: None}


def test_join_rows(spark):
    drivers = spark.createDataFrame([(1, "Ramesh", 1), (2, "Anita", 1), (3, "Hari", 2), (4, "Maya", None)], "driver_id long, name string, vehicle_type_id long")
    types = spark.createDataFrame([(1, "Bike"), (2, "Car"), (3, "Electric")], "vehicle_type_id long, type_name string")
    on = drivers["vehicle_type_id"] == types["vehicle_type_id"]
    count = {how: drivers.join(types, on, how).count() for how in ("inner", "left", "right", "full")}
    assert count == {"inner": 3, "left": 4, "right": 4, "full": 5}
    assert [r.name for r in drivers.join(types, on, "left_anti").collect()] == ["Maya"]


def test_not_in_with_a_null_returns_nothing(spark):
    vehicles = spark.createDataFrame([(1, "A"), (2, "B"), (None, "C")], "vehicle_id long, plate_number string")
    with_null = spark.createDataFrame([(1,), (None,)], "vehicle_id long")
    without = spark.createDataFrame([(1,)], "vehicle_id long")
    empty = spark.createDataFrame([], "vehicle_id long")
    assert trip_reports.idle_not_in(vehicles, with_null).count() == 0
    assert [r.vehicle_id for r in trip_reports.idle_not_in(vehicles, without).collect()] == [2]
    assert trip_reports.idle_not_in(vehicles, empty).count() == 3
    assert sorted((r.vehicle_id is None, r.vehicle_id) for r in trip_reports.idle(vehicles, with_null).collect()) == [(False, 2), (True, None)]


def test_parameters_are_bound_not_spliced(spark):
    trips = spark.createDataFrame([(1, 3, "completed", T0, Decimal("5.00")), (2, 4, "cancelled", T0, Decimal("6.00"))],
                                  "trip_id long, driver_id long, status string, requested_at timestamp_ntz, base_fare decimal(10,2)")
    assert [r.trip_id for r in trip_reports.for_driver(spark, trips, 3).collect()] == [1]
    assert trip_reports.for_driver(spark, trips, 3, "x' OR 'a'='a").count() == 0
    with pytest.raises(TypeError):
        trip_reports.for_driver(spark, trips, "3 OR 1=1")


def test_scorecard_counts_zero_trip_drivers(spark):
    drivers = spark.createDataFrame([(1, "A"), (2, "A"), (3, "C")], "driver_id long, name string")
    trips = spark.createDataFrame(
        [(1, "completed", Decimal("4.0")), (1, "cancelled", None), (1, "cancelled", None), (2, "completed", Decimal("5.0")), (9, "completed", None)],
        "driver_id long, status string, driver_rating decimal(2,1)")
    got = {r.driver_id: (r.total_trips, r.completed_trips, r.cancelled_trips, r.cancellation_rate, r.avg_rating)
           for r in trip_reports.scorecard(drivers, trips).collect()}
    assert got == {1: (3, 1, 2, Decimal("66.67"), Decimal("4.00")), 2: (1, 1, 0, Decimal("0.00"), Decimal("5.00")), 3: (0, 0, 0, None, None)}


def test_child_totals_do_not_inflate(spark):
    drivers = spark.createDataFrame([(1,), (2,)], "driver_id long")
    trips = spark.createDataFrame([(1, Decimal("1.00"))] * 3, "driver_id long, base_fare decimal(10,2)")
    assignments = spark.createDataFrame([(1,)] * 2, "driver_id long")
    got = {r.driver_id: (r.trips, r.assignments, r.total_base_fare) for r in trip_reports.child_totals(drivers, trips, assignments).collect()}
    assert got == {1: (3, 2, Decimal("3.00")), 2: (0, 0, Decimal("0.00"))}


def test_driver_deletes_refuse_referenced_and_cascade_others(spark):
    drivers = spark.createDataFrame([(1,), (2,)], "driver_id long")
    licences = spark.createDataFrame([(10, 1), (11, 2), (12, 2)], "license_id long, driver_id long")
    assignments = spark.createDataFrame([(20, 2)], "assignment_id long, driver_id long")
    trips = spark.createDataFrame([(1,)], "driver_id long")
    ids = spark.createDataFrame([(1,), (2,), (3,), (2,)], "driver_id long")
    report, _ = plan_driver_deletes(drivers, licences, assignments, trips, ids)
    got = {r.driver_id: (r.deleted, r.licenses_removed, r.assignments_removed) for r in report.collect()}
    assert got == {1: (False, 0, 0), 2: (True, 2, 1), 3: (False, 0, 0)}


def test_top_trip_and_page(spark):
    trips = spark.createDataFrame([(i, i % 2, T0 + dt.timedelta(minutes=i), Decimal(i % 5)) for i in range(1, 21)],
                                  "trip_id long, driver_id long, requested_at timestamp_ntz, fare_amount decimal(10,2)")
    drivers = spark.createDataFrame([(0, "Even")], "driver_id long, name string")
    top = {(r.driver_id, r.place): (r.trip_id, r.driver_name) for r in trip_windows.top_per_driver(trips, drivers, 2).collect()}
    assert top == {(0, 1): (4, "Even"), (0, 2): (14, "Even"), (1, 1): (9, None), (1, 2): (19, None)}
    page = [(r.position, r.trip_id) for r in trip_windows.page(trips, 5, 3).collect()]
    assert page == [(6, 6), (7, 7), (8, 8)]
    assert trip_windows.page(trips, 30, 3).count() == 0
    # Five thousand trips over more than an hour, not quite in id order.
    many = spark.range(5000).select(
        F.col("id").alias("trip_id"),
        (F.lit("2024-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id") - F.col("id") % 4 * 2)).alias("requested_at"),
    )
    ordered = [r.trip_id for r in many.orderBy("requested_at", "trip_id").collect()]
    for m, n in ((4790, 130), (4990, 50), (0, 1)):
        deep = trip_windows.page(many, m, n).orderBy("position").collect()
        assert [r.trip_id for r in deep] == ordered[m : m + n] and deep[0].position == m + 1
    ma = {r.trip_id: r.moving_avg for r in trip_windows.moving_average(trips.where(F.col("driver_id") == 1), 3).collect()}
    assert ma[1] == Decimal("1.00") and ma[3] == Decimal("2.00") and ma[5] == Decimal("1.33")


@pytest.mark.parametrize("grain", ["day", "week", "month", "hour"])
def test_trips_over_time_grains(spark, grain):
    base = dt.datetime(2024, 3, 10, 14, 5)
    rows = [(i, "completed" if i % 3 else "cancelled", base + dt.timedelta(hours=7 * i),
             base + dt.timedelta(hours=7 * i, minutes=i) if i % 3 else None) for i in range(60)]
    trips = spark.createDataFrame(rows, "trip_id long, status string, requested_at timestamp_ntz, completed_at timestamp_ntz")
    out = trip_reports.over_time(trips, grain).collect()
    assert sum(r.trips for r in out) == 60
    assert sum(r.completed_trips for r in out) == 40
    starts = [r.period_start for r in out]
    if grain == "week":
        assert all(s.weekday() == 0 and s.hour == 0 for s in starts)
    if grain == "month":
        assert all(s.day == 1 for s in starts)
    with pytest.raises(ValueError):
        trip_reports.over_time(trips, "year")


def test_unit_load_rejects_a_unit_whole(spark, scratch):
    from tripyard.plans.changes import load_units
    from tripyard.schemas import DRIVER_SCHEMA, TRIP_COLUMNS

    drivers = spark.createDataFrame([(1, "Old", None, None, "active", T0)], DRIVER_SCHEMA)
    trips = spark.createDataFrame([], "trip_id long, driver_id long")
    d_rows = spark.createDataFrame(
        [(10, "2", "Ramesh", None, None, "active", "2024-01-01 00:00:00"), (11, "3", "Anita", None, None, "active", "2024-01-01 00:00:00")],
        "unit_id long, " + ", ".join(f"{c} string" for c in DRIVER_SCHEMA.fieldNames()),
    )

    def trip(unit, trip_id, driver, fare, rating):
        values = {c: None for c in TRIP_COLUMNS}
        values.update(trip_id=str(trip_id), driver_id=str(driver), passenger_id="1", pickup_location_id="1", dropoff_location_id="2",
                      base_fare=fare, tip_amount="0", discount_amount="0", surge_multiplier="1", distance_km="1",
                      status="completed", requested_at="2024-01-02 00:00:00", completed_at="2024-01-02 00:10:00", driver_rating=rating)
        return (unit, *[values[c] for c in TRIP_COLUMNS])

    t_rows = spark.createDataFrame(
        [trip(10, 100, 2, "250", "4.5"), trip(10, 101, 2, "250", "4.0"), trip(11, 102, 3, "250", "99"), trip(11, 103, 3, "-250", "4.0")],
        "unit_id long, " + ", ".join(f"{c} string" for c in TRIP_COLUMNS),
    )
    report = {r.unit_id: (r.accepted, r.rows, r.bad_rows) for r in load_units(spark, d_rows, t_rows, drivers, trips, scratch).collect()}
    assert report == {10: (True, 3, 0), 11: (False, 3, 2)}
    assert [r.driver_id for r in spark.read.parquet(f"{scratch}/drivers").collect()] == [2]
    assert sorted(r.trip_id for r in spark.read.parquet(f"{scratch}/trips").collect()) == [100, 101]
    rules = {r.row_id: list(r.broken) for r in spark.read.parquet(f"{scratch}/rejected_rows").collect()}
    assert "driver_rating_type" in rules[102] and "base_fare_check" in rules[103]


def test_trip_calendar_fills_days_without_trips(spark, scratch):
    import os

    root = os.path.join(scratch, "tables")
    rows = [(1, dt.datetime(2024, 3, 1, 9)), (2, dt.datetime(2024, 3, 1, 18)), (3, dt.datetime(2024, 3, 4, 7))]
    spark.createDataFrame(rows, "trip_id long, requested_at timestamp_ntz").write.parquet(f"{root}/trips.parquet")
    got = [(r.full_date.day, r.day_of_week, r.trips) for r in trip_reports.trip_calendar(spark, root).orderBy("full_date").collect()]
    assert got == [(1, 5, 2), (2, 6, 0), (3, 0, 0), (4, 1, 1)]
    empty = os.path.join(scratch, "empty")
    spark.createDataFrame([], "trip_id long, requested_at timestamp_ntz").write.parquet(f"{empty}/trips.parquet")
    assert trip_reports.trip_calendar(spark, empty).count() == 0
