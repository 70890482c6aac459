"""Shifts and overlaps on small time lines that cross midnight."""

import datetime as dt
from decimal import Decimal

import pytest

from tripyard.plans.trip_timeline import overlapping_trips, shifts

COLUMNS = (
    "trip_id long, driver_id long, passenger_id long, vehicle_id long, requested_at timestamp_ntz, completed_at timestamp_ntz, "
    "base_fare decimal(10,2), surge_multiplier decimal(4,2), tip_amount decimal(8,2), discount_amount decimal(8,2)"
)


def at(day, hour, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


@pytest.fixture
def trips(spark):
    def make(*spans):
        money = Decimal(10), Decimal(1), Decimal(0), Decimal(0)
        rows = [(i, driver, i, vehicle, begin, end, *money) for i, (driver, vehicle, begin, end) in enumerate(spans)]
        return spark.createDataFrame(rows, COLUMNS)

    return make


def test_shift_runs_past_midnight_until_a_long_pause(trips):
    rows = trips(
        (1, 1, at(1, 23), at(2, 6)),
        (1, 1, at(2, 1), at(2, 2)),
        (1, 1, at(2, 9), None),
        (1, 1, at(2, 13), at(2, 12)),
        (1, 1, at(2, 17, 1), at(2, 17, 31)),
        (1, 1, at(2, 17, 1), at(2, 17, 11)),
        (2, 1, at(2, 1), at(2, 2)),
    )
    found = {(r.driver_id, r.shift_start): (r.shift_end, r.trips, r.busy_minutes, r.total_fare) for r in shifts(rows).collect()}
    assert found == {
        (1, at(1, 23)): (at(2, 13), 4, Decimal("420.0"), Decimal(40)),
        (1, at(2, 17, 1)): (at(2, 17, 31), 2, Decimal("30.0"), Decimal(20)),
        (2, at(2, 1)): (at(2, 2), 1, Decimal("60.0"), Decimal(10)),
    }
    assert shifts(rows, dt.timedelta(hours=5)).count() == 2


def test_only_trips_under_way_count_as_overlaps(trips):
    rows = trips(
        (1, 5, at(1, 23), at(2, 6)),
        (1, None, at(2, 5), at(2, 7)),
        (1, None, at(2, 6), at(2, 8)),
        (1, 6, at(2, 6), at(2, 6)),
        (2, 5, at(3, 1), at(3, 2)),
        (3, 5, at(3, 1), at(3, 2)),
    )
    found = {tuple(r) for r in overlapping_trips(rows).collect()}
    assert found == {(1, "driver", 1, 1), (2, "driver", 1, 1), (4, "vehicle", 5, 1), (5, "vehicle", 5, 1)}
