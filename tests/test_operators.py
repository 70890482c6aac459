"""Skew-safe operators checked against Spark's plain window functions on
inputs with one hot group, ties, NULLs and repeated rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripyard.operators.keys import assign_surrogate_keys, first_per_key, insert_if_absent
from tripyard.operators.ranking import rank_values
from tripyard.operators.sequences import value_at_offset, with_neighbours, with_positions


def skewed_trips(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        driver = 7 if rnd.random() < 0.35 else (None if rnd.random() < 0.03 else rnd.randint(1, 30))
        # few distinct seconds so equal timestamps occur within a driver
        ts = base + dt.timedelta(days=rnd.randint(0, 40), seconds=rnd.randint(0, 3) * 3600)
        fare = Decimal(rnd.randint(0, 400)) / 4
        rows.append((i, driver, None if rnd.random() < 0.01 else ts, fare))
    return spark.createDataFrame(rows, "trip_id long, driver_id long, requested_at timestamp_ntz, fare_amount decimal(10,2)")


@pytest.mark.parametrize("chunk", ["day", "hour"])
def test_positions_and_running_sums_match_windows(spark, chunk):
    df = skewed_trips(spark)
    ours = with_positions(df, "driver_id", "requested_at", "trip_id", value="fare_amount", chunk=chunk)
    rows_w = Window.partitionBy("driver_id").orderBy("requested_at", "trip_id")
    range_w = Window.partitionBy("driver_id").orderBy("requested_at")
    plain = df.select(
        "trip_id",
        F.row_number().over(rows_w).alias("_pos"),
        F.sum("fare_amount").over(rows_w.rowsBetween(Window.unboundedPreceding, 0)).alias("_rows_prefix"),
        F.sum("fare_amount").over(range_w).alias("_range_prefix"),
    )
    a = {r.trip_id: (r._pos, r._rows_prefix, r._range_prefix) for r in ours.collect()}
    b = {r.trip_id: (r._pos, r._rows_prefix, r._range_prefix) for r in plain.collect()}
    assert a == b


def test_neighbours_match_lag_and_lead(spark):
    df = with_positions(skewed_trips(spark), "driver_id", "requested_at", "trip_id")
    prev = value_at_offset(df, "driver_id", "_pos", "fare_amount", -1, "prev")
    both = value_at_offset(prev, "driver_id", "_pos", "fare_amount", 1, "next")
    w = Window.partitionBy("driver_id").orderBy("requested_at", "trip_id")
    plain = df.select("trip_id", F.lag("fare_amount").over(w).alias("prev"), F.lead("fare_amount").over(w).alias("next"))
    assert {r.trip_id: (r.prev, r.next) for r in both.collect()} == {r.trip_id: (r.prev, r.next) for r in plain.collect()}


@pytest.mark.parametrize("chunk", ["day", "hour"])
def test_chunked_lag_and_lead_match_windows(spark, chunk):
    df = skewed_trips(spark)
    ours = with_neighbours(df, "driver_id", "requested_at", "trip_id", "fare_amount", "prev", "next", chunk=chunk)
    w = Window.partitionBy("driver_id").orderBy("requested_at", "trip_id")
    plain = df.select("trip_id", F.lag("fare_amount").over(w).alias("prev"), F.lead("fare_amount").over(w).alias("next"))
    assert {r.trip_id: (r.prev, r.next) for r in ours.collect()} == {r.trip_id: (r.prev, r.next) for r in plain.collect()}


def test_ranks_match_rank_and_dense_rank(spark):
    df = skewed_trips(spark).union(spark.createDataFrame([(99999, 1, dt.datetime(2024, 1, 1), None)], "trip_id long, driver_id long, requested_at timestamp_ntz, fare_amount decimal(10,2)"))
    ours = rank_values(df, "fare_amount", "r", "d")
    w = Window.orderBy(F.col("fare_amount").desc())
    plain = df.where("fare_amount is not null").select("trip_id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"))
    got = {r.trip_id: (r.r, r.d) for r in ours.collect()}
    assert got.pop(99999) == (None, None)
    assert got == {r.trip_id: (r.r, r.d) for r in plain.collect()}


def test_window_rows(spark):
    rows = [
        (1, "Ramesh", dt.datetime(2024, 1, 1), Decimal(450)),
        (2, "Ramesh", dt.datetime(2024, 1, 2), Decimal(320)),
        (3, "Ramesh", dt.datetime(2024, 1, 3), Decimal(320)),
        (4, "Anita", dt.datetime(2024, 1, 1), Decimal(500)),
        (5, "Anita", dt.datetime(2024, 1, 2), Decimal(275)),
    ]
    df = spark.createDataFrame(rows, "trip_id long, driver string, requested_at timestamp_ntz, fare_amount decimal(10,2)")
    pos = with_positions(df, "driver", "requested_at", "trip_id", value="fare_amount")
    pos = value_at_offset(pos, "driver", "_pos", "fare_amount", -1, "prev")
    ranked = rank_values(pos, "fare_amount", "rank", "dense_rank")
    got = {r.trip_id: (r._pos, r["rank"], r.dense_rank, r._range_prefix, r.prev) for r in ranked.collect()}
    assert got == {
        1: (1, 2, 2, Decimal(450), None),
        2: (2, 3, 3, Decimal(770), Decimal(450)),
        3: (3, 3, 3, Decimal(1090), Decimal(320)),
        4: (1, 1, 1, Decimal(500), None),
        5: (2, 5, 4, Decimal(775), Decimal(500)),
    }


def test_first_per_key_orders_nulls_first_and_collapses_copies(spark):
    rows = [(1, "b", "x"), (1, None, "z"), (1, "a", None)] + [(2, "f", "y")] * 500
    df = spark.createDataFrame(rows, "k long, src string, v string")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], ["src"]).collect())
    assert got == [(1, None, "z"), (2, "f", "y")]


def test_surrogate_keys_unique_dense_and_stable(spark):
    names = spark.createDataFrame([(f"n{i}",) for i in range(500)], "name string")
    keyed = assign_surrogate_keys(names, ["name"], "k", start_after=10, buckets=7)
    keys = [r.k for r in keyed.collect()]
    assert sorted(keys) == list(range(11, 511))
    again = assign_surrogate_keys(names.orderBy(F.rand(3)).repartition(5), ["name"], "k", start_after=10, buckets=7)
    assert {r.name: r.k for r in keyed.collect()} == {r.name: r.k for r in again.collect()}


def test_insert_if_absent_treats_null_keys_as_new(spark):
    existing = spark.createDataFrame([(1,), (None,)], "k long")
    batch = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    assert sorted((r.k is None, r.k) for r in insert_if_absent(existing, batch, ["k"]).collect()) == [(False, 2), (True, None)]
