"""Account lookups, ride files with line feeds, landed movies of any id, the
lookup layout and trailing averages. All rows are made up for the tests."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripyard.operators.sequences import with_trailing_sum
from tripyard.operators.rules import broken_rules
from tripyard.plans import changes, normalize, ride_loads, ride_reports, trip_reports
from tripyard.plans.quality import trip_rules
from tripyard.plans.ride_rules import loaded_rides
from tripyard.schemas import RIDE_COLUMNS
from tripyard.sources.landing import landed_names, read_movie_documents, write_documents
from tripyard.sources.tables import read_table


def test_accounts_are_found_by_cleaned_name(spark):
    rides = spark.createDataFrame([(1, " ANN  lee", "bob"), (2, "nobody", "Ann Lee"), (3, None, "BOB"), (4, "ann\tLEE", "x")], "ride_id long, driver_name string, passenger_name string")
    accounts = spark.createDataFrame([(7, "ann lee"), (5, "Ann  Lee "), (9, "Bob"), (8, None)], "id long, name string")
    drivers = normalize.account_lookup(accounts.withColumnRenamed("id", "driver_id"), "driver_id")
    passengers = normalize.account_lookup(accounts.withColumnRenamed("id", "passenger_id"), "passenger_id")
    found = normalize.with_account_ids(rides, drivers, passengers).collect()
    assert sorted(map(tuple, found)) == [(1, 5, 9), (2, None, 5), (3, None, 9), (4, 5, None)]


def test_an_ambiguous_name_stops_the_lookup(spark):
    rides = spark.createDataFrame([(1, "ann lee", "bob"), (2, "cid", "bob")], "ride_id long, driver_name string, passenger_name string")
    passengers = spark.createDataFrame([("Bob", 1)], "name string, passenger_id long")
    unused = spark.createDataFrame([("Ann Lee", 1), ("Cid", 2), ("Dora", 3), ("Dora", 3), (None, 4), (None, 5)], "name string, driver_id long")
    assert normalize.with_account_ids(rides, unused, passengers).count() == 2
    with pytest.raises(Exception, match="Cid"):
        normalize.with_account_ids(rides, unused.union(unused.where("name = 'Cid'")), passengers).count()


def test_every_loaded_ride_is_looked_up_once(spark, sf0001):
    found = normalize.scalar_lookup(spark, sf0001)
    assert found.count() == found.select("ride_id").distinct().count() == loaded_rides(read_table(spark, sf0001, "rides")).count()
    assert found.where("driver_id is not null").count() > 0


def test_a_line_feed_in_a_name_stays_in_its_ride(spark, scratch):
    os.makedirs(f"{scratch}/files")
    row = '{},"Ann\nLee","say ""hi""\r\nthere",Here,There,10.00,1.00,completed,2024-05-01 10:00:00,2024-05-01 10:10:00,4.0,cash\n'
    with open(f"{scratch}/files/rides_20240501.csv", "w", newline="") as out:
        out.write(",".join(RIDE_COLUMNS) + "\n" + row.format(1) + row.format(2))
    loaded = ride_loads.truncate_reload(spark, f"{scratch}/files", f"{scratch}/rides", f"{scratch}/rejected").orderBy("ride_id").collect()
    assert [(r.ride_id, r.driver_name) for r in loaded] == [(1, "Ann\nLee"), (2, "Ann\nLee")] and loaded[1].passenger_name == 'say "hi"\r\nthere'
    report = ride_loads.load_whole_files(spark, f"{scratch}/files", f"{scratch}/whole", f"{scratch}/audit").first()
    assert (report.accepted, report.row_count) == (True, 2)


def test_landed_movies_of_any_id_are_read(spark, scratch):
    rows = [("tt1", '{"imdbID": "tt1"}'), ("ev77", '{\n"imdbID": "ev77"}'), ("search_moon", '{"keyword": "moon", "results": []}')]
    folder = f"{scratch}/landing folder"
    assert write_documents(spark.createDataFrame(rows, "name string, body string"), "name", "body", folder) == 3
    assert sorted(r.imdbID for r in read_movie_documents(spark, folder).collect()) == ["ev77", "tt1"]
    assert {r.name for r in landed_names(spark, folder).collect()} == {"tt1", "ev77", "search_moon"}


def files_read(layout, **conditions):
    """Files whose row groups can hold the looked-up rows, by their statistics."""
    ranges = layout.groupBy(F.input_file_name().alias("file")).agg(*(f(c).alias(f"{c}_{n}") for c in ("driver_id", "requested_at") for n, f in (("min", F.min), ("max", F.max)))).collect()
    return sum(all(r[f"{c}_min"] <= high and r[f"{c}_max"] >= low for c, (low, high) in conditions.items()) for r in ranges), len(ranges)


def test_day_and_driver_lookups_read_few_files(spark, data_dir, scratch):
    from datetime import datetime

    trips = read_table(spark, os.path.join(data_dir, "sf0.1"), "trips")
    trip_reports.write_lookup_layout(trips, f"{scratch}/layout")
    layout = spark.read.parquet(f"{scratch}/layout")
    read, of = files_read(layout, requested_at=(datetime(2025, 3, 4), datetime(2025, 3, 5)))
    assert read <= 0.3 * of
    read, of = files_read(layout, driver_id=(7, 7))
    assert read <= 0.5 * of


@pytest.mark.parametrize("n", [1, 2, 5, 40])
def test_trailing_sums_match_plain_windows(spark, n):
    rows = [(g, f"2024-01-{1 + (i * i) % 23:02} 0{i % 9}:00:00", i, None if i % 11 == 0 else Decimal(i)) for g in (1, 2, None) for i in range(60)]
    df = spark.createDataFrame(rows, "g long, ts string, id long, v decimal(10,2)").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    found = {(r.g, r.id): (r.total, r.n_rows) for r in with_trailing_sum(df, "g", "ts", "id", "v", n, "total", "n_rows").collect()}
    for group in (1, 2, None):
        own = sorted((ts, i, v or 0) for g, ts, i, v in rows if g == group)
        for at, (_, i, _) in enumerate(own):
            window = own[max(0, at + 1 - n) : at + 1]
            assert (found[group, i][0] or 0, found[group, i][1]) == (sum(v for *_, v in window), len(window))


def test_redelivery_check_reads_only_touched_blocks(spark, scratch, sf0001):
    rides = loaded_rides(read_table(spark, sf0001, "rides")).limit(3).withColumn("n", F.monotonically_increasing_id())
    stored = [rides.withColumn("ride_id", F.lit(block * ride_loads.RIDE_BLOCK_SIZE) + F.col("n") % 3) for block in range(5)]
    for part in stored:
        ride_loads.append_new_rides(spark, part, f"{scratch}/rides")
    before = ride_loads.read_blocked_rides(spark, f"{scratch}/rides").count()
    for block in (1, 2, 3):
        assert path_of(f"{scratch}/rides", block)
        os.rename(path_of(f"{scratch}/rides", block), f"{scratch}/away-{block}")
        os.makedirs(path_of(f"{scratch}/rides", block))
        open(f"{path_of(f'{scratch}/rides', block)}/broken.parquet", "w").write("not read")
    ride_loads.append_new_rides(spark, stored[0].union(stored[4]), f"{scratch}/rides")
    kept = spark.read.schema(ride_loads.TARGET_SCHEMA).parquet(f"{scratch}/rides").where("ride_block in (0, 4)").count()
    assert before == kept * 5 // 2


def path_of(folder, block):
    return f"{folder}/ride_block={block}"


def test_rides_delivered_once_keep_column_pruning(spark, sf001):
    report = ride_reports.revenue_by_city(spark, sf001)
    report.write.format("noop").mode("overwrite").save()
    plan = report._jdf.queryExecution().executedPlan().toString()
    once = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "completed_at" not in once and "source_file" not in once


def test_the_first_valid_row_of_a_trip_is_appended(spark, sf0001, scratch):
    trips = read_table(spark, sf0001, "trips")
    trips = trips.where(F.size(broken_rules(trip_rules())) == 0).orderBy("trip_id").limit(1)
    batch = trips.withColumn("trip_id", F.lit(10**9).cast("long")).crossJoin(spark.createDataFrame([(1,), (2,), (3,)], "batch_row int"))
    batch = batch.withColumn("tip_amount", F.when(F.col("batch_row") > 1, F.col("batch_row")).cast("decimal(8,2)"))
    assert [r.tip_amount for r in changes.append_trip_batch(spark, batch, trips, scratch).collect()] == [2]
