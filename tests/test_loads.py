"""Laws of the writing jobs: reruns change nothing, restarts resume,
redelivered rides are not inserted twice, facts + rejects = extract."""

import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripyard.operators import storage
from tripyard.operators.storage import latest_version
from tripyard.plans import movies, normalize, ride_loads, warehouse
from tripyard.plans.ride_rules import loaded_rides, split_rides
from tripyard.schemas import RIDE_COLUMNS
from tripyard.sources.ride_files import write_ride_files
from tripyard.sources.tables import read_table
from tripyard.streaming.ride_ingest import IngestPaths, ingest_new_files


def staged_files(spark, root, scratch):
    """Write the sample rides back out as daily CSV files; return the
    (file name, path) pairs in name order."""
    staged = os.path.join(scratch, "staged")
    write_ride_files(read_table(spark, root, "rides"), staged)
    out = []
    for d in sorted(os.listdir(staged)):
        if d.startswith("source_file="):
            part = [f for f in os.listdir(os.path.join(staged, d)) if f.endswith(".csv")][0]
            out.append((d.split("=", 1)[1], os.path.join(staged, d, part)))
    return out


def deliver(files, landing):
    os.makedirs(landing, exist_ok=True)
    for name, path in files:
        shutil.copyfile(path, os.path.join(landing, name))


def as_set(df):
    return {tuple(r) for r in df.select(*RIDE_COLUMNS).collect()}


@pytest.fixture(scope="module")
def files(spark, sf0001, tmp_path_factory):
    return staged_files(spark, sf0001, str(tmp_path_factory.mktemp("ridefiles")))


def test_csv_reload_equals_loaded_rides_and_is_repeatable(spark, sf0001, files, scratch):
    landing = os.path.join(scratch, "landing")
    deliver(files, landing)
    first = as_set(ride_loads.truncate_reload(spark, landing, f"{scratch}/rides", f"{scratch}/quarantine"))
    again = as_set(ride_loads.truncate_reload(spark, landing, f"{scratch}/rides", f"{scratch}/quarantine"))
    assert first == again == as_set(loaded_rides(read_table(spark, sf0001, "rides")))
    raw = read_table(spark, sf0001, "rides")
    valid, _ = split_rides(raw)
    quarantined = spark.read.parquet(latest_version(spark, f"{scratch}/quarantine"))
    assert quarantined.count() == raw.count() - valid.count()
    assert quarantined.where(F.size("broken_rules") == 0).count() == 0


def test_stream_resumes_and_never_duplicates(spark, sf0001, files, scratch):
    paths = IngestPaths(f"{scratch}/landing", f"{scratch}/rides", f"{scratch}/audit", f"{scratch}/quarantine", f"{scratch}/ckpt")
    half = len(files) // 2
    deliver(files[:half], paths.landing)
    ingest_new_files(spark, paths)
    # a missed day: the rest arrives at once, plus an empty file
    deliver(files[half:], paths.landing)
    with open(os.path.join(paths.landing, "rides_20991231.csv"), "w") as fh:
        fh.write(",".join(RIDE_COLUMNS) + "\n")
    ingest_new_files(spark, paths)
    before = spark.read.parquet(paths.target).count()
    ingest_new_files(spark, paths)
    rides = spark.read.parquet(paths.target)
    assert rides.count() == before == rides.select("ride_id").distinct().count()
    assert as_set(rides) == as_set(loaded_rides(read_table(spark, sf0001, "rides")))
    audit = {r.filename: r for r in spark.read.parquet(paths.audit).collect()}
    assert len(audit) == len(files) + 1
    assert audit["rides_20991231.csv"].row_count == 0 and audit["rides_20991231.csv"].processed_at is not None
    raw_counts = {r.source_file: r["count"] for r in read_table(spark, sf0001, "rides").groupBy("source_file").count().collect()}
    assert all(audit[n].row_count == c for n, c in raw_counts.items())
    assert str(audit[files[0][0]].batch_date) == f"{files[0][0][6:10]}-{files[0][0][10:12]}-{files[0][0][12:14]}"


def shuffled_rows(df):
    """Compute ``df`` and count the rows that its shuffles wrote."""
    df.collect()
    rows, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        written = node.metrics().get("shuffleRecordsWritten")
        rows += written.get().value() if written.isDefined() else 0
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return rows


def test_stream_moves_only_repeated_rides_between_tasks(spark, sf0001, files, scratch, monkeypatch):
    paths = IngestPaths(f"{scratch}/landing", f"{scratch}/rides", f"{scratch}/audit", f"{scratch}/quarantine", f"{scratch}/ckpt")
    moved, write_table = [], storage.write_table

    def counting_write(df, path, *args, **kwargs):
        if "passenger_name" in df.columns:
            moved.append(shuffled_rows(df))
        write_table(df, path, *args, **kwargs)

    monkeypatch.setattr(storage, "write_table", counting_write)
    half = len(files) // 2
    for part in (files[:half], files[half:]):
        deliver(part, paths.landing)
        ingest_new_files(spark, paths)
    rides = read_table(spark, sf0001, "rides")
    valid, rejected = split_rides(rides)
    repeated = valid.groupBy("ride_id").count().where("count > 1").agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    assert len(moved) == 6
    assert sum(moved) <= repeated + rejected.count() < rides.count() // 10
    assert as_set(spark.read.parquet(paths.target)) == as_set(loaded_rides(rides))


def test_whole_file_loads_reject_files_with_bad_rows(spark, sf0001, files, scratch):
    landing = os.path.join(scratch, "landing")
    deliver(files[:3], landing)
    name, path = files[0]
    lines = open(path).read().splitlines()
    # the same ride twice in one file makes the file bad
    with open(os.path.join(landing, name), "w") as fh:
        fh.write("\n".join(lines + [lines[1]]) + "\n")
    with open(os.path.join(landing, "rides_20991231.csv"), "w") as fh:
        fh.write(lines[0] + "\n")
    report = {r.filename: r for r in ride_loads.load_whole_files(spark, landing, f"{scratch}/rides", f"{scratch}/audit").collect()}
    assert not report[name].accepted and report[name].bad_rows >= 2
    assert tuple(report["rides_20991231.csv"])[1:] == (True, 0, 0)
    audited = {r.filename for r in spark.read.parquet(f"{scratch}/audit").collect()}
    assert name not in audited and audited == {n for n, r in report.items() if r.accepted}
    rerun = ride_loads.load_whole_files(spark, landing, f"{scratch}/rides", f"{scratch}/audit").collect()
    assert [r.filename for r in rerun] == [name]


def test_normalization_rerun_keeps_ids_and_round_trips(spark, sf0001, scratch):
    first = {n: {tuple(r) for r in df.collect()} for n, df in normalize._normalized(spark, sf0001, scratch).items()}
    second = {n: {tuple(r) for r in df.collect()} for n, df in normalize._normalized(spark, sf0001, scratch).items()}
    assert first == second
    tables = normalize._normalized(spark, sf0001, scratch)
    trips, drivers, locs = tables["trips"], tables["drivers"], tables["locations"]
    back = trips.join(drivers, "driver_id").join(locs.withColumnRenamed("location_id", "pickup_location_id"), "pickup_location_id")
    from tripyard.functions.text import clean_name

    loaded = loaded_rides(read_table(spark, sf0001, "rides")).where(F.col("fare_amount") > 0)
    want = {(r.ride_id, r.n, r.pickup_city) for r in loaded.select("ride_id", clean_name("driver_name").alias("n"), "pickup_city").collect()}
    assert {(r.trip_id, r.name, r.city_name) for r in back.collect()} == want
    for table in ("drivers", "passengers", "locations", "payment_methods"):
        ids = tables[table].select(tables[table].columns[0])
        assert ids.count() == ids.distinct().count()


def test_warehouse_rerun_inserts_nothing_and_slices_equal_full_load(spark, sf0001, scratch):
    as_of = "2027-01-01 00:00:00"
    full = warehouse.Warehouse(f"{scratch}/full")
    counts = {r.table_name: (r.inserted, r.skipped) for r in warehouse.run_etl(spark, sf0001, full, as_of).collect()}
    trips = read_table(spark, sf0001, "trips").count()
    fact = warehouse.read_fact(spark, full)
    rejects = warehouse.read_rejects(spark, full)
    assert counts["fact_trips"][0] + counts["fact_trips"][1] == trips
    assert fact.count() + rejects.count() == trips
    assert fact.join(rejects.withColumnRenamed("trip_id", "source_trip_id"), "source_trip_id").count() == 0
    assert fact.select("trip_key").distinct().count() == fact.count()
    again = {r.table_name: r.inserted for r in warehouse.run_etl(spark, sf0001, full, as_of).collect()}
    assert set(again.values()) == {0}

    # two time slices: load the early trips first, then everything
    sliced = warehouse.Warehouse(f"{scratch}/sliced")
    warehouse.load_dimensions(spark, sf0001, sliced, as_of)
    all_trips = read_table(spark, sf0001, "trips")
    cancellations = read_table(spark, sf0001, "trip_cancellations")
    early = all_trips.where(F.col("requested_at") < F.lit("2025-06-01").cast("timestamp_ntz"))
    warehouse.load_fact(spark, sliced, warehouse.extract_after(early, cancellations, None))
    mark = warehouse.high_water_mark(spark, sliced)
    warehouse.load_fact(spark, sliced, warehouse.extract_after(all_trips, cancellations, mark))
    cols = [c for c in warehouse.FACT_COLUMNS if not c.endswith("_key") or c == "date_key"]
    assert {tuple(r) for r in warehouse.read_fact(spark, sliced).select(*cols).collect()} == {tuple(r) for r in fact.select(*cols).collect()}


def test_fact_fare_rounds_half_even(spark, sf0001):
    trip = read_table(spark, sf0001, "trips").limit(1).withColumns({
        "base_fare": F.lit("10.10").cast("decimal(10,2)"),
        "surge_multiplier": F.lit("1.25").cast("decimal(4,2)"),
        "tip_amount": F.lit("1.00").cast("decimal(8,2)"),
        "discount_amount": F.lit(None).cast("decimal(8,2)"),
    })
    keys = [c for c in warehouse.FACT_COLUMNS if c.endswith("_key") and c != "trip_key"]
    facts = warehouse.fact_measures(trip.select("*", *[F.lit(1).alias(k) for k in keys]))
    assert [r.fare_amount for r in facts.collect()] == [Decimal("13.62")]  # 12.625 + 1.00


def test_backfill_loads_late_trips_and_resolved_rejects(spark, sf0001, scratch):
    tables = ("drivers", "passengers", "locations", "payment_methods", "promo_codes", "trips", "trip_cancellations")
    for name in tables:
        rows = read_table(spark, sf0001, name)
        rows = rows.where("trip_id % 3 > 0") if name == "trips" else rows.where("driver_id % 5 > 0") if name == "drivers" else rows
        rows.write.parquet(f"{scratch}/older/{name}.parquet")
    wh = warehouse.Warehouse(f"{scratch}/wh")
    warehouse.run_etl(spark, f"{scratch}/older", wh)
    early = {tuple(r) for r in warehouse.read_fact(spark, wh).select(*warehouse.FACT_COLUMNS).collect()}
    waiting = {r.trip_id for r in warehouse.read_rejects(spark, wh).collect()}
    months = {tuple(r) for r in warehouse.backfill(spark, sf0001, wh).collect()}
    fact = warehouse.read_fact(spark, wh).select(*warehouse.FACT_COLUMNS)
    loaded = {tuple(r) for r in fact.collect()}
    rejected = {r.trip_id for r in warehouse.read_rejects(spark, wh).collect()}
    assert early < loaded and waiting > rejected & waiting
    assert fact.select("trip_key").distinct().count() == len(loaded)
    assert not {r[1] for r in loaded} & rejected
    assert all(source == done + left for _, source, done, left, _ in months)
    assert sum(m[1] for m in months) == read_table(spark, sf0001, "trips").count()
    assert {tuple(r) for r in warehouse.backfill(spark, sf0001, wh).collect()} == months
    assert {tuple(r) for r in warehouse.read_fact(spark, wh).select(*warehouse.FACT_COLUMNS).collect()} == loaded


def test_movie_landing_is_untouched_and_rerunnable(spark, sf0001, scratch):
    captures = read_table(spark, sf0001, "api_captures")
    landing = f"{scratch}/raw"
    landed = {r.imdb_id: r.payload for r in movies.land_responses(spark, captures, landing, f"{scratch}/misses").collect()}
    files = sorted(f for f in os.listdir(landing) if f.endswith(".json"))
    assert files == sorted(f"{i}.json" for i in landed)
    for imdb_id, payload in landed.items():
        with open(os.path.join(landing, f"{imdb_id}.json"), "rb") as fh:
            assert fh.read() == payload.encode("utf-8")
    movies.land_responses(spark, captures, landing, f"{scratch}/misses")
    assert sorted(f for f in os.listdir(landing) if f.endswith(".json")) == files

    wh = movies.MovieWarehouse(f"{scratch}/star")
    results = movies.search_results(movies.counted_search_pages(captures))
    movies.write_search_lists(results, landing)
    first = movies.load_from_landing(spark, landing, wh)
    second = movies.load_from_landing(spark, landing, wh)
    assert first == second
    assert first["fact_movie"] == first["dim_movie"] == len(landed)


def test_lookup_layout_holds_exactly_the_trips(spark, sf0001, scratch):
    from tripyard.plans import trip_reports

    trips = read_table(spark, sf0001, "trips")
    path = f"{scratch}/layout"
    trip_reports.write_lookup_layout(trips, path)
    layout = spark.read.parquet(path).select(*trips.columns)
    assert layout.exceptAll(trips).count() == 0 and trips.exceptAll(layout).count() == 0
    some = trips.select("driver_id", "status").first()
    direct = trips.where((F.col("driver_id") == some.driver_id) & (F.col("status") == some.status)).select("trip_id")
    looked = trip_reports.lookup(spark.read.parquet(path), some.driver_id, some.status, "2020-01-01", "2030-01-01").select("trip_id")
    assert sorted(r.trip_id for r in looked.collect()) == sorted(r.trip_id for r in direct.collect())
