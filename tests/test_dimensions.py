"""Dimension rules, normalization quarantines and movie loads on rows built here."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tripyard.plans import movies, normalize, warehouse

AS_OF = "2026-07-15 12:00:00"


def test_tenure_boundaries_fall_in_the_younger_bucket(spark):
    rows = [
        (1, dt.datetime(2026, 1, 15, 12, 0)),   # exactly 6 months
        (2, dt.datetime(2026, 1, 15, 11, 59)),
        (3, dt.datetime(2025, 7, 15, 12, 0)),   # exactly 1 year
        (4, dt.datetime(2024, 7, 15, 12, 0)),   # exactly 2 years
        (5, dt.datetime(2024, 7, 15, 11, 0)),
        (6, None),
    ]
    df = spark.createDataFrame(rows, "driver_id long, joined_at timestamp_ntz")
    got = {r.driver_id: r.t for r in df.select("driver_id", warehouse.tenure_bucket(F.col("joined_at"), AS_OF).alias("t")).collect()}
    assert got == {1: "0-6 months", 2: "6-12 months", 3: "6-12 months", 4: "1-2 years", 5: "2+ years", 6: "2+ years"}


def test_region_rules(spark):
    rows = [("USA", "Texas"), ("USA", "texas"), (None, "Ohio"), ("Canada", "Ohio"), ("USA", "Puerto Rico"), ("USA", None), (None, None)]
    df = spark.createDataFrame(rows, "country string, state string")
    got = [r.r for r in df.select(warehouse.region(F.col("country"), F.col("state")).alias("r")).collect()]
    assert got == ["South", "International", "Midwest", "International", "International", "International", "International"]


def test_dimension_load_is_insert_only(spark, scratch):
    wh = warehouse.Warehouse(f"{scratch}/wh")
    first = spark.createDataFrame([(1, "A", "card", True), (2, "B", None, False)], "payment_method_id long, name string, type string, is_active boolean")
    assert warehouse.load_dimension(spark, wh, first, "payment_method_id", "payment_method_key", "dim_payment_method") == 2
    keys = {r.payment_method_id: r.payment_method_key for r in spark.read.parquet(wh.path("dim_payment_method")).collect()}
    changed = spark.createDataFrame([(1, "A renamed", "card", True), (3, "C", "cash", True), (3, "C", "cash", True)], first.schema)
    assert warehouse.load_dimension(spark, wh, changed, "payment_method_id", "payment_method_key", "dim_payment_method") == 1
    after = {r.payment_method_id: (r.payment_method_key, r.name) for r in spark.read.parquet(wh.path("dim_payment_method")).collect()}
    assert after[1] == (keys[1], "A") and after[2][0] == keys[2] and after[3][0] not in keys.values()


def test_normalization_quarantines_long_texts_and_zero_fares(spark, scratch):
    base = dict(ride_distance_km=Decimal("1.00"), ride_status="completed", requested_at=dt.datetime(2024, 1, 1), completed_at=None, rating=None)
    rows = [
        dict(ride_id=1, driver_name="ann  LEE", passenger_name="bo", pickup_city="X", dropoff_city="Y", fare_amount=Decimal("5.00"), payment_method="cash", **base),
        dict(ride_id=2, driver_name="Ann Lee", passenger_name="bo", pickup_city="Y", dropoff_city="X", fare_amount=Decimal("0.00"), payment_method="c" * 31, **base),
        dict(ride_id=3, driver_name="Cy", passenger_name="p " * 60, pickup_city="X", dropoff_city="Y", fare_amount=Decimal("7.00"), payment_method=None, **base),
    ]
    from tripyard.schemas import RIDE_SCHEMA

    loaded = spark.createDataFrame([tuple(r[f.name] for f in RIDE_SCHEMA.fields) for r in rows], RIDE_SCHEMA)
    tables = normalize.normalize_rides(spark, loaded, scratch)
    assert sorted(r.name for r in tables["drivers"].collect()) == ["Ann Lee", "Cy"]
    assert sorted(r.name for r in tables["payment_methods"].collect()) == ["cash"]
    assert [r.name for r in tables["passengers"].collect()] == ["Bo"]
    assert [r.trip_id for r in tables["trips"].collect()] == [1]
    assert [r.trip_id for r in spark.read.parquet(f"{scratch}/quarantine_trips").collect()] == [2]
    assert spark.read.parquet(f"{scratch}/quarantine_payment_methods").count() == 1
    assert spark.read.parquet(f"{scratch}/quarantine_passengers").count() == 1
    normalize.normalize_rides(spark, loaded, scratch)
    for table in ("trips", "payment_methods", "passengers"):
        assert spark.read.parquet(f"{scratch}/quarantine_{table}").count() == 1

    unpaid = normalize.normalize_rides(spark, loaded.where("ride_id = 3").withColumn("passenger_name", F.lit("bo")), f"{scratch}/unpaid")
    assert unpaid["payment_methods"].count() == 0 and unpaid["trips"].count() == 1


def test_empty_source_gives_an_empty_dimension(spark, scratch):
    wh = warehouse.Warehouse(scratch)
    none = spark.createDataFrame([], "payment_method_id long, name string, type string, is_active boolean")
    assert warehouse.load_dimension(spark, wh, none, "payment_method_id", "payment_method_key", "dim_payment_method") == 0
    assert spark.read.parquet(wh.path("dim_payment_method")).count() == 0
    assert warehouse.read_fact(spark, wh).count() == 0


def test_rejects_judged_again_take_the_new_outcome(spark, scratch):
    wh = warehouse.Warehouse(scratch)
    assert warehouse.read_rejects(spark, wh).count() == 0
    first = spark.createDataFrame([(1, "driver"), (2, "date"), (3, "driver"), (4, None)], "trip_id long, reason string")
    assert warehouse._replace_rejects(spark, wh, first) == 3
    again = spark.createDataFrame([(1, None), (3, "promo_code")], "trip_id long, reason string")
    assert warehouse._replace_rejects(spark, wh, again) == 1
    assert {tuple(r) for r in warehouse.read_rejects(spark, wh).collect()} == {(2, "date"), (3, "promo_code")}


def _capture(cid, payload, title="T", year=2000, status=200, minute=0):
    return (cid, "title", title, year, None, None, dt.datetime(2024, 1, 1, 0, minute), status, payload)


def test_movie_star_loads_every_movie_once(spark, scratch):
    # Made-up catalog responses for the test.
    good = {"Title": "Good", "Year": "1999", "Rated": "PG", "Released": "01 Feb 1999", "Runtime": "100 min",
            "Genre": "Drama, Crime", "Director": "D One, D Two", "Country": "USA", "Language": "English",
            "imdbRating": "7.5", "imdbVotes": "1,000", "BoxOffice": "$1,000", "Metascore": "60", "imdbID": "tt01",
            "Response": "True", "Ratings": [{"Source": "Rotten Tomatoes", "Value": "80%"}]}
    sparse = dict(good, Title="N/A", imdbRating="5.0", Genre="Drama, , War", imdbID="tt02")
    unrated = dict(good, Title="Unrated", imdbRating="N/A", imdbID="tt03", Director="D One")
    rows = [
        _capture(1, json.dumps(good, indent=2)),
        _capture(2, json.dumps(good), minute=5),
        _capture(3, json.dumps(sparse)),
        _capture(4, json.dumps(unrated)),
        _capture(5, '{"Response": "False", "Error": "Movie not found!"}'),
        _capture(6, None, status=503),
        _capture(7, "{not json"),
    ]
    captures = spark.createDataFrame(rows, "capture_id long, endpoint string, req_title string, req_year int, keyword string, page int, fetched_at timestamp_ntz, http_status int, payload string")
    landed = {r.imdb_id: r.capture_id for r in movies.landed_responses(captures).collect()}
    assert landed == {"tt01": 1, "tt02": 3, "tt03": 4}
    misses = {r.capture_id: r.error for r in movies.fetch_misses(captures).collect()}
    assert misses == {5: "Movie not found!", 6: None, 7: None}

    wh = movies.MovieWarehouse(f"{scratch}/star")
    counts = movies.load_star(spark, movies.clean_from_payloads(movies.landed_responses(captures)), wh, "2024-06-01")
    assert counts["dim_movie"] == counts["fact_movie"] == 3
    assert counts["dim_genre"] == 4 and counts["bridge_movie_genre"] == 7
    assert {r.imdb_id: r.title for r in spark.read.parquet(wh.path("dim_movie")).collect()} == {"tt01": "Good", "tt02": None, "tt03": "Unrated"}
    fact = {r.imdb_id: r for r in spark.read.parquet(wh.path("fact_movie")).collect()}
    assert fact["tt01"].release_date_key == 19990201 and fact["tt01"].rotten_tomatoes_pct == 80
    assert fact["tt01"].director_key == fact["tt03"].director_key
    best = {r.genre_name: r.imdb_id for r in movies.best_per_genre(*(spark.read.parquet(wh.path(t)) for t in ("bridge_movie_genre", "dim_genre", "dim_movie", "fact_movie"))).collect()}
    assert best == {"Drama": "tt01", "Crime": "tt01", "": "tt02", "War": "tt02"}
    again = movies.load_star(spark, movies.clean_from_payloads(movies.landed_responses(captures)), wh, "2024-06-01")
    assert again == counts
