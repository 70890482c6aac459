import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tripyard.functions.calendar import day_of_week_sunday0, display_label, minutes_between, quarter_hour_key, truncate_ntz
from tripyard.functions.money import exact_mean, rounded_ratio, trip_fare
from tripyard.plans.calendar_dims import dim_date, dim_time
from tripyard.plans.movies import clean_fields
from tripyard.schemas import MOVIE_RAW_SCHEMA


def test_date_parts(spark):
    rows = [
        (dt.datetime(2024, 3, 4, 8, 12), dt.datetime(2024, 3, 4, 8, 45)),
        (dt.datetime(2024, 3, 4, 21, 50), dt.datetime(2024, 3, 4, 22, 10)),
        (dt.datetime(2024, 3, 10, 14, 5), dt.datetime(2024, 3, 10, 14, 40)),
        (dt.datetime(2024, 3, 15, 9, 0), None),
        (dt.datetime(2024, 4, 3, 19, 30), dt.datetime(2024, 4, 3, 19, 52)),
    ]
    df = spark.createDataFrame(rows, "requested_at timestamp_ntz, completed_at timestamp_ntz")
    out = df.select(
        F.hour("requested_at").alias("h"),
        day_of_week_sunday0("requested_at").alias("dow"),
        display_label("requested_at").alias("label"),
        minutes_between("requested_at", "completed_at", 1).alias("m"),
    ).collect()
    assert [(r.h, r.dow, r.label) for r in out] == [
        (8, 1, "Mar 04, 2024 08:12 AM"),
        (21, 1, "Mar 04, 2024 09:50 PM"),
        (14, 0, "Mar 10, 2024 02:05 PM"),
        (9, 5, "Mar 15, 2024 09:00 AM"),
        (19, 3, "Apr 03, 2024 07:30 PM"),
    ]
    assert [r.m for r in out] == [Decimal("33.0"), Decimal("20.0"), Decimal("35.0"), None, Decimal("22.0")]


def test_quarter_hour_key_floors(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 14, 37),), (dt.datetime(2024, 1, 1, 0, 0),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(quarter_hour_key("t")).collect()] == [1430, 0]


def test_week_truncation_starts_monday_and_stays_zone_free(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 14, 5),)], "t timestamp_ntz")
    out = df.select(truncate_ntz("week", "t").alias("w"))
    assert dict(out.dtypes)["w"] == "timestamp_ntz"
    assert out.collect()[0].w == dt.datetime(2024, 3, 4)


def test_fare_rounding_half_up_and_half_even(spark):
    df = spark.createDataFrame([(Decimal("10.10"), Decimal("1.25"), Decimal("0.00"), Decimal("0.00"))],
                               "b decimal(10,2), s decimal(4,2), t decimal(8,2), d decimal(8,2)")
    r = df.select(trip_fare("b", "s", "t", "d").alias("up"), trip_fare("b", "s", "t", "d", half_even=True).alias("even")).collect()[0]
    assert (r.up, r.even) == (Decimal("12.63"), Decimal("12.62"))


def test_mean_rounds_the_exact_quotient(spark):
    # 100 / 20001 = 0.0049997..., which must round to 0.00, not via 0.005000
    rows = [(Decimal("100.00"),)] + [(Decimal("0.00"),)] * 20000
    df = spark.createDataFrame(rows, "x decimal(10,2)")
    assert df.agg(exact_mean("x")).collect()[0][0] == Decimal("0.00")
    z = spark.createDataFrame([(1, 0)], "a long, b long")
    assert z.select(rounded_ratio("a", "b")).collect()[0][0] is None


def test_calendar_dimensions(spark):
    d = dim_date(spark)
    assert d.count() == 1461
    first = d.where("date_key = 20230101").collect()[0]
    assert (first.day_of_week, first.day_name, first.is_weekend, first.month_name) == (0, "Sunday", True, "January")
    t = dim_time(spark).collect()
    assert len(t) == 96
    by_key = {r.time_key: r for r in t}
    assert by_key[715].is_rush_hour and by_key[1945].is_rush_hour and not by_key[2000].is_rush_hour
    assert (by_key[600].time_of_day, by_key[1200].time_of_day, by_key[1700].time_of_day, by_key[2100].time_of_day) == (
        "Morning", "Afternoon", "Evening", "Night")


def test_movie_field_parsing(spark):
    rows = [
        {"imdbID": "tt1", "Title": "A", "Year": "1994", "Runtime": "148 min", "imdbVotes": "2,345,678",
         "BoxOffice": "$28,341,469", "Released": "11 Dec 1943", "Director": "X Y, Z W", "Genre": "Drama, Crime",
         "Rated": "N/A", "Ratings": [{"Source": "Internet Movie Database", "Value": "8/10"}, {"Source": "Rotten Tomatoes", "Value": "87%"}]},
        {"imdbID": "tt2", "Title": "B", "Year": "N/A", "Runtime": "N/A", "imdbVotes": "N/A", "BoxOffice": "N/A",
         "Released": "sometime", "Director": "N/A", "Genre": "N/A", "Ratings": []},
    ]
    raw = spark.createDataFrame(rows, MOVIE_RAW_SCHEMA)
    got = {r.imdb_id: r for r in clean_fields(raw).collect()}
    a, b = got["tt1"], got["tt2"]
    assert (a.year, a.runtime_minutes, a.imdb_votes, a.box_office_usd, a.rotten_tomatoes_pct) == (1994, 148, 2345678, Decimal(28341469), 87)
    assert (a.released, a.director, a.genres, a.rated) == (dt.date(1943, 12, 11), "X Y", ["Drama", "Crime"], None)
    assert (b.year, b.runtime_minutes, b.imdb_votes, b.box_office_usd, b.rotten_tomatoes_pct, b.released, b.director, b.genres) == (
        None, None, None, None, None, None, None, None)
