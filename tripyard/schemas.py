"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Columns of the flat rides table, in table order (without source_file).
RIDE_COLUMNS = [
    "ride_id",
    "driver_name",
    "passenger_name",
    "pickup_city",
    "dropoff_city",
    "fare_amount",
    "ride_distance_km",
    "ride_status",
    "requested_at",
    "completed_at",
    "rating",
    "payment_method",
]

RIDE_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.LongType()),
        T.StructField("driver_name", T.StringType()),
        T.StructField("passenger_name", T.StringType()),
        T.StructField("pickup_city", T.StringType()),
        T.StructField("dropoff_city", T.StringType()),
        T.StructField("fare_amount", T.DecimalType(10, 2)),
        T.StructField("ride_distance_km", T.DecimalType(6, 2)),
        T.StructField("ride_status", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("completed_at", T.TimestampNTZType()),
        T.StructField("rating", T.DecimalType(2, 1)),
        T.StructField("payment_method", T.StringType()),
    ]
)

TRIP_COLUMNS = [
    "trip_id",
    "driver_id",
    "passenger_id",
    "vehicle_id",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_method_id",
    "promo_code_id",
    "base_fare",
    "tip_amount",
    "discount_amount",
    "surge_multiplier",
    "distance_km",
    "status",
    "requested_at",
    "completed_at",
    "driver_rating",
    "passenger_rating",
]

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("passenger_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("pickup_location_id", T.LongType()),
        T.StructField("dropoff_location_id", T.LongType()),
        T.StructField("payment_method_id", T.LongType()),
        T.StructField("promo_code_id", T.LongType()),
        T.StructField("base_fare", T.DecimalType(10, 2)),
        T.StructField("tip_amount", T.DecimalType(8, 2)),
        T.StructField("discount_amount", T.DecimalType(8, 2)),
        T.StructField("surge_multiplier", T.DecimalType(4, 2)),
        T.StructField("distance_km", T.DecimalType(6, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("completed_at", T.TimestampNTZType()),
        T.StructField("driver_rating", T.DecimalType(2, 1)),
        T.StructField("passenger_rating", T.DecimalType(2, 1)),
    ]
)

DRIVER_SCHEMA = T.StructType(
    [
        T.StructField("driver_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("joined_at", T.TimestampNTZType()),
    ]
)

# Raw movie record as returned by the catalog API: every field is text.
MOVIE_TEXT_FIELDS = [
    "Title",
    "Year",
    "Rated",
    "Released",
    "Runtime",
    "Genre",
    "Director",
    "Writer",
    "Actors",
    "Plot",
    "Language",
    "Country",
    "Awards",
    "Poster",
    "Metascore",
    "imdbRating",
    "imdbVotes",
    "imdbID",
    "Type",
    "BoxOffice",
    "Response",
    "Error",
]

MOVIE_RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in MOVIE_TEXT_FIELDS]
    + [
        T.StructField(
            "Ratings",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("Source", T.StringType()),
                        T.StructField("Value", T.StringType()),
                    ]
                )
            ),
        )
    ]
)

SEARCH_PAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            "Search",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("Title", T.StringType()),
                        T.StructField("Year", T.StringType()),
                        T.StructField("imdbID", T.StringType()),
                        T.StructField("Type", T.StringType()),
                        T.StructField("Poster", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("totalResults", T.StringType()),
        T.StructField("Response", T.StringType()),
        T.StructField("Error", T.StringType()),
    ]
)
