"""Type changes that fit or not, payment repairs, and views over changing tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripyard.plans import views
from tripyard.plans.ride_versions import change_column_types, repair_payment_methods

RIDES = "ride_id long, fare_amount decimal(10,2), driver_name string"


def test_numbers_round_away_from_zero_and_nulls_stay(spark, scratch):
    rides = spark.createDataFrame([(1, Decimal("2.25"), "Ana"), (2, Decimal("-2.25"), None), (3, None, "Bo")], RIDES)
    out = change_column_types(rides, {"fare_amount": "decimal(4,1)", "driver_name": "varchar(3)"}, scratch)
    assert dict(out.dtypes)["fare_amount"] == "decimal(4,1)"
    assert {tuple(r) for r in out.collect()} == {(1, Decimal("2.3"), "Ana"), (2, Decimal("-2.3"), None), (3, None, "Bo")}
    whole = change_column_types(rides, {"fare_amount": "int"}, f"{scratch}/whole")
    assert sorted(r.fare_amount for r in whole.where("fare_amount IS NOT NULL").collect()) == [-2, 2]


def test_one_misfit_refuses_the_whole_change(spark, scratch):
    rides = spark.createDataFrame([(1, Decimal("9.96"), "Ana"), (2, Decimal("1.00"), "Beatrice")], RIDES)
    out = change_column_types(rides, {"fare_amount": "decimal(2,1)", "driver_name": "varchar(3)"}, scratch)
    assert out.dtypes == rides.dtypes and out.count() == 2
    misfits = {tuple(r) for r in spark.read.parquet(f"{scratch}/misfits").collect()}
    assert misfits == {(1, "fare_amount", "9.96"), (2, "driver_name", "Beatrice")}


def test_unknown_type_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        change_column_types(spark.createDataFrame([], RIDES), {"fare_amount": "double"}, scratch)


def test_repaired_methods_and_report_of_the_rest(spark, scratch):
    texts = ["e-Sewa", "\tC A S H ", "credit card", "paypal", "paypal", None]
    rides = spark.createDataFrame(list(enumerate(texts)), "ride_id long, payment_method string")
    once = repair_payment_methods(rides, f"{scratch}/1")
    assert [r.payment_method for r in once.orderBy("ride_id").collect()] == ["esewa", "cash", *texts[2:]]
    report = {tuple(r) for r in spark.read.parquet(f"{scratch}/1/still_broken").collect()}
    assert report == {("credit card", 1), ("paypal", 2)}
    twice = repair_payment_methods(once.drop("old_payment_method"), f"{scratch}/2")
    assert twice.where(~F.col("payment_method").eqNullSafe(F.col("old_payment_method"))).isEmpty()


def test_views_show_rows_added_later_and_can_be_dropped_twice(spark, sf0001, scratch):
    codes = spark.read.parquet(f"{sf0001}/promo_codes.parquet")
    codes.write.parquet(f"{scratch}/promo_codes.parquet")
    for name in ("trips", "trip_cancellations", "drivers", "passengers", "locations"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    views.register_views(spark, scratch)
    views.register_views(spark, scratch)
    before = views.query_view(spark, "v_promo_usage").count()
    codes.limit(1).withColumn("promo_code_id", F.lit(999).cast("long")).write.mode("append").parquet(f"{scratch}/promo_codes.parquet")
    assert views.query_view(spark, "v_promo_usage").count() == before + 1
    views.drop_views(spark)
    views.drop_views(spark)
    assert not any(spark.catalog.tableExists(name) for name in views.VIEWS)
