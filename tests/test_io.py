"""CSV scans, report export and read-back, and object-store configuration."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridelens.operators import reports, series
from ridelens.sources import csv_files, object_store
from ridelens.sources.reports import REPORT_SCHEMAS, WRITE_OPTIONS, csv_export, export_name, report_csv_scan, report_csv_text
from ridelens.sources.schemas import TRIP_SCHEMA
from tests import factories as fx


def test_export_name_and_stamp():
    assert export_name("trip_counts", dt.datetime(2024, 3, 5, 7, 8, 9)) == "trip_counts_05-03-2024_07-08-09"


def test_report_round_trip_keeps_labels_nulls_and_types(spark, scratch):
    # Made-up business labels with a comma, a quote and surrounding spaces.
    rows = [("Uber", 1, 10), ('Ly,ft "x"', 2, 3), (None, 3, 1), (" pad ", 12, 7)]
    report = spark.createDataFrame(rows, "business string, month int, trip_count bigint")
    path = csv_export(report, scratch, "trip_counts", dt.datetime(2024, 1, 2, 3, 4, 5), single_file=True)
    assert path.endswith("trip_counts_02-01-2024_03-04-05")
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    text = [tuple(r) for r in report_csv_text(spark, path).collect()]
    assert ("Uber", "1", "10") in text and (None, "3", "1") in text and (" pad ", "12", "7") in text
    back = report_csv_scan(spark, path, REPORT_SCHEMAS["trip_counts"])
    assert sorted(back.collect(), key=str) == sorted(report.collect(), key=str)
    assert dict(back.dtypes) == {"business": "string", "month": "int", "trip_count": "bigint"}


def test_chart_series_labels_and_rounding(spark):
    report = spark.createDataFrame([("Uber", 3, 2.675), ("Lyft", 12, -0.125), (None, 1, 1.0)],
                                   "business string, month int, total_profit double")
    got = {(r.business, r.month): (r.label, r.value) for r in series.business_month_series(report, ["total_profit"]).collect()}
    assert got[("Uber", 3)][0] == "Uber-3" and got[("Lyft", 12)] == ("Lyft-12", -0.13)
    assert got[(None, 1)] == (None, 1.0)


def test_typed_scan_binds_by_header_name_and_nulls_bad_values(spark, scratch):
    t = fx.trips(spark, [{"trip_id": 7, "business": "Uber", "trip_length": 2.5, "pickup_location": " 48"},
                         {"trip_id": 8, "business": None, "trip_length": 1.0}])
    text = t.select([t[c].cast("string") for c in reversed(t.columns)])
    text = text.withColumn("trip_length", F.when(text["trip_id"] == "7", F.lit("x")).otherwise(text["trip_length"]))
    text.coalesce(1).write.options(**WRITE_OPTIONS).csv(f"{scratch}/in")
    typed = csv_files.typed_csv_scan(spark, f"{scratch}/in")
    assert typed.schema == TRIP_SCHEMA
    rows = {r.trip_id: r for r in typed.collect()}
    assert rows[7].business == "Uber" and rows[7].trip_length is None and rows[7].pickup_location == " 48"
    assert rows[8].business is None and rows[8].date == fx.JAN_1_2023
    as_text = csv_files.csv_scan(spark, f"{scratch}/in")
    assert as_text.columns == TRIP_SCHEMA.fieldNames() and dict(as_text.dtypes)["trip_id"] == "string"


def test_files_with_other_header_orders_load_together(spark, scratch):
    a = spark.createDataFrame([("1", "x", "p")], "trip_id string, business string, time_of_day string")
    b = spark.createDataFrame([("y", "2")], "business string, trip_id string")
    a.write.options(**WRITE_OPTIONS).csv(f"{scratch}/mixed/a b")
    b.write.options(**WRITE_OPTIONS, compression="gzip").csv(f"{scratch}/mixed/b")
    got = csv_files.read_csv_text(spark, f"{scratch}/mixed/*").select("trip_id", "business", "time_of_day")
    assert sorted(map(tuple, got.collect())) == [("1", "x", "p"), ("2", "y", None)]


def test_text_survives_and_only_numbers_are_numbers(spark, scratch):
    # Made-up texts with quotes, commas and backslashes, and numbers in odd spellings.
    texts = ['say "hi"', "a,b", "back\\slash\\", '"', '\\"', "'"]
    spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "trip_id string, business string").write.options(**WRITE_OPTIONS).csv(f"{scratch}/text")
    assert sorted((r.trip_id, r.business) for r in csv_files.typed_csv_scan(spark, f"{scratch}/text").collect()) == list(enumerate(texts))
    numbers = {"1d": None, "1f": None, "0x1p3": None, "1.5": 1.5, " 2 ": 2.0, "1e3": 1000.0, ".5": 0.5, "1_0": 10.0, "x": None, None: None}
    spark.createDataFrame([(str(i), n) for i, n in enumerate(numbers)], "trip_id string, trip_length string").write.options(**WRITE_OPTIONS).csv(f"{scratch}/numbers")
    assert [r.trip_length for r in csv_files.typed_csv_scan(spark, f"{scratch}/numbers").orderBy("trip_id").collect()] == list(numbers.values())


def test_object_store_config_from_env_masks_secrets():
    # Made-up credentials for the test.
    env = {"S3_ENDPOINT_URL": "http://store", "S3_PORT": "9000", "AWS_ACCESS_KEY_ID": "AK",
           "AWS_SECRET_ACCESS_KEY": "very-secret", "TRIP_DATA_BUCKET": "data", "REPORT_BUCKET": "out"}
    cfg = object_store.config_from_env(env)
    assert cfg.endpoint == "http://store:9000" and cfg.uri("a/b.csv") == "s3a://data/a/b.csv"
    opts = cfg.reader_options()
    assert opts["fs.s3a.path.style.access"] == "true" and opts["fs.s3a.connection.ssl.enabled"] == "true"
    assert "very-secret" not in repr(cfg) and "very-secret" not in str(cfg)
    assert object_store.config_from_env({**env, "S3_SSL_ENABLED": "false"}).reader_options()[
        "fs.s3a.connection.ssl.enabled"] == "false"


def test_object_store_scan_reads_a_file_bucket(spark, scratch):
    t = fx.trips(spark, [{"trip_id": 1, "business": "Uber"}, {"trip_id": 1, "business": "Uber"}])
    t.write.options(**WRITE_OPTIONS).csv(f"{scratch}/bucket/trips")
    cfg = object_store.config_from_env({"TRIP_DATA_BUCKET": scratch + "/bucket"}, scheme="file")
    got = object_store.object_store_scan(spark, cfg, "trips")
    assert got.count() == 2 and got.schema == TRIP_SCHEMA


def test_monthly_report_float32_narrowing(spark):
    t = fx.trips(spark, [{"business": "Uber", "rideshare_profit": 313005120.0}, {"business": "Uber", "rideshare_profit": 1.0}])
    exact = reports.monthly_profit(t).collect()[0].total_profit
    narrow = reports.monthly_profit(t, float32=True).collect()[0].total_profit
    assert exact == 313005121.0 and narrow != exact


def test_report_read_back_infers_numeric_types_without_a_schema(spark, scratch):
    report = spark.createDataFrame([("Uber", 1, 2.5), ("Lyft", 2, -1.25)], "business string, month int, total_profit double")
    path = csv_export(report, scratch, "profits_by_business_month", "01-01-2024_00-00-00")
    types = dict(report_csv_scan(spark, path).dtypes)
    assert types == {"business": "string", "month": "int", "total_profit": "double"}
