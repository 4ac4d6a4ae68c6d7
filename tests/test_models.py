"""Models: exact recovery on noiseless rows and held-out accuracy on the sample tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelens.operators import models
from ridelens.sources.tables import read_trips, read_zones
from tests import factories as fx


def test_pay_model_recovers_a_noiseless_plane(spark):
    rows = []
    for i in range(40):
        length, ride = 0.5 + i * 0.37, 300.0 + (i * 53) % 700
        rows.append({"business": "Uber", "trip_length": length, "total_ride_time": ride,
                     "driver_total_pay": 2.0 + 1.5 * length + 0.01 * ride})
    rows.append({"business": "Uber", "trip_length": None, "total_ride_time": 1.0, "driver_total_pay": 1.0})
    rows.append({"business": "uber", "trip_length": 1.0, "total_ride_time": 1.0, "driver_total_pay": 99.0})
    out = {r.business: r for r in models.driver_pay_model(fx.trips(spark, rows)).collect()}
    uber = out["Uber"]
    assert uber.n_rows == 40
    assert uber.intercept == pytest.approx(2.0) and uber.coef_trip_length == pytest.approx(1.5)
    assert uber.coef_total_ride_time == pytest.approx(0.01) and uber.r2 == pytest.approx(1.0)
    assert out["Lyft"].n_rows == 0 and out["Lyft"].intercept is None


def test_demand_forecast_beats_a_flat_mean_on_held_out_weeks(spark, tables_dir):
    trips, zones = read_trips(spark, tables_dir), read_zones(spark, tables_dir)
    counts = models.daily_borough_counts(trips, zones)
    end = counts.agg(F.max("service_date")).first()[0]
    cutoff = end - dt.timedelta(days=14)
    forecast = models.daily_demand_forecast(trips, zones, horizon_days=14, as_of=cutoff)
    actual = counts.where(F.col("service_date") > F.lit(cutoff))
    joined = forecast.join(actual, (forecast.Pickup_Borough == actual.Pickup_Borough)
                           & (forecast.forecast_date == actual.service_date), "left")
    flat = counts.where(F.col("service_date") <= F.lit(cutoff)).groupBy("Pickup_Borough").agg(
        (F.sum("trips") / (F.date_diff(F.lit(cutoff), F.min("service_date")) + 1)).alias("flat"))
    known = joined.select(forecast.Pickup_Borough, F.coalesce("trips", F.lit(0)).alias("trips"), "forecast_trips").join(flat, "Pickup_Borough")
    err = known.select(F.sum(F.abs(F.col("trips") - F.col("forecast_trips"))).alias("e"),
                       F.sum(F.abs(F.col("trips") - F.col("flat"))).alias("flat"), F.sum("trips").alias("n")).first()
    assert err.n > 0 and err.e / err.n < 0.35 and err.e < 0.8 * err.flat
    assert forecast.count() == 14 * forecast.select("Pickup_Borough").distinct().count()


def test_an_idle_borough_still_gets_a_forecast(spark):
    day = lambda d, zone: {"date": fx.JAN_1_2023 + d * fx.DAY, "pickup_location": zone}
    trips = fx.trips(spark, [day(0, "11"), day(0, "11"), *(day(d, "7") for d in range(60) for _ in range(3))])
    got = models.daily_demand_forecast(trips, fx.standard_zones(spark), horizon_days=7).collect()
    queens = [r.forecast_trips for r in got if r.Pickup_Borough == "Queens"]
    brooklyn = [r.forecast_trips for r in got if r.Pickup_Borough == "Brooklyn"]
    assert queens == pytest.approx([3.0] * 7)
    assert len(brooklyn) == 7 and 0 < sum(brooklyn) < 1


def test_a_trip_dated_far_ahead_does_not_move_the_forecast(spark):
    dates = [d for d in range(30) for _ in range(20)] + [3650]
    trips = fx.trips(spark, [{"date": fx.JAN_1_2023 + d * fx.DAY, "pickup_location": "7"} for d in dates])
    got = models.daily_demand_forecast(trips, fx.standard_zones(spark), horizon_days=7).collect()
    assert min(r.forecast_date for r in got) == dt.date(2023, 1, 31)
    assert [r.forecast_trips for r in got] == pytest.approx([20.0] * 7)


def test_wait_model_beats_the_global_mean_on_held_out_trips(spark, tables_dir):
    trips, zones = read_trips(spark, tables_dir), read_zones(spark, tables_dir)
    features = models.wait_features(trips, zones).where(F.col("request_to_pickup") >= 0)
    held_out = F.pmod(F.xxhash64("trip_id"), F.lit(5)) == 0
    train, test = features.where(~held_out), features.where(held_out)
    mean, effects = models.wait_time_model(train)
    scored = models.predict_wait(test, mean, effects)
    got = scored.select(F.avg((F.col("request_to_pickup") - F.col("predicted_wait")) ** 2).alias("m"),
                        F.avg((F.col("request_to_pickup") - F.lit(mean)) ** 2).alias("b")).first()
    assert got.m < got.b
    plan = models.wait_time_prediction(trips, zones)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert models.wait_time_prediction(trips, zones).count() == trips.count()


def test_wait_model_equals_the_limit_of_many_sweeps(spark):
    import random

    from ridelens.operators.models import WAIT_FACTORS

    # Made-up trips: factor levels and waits drawn from a fixed seed.
    rng = random.Random(7)
    rows = []
    for i in range(400):
        rows.append((rng.choice(["7", "48", None]), rng.choice(["night", "evening"]), rng.randint(1, 7),
                     rng.choice(["Uber", "Lyft"]), float(rng.randint(-1, 600))))
    df = spark.createDataFrame(rows, "pickup_zone string, time_of_day string, weekday int, business string, "
                                     "request_to_pickup double")
    mean, effects = models.wait_time_model(df, shrinkage=50.0)
    got = {f: {r.level: r.effect for r in effects[f].collect()} for f in WAIT_FACTORS}

    train = [r for r in rows if r[4] >= 0]
    want_mean = sum(r[4] for r in train) / len(train)
    want = {f: {} for f in WAIT_FACTORS}
    for _ in range(300):
        for i, f in enumerate(WAIT_FACTORS):
            sums, counts = {}, {}
            for r in train:
                others = sum(want[g].get(r[j], 0.0) for j, g in enumerate(WAIT_FACTORS) if g != f)
                sums[r[i]] = sums.get(r[i], 0.0) + r[4] - want_mean - others
                counts[r[i]] = counts.get(r[i], 0) + 1
            want[f] = {k: sums[k] / (counts[k] + 50.0) for k in sums}
    assert mean == pytest.approx(want_mean)
    for f in WAIT_FACTORS:
        assert got[f].keys() == want[f].keys()
        for k in want[f]:
            assert got[f][k] == pytest.approx(want[f][k], rel=1e-9, abs=1e-9)
