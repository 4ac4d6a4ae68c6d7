"""Statistical models fitted with Spark aggregates.

* :func:`driver_pay_model` — per-platform least squares of driver pay on trip
  distance and ride time, solved in closed form from one pass of mergeable
  moment aggregates (``covar_pop`` / ``var_pop``, which Spark merges with a
  numerically stable co-moment update).
* :func:`daily_demand_forecast` — seasonal (day-of-week) forecast of daily
  trips per pickup borough.
* :func:`wait_time_model` / :func:`wait_time_prediction` — additive,
  ridge regression of the wait from request to pickup.

Training leaves the executors only as sums per group or per pair of factor levels.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import service_date, weekday_iso
from ridelens.operators.enrich import prepared_zones, zone_lookup
from ridelens.session import broadcast_if_bounded, checkpoint_root, stored

# ---------------------------------------------------------------- pay model


def driver_pay_model(trips: DataFrame, businesses: tuple[str, ...] = ("Uber", "Lyft")) -> DataFrame:
    """``pay = intercept + b1 * trip_length + b2 * total_ride_time`` per business.

    Training rows have pay, length and ride time non-null.  With centred
    second moments S (features) and c (feature-pay), the slopes solve the 2x2
    system S b = c; ``r2 = b . c / var(pay)``.
    """
    spark = trips.sparkSession
    x1, x2, y = F.col("trip_length"), F.col("total_ride_time"), F.col("driver_total_pay")
    rows = trips.where(F.col("business").isin(list(businesses)) & x1.isNotNull() & x2.isNotNull() & y.isNotNull())
    m = rows.groupBy("business").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
        F.var_pop(x1).alias("s11"), F.var_pop(x2).alias("s22"), F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("c1"), F.covar_pop(x2, y).alias("c2"), F.var_pop(y).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = F.try_divide(F.col("s22") * F.col("c1") - F.col("s12") * F.col("c2"), det)
    b2 = F.try_divide(F.col("s11") * F.col("c2") - F.col("s12") * F.col("c1"), det)
    fitted = m.select("*", b1.alias("b1"), b2.alias("b2"))
    wanted = spark.createDataFrame([(b,) for b in businesses], "business string")
    return wanted.join(fitted, "business", "left").select(
        "business",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        F.col("b1").alias("coef_trip_length"),
        F.col("b2").alias("coef_total_ride_time"),
        F.try_divide(F.col("b1") * F.col("c1") + F.col("b2") * F.col("c2"), F.col("syy")).alias("r2"),
    )


# ---------------------------------------------------------- demand forecast

DEFAULT_HORIZON_DAYS = 14
# Days after which a day's weight has halved, for the level and for the weekday pattern.
LEVEL_HALF_LIFE = 14.0
SEASON_HALF_LIFE = 42.0


def daily_borough_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per known pickup borough and service date."""
    with_borough = zone_lookup(trips, prepared_zones(zones), "pickup_location", "Pickup", ("Borough",))
    return (
        with_borough.where(F.col("Pickup_Borough").isNotNull())
        .groupBy("Pickup_Borough", service_date("date").alias("service_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def last_usual_date(counts: DataFrame) -> dt.date | None:
    """The latest service date with at least a tenth of the trips of a usual day; later ones are mistakes in single trips.

    A usual day has the mean number of trips, each trip counting its own day, so that
    many dates with hardly any trips do not lower it.
    """
    days = counts.groupBy("service_date").agg(F.sum("trips").alias("trips"))
    usual = days.agg((F.sum(F.col("trips") * F.col("trips")) / F.sum("trips")).alias("usual"))
    return days.join(F.broadcast(usual)).where(F.col("trips") >= F.col("usual") / 10).agg(F.max("service_date")).first()[0]


def daily_demand_forecast(
    trips: DataFrame,
    zones: DataFrame,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
    level_half_life: float = LEVEL_HALF_LIFE,
    season_half_life: float = SEASON_HALF_LIFE,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Forecast daily trips per pickup borough for ``horizon_days`` after ``as_of``.

    ``as_of`` defaults to the last usual service date, see :func:`last_usual_date`.  The forecast is
    ``level x weekday factor``, both from the whole history up to ``as_of``:
    the level is the borough's mean daily trips, the factor the weekday's mean
    over the overall mean.  Older days weigh less, by half per half-life, so a
    sparse early season barely counts.  Days without trips count as zero, and
    every borough that ever had a pickup gets a forecast.
    """
    checkpoint_root(trips.sparkSession)
    counts = daily_borough_counts(trips, zones).checkpoint()
    end_date = as_of or last_usual_date(counts)
    known = counts.where(F.col("service_date") <= F.lit(end_date).cast("date"))
    first = known.agg(F.min("service_date")).first()[0]
    if first is None:
        return counts.sparkSession.createDataFrame(
            [], "Pickup_Borough string, forecast_date date, weekday int, forecast_trips double"
        )
    ages = [(end_date - dt.timedelta(days=i), i) for i in range((end_date - first).days + 1)]
    level_days = sum(0.5 ** (i / level_half_life) for _, i in ages)
    season = {k: sum(0.5 ** (i / season_half_life) for day, i in ages if day.isoweekday() == k) for k in range(1, 8)}
    end = F.lit(end_date).cast("date")
    age = F.date_diff(end, "service_date")
    recent = F.pow(F.lit(0.5), age / season_half_life) * F.col("trips")
    of_weekday = F.array(*(F.sum(F.when(weekday_iso(F.col("service_date")) == k, recent).otherwise(0.0)) for k in season))
    stats = known.groupBy("Pickup_Borough").agg(
        (F.sum(F.pow(F.lit(0.5), age / level_half_life) * F.col("trips")) / level_days).alias("level"),
        (F.sum(recent) / sum(season.values())).alias("season_mean"),
        of_weekday.alias("of_weekday"),
    )
    horizon = stats.withColumn(
        "forecast_date", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days)))
    ).withColumn("weekday", weekday_iso(F.col("forecast_date")))
    # A weekday that the history has not reached yet has no pattern of its own.
    days = F.array(*(F.lit(season[k] or None).cast("double") for k in season))
    weekday_mean = F.try_divide(F.col("of_weekday")[F.col("weekday") - 1], days[F.col("weekday") - 1])
    factor = F.coalesce(F.try_divide(weekday_mean, F.col("season_mean")), F.lit(1.0))
    return horizon.select("Pickup_Borough", "forecast_date", "weekday", (F.col("level") * factor).alias("forecast_trips"))


# --------------------------------------------------------------- wait model

WAIT_FACTORS = ("pickup_zone", "time_of_day", "weekday", "business")
# Pseudo-count pulling each level's effect towards zero.  Waits vary by about
# 150 s around their mean while zone, period, weekday and platform move the
# mean by about 10 s, so the noise-to-signal variance ratio is in the hundreds.
DEFAULT_SHRINKAGE = 400.0
#: The effects solve a system with a row for each level, which the driver holds.
MOST_LEVELS = 5000


def wait_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with the model's factors: pickup zone, period, ISO weekday, platform."""
    z = prepared_zones(zones).select("LocationID")
    looked = trips.join(
        z.select(F.col("LocationID").alias("pickup_zone")), trips["pickup_location"] == F.col("pickup_zone"), "left"
    )
    return looked.withColumn("weekday", weekday_iso(service_date("date")))


def wait_time_model(features: DataFrame, shrinkage: float = DEFAULT_SHRINKAGE) -> tuple[float, dict[str, DataFrame]]:
    """Fit ``wait = mean + sum of per-factor effects`` as a ridge regression, solved in one step.

    ``shrinkage`` acts as that many further trips of average wait in every level; null
    levels form their own level.  Training rows have a non-negative wait.

    One pass over the trips counts them per cell, that is, per combination of factor
    levels.  The cells give how often every two levels meet, and so the equations: a row
    for each level, whatever the number of trips.  More than ``MOST_LEVELS`` levels are
    an error.  Returns the global mean and one small ``(level, effect)`` frame per factor.
    """
    spark = features.sparkSession
    cells = stored(
        features.where(F.col("request_to_pickup") >= 0).groupBy(*WAIT_FACTORS)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("request_to_pickup").alias("wait_sum")), "wait-cells")
    totals = cells.agg(F.sum("n").alias("n"), F.sum("wait_sum").alias("s")).first()
    mean = totals["s"] / totals["n"] if totals["n"] else 0.0
    levels = F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in WAIT_FACTORS))
    of_level = cells.select(F.explode(levels).alias("one"), "n", "wait_sum")
    sums = of_level.groupBy("one").agg((F.sum("wait_sum") - mean * F.sum("n")).alias("off")).limit(MOST_LEVELS + 1).collect()
    if len(sums) > MOST_LEVELS:
        raise ValueError(f"the wait model has more than {MOST_LEVELS} factor levels")
    place = {tuple(row.one): i for i, row in enumerate(sums)}
    together = np.zeros((len(sums), len(sums)))
    met = cells.select(F.explode(levels).alias("one"), levels.alias("others"), "n").select("one", F.explode("others").alias("other"), "n")
    for row in met.groupBy("one", "other").agg(F.sum("n").alias("n")).toLocalIterator():
        together[place[tuple(row.one)], place[tuple(row.other)]] = row.n
    solved = np.linalg.solve(together + shrinkage * np.eye(len(sums)), np.array([row.off for row in sums])) if sums else []
    found = {f: [(level, float(effect)) for (factor, level), effect in zip(place, solved, strict=True) if factor == f] for f in WAIT_FACTORS}
    return mean, {f: spark.createDataFrame(rows, "level string, effect double").select(F.col("level").cast(features.schema[f].dataType), "effect")
                  for f, rows in found.items()}


def scored_sum(factors: list[str]) -> F.Column:
    total = F.lit(0.0)
    for f in factors:
        total = total + F.coalesce(F.col(f"__eff_{f}"), F.lit(0.0))
    return total


def _add_effects(df: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
    out = df
    for f, eff in effects.items():
        e = broadcast_if_bounded(eff).select(F.col("level").alias(f"__lvl_{f}"), F.col("effect").alias(f"__eff_{f}"))
        out = out.join(e, out[f].eqNullSafe(e[f"__lvl_{f}"]), "left").drop(f"__lvl_{f}")
    return out


def predict_wait(features: DataFrame, mean: float, effects: dict[str, DataFrame]) -> DataFrame:
    """Add ``predicted_wait`` to featured trips."""
    scored = _add_effects(features, effects)
    pred = F.lit(mean) + scored_sum(list(effects))
    return scored.withColumn("predicted_wait", pred).drop(*[f"__eff_{f}" for f in effects])


def wait_time_prediction(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Predicted wait for every trip from its zone, period, weekday and platform."""
    features = wait_features(trips, zones)
    mean, effects = wait_time_model(features)
    return predict_wait(features, mean, effects).select(
        "trip_id", "business", "pickup_location", "time_of_day", "weekday", "request_to_pickup", "predicted_wait"
    )


DRIVER_PAY_MODEL_SQL = """
WITH m AS (
  SELECT business, count(*) AS n_rows, avg(trip_length) AS m1, avg(total_ride_time) AS m2,
         avg(driver_total_pay) AS my,
         var_pop(trip_length) AS s11, var_pop(total_ride_time) AS s22,
         covar_pop(trip_length, total_ride_time) AS s12,
         covar_pop(trip_length, driver_total_pay) AS c1, covar_pop(total_ride_time, driver_total_pay) AS c2,
         var_pop(driver_total_pay) AS syy
  FROM rideshare_trips
  WHERE business IN ('Uber', 'Lyft') AND trip_length IS NOT NULL AND total_ride_time IS NOT NULL
    AND driver_total_pay IS NOT NULL
  GROUP BY business
), b AS (
  SELECT *, (s22 * c1 - s12 * c2) / (s11 * s22 - s12 * s12) AS b1,
            (s11 * c2 - s12 * c1) / (s11 * s22 - s12 * s12) AS b2 FROM m
)
SELECT business, n_rows, my - b1 * m1 - b2 * m2 AS intercept, b1 AS coef_trip_length,
       b2 AS coef_total_ride_time, (b1 * c1 + b2 * c2) / syy AS r2
FROM b
"""
