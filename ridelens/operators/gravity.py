"""Gravity model of travel between zones: trips expected from how busy two zones are and how far apart."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import service_date
from ridelens.session import broadcast_if_bounded, stored

#: The driver holds one number for each zone pair while it solves the model.
MOST_ZONES = 3000
#: Largest relative difference between expected and counted sums.
ACCURACY = 1e-10
MOST_STEPS = 200


def measured_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """(trip_id, service_date, pickup_location, dropoff_location, trip_length): each trip between known zones once.

    Trips without a positive, finite length are left out.  Locations match zones exactly as text.
    """
    ids = broadcast_if_bounded(zones.select("LocationID").where(F.col("LocationID").isNotNull()))
    measured = trips.where((F.col("trip_length") > 0) & (F.col("trip_length") < float("inf")))
    for end in ("pickup_location", "dropoff_location"):
        measured = measured.join(ids.withColumnRenamed("LocationID", end), end, "left_semi")
    return measured.select("trip_id", service_date("date").alias("service_date"), "pickup_location", "dropoff_location", "trip_length").distinct()


def fit_gravity(trips: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """(a, b, c) with expected trips ``exp(a[i] + b[j] - c * lengths[i, j])`` wherever ``trips`` is above 0.

    Expected trips add up to ``trips`` in every row and column, and so do trips times
    length overall.  These are the equations of a Poisson regression, solved by Newton's
    method; a step is halved until it improves the likelihood.
    """
    rows, columns = trips.shape
    known = trips > 0
    middle = (trips * lengths).sum() / trips.sum()
    far = np.where(known, lengths - middle, 0.0)
    spread = np.sqrt((trips * far**2).sum() / trips.sum()) or 1.0
    far /= spread

    def sums(cells: np.ndarray) -> np.ndarray:
        return np.concatenate([cells.sum(1), cells.sum(0), [(cells * far).sum()]])

    def step(weights: np.ndarray, gap: np.ndarray) -> np.ndarray:
        matrix = np.diag(sums(weights))
        matrix[:rows, rows:-1], matrix[rows:-1, :rows] = weights, weights.T
        matrix[-1, :] = matrix[:, -1] = np.concatenate([(weights * far).sum(1), (weights * far).sum(0), [(weights * far**2).sum()]])
        scale = np.sqrt(np.where(np.diag(matrix) > 0, np.diag(matrix), 1.0))
        # Raising every a and lowering every b changes nothing; the small diagonal picks one solution.
        return np.linalg.solve(matrix / np.outer(scale, scale) + 1e-11 * np.eye(len(scale)), gap / scale) / scale

    def expected(effects: np.ndarray) -> np.ndarray:
        return np.where(known, np.exp(effects[:rows, None] + effects[None, rows:-1] + effects[-1] * far), 0.0)

    def loss(effects: np.ndarray) -> float:
        return expected(effects).sum() - effects @ counted

    counted, size = sums(trips), sums(trips)
    size[-1] = (trips * np.abs(far)).sum() or 1.0
    effects = step(trips, sums(trips * np.log(np.where(known, trips, 1.0))))
    with np.errstate(over="ignore"):
        for _ in range(MOST_STEPS):
            cells = expected(effects)
            gap = counted - sums(cells)
            if np.all(np.abs(gap) <= ACCURACY * size):
                c = -effects[-1] / spread
                return effects[:rows] + c * middle, effects[rows:-1], float(c)
            move, before = step(cells, gap), loss(effects)
            while not loss(effects + move) <= before + 1e-12 * abs(before):
                move /= 2
            effects = effects + move
    raise RuntimeError(f"the gravity model did not settle within {MOST_STEPS} steps")


def zone_gravity_model(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Counted and expected trips per ordered zone pair with a trip.

    ``expected_trips = A(pickup) * B(dropoff) * exp(-c * mean_length)``.  It adds up to the
    counted trips for every pickup and every dropoff zone, and to the same miles overall,
    so pairs far above or below it are unusually strong or weak connections.

    Spark reduces the trips to one row per zone pair; the driver solves the model from
    those, and refuses more than ``MOST_ZONES`` zones.
    """
    spark = trips.sparkSession
    pairs = stored(measured_trips(trips, zones).groupBy("pickup_location", "dropoff_location")
                   .agg(F.count(F.lit(1)).alias("trip_count"), F.avg("trip_length").alias("mean_length")), "gravity-pairs")
    ends = {end: [row[0] for row in pairs.select(end).distinct().limit(MOST_ZONES + 1).collect()] for end in ("pickup_location", "dropoff_location")}
    if max(map(len, ends.values())) > MOST_ZONES:
        raise ValueError(f"the gravity model has more than {MOST_ZONES} zones")
    places = [{zone: i for i, zone in enumerate(found)} for found in ends.values()]
    counts, lengths = np.zeros([len(place) for place in places]), np.zeros([len(place) for place in places])
    for row in pairs.toLocalIterator():
        at = places[0][row.pickup_location], places[1][row.dropoff_location]
        counts[at], lengths[at] = row.trip_count, row.mean_length
    *effects, c = fit_gravity(counts, lengths) if counts.size else ([], [], 0.0)
    result = pairs
    for (end, found), name, effect in zip(ends.items(), ("a", "b"), effects, strict=True):
        rows = [(zone, float(one)) for zone, one in zip(found, effect, strict=True)]
        result = result.join(F.broadcast(spark.createDataFrame(rows, f"{end} string, {name} double")), end)
    return result.select("pickup_location", "dropoff_location", "trip_count", "mean_length",
                         F.exp(F.col("a") + F.col("b") - c * F.col("mean_length")).alias("expected_trips"))
