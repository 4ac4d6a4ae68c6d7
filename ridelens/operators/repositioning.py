"""Empty drives that bring drivers from where trips end back to where trips begin."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.gravity import measured_trips
from ridelens.session import broadcast_if_bounded, stored

MOVES = "service_date date, from_zone string, to_zone string, drivers bigint, miles double"


def zone_distances(steps: DataFrame) -> DataFrame:
    """(from_zone, to_zone, miles): the shortest chain of ``steps`` between any two different zones that a chain links.

    ``steps`` has the same columns, both ways round.  Every round appends known chains to those
    that the last round found, which doubles the number of steps, until none gets shorter.
    The first half of a chain that is new in this round was itself new in the last one.
    """
    tasks = steps.sparkSession.sparkContext.defaultParallelism
    known = stored(steps.select("from_zone", "to_zone", "miles", F.lit(True).alias("fresh")), "zone-steps")
    while not known.where("fresh").isEmpty():
        onward = broadcast_if_bounded(known.select(F.col("from_zone").alias("via"), "to_zone", F.col("miles").alias("onward")))
        chains = (known.where("fresh").select("from_zone", F.col("to_zone").alias("via"), "miles").repartition(tasks, "from_zone")
                  .join(onward, "via").where("from_zone != to_zone")
                  .select("from_zone", "to_zone", (F.col("miles") + F.col("onward")).alias("miles"), F.lit(None).cast("double").alias("before")))
        best = (chains.unionByName(known.select("from_zone", "to_zone", "miles", F.col("miles").alias("before")))
                .groupBy("from_zone", "to_zone").agg(F.min("miles").alias("miles"), F.min("before").alias("before")))
        # Adding up the same steps in another order may differ in the last digits.
        fresh = F.col("before").isNull() | (F.col("miles") < F.col("before") * (1 - 1e-12))
        known = stored(best.select("from_zone", "to_zone", "miles", fresh.alias("fresh")), "zone-distances")
    return known.drop("fresh")


def cheapest_moves(spare: np.ndarray, lacking: np.ndarray, miles: np.ndarray) -> np.ndarray:
    """How many go from each place with ``spare`` to each place that is ``lacking``, at the fewest miles in all.

    Both add up to the same.  This is the transportation simplex: the moves in use form a
    tree that prices every place, and while some unused move is cheaper than its prices say,
    it replaces one in use.  Amounts are scaled and shifted by less than half a unit, so
    that no move in use is ever empty and the search can't go in circles.
    """
    rows, columns = miles.shape
    unit = 2 * rows + 1
    left = [int(n) * unit + 1 for n in spare] + [int(n) * unit for n in lacking]
    left[-1] += rows
    cost = miles.tolist()
    moved: dict[tuple[int, int], int] = {}
    near: list[set[int]] = [set() for _ in left]
    for cell in np.argsort(miles, axis=None, kind="stable").tolist():
        i, j = cell // columns, rows + cell % columns
        if left[i] and left[j]:
            moved[i, j] = amount = min(left[i], left[j])
            left[i], left[j] = left[i] - amount, left[j] - amount
            near[i].add(j)
            near[j].add(i)
    least = -1e-12 * miles.max()
    while True:
        price, parent, order = [0.0] * len(left), [-1] * len(left), [0]
        for a in order:
            for b in near[a]:
                if b != parent[a]:
                    parent[b] = a
                    price[b] = (cost[a][b - rows] if a < rows else cost[b][a - rows]) - price[a]
                    order.append(b)
        saving = miles - np.array(price[:rows])[:, None] - np.array(price[rows:])
        best = int(saving.argmin())
        i, j = best // columns, rows + best % columns
        if saving[i, j - rows] >= least:
            break
        ups = []
        for end in (i, j):
            ups.append([end])
            while parent[ups[-1][-1]] >= 0:
                ups[-1].append(parent[ups[-1][-1]])
        while len(ups[0]) > 1 and len(ups[1]) > 1 and ups[0][-2] == ups[1][-2]:
            ups[0].pop()
            ups[1].pop()
        path = ups[0] + ups[1][-2::-1]
        links = [(min(pair), max(pair)) for pair in zip(path, path[1:])]
        gone = min(links[::2], key=moved.__getitem__)
        amount = moved[gone]
        for at, link in enumerate(links):
            moved[link] += amount if at % 2 else -amount
        del moved[gone]
        near[gone[0]].remove(gone[1])
        near[gone[1]].remove(gone[0])
        moved[i, j] = amount
        near[i].add(j)
        near[j].add(i)
    result = np.zeros((rows, columns), dtype=np.int64)
    for (i, j), amount in moved.items():
        result[i, j - rows] = (amount + rows) // unit
    return result


def _moves_of_day(options: pd.DataFrame) -> pd.DataFrame:
    """The moves to make among one day's ``options``: a row for each zone with spare drivers and each that lacks some."""
    miles = options.pivot(index="from_zone", columns="to_zone", values="miles")
    spare = options.groupby("from_zone")["spare"].first().loc[miles.index]
    lacking = options.groupby("to_zone")["lacking"].first().loc[miles.columns]
    # No chain links these zones.  Every trip lies within linked zones, so they never need each other.
    apart = (np.nan_to_num(miles.to_numpy()).max() + 1) * sum(miles.shape)
    drivers = cheapest_moves(spare.to_numpy(), lacking.to_numpy(), miles.fillna(apart).to_numpy())
    a, b = drivers.nonzero()
    return pd.DataFrame({"service_date": options["service_date"].iloc[0], "from_zone": miles.index[a], "to_zone": miles.columns[b],
                         "drivers": drivers[a, b], "miles": miles.to_numpy()[a, b]})


def driver_repositioning_plan(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each service date's moves of spare drivers to zones that lack them, with the fewest miles in all.

    A zone with more dropoffs than pickups has that many drivers to spare, one with more
    pickups lacks that many.  Distances are the shortest chains of mean trip lengths.
    Trips are first counted per date and zone pair, so a date's plan depends on the number
    of zones, not of trips; dates are planned independently of each other.
    """
    flows = stored(measured_trips(trips, zones).groupBy("service_date", "pickup_location", "dropoff_location")
                   .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_length").alias("length")).where("pickup_location != dropoff_location"), "daily-flows")
    there, back = (F.struct(F.col(a).alias("from_zone"), F.col(b).alias("to_zone"), F.lit(sign).alias("sign"), "service_date", "trips", "length")
                   for a, b, sign in (("pickup_location", "dropoff_location", -1), ("dropoff_location", "pickup_location", 1)))
    ends = flows.select(F.inline(F.array(there, back)))
    distances = zone_distances(ends.groupBy("from_zone", "to_zone").agg((F.sum("length") / F.sum("trips")).alias("miles")))
    balance = stored(ends.groupBy("service_date", F.col("from_zone").alias("zone")).agg(F.sum(F.col("sign") * F.col("trips")).alias("spare")), "daily-balance")
    options = (balance.where("spare > 0").withColumnRenamed("zone", "from_zone")
               .join(balance.where("spare < 0").select("service_date", F.col("zone").alias("to_zone"), (-F.col("spare")).alias("lacking")), "service_date")
               .join(broadcast_if_bounded(distances), ["from_zone", "to_zone"], "left"))
    return options.groupBy("service_date").applyInPandas(_moves_of_day, MOVES)
