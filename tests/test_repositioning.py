"""Empty drives: every lack is filled, with no more miles than the best of all plans."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridelens.operators import repositioning
from tests import factories


@pytest.mark.parametrize("seed", range(30))
def test_as_cheap_as_the_best_of_all_plans(seed):
    rng = np.random.default_rng(seed)
    starts, ends = rng.integers(0, 4, 7), rng.integers(0, 5, 7)  # seven drivers one by one
    (a, spare), (b, lacking) = np.unique(starts, return_counts=True), np.unique(ends, return_counts=True)
    miles = rng.integers(1, 9, (4, 5)).astype(float)
    best = min(sum(miles[i, j] for i, j in zip(starts, order)) for order in itertools.permutations(ends))
    moves = repositioning.cheapest_moves(spare, lacking, miles[np.ix_(a, b)])
    assert moves.min() >= 0 and (moves.sum(1) == spare).all() and (moves.sum(0) == lacking).all()
    assert (moves * miles[np.ix_(a, b)]).sum() == best


def test_no_detour_saves_miles_among_many_places():
    """A plan is the cheapest exactly if no circle of moves and reversed moves has negative miles."""
    rng = np.random.default_rng(3)
    spots = rng.random((150, 2))
    spare = rng.integers(1, 10**9, 80)
    lacking = np.diff(np.sort(np.concatenate([[0], rng.choice(spare.sum(), 69, replace=False), [spare.sum()]])))
    miles = np.hypot(*(spots[:80, None] - spots[None, 80:]).transpose(2, 0, 1))
    moves = repositioning.cheapest_moves(spare, lacking, miles)
    assert (moves.sum(1) == spare).all() and (moves.sum(0) == lacking).all() and moves.min() >= 0
    back = np.where(moves > 0, -miles, np.inf)
    reach = np.zeros(80)
    for _ in range(151):
        there = (reach[:, None] + miles).min(0)
        shorter = np.minimum(reach, (there + back).min(1))
        settled = np.allclose(shorter, reach, atol=1e-12)
        reach = shorter
    assert settled


def _brute_distances(rows: list[tuple]) -> dict:
    lengths = defaultdict(list)
    for _, a, b, length in rows:
        if a != b:
            lengths[frozenset((a, b))].append(length)
    zones = {zone for pair in lengths for zone in pair}
    miles = {(a, b): 0.0 if a == b else np.mean(lengths.get(frozenset((a, b)), [np.inf])) for a in zones for b in zones}
    for via, a, b in itertools.product(zones, repeat=3):
        miles[a, b] = min(miles[a, b], miles[a, via] + miles[via, b])
    return miles


def test_long_chains(spark):
    """Eleven zones in a row, and a direct way that is longer than the chain."""
    steps = [(str(i), str(i + 1), 1.5) for i in range(10)] + [("0", "10", 99.0), ("a", "b", 2.0)]
    both = spark.createDataFrame(steps + [(b, a, miles) for a, b, miles in steps], "from_zone string, to_zone string, miles double")
    found = {(r.from_zone, r.to_zone): r.miles for r in repositioning.zone_distances(both).collect()}
    assert found == {(str(i), str(j)): 1.5 * abs(i - j) for i in range(11) for j in range(11) if i != j} | {("a", "b"): 2.0, ("b", "a"): 2.0}


def test_plan_per_day(spark):
    rng = np.random.default_rng(8)
    linked = ["2", "7", "48", "132", "138", "11"]
    rows = [(int(rng.integers(3)), *rng.choice(linked, 2), float(rng.integers(1, 40))) for _ in range(25)]
    rows += [(0, "5", "1", 2.0), (1, "264", "264", 3.0)]  # no chain links these to the others
    made = factories.trips(spark, [{"date": factories.JAN_1_2023 + day * factories.DAY + 3600, "pickup_location": str(a), "dropoff_location": str(b), "trip_length": length}
                                   for day, a, b, length in rows])
    found = repositioning.driver_repositioning_plan(made.union(made), factories.standard_zones(spark)).collect()
    miles = _brute_distances(rows)
    for day in range(3):
        balance = Counter()
        for _, a, b, _ in (row for row in rows if row[0] == day):
            balance[b] += 1
            balance[a] -= 1
        moves = [row for row in found if row.service_date.day == day + 1]
        moved = Counter()
        for row in moves:
            assert row.drivers >= 1 and row.miles == pytest.approx(miles[row.from_zone, row.to_zone])
            moved[row.from_zone] += row.drivers
            moved[row.to_zone] -= row.drivers
            assert balance[row.from_zone] > 0 > balance[row.to_zone]
        assert {k: v for k, v in moved.items() if v} == {k: v for k, v in balance.items() if v}
        sources = [zone for zone, n in balance.items() for _ in range(n)]
        targets = [zone for zone, n in balance.items() for _ in range(-n)]
        best = min(sum(miles[pair] for pair in zip(sources, order)) for order in set(itertools.permutations(targets)))
        assert sum(row.drivers * row.miles for row in moves) == pytest.approx(best)


def test_no_trips(spark):
    assert repositioning.driver_repositioning_plan(factories.trips(spark, []), factories.standard_zones(spark)).count() == 0
