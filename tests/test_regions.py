"""Travel regions: no single move may raise modularity, and the start is never undercut."""

import random
from collections import Counter, defaultdict

import pytest

from ridelens.operators import regions


def _modularity(weights: dict[frozenset, float], region: dict[str, str]) -> float:
    m, inside, size = sum(weights.values()), 0.0, Counter()
    for pair, weight in weights.items():
        a, b = pair
        inside += weight * (region[a] == region[b])
        size[region[a]] += weight
        size[region[b]] += weight
    return inside / m - sum((s / (2 * m)) ** 2 for s in size.values())


def _made_up_graph(seed: int, zones: int, groups: int, noise: int) -> tuple[list, list]:
    """Zones in hidden groups with more trips inside; their boroughs say nothing about the groups."""
    rng = random.Random(seed)
    ids = [str(i) for i in range(zones)]
    pairs = defaultdict(int)
    for _ in range(zones * 12):
        a = rng.randrange(zones)
        b = rng.randrange(zones) if rng.randrange(10) < noise else rng.randrange(zones) // groups * groups + a % groups
        pairs[str(a), str(min(b, zones - 1))] += rng.randrange(1, 5)
    return [(i, rng.choice(["X", "Y", "Z", None])) for i in ids] + [("alone", "X")], [(a, b, n) for (a, b), n in pairs.items()]


@pytest.mark.parametrize("seed, zones, groups, noise", [(1, 40, 4, 3), (2, 60, 6, 8)])
def test_no_single_move_raises_modularity(spark, seed, zones, groups, noise):
    vertices, pairs = _made_up_graph(seed, zones, groups, noise)
    found = regions.travel_regions(spark.createDataFrame(vertices, "id string, Borough string"), spark.createDataFrame(pairs, "src string, dst string, trips bigint"))
    region = {r.LocationID: r.region for r in found.collect()}
    assert region["alone"] == "alone" and len(region) == len(vertices)
    members = defaultdict(list)
    for zone, name in region.items():
        members[name].append(zone)
    assert all(name == min(zones) for name, zones in members.items())
    weights: dict[frozenset, float] = defaultdict(float)
    for a, b, n in pairs:
        if a != b:
            weights[frozenset((a, b))] += n
    reached = _modularity(weights, region)
    assert reached >= _modularity(weights, dict(vertices))
    for zone in region:
        for target in [*members, "new"]:
            assert _modularity(weights, region | {zone: target}) <= reached + 1e-6, (zone, target)


def test_zones_without_trips_between_them(spark):
    vertices = spark.createDataFrame([("1", "X"), ("2", "X")], "id string, Borough string")
    pairs = spark.createDataFrame([("1", "1", 5)], "src string, dst string, trips bigint")
    assert sorted(map(tuple, regions.travel_regions(vertices, pairs).collect())) == [("1", "1"), ("2", "2")]
