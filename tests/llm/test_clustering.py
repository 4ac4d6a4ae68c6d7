"""Clusters against plain whole-number clustering, and the bounds against true distances, on vectors made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from ridelens.llm import clustering


def plain_clusters(rows: list[tuple]) -> list[tuple]:
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:40]]

    def assign() -> list[tuple]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(5):
        nearest = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, cluster) in zip(kept, nearest, strict=True) if cluster == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    nearest = assign()
    inertia: dict[int, int] = {}
    for distance, k in nearest:
        inertia[k] = inertia.get(k, 0) + distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    most = 2**63 - 1
    return sorted(((i, k, min(d, most), min(inertia[k], most), min(sum(inertia.values()), most), digest[k]) for (i, _), (d, k) in zip(kept, nearest, strict=True)), key=str)


def vectors(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(12)]
    return [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)]) for i in range(n)]


ODD = [(None, [0.5] * 64), (7, None), (8, [0.1] * 63), (9, [0.1] * 63 + [None]), (10, [0.1] * 63 + [float("nan")]), (11, [float("inf")] * 64), (12, [])]


@pytest.mark.parametrize("rows", [vectors(600, 1) + ODD, vectors(30, 2), [(i, [0.25] * 64) for i in range(50)], vectors(20, 3) * 4,
                                  vectors(50, 4) + [(1000, [1e9] * 64), (1001, [-1e9] * 64)]], ids=["odd rows", "few", "equal", "repeated", "large"])
def test_same_clusters_as_plain_python(spark, rows):
    frame = spark.createDataFrame([(*r, 5) for r in rows], "vec_id bigint, embedding array<double>, cluster int").repartition(3)
    assert sorted((tuple(r) for r in clustering.cluster_vectors(frame).collect()), key=str) == plain_clusters(rows)


def test_empty_table(spark):
    assert clustering.cluster_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).collect() == []


def test_bounds_hold_and_skip_distances():
    values = np.array([[math.floor(256 * x) for x in v] for _, v in vectors(500, 6)])
    centroids = values[:40]
    pivots = clustering.distant_pairs(centroids)
    assigner = clustering.Assigner(pivots, centroids)
    bounds = clustering.lower_bounds(clustering.pivot_distances(values, pivots), assigner.near, assigner.apart)
    true = np.array([clustering.squared_distances(values, c[None]) for c in centroids]).T
    assert len(pivots) == clustering.PIVOT_PAIRS and (bounds <= true).all()
    cluster, distance, computed = clustering.nearest(values, bounds, centroids)
    assert (cluster == true.argmin(axis=1)).all() and (distance == true.min(axis=1)).all()
    assert computed < true.size * 0.8
