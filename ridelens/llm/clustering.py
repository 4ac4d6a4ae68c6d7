"""Centroid clustering that skips distances with Ptolemaic bounds.

For any four points, Ptolemy's inequality bounds one distance by the five others.
Every vector keeps its distances to fixed pairs of pivots.  Together with a
centroid's distances to the same pivots they give a lower bound on the distance
between the two without touching their components.  Only centroids whose bound
does not exceed the best distance so far are compared exactly, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.storage import read_input, stored

COMPONENTS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2
PIVOT_PAIRS = 6
#: Bounds are lowered by this share, far more than the rounding of their few operations.
SLACK = 1e-9
BATCH_ROWS = 4096
#: Below this, squared distances and sums of a batch are exact in 64-bit floats and integers.
SMALL = 1 << 22
LARGEST = np.iinfo(np.int64).max


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """(vec_id, v) with components floor(scale * x); rows of another length, or with null or non-finite components, are left out."""
    usable = (F.size("embedding") == components) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.coalesce(usable, F.lit(False)))
            .select(F.col("vec_id").cast("bigint"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")))


def exact(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in a type in which squared distances are exact."""
    return values.astype(object if values.size and (values.max() >= SMALL or values.min() <= -SMALL) else np.int64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of ``a`` and ``b``, which may be one row."""
    return np.square(exact(a) - exact(b)).sum(axis=1) if len(a) else np.zeros(0, np.int64)


def distant_pairs(centroids: np.ndarray, most: int = PIVOT_PAIRS) -> np.ndarray:
    """Pairs of different centroids, the most distant first and each centroid in one pair: the pivots."""
    found, free = [], set(range(len(centroids)))
    apart = np.array([squared_distances(centroids, c[None]) for c in centroids], float)
    for flat in np.argsort(-apart, axis=None, kind="stable"):
        i, j = divmod(int(flat), len(centroids))
        if len(found) < most and apart[i, j] > 0 and {i, j} <= free:
            found.append((centroids[i], centroids[j]))
            free -= {i, j}
    return np.array(found, np.int64).reshape(-1, 2, centroids.shape[1])


def pivot_distances(values: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances by row, pair and pivot of the pair."""
    flat = [np.sqrt(squared_distances(values, p[None]).astype(float)) for pair in pivots for p in pair]
    return np.stack(flat, axis=1).reshape(len(values), -1, 2) if flat else np.zeros((len(values), 0, 2))


def lower_bounds(rows: np.ndarray, centroids: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Lower bounds on the squared distances between rows and centroids, from their pivot distances and those within the pairs."""
    best = np.zeros((len(rows), len(centroids)))
    for pair, between in enumerate(apart):
        one, other = np.multiply.outer(rows[:, pair, 0], centroids[:, pair, 1]), np.multiply.outer(rows[:, pair, 1], centroids[:, pair, 0])
        # The two products may be large and close together, so the slack is taken from them, not from their difference.
        np.maximum(best, (np.abs(one - other) - SLACK * (one + other)) / between, out=best)
    return best**2 * (1 - SLACK)


def nearest(values: np.ndarray, bounds: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each row's nearest centroid (ties: the first), its squared distance, and how many distances were computed."""
    cluster = bounds.argmin(axis=1)
    best = squared_distances(values, centroids[cluster])
    computed = len(values)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= best.astype(float) * (1 + SLACK)) & (cluster != number))
        if len(rows):
            apart = squared_distances(values[rows], centroid[None])
            nearer = (apart < best[rows]) | (apart == best[rows]) & (number < cluster[rows])
            cluster[rows[nearer]] = number
            if apart.dtype == object:
                best = best.astype(object)
            best[rows[nearer]] = apart[nearer]
            computed += len(rows)
    return cluster, best, computed


class Assigner:
    """Finds the nearest of ``centroids`` for Arrow batches of (vec_id, v, near), where ``near`` holds the rows' pivot distances."""

    def __init__(self, pivots: np.ndarray, centroids: np.ndarray):
        self.centroids, self.near = centroids, pivot_distances(centroids, pivots)
        self.apart = np.sqrt([float(squared_distances(pair[:1], pair[1:])[0]) for pair in pivots])

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """(vec_ids, vectors, clusters, squared distances) of a few thousand rows at a time."""
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                ids, vectors, near = batch.slice(at, BATCH_ROWS).columns
                values = vectors.flatten().to_numpy().reshape(len(ids), -1)
                bounds = lower_bounds(near.flatten().to_numpy().reshape(len(ids), -1, 2), self.near, self.apart)
                cluster, distance, _ = nearest(values, bounds, self.centroids)
                yield ids, values, cluster, distance


def moved(rows: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each component's exact mean; those without vectors stay."""
    assigner = Assigner(pivots, centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for _, values, clusters, _ in assigner.assign(batches):
            for cluster in np.unique(clusters):
                own = exact(values[clusters == cluster])
                held = totals.setdefault(int(cluster), [0, 0])
                held[0] += len(own)
                held[1] = held[1] + own.sum(axis=0).astype(object)
        decimals = pa.array([[Decimal(int(x)) for x in total] for _, total in totals.values()], pa.list_(pa.decimal128(38, 0)))
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([n for n, _ in totals.values()], pa.int64()), decimals], ["cluster", "n", "total"])

    of_tasks = rows.mapInArrow(sums, "cluster int, n bigint, total array<decimal(38,0)>")
    width = centroids.shape[1]
    found = of_tasks.groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(F.get("total", F.lit(i))).alias(f"total{i}") for i in range(width)))
    after = centroids.copy()
    for row in found.collect():  # a row for each centroid
        after[row.cluster] = [int(row[f"total{i}"]) // row.n for i in range(width)]
    return after


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS,
                    scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids, which move for ``rounds`` rounds.

    ``vectors`` needs vec_id and embedding.  Components x become floor(scale * x), and
    all further work is in whole numbers.  The centroids start as the vectors whose
    "seed:vec_id" has the smallest SHA-256.  Returns vec_id, cluster (ties: the smaller
    number), distance (squared), cluster_inertia, inertia and centroid_sha256, the
    digest of the final centroid's components joined by commas.  Rows of another
    length, or with null or non-finite components, take no part; repeated rows are
    vectors of their own; a null vec_id starts no centroid while others are left; with
    fewer vectors there are fewer centroids, and an empty table gives an empty result.
    Distances and inertias above 64 bits are given as the largest 64-bit number.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, components, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = np.array([row.v for row in first], np.int64).reshape(-1, components)
    pivots = distant_pairs(centroids) if len(centroids) else np.zeros((0, 2, components), np.int64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            near = pivot_distances(values, pivots).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near), pa.list_(pa.float64()))], ["vec_id", "v", "near"])

    rows = stored(whole.mapInArrow(measure, "vec_id bigint, v array<bigint>, near array<double>"), "pivot-distances")
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(rows, pivots, centroids)
    assigner = Assigner(pivots, centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigner.assign(batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(np.minimum(distance, LARGEST).astype(np.int64))], ["vec_id", "cluster", "distance"])

    labelled = stored(rows.mapInArrow(label, "vec_id bigint, cluster int, distance bigint"), "clusters")
    sums = {row.cluster: int(row.total) for row in labelled.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    of_clusters = spark.createDataFrame(
        [(cluster, min(total, LARGEST), min(sum(sums.values()), LARGEST), digests[cluster]) for cluster, total in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return labelled.join(F.broadcast(of_clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all ``embeddings``."""
    return cluster_vectors(read_input(spark, tables_dir, "embeddings"))
