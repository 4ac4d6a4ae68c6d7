"""The zone graph: a vertex per zone, a directed edge per trip.

Edges whose end is null or names no zone are dropped before any graph
computation (a semi join against the broadcast zone keys).  Counts per ordered
zone pair are taken before joining vertex attributes, so joins and PageRank
work on at most ``zones x zones`` pair rows rather than one row per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import broadcast_if_bounded
from ridelens.sources.schemas import ZONE_ATTRIBUTES

VERTEX_COLUMNS = ["id", *ZONE_ATTRIBUTES]


def _count() -> F.Column:
    return F.count(F.lit(1))


def graph_vertices(zones: DataFrame) -> DataFrame:
    """One vertex per zone row, ``id = LocationID``, zones without trips included."""
    return zones.select(F.col("LocationID").alias("id"), *ZONE_ATTRIBUTES)


def graph_edges(trips: DataFrame) -> DataFrame:
    """One directed edge per trip row, unchanged keys, repeats and loops kept."""
    return trips.select(F.col("pickup_location").alias("src"), F.col("dropoff_location").alias("dst"))


def known_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose both ends are vertex ids (exact text match)."""
    ids = broadcast_if_bounded(vertices.select("id").where(F.col("id").isNotNull()))
    with_src = edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    return with_src.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst")


def pair_counts(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Kept edges per ordered pair: ``src, dst, trips``."""
    return known_edges(edges, vertices).groupBy("src", "dst").agg(_count().alias("trips"))


def zone_pair_trip_counts(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Trips per ordered pair and the pair's share of the source's outgoing trips.

    The source totals come from a window over the (small) pair aggregate.
    """
    from pyspark.sql import Window

    pairs = pair_counts(edges, vertices)
    out_total = F.sum("trips").over(Window.partitionBy("src"))
    return pairs.withColumn("weight", F.col("trips") / out_total)


def _vertex_struct(prefix: str) -> F.Column:
    return F.struct(*[F.col(f"{prefix}_{c}").alias(c) for c in VERTEX_COLUMNS])


def graph_triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every one-hop ``(src)-[edge]->(dst)`` triplet as three structs.

    Vertices are broadcast after a size check; edges stream through two
    map-side hash joins, so unmatched ends drop out (inner joins).
    """
    v = broadcast_if_bounded(vertices.where(F.col("id").isNotNull()))
    src_v = v.select(*[F.col(c).alias(f"s_{c}") for c in VERTEX_COLUMNS])
    dst_v = v.select(*[F.col(c).alias(f"d_{c}") for c in VERTEX_COLUMNS])
    joined = edges.join(src_v, edges["src"] == src_v["s_id"], "inner").join(
        dst_v, edges["dst"] == dst_v["d_id"], "inner"
    )
    return joined.select(
        _vertex_struct("s").alias("src"),
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")).alias("edge"),
        _vertex_struct("d").alias("dst"),
    )


def same_area_connections(
    vertices: DataFrame,
    edges: DataFrame | None,
    attrs: tuple[str, ...] = ("Borough", "service_zone"),
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Trips per ordered zone pair whose ends share every attribute in ``attrs``.

    Counts trips (edges), not vertices.  A null attribute never matches.
    Pairs are counted first (or taken from ``pairs``, a :func:`pair_counts`
    result), then the vertex attributes are joined on.
    """
    v = broadcast_if_bounded(vertices.where(F.col("id").isNotNull()).select("id", *attrs))
    pairs = pairs if pairs is not None else pair_counts(edges, vertices)
    s = v.select(F.col("id").alias("src"), *[F.col(a).alias(f"s_{a}") for a in attrs])
    d = v.select(F.col("id").alias("dst"), *[F.col(a).alias(f"d_{a}") for a in attrs])
    joined = pairs.join(s, "src").join(d, "dst")
    same = F.lit(True)
    for a in attrs:
        same = same & (F.col(f"s_{a}") == F.col(f"d_{a}"))
    return (
        joined.where(same)
        .select(
            F.col("src").alias("src_id"),
            F.col("dst").alias("dst_id"),
            *[F.col(f"s_{a}").alias(a) for a in attrs],
            F.col("trips").alias("count"),
        )
        .orderBy(F.desc("count"), "src_id", "dst_id")
    )


def zone_degree_stats(vertices: DataFrame, edges: DataFrame | None, pairs: DataFrame | None = None) -> DataFrame:
    """Outgoing and incoming trips, distinct neighbours and self-loops per zone.

    The pair aggregate is expanded once into an outgoing and an incoming view
    (``inline`` of a two-element array) and aggregated per zone in one pass.
    """
    pairs = pairs if pairs is not None else pair_counts(edges, vertices)
    sides = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(True).alias("out"), F.col("trips").alias("n"),
                         (F.col("src") == F.col("dst")).alias("loop")),
                F.struct(F.col("dst").alias("id"), F.lit(False).alias("out"), F.col("trips").alias("n"),
                         (F.col("src") == F.col("dst")).alias("loop")),
            )
        )
    )
    stats = sides.groupBy("id").agg(
        F.sum(F.when(F.col("out"), F.col("n")).otherwise(0)).alias("out_trips"),
        F.sum(F.when(~F.col("out"), F.col("n")).otherwise(0)).alias("in_trips"),
        F.count_if(F.col("out")).alias("out_zones"),
        F.count_if(~F.col("out")).alias("in_zones"),
        F.sum(F.when(F.col("out") & F.col("loop"), F.col("n")).otherwise(0)).alias("self_loops"),
    )
    ids = vertices.select("id").where(F.col("id").isNotNull())
    metrics = ["out_trips", "in_trips", "out_zones", "in_zones", "self_loops"]
    return ids.join(stats, "id", "left").select(
        "id", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics]
    )


KNOWN_EDGES_SQL = """
SELECT t.pickup_location AS src, t.dropoff_location AS dst
FROM rideshare_trips t
WHERE t.pickup_location IN (SELECT LocationID FROM taxi_zones)
  AND t.dropoff_location IN (SELECT LocationID FROM taxi_zones)
"""

GRAPH_VERTICES_SQL = "SELECT LocationID AS id, Borough, Zone, service_zone FROM taxi_zones"

GRAPH_EDGES_SQL = "SELECT pickup_location AS src, dropoff_location AS dst FROM rideshare_trips"

GRAPH_TRIPLETS_SQL = """
SELECT s.LocationID AS src_id, s.Borough AS src_Borough, s.Zone AS src_Zone, s.service_zone AS src_service_zone,
       t.pickup_location AS edge_src, t.dropoff_location AS edge_dst,
       d.LocationID AS dst_id, d.Borough AS dst_Borough, d.Zone AS dst_Zone, d.service_zone AS dst_service_zone
FROM rideshare_trips t
JOIN taxi_zones s ON t.pickup_location = s.LocationID
JOIN taxi_zones d ON t.dropoff_location = d.LocationID
"""

SAME_AREA_CONNECTIONS_SQL = f"""
SELECT e.src AS src_id, e.dst AS dst_id, s.Borough, s.service_zone, count(*) AS count
FROM ({KNOWN_EDGES_SQL}) e
JOIN taxi_zones s ON e.src = s.LocationID
JOIN taxi_zones d ON e.dst = d.LocationID
WHERE s.Borough = d.Borough AND s.service_zone = d.service_zone
GROUP BY ALL ORDER BY count DESC
"""

ZONE_PAIR_TRIP_COUNTS_SQL = f"""
SELECT src, dst, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY src) AS weight
FROM ({KNOWN_EDGES_SQL}) e GROUP BY src, dst
"""

ZONE_DEGREE_STATS_SQL = f"""
WITH p AS (SELECT src, dst, count(*) AS n FROM ({KNOWN_EDGES_SQL}) e GROUP BY src, dst),
o AS (SELECT src AS id, sum(n) AS out_trips, count(*) AS out_zones,
             sum(CASE WHEN src = dst THEN n ELSE 0 END) AS self_loops FROM p GROUP BY src),
i AS (SELECT dst AS id, sum(n) AS in_trips, count(*) AS in_zones FROM p GROUP BY dst)
SELECT z.LocationID AS id,
       CAST(coalesce(o.out_trips, 0) AS BIGINT) AS out_trips, CAST(coalesce(i.in_trips, 0) AS BIGINT) AS in_trips,
       CAST(coalesce(o.out_zones, 0) AS BIGINT) AS out_zones, CAST(coalesce(i.in_zones, 0) AS BIGINT) AS in_zones,
       CAST(coalesce(o.self_loops, 0) AS BIGINT) AS self_loops
FROM taxi_zones z LEFT JOIN o ON o.id = z.LocationID LEFT JOIN i ON i.id = z.LocationID
"""
