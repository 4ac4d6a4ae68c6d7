"""Zone graph jobs: vertices, edges, triplets, pair counts, degrees, PageRank."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import graph, gravity, pagerank as pr, regions, repositioning
from ridelens.session import scratch_path
from ridelens.sources.tables import read_trips, read_zones

log = logging.getLogger(__name__)


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return graph.graph_vertices(read_zones(spark, tables_dir)), graph.graph_edges(read_trips(spark, tables_dir))


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vertex per zone."""
    return graph.graph_vertices(read_zones(spark, tables_dir))


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge per trip."""
    return graph.graph_edges(read_trips(spark, tables_dir))


def graph_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source-edge-destination triplet."""
    return graph.graph_triplets(*_graph(spark, tables_dir))


def same_area_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per ordered pair of zones sharing borough and service area."""
    return graph.same_area_connections(*_graph(spark, tables_dir))


def zone_pair_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per ordered zone pair with the pair's outgoing share."""
    vertices, edges = _graph(spark, tables_dir)
    return graph.zone_pair_trip_counts(edges, vertices)


def zone_degree_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In and out trips, neighbours and self-loops per zone."""
    return graph.zone_degree_stats(*_graph(spark, tables_dir))


def zone_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every zone (reset 0.17, tolerance 0.01)."""
    return pr.pagerank(*_graph(spark, tables_dir), reset=0.17, tol=0.01)


def zone_travel_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones grouped into regions that exchange more trips within than between them."""
    vertices, edges = _graph(spark, tables_dir)
    return regions.travel_regions(vertices, graph.pair_counts(edges, vertices))


def zone_gravity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per zone pair beside those expected from how busy and how far apart the zones are."""
    return gravity.zone_gravity_model(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def driver_repositioning_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's empty drives to zones that lack drivers, with the fewest miles."""
    return repositioning.driver_repositioning_plan(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def top_pagerank_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-ranked zones."""
    return pr.top_pagerank(zone_pagerank(spark, tables_dir), k=5)


def zone_graph_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole graph job.

    Writes the triplets, the zone pair counts, the same-area pair counts and
    the five top-ranked zones under ``out_dir`` (Parquet; triplets flattened)
    and returns every zone's PageRank.  The trips are scanned twice: once for
    the triplets and once for the pair counts that the same-area report and
    PageRank share.  Raises when PageRank hits its round cap.
    """
    out = out_dir or scratch_path(spark, "zone-graph")
    vertices, edges = _graph(spark, tables_dir)
    triplets = graph.graph_triplets(vertices, edges)
    triplets.select(
        *[F.col(f"src.{c}").alias(f"src_{c}") for c in graph.VERTEX_COLUMNS],
        *[F.col(f"dst.{c}").alias(f"dst_{c}") for c in graph.VERTEX_COLUMNS],
    ).write.mode("errorifexists").parquet(f"{out}/triplets")
    # Trips are counted per zone pair once; same-area counts and PageRank
    # both start from that table.
    graph.pair_counts(edges, vertices).write.mode("errorifexists").parquet(f"{out}/pair_counts")
    pairs = spark.read.parquet(f"{out}/pair_counts")
    graph.same_area_connections(vertices, None, pairs=pairs).write.mode("errorifexists").parquet(
        f"{out}/same_area_connections"
    )
    ranked = pr.pagerank(vertices, None, pairs=pairs, work_dir=f"{out}/pagerank_rounds").select("id", "pagerank")
    ranked.write.mode("errorifexists").parquet(f"{out}/pagerank")
    stored = spark.read.parquet(f"{out}/pagerank")
    pr.top_pagerank(stored, 5).write.mode("errorifexists").parquet(f"{out}/top_pagerank")
    log.info("zone graph reports written under %s", out)
    return stored
