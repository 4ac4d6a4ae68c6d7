"""Zone graph operators and PageRank against a plain-Python recurrence."""

from collections import Counter, defaultdict

import pytest

from ridelens.operators import graph, pagerank
from tests import factories as fx


def _brute_pagerank(vertex_ids, edges, reset=0.17, tol=0.01):
    ids = set(vertex_ids)
    pairs = Counter((s, d) for s, d in edges if s in ids and d in ids)
    out = Counter()
    for (s, _), n in pairs.items():
        out[s] += n
    rank = {v: reset for v in vertex_ids}
    delta = dict(rank)
    while True:
        recv, sent = defaultdict(float), False
        for (s, d), n in pairs.items():
            if delta[s] > tol:
                recv[d] += delta[s] * n / out[s]
                sent = True
        if not sent:
            break
        delta = {v: (1 - reset) * recv[v] if v in recv else 0.0 for v in vertex_ids}
        for v in vertex_ids:
            rank[v] += delta[v]
    total = sum(rank.values())
    return {v: r * len(vertex_ids) / total for v, r in rank.items()}


def _graph(spark, edges):
    z = fx.standard_zones(spark)
    t = fx.trips(spark, [{"pickup_location": s, "dropoff_location": d} for s, d in edges])
    return graph.graph_vertices(z), graph.graph_edges(t)


EDGES = [("7", "48"), ("7", "48"), ("48", "7"), ("48", "132"), ("132", "132"), ("132", "7"), ("2", "7"),
         ("999", "7"), (None, "7"), ("7", "07"), ("11", "300"), ("11", "300"), ("300", "11")]


def test_pagerank_matches_the_recurrence(spark):
    v, e = _graph(spark, EDGES)
    got = {r.id: r.pagerank for r in pagerank.pagerank(v, e).collect()}
    want = _brute_pagerank([z[0] for z in fx.STANDARD_ZONES], EDGES)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)
    assert sum(got.values()) == pytest.approx(len(want))
    top = [r.id for r in pagerank.top_pagerank(pagerank.pagerank(v, e), 3).collect()]
    assert top == [k for k, _ in sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:3]]


def test_pagerank_without_edges_is_one_everywhere(spark):
    v, e = _graph(spark, [("999", "0")])
    assert all(r.pagerank == pytest.approx(1.0) for r in pagerank.pagerank(v, e).collect())


def test_pagerank_round_cap_raises(spark):
    v, e = _graph(spark, EDGES)
    with pytest.raises(pagerank.PageRankDidNotConverge):
        pagerank.pagerank(v, e, max_rounds=1)


def test_triplets_drop_unknown_ends_and_keep_repeats(spark):
    v, e = _graph(spark, EDGES)
    trip = graph.graph_triplets(v, e)
    assert trip.count() == 10
    first = trip.where("edge.src = '2'").collect()[0]
    assert first.src.Borough == "Queens" and first.dst.id == "7" and first.edge.dst == "7"


def test_same_area_connections_count_trips(spark):
    v, e = _graph(spark, EDGES)
    got = {(r.src_id, r.dst_id): (r.Borough, r.service_zone, r["count"]) for r in graph.same_area_connections(v, e).collect()}
    assert got == {("132", "132"): ("Queens", "Airports", 1), ("2", "7"): ("Queens", "Boro Zone", 1),
                   ("11", "300"): ("Brooklyn", "Boro Zone", 2), ("300", "11"): ("Brooklyn", "Boro Zone", 1)}


def test_degree_stats_and_pair_weights(spark):
    v, e = _graph(spark, EDGES)
    stats = {r.id: r for r in graph.zone_degree_stats(v, e).collect()}
    assert len(stats) == len(fx.STANDARD_ZONES)
    s7 = stats["7"]
    assert (s7.out_trips, s7.in_trips, s7.out_zones, s7.in_zones, s7.self_loops) == (2, 3, 1, 3, 0)
    assert stats["132"].self_loops == 1 and stats["1"].out_trips == 0
    weights = graph.zone_pair_trip_counts(e, v).groupBy("src").sum("weight").collect()
    assert all(r["sum(weight)"] == pytest.approx(1.0) for r in weights)


def test_triplets_match_sql_on_the_sample_tables(spark, tables_dir):
    from pyspark.sql import functions as F

    from ridelens.plans import graph as graph_jobs
    from tests.oracle import assert_matches_sql

    flat = graph_jobs.graph_triplets(spark, tables_dir).select(
        *[F.col(f"src.{c}").alias(f"src_{c}") for c in graph.VERTEX_COLUMNS],
        F.col("edge.src").alias("edge_src"), F.col("edge.dst").alias("edge_dst"),
        *[F.col(f"dst.{c}").alias(f"dst_{c}") for c in graph.VERTEX_COLUMNS],
    )
    assert_matches_sql(flat, graph.GRAPH_TRIPLETS_SQL, tables_dir)
