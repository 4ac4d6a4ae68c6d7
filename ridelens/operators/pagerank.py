"""PageRank of the zone graph, tolerance (delta-propagation) variant.

Definition, with reset probability ``r`` and tolerance ``tol``:

* ``weight(u, v)`` is the number of edges from ``u`` to ``v`` divided by the
  number of edges leaving ``u`` (parallel edges act as weight);
* every vertex starts with ``rank = delta = r``;
* in each round, vertices with ``delta > tol`` send ``delta * weight`` along
  their out-pairs; a receiver sets ``delta = (1 - r) * received`` and adds it
  to its rank; every other vertex's delta becomes 0;
* the loop stops when nothing is sent, and ranks are scaled to sum to the
  number of vertices.

The graph is collapsed once to weighted ``(src, dst)`` pairs (the only pass
over trips), which is stored in the shared checkpoint folder.  Vertex state
stays a distributed DataFrame; each round joins the active vertices to the
pairs and meets the resulting messages with the current state in one
``groupBy(id)``.  Every two rounds the state is stored in the checkpoint
folder too, so the lineage never grows with the number of rounds and a lost
executor only recomputes the rounds since the last stored table.  Only
scalars reach the driver: the vertex count, how many vertices will send next,
and the rank total used for scaling.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridelens.operators.graph import pair_counts
from ridelens.session import DEFAULT_BROADCAST_MAX_ROWS, scratch_path

DEFAULT_RESET = 0.17
DEFAULT_TOL = 0.01
DEFAULT_MAX_ROUNDS = 200
# Rounds computed per stored state table.  Each round reads its input state
# twice, so the plan of a chunk grows as 2 ** rounds_per_store; keep it small.
DEFAULT_ROUNDS_PER_STORE = 2


STATE_SCHEMA = "id string, rank double, delta double, has_out boolean"
WEIGHTS_SCHEMA = "src string, dst string, weight double"


class PageRankDidNotConverge(RuntimeError):
    """The round cap was reached while vertices were still sending."""


def weighted_pairs(edges: DataFrame | None, vertices: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """``src, dst, weight``: each pair's share of the source's kept edges."""
    pairs = pairs if pairs is not None else pair_counts(edges, vertices)
    out = pairs.groupBy("src").agg(F.sum("trips").alias("out_trips"))
    return pairs.join(out, "src").select("src", "dst", (F.col("trips") / F.col("out_trips")).alias("weight"))


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    reset: float = DEFAULT_RESET,
    tol: float = DEFAULT_TOL,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    work_dir: str | None = None,
    rounds_per_store: int = DEFAULT_ROUNDS_PER_STORE,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Vertex columns plus ``pagerank``; raises when ``max_rounds`` is reached.

    ``pairs`` may pass precomputed :func:`ridelens.operators.graph.pair_counts`
    so a job that already counted the pairs does not scan the edges again.

    Each round's vertex state is written as a Parquet table under
    ``work_dir`` (a new folder under the shared checkpoint folder by
    default) and read back, which cuts the lineage.  Whether the next round
    has anything to send is observed while that table is written, so a round
    costs one job.  When the vertex count is within the broadcast bound, the
    per-vertex frames are broadcast and only the ``groupBy(dst)`` shuffles.
    """
    spark = vertices.sparkSession
    root = work_dir or scratch_path(spark, "pagerank")
    damping = 1.0 - reset
    ids = vertices.select("id").where(F.col("id").isNotNull())
    n_vertices = ids.count()
    small = n_vertices <= DEFAULT_BROADCAST_MAX_ROWS
    hint = F.broadcast if small else (lambda df: df)

    weighted_pairs(edges, vertices, pairs).write.mode("errorifexists").parquet(f"{root}/weights")
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{root}/weights")
    has_out = weights.select(F.col("src").alias("id")).distinct().withColumn("has_out", F.lit(True))
    initial = ids.join(hint(has_out), "id", "left").select(
        "id",
        F.lit(reset).alias("rank"),
        F.lit(reset).alias("delta"),
        F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out"),
    )

    def store(df: DataFrame, round_no: int) -> tuple[DataFrame, int]:
        sending = Observation(f"pagerank_senders_{uuid.uuid4().hex}")
        observed = df.observe(sending, F.count_if((F.col("delta") > tol) & F.col("has_out")).alias("n"))
        path = f"{root}/state-{round_no}"
        observed.write.mode("errorifexists").parquet(path)
        return spark.read.schema(STATE_SCHEMA).parquet(path), sending.get["n"]

    def step(state: DataFrame) -> DataFrame:
        senders = state.where((F.col("delta") > tol) & F.col("has_out")).select(F.col("id").alias("src"), "delta")
        messages = weights.join(hint(senders), "src").select(
            F.col("dst").alias("id"),
            (F.col("delta") * F.col("weight")).alias("message"),
            F.lit(None).cast("double").alias("rank"),
            F.lit(None).cast("boolean").alias("has_out"),
        )
        current = state.select("id", F.lit(None).cast("double").alias("message"), "rank", "has_out")
        # One shuffle per round: messages and the current state meet in one
        # aggregation per vertex instead of an aggregation and a join.
        merged = messages.unionByName(current).groupBy("id").agg(
            F.sum("message").alias("received"), F.max("rank").alias("rank"), F.max("has_out").alias("has_out")
        )
        new_delta = F.coalesce(F.col("received") * damping, F.lit(0.0))
        return merged.select("id", (F.col("rank") + new_delta).alias("rank"), new_delta.alias("delta"), "has_out")

    state, senders_left = store(initial, 0)
    rounds = 0
    while senders_left > 0:
        if rounds >= max_rounds:
            raise PageRankDidNotConverge(f"PageRank still sending after {max_rounds} rounds")
        # A round after the last sending one changes nothing (no messages, all
        # deltas 0), so several rounds can share one stored table exactly.
        chunk = min(rounds_per_store, max_rounds - rounds)
        nxt = state
        for _ in range(chunk):
            nxt = step(nxt)
        rounds += chunk
        state, senders_left = store(nxt, rounds)
    total = state.agg(F.sum("rank")).first()[0]
    scale = n_vertices / total if total else 1.0
    ranked = state.select("id", (F.col("rank") * F.lit(scale)).alias("pagerank"))
    return vertices.join(hint(ranked), "id", "left")


def top_pagerank(ranked: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-ranked vertices, ties by id ascending."""
    return ranked.select("id", "pagerank").orderBy(F.desc("pagerank"), F.asc("id")).limit(k)


# Expected-result SQL (DuckDB): the same recurrence as a recursive CTE.
_PAGERANK_ROUNDS_SQL = """
WITH RECURSIVE
e AS (SELECT pickup_location AS src, dropoff_location AS dst FROM rideshare_trips
      WHERE pickup_location IN (SELECT LocationID FROM taxi_zones)
        AND dropoff_location IN (SELECT LocationID FROM taxi_zones)),
p AS (SELECT src, dst, count(*) AS n FROM e GROUP BY ALL),
w AS (SELECT src, dst, n / sum(n) OVER (PARTITION BY src) AS weight FROM p),
pr(iter, id, rank, delta) AS (
  SELECT 0, LocationID, 0.17::DOUBLE, 0.17::DOUBLE FROM taxi_zones
  UNION ALL
  SELECT s.iter + 1, s.id, s.rank + coalesce(0.83 * m.recv, 0), coalesce(0.83 * m.recv, 0)
  FROM pr s LEFT JOIN (
    SELECT w.dst, sum(x.delta * w.weight) AS recv FROM pr x JOIN w ON x.id = w.src
    WHERE x.delta > 0.01 GROUP BY w.dst
  ) m ON m.dst = s.id
  WHERE s.iter < 200 AND EXISTS (SELECT 1 FROM pr y JOIN w ON y.id = w.src WHERE y.delta > 0.01)
),
last AS (SELECT * FROM pr WHERE iter = (SELECT max(iter) FROM pr)),
ranked AS (SELECT id, rank * (SELECT count(*) FROM last) / (SELECT sum(rank) FROM last) AS pagerank FROM last)
"""

ZONE_PAGERANK_SQL = _PAGERANK_ROUNDS_SQL + """
SELECT z.LocationID AS id, z.Borough, z.Zone, z.service_zone, r.pagerank
FROM taxi_zones z LEFT JOIN ranked r ON r.id = z.LocationID
"""

VERTEX_PAGERANK_SQL = _PAGERANK_ROUNDS_SQL + "SELECT id, pagerank FROM ranked"

TOP_PAGERANK_ZONES_SQL = _PAGERANK_ROUNDS_SQL + "SELECT id, pagerank FROM ranked ORDER BY pagerank DESC, id LIMIT 5"
