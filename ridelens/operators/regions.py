"""Travel regions: groups of zones that exchange more trips within than between them.

Regions maximise modularity by local moves.  With m the weight of all zone pairs, w the
weight inside a region and d the sum of its zones' weights to all other zones, modularity
is the sum over regions of w / m - (d / 2m)^2.  Every round finds each zone's best move.
Two moves that touch no region in common raise modularity by exactly the sum of their
gains, so a round can always make such moves.  Mostly it can make far more at once, so
it also tries larger shares of all moves and keeps whichever proposal scores best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import stored

#: Gains in modularity below this are not worth a move.
LEAST_GAIN = 1e-8
#: Shares of all moves that a round tries beside the moves without a region in common.
SHARES = (1.0, 0.5, 0.25, 0.1)


def zone_links(pairs: DataFrame) -> DataFrame:
    """(id, other, weight): trips between different zones in either direction, given both ways round."""
    ways = pairs.where("src != dst").select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").alias("other"), "trips"), F.struct(F.col("dst").alias("id"), F.col("src").alias("other"), "trips"))))
    return ways.groupBy("id", "other").agg(F.sum("trips").cast("double").alias("weight"))


def best_moves(links: DataFrame, state: DataFrame, total: float, turn: int) -> DataFrame:
    """(id, region, target, gain): each zone's best move to another region, or to one of its own, if that raises modularity.

    ``state`` holds id, degree and region; ``total`` is the weight of all links, 2m.
    """
    sizes = state.groupBy("region").agg(F.sum("degree").alias("size"))
    near = links.join(state.select(F.col("id").alias("other"), F.col("region").alias("target")), "other").groupBy("id", "target").agg(F.sum("weight").alias("weight"))
    alone = state.select("id", F.concat(F.lit(f"{turn}:"), "id").alias("target"), F.lit(0.0).alias("weight"))
    own = (state.join(near.withColumnRenamed("target", "region"), ["id", "region"], "left").join(sizes, "region")
           .select("id", "region", "degree", F.coalesce("weight", F.lit(0.0)).alias("own_weight"), (F.col("size") - F.col("degree")).alias("own_rest")))
    moves = (near.unionByName(alone).join(own, "id").where("target != region")
             .join(sizes.select(F.col("region").alias("target"), "size"), "target", "left").fillna(0.0, ["size"]))
    gain = 2 * (F.col("weight") - F.col("own_weight")) / total - 2 * F.col("degree") * (F.col("size") - F.col("own_rest")) / total**2
    best = moves.groupBy("id", "region").agg(F.max(F.struct(gain.alias("gain"), "target")).alias("best"))
    return best.select("id", "region", "best.target", "best.gain").where(F.col("gain") > LEAST_GAIN)


def _proposals(state: DataFrame, moves: DataFrame, turn: int) -> DataFrame:
    """``state`` with the array ``regions``: every proposal's region for the zone."""
    rank = F.struct("gain", "id")
    touched = moves.select(F.explode(F.array("region", "target")).alias("touched"), rank.alias("rank")).groupBy("touched").agg(F.max("rank").alias("first"))
    firsts = touched.groupBy("first.id").count().where("count = 2").select("id", F.lit(True).alias("apart"))  # best in both of its regions
    draw = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(1000)) / 1000
    taken = [F.col("apart"), *(draw < share for share in SHARES)]
    planned = moves.select("id", "target").join(firsts, "id", "left")
    return state.join(planned, "id", "left").select("id", "degree", "region", F.array(*(
        F.when(F.col("target").isNotNull() & take, F.col("target")).otherwise(F.col("region")) for take in taken)).alias("regions"))


def modularities(links: DataFrame, proposals: DataFrame, total: float) -> list[float]:
    """Modularity of each proposal in ``regions``."""
    count = len(SHARES) + 1
    ends = links.join(proposals.select("id", "regions"), "id").join(proposals.select(F.col("id").alias("other"), F.col("regions").alias("others")), "other")
    inside = ends.agg(*(F.sum(F.when(F.get("regions", F.lit(i)) == F.get("others", F.lit(i)), F.col("weight"))) for i in range(count))).first()
    sizes = proposals.select("degree", F.posexplode("regions").alias("number", "region")).groupBy("number", "region").agg(F.sum("degree").alias("size"))
    squares = {row.number: row.squares for row in sizes.groupBy("number").agg(F.sum(F.col("size") * F.col("size")).alias("squares")).collect()}
    return [(inside[i] or 0.0) / total - squares[i] / total**2 for i in range(count)]


def travel_regions(vertices: DataFrame, pairs: DataFrame, start: str = "Borough") -> DataFrame:
    """(LocationID, region) for every vertex; a region is named by its smallest zone in text order.

    ``pairs`` holds the trips per ordered zone pair.  The search starts from the regions
    that the vertex column ``start`` gives, so the result is never worse than these, and
    ends when no single zone can move with a gain.  Zones without trips to others stay
    alone.
    """
    links = stored(zone_links(pairs), "zone-links")
    degrees = links.groupBy("id").agg(F.sum("weight").alias("degree"))
    total = links.agg(F.sum("weight")).first()[0]
    if total:
        first = vertices.groupBy("id").agg(F.min(start).alias("region"))
        state = stored(first.join(degrees, "id").select("id", "degree", F.concat(F.lit("start:"), F.coalesce("region", F.lit(""))).alias("region")), "zone-regions")
        turn = 0
        while True:
            moves = stored(best_moves(links, state, total, turn), "zone-moves")
            if moves.isEmpty():
                break
            proposals = stored(_proposals(state, moves, turn), "region-proposals")
            scores = modularities(links, proposals, total)
            state = proposals.select("id", "degree", F.get("regions", F.lit(scores.index(max(scores)))).alias("region"))
            turn += 1
        names = state.groupBy("region").agg(F.min("id").alias("name"))
        named = state.join(names, "region").select("id", "name")
    else:
        named = vertices.select("id", F.col("id").alias("name")).limit(0)
    return vertices.join(named, "id", "left").select(F.col("id").alias("LocationID"), F.coalesce("name", "id").alias("region"))
