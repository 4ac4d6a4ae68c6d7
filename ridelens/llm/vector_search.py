"""Exact top-k search by integer inner product with block-at-a-time pruning.

Rows are ordered so that similar vectors are neighbours and cut into blocks, each
with the largest and smallest value of every component.  These bound the score
that a query can reach in the block.  The rows beside a query give it a first k-th
best score, so it is only sent to tiles of blocks whose bounds reach that score.
There it visits the blocks by falling bound, scores whole blocks from their stored
vectors, and stops when the bound is below its k-th best score: no later block can
change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.storage import read_input, stored

SCALE = 1024
TOP = 10
BLOCK_ROWS = 256
#: Blocks and queries that meet in one task: about 8,000 rows and 8,000 queries.
TILE_BLOCKS = 32
LOT_QUERIES = 8192
#: Tiles whose bounds meet a lot of queries in one task: about two million rows.
PAGE_TILES = 256
ORDER_BITS = 16
LONGS = np.iinfo(np.int64)
QUERY = "vec_id bigint, v array<bigint>, floor bigint"
BLOCK = "tile bigint, ids binary, width bigint, vectors binary, most binary, least binary, asked array<struct<vec_id: bigint, v: array<bigint>, floor: bigint>>"
ASKED = pa.list_(pa.struct({"vec_id": pa.int64(), "v": pa.list_(pa.int64()), "floor": pa.int64()}))


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, v) with components floor(scale * x); rows with null or non-finite components are left out."""
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.coalesce(usable, F.lit(False)))
            .select(F.col("vec_id").cast("bigint"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")))


def matrix(rows: list[np.ndarray]) -> np.ndarray:
    """The vectors as rows of one matrix; shorter ones end in zeros, which add nothing to a product."""
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``, held at the limits of 64 bits."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = [float(np.abs(m.astype(float)).max(initial=0)) for m in (a, b)]
    if largest[0] * largest[1] * width < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), LONGS.min, LONGS.max).astype(np.int64)


def highest_scores(queries: np.ndarray, most: np.ndarray, least: np.ndarray) -> np.ndarray:
    """By query and block, a score that no row of the block exceeds, rounding included."""
    width = min(queries.shape[1], most.shape[1])
    q, most, least = (m[:, :width].astype(float) for m in (queries, most, least))
    rounding = np.abs(q) @ np.maximum(np.abs(most), np.abs(least)).T * (width * 2.0**-50)
    return np.maximum(np.maximum(q, 0) @ most.T + np.minimum(q, 0) @ least.T + rounding, LONGS.min)


def similar_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``place``: the signs of random projections, equal for most similar vectors."""
    for batch in batches:
        values = matrix([v.values.to_numpy() for v in batch.column(1)]).astype(float)
        signs = values @ np.random.default_rng(1).standard_normal((ORDER_BITS, values.shape[1])).T > 0
        place = signs @ (1 << np.arange(ORDER_BITS))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place, pa.int64())], [*batch.schema.names, "place"])


def first_floors(ids: np.ndarray, values: np.ndarray, asks: np.ndarray, top: int) -> list[int]:
    """For each asking row of a block, its ``top``-th best score in the block: the least score worth finding."""
    floors = []
    for row, scores in zip(asks, products(values[asks], values), strict=True):
        others = scores[ids != ids[row]]
        floors.append(int(np.partition(others, -top)[-top]) if len(others) >= top else LONGS.min)
    return floors


def into_blocks(batches: Iterator[pa.RecordBatch], top: int, block_rows: int, tile_blocks: int) -> Iterator[pa.RecordBatch]:
    """Cut a partition's rows into blocks, and these into tiles; ``asked`` holds the block's queries."""
    part, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        for at in range(0, batch.num_rows, block_rows):
            rows = batch.slice(at, block_rows)
            ids, values = rows.column(0).to_numpy(), matrix([v.values.to_numpy() for v in rows.column(1)])
            asks = np.flatnonzero(rows.column(2).to_numpy(zero_copy_only=False))
            asked = [{"vec_id": int(ids[i]), "v": rows.column(1)[int(i)].as_py(), "floor": f}
                     for i, f in zip(asks, first_floors(ids, values, asks, top), strict=True)]
            block = {"tile": part << 32 | number // tile_blocks, "ids": ids.tobytes(), "width": values.shape[1],
                     "vectors": values.tobytes(), "most": values.max(axis=0).tobytes(), "least": values.min(axis=0).tobytes()}
            yield pa.RecordBatch.from_pydict({n: [v] for n, v in block.items()} | {"asked": pa.array([asked], ASKED)})
            number += 1


def search_blocks(ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], bounds: np.ndarray,
                  top: int) -> Iterator[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's ``top`` best rows that reach its floor; ``bounds``: by query and block."""
    for q, query_id in enumerate(ids):
        best_ids, best, least = np.empty(0, np.int64), np.empty(0, np.int64), floors[q]
        for b in np.argsort(-bounds[q], kind="stable"):
            if bounds[q, b] < least:
                break
            block_ids, values = blocks[b]
            scores = products(queries[q:q + 1], values)[0]
            near = (block_ids != query_id) & (scores >= least)
            best_ids, best = np.concatenate([best_ids, block_ids[near]]), np.concatenate([best, scores[near]])
            order = np.lexsort((best_ids, ~best))[:top]
            best_ids, best = best_ids[order], best[order]
            if len(best) == top:
                least = best[-1]
        yield from ((int(query_id), int(i), int(s)) for i, s in zip(best_ids, best, strict=True))


def arrays(column: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(x, np.int64) for x in column]


def tiles_in_reach(blocks: DataFrame, page_tiles: int = PAGE_TILES, lot_queries: int = LOT_QUERIES) -> DataFrame:
    """(vec_id, v, floor, tile): each query of ``blocks`` beside every tile with a block whose bound reaches its floor.

    Only the bounds of the blocks, about a hundredth of their size, meet all queries.
    """
    queries = blocks.select(F.inline("asked")).dropDuplicates(["vec_id"])
    pages, lots = (max(1, -(-n // size)) for n, size in zip(
        blocks.agg(F.count_distinct("tile"), F.coalesce(F.sum(F.size("asked")), F.lit(0))).first(), (page_tiles, lot_queries), strict=True))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    bounds = blocks.select("tile", "most", "least", F.pmod(F.xxhash64("tile"), F.lit(pages)).cast("int").alias("page"), every(lots).alias("lot"))
    asking = queries.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(lots)).cast("int").alias("lot"), every(pages).alias("page"))

    def reach(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [[] for _ in range(len(asked))]
        if len(asked):
            wanted, floors = matrix(list(asked["v"])), asked["floor"].to_numpy()[:, None]
            for tile, rows in held.groupby("tile"):
                near = (highest_scores(wanted, matrix(arrays(rows["most"])), matrix(arrays(rows["least"]))) >= floors).any(axis=1)
                for q in np.flatnonzero(near):
                    found[q].append(tile)
        return asked[["vec_id", "v", "floor"]].assign(tiles=found)

    met = bounds.groupBy("page", "lot").cogroup(asking.groupBy("page", "lot")).applyInPandas(reach, f"{QUERY}, tiles array<bigint>")
    return met.select("vec_id", "v", "floor", F.explode("tiles").alias("tile"))


def vector_blocks(vectors: DataFrame, is_query: str, top: int = TOP, block_rows: int = BLOCK_ROWS, tile_blocks: int = TILE_BLOCKS) -> DataFrame:
    """The usable rows of ``vectors`` as a stored table of blocks, similar rows together; see :func:`top_matches`."""
    whole = whole_vectors(vectors).withColumn("asks", F.coalesce(F.expr(is_query), F.lit(False)))
    placed = stored(whole.mapInArrow(similar_order, "vec_id bigint, v array<bigint>, asks boolean, place bigint"), "vectors")
    cut = partial(into_blocks, top=top, block_rows=block_rows, tile_blocks=tile_blocks)
    return stored(placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").mapInArrow(cut, BLOCK), "vector-blocks")


def top_matches(vectors: DataFrame, is_query: str, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring rows for each row that meets the SQL condition ``is_query`` on vec_id.

    ``vectors`` needs vec_id and embedding.  Returns query_id, rank (from 1), vec_id
    and score, ties to the smaller vec_id.  A query is never its own match, and
    repeated query rows count once; other repeated rows are all candidates.  Rows
    that are null or hold null or non-finite components take no part, and vectors
    of unequal length are compared over the components both have.  Queries without
    candidates, and an empty table, give no rows.
    """
    blocks = vector_blocks(vectors, is_query, top)
    asked = stored(tiles_in_reach(blocks), "vector-queries")
    # Tiles that many queries reach are searched by several tasks.
    lots = asked.groupBy("tile").agg(F.ceil(F.count("*") / LOT_QUERIES).alias("lots"))
    sent = asked.join(lots, "tile").withColumn("lot", F.expr("pmod(xxhash64(vec_id), lots)"))
    met = blocks.drop("asked").join(lots.toDF("tile", "parts"), "tile").withColumn("lot", F.expr("explode(sequence(0L, parts - 1))"))

    def search(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if held.empty or asking.empty:
            return pd.DataFrame({n: pd.Series(dtype="int64") for n in names})
        found = [(i, v.reshape(len(i), w)) for i, v, w in zip(arrays(held["ids"]), arrays(held["vectors"]), held["width"], strict=True)]
        wanted = matrix(list(asking["v"]))
        bounds = highest_scores(wanted, matrix(arrays(held["most"])), matrix(arrays(held["least"])))
        return pd.DataFrame(search_blocks(asking["vec_id"].to_numpy(), wanted, asking["floor"].to_numpy(), found, bounds, top), columns=names, dtype="int64")

    near = met.groupBy("tile", "lot").cogroup(sent.groupBy("tile", "lot")).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    ranks = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", ranks).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best matches of every hundredth row of ``embeddings`` among all its rows."""
    return top_matches(read_input(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")
