"""Top matches against a full comparison, on vectors made up for the tests."""

import math
import random

import numpy as np

from ridelens.llm import vector_search


def plain_matches(rows, top):
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for q in (i for i in whole if i % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(scored[:top], 1))


def test_matches_equal_a_full_comparison(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(i % 3 - 1, 0.3) for _ in range(8)]) for i in range(600)]
    rows += [(i, rows[5][1]) for i in range(600, 640)]  # ties
    rows += [(700, None), (701, [None, 1.0]), (710, [float("nan")] * 8), (711, [float("inf")] * 8), (720, [1.0, 2.0]), (730, [0.0] * 8), (740, [])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<float>, score int")
    assert sorted(map(tuple, vector_search.top_matches(frame, "vec_id % 10 = 0", 7).collect())) == sorted(plain_matches(rows, 7))


def test_few_or_no_rows(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert vector_search.top_matches(spark.createDataFrame([], schema), "vec_id = 0").collect() == []
    none = spark.createDataFrame([(i, []) for i in range(3)], schema)
    assert sorted(tuple(r) for r in vector_search.top_matches(none, "vec_id = 0").collect()) == [(0, 1, 1, 0), (0, 2, 2, 0)]
    two = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [-2.0])], schema)
    assert [tuple(r) for r in vector_search.top_matches(two, "vec_id = 0").collect()] == [(0, 1, 1, -2048 * 1024)]


def test_products_beyond_exact_doubles():
    a = np.array([[2**40 + 1, 3]])
    assert vector_search.products(a, np.array([[2**20, 1], [2**40, 0]])).tolist() == [[2**60 + 2**20 + 3, 2**63 - 1]]


def test_queries_skip_tiles_out_of_reach(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (8, 16))
    rows = [(i, [float(x) for x in centres[i % 8] + rng.normal(0, 0.05, 16)]) for i in range(1600)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    blocks = vector_search.vector_blocks(frame, "vec_id % 50 = 0", block_rows=20, tile_blocks=2)
    tiles = blocks.select("tile").distinct().count()
    asked = vector_search.tiles_in_reach(blocks, page_tiles=7, lot_queries=10)
    assert asked.select("vec_id").distinct().count() == 32
    assert tiles >= 40 and asked.count() < 32 * tiles / 3


def test_bounds_hold_for_numbers_beyond_exact_doubles():
    rng = np.random.default_rng(4)
    rows, queries = (rng.integers(-2**29, 2**29, (40, 5)) for _ in range(2))
    bounds = vector_search.highest_scores(queries, rows.max(axis=0)[None], rows.min(axis=0)[None])[:, 0]
    assert all(int(b) >= int(s) for b, s in zip(bounds, vector_search.products(queries, rows).max(axis=1), strict=True))
