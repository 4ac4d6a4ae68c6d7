"""Targets against step-by-step sharing, and the balance of the draw, on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from ridelens.llm import mixing


def plain_targets(totals: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted((s for s in totals if s is not None), key=lambda s: s.encode()) + [None] * (None in totals)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left = {}, 1.5 * sum(totals.values())
    while len(target) < len(order):
        rest = [s for s in order if s not in target]
        level = left / sum(weight[s] for s in rest)
        full = [s for s in rest if weight[s] * level >= 2 * totals[s]]
        for s in full or rest:
            target[s] = 2 * totals[s] if full else weight[s] * level
            left -= target[s] if full else 0
    return target


def rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    names = ["b", "a", "Z", "é", "zz", None]
    return [(i, " ".join(["w"] * rng.choice([0, 1, 5, 20, 300])), names[min(5, int(rng.expovariate(0.6)))]) for i in range(9000)]


def test_targets_and_balance(spark):
    docs = spark.createDataFrame(rows(1), "doc_id bigint, text string, source string").cache()
    got = [r.asDict() | {"source": s} for r, s in ((r, r.source) for r in mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect())]
    assert len(got) == 9000
    totals: dict = {}
    taken: dict = {}
    for r in got:
        totals[r["source"]] = totals.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    targets = plain_targets(totals)
    for r in got:
        assert r["source_size"] == totals[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 2
    for s, t in targets.items():
        assert abs(taken[s] - t) <= 150, s  # half the longest text


def test_reruns_agree_whatever_the_partitions(spark):
    docs = spark.createDataFrame(rows(2), "doc_id bigint, text string, source string")
    one, two = mixing.mix_sources(docs), mixing.mix_sources(docs.repartition(7))
    assert one.exceptAll(two).count() == 0


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, source string, size string"
    assert mixing.mix_sources(spark.createDataFrame([], schema)).collect() == []
    odd = spark.createDataFrame([(1, None, None, "x"), (2, "", "s", "x"), (2, "", "s", "x")], schema)
    assert mixing.mix_sources(odd).agg(F.count("*"), F.sum("taken")).first()[:] == (3, 0)


def test_moves_keep_expected_words_and_documents():
    rng = random.Random(3)
    sizes = [rng.randrange(1, 500) for _ in range(400)]
    shares = mixing.balance(sizes, [0.3] * 400, rng, last=False)
    assert sum(0 < s < 1 for s in shares) <= 2
    assert sum(shares) == pytest.approx(120)
    assert sum(a * b for a, b in zip(shares, sizes, strict=True)) == pytest.approx(0.3 * sum(sizes))


@pytest.mark.parametrize("totals", [{s: 600 for s in "abcdef"}, {"a": 500, "b": 200, "c": 100}, {"a": 500, "b": 200, "c": 100, "d": 5000, None: 1},
                                    {"a": 0, "b": 0}, {"a": 1}, {"a": 500, "b": 200, "c": 1000, "d": 500, "e": 200, "f": 100}])
def test_targets_of_sources_that_fill_up_together(spark, totals):
    sizes = spark.createDataFrame([(s, t) for s, t in totals.items()], "source string, size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx(plain_targets(totals))


def test_large_ids_beside_a_null_id(spark):
    ids = [2**60 + i for i in range(30)]
    docs = spark.createDataFrame([(i, "a b c", "s") for i in [*ids, None]], "doc_id bigint, text string, source string")
    assert {r.doc_id for r in mixing.mix_sources(docs).collect()} == {*ids, None}
