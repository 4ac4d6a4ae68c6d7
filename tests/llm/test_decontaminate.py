"""Benchmark overlap against a word-by-word search, on rows made up for the tests."""

import hashlib
import random
import re

from ridelens.llm import decontaminate

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_overlap(docs, items):
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            n = min(10, len(v))
            windows = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(item_id)
        listed = sorted(str(i) for i in found if i is not None)
        yield doc_id, len(w), len(hit), len(listed), hashlib.sha256(",".join(listed).encode()).hexdigest(), bool(hit)


def overlap(spark, docs, items):
    frames = (spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    return sorted((tuple(r) for r in decontaminate.benchmark_overlap(*frames).collect()), key=repr)


def test_overlap_matches_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["a", "b", "Über", "x1", "7", "q r"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([3, 6, 9, 10, 11, 12, 14, 20, 30, 30])]
    items += [(50, items[8][1]), (51, None), (52, " ?! "), (None, items[9][1]), (8, items[4][1])]
    docs = [(i, ", ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([0, 1, 5, 9, 40, 200, 400])]
    for i, (_, text) in enumerate(items[:11]):
        w = (text or "").upper().split(" ")
        docs.append((100 + i, " ".join([*rng.choices(vocabulary, k=5), *w, "end", *w[2:], "stop", *w[:9]])))
    docs += [(200, None), (201, ""), docs[8], docs[8], (None, docs[9][1])]
    assert overlap(spark, docs, items) == sorted(plain_overlap(docs, items), key=repr)
    longer = [i for i in items if len(words(i[1])) >= 10]
    assert overlap(spark, docs, longer) == sorted(plain_overlap(docs, longer), key=repr)


def test_empty_tables(spark):
    nothing = hashlib.sha256(b"").hexdigest()
    assert overlap(spark, [(1, "a b")], []) == [(1, 2, 0, 0, nothing, False)]
    assert overlap(spark, [], [(1, "a b")]) == []


def test_passages_are_not_sent_to_every_machine(spark, scratch):
    passage = " ".join(f"word{i}" for i in range(3000))
    spark.range(500).selectExpr("id AS doc_id", f"'{passage}' AS text").write.parquet(f"{scratch}/docs")  # 14 MB of text in a small file
    found = decontaminate.benchmark_overlap(spark.read.parquet(f"{scratch}/docs"), spark.createDataFrame([(1, passage)], "item_id bigint, text string"))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan  # the documents' side is on the left
    assert found.where("n_hit = 3000").count() == 500
