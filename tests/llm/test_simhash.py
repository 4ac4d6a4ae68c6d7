"""Fingerprints, covering masks and components against brute force, on rows made up for the tests."""

import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from ridelens.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    root = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= max_bits and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


def texts() -> list[str | None]:
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "été", "a b", "\x1f"]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 4, 40, 200]))) for _ in range(40)]
    near = []
    for t in base[:25]:
        words = t.split(" ")
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    return [*base, *near, *base[:10], None, "", " \t\n", "One", "ONE", "x " * 70_000]


def test_components_match_brute_force(spark):
    docs = list(enumerate(texts()))
    frame = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id int, text string, print int")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(frame).collect()}
    prints = {i: plain_fingerprint(t) for i, t in docs}
    roots = plain_components(prints, 3)
    assert got == {i: (prints[i], roots[i]) for i, _ in docs}


def test_every_pair_within_the_radius_shares_a_mask():
    masks = simhash.covering_masks(list(range(64)), 3)
    assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a, b, c in combinations(range(64), 3))


def test_crowded_buckets_are_split_without_losing_links(spark):
    rng = random.Random(5)
    values = {0}
    for _ in range(400):
        values.add(rng.choice(sorted(values)) ^ sum(1 << b for b in {rng.randrange(64) for _ in range(3)}))
    rows = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.near_links(spark.createDataFrame(rows, "print bigint"), bucket_size=16).collect()
    reached, todo = set(), [0]
    beside: dict[int, set[int]] = {}
    for a, b in links:
        assert a != b
        beside.setdefault(a, set()).add(b)
        beside.setdefault(b, set()).add(a)
    while todo:
        x = todo.pop()
        if x not in reached:
            reached.add(x)
            todo += beside.get(x, ())
    assert len(reached) == len(values)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id bigint, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = simhash.near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], schema))
    assert sorted((r.doc_id or 0, r.component_id) for r in rows.collect()) == [(0, 3), (3, 3), (3, 3)]
    assert rows.select(F.length("fingerprint")).distinct().collect()[0][0] == 16
