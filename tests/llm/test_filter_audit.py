"""The audit against applying the filters one by one in every order, on rows made up for the tests."""

import random
import re
from itertools import permutations

from ridelens.llm import filter_audit


def fails(doc: tuple, docs: list[tuple]) -> set[str]:
    doc_id, text, _ = doc
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
             "D": bool(re.search("[#$%&*|]", text)), "E": any((t or "") == text and None not in (i, doc_id) and i < doc_id for i, t, _ in docs)}
    return {name for name, failed in found.items() if failed}


def plain_audit(docs: list[tuple], labels: dict[int, tuple]) -> list[tuple]:
    failed = [(fails(d, docs), *labels.get(d[0], (0, 0)), d[2] or "") for d in docs]
    out, removed_in_all = [], {}
    for part in {f[3] for f in failed}:
        for order in permutations("ABCDE"):
            left, gone = [f for f in failed if f[3] == part], []
            for step, name in enumerate(order, 1):
                now = [f for f in left if name in f[0]]
                left = [f for f in left if name not in f[0]]
                key = (part, name)
                removed_in_all[key] = removed_in_all.get(key, 0) + len(now)
                unique = sum(f[0] == {name} and f[3] == part for f in failed)
                out.append([part, "".join(order), step, len(left), len(now), sum(name in f[0] for f in gone), unique, sum(f[1] == 1 for f in now), sum(f[2] == 1 for f in now)])
                gone += now
    return sorted((*row, removed_in_all[row[0], row[1][row[2] - 1]]) for row in out)


def made_up_docs() -> list[tuple]:
    rng = random.Random(4)
    kinds = ["".join(f"w{rng.randrange(most)} " for _ in range(n)) + end for n in (3, 150, 260) for most in (9, 10**6) for end in ("", "A" * 60, "#", "é x\x1c")]
    texts = kinds + ["", None, " \t\n", "A", "AAAA " * 300]
    return [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(400)]


def test_every_order_and_step(spark):
    docs = made_up_docs() + [(None, "", "en"), (None, "", "en")]
    rng = random.Random(5)
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(300)}
    frame = spark.createDataFrame([(*d, True, 1) for d in docs], "doc_id bigint, text string, lang string, toxic boolean, part int")
    marked = spark.createDataFrame([(i, *label, "x") for i, label in labels.items()] + [(999, 1, 1, "x"), (1, *labels[1], "x"), (2, None, None, "x")], "doc_id bigint, quality int, toxic int, text string")
    got = filter_audit.audit_filters(frame.repartition(3), marked)
    assert sorted(tuple(row) for row in got.collect()) == plain_audit(docs, labels)


def test_repeated_and_missing_rows(spark):
    schema, labels = "doc_id bigint, text string, lang string", spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit_filters(spark.createDataFrame([], schema), labels).collect() == []
    same = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (2, "a", "en")], schema)
    last = filter_audit.audit_filters(same, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (last.removed, last.kept, last.good_lost) == (1, 2, 0)
