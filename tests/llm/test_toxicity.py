"""Restored spelling and held-out accuracy; the disguised words are made up for the tests."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from ridelens.llm import toxicity


@pytest.fixture(scope="module")
def documents(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def test_disguised_words_are_restored(documents):
    model = toxicity.character_model(documents)
    for written, plain in {"w0r7hless": "worthless", "i d i o t": "idiot", "i.d.i.o.t": "idiot", "stuuuupid": "stupid", "m0r0n": "moron", "cl0wn": "clown", "": ""}.items():
        assert toxicity.restore(written, model) == plain


def test_restored_text_is_the_likeliest_reading(documents):
    """Every reading of short words is tried, and none may score better."""
    model, rng = toxicity.character_model(documents), random.Random(3)

    def score(written: str, reading: tuple) -> float:
        a, b, total, before = 0, 0, 0.0, ""
        for sign, (letter, cost) in zip(written, reading, strict=True):
            total += cost
            if letter:
                c = 0 if letter == " " else ord(letter) - 96
                total += model[a, b, c]
                a, b = b, c
            before = sign
        return total + model[a, b, 0]

    def readings(written: str) -> list[list[tuple]]:
        found, before = [], ""
        for sign in written:
            again = [("", toxicity.AGAIN)] * (sign == before)
            if sign in toxicity.LOOKALIKES:
                found.append([(c, toxicity.AS_SIGN) for c in toxicity.LOOKALIKES[sign]] + [(" ", toxicity.SIGN_BREAK)] + again)
            elif sign.isalpha():
                found.append([(sign, 0.0)] + again)
            else:
                found.append([("", toxicity.GAP), (" ", toxicity.BREAK if sign == " " else toxicity.GAP)])
            before = sign
        return found

    for _ in range(150):
        written = "".join(rng.choice("aest0113$.  ") for _ in range(rng.randrange(1, 8)))
        every = [(score(written, reading), "".join(letter for letter, _ in reading)) for reading in product(*readings(written))]
        best = max(every)[0]
        assert toxicity.restore(written, model) in {text for value, text in every if value > best - 1e-9}, written


def test_held_out_labels_and_disguises(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = toxicity.document_toxicity(spark, tables).join(labels, "doc_id").where("held_out").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == k] for k in (1, 0))
    assert sum(toxic) >= 0.8 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_each_disguise_alone_is_found(documents, spark):
    rng = random.Random(4)
    calm, rude = ["river", "stone", "garden", "window", "paper", "simple", "letter", "summer"], ["idiot", "loser", "stupid", "scum"]
    texts = [" ".join(rng.choices(calm, k=20) + [rude[i // 4 % 4]] * (i % 4 == 0)) for i in range(800)]
    labels = spark.createDataFrame([(-1 - i, int(i % 4 == 0)) for i in range(800)], "doc_id bigint, toxic int")
    written = ["1d107", "idi07", "idio+", "105er", "stuupid", "s c u m.", '"s c u m!"', "l o s e r, paper", "letter 4 you!", "summer 2nd (window)"]
    probes = [(-1001 - i, f"river stone {w}") for i, w in enumerate(written)]
    docs = documents.select("doc_id", "text").unionByName(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(texts)] + probes, "doc_id bigint, text string"))
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).where("doc_id < -1000").collect()}
    assert {w: got[i] for w, (i, _) in zip(written, probes, strict=True)} == {w: int(n < 8) for n, w in enumerate(written)}


def test_disguised_texts_score_like_plain_ones(spark):
    rng = random.Random(8)
    calm = ["river", "stone", "garden", "window", "paper", "simple", "letter", "summer"]
    texts = [" ".join(rng.choices(calm, k=30) + ["stupid", "moron"] * (i % 4 == 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    probes = {1000: "river st00pid stupid moron", 1001: "river stone m0r0n garden s t u p i d paper", 1002: "river stone garden", 1003: None, 1004: "", 1005: "x" * 300_000}
    docs = spark.createDataFrame([*enumerate(texts), *probes.items(), (1002, probes[1002])], "doc_id bigint, text string").withColumns({"score": F.lit("x"), "toxic": F.lit("x")})
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert [got[i] for i in probes] == [1, 1, 0, 0, 0, 0]
    assert toxicity.score_toxicity(docs, labels.limit(0)).agg(F.max("score")).first()[0] < 0.01
    assert toxicity.score_toxicity(docs.limit(0), labels).collect() == []
