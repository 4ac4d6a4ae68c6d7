"""Languages of held-out texts, and what markup and addresses add, on rows made up for the tests where none are given."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm import language
from ridelens.llm.linear import trigram_counts


def test_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held_out = F.pmod("doc_id", F.lit(5)) == 0
    found = language.identify_languages(docs.where(held_out), *language.fit_text_model(docs.where(~held_out)))
    rows = found.join(docs, "doc_id").select("lang", "language").collect()
    assert sum(r.lang == r.language for r in rows) >= 0.99 * len(rows)


def test_address_and_markup_decide_unclear_texts(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    languages, log_probs = language.fit_text_model(docs)
    known = docs.where("lang in ('de', 'fr')").withColumn("source", F.when(F.col("lang") == "de", "http://a.seite.test/x").otherwise("https://u@b.page.example:80/y"))
    probes = [(-1, "xq", "http://a.seite.test/new"), (-2, "xq", "b.page.example"), (-3, "xq", "http://other.seite.test/"), (-4, "xq", "new.example"),
              (-5, '<html class="x" lang="es"> xq', None), (-6, None, "b.page.example"), (-7, " 123 $", "b.page.example"), (-8, "", None)]
    rows = known.select("doc_id", "text", "source").unionByName(spark.createDataFrame(probes, "doc_id bigint, text string, source string")).withColumn("host", F.lit(1))
    flat = np.zeros_like(log_probs) + 0.0
    got = {r.doc_id: r for r in language.identify_languages(rows, languages, log_probs).collect()}
    assert len(got) == known.count() + len(probes)
    assert [got[i].accepted for i in (-6, -7, -8)] == [False] * 3 and got[-6].language is None
    assert [got[i].language for i in (-1, -2, -3)] == ["de", "fr", "de"]
    declared = spark.createDataFrame([probes[4]], "doc_id bigint, text string, source string")
    assert language.identify_languages(declared, languages, flat).first().language == "es"


def test_rare_languages_are_learned(spark):
    common = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("the house "), "id").alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([(5000, "talo on suuri", "fi"), (None, "dům je velký", "cs")], "doc_id bigint, text string, lang string")
    languages, _ = language.fit_text_model(common.unionByName(rare), most=20)
    assert languages == ["cs", "en", "fi"]


def test_no_rows_or_languages(spark):
    docs = spark.createDataFrame([(1, "a", None, "s")], "doc_id bigint, text string, lang string, source string")
    assert [tuple(r) for r in language.languages_of(docs).collect()] == [(1, None, 0.0, False)]
    assert language.languages_of(docs.limit(0)).collect() == []


def test_certainty_equals_a_plain_computation(spark):
    log_probs = np.log(np.random.default_rng(5).dirichlet(np.ones(1 << language.SLOT_BITS), 3))
    rows = [("a.x.test", "uno"), ("a.x.test", "due tre"), ("b.x.test", "quattro"), ("y.test", "cinque"), ("z.example", "sei"), ("local", "sette"), ("a.x.test", "1")]
    docs = spark.createDataFrame([(i, text, f"http://{host}/p") for i, (host, text) in enumerate(rows)], "doc_id bigint, text string, source string")
    got = {r.doc_id: r for r in language.identify_languages(docs, ["l0", "l1", "l2"], log_probs).collect()}

    def normal(scores):
        powers = [math.exp(s - max(scores)) for s in scores]
        return [p / sum(powers) for p in powers]

    scores = []
    for _, text in rows:
        counts = trigram_counts(text.encode(), language.SLOT_BITS)
        scores.append(log_probs @ counts * min(1, language.INDEPENDENT / max(counts.sum(), 1)))
    groups = [lambda h: "", lambda h: h.split(".")[-1] if "." in h else "", lambda h: ".".join(h.split(".")[-2:]), lambda h: h]
    for i, (host, _) in enumerate(rows[:-1]):
        prior = [1 / 3] * 3
        for group in groups:
            near = [normal(scores[j]) for j, (other, _) in enumerate(rows[:-1]) if j != i and group(other) == group(host)]
            prior = [(sum(p[k] for p in near) + language.SMOOTHING * prior[k]) / (len(near) + language.SMOOTHING) for k in range(3)]
        assert got[i].certainty == pytest.approx(max(normal([s + math.log(p) for s, p in zip(scores[i], prior, strict=True)])))
    assert got[6].certainty == 0


def test_pages_by_text_markup_and_address(spark, tables_dir, scratch):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    texts = {lang: docs.where(F.col("lang") == lang).agg(F.max_by("text", F.length("text"))).first()[0][:2000].replace("<", " ") for lang in ("de", "fr")}
    pages = [(1, "http://a.test/1", f"<html><script>{texts['fr'] * 3}</script><p>{texts['de']}</p></html>"), (2, "http://b.test/", '<html lang="fr"><p>xq</p></html>'),
             (3, "http://c.test/", None), *((i, f"http://d.example/{i}", f"<p>{texts['fr']}</p>") for i in range(10, 30)), (30, "http://d.example/x", "<b>xq</b>")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: r.language for r in language.page_languages(spark, scratch).collect()}
    assert got == {1: "de", 2: "fr", 3: None, **dict.fromkeys(range(10, 31), "fr")}
