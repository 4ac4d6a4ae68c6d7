"""Weak labels against true labels that the model never sees, and odd rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from ridelens.llm import quality


def test_agrees_with_true_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = quality.document_quality(spark, f"{data_root}/sf0.1").join(labels, "doc_id").collect()
    good, bad = ([r.good for r in rows if r.quality == k] for k in (1, 0))
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_reliability_of_rules_is_found():
    rng = np.random.default_rng(9)
    good = rng.random(20_000) < 0.7
    right = np.array([0.95, 0.8, 0.6, 0.9])
    votes = np.where(rng.random((20_000, 4)) < right, 1, -1) * np.where(good, 1, -1)[:, None]
    votes[rng.random(votes.shape) < 0.3] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    chance, share = quality.rule_reliability(patterns, counts.astype(float))
    assert abs(share - 0.7) < 0.03
    assert np.abs(chance[1, :, 2] - right).max() < 0.05 and np.abs(chance[0, :, 0] - right).max() < 0.05


def test_odd_rows(spark):
    rows = [(1, None, 0.5), (2, "", 0.5), (2, "", 0.5), (3, "A normal sentence, as one reads it.", 0.5), (None, "#$ " * 200_000, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double")
    got = quality.score_quality(docs).collect()
    assert len(got) == 5 and all(r.score == 0 and not r.good for r in got if r.doc_id in (1, 2))
    assert quality.score_quality(docs.limit(0)).collect() == []
    nameless = quality.score_quality(docs.withColumn("doc_id", F.lit(None).cast("bigint"))).collect()
    assert sorted(r.score for r in nameless) == [0, 0, 0, 0.5, 0.5]
