"""Text quality from weak labels.

Several simple rules each call a text good or bad, or abstain.  Expectation
maximisation finds how reliable each rule is from how the rules agree, without
any true labels.  The resulting posterior labels train a linear scorer on hashed
character runs, which also judges texts on which the rules are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.linear import fit_logistic, trigram_counts
from ridelens.llm.storage import read_input, stored

FIT_DOCS = 8000
SLOT_BITS = 11
BAD, SILENT, GOOD = -1, 0, 1
#: Signs that running prose seldom needs.
SIGNS = b"#$%&*|!<>{}[]=+~^\\_@"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
LETTERS_AND_MORE = UPPER + LOWER + bytes(range(128, 256))


def _vote(value: float, good_to: float, bad_from: float) -> int:
    return GOOD if value <= good_to else BAD if value >= bad_from else SILENT


def votes(text: bytes | None) -> list[int]:
    """What each rule says about a UTF-8 text: signs, capitals, other characters, repeated words, repeated neighbours, sentence ends, word length."""
    text = text or b""
    words = text.split()
    if not words:
        return [BAD, SILENT, BAD, SILENT, SILENT, BAD, SILENT]
    n, size = len(words), len(text)
    capitals, small = size - len(text.translate(None, UPPER)), size - len(text.translate(None, LOWER))
    letters = size - len(text.translate(None, LETTERS_AND_MORE))
    signs = size - len(text.translate(None, SIGNS))
    same = sum(map(bytes.__eq__, words, words[1:]))
    ends = sum(text.count(e) for e in (b". ", b".\n", b"? ", b"?\n")) + text.endswith((b".", b"?"))
    return [_vote(signs / n, 0.02, 0.2), _vote(capitals / max(1, capitals + small), 0.12, 0.4), _vote(1 - letters / size, 0.25, 0.4),
            _vote(1 - len(set(words)) / n, 0.7, 0.9) if n >= 20 else SILENT, _vote(same / n, 0.02, 0.1),
            _vote(n / (ends + 0.01), 40, 150) if n >= 20 else SILENT, _vote(letters / n, 9, 15)]


def rule_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, float]:
    """Per class (bad, good), rule and vote: the vote's probability; and the share of good texts.

    ``patterns`` holds distinct rows of votes and ``counts`` how many texts gave them.
    Silence says nothing about a text, so its probability is 1 in both classes.
    """
    good = np.clip(0.5 + patterns.mean(axis=1) / 2, 0.05, 0.95)  # start from the majority
    for _ in range(rounds):
        share = np.clip(good @ counts / counts.sum(), 1e-6, 1 - 1e-6)
        weight = np.stack([(1 - good) * counts, good * counts])
        bad, fine = (weight @ (patterns == v) + 0.5 for v in (BAD, GOOD))
        chance = np.stack([bad / (bad + fine), np.ones_like(bad), fine / (bad + fine)], axis=2)
        new = posterior(patterns, chance, share)
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return chance, float(share)


def posterior(patterns: np.ndarray, chance: np.ndarray, share: float) -> np.ndarray:
    """Probability that texts with these votes are good."""
    logs = np.log(chance[:, np.arange(patterns.shape[1]), patterns + 1]).sum(axis=2) + np.log([[1 - share], [share]])
    return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))


def text_features(text: bytes | None) -> np.ndarray:
    """Square roots of the shares of hashed character runs: a vector of length 1, or of zeros for very short texts."""
    counts = trigram_counts(text, SLOT_BITS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def score_quality(docs: DataFrame, most: int = FIT_DOCS) -> DataFrame:
    """Probability that each document is of good quality.

    The rules vote on every document; the scorer is fitted on at most ``most`` of
    them, those with the lowest hash of their doc_id.  Returns one row per input
    row: doc_id, weak_label (what the rules together say, 0 to 1), score (0 to 1)
    and good (score from 0.5 on).  Null and empty texts have no words and score
    0; other columns are ignored; an empty table gives an empty result.  Rows without
    doc_id are scored but never fitted on; if no row has one, the score is 0.5 for
    every text with words.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.encode("text", "UTF-8").alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([votes(t) for t in batch.column(1).to_pylist()], pa.list_(pa.int32()))], ["votes"])

    found = texts.mapInArrow(vote, "votes array<int>").groupBy("votes").count().toPandas()  # 3**7 rows at most
    if found.empty:
        return texts.select("doc_id", F.lit(0.0).alias("weak_label"), F.lit(0.0).alias("score"), F.lit(False).alias("good"))
    chance, share = rule_reliability(np.array(found["votes"].tolist()), found["count"].to_numpy(float))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(1).to_pylist()
            labels = posterior(np.array([votes(t) for t in held]), chance, share)
            yield pa.RecordBatch.from_arrays([pa.array([text_features(t).tobytes() for t in held]), pa.array(labels, pa.float64())], ["features", "label"])

    chosen = stored(texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).distinct(), "quality-sample")
    rows = texts.join(F.broadcast(chosen), "doc_id").mapInArrow(sample, "features binary, label double").limit(most).toPandas()
    features = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(len(rows), 1 << SLOT_BITS)
    weights, bias = fit_logistic(features, rows["label"].to_numpy(), penalty=1e-5) if len(rows) else (np.zeros(1 << SLOT_BITS), 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(1).to_pylist()
            labels = posterior(np.array([votes(t) for t in held]).reshape(len(held), -1), chance, share) if held else np.empty(0)
            sums = np.array([text_features(t) @ weights + bias if t and not t.isspace() else -np.inf for t in held])
            scores = 1 / (1 + np.exp(-np.clip(sums, -700, 700)))
            scores[np.isneginf(sums)] = 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(labels, pa.float64()), pa.array(scores, pa.float64()), pa.array(scores >= 0.5)], ["doc_id", "weak_label", "score", "good"])

    return texts.mapInArrow(score, "doc_id bigint, weak_label double, score double, good boolean")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document in ``documents``."""
    return score_quality(read_input(spark, tables_dir, "documents"))
