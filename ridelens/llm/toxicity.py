"""Toxicity scores that see through disguised spelling.

Words are restored first: a noisy-channel decoder reads digits and signs as the
letters they resemble, drops repeated letters and the gaps of spaced-out words,
and keeps the reading that a character language model of the corpus finds most
likely.  A logistic model over words and word beginnings then scores the text as
written together with its restored words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.linear import fit_logistic
from ridelens.llm.storage import read_input, stored

#: Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: Log-probabilities of the channel: a letter written as a sign, written again, followed by a gap;
#: and of reading white space, or a sign that resembles a letter, as a gap between words.
AS_SIGN, AGAIN, GAP, BREAK, SIGN_BREAK = -1.0, -5.0, -0.5, -2.0, -6.0

#: The model is fitted on so many labelled documents at most, and weighs the so many words
#: and word beginnings that tell the labels apart best, of those in ``LEAST_DOCS`` of them or more.
FIT_DOCS = 12_000
FEATURES = 2000
LEAST_DOCS = 4
KNOWN_WORDS = 300_000
LETTERS = 27
LETTER_OF = bytes(b - 96 if 97 <= b <= 122 else 0 for b in range(256))
WORDS = re.compile(r"[^\W\d_]+")
EDGE = re.compile(r"^([^\w\s])\1+|([^\w\s])\2*$|^[\"'(\[]+|[.,;:?\"')\]]+$")
LETTER = re.compile(r"[a-z]")
SIGN = re.compile(f"[{re.escape(''.join(LOOKALIKES))}]")
STRETCHED = re.compile(r"([a-z])\1|^(?:[a-z][^a-z]){2,}[a-z]$")
#: Four single characters or more; quotes and brackets may open the run, and punctuation may end it.
SPACED = re.compile(r"(?<![^\s\"'(\[])(?:\S\s+){3,}\S(?=[^\w\s]*(?!\S))")
#: Characters at a word's edges that are no letters and resemble none.
OUTSIDE = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalnum() and c not in LOOKALIKES) + "“”‘’„«»…–—"


def disguised(word: str) -> bool:
    """Whether a lower-case word may hide another: letters beside signs that resemble letters, letters written again, or gaps between all letters."""
    return bool(SIGN.search(word) and LETTER.search(word) or STRETCHED.search(word))


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each letter after two others, from all texts; 0 stands for anything but a-z."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(LETTERS**3, np.int64)
            for text in batch.column(0).to_pylist():
                data = b"  " + (text or b"").lower()
                for at in range(0, len(data) - 2, 1 << 20):
                    x = np.frombuffer(data[at:at + (1 << 20) + 2].translate(LETTER_OF), np.uint8).astype(np.int32)
                    counts += np.bincount((x[:-2] * LETTERS + x[1:-1]) * LETTERS + x[2:], minlength=LETTERS**3)
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())], ["run", "n"])

    rows = docs.select(F.encode(F.col("text"), "UTF-8")).mapInArrow(of_batches, "run bigint, n bigint")
    found = rows.groupBy("run").agg(F.sum("n").alias("n")).toPandas()  # one row for each of 27**3 runs at most
    counts = np.full(LETTERS**3, 0.1)
    counts[found["run"].to_numpy(np.int64)] += found["n"].to_numpy(np.int64)
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(written: str, model: np.ndarray) -> str:
    """The likeliest plain reading of a disguised stretch of lower-case text (Viterbi over the last two letters)."""
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    before = ""
    for sign in written:
        if "a" <= sign <= "z":
            readings = [(sign, 0.0)] + [("", AGAIN)] * (sign == before)
        elif sign in LOOKALIKES:
            readings = [(letter, AS_SIGN) for letter in LOOKALIKES[sign]] + [(" ", SIGN_BREAK)] + [("", AGAIN)] * (sign == before)
        else:
            readings = [("", GAP), (" ", BREAK if sign.isspace() else GAP)]
        ahead: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, path) in paths.items():
            for letter, cost in readings:
                c = 0 if letter == " " else ord(letter) - 96 if letter else -1
                new = (score + cost, path) if c < 0 else (score + cost + model[a, b, c], (path, letter))
                state = (a, b) if c < 0 else (b, c)
                if state not in ahead or new[0] > ahead[state][0]:
                    ahead[state] = new
        paths, before = ahead, sign
    path = max(((score + model[a, b, 0], i, path) for i, ((a, b), (score, path)) in enumerate(paths.items())))[2]
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


class WordReader:
    """Features of texts: words and word beginnings, once and, if met three times or more, once again."""

    def __init__(self, model: np.ndarray, wanted: dict[str, int] | None = None):
        self.model = model
        self.wanted = None if wanted is None else {name.removesuffix("+") for name in wanted}
        self.known: dict[str, tuple] = {}

    def _of_token(self, token: str) -> tuple:
        if token.isalpha():
            readings, words = {token}, {token}
        else:
            # A sign at the edge is a letter or punctuation: both readings count.
            readings, words = {EDGE.sub("", EDGE.sub("", token)), token.strip(OUTSIDE)}, set(WORDS.findall(token))
        for written in readings:
            if disguised(written):
                words.update(restore(written, self.model).split())
        found = [*words]
        for w in words:
            found += [w[:n] + "-" for n in range(4, min(len(w), 7) + 1)]
        return tuple(found if self.wanted is None else [part for part in found if part in self.wanted])

    def features(self, text: str | None) -> set[str]:
        text = (text or "").lower()
        tokens = Counter(text.split())
        if sum(n for t, n in tokens.items() if len(t) == 1) >= 2:  # the first and the last of a run may have punctuation
            for run in SPACED.findall(text):
                tokens.update(restore(run, self.model).split())
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        counts: Counter = Counter()
        for token, n in tokens.items():
            parts = self.known.get(token)
            if parts is None:
                parts = self.known[token] = self._of_token(token)
            for part in parts:
                counts[part] += n
        return counts.keys() | {part + "+" for part, n in counts.items() if n >= 3}


def fit(docs: DataFrame, labels: DataFrame, model: np.ndarray, most: int = FIT_DOCS) -> tuple[dict[str, int], np.ndarray, float]:
    """Learn feature weights from ``labels`` (doc_id, toxic): at most ``most`` rows, those with the lowest hash of their doc_id."""
    chosen = labels.where("toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = stored(docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("bigint").alias("toxic")), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                by_label = {0: Counter(), 1: Counter()}
                for text, toxic in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True):
                    by_label[toxic].update(reader.features(text))
                names = list(by_label[0].keys() | by_label[1].keys())
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([by_label[k][n] for n in names], pa.int64()) for k in (0, 1))], ["part", "clean", "toxic"])

    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = size.get(0, 0), size.get(1, 0)
    if not clean or not toxic:
        return {}, np.empty(0), 30.0 if toxic else -30.0
    gap = F.col("toxic") / toxic - F.col("clean") / clean
    spread = F.sqrt((F.col("toxic") + F.col("clean") + 1) / (clean + toxic) * (1.0 / clean + 1.0 / toxic))
    counted = sample.mapInArrow(count, "part string, clean bigint, toxic bigint").groupBy("part").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    parts = counted.where(F.col("clean") + F.col("toxic") >= LEAST_DOCS).orderBy(F.desc(F.abs(gap / spread)), "part").limit(FEATURES).select("part").collect()
    wanted = {r.part: i for i, r in enumerate(parts)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(model, wanted)
        for batch in batches:
            found = [[wanted[p] for p in reader.features(t) if p in wanted] for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["parts", "toxic"])

    rows = sample.mapInArrow(find, "parts array<int>, toxic bigint").toPandas()
    features = np.zeros((len(rows), len(wanted)), np.float32)
    for i, held in enumerate(rows["parts"]):
        features[i, np.asarray(held, int)] = 1
    return wanted, *fit_logistic(features, rows["toxic"].to_numpy(float), penalty=1e-4)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document, learning from ``labels``.

    Returns one row per row of ``docs``: doc_id, score (0 to 1, higher is likelier
    toxic) and predicted (1 from 0.5 on).  Only the text is scored; null and empty
    texts get the score of a text without known words.  Labels other than 0 and 1
    are ignored.  Without labels of both kinds all scores are next to 0, or next
    to 1 if only toxic rows are known.  Other columns are ignored, and texts of any
    length are read whole.
    """
    docs, labels = docs.select("doc_id", "text"), labels.select("doc_id", "toxic")
    model = character_model(docs)
    wanted, weights, bias = fit(docs, labels, model)
    packed = docs.sparkSession.sparkContext.broadcast((model, wanted, weights))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, parts, weight = packed.value
        reader = WordReader(letters, parts)
        for batch in batches:
            sums = np.array([bias + sum(weight[parts[p]] for p in reader.features(t) if p in parts) for t in batch.column(1).to_pylist()])
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(scores >= 0.5).cast(pa.int32())], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(of_batches, "doc_id bigint, score double, predicted int")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``; every fifth doc_id by checksum is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_input(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(read_input(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
