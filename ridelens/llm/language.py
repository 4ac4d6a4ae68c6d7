"""Language identification that fuses text, markup and address evidence.

A text's letters give a likelihood for each language.  How languages are spread
over the documents of a host, its domain and its address suffix is learned from
these likelihoods by grouped sums, each level smoothed towards the one above it,
and serves as the prior; a document's own likelihood is left out of it.  A language declared in the text's markup counts as one
more observation.  Bayes' rule combines the three.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.linear import trigram_counts
from ridelens.llm.storage import read_input, stored

FIT_DOCS = 10_000
SLOT_BITS = 14
#: Neighbouring trigrams repeat each other's evidence, so a text counts as this many independent ones at most.
INDEPENDENT = 40
#: Documents that a level of the address counts as beside its own.
SMOOTHING = 10.0
DECLARED_RIGHT = 0.9
LEAST_CERTAIN = 0.5
MARKUP = r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]{2,3})"""
HOST = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?(?:[^/@?#]*@)?([^/:?#]*)"


def fit_text_model(docs: DataFrame, most: int = FIT_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each trigram slot in them.

    Learns every language that the column ``lang`` names: from all its rows, or from about ``most`` of them, those with the lowest hashes.
    """
    known = docs.where("lang is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("hash"))
    # The hashes are spread evenly, so a language's share of them gives its share of rows: no row is sorted or shuffled.
    share = F.least(F.lit(1.0), most / F.count("*"))
    highest = F.when(share == 1, F.lit(2**63 - 1)).otherwise(F.greatest(F.min("hash"), (share * 2.0**64 - 2.0**63).cast("bigint")))
    limits = known.groupBy("lang").agg(highest.alias("highest"))  # a row for each language
    sample = known.join(F.broadcast(limits), "lang").where("hash <= highest").select("lang", F.col("text").cast("binary"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[lang] = sums.get(lang, 0) + trigram_counts((text or b"").lower(), SLOT_BITS)
            for lang, counts in sums.items():
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(counts[seen])], ["lang", "slot", "n"])

    rows = sample.mapInArrow(count, "lang string, slot bigint, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), 1 << SLOT_BITS), 0.5)
    counts[[languages.index(x) for x in rows["lang"]], rows["slot"].to_numpy(int)] += rows["n"].to_numpy(float)
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def _normal(scores: Column) -> Column:
    """Probabilities for an array of log-scores."""
    best = F.array_max(scores)
    powers = F.transform(scores, lambda s: F.exp(s - best))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, x: a + x))


def _prior(levels: Column, own: Column, n: int) -> Column:
    """The share of each language among a document's neighbours, without the document's ``own`` probabilities.

    ``levels`` hold n documents and their summed probabilities, from all hosts down to
    the document's.  Each level takes the one above it as ``SMOOTHING`` more documents.
    """
    others = F.lit(SMOOTHING - 1)
    return F.aggregate(levels, F.array(*[F.lit(1.0 / n)] * n), lambda upper, level: F.transform(
        upper, lambda share, i: (F.get(level["sums"], i) - F.get(own, i) + SMOOTHING * share) / (level["n"] + others)))


def identify_languages(docs: DataFrame, languages: list[str], log_probs: np.ndarray) -> DataFrame:
    """The language of every document, or null where it can't be told.

    ``docs`` needs doc_id, text and source, an address or a host name.  Returns one
    row per input row: doc_id, language, certainty (the language's probability)
    and accepted.  Texts without letters, null and empty ones among them, and
    those whose likeliest language is less than ``LEAST_CERTAIN`` likely are not
    accepted and have no language.  A null source is a host of its own.  Without
    known languages nothing is accepted.
    """
    n = len(languages)
    if not n:
        return docs.select(F.col("doc_id").cast("bigint"), F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("certainty"), F.lit(False).alias("accepted"))
    packed = docs.sparkSession.sparkContext.broadcast(log_probs.T.copy())

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in (t.as_py() for t in batch.column(3)):
                counts = trigram_counts((text or b"").lower(), SLOT_BITS)
                total = counts.sum()
                seen = np.flatnonzero(counts)
                found.append((counts[seen] @ packed.value[seen] * (min(total, INDEPENDENT) / max(total, 1))).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.list_(pa.float64())), batch.column(4)], ["doc_id", "host", "declared", "text_score", "lettered"])

    host = F.lower(F.regexp_extract(F.coalesce("source", F.lit("")), HOST, 1))
    # A pattern decodes the text it reads, so whole texts meet one only where they have to.
    declared = F.when(F.contains("text", F.lit("<")), F.lower(F.regexp_extract("text", MARKUP, 1))).otherwise("")
    lettered = F.substring("text", 1, 100).rlike(r"\p{L}") | F.col("text").rlike(r"\p{L}")
    rows = docs.select(F.col("doc_id").cast("bigint"), host.alias("host"), declared.alias("declared"),
                       F.col("text").cast("binary").alias("text"), F.coalesce(lettered, F.lit(False)).alias("lettered"))
    read = stored(rows.mapInArrow(likelihoods, "doc_id bigint, host string, declared string, text_score array<double>, lettered boolean"), "language-evidence")

    def level(of: DataFrame, *by: str) -> DataFrame:
        sums = F.array(*(F.sum(F.col("sums")[i]) for i in range(n)))
        return of.groupBy(*by).agg(F.struct(F.sum("n").alias("n"), sums.alias("sums")).alias("_".join(["of", *by])))

    likely = read.where("lettered").select("host", F.lit(1.0).alias("n"), _normal(F.col("text_score")).alias("sums"))
    hosts = stored(level(likely, "host").select("host", "of_host.*").withColumn("top", F.lit(0)).withColumn("domain", F.substring_index("host", ".", -2))
                   .withColumn("suffix", F.when(F.col("host").contains("."), F.substring_index("host", ".", -1)).otherwise("")), "language-hosts")
    around = hosts.withColumn("of_host", F.struct("n", "sums"))
    for by in ("top", "suffix", "domain"):
        around = around.join(level(hosts, by), by)
    priors = around.select("host", F.array("of_top", "of_suffix", "of_domain", "of_host").alias("levels"))
    other = float(np.log((1 - DECLARED_RIGHT) / max(1, n - 1)))
    declared = [F.when(~F.col("declared").isin(languages) | F.col("declared").isNull(), 0.0).when(F.col("declared") == x, float(np.log(DECLARED_RIGHT))).otherwise(other) for x in languages]
    score = F.array(*(F.col("text_score")[i] + F.log(F.col("prior")[i]) + declared[i] for i in range(n)))
    judged = (read.join(priors, "host", "left").withColumn("prior", _prior(F.col("levels"), _normal(F.col("text_score")), n)).withColumn("p", _normal(score)).withColumn("best", F.array_max("p"))
              .withColumn("accepted", F.col("lettered") & (F.coalesce("best", F.lit(0.0)) >= LEAST_CERTAIN)))
    named = F.array(*map(F.lit, languages))[F.array_position("p", F.col("best")).cast("int") - 1]
    return judged.select("doc_id", F.when(F.col("accepted"), named).alias("language"),
                         F.when(F.col("lettered"), F.coalesce("best", F.lit(0.0))).otherwise(0.0).alias("certainty"), "accepted")


def languages_of(docs: DataFrame) -> DataFrame:
    """Learn the languages named in ``docs`` and identify each document's by its text and source."""
    return identify_languages(docs, *fit_text_model(docs))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document in ``documents``, whose sources are its hosts."""
    return languages_of(read_input(spark, tables_dir, "documents"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page in ``pages``, by its text, its markup and its address.

    The text model comes from ``documents``.  Tags, scripts and styles are not
    part of a page's text, but its html tag stays, since it declares a language.
    """
    shown = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<(?!html\b)[^>]*>", " ")
    pages = read_input(spark, tables_dir, "pages").select(F.col("page_id").alias("doc_id"), shown.alias("text"), F.col("url").alias("source"))
    found = identify_languages(pages, *fit_text_model(read_input(spark, tables_dir, "documents")))
    return found.withColumnRenamed("doc_id", "page_id")
