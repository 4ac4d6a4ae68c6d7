"""Corpus pipeline: from raw documents to token files.

Each stage takes (spark, docs, tables_dir), works on all rows that the stage
before it kept, and returns a DataFrame.  Stages but the last return the columns
of ``documents``.  Their results are stored as Parquet between stages.

All stages read texts whole, whatever their length.  Rows equal in every column share
a decision; other rows are judged one by one, even under one doc_id.  Further columns
are kept and may have any name.  No documents give no documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import decontaminate, language, mixing, simhash, token_files
from ridelens.llm.storage import beside, fits_broadcast, read_input, stored


def _keyed(docs: DataFrame) -> DataFrame:
    """(row, row_key): whole rows with a 64-bit hash of each, as ids may be null or repeated; only equal rows share a key."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns)).alias("row_key"))


def _by_key(rows: DataFrame) -> DataFrame:
    """Rows as operators take them, with the key for an id."""
    return rows.select(F.col("row_key").alias("doc_id"), "row.text", "row.lang", "row.source")


def _once(rows: DataFrame) -> DataFrame:
    """One row for each key.  Rows are sorted and compared only if a key is repeated."""
    repeated = rows.groupBy("row_key").count().where("count > 1")
    return rows if repeated.isEmpty() else rows.dropDuplicates(["row_key"])


def _beside(decided: DataFrame) -> DataFrame:
    """Decisions by key as a side of a join with whole rows: broadcast while they are small, so that the texts stay where they are."""
    decided = stored(decided, "decisions")
    return beside(decided, fits_broadcast(decided))


def language_id(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language can be told; that of a null or empty text can't."""
    rows = _keyed(docs)
    # Stored first: a filter moved into the formulas for the languages' shares would work them out many times.
    found = stored(language.languages_of(_by_key(rows)), "languages")
    dropped = found.where("not accepted").select(F.col("doc_id").alias("row_key")).distinct()
    return rows.join(_beside(dropped), "row_key", "left_anti").select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest doc_id, ties to the smaller key, null ids last.

    Texts without words are near-duplicates of each other.
    """
    rows = _keyed(docs)
    found = stored(simhash.near_duplicates(_by_key(rows), simhash.SHINGLE_WORDS, simhash.MAX_BITS)
                   .select(F.col("doc_id").alias("row_key"), "component_id").distinct(), "near-duplicates")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = rows.select("row_key", "row.doc_id").join(found, "row_key").groupBy("component_id").agg(F.min(order)["row_key"].alias("row_key")).select("row_key")
    dropped = found.select("row_key").join(first, "row_key", "left_anti")
    return _once(rows.join(_beside(dropped), "row_key", "left_anti")).select("row.*")


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items; a null or empty text holds none."""
    rows = _keyed(docs)
    found = decontaminate.benchmark_overlap(_by_key(rows), read_input(spark, tables_dir, "benchmark"))
    dropped = found.where("contaminated").select(F.col("doc_id").alias("row_key")).distinct()
    return rows.join(_beside(dropped), "row_key", "left_anti").select("row.*")


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents as often as the mix of sources asks; one taken twice has two rows.  A null source is a source."""
    rows = _keyed(docs)
    # Equal rows are drawn one by one; which of them is taken makes no difference.
    copies = mixing.mix_sources(_by_key(rows)).groupBy(F.col("doc_id").alias("row_key")).agg(F.sum("copies").cast("int").alias("copies"))
    taken = _once(rows).join(_beside(copies.where("copies != 1")), "row_key", "left")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))).select("row.*")


def token_output(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents' token ids to token files and list them; a null or empty text has the end id alone, a null doc_id is -1."""
    return token_files.tokenized(docs)


STAGES = [
    ("language ID", language_id),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("source mixing", source_mixing),
    ("token-ID output", token_output),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_input(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
