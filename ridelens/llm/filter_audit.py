"""How text filters interact: what each removes in any order, and its fair share.

Every document is marked with the filters that it fails.  For each of the 32
coalitions of filters, the documents that the coalition removes are counted once;
what a filter removes after others is then the difference of two coalitions.  The
Hart-Mas-Colell potential of a coalition is the mean over its members of what it
removes and of the potentials left when one member goes, so it follows from the
smaller coalitions.  A filter's Shapley value is the potential of all filters
minus the potential without that filter.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial, lcm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.storage import read_input, stored

FILTERS = "ABCDE"
BITS = {name: 1 << i for i, name in enumerate(FILTERS)}
EVERY = sum(BITS.values())
#: Potentials are held as multiples of 1 / UNIT, which makes them whole numbers.
UNIT = lcm(*range(1, len(FILTERS) + 1))

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SIGNS = "[#$%&*|]"


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) for every row: its lang, and the filters that it fails as bits.

    A: too few words.  B: too few distinct words.  C: too many capitals.  D: holds a
    sign of ``SIGNS``.  E: a smaller doc_id has the same text.  For E only digests
    leave their task, and each text's first doc_id is joined back by digest and
    doc_id, so a text with very many copies is spread like any other.
    """
    text = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = text.withColumn("words", F.array_remove(F.split("text", WHITE_SPACE), ""))
    n, distinct = F.size("words"), F.size(F.array_distinct("words"))
    fails = {"A": n < LEAST_WORDS, "B": 100 * distinct < LEAST_DISTINCT_PERCENT * n,
             "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length("text"), "D": F.col("text").rlike(SIGNS)}
    failed = sum((F.when(fail, BITS[name]).otherwise(0) for name, fail in fails.items()), F.lit(0))
    marked = stored(words.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")), "failed-filters")
    first = marked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return marked.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", (F.col("failed") + F.when(copy, BITS["E"]).otherwise(0)).alias("failed"))


def removed_by_coalition(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part: ``total``, and the arrays ``removed``, ``good`` and ``toxic``, which coalitions index by their bits."""
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    alike = (failed.join(known, "doc_id", "left").groupBy("part", "failed")
             .agg(F.count("*").alias("removed"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))

    def sums(of: str) -> F.Column:
        return F.array(*(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(coalition)) != 0, F.col(of)).otherwise(0)) for coalition in range(EVERY + 1)))

    return alike.groupBy("part").agg(F.sum("removed").alias("total"), *(sums(of).alias(of) for of in ("removed", "good", "toxic")))


def with_shapley(coalitions: DataFrame) -> DataFrame:
    """Add the array ``shapley``: for each filter, what it removes summed over all orders."""
    out = coalitions.withColumn("potential0", F.lit(0).cast("bigint"))
    for size in range(1, len(FILTERS) + 1):
        found = {}
        for coalition in (c for c in range(1, EVERY + 1) if c.bit_count() == size):
            smaller = " + ".join(f"potential{coalition & ~bit}" for bit in BITS.values() if coalition & bit)
            found[f"potential{coalition}"] = F.expr(f"({UNIT} * removed[{coalition}] + {smaller}) div {size}")
        out = out.withColumns(found)
    orders = factorial(len(FILTERS)) // UNIT
    shares = F.array(*((F.col(f"potential{EVERY}") - F.col(f"potential{EVERY & ~bit}")) * orders for bit in BITS.values()))
    return out.select(*coalitions.columns, shares.alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, for each ``lang`` of ``docs``.

    ``docs`` needs doc_id, text and lang; ``labels`` needs doc_id, quality and toxic.
    Returns part, filter_order, step (from 1), and the counts kept (after the step),
    removed (by it), redundant (failing its filter, but removed earlier), unique_fails
    (failing its filter alone), good_lost and toxic_lost (labelled so and removed by
    it) and shapley (removed by its filter, summed over all orders).  A null lang is
    the part '', a null text is empty, texts of any length are read whole.  Rows that
    share text and doc_id are no copies of each other, nor is a row without doc_id
    a copy.  A doc_id labelled twice is good or toxic if any label says so.  An
    empty table gives an empty result.
    """
    parts = with_shapley(removed_by_coalition(failed_filters(docs), labels))
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = (parts.withColumn("filter_order", F.explode(F.lit(orders))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("name", F.substring("filter_order", F.col("step"), F.lit(1))).withColumn("own", F.instr(F.lit(FILTERS), F.col("name")))
             .withColumn("bit", F.expr("shiftleft(1, own - 1)"))
             .withColumn("before", sum((F.when(F.instr("filter_order", name) < F.col("step"), bit).otherwise(0) for name, bit in BITS.items()), F.lit(0))))
    after = F.col("before") + F.col("bit")

    def gained(of: str) -> F.Column:
        return F.get(of, after) - F.get(of, F.col("before"))

    return steps.select(
        "part", "filter_order", "step", (F.col("total") - F.get("removed", after)).alias("kept"), gained("removed").alias("removed"),
        (F.get("removed", F.col("bit")) - gained("removed")).alias("redundant"),
        (F.get("removed", F.lit(EVERY)) - F.get("removed", F.lit(EVERY) - F.col("bit"))).alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"), F.get("shapley", F.col("own") - 1).alias("shapley"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of all ``documents`` with their ``labels``."""
    return audit_filters(read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "labels"))
