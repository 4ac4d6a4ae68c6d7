"""Mix sources to target weights by balanced sampling with the cube method.

A document whose source should contribute r times its words is taken floor(r)
times, and once more with probability r - floor(r).  These last copies are drawn
together: the cube method moves the vector of probabilities along directions
that keep each source's expected words and documents unchanged, until all but a
few entries are 0 or 1.  Documents move in groups of bounded size, so a source
of any size is spread over tasks; what its groups leave undecided moves again,
until one group is left, whose last few entries are settled together.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.storage import read_input, stored
from ridelens.session import broadcast_if_bounded

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
GROUP_DOCS = 4096
LANDING_DOCS = 12
WORD = r"[^\x20\x09-\x0D]+"
CLOSE = 1e-9


def _direction(a: int, b: int, c: int) -> list[int]:
    """A move of three probabilities that keeps the expected words and documents, for these sizes."""
    return [c - b, a - c, b - a] if a != b or b != c else [1, -1, 0]


def balance(sizes: list[int], shares: list[float], rng: random.Random, last: bool) -> list[float]:
    """Move the probabilities ``shares`` to 0 or 1 while both balances hold.

    Up to two stay undecided.  With ``last`` those are settled together with
    ``LANDING_DOCS`` documents held back for it: every choice among them is
    tried, and the one nearest to the expected words, then documents, is taken.
    """
    shares = list(shares)
    undecided = [i for i, s in enumerate(shares) if CLOSE < s < 1 - CLOSE]
    held = set(rng.sample(undecided, min(LANDING_DOCS, len(undecided)))) if last else set()
    open_: list[int] = []
    for i in undecided:
        if i in held:
            continue
        open_.append(i)
        if len(open_) == 3:
            move = [(i, m) for i, m in zip(open_, _direction(*(sizes[i] for i in open_)), strict=True) if m]
            rise = min((1 - shares[i]) / m if m > 0 else shares[i] / -m for i, m in move)
            fall = min(shares[i] / m if m > 0 else (1 - shares[i]) / -m for i, m in move)
            step = rise if rng.random() * (rise + fall) < fall else -fall
            for i, m in move:
                shares[i] += step * m
            open_ = [i for i in open_ if CLOSE < shares[i] < 1 - CLOSE]
    if last and (rest := open_ + sorted(held)):
        chosen = np.arange(2 ** len(rest))[:, None] >> np.arange(len(rest)) & 1
        of_rest = np.array([(sizes[i], 1) for i in rest], float)
        off = np.abs(chosen @ of_rest - np.array([shares[i] for i in rest]) @ of_rest)
        for i, take in zip(rest, chosen[np.lexsort((off[:, 1], off[:, 0]))[0]], strict=True):
            shares[i] = float(take)
    return [round(s) if s < CLOSE or s > 1 - CLOSE else s for s in shares]


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) by the weights, for rows of (source, size).

    Sources in code point order, null last, take the weights in turn and share
    ``TOTAL_SHARE`` of all words.  A target stops at ``MOST_COPIES`` times its
    source; what is above is shared again.  The level at which targets stop
    growing is found in one pass over the sources in the order in which they
    fill up.  The windows hold a row for each source, not for each document.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*(F.lit(float(w)) for w in WEIGHTS))[(F.row_number().over(ordered) - 1) % len(WEIGHTS)]
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", weight).withColumn("most", F.col("source_size").cast("double") * MOST_COPIES))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) * TOTAL_SHARE - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = totals.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < F.col("most"))
    reached = F.max(F.when(F.col("open"), F.col("level"))).over(every)
    return levels.select("source", "source_size", F.least("most", F.coalesce(reached * F.col("weight"), "most")).alias("target"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often each document is taken into the mix.

    ``docs`` needs doc_id, text and source.  Returns one row per input row:
    doc_id, size (words), source_size, target (words its source should give),
    taken (words the mix takes from it) and copies (0 to ``MOST_COPIES``).  The
    draw depends on the rows alone, so reruns agree.  Null and empty texts have
    size 0 and may be taken; a null source is a source; repeated rows are drawn
    one by one; an empty table gives an empty result.
    """
    counted = docs.select(F.col("doc_id").cast("bigint"), "source",
                          F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    sizes = stored(counted, "document-sizes")
    targets = broadcast_if_bounded(source_targets(sizes).withColumnRenamed("source", "of"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # As text: the draw works on pandas columns, which hold whole numbers beside a null as floats.
    state = (sizes.withColumn("doc_id", F.col("doc_id").cast("string")).join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("whole", F.floor(ratio).cast("int")).withColumn("share", ratio - F.floor(ratio)))
    schema = "doc_id string, source string, size bigint, source_size bigint, target double, whole int, share double, last boolean"

    def move(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        rng = random.Random(repr(key))
        last = bool(group["last"].iloc[0])
        group["share"] = [float(s) for s in balance(group["size"].tolist(), group["share"].tolist(), rng, last)]
        return group.drop(columns=["part", "turn"])

    settled, turn = None, 0
    while True:
        parts = broadcast_if_bounded(state.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / GROUP_DOCS).alias("parts")))
        grouped = (state.join(parts, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                   .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(turn)), "parts")).withColumn("last", F.col("parts") == 1)
                   .withColumn("turn", F.lit(turn)).drop("parts"))
        moved = stored(grouped.groupBy("source", "part", "turn").applyInPandas(move, schema), "mix-turn").drop("last")
        done = moved.where("share in (0, 1)")
        settled = done if settled is None else settled.unionByName(done)
        state, turn = moved.where("share not in (0, 1)"), turn + 1
        if state.isEmpty():
            break
    copies = (F.col("whole") + F.col("share")).cast("int")
    return settled.select(F.col("doc_id").cast("bigint"), "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix of all sources of the ``documents`` table."""
    return mix_sources(read_input(spark, tables_dir, "documents"))
