"""Benchmark decontamination: which documents hold passages of evaluation items.

An item occurs in a document where a window of its words does, word for word.
The search is a prefix-filtered set join.  A window is the set of its shingles;
since all of them must occur, its rarest shingle in the corpus is a prefix that
finds every occurrence.  Only documents' passages that share shingles with the
benchmark and are long enough for a window enter the join, each distinct
passage once; the window's place beside the shared shingle must lie inside the
passage, and its words are then compared exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.storage import beside, fits_broadcast, read_input, stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
#: Size of the benchmark's shingle filter: 2**27 bits are 16 MB, however large
#: the benchmark is.  A fuller filter only lets more passages into the join.
FILTER_BITS = 27

#: Letters in lower case and digits stay, other ASCII characters separate words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def shingle_slots(words: list[bytes], size: int) -> np.ndarray:
    """Filter slot of each run of ``size`` words."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.int64)
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    mixed = np.full(n, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, window, n, shingles, slots) for each distinct window of each item.

    A window is ``WINDOW_WORDS`` consecutive words, or the whole item if it has
    fewer; items without words have none.  ``n`` counts its words.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = words_of(text)
                n = min(WINDOW_WORDS, len(words))
                size = min(SHINGLE_WORDS, n)
                rows = []
                for window in {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else ():
                    shingles = [b" ".join(window[i:i + size]).decode() for i in range(n - size + 1)]
                    rows.append({"item_id": item, "window": b" ".join(window).decode(), "n": n, "shingles": shingles,
                                 "slots": shingle_slots(list(window), size).tolist()})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("item_id", pa.int64()), ("window", pa.string()), ("n", pa.int32()),
                        ("shingles", pa.list_(pa.string())), ("slots", pa.list_(pa.int64()))])
    rows = benchmark.select(F.col("item_id").cast("bigint"), F.encode(F.col("text"), "UTF-8"))
    return rows.mapInArrow(of_batches, "item_id bigint, window string, n int, shingles array<string>, slots array<bigint>")


def shared_passages(docs: DataFrame, filled: tuple[np.ndarray, np.ndarray], sizes: list[int], shortest: int) -> DataFrame:
    """(doc_id, n_words, passages): runs of words covered by shingles that the benchmark has too."""
    packed = docs.sparkSession.sparkContext.broadcast(filled)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.zeros(1 << (FILTER_BITS - 6), "<i8")
        parts[packed.value[0]] = packed.value[1]
        bits = parts.view(np.uint8)
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                edges = np.zeros(len(words) + 1, np.int64)
                for size in sizes:
                    slots = shingle_slots(words, size)
                    at = np.flatnonzero(bits[slots >> 3] >> (slots & 7) & 1)
                    edges[at] += 1
                    edges[at + size] -= 1
                passages = []
                if edges.any():
                    turns = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
                    passages = [b" ".join(words[a:b]).decode() for a, b in turns.reshape(-1, 2) if b - a >= shortest]
                counts.append(len(words))
                found.append(passages)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(pa.string()))], ["doc_id", "n_words", "passages"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.encode(F.col("text"), "UTF-8"))
    return rows.mapInArrow(of_batches, "doc_id bigint, n_words bigint, passages array<string>")


def window_hits(passages: DataFrame, windows: DataFrame, sizes: list[int], few_windows: bool) -> DataFrame:
    """(passage, window, start, n) where a window occurs; ``passages`` has each text once, with its ``copies``.

    The passages' shingles take many times the room of the passages, so only the windows may be broadcast.
    """
    around = WINDOW_WORDS - 1
    placed = None
    for size in sizes:
        starts = F.sequence(F.lit(0), F.size("words") - size)
        at = (passages.withColumn("words", F.split("passage", " ")).where(F.size("words") >= size)
              .select("passage", "copies", "words", F.explode(starts).alias("at"))
              .select("passage", "copies", "at", F.concat_ws(" ", F.slice("words", F.col("at") + 1, size)).alias("shingle"),
                      F.least("at", F.lit(around)).alias("lead"),
                      F.slice("words", F.greatest(F.col("at") - around, F.lit(0)) + 1, 2 * around + size).alias("near")))
        placed = at if placed is None else placed.unionByName(at)
    frequency = placed.groupBy("shingle").agg(F.sum("copies").alias("frequency"))
    shingles = windows.select("window", "n", F.posexplode("shingles").alias("offset", "shingle"))
    rarest = (frequency.join(beside(shingles, few_windows), "shingle")
              .groupBy("window", "n").agg(F.min(F.struct("frequency", "shingle", "offset")).alias("prefix"))
              .select("window", "n", "prefix.shingle", "prefix.offset"))
    first = F.col("lead") - F.col("offset")
    return (placed.join(beside(rarest, few_windows), "shingle")
            .where((first >= 0) & (first + F.col("n") <= F.size("near")))
            .where(F.concat_ws(" ", F.slice("near", first + 1, F.col("n"))) == F.col("window"))
            .select("passage", "window", (F.col("at") - F.col("offset")).alias("start"), "n"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document lies in passages of benchmark items.

    Returns one row per row of ``docs``: doc_id, n_words, n_hit (words inside any
    occurrence of a window), n_items (items with occurring windows),
    items_sha256 (of their item_ids, sorted as strings and comma-joined) and
    contaminated.  Null and empty texts have no words.  Items with equal ids
    count once and items without an id mark words but are not listed.  With an
    empty benchmark, nothing is hit.  Only doc_id, item_id and text are read.
    """
    windows = stored(item_windows(benchmark), "benchmark-windows")
    shape = windows.agg(F.min("n"), F.collect_set(F.least("n", F.lit(SHINGLE_WORDS)))).first()
    shortest, sizes = shape[0] or 1, sorted(shape[1])
    few_windows = fits_broadcast(windows)
    filled = (windows.select(F.explode("slots").alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow())
    marked = stored(
        shared_passages(docs, (filled["at"].to_numpy(), filled["bits"].to_numpy()), sizes, shortest)
        .withColumn("row", F.monotonically_increasing_id()), "passages")
    counts = marked.select("row", "doc_id", "n_words")
    held = marked.select("row", F.explode("passages").alias("passage"))
    if not sizes:
        hits = held.select("passage", F.lit("").alias("window"), F.lit(0).alias("start"), F.lit(0).alias("n")).where("false")
    else:
        hits = stored(window_hits(held.groupBy("passage").agg(F.count("*").alias("copies")),
                                  windows.dropDuplicates(["window"]), sizes, few_windows), "window-hits")
    covered = hits.groupBy("passage").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("n") - 1))))).alias("hit"))
    items = (hits.select("passage", "window").distinct().join(beside(windows.select("window", "item_id"), few_windows), "window")
             .groupBy("passage").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))
    found = stored(covered.join(beside(items, False), "passage"), "passages-hit")
    of_row = (held.join(beside(found, fits_broadcast(found)), "passage").groupBy("row")
              .agg(F.sum("hit").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    n_hit, listed = F.coalesce("n_hit", F.lit(0)).cast("bigint"), F.coalesce("items", F.array().cast("array<string>"))
    return counts.join(of_row, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(listed).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", listed), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def document_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of every document in ``documents`` with the items in ``benchmark``."""
    return benchmark_overlap(read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "benchmark"))
