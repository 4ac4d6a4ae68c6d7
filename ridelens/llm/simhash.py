"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint.  Two fingerprints are linked when they
differ in at most ``max_bits`` bits, and documents reachable over links form a
component.  Candidate pairs come from a family of bit masks built so that any
two fingerprints within the radius agree on all bits of at least one mask:
nothing within the radius is missed.

The masks: give each bit a non-zero vector of ``max_bits + 1`` bits, and for each
non-zero vector v keep the bits whose own vector has an odd overlap with v.  Up
to ``max_bits`` differing bits span too small a space to meet every v, so some
v's mask leaves all of them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.components import connected_components
from ridelens.llm.storage import read_input, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints compared with each other in one bucket.  Buckets above it are
#: split by further masks, which ends because a bucket that shares all but n
#: bits holds 2**n fingerprints at most.
BUCKET_SIZE = 2048
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit integer.

    Words are runs of bytes other than ASCII white space, A-Z in lower case.  A
    bit is set if more than half of the shingles' XXH64 hashes (seed 42) have it.
    A text with fewer words than a shingle is one shingle; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) if n > 1 else iter([b" ".join(words)])
    hashes = (xxhash.xxh64_intdigest(s, 42) for s in shingles)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        block = np.fromiter(hashes, "<u8", min(HASHES_AT_ONCE, n - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) for every row of ``docs``; ``print`` holds the 64 bits as a signed bigint."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.encode(F.col("text"), "UTF-8"))
    return rows.mapInArrow(of_batches, "doc_id bigint, print bigint")


def covering_masks(bits: list[int], max_bits: int) -> list[int]:
    """Masks over ``bits``; any ``max_bits`` of these bits or fewer are all left out of some mask."""
    vectors = {bit: 1 + i % (2 ** (max_bits + 1) - 1) for i, bit in enumerate(bits)}
    return [sum(1 << b for b, m in vectors.items() if (v & m).bit_count() % 2) for v in range(1, 2 ** (max_bits + 1))]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _finer(mask: int, max_bits: int) -> list[int]:
    """For fingerprints that share the bits of ``mask``: masks that also cover part of the other bits."""
    free = [b for b in range(64) if not mask >> b & 1]
    return sorted({mask | more for more in covering_masks(free, max_bits)})


def bucket_links(prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that connect the fingerprints of one bucket exactly as all pairs within the radius would.

    Each group found is returned as a star around the fingerprint it was entered by.
    """
    left, ends, centres = prints.view(np.uint64), [], []
    while len(left) > 1:
        centre, left = left[:1], left[1:]
        queue = [centre]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                queue += np.split(found, len(found))
                ends += found.view(np.int64).tolist()
                centres += centre.view(np.int64).tolist() * len(found)
    return ends, centres


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of column ``print``.

    They connect two fingerprints exactly if a chain of steps of at most
    ``max_bits`` bits does.  The number of links is bounded by the number of
    bucket members, not by their pairs.
    """

    def of_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, centres = [], []
            for bucket in batch.column(0):
                a, b = bucket_links(bucket.values.to_numpy(zero_copy_only=False), max_bits)
                ends += a
                centres += b
            yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()), pa.array(centres, pa.int64())], ["a", "b"])

    masks = _finer(0, max_bits)
    members = prints.select("print", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    found = None
    while True:
        members = members.withColumn("shared", F.col("print").bitwiseAND(F.col("mask")))
        sizes = stored(members.groupBy("mask", "shared").count().where("count > 1"), "buckets")
        links = (members.join(sizes.where(F.col("count") <= bucket_size), ["mask", "shared"])
                 .groupBy("mask", "shared").agg(F.collect_list("print").alias("prints")).select("prints")
                 .mapInArrow(of_buckets, "a bigint, b bigint"))
        found = links if found is None else found.unionByName(links)
        crowded = sizes.where(F.col("count") > bucket_size)
        if crowded.isEmpty():
            return found
        finer = {m: _finer(m, max_bits) for m in masks}
        masks = sorted({f for fs in finer.values() for f in fs})
        steps = prints.sparkSession.createDataFrame(
            [(_signed(m), [_signed(f) for f in fs]) for m, fs in finer.items()], "mask bigint, finer array<bigint>")
        members = (members.join(crowded, ["mask", "shared"]).join(F.broadcast(steps), "mask")
                   .select("print", F.explode("finer").alias("mask")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: doc_id, fingerprint (16 lower-case hex digits) and
    component_id, the smallest doc_id reachable over links.  Null and empty texts
    have fingerprint zero and are linked like any other; repeated rows get equal
    results; rows with a null doc_id are fingerprinted but never name a component.
    An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("first_doc"))
    roots = connected_components(near_links(prints.select("print"), max_bits))
    linked = roots.withColumnRenamed("node", "print").join(prints, "print")
    firsts = linked.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    of_print = stored(
        prints.join(linked.join(firsts, "root").select("print", "component_id"), "print", "left")
        .select("print", F.coalesce("component_id", "first_doc").alias("component_id")), "components")
    return marked.join(of_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document in the ``documents`` table."""
    return near_duplicates(read_input(spark, tables_dir, "documents"))
