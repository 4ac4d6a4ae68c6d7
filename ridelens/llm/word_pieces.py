"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text starts as single characters.  An agenda holds the adjacent pairs that form
a piece of the vocabulary, best score first and leftmost among equals; the pair on
top is joined, and its new neighbours enter the agenda, until none is left.
Characters without a piece become byte pieces.  Each distinct word is merged once
by each Python worker, and the new words of every Arrow batch are checked against the
sentencepiece library, so a vocabulary that follows other rules ends the job
instead of giving wrong ids.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ridelens.llm.storage import read_input

MODEL_FILE = "piece_bpe_32k.model"
#: How the library writes a space, and the place of a pair in an agenda entry.
SPACE = "▁"
PLACE = (1 << 32) - 1
SPACES_AND_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Runs of digits and signs (ASCII, Latin-1, general punctuation), and runs of anything else, each with the spaces before it.
OTHERS = r"\x00-@\[-`{-\xbf\u2000-\u206f"
PARTS = re.compile(f"{SPACE}*(?:[{OTHERS}]+|[^{OTHERS}{SPACE}]+)|{SPACE}+")
#: Words that a Python worker remembers before it starts afresh, about 100 MB; this bounds memory, not the result.
KNOWN_WORDS = 600_000
#: Characters of text that go into one batch of results, if a single text is not longer.
BATCH_CHARS = 4_000_000


class PieceMerger(dict):
    """Ids of words, as bytes of 32-bit integers; a word not met before is merged when it is looked up."""

    def __init__(self, library: SentencePieceProcessor):
        super().__init__()
        self.library = library
        every = range(library.get_piece_size())
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in every if library.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        self.ids = {library.id_to_piece(i): i for i in every if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        scores = sorted({library.get_score(i) for i in self.ids.values()}, reverse=True)
        order = {score: place << 32 for place, score in enumerate(scores)}
        self.order = {piece: order[library.get_score(i)] for piece, i in self.ids.items() if len(piece) > 1}
        #: No piece goes on from a word to the space after it, so words can be merged one by one, each with the spaces before it.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        #: Nor does any hold a letter beside a sign or digit, so words are cut there.
        self.by_part = self.by_word and all(len(PARTS.findall(piece)) == 1 for piece in self.ids)
        #: Parts without a space before them.
        self.inner: dict[str, bytes] = {}
        self.unchecked: list[str] = []

    def merge(self, text: str) -> list[int]:
        """Ids of a text that is normalised already."""
        order, parts, n = self.order.get, [*text, ""], len(text)
        agenda = [place | i for i in range(n - 1) if (place := order(text[i:i + 2])) is not None]
        heapq.heapify(agenda)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        while agenda:
            top = heapq.heappop(agenda)
            left = top & PLACE
            right = after[left]
            if not parts[left] or right == n:
                continue
            joined = parts[left] + parts[right]
            if order(joined, -1) | left != top:  # one of the two has been joined to another since
                continue
            parts[left], parts[right] = joined, ""
            following = after[left] = after[right]
            before[following] = left
            if following < n and (place := order(joined + parts[following])) is not None:
                heapq.heappush(agenda, place | left)
            if left and (place := order(parts[before[left]] + joined)) is not None:
                heapq.heappush(agenda, place | before[left])
        found = []
        for part in filter(None, parts):
            piece = self.ids.get(part)
            found += [self.bytes[b] for b in part.encode()] if piece is None else [piece]
        return found

    def __missing__(self, word: str) -> bytes:
        first, *inner = PARTS.findall(SPACE + word) if self.by_part else [SPACE + word]
        new = [part for part in inner if part not in self.inner]
        for part in new:
            self.inner[part] = array("i", self.merge(part)).tobytes()
        if inner:
            ids = self[first[1:]] + b"".join(map(self.inner.__getitem__, inner))
        else:
            ids = array("i", self.merge(first)).tobytes()
        self[word] = ids
        if new or not inner:  # otherwise all its parts are on the list or checked already
            self.unchecked.append(word)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of any text."""
        written = self.library.normalize(text)
        if not self.by_word:
            if (ids := self.merge(written)) != self.library.encode(text):
                raise ValueError("the sentencepiece library encodes a text differently: this is no merge-type vocabulary")
            return array("i", ids).tobytes()
        first, *words = written.split(SPACE)
        if "" in words:  # spaces in a row
            words = [word[1:] for word in SPACES_AND_WORD.findall(written)]
        return array("i", self.merge(first)).tobytes() + b"".join(map(self.__getitem__, words))

    def check(self) -> None:
        """Compare the words met since the last check with the library, and forget them if there are very many."""
        for word, ids in zip(self.unchecked, self.library.encode(self.unchecked, num_threads=1), strict=True):
            if self[word] != array("i", ids).tobytes() and self.library.normalize(word) == SPACE + word:
                raise ValueError(f"the sentencepiece library encodes {word!r} differently: this is no merge-type vocabulary")
        self.unchecked.clear()
        if len(self) > KNOWN_WORDS:
            self.clear()
            self.inner.clear()


@lru_cache(maxsize=1)
def piece_merger(model: bytes) -> PieceMerger:
    """The worker's merger: tasks that follow each other in a worker meet mostly the same words."""
    return PieceMerger(SentencePieceProcessor(model_proto=model))


def lots(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in runs of at most ``BATCH_CHARS`` characters, or of one text."""
    lot, size = [], 0
    for text in texts:
        if lot and size + len(text or "") > BATCH_CHARS:
            yield lot
            lot, size = [], 0
        lot.append(text or "")
        size += len(text or "")
    if lot:
        yield lot


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Ids of every text, and the text that they decode to.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row per
    input row: doc_id, ids (without begin and end ids) and decoded.  A null or empty
    text has no ids and decodes to an empty one; texts of any length are encoded
    whole; null and repeated doc_ids are returned as they are; an empty table gives
    an empty result.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = piece_merger(model.value)
        for batch in batches:
            at = 0
            for texts in lots(batch.column(1).to_pylist()):
                found = [merger.encode(text) for text in texts]
                merger.check()
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
                decoded = [merger.library.decode(array("i", one).tolist()) if one else "" for one in found]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), ids, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(of_batches, "doc_id bigint, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ids, and digests of the ids and of the decoded text, for every row of ``documents``."""
    encoded = encode_texts(read_input(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
