"""Token ids in binary files with direct access to every token.

Ids are split into chunks of eight bits, low bits first.  Level 0 holds the first
chunk of every id, level 1 the second chunk of those ids that have one, and so
on.  A bitmap beside each level tells which ids go on, and a rank directory
counts them up to each block, so the place of an id on the next level is one
lookup and one short count away: no block has to be decoded to reach a token.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelens.llm.storage import new_file_name, new_folder, open_folder, read_input, stored

END_ID = 2
FILE_TOKENS = 8_000_000
BLOCK = 512
MAGIC = b"TOKDAC01"
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Encoded pieces that a Python worker remembers before it starts afresh, about 100 MB; this bounds memory, not the result.
KNOWN_PIECES = 600_000
#: Byte-level tokenizers write printable Latin-1 bytes as they are and the others, in order, as the characters from U+0100 on.
BYTE_SIGNS = {byte: 0x100 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}
BYTE_SIGN_OF_SPACE = chr(BYTE_SIGNS[0x20])


def pack_tokens(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """A token file: a JSON header, then its sections.  ``ends``: where each document's ids end."""
    sections = {"docs": doc_ids.astype("<i8"), "ends": ends.astype("<i8")}
    rest, level = ids.astype("<u4"), 0
    while level == 0 or len(rest):
        more = rest > 0xFF
        padded = np.zeros(-(-len(rest) // BLOCK) * BLOCK, bool)
        padded[:len(rest)] = more
        ranks = np.concatenate([[0], np.cumsum(padded.reshape(-1, BLOCK).sum(axis=1))])
        sections |= {f"chunks{level}": rest.astype(np.uint8), f"bits{level}": np.packbits(padded, bitorder="little"), f"ranks{level}": ranks.astype("<i8")}
        rest, level = rest[more] >> 8, level + 1
    places, at = {}, 0
    for name, values in sections.items():
        places[name] = [at, values.nbytes]
        at += values.nbytes
    header = json.dumps({"levels": level, "documents": len(doc_ids), "tokens": len(ids), "sections": places}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *(v.tobytes() for v in sections.values())])


class TokenFile:
    """Random access to an open token file; only the bytes asked for are read."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        if file.read_at(8, 0) != MAGIC:
            raise ValueError("not a token file")
        length, = struct.unpack("<I", file.read_at(4, 8))
        self.header, self.start = json.loads(file.read_at(length, 12)), 12 + length

    def _section(self, name: str, kind: str, first: int = 0, last: int | None = None) -> np.ndarray:
        at, size = self.header["sections"][name]
        width = np.dtype(kind).itemsize
        last = size // width if last is None else last
        return np.frombuffer(self.file.read_at((last - first) * width, self.start + at + first * width), kind)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """The documents' ids, and the end of each one's tokens."""
        return self._section("docs", "<i8"), self._section("ends", "<i8")

    def tokens(self, first: int, last: int, level: int = 0) -> np.ndarray:
        """Token ids ``first`` to ``last``, the latter excluded."""
        values = self._section(f"chunks{level}", "u1", first, last).astype(np.uint32)
        if first < last and level + 1 < self.header["levels"]:
            block = first // BLOCK
            bits = np.unpackbits(self._section(f"bits{level}", "u1", block * BLOCK // 8, -(-last // 8)), bitorder="little")
            start = int(self._section(f"ranks{level}", "<i8", block, block + 1)[0] + np.count_nonzero(bits[:first - block * BLOCK]))
            more = np.flatnonzero(bits[first - block * BLOCK:last - block * BLOCK])
            values[more] |= self.tokens(start, start + len(more), level + 1) << np.uint32(8)
        return values


class KnownPieces(dict):
    """Ids by piece; a piece not met before is encoded when it is looked up."""

    #: A Latin word and the ASCII punctuation after it: byte-level tokenizers split such a piece at these groups and nowhere else.
    WORD = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)")

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode_piece(self, text: str) -> bytes:
        word = self.WORD.fullmatch(text)
        if not word:
            return self.encode(text)
        start, letters, marks = word.groups()
        if marks or start == "\n":  # the word itself is met with other marks, too
            line_break = self[PieceEncoder.BARE + start] if start == "\n" else b""
            return line_break + self[letters if start == " " else PieceEncoder.BARE + letters] + (self[PieceEncoder.BARE + marks] if marks else b"")
        # Straight from the tokenizer's merges: having it split the text costs three times as much.
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_SIGNS)
        return self.merged(BYTE_SIGN_OF_SPACE + letters if start == " " else letters)

    def merged(self, signs: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(signs)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece.isalpha():
            ids = self[piece] = self.merged(BYTE_SIGN_OF_SPACE + piece)
            return ids
        ids = self[piece] = self.encode_piece(piece[1:] if piece[0] == PieceEncoder.BARE else piece if piece[0] == "\n" else " " + piece)
        return ids


class PieceEncoder:
    """Encodes texts as the tokenizer does, remembering the pieces it has met.

    A byte-level BPE tokenizer never joins characters across a single space or
    line break between two words, so there a text can be cut and each distinct
    piece encoded once.  Texts holding an added token, and other kinds of
    tokenizer, are encoded whole.
    """

    CUT = re.compile(r"(?<=\S)(?= \S)")
    #: Marks a piece that stands without a space before it.
    BARE = "\0"

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        rules = json.loads(tokenizer)
        before = rules.get("pre_tokenizer") or {}
        self.by_piece = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
                         and not rules.get("normalizer") and rules["model"]["type"] == "BPE")
        self.whole = (self.BARE, *(t["content"] for t in rules["added_tokens"]))
        self.known = KnownPieces(Tokenizer.from_str(tokenizer))

    def _pieces(self, text: str) -> list[str]:
        """Words, those after a line break with it; the first, and pieces with other white space, are marked as bare."""
        if text and " ".join(text.split()) == text.replace("\n", " "):  # no white space but single spaces and line breaks between words
            pieces = text.replace("\n", " \n").split(" ")
            pieces[0] = self.BARE + pieces[0]
            return pieces
        return [self.BARE + p for p in self.CUT.split(text)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for text in texts:
            if not self.by_piece or any(a in text for a in self.whole):
                yield self.known.encode(text)
                continue
            pieces = self._pieces(text)
            if len(self.known) > KNOWN_PIECES:
                self.known.clear()
            yield b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def piece_encoder(tokenizer: str) -> PieceEncoder:
    """The worker's encoder: tasks that follow each other in a worker meet mostly the same words."""
    return PieceEncoder(tokenizer)


def _release_memory() -> None:
    """Give freed memory back to the machine, as Spark keeps its Python workers for later tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts and write them to token files in ``folder``, in ascending doc_id order.

    ``end_id`` follows each document.  Returns one row per file: path, start (ids in
    all files before it) and n_tokens.  A null text is empty; a null doc_id is
    written as -1, before the others; rows that repeat a doc_id are all written,
    side by side.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        encoder = piece_encoder(tokenizer.value)
        end, part, number = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        ends: list[int] = []
        pieces: list[bytes] = []
        total = 0

        def flushed() -> pa.RecordBatch:
            path = new_file_name(root, "tokens", ".dac")
            with files.open_output_stream(path) as out:
                out.write(pack_tokens(np.array(doc_ids, np.int64), np.array(ends, np.int64), np.frombuffer(b"".join(pieces), "<u4")))
            return pa.RecordBatch.from_pydict({"path": [path], "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "n_tokens": [total]})

        for batch in batches:
            encoded = encoder.encode(batch.column(1).to_pylist())
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                doc_ids.append(doc_id)
                pieces.append(ids + end)
                total += len(ids) // 4 + 1
                ends.append(total)
                if total >= FILE_TOKENS:
                    yield flushed()
                    doc_ids, ends, pieces, total, number = [], [], [], 0, number + 1
        if doc_ids:
            yield flushed()
        del pieces
        _release_memory()

    rows = (docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    written = stored(rows.mapInArrow(of_batches, "path string, part int, number int, n_tokens bigint"), "token-file-list")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return written.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def read_tokens(token_files: DataFrame, folder: str) -> DataFrame:
    """Per document of the listed files: doc_id, start, n_tokens and ids_crc32, the CRC-32 of its ids as unsigned 32-bit integers."""
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_encoder.cache_clear()  # all texts are written by now
        _release_memory()
        files, _ = open_folder(folder)
        for path, start in (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
            with files.open_input_file(path) as file:
                held = TokenFile(pa.BufferReader(file.read()))
            doc_ids, ends = held.documents()
            starts = np.concatenate([[0], ends[:-1]])
            sums = [zlib.crc32(held.tokens(int(a), int(b)).astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(starts + start), pa.array(ends - starts), pa.array(sums, pa.int64())], names)

    spread = token_files.select("path", "start").repartition(max(1, token_files.count()))
    return spread.mapInArrow(of_batches, ", ".join(f"{n} bigint" for n in names))


def tokenized(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder and list what they hold."""
    folder = new_folder(docs.sparkSession, "token-files")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return read_tokens(write_tokens(docs, folder, path), folder)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of the whole ``documents`` table."""
    return tokenized(read_input(spark, tables_dir, "documents"))
