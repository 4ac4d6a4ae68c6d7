"""Token files read back exactly, and texts encoded as the tokenizer does, on rows made up for the tests."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridelens.llm import token_files

TEXTS = ["a  b\n c", " lead and trail ", "tab\t x \n\n y", "end<|endoftext|> of <|endoftext|>", "é  ü  z", "don't  stop ,now 12 345", "\x1c x\x1c y", "one\ntwo three\nfour", "\nfirst", "last\n", "nul \0x \0", "a\u2003b c", "", "x" * 5000, "word " * 3000,
         "it's 'tis rock'n'roll' end. \"quoted\" (so) x!? a_b __c", "\nÉté, naïve!\nß¿ ǅ× ª µ ñandú... Ωmega я. 中文. ﬁ e\u0301a ɏ ɐ", "'s '\n's\n'll. we'LL 've' l' ''",
         "a\tb ", "5\u00a0USD now ", "a\n\n b\tc\td"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


def test_ids_of_whole_texts(spark, scratch, tokenizer_path):
    docs = [(30 - i, t) for i, t in enumerate(TEXTS)] + [(50, None)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, start int").repartition(3)
    got = token_files.read_tokens(token_files.write_tokens(frame, scratch, tokenizer_path), scratch).collect()
    plain, expected, start = Tokenizer.from_file(tokenizer_path), [], 0
    for doc_id, text in sorted(docs):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in got) == expected


def test_empty_table(spark, scratch, tokenizer_path):
    frame = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_files.read_tokens(token_files.write_tokens(frame, scratch, tokenizer_path), scratch).collect() == []


@pytest.mark.parametrize("most", [1, 255, 256, 70_000, 2**32 - 1])
def test_any_range_can_be_read(most):
    rng = np.random.default_rng(most)
    ids = rng.integers(0, most, 3000, dtype=np.uint32, endpoint=True)
    held = token_files.TokenFile(pa.BufferReader(token_files.pack_tokens(np.array([4]), np.array([3000]), ids)))
    for first, last in [(0, 3000), (0, 0), (3000, 3000), (511, 513), (512, 1024), *np.sort(rng.integers(0, 3001, (50, 2)), axis=1).tolist()]:
        assert held.tokens(first, last).tolist() == ids[first:last].tolist()
