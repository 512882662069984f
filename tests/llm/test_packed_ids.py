import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starling.llm.packed_ids import BLOCK, ByteLevelEncoder, pack_block, read_ids, read_token_files, unpack_block, write_ids, write_token_files
from tests.llm.test_tokenizers import ODD, made_up_texts


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for top in (1, 2, 7, 255, 256, 50_000, 2**32):
        for n in (1, 5, BLOCK):
            values = rng.integers(0, top, n, dtype=np.uint32)
            values[rng.random(n) < 0.01] = 2**32 - 1
            assert (unpack_block(memoryview(pack_block(values)))[:n] == values).all()


def test_outliers_do_not_widen_a_block():
    values = np.arange(BLOCK, dtype=np.uint32) % 16
    few = values.copy()
    few[:5] = 2**31
    assert len(pack_block(few)) == len(pack_block(values)) + 5 * 6


def test_file_round_trip(tmp_path):
    rng = np.random.default_rng(2)
    docs = [(i, rng.integers(0, 50_000, n, dtype=np.uint32)) for i, n in enumerate([1, 0, 3000, 200_000, 1023, 1024, 1])]
    write_ids(str(tmp_path), "a.ids", docs)
    for (i, ids), (j, back) in zip(docs, read_ids(str(tmp_path / "a.ids")), strict=True):
        assert i == j and (ids == back).all()
    write_ids(str(tmp_path), "none.ids", [])
    assert list(read_ids(str(tmp_path / "none.ids"))) == []


def test_words_encode_as_in_whole_texts(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as f:
        encoder = ByteLevelEncoder(f.read())
    library = Tokenizer.from_file(tokenizer_path)
    marks = ["a<|endoftext|>b", "<|endoftext|>", "a <|endoftext|> b  <|endoftext|>\n", "<|endoftext|><|endoftext|> x<|endoftext"]
    texts = [*ODD, *marks, "it's  'll x", "a \n b", "a\0b \0 c", "a b\n", "a\n b", " a b", "\x1c \x85 x  y", "x 　y", *made_up_texts(1500)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text
    library.encode_special_tokens = True
    with open(tokenizer_path, encoding="utf-8") as f:
        plain = ByteLevelEncoder(f.read(), plain=True)
    for text, ids in zip(marks, plain.encode(marks)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_rows_in_id_order(spark, tokenizer_path, tmp_path):
    texts = [None, "", *made_up_texts(40)]
    rows = [("x", (7 * i) % 43, t) for i, t in enumerate(texts)] + [("x", None, "a b")]
    df = spark.createDataFrame(rows, "start string, doc_id long, text string").repartition(4)
    out = read_token_files(write_token_files(df, tokenizer_path, str(tmp_path / "ids"), 2)).collect()
    library, expected, start = Tokenizer.from_file(tokenizer_path), [], 0
    for _, i, t in sorted(rows, key=lambda r: -1 if r[1] is None else r[1]):
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, out), key=lambda r: r[1]) == expected
    none = write_token_files(df.limit(0), tokenizer_path, str(tmp_path / "none"), 2)
    assert read_token_files(none).collect() == []
