import os
import random

import pytest
import sentencepiece

from starling.llm.sentencepieces import SPACE, PieceEncoder, encode_and_decode, read_model
from starling.llm.token_counts import LongestMatchCounter, count_tokens

ODD = ["", " ", "  a", "a  b   c ", "tab\tand\nlines\r\n\n", "ÄÖ ß çé", "日本語 text", "▁x▁▁y", "aaaaaaaaaaaaaaa", "<s></s> <unk> <0x0A>", "😀 12345 1,000.00", "a\x00b", "-" * 300]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts(n):
    rng = random.Random(5)
    alphabet = "aaabcdeeeefghiijklmnnoooprrsssttttuuvwxyz   ..,'-AEST0123éüñß\n日"
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 200))) for _ in range(n)]


def test_encoding_equals_the_library(model_path):
    encoder = PieceEncoder(read_model(model_path))
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for text in ODD + made_up_texts(2000):
        assert encoder.encode(text) == library.encode(text), text


def test_neighbours_are_judged_without_merging_them_again(model_path, monkeypatch):
    encoder, rng, merged = PieceEncoder(read_model(model_path)), random.Random(7), []
    plain = encoder._merge
    monkeypatch.setattr(encoder, "_merge", lambda text: merged.append(text) or plain(text))
    for text in made_up_texts(300):
        encoder.encode(text)
    assert len(merged) < len(encoder.fits) / 20
    short = [piece for piece in encoder.ids if len(piece) < 5]
    for _ in range(5000):
        pair = rng.choice(short), rng.choice(short)
        if all(plain(piece) == [piece] for piece in pair):
            assert encoder.fits[pair] == (plain(pair[0] + pair[1]) == [*pair]), pair


def test_rows_keep_their_columns_and_round_trip(spark, model_path):
    rows = [(i, "x", t) for i, t in enumerate(ODD)] + [(None, None, None), (1, "x", " ")]
    out = encode_and_decode(spark.createDataFrame(rows, "doc_id long, ids string, text string"), model_path)
    assert out.columns == ["doc_id", "ids", "decoded"]
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, _, t in rows]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(expected, key=str)
    assert encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), model_path).collect() == []


def greedy(word, pieces):
    """Longest match first, one slice at a time."""
    rest, n = SPACE + word, 0
    while rest:
        cut = next((k for k in range(len(rest), 0, -1) if rest[:k] in pieces), 0)
        if not cut:
            return 1
        rest, n = rest[cut:], n + 1
    return n


def test_longest_match_counts_equal_plain_greedy_matching():
    rng = random.Random(1)
    for _ in range(300):
        pieces = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 5))) for _ in range(8)}
        pieces |= {SPACE + p for p in list(pieces)[:4]} | ({SPACE} if rng.random() < 0.5 else set())
        counter = LongestMatchCounter(pieces)
        for _ in range(40):
            word = "".join(rng.choice("abcd" if rng.random() < 0.1 else "abc") for _ in range(rng.randint(1, 12)))
            assert counter.count(word) == greedy(word, pieces), (word, pieces)


def test_count_rows(spark, model_path):
    rows = [(1, None), (2, ""), (3, "the  cat\n"), (None, "the cat"), (3, "the  cat\n")]
    out = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), model_path)
    assert sorted(map(tuple, out.collect()), key=str) == [(1, 0, 0), (2, 0, 0), (3, 2, 2), (3, 2, 2), (None, 2, 2)]
