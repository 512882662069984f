import hashlib
import json
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starling.llm import alignment
from starling.llm.alignment import TokenAligner, alignment_report, group_links, group_members, overlaps
from starling.llm.sentencepieces import read_model
from tests.llm.test_tokenizers import ODD, made_up_texts

MARKS = ["a<|endoftext|>b <|endoftext|>", "</s> <s>", " ", "x" * 5000, "日本語" * 400]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def ranges(ids, texts):
    at = 0
    for i in ids:
        yield i, at, (at := at + len(texts[i]))


class Plain:
    """Alignment straight from the libraries, one pair of byte ranges after the other."""

    def __init__(self, tokenizer, model):
        self.a, self.b = Tokenizer.from_file(tokenizer), sentencepiece.SentencePieceProcessor(model_file=model)
        self.a.encode_special_tokens = True
        with open(tokenizer, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        # The single bytes are the first 256 entries, printable ones first.
        letters = [c for c, _ in sorted(vocabulary.items(), key=lambda e: e[1])[:256]]
        order = [*range(33, 127), *range(161, 173), *range(174, 256)]
        order += [b for b in range(256) if b not in order]
        byte = dict(zip(letters, order))
        self.bytes_a = {i: bytes(byte[c] for c in t) for t, i in vocabulary.items() if set(t) <= set(byte)}
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(len(self.b))]

    def align(self, text):
        a = self.a.encode(" " + (text or ""), add_special_tokens=False).ids
        b = self.b.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(self.bytes_a[i] for i in a) != whole or b"".join(self.bytes_b[i] for i in b) != whole:
            return [], [], [], []
        a, b = list(ranges(a, self.bytes_a)), list(ranges(b, self.bytes_b))
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {f for _, _, f in b})
        groups = [[[str(i) for i, _, e in side if low < e <= high] for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        return a, b, links, groups


def sha(groups):
    return hashlib.sha256(";".join("|".join(map(",".join, g)) for g in groups).encode()).hexdigest() if groups else ""


@pytest.mark.parametrize("at_once", [1 << 20, 7])
def test_alignment_equals_comparing_byte_ranges(paths, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "BYTES_AT_ONCE", at_once)
    plain = Plain(*paths)
    with open(paths[0], encoding="utf-8") as f:
        aligner = TokenAligner(f.read(), read_model(paths[1]))
    texts = ODD + made_up_texts(60) + MARKS[:3]
    for text, (n_a, n_b, n_groups, n_links, groups, pairs, times) in zip(texts, aligner.align(texts)):
        a, b, links, expected = plain.align(text)
        assert (n_a, n_b, n_groups, n_links) == (len(a), len(b), len(expected), len(links)), text
        assert groups == ";".join("|".join(map(",".join, g)) for g in expected)
        assert dict(zip(pairs.tolist(), times.tolist())) == Counter((x << 32) + y for x, y in links)


def test_pairs_that_share_a_group():
    ends_a, ends_b = np.array([2, 3, 6, 7]), np.array([1, 3, 4, 7])
    a, b = group_links(*group_members(ends_a, ends_b))
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2), (2, 3), (3, 2), (3, 3)]
    a, b = overlaps(ends_a, ends_b)
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 1), (2, 2), (2, 3), (3, 3)]


@pytest.mark.parametrize("broadcast", [True, False])
def test_report(spark, paths, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr("starling.operators.lookup.BROADCAST_MAX_ROWS", 0)
    plain = Plain(*paths)
    texts = [*ODD, *MARKS, None, "the cat", "the cat", "the cats sat", *made_up_texts(20)]
    # Ids repeat and are missing; extra columns have the names of output columns.
    rows = [(2**60 + i // 2 if i % 7 else None, t, "x", "y") for i, t in enumerate(texts)]
    found = alignment_report(spark.createDataFrame(rows, "doc_id long, text string, n_a string, row string"), *paths)
    aligned = [plain.align(t) for t in texts]
    counts = Counter(pair for _, _, links, _ in aligned for pair in set(links))
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    expected = [
        (key, len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), sha(groups))
        for (key, *_), (a, b, links, groups) in zip(rows, aligned)
    ]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_no_rows(spark, paths):
    assert alignment_report(spark.createDataFrame([], "doc_id long, text string"), *paths).collect() == []
