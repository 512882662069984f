import random
import re
import tracemalloc

import pytest

from starling.llm import near_duplicates as operator
from starling.llm.near_duplicates import near_duplicates
from starling.llm.words import as_bytes, hash_words, shingle_sets

SCHEMA = "lang string, doc_id long, size int, text string"


def words_of(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


def shingles_of(text):
    w = words_of(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def brute_force(rows):
    sets = [shingles_of(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    out = []
    for i, (_, _t) in enumerate(rows):
        ids = [rows[k][0] for k in range(len(rows)) if group[k] == group[i] and rows[k][0] is not None]
        out.append((rows[i][0], len(sets[i]), min(ids, default=None)))
    return sorted(out, key=str)


def edited(rng, words, share):
    return [rng.choice(words) + "x" if rng.random() < share else w for w in words]


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_brute_force(spark, prose, seed):
    rng = random.Random(seed)
    rows, i = [], 100
    passage = prose(9, 60)
    for g in range(12):
        base = prose(g, rng.choice([6, 30, 120, 400]))
        for _ in range(rng.randint(1, 14)):
            w = edited(rng, base, rng.choice([0, 0, 0.01, 0.03, 0.05, 0.08]))
            w = w[: len(w) - rng.randint(0, len(w) // 4)] + (passage if rng.random() < 0.3 else [])
            rows.append((i, " ".join(w)))
            i += 1
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one  TWO"), (6, "two one"), (7, "Été a"), (8, "été a"), (None, "one two")]
    rng.shuffle(rows)
    df = spark.createDataFrame([("en", d, 0, t) for d, t in rows], SCHEMA).repartition(5)
    found = sorted((tuple(r)[:3] for r in near_duplicates(df).collect()), key=str)
    assert found == brute_force(rows)


def test_a_passage_shared_with_many_near_copies_makes_few_pairs(spark, prose, monkeypatch):
    rng = random.Random(5)
    passage, base = prose(1, 40), prose(2, 110)
    copies = [edited(rng, passage + base, 0.02) for _ in range(60)]
    others = [passage + prose(10 + i, 110) for i in range(60)]
    rows = [(i, " ".join(w)) for i, w in enumerate(copies + others)]
    compared, pairs = [], operator._possible_pairs

    def counted(*args, **kwargs):
        found = pairs(*args, **kwargs)
        compared.append(found.count())
        return found

    monkeypatch.setattr(operator, "_possible_pairs", counted)
    df = spark.createDataFrame([("en", d, 0, t) for d, t in rows], SCHEMA).repartition(3)
    assert sorted((tuple(r)[:3] for r in near_duplicates(df).collect()), key=str) == brute_force(rows)
    # Each of the others would meet each copy in every shingle of the passage that they share.
    assert sum(compared) < len(copies) * len(others)


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_text_is_hashed_in_blocks_like_short_ones(prose):
    long = " ".join(prose(3, 700_000))
    (whole,) = shingle_sets(as_bytes([long]))
    assert len(whole) == len(shingles_of(long))
    part = long[: 1 << 20].rsplit(" ", 1)[0]
    (some,) = shingle_sets(as_bytes([part.upper()]))
    assert set(some.tolist()) <= set(whole.tolist())


def test_hashing_many_texts_takes_little_memory():
    texts = [b"some words of a text " * 100] * 2000
    hash_words(texts[:1])
    tracemalloc.start()
    try:
        hashes, _ = hash_words(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2 * hashes.nbytes + 25_000_000
