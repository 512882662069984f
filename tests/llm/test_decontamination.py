import random

import numpy as np

from starling.llm.decontamination import common_subsequence, find_leaks, stretch_sums


def test_common_subsequence_equals_dynamic_programme():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(0, 40))] for _ in "ab")
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert common_subsequence(a, b) == best[-1][-1]


def test_stretches_of_any_length_are_summed():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 100, (50, 3)).astype(np.float32)
    for lengths in ([1], [3, 1, 16], [17, 2, 1000, 1, 300]):
        index = rng.integers(0, 50, sum(lengths))
        firsts = np.cumsum(lengths) - lengths
        assert (stretch_sums(rows, index, firsts) == np.add.reduceat(rows[index], firsts)).all()
    assert stretch_sums(rows, np.zeros(0, dtype=int), np.zeros(0, dtype=int)).shape == (0, 3)


def test_a_text_copied_to_a_third_of_all_documents(spark, prose):
    items = [(i, prose(50 + i, 40, 3000)) for i in range(3)]
    docs = []
    for d in range(300):
        words = prose(1000 + d, 150 if d % 3 == 0 else 390, 3000)
        docs.append((d, " ".join(words[:70] + items[0][1] * (d % 3 == 0) + items[1][1] * (d == 100) + words[70:])))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    found = {(r.doc_id, x.item_id) for r in find_leaks(df, bench).collect() for x in r.leaks}
    assert found == {(d, 0) for d in range(0, 300, 3)} | {(100, 1)}
    in_parts = find_leaks(df, bench, part_bytes=200)
    assert {(r.doc_id, x.item_id) for r in in_parts.collect() for x in r.leaks} == found


def test_exact_and_reworded_leaks(spark, prose):
    rng = random.Random(3)
    items = [(i, prose(77, 3000, 3000)[i * 50 : i * 50 + rng.randint(14, 50)]) for i in range(30)]
    items.append((90, prose(78, 200, 3000)))
    docs, expected = [], {}
    for d in range(300):
        words = prose(1000 + d, rng.randint(0, 300), 3000) + prose(77, rng.randint(50, 90), 3000)[49:]
        if d % 5 == 0:
            item, text = items[d // 5 % len(items)]
            text = [w if d % 10 or rng.random() > 0.12 else "other" for w in text]
            at = rng.randint(0, len(words))
            words = words[:at] + text + words[at:]
            expected[d] = item
        docs.append(("-", d, " ".join(words).upper() if d % 3 else "\n".join(words)))
    docs += [("-", 900, None), ("-", 901, ""), ("-", None, "word")]
    df = spark.createDataFrame(docs, "leaks string, doc_id long, text string")
    bench = spark.createDataFrame([("x", i, " ".join(t)) for i, t in items] + [("x", 95, None), ("x", 96, " "), ("x", None, "a b")], "doc_id string, item_id long, text string")
    found = {r.doc_id: {x.item_id for x in r.leaks} for r in find_leaks(df, bench).collect()}
    assert len(found) == len(docs)
    missed = {d: (i, len(dict(items)[i])) for d, i in expected.items() if i not in found[d]}
    assert not missed
    clean = [d for d in found if d not in expected and found[d] - {0, 1}]
    assert not clean
    assert find_leaks(df.limit(0), bench).collect() == []
    assert all(not r.leaks for r in find_leaks(df, bench.limit(0)).collect())
