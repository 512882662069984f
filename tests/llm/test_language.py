import itertools
import os

import numpy as np
import pandas as pd
import pytest

from starling.llm.language import ANY_CHARACTER, ROWS_AT_ONCE, Segmentations, identified, identify, learn


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_sums_equal_enumerated_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba"]
    own = Segmentations(pieces)
    weights = np.random.default_rng(1).random((5, 2))
    price = dict(zip(own.pieces, weights))

    def every(word):
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            at = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(word)]
            yield [word[i:j] for i, j in zip(at, at[1:])]

    for word in ["a", "ab", "abab", "bxaba", "xx"]:
        total = sum(np.prod([price.get(p, np.zeros(2)) + (ANY_CHARACTER if len(p) == 1 else 0) for p in cut], axis=0) for cut in every(word))
        assert np.allclose(np.exp(own.log_probabilities([word], weights)[0]), total)
    got = own.expected_counts(["abab", "b"], np.array([2, 3]), weights[:, :1])
    expected = np.zeros(5)
    for word, n in (("abab", 2), ("b", 3)):
        cuts = [(c, np.prod([price.get(p, np.zeros(1))[0] for p in c])) for c in every(word)]
        for cut, p in cuts:
            for piece in cut:
                if piece in price:
                    expected[own.pieces.index(piece)] += n * p / sum(q for _, q in cuts)
    assert np.allclose(got, expected, rtol=1e-4)


def test_whole_texts_go_out_in_small_parts():
    rows = pd.DataFrame({"id": range(2 * ROWS_AT_ONCE + 1), "text": "ab ba"})
    parts = list(identified([rows], ["a", "b", "ab"], (["x", "y"], np.full((3, 2), 0.3)), "text", "lang", "score"))
    assert max(map(len, parts)) == ROWS_AT_ONCE
    assert pd.concat(parts)["id"].tolist() == rows["id"].tolist()
    assert set(parts[-1]["lang"]) == {"x"} and np.allclose(parts[-1]["score"], 0.5)


def test_a_long_word_scores_as_one_sum():
    rng = np.random.default_rng(2)
    own = Segmentations(["a", "b", "ab", "ba", "aba", "abbab"])
    weights = rng.random((6, 3))
    for length in (1, 33, 200):
        word = "".join(rng.choice(list("ab"), length))
        assert np.allclose(own.long_log_probability(word, weights), own.log_probabilities([word], weights)[0])
    # Here an unscaled sum would vanish.
    assert np.allclose(own.long_log_probability("x" * 5000, weights), 5000 * np.log(ANY_CHARACTER))


def test_held_out_accuracy(spark, sf01, vocabulary):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    train, test = docs.where("doc_id % 3 <> 0"), docs.where("doc_id % 3 = 0")
    found = identify(test, learn(train, vocabulary), vocabulary).collect()
    known = [r for r in found if r.lang_pred != "und" and r.lang]
    assert len(known) > 0.8 * len(found)
    assert np.mean([r.lang == r.lang_pred for r in known]) > 0.95
    assert all(0 <= r.score <= 1.0000001 for r in found)


def test_odd_rows(spark, vocabulary):
    rows = [(1, "en", "the house is here " * 9), (2, "de", "das haus ist hier " * 9), (3, None, None), (4, "en", None), (5, None, ""), (6, None, "12 ... 3"), (7, "x", "ß" * 300)]
    df = spark.createDataFrame(rows, "score long, lang string, text string")
    model = learn(df.where("score < 3"), vocabulary)
    found = {r.text: r.lang_pred for r in identify(df, model, vocabulary).collect()}
    assert (found[None], found[""], found["12 ... 3"]) == ("und",) * 3
    assert (found[rows[0][2]], found[rows[1][2]]) == ("en", "de") and found["ß" * 300] in ("en", "de")
    assert {r.lang_pred for r in identify(df, learn(df.limit(0), vocabulary), vocabulary).collect()} == {"und"}
