import random
import re

import pytest
from pyspark.sql import functions as F

from starling.llm.quality import judge, text_counts


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "a", "a b", "a a a a", "é#|\n\n é#|\né#|", "\x0b\x0c\r\x1c x y"]
    texts += ["".join(rng.choice("abé  \n\t#|<") for _ in range(rng.randint(1, 120))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n long, text string")
    out = text_counts(df).select("n", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    for r in out:
        assert tuple(r)[1:] == counted(texts[r.n]), texts[r.n]


def test_outliers_of_a_group_are_rejected(spark, prose):
    rows = [(i, "en" if i % 2 else None, "s", " ".join(prose(i, 60 + 5 * i))) for i in range(160)]
    rows += [(900 + i, "en", "s", " ".join(w + "#%" for w in prose(i, 200))) for i in range(5)]
    rows += [(950, "en", "s", "a b c " * 60), (951, "en", "s", None), (952, "xx", "s", " ".join(w + "#%" for w in prose(1, 200)))]
    df = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    df = df.withColumns({c: F.lit("x") for c in ("n_words", "cut", "m0")})
    out = judge(df)
    assert (out.columns[:3], out.columns.count("n_words")) == (["doc_id", "cut", "m0"], 1)
    kept = {r.doc_id for r in out.where("kept").collect()}
    assert kept == {*range(160)}
    assert {r.doc_id for r in out.where("base_failed").collect()} == {950, 951}
    assert judge(df.limit(0)).collect() == []


def test_small_groups_are_judged(spark, prose):
    # Made-up junk: every word of each eighth text ends in symbols.
    rows = [(i, f"l{i % 3}", f"s{i % 41}", " ".join(w + "$$$" * (i % 8 == 0) for w in prose(i, 80 + i))) for i in range(240)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    assert {r.doc_id for r in judge(df).where("NOT kept").collect()} == {i for i in range(240) if i % 8 == 0}


@pytest.mark.parametrize("scale", [1, 3])
def test_plan_stays_in_the_jvm(spark, scale, capsys):
    df = spark.range(scale).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"))
    text_counts(df).explain()
    assert "Python" not in capsys.readouterr().out
