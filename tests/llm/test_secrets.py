import os
import random
import string

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from starling.llm import secrets as secrets_module
from starling.llm.secrets import MASK, _values, candidates, find_secrets, mask_secrets, train

# Made-up credentials and look-alikes for the test; none was ever issued.
KEY = "AKIA" + "Q7W2E9R4T6Y1U8I3"
SCHEMA = "score long, doc_id long, text string, text_key string, _spans string"


def test_assigned_values_of_any_form(spark):
    # Made-up passwords, each in a text of its own.
    forms = {
        "password: correcthorsebattery now": "correcthorsebattery",
        '{"secret": "SommerRegenTag"}': "SommerRegenTag",
        "password=hunter2, then": "hunter2",
        "user:me pwd:abc": "abc",
        "token = 'three plain words'": "three plain words",
        "(api_key=p(ss)w0rdlongenough)": "p(ss)w0rdlongenough",
    }
    rows = [(i, f"see page{i}number1 {t}") for i, t in enumerate([*forms] * 20)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_secrets(df, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    texts = dict(rows)
    assert sorted((r.doc_id, texts[r.doc_id][r.start : r.start + r.length]) for r in found) == list(enumerate([*forms.values()] * 20))
    text = " ".join(forms) + " id77777777 " + " ".join(forms)
    spans = [(at, at + len(v)) for at, v in _values(text)]
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


# Made-up values assigned to telling names, labelled by hand: secrets first, then harmless ones.
SECRETS = [
    "password: kR7!vbq2Lm", "DB_PASSWORD=wintermoonlantern", "secret: 9f8e7d6c5b4a39281706", "token = 'eyJhbGciOi.J9sdkf83.kdfj3'",
    "api_key: Zx81-Qp55-Lk09-Ty77", "pwd=letme1n", 'access_key="b64Rk29vLmPq0sTz"', "passwd: Tr0ub4dor&3", "token: 7c1de5b0a9f24e6688d3",
    "private_key = MIIEvQIBADANBgkqhkiG", "secret=opensesamegate77", "password: bluefroggarden",
]
HARMLESS = [
    "The secret: **patience**", "Your token: **required** field", "password: **string**", "api_key = **None**", "secret: **see** page 12",
    "The secret: patience and time", "password: required", "token: string", "api_key = None", "secret: see the notes", "password: <password>",
    "token=$TOKEN", "Password: your_password", "secret: practice", "token: optional", "password = xxxx", "The secret: listening", "pwd: none",
]


def test_ordinary_words_after_telling_names_are_no_secrets(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # The corpus to learn from assigns nothing but made-up secrets, so only decoys show it harmless values.
    rng = random.Random(5)
    words = "river stone paper cloud tiger apple music silver window forest candle rocket".split()
    signs = ["{}: {}", "{}={}", "{} = '{}'", '{}="{}"']
    forms = [
        lambda: "".join(rng.sample(words, 3)),
        lambda: rng.choice(words) + str(rng.randint(1, 9999)),
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.randint(16, 40))),
        lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(10, 32))),
        lambda: "".join(rng.choices(string.ascii_letters + string.digits + "!&#?-.", k=rng.randint(7, 16))),
    ]
    names = ["password", "token", "secret", "api_key", "pwd"]
    texts = [(i, f"see page{i}number1 and " + rng.choice(signs).format(rng.choice(names), rng.choice(forms)()) + " there") for i in range(2000)]
    learned = candidates(spark.createDataFrame(texts, "doc_id long, text string"), path)
    asked = spark.createDataFrame([*enumerate(SECRETS + HARMLESS)], "doc_id long, text string")
    found = {r.doc_id for r in find_secrets(asked, path, learned).collect()}
    right = len([i for i in found if i < len(SECRETS)])
    missed = [t for i, t in enumerate(SECRETS) if i not in found]
    wrong = [HARMLESS[i - len(SECRETS)] for i in found if i >= len(SECRETS)]
    assert right >= 0.9 * len(SECRETS) and right >= 0.9 * len(found), (missed, wrong)
    # The same texts, learned from as they stand.
    found = {r.doc_id for r in find_secrets(asked, path).collect()}
    assert found == set(range(len(SECRETS)))


def test_rare_secrets_are_learned_from(spark, monkeypatch):
    monkeypatch.setattr(secrets_module, "MOST_LABELLED", 400)
    # Ten findings are plainly secrets; a hundred look like the many that are none.
    plain, alike = F.col("id") % 10_000 == 7, F.col("id") % 1000 == 8
    features = F.array(plain.cast("double"), F.pmod(F.xxhash64("id"), F.lit(7)).cast("double"))
    rows = spark.range(100_000).select("id", (plain | alike).cast("double").alias("label"), features.alias("features"))
    model = train(rows)
    asked = spark.createDataFrame([([k, 3.0],) for k in (0.0, 1.0)], "features array<double>")
    scored = model.transform(asked.withColumn("vector", array_to_vector("features")))
    none, secret = (r[0] for r in scored.select(vector_to_array("probability")[1]).collect())
    assert none < 0.05 and secret > 0.5


def test_secrets_are_found_and_masked(spark):
    rows = [(i, f"the house is here {KEY[:-1]}{i % 9} and there password=f3a9{i:04}bc7e1d22, so\nmail ab{i}.42@mail{i % 7}.example.com or 10.20.{i}.40 +1 (555) 555-{i:04}") for i in range(120)]
    rows += [(500, None), (501, ""), (None, f"x {KEY}"), (7, rows[7][1])]
    df = spark.createDataFrame([(0, *r, "x", "y") for r in rows], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    secrets = find_secrets(df, path)
    texts = dict(rows)
    found = {(r.doc_id, texts[r.doc_id][r.start : r.start + r.length]) for r in secrets.collect()}
    expected = {(i, s) for i in range(120) for s in (f"{KEY[:-1]}{i % 9}", f"f3a9{i:04}bc7e1d22")} | {(None, KEY)}
    assert found == expected
    masked = mask_secrets(df, secrets)
    assert masked.columns == df.columns and masked.count() == len(rows)
    out = {r.doc_id: r.text for r in masked.collect()}
    assert out[3] == texts[3].replace(f"{KEY[:-1]}3", MASK).replace("f3a90003bc7e1d22", MASK)
    assert (out[500], out[501], out[None]) == (None, "", f"x {MASK}")
    none = df.limit(0)
    assert mask_secrets(none, find_secrets(none, path)).collect() == []
