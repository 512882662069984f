"""Secrets in texts: candidates by shape, false positives removed by a random forest.

Every word with a digit or an assignment that is long enough is a candidate, and
so is whatever is assigned to a name that announces a secret.
A random forest then decides by its length, its character transitions, how
much of it dictionary words cover, whether it is a path or an address, and
the words before it. The forest learns from labelled findings: a reviewed
table if there is one, else the candidates of the corpus itself. Of those, values in
the format of a known issuer count as secrets, and so do assigned values other than
ordinary words. Each secret is also shown to the forest with an
ordinary word in its place, so that the words around a value alone confirm nothing.
Placeholders such as ``$TOKEN`` or ``null`` are no candidates.

NULL and empty texts have no findings. Equal texts have equal findings.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.sentencepieces import SPACE, read_model
from starling.llm.tables import saved
from starling.llm.token_counts import model_pieces

LEAST_LENGTH = 8
MOST_LABELLED = 100_000
NEIGHBOURS = 8
# Characters before a value that tell what it is.
BEFORE = 40
MASK = "[secret removed]"

# Names before "=" or ":" that announce a secret, and formats of issued keys.
_NAMES = r"(?:password|passwd|pwd|secret|token|api_?key|access_?key|private_?key)"
_ISSUED = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|sk_live_[0-9A-Za-z]{16,}|xox[abprs]-[0-9A-Za-z-]{10,}|AIza[0-9A-Za-z_-]{35}")
_ASSIGNED = re.compile(_NAMES + r"[\"']?\s*[=:]\s*[\"']?$", re.IGNORECASE)
_HINT = re.compile(r"[0-9=]")
_VALUE = re.compile(r"[^\s\"'`=,;()<>\[\]{}]+")
_SIGN = re.compile(r"[=:]\s*")
# A value in quotes ends with them, any other at a space or separator.
_GIVEN = re.compile(r"\"(?P<double>[^\"\n]+)\"|'(?P<single>[^'\n]+)'|[\"']?(?P<bare>[^\s\"'`,;&=:][^\s\"'`,;&]*)")
# What stands where a secret is left out, such as $TOKEN, {{key}}, <secret>, your-password, xxxx or null.
_PLACEHOLDER = re.compile(r"\$[A-Z_]+|[$%]?\{+[^}]*\}*|<[^>]*>?|(?i:your[-_].*|x+|none|null|true|false|string)|[\W_]*|\d{1,3}")
_EMPHASIS = "*_"
_ENDING = 3
_KINDS = str.maketrans({**{c: "9" for c in "0123456789"}, **{chr(c): "a" for c in range(97, 123)}, **{chr(c): "A" for c in range(65, 91)}})


def _words(text: str) -> Iterator[tuple[int, str]]:
    """Start and text of each value in a word with a digit or an equals sign."""
    end = 0
    while hint := _HINT.search(text, end):
        start = max(text.rfind(" ", end, hint.start()), text.rfind("\n", end, hint.start())) + 1 or end
        stops = [i for i in (text.find(" ", hint.end()), text.find("\n", hint.end())) if i >= 0]
        end = min(stops, default=len(text))
        for value in _VALUE.finditer(text, start, end):
            core = value[0].rstrip(".:!?")
            if len(core) >= LEAST_LENGTH:
                yield value.start(), core


def _assigned(text: str) -> Iterator[tuple[int, str]]:
    """Start and text of each value assigned to a name that announces a secret."""
    end = 0
    while sign := _SIGN.search(text, end):
        end = sign.end()
        if _ASSIGNED.search(text[max(0, end - BEFORE) : end]) and (given := _GIVEN.match(text, end)):
            start, value = given.start(given.lastgroup), given[given.lastgroup]
            if given.lastgroup == "bare":
                value = value.rstrip(".:!?)]}>") or value
            yield start, value
            end = start + len(value)


def _values(text: str) -> Iterator[tuple[int, str]]:
    """All candidates of a text in order; none overlaps an assigned value."""
    assigned = _assigned(text)
    start, value = next(assigned, (len(text), ""))
    for at, word in _words(text):
        while start + len(value) <= at and value:
            yield start, value
            start, value = next(assigned, (len(text), ""))
        if at + len(word) <= start:
            yield at, word
    while value:
        yield start, value
        start, value = next(assigned, (len(text), ""))


def _is_ordinary(value: str, dictionary: set[str]) -> bool:
    """Whether a value is one dictionary word, up to a short ending."""
    word = value.strip(string.punctuation).lower()
    endings = range(1, _ENDING + 1) if word.isalpha() else ()
    return word in dictionary or any(word[:-n] in dictionary for n in endings if len(word) - n > _ENDING)


def _features(value: str, before: str, dictionary: set[str]) -> list[float]:
    kinds = value.translate(_KINDS)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    covered = at = 0
    low = value.strip(string.punctuation).lower()
    if low in dictionary:
        covered = at = len(low)
    while at < len(low):
        size = next((n for n in range(12, 3, -1) if low[at : at + n] in dictionary), 0)
        covered, at = covered + size, at + (size or 1)
    near = [0.0] * NEIGHBOURS
    for word in re.findall(r"[a-z_]{3,}", before.lower())[-2:]:
        near[sum(map(ord, word)) % NEIGHBOURS] = 1.0
    sign = re.search(r"[=:](\s*)[\"']?$", before)
    assigned = 0.0 if sign is None else 1.0 if sign[1] else 2.0
    path = float(value.count("/") + value.count("@") + (value.count(".") > 1))
    n = len(value)
    return [float(n), kinds.count("9") / n, kinds.count("A") / n, kinds.count("a") / n, changes / n, covered / n, path, assigned, *near]


def candidates(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_key, start, length, features, label, decoy) of every candidate.

    ``text_key`` is a hash of the whole text; ``start`` counts characters from 0.
    ``decoy`` has the features of an ordinary word in the place of a secret in prose.
    """
    words = {p[1:] for p in model_pieces(read_model(vocabulary_path)) if p.startswith(SPACE)}
    words = sorted(w for w in words if 2 <= len(w) <= 12 and w.isalpha())
    shared = docs.sparkSession.sparkContext.broadcast((words, {w.lower() for w in words}))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, known = shared.value
        for batch in batches:
            rows = []
            for own, key, text in zip(batch["id"], batch["text_key"], batch["text"]):
                for start, value in _values(text) if isinstance(text, str) else ():
                    shown = value.strip(_EMPHASIS)
                    if _PLACEHOLDER.fullmatch(shown):
                        continue
                    before = text[max(0, start - BEFORE) : start]
                    # In prose a space precedes the value. Right after the sign, as in a file of
                    # settings, a word may well be a weak password.
                    in_prose = before[-1:].isspace()
                    assigned = _ASSIGNED.search(before) and not (in_prose and _is_ordinary(shown, known))
                    label = bool(_ISSUED.fullmatch(value) or assigned)
                    word = words[zlib.crc32(f"{start} {value}".encode("utf-8", "replace")) % len(words)]
                    decoy = _features(word, before, known) if label and in_prose else None
                    rows.append((own, key, start, len(value), _features(shown, before, known), float(label), decoy))
            out = pd.DataFrame(rows, columns=["id", "text_key", "start", "length", "features", "label", "decoy"])
            yield out.astype({"id": "Int64"}) if batch["id"].dtype.kind in "if" else out

    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, text_key long, start int, length int, features array<double>, label double, decoy array<double>"
    return source.mapInPandas(run, schema)


def train(labelled: DataFrame, trees: int = 20, depth: int = 6, seed: int = 1) -> RandomForestClassificationModel | None:
    """A forest from labelled findings (features, label); None unless both labels occur.

    Of each label up to about half of ``MOST_LABELLED`` findings are drawn by
    hash, so rare ones are all learned from. Each drawn finding weighs as many as
    it stands for, which keeps the forest's probabilities those of all findings.
    A drawn secret's ``decoy``, where there is one, is learned as no secret.
    """
    sizes = dict(map(tuple, labelled.groupBy("label").count().collect()))
    if len(sizes) < 2:
        return None
    shares = {label: min(1.0, MOST_LABELLED / 2 / n) for label, n in sizes.items()}
    share = F.when(F.col("label") == 1, shares[1.0]).otherwise(shares[0.0])
    # Hashing all columns keeps equal findings of different texts apart.
    drawn = labelled.where(F.pmod(F.xxhash64(*labelled.columns), F.lit(2**40)) < 2**40 * share).withColumn("weight", 1 / share)
    if "decoy" in labelled.columns:
        decoys = drawn.where("decoy IS NOT NULL").withColumns({"features": F.col("decoy"), "label": F.lit(0.0)})
        drawn = drawn.unionByName(decoys)
    forest = RandomForestClassifier(featuresCol="vector", weightCol="weight", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird")
    return forest.fit(drawn.select("label", "weight", array_to_vector("features").alias("vector")))


def find_secrets(docs: DataFrame, vocabulary_path: str, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_key, start, length, score) of each secret the forest confirms."""
    found = saved(candidates(docs, vocabulary_path, id_col, text_col), "secret-candidates")
    model = train(found if labelled is None else labelled)
    if model is None:
        scored = found.withColumn("score", F.col("label"))
    else:
        scored = model.transform(found.withColumn("vector", array_to_vector("features")))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.where("score > 0.5").select(F.col("id").alias(id_col), "text_key", "start", "length", "score")


def mask_secrets(docs: DataFrame, secrets: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each found secret replaced by ``MASK``; no row is lost."""
    # Names that no column of ``docs`` is likely to have.
    key, found, own = "text of these secrets", "secrets of this text", "key of this text"
    spans = secrets.groupBy(F.col("text_key").alias(key)).agg(F.reverse(F.sort_array(F.collect_set(F.struct("start", "length")))).alias(found))

    def cut(text, span):
        return F.concat(F.substring(text, F.lit(1), span.start), F.lit(MASK), F.substring(text, span.start + span.length + 1, F.length(text)))

    masked = F.aggregate(F.coalesce(found, F.array()), F.col(text_col), cut)
    joined = docs.withColumn(own, F.xxhash64(text_col)).join(spans, F.col(own) == F.col(key), "left")
    return joined.withColumn(text_col, masked).select(*docs.columns)
