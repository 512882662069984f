"""Finds benchmark texts in a corpus, also reworded ones, by latent semantic retrieval.

Terms are the words of the benchmark, weighted by how rare they are in the
corpus. Everyday words are left out, but every stretch of a benchmark text keeps
the rarer half of its words, so a text stays findable however often it was copied. A randomised singular value decomposition over all passages of the
corpus gives a latent space; overlapping passages whose direction there is
close to a benchmark text are candidates. A candidate counts as a leak if the
longest common subsequence with the text holds most of its words and if half of
the text's telling words, which carry its answer, are there: filler words in
the right order are no leak.

NULL and empty texts hold no leak, and a benchmark text without words matches
nothing. Benchmark rows that repeat an item are reported once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.tables import SLOTS, saved, slot_counts, task_sums
from starling.llm.words import as_bytes, hash_words

# Passages are three blocks long and start at every block.
BLOCK_WORDS = 16
BLOCKS = 3
DIMENSIONS = 192
LEAST_COSINE = 0.33
LEAST_SHARE = 0.6
ANSWER_SHARE = 0.5
# Words more frequent than this are terms only where a text has too few others.
COMMON = 1 / 1000
# A larger benchmark is searched for in parts of about this size.
PART_BYTES = 4 << 20
# Products of passages and benchmark texts that are held at once.
MOST_PRODUCTS = 1 << 23
# Stretches of rows longer than this are summed in parts.
LONG_STRETCH = 16


def _slots(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(SLOTS - 1)).astype(np.int64)


def _stretches(words: np.ndarray) -> Iterator[np.ndarray]:
    """Overlapping parts of a benchmark text, as long as a passage."""
    size = BLOCK_WORDS * BLOCKS
    for at in range(0, max(1, len(words) - size // 2), size // 2):
        yield words[at : at + size]


class _Terms:
    """Benchmark terms by hash slot, with weights from the corpus's counts."""

    def __init__(self, counts: np.ndarray, items: list[np.ndarray]):
        total = max(1, int(counts.sum()))
        slots = np.unique(_slots(np.concatenate([np.zeros(0, dtype=np.uint64), *items])))
        rarer = [np.zeros(0, dtype=np.int64)]
        for stretch in (np.unique(_slots(s)) for words in items for s in _stretches(words)):
            rarer.append(stretch[np.argsort(counts[stretch], kind="stable")[: -(-len(stretch) // 2)]])
        slots = np.union1d(slots[counts[slots] <= max(COMMON * total, 20)], np.concatenate(rarer))
        self.of_slot = np.full(SLOTS, -1, dtype=np.int32)
        self.of_slot[slots] = np.arange(len(slots))
        self.weights = np.log(total / (1.0 + counts[slots])).astype(np.float32)

    def blocks(self, words: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, ...]:
        """Term and block of each word that is a term, and where each block starts."""
        term = self.of_slot[_slots(words)]
        at = np.flatnonzero(term >= 0)
        term, block = term[at], block[at]
        return term, block, np.flatnonzero(np.diff(block, prepend=-1))


def _blocks(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block of each word, and the first block of each text (and the end)."""
    firsts = np.concatenate([[0], np.cumsum(-(-counts // BLOCK_WORDS))])
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(firsts[:-1], counts) + place // BLOCK_WORDS, firsts


def _groups(texts: pd.Series, size: int = 200) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for at in range(0, len(texts), size):
        yield hash_words(as_bytes(texts.iloc[at : at + size]))


def stretch_sums(rows: np.ndarray, index: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The sum of ``rows[index]`` over each stretch of ``index``; ``firsts`` says where they start.

    One row of every stretch is added at a time. For many short stretches of wide
    rows that takes a fraction of the time of ``np.add.reduceat``.
    """
    lengths = np.diff(firsts, append=len(index))
    parts = -(-lengths // LONG_STRETCH)
    if parts.max(initial=1) > 1:
        first_parts = np.cumsum(parts) - parts
        place = np.arange(parts.sum()) - np.repeat(first_parts, parts)
        sums = stretch_sums(rows, index, np.repeat(firsts, parts) + place * LONG_STRETCH)
        return stretch_sums(sums, np.arange(len(sums)), first_parts)
    order = np.argsort(-lengths, kind="stable")
    firsts = firsts[order]
    sums = rows[index[firsts]]
    for k in range(1, lengths.max(initial=1)):
        longer = np.count_nonzero(lengths > k)
        sums[:longer] += rows[index[firsts[:longer] + k]]
    out = np.empty_like(sums)
    out[order] = sums
    return out


def _latent_space(texts: DataFrame, terms, items: list[np.ndarray], seed: int = 7) -> np.ndarray:
    """Term directions: one pass of randomised subspace iteration over all passages.

    The benchmark texts count as passages too, with as much weight in sum as
    the corpus, so that a text the corpus hardly holds has its place.
    """
    n = len(terms.value.weights)
    start = np.random.default_rng(seed).standard_normal((n, min(DIMENSIONS, n))).astype(np.float32)
    if n == 0:
        return start

    def project(batches: Iterable[pd.DataFrame]) -> np.ndarray:
        known = terms.value
        weighted = start * known.weights[:, None]
        out = np.zeros(start.shape, dtype=np.float64)
        for batch in batches:
            for words, counts in _groups(batch["text"]):
                term, block, firsts = known.blocks(words, _blocks(counts)[0])
                if not len(term):
                    continue
                passages = stretch_sums(weighted, term, firsts)
                own = np.repeat(np.arange(len(firsts)), np.diff([*firsts, len(term)]))
                order = np.argsort(term, kind="stable")
                cuts = np.flatnonzero(np.diff(term[order], prepend=-1))
                out[term[order][cuts]] += stretch_sums(passages, own[order], cuts)
        return out * known.weights[:, None]

    image = task_sums(texts, project, start.size).reshape(start.shape)
    texts_image = np.zeros(start.shape)
    for words in items:
        term = terms.value.of_slot[_slots(words)]
        term, times = np.unique(term[term >= 0], return_counts=True)
        weights = (terms.value.weights[term] * times)[:, None]
        texts_image[term] += weights * (start[term] * weights).sum(axis=0)
    image = image / max(np.linalg.norm(image), 1e-9) + texts_image / max(np.linalg.norm(texts_image), 1e-9)
    basis, _ = np.linalg.qr(image)
    return basis.astype(np.float32)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a bit per element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    rows = full
    for x in b:
        hit = rows & places.get(x, 0)
        rows = (rows + hit | rows - hit) & full
    return len(a) - rows.bit_count()


class _Matcher:
    def __init__(self, terms: _Terms, basis: np.ndarray, items: list[tuple[int, np.ndarray]]):
        self.terms, self.items = terms, items
        self.directions = basis * terms.weights[:, None]
        queries, owner = [], []
        for i, (_, words) in enumerate(items):
            for stretch in _stretches(words):
                term = terms.of_slot[_slots(stretch)]
                queries.append(self.directions[term[term >= 0]].sum(axis=0))
                owner.append(i)
        self.owner = np.array(owner, dtype=np.int64)
        queries = np.array(queries, dtype=np.float32).reshape(len(queries), basis.shape[1])
        self.queries = queries / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
        self.answers = []
        for _, words in items:
            telling = words[terms.of_slot[_slots(words)] >= 0]
            self.answers.append(set((telling if len(telling) else words).tolist()))

    def _candidates(self, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, first word of the passage in the group, and item."""
        block, firsts = _blocks(counts)
        term, block, starts = self.terms.blocks(words, block)
        if not len(term):
            return
        ends = firsts[np.searchsorted(firsts, np.arange(firsts[-1]), side="right")]
        single = np.zeros((firsts[-1] + BLOCKS, self.directions.shape[1]), dtype=np.float32)
        single[block[starts]] = stretch_sums(self.directions, term, starts)
        passages = single[: firsts[-1]].copy()
        for k in range(1, BLOCKS):
            same = np.arange(firsts[-1]) + k < ends
            passages[same] += single[k : k + firsts[-1]][same]
        norms = np.linalg.norm(passages, axis=1)
        full = np.flatnonzero(norms > 0)
        step = max(1, MOST_PRODUCTS // max(1, len(self.queries)))
        for at in range(0, len(full), step):
            some = full[at : at + step]
            near, query = np.nonzero(passages[some] @ self.queries.T >= LEAST_COSINE * norms[some, None])
            text = np.searchsorted(firsts, some[near], side="right") - 1
            first = (np.cumsum(counts) - counts)[text] + (some[near] - firsts[text]) * BLOCK_WORDS
            yield from zip(text.tolist(), first.tolist(), self.owner[query].tolist())

    def leaks(self, words: np.ndarray, counts: np.ndarray) -> list[dict[int, float]]:
        """The items found in each text, with the share of their words."""
        found: list[dict[int, float]] = [{} for _ in counts]
        ends = np.cumsum(counts)
        starts, ends, listed = (ends - counts).tolist(), ends.tolist(), words.tolist()
        for text, first, item in self._candidates(words, counts):
            item_id, own = self.items[item]
            if found[text].get(item_id, 0) == 1:
                continue
            region = listed[max(first - len(own), starts[text]) : min(first + BLOCK_WORDS * BLOCKS + len(own), ends[text])]
            answer = self.answers[item]
            if len(answer.intersection(region)) < ANSWER_SHARE * len(answer):
                continue
            share = common_subsequence(own.tolist(), region) / len(own)
            if share >= LEAST_SHARE:
                found[text][item_id] = max(share, found[text].get(item_id, 0))
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` plus ``leaks``: the benchmark items in each text and the share of their words found.

    The benchmark goes to every task. One of more than ``part_bytes`` is
    searched for in parts, each with a latent space of its own, so that the
    memory needed does not grow with it.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("item is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    texts = docs.select(F.col(text_col).alias("text"))
    corpus = slot_counts(texts, lambda batch: np.concatenate([np.zeros(0, dtype=np.uint64), *(w for w, _ in _groups(batch["text"]))]))
    none = F.array().cast("array<struct<item_id:long,share:double>>")
    docs = docs.drop("leaks").withColumn("leaks", none)
    for part in range(parts):
        # A part's results are written before the next one, so that only one is in memory.
        docs = saved(docs, "leaks") if part else docs
        some = items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part) if parts > 1 else items
        docs = _add_leaks(docs, texts, sorted(map(tuple, some.collect())), corpus, text_col)
    return docs


def _add_leaks(docs: DataFrame, texts: DataFrame, rows: list[tuple[int, str]], corpus: np.ndarray, text_col: str) -> DataFrame:
    """``docs`` with the leaks of these benchmark texts added to those it has."""
    context = docs.sparkSession.sparkContext
    words, counts = hash_words(as_bytes(t for _, t in rows))
    own = [(i, w) for (i, _), w in zip(rows, np.split(words, np.cumsum(counts)[:-1]) if rows else []) if len(w)]
    terms = context.broadcast(_Terms(corpus, [w for _, w in own]))
    model = context.broadcast((_latent_space(texts, terms, [w for _, w in own]), own))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = _Matcher(terms.value, *model.value)
        for batch in batches:
            found = [leaks for words, counts in _groups(batch[text_col]) for leaks in matcher.leaks(words, counts)]
            added = [[{"item_id": i, "share": s} for i, s in f.items()] for f in found]
            batch["leaks"] = [sorted([*old, *new], key=lambda leak: leak["item_id"]) for old, new in zip(batch["leaks"], added)]
            yield batch

    return docs.mapInPandas(run, docs.schema)
