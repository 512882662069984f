"""Language identification by piece probabilities summed over all segmentations.

Each language has a probability for every piece of one fixed public
vocabulary. The probability of a word is the sum over all ways to cut it into
pieces, found by a forward pass over its characters, and a text is scored by
its words. The piece probabilities are learned from labelled texts with a few
rounds of expectation maximisation over the same sums.

A text that is NULL or has no letter is ``und`` with score 0, as is every text
if there is nothing to learn from. Languages with equal scores are taken in
alphabetical order. Words of any length are scored whole; only learning reads
those of more than 32 characters in parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.sentencepieces import SPACE, read_model
from starling.llm.tables import saved, small
from starling.llm.token_counts import model_pieces

UNKNOWN = "und"
# Words up to this length are scored many at a time.
LONGEST = 32
# Probability of any single character, so that every text has a segmentation.
ANY_CHARACTER = 1e-7
KEPT_WORDS = 300_000
WORDS_AT_ONCE = 2000
# A task hands on its word counts when it holds this many.
COUNTED_WORDS = 50_000
# Whole texts go back to Spark in parts of this many rows, not with all that came in at once.
ROWS_AT_ONCE = 500


class Segmentations:
    """All segmentations of words into the pieces of a vocabulary."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces = sorted({p.lower() for p in pieces if not any(map(str.isspace, p))})
        self.lengths = np.array([len(p) for p in self.pieces], dtype=np.int64)
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()

    def _matches(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Word, start, end and piece of every match, ordered by end.

        The automaton reads all words in one go; no piece spans a line break.
        Words have at most 32,767 characters.
        """
        found = np.fromiter(chain.from_iterable(self.automaton.iter("\n".join(words))), dtype=np.int64)
        last, piece = found[::2], found[1::2]
        firsts = np.cumsum([0] + [len(w) + 1 for w in words])
        word = np.searchsorted(firsts, last, side="right") - 1
        end = last + 1 - firsts[word]
        order = np.argsort(end.astype(np.int16), kind="stable")
        word, end, piece = word[order], end[order], piece[order]
        return word, end - self.lengths[piece], end, piece

    def _forward(self, words: list[str], matches: tuple, weights: np.ndarray) -> np.ndarray:
        word, start, end, piece = matches
        longest = max(map(len, words))
        sums = np.zeros((longest + 1, len(words), weights.shape[1]))
        sums[0] = 1
        cuts = np.searchsorted(end, np.arange(longest + 2))
        for at in range(1, longest + 1):
            sums[at] = sums[at - 1] * ANY_CHARACTER
            here = slice(cuts[at], cuts[at + 1])
            if cuts[at] < cuts[at + 1]:
                parts = sums[start[here], word[here]] * weights[piece[here]]
                firsts = np.flatnonzero(np.diff(word[here], prepend=-1))
                sums[at, word[here][firsts]] += np.add.reduceat(parts, firsts)
        return sums

    def log_probabilities(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability in each column of ``weights``."""
        sums = self._forward(words, self._matches(words), weights)
        return np.log(sums[[len(w) for w in words], np.arange(len(words))])

    def long_log_probability(self, word: str, weights: np.ndarray) -> np.ndarray:
        """The same for one word of any length.

        Only the sums of the last few characters are kept. They are rescaled at
        each character, so that they neither vanish nor take more memory.
        """
        kept = int(self.lengths.max(initial=1)) + 1
        sums = np.zeros((kept, weights.shape[1]))
        sums[0] = 1
        total = np.zeros(weights.shape[1])
        matches = self.automaton.iter(word) if self.pieces else iter(())
        match = next(matches, None)
        for at in range(1, len(word) + 1):
            here = sums[(at - 1) % kept] * ANY_CHARACTER
            while match and match[0] == at - 1:
                here += sums[(at - self.lengths[match[1]]) % kept] * weights[match[1]]
                match = next(matches, None)
            sums[at % kept] = here
            sums /= here
            total += np.log(here)
        return total

    def expected_counts(self, words: list[str], counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, given one column of weights."""
        word, start, end, piece = matches = self._matches(words)
        forward = self._forward(words, matches, weights)[:, :, 0]
        lengths = np.array([len(w) for w in words])
        backward = np.zeros_like(forward)
        backward[lengths, np.arange(len(words))] = 1
        cuts = np.searchsorted(end, np.arange(len(forward) + 1))
        for at in range(len(forward) - 1, 0, -1):
            backward[at - 1] += backward[at] * ANY_CHARACTER
            here = slice(cuts[at], cuts[at + 1])
            np.add.at(backward, (start[here], word[here]), backward[at, word[here]] * weights[piece[here], 0])
        share = forward[start, word] * weights[piece, 0] * backward[end, word] * (counts / forward[lengths, np.arange(len(words))])[word]
        return np.bincount(piece, share, len(self.pieces))


def _words(text: str) -> list[str]:
    """Words with a leading space mark."""
    return [SPACE + w for w in text.lower().split()]


def _parts(text: str) -> list[str]:
    """Words with a leading space mark, long ones in parts."""
    words = _words(text)
    if max(map(len, words), default=0) > LONGEST:
        words = [w[i : i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]
    return words


def learn(labelled: DataFrame, vocabulary_path: str, rounds: int = 3, most_texts: int = 4000, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Languages and the piece probabilities of each (a column per language).

    About ``most_texts`` texts of each language are used, chosen by a hash of
    the text; this bound is the only limit, and the texts are used whole.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = dict(map(tuple, rows.groupBy("lang").count().collect()))
    languages = sorted(sizes)
    pieces = model_pieces(read_model(vocabulary_path))
    segmentations = Segmentations(pieces)
    weights = np.full((len(segmentations.pieces), max(1, len(languages))), 1 / len(segmentations.pieces))
    if not languages:
        return [], weights
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, most_texts / sizes[k]))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])

    def table(lang: str, words: Counter) -> pd.DataFrame:
        return pd.DataFrame({"lang": lang, "word": list(words), "n": list(words.values())})

    def count_words(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = {lang: Counter() for lang in languages}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words[lang].update(_parts(text))
                if len(words[lang]) > COUNTED_WORDS:
                    yield table(lang, words[lang])
                    words[lang].clear()
        yield from (table(lang, found) for lang, found in words.items() if found)

    words = chosen.mapInPandas(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = saved(words, "language-words")
    for _ in range(rounds):
        current = spark.sparkContext.broadcast(weights)

        def expect(batches: Iterable[pd.DataFrame], current=current) -> Iterator[pd.DataFrame]:
            own = Segmentations(pieces)
            totals = np.zeros_like(current.value)
            for batch in batches:
                for lang, part in batch.groupby("lang"):
                    k = languages.index(lang)
                    totals[:, k] += own.expected_counts(part["word"].tolist(), part["n"].to_numpy(), current.value[:, k : k + 1])
            piece, lang = np.nonzero(totals)
            yield pd.DataFrame({"piece": piece, "lang": lang, "n": totals[piece, lang]})

        expected = words.mapInPandas(expect, "piece int, lang int, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full_like(weights, 0.01)
        counts[expected["piece"], expected["lang"]] += expected["n"]
        weights = counts / counts.sum(axis=0)
    return languages, weights


def identified(batches: Iterable[pd.DataFrame], pieces: list[str], model: tuple[list[str], np.ndarray], text_col: str, lang: str, score: str) -> Iterator[pd.DataFrame]:
    """The batches in small parts, each text with its language and score.

    The rows carry whole texts, so the parts bound what is copied at once.
    """
    languages, weights = model
    segmentations = Segmentations(pieces)
    known: dict[str, int] = {}
    values = np.zeros((0, weights.shape[1]))
    for batch in small(batches, ROWS_AT_ONCE):
        out = []
        texts = [_words(t) if isinstance(t, str) and any(map(str.isalpha, t)) else [] for t in batch[text_col]]
        if len(known) > KEPT_WORDS:
            known, values = {}, values[:0]
        new = list({w for t in texts for w in t if len(w) <= LONGEST and w not in known})
        for i in range(0, len(new), WORDS_AT_ONCE):
            some = new[i : i + WORDS_AT_ONCE]
            known.update(zip(some, range(len(known), len(known) + len(some))))
            values = np.concatenate([values, segmentations.log_probabilities(some, weights)])
        for words in texts:
            if not words or not languages:
                out.append((UNKNOWN, 0.0))
                continue
            total = values[[known[w] for w in words if len(w) <= LONGEST]].sum(axis=0)
            for word in words:
                if len(word) > LONGEST:
                    total += segmentations.long_log_probability(word, weights)
            best = int(total.argmax())
            out.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
        yield batch.assign(**{lang: [o[0] for o in out], score: [o[1] for o in out]})


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], vocabulary_path: str, text_col: str = "text", lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with its language and the probability of that language among those learned."""
    languages, weights = model
    pieces = model_pieces(read_model(vocabulary_path))
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.drop(lang, score)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from identified(batches, pieces, (languages, shared.value), text_col, lang, score)

    schema = docs.select("*", F.lit("").alias(lang), F.lit(0.0).alias(score)).schema
    return docs.mapInPandas(run, schema)


def in_fold(id_col: str, fold: int) -> Column:
    """True for rows whose id's checksum leaves ``fold`` when divided by 5."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == fold, F.lit(False))
