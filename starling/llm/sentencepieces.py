"""Encoding texts to the ids of a SentencePiece BPE model, and back.

The encoder does not replay merges over the text. For each prefix of a word
it stores the one token that ends the prefix's encoding: an automaton lists
the vocabulary's tokens that end there, and the right one is the token that
is compatible with the token stored where it begins. Two tokens are
compatible if merging their joined text gives back just these two. The ids are
then read backwards from the end of the word.

NULL and empty texts have no ids and decode to an empty text. Repeated rows
are encoded each. A column named as an output column is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.memo import Memo

SPACE = "▁"
ROWS_AT_ONCE = 500
# No token has a space mark after another character, so none crosses these.
_CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceEncoder:
    """Encodes with one model; ``model`` is the content of its file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        own = [i for i in range(len(lib)) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in own}
        self.scores = {lib.id_to_piece(i): lib.get_score(i) for i in own}
        places = {score: i for i, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        self.ranks = {piece: places[score] for piece, score in self.scores.items()}
        # The two parts that merging joins last to build a piece, and when; a character is there from the start.
        self.parts: dict[str, list[str]] = {}
        self.made: dict[str, int] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in sorted(self.ids, key=len):
            *before, merged = self._merges(piece)
            # A piece that merging never builds ends no encoding.
            if merged != [piece]:
                continue
            self.automaton.add_word(piece, piece)
            if not before:
                self.made[piece] = -1
            elif all(len(part) == 1 or self.made.get(part, np.inf) < self.ranks[piece] for part in before[-1]):
                self.made[piece], self.parts[piece] = self.ranks[piece], before[-1]
        self.automaton.make_automaton()
        self.fits = Memo(self._stay_apart)
        self.chunks = Memo(self._chunk)
        self.words = Memo(lambda word: self._chunk(SPACE + word))

    def _merges(self, text: str) -> Iterator[list[str]]:
        """Plain byte-pair merging, best score first and then leftmost, step by step; for short texts."""
        parts = list(text)
        yield parts
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts = [*parts[:-at], parts[-at] + parts[1 - at], *parts[2 - at :]]
            yield parts

    def _merge(self, text: str) -> list[str]:
        *_, merged = self._merges(text)
        return merged

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """True if merging the joined text of two tokens gives back just these two.

        Their merges are undone, latest first. Whatever then meets at the border
        must not have been joined before the merge that was undone. The few pieces
        that rank before one of their parts are merged anew instead.
        """
        left, right = pair
        ranks, made, parts = self.ranks, self.made, self.parts
        if left not in made or right not in made:
            return self._merge(left + right) == [left, right]
        limit = len(ranks)
        while ranks.get(left + right, limit) >= limit:
            a, b = made.get(left, -1), made.get(right, -1)
            if a > b:
                left, limit = parts[left][1], a
            elif b >= 0:
                # Of equal merges the leftmost comes first, which is the one at the border.
                right, limit = parts[right][0], b + 1
            else:
                return True
        return False

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        fits = self.fits
        last: list[str | None] = [None] * (len(chunk) + 1)
        for end, piece in self.automaton.iter(chunk):
            end += 1
            start = end - len(piece)
            if last[end] is None:
                before = last[start] if start else None
                # A character outside the vocabulary merges with nothing.
                if start == 0 or before is None or fits[before, piece]:
                    last[end] = piece
        out, end = [], len(chunk)
        while end:
            piece = last[end]
            if piece is None:
                end -= 1
                out.extend(self.library.piece_to_id(f"<0x{b:02X}>") for b in reversed(chunk[end].encode()))
            else:
                out.append(self.ids[piece])
                end -= len(piece)
        return tuple(reversed(out))

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        if "  " in text or text[0] == " " or SPACE in text:
            chunks = _CHUNKS.findall(SPACE + text.replace(" ", SPACE))
            return list(chain.from_iterable(map(self.chunks.__getitem__, chunks)))
        return list(chain.from_iterable(map(self.words.__getitem__, text.split(" "))))

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``ids`` and the ``decoded`` text.

    The model is read once here and sent to the tasks.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    kept = [c for c in docs.columns if c not in (text_col, "ids", "decoded")]

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A worker serves other jobs too, so nothing is kept beyond the task.
        encoder = PieceEncoder(model.value)
        for batch in batches:
            # Ids take more room than texts, so they go out a few rows at a time.
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[at : at + ROWS_AT_ONCE].copy()
                ids = [encoder.encode(t) for t in part.pop("text of this row")]
                part["ids"] = pd.Series([np.array(i, dtype=np.int32) for i in ids], index=part.index, dtype=object)
                part["decoded"] = pd.Series([encoder.decode(i) if i else "" for i in ids], index=part.index, dtype=object)
                yield part

    source = docs.select(*kept, F.col(text_col).alias("text of this row"))
    schema = docs.select(*kept, F.array(F.lit(0)).alias("ids"), F.lit("").alias("decoded")).schema
    return source.mapInPandas(run, schema)
