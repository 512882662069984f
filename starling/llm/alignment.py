"""Aligning the tokens of two tokenizers over the same text.

Tokenizer A is a byte-level BPE tokenizer, B a SentencePiece BPE model. Both
cover the text with a space before it. Each has a matrix of tokens by bytes
with an entry where a token covers a byte, in compressed sparse rows. The
product of A's matrix with B's transposed one, worked out row by row as
Gustavson does, has an entry for each pair of tokens that share bytes: the
links. Offsets at which tokens of both end cut the text into groups, and the
product of the two matrices of groups by tokens gives the pairs that share one.

A NULL or empty text has no tokens, and so has a text that B does not cover
byte by byte, such as one that holds B's own space mark. Rows that repeat an id
are aligned each. Other columns are ignored. Matrices are built for a megabyte
of text at a time, so their size doesn't depend on a text's length.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starling.llm.ordered import batches_of, rows_of
from starling.llm.packed_ids import ByteLevelEncoder
from starling.llm.sentencepieces import SPACE, read_model
from starling.llm.tables import saved
from starling.operators.lookup import lookup_join

BYTES_AT_ONCE = 1 << 20
ALIGNED = "row long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
# A pair of ids is one number: A's id in the upper half, B's in the lower.
_HALF = 32


class Csr(NamedTuple):
    """A matrix in compressed sparse rows; row i has ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=self.width))))
        return Csr(starts, self.rows()[order], len(self.starts) - 1)


def runs(ends: np.ndarray) -> Csr:
    """Row i covers the columns from the end of row i - 1 to ``ends[i]``."""
    width = int(ends[-1]) if len(ends) else 0
    return Csr(np.concatenate(([0], ends)), np.arange(width), width)


def product(a: Csr, b: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of each entry of ``a`` times ``b``, in order.

    Row i collects the rows of ``b`` that the entries of ``a``'s row i name; columns
    that turn up several times add up.
    """
    lengths = np.diff(b.starts)[a.columns]
    ends = np.cumsum(lengths)
    taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(b.starts[a.columns] - ends + lengths, lengths)
    keys = np.repeat(a.rows(), lengths) * b.width + b.columns[taken]
    keys.sort(kind="stable")
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return *np.divmod(keys[first], max(1, b.width)), np.diff(first, append=len(keys))


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the A and B tokens of each link, given where tokens end in bytes."""
    found, first = [], 0
    while first < len(ends_a):
        # A's rows are taken in blocks, with the part of B's tokens that lies across them.
        start = int(ends_a[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends_a, start + BYTES_AT_ONCE)))
        end = int(ends_a[last - 1])
        first_b, last_b = np.searchsorted(ends_b, start, "right"), np.searchsorted(ends_b, end) + 1
        part_b = runs(np.minimum(ends_b[first_b:last_b], end) - start)
        a, b, _ = product(runs(ends_a[first:last] - start), part_b.transposed())
        found.append((a + first, b + first_b))
        first = last
    a, b = zip(*found) if found else ([np.zeros(0, int)],) * 2
    return np.concatenate(a), np.concatenate(b)


def group_members(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[Csr, Csr]:
    """The matrices of groups by A's tokens and of groups by B's tokens."""
    _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    return runs(last_a + 1), runs(last_b + 1)


def group_links(groups_a: Csr, groups_b: Csr) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all A and B tokens that share a group; a long group has very many."""
    return product(groups_a.transposed(), groups_b)[:2]


class TokenAligner:
    """Aligns texts; takes the contents of A's and of B's file."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.a = ByteLevelEncoder(tokenizer_json, plain=True)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        # A byte-level tokenizer writes each byte as one character: printable Latin-1 as itself, the rest from 256 on.
        own = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
        spelled = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
        size = self.a.tokenizer.get_vocab_size()
        entries = [self.a.tokenizer.id_to_token(i) or "" for i in range(size)]
        bytes_a = [bytes(spelled[c] for c in e) if all(c in spelled for c in e) else e.encode() for e in entries]
        bytes_b = [self._piece_bytes(i) for i in range(len(self.b))]
        self.bytes = bytes_a, bytes_b
        self.lengths = [np.array([len(t) for t in side]) for side in self.bytes]
        # Each id as text with what may follow it, A's first.
        self.labels = [f"{i}{mark}" for i in range(size) for mark in ",|"] + [f"{i}{mark}" for i in range(len(self.b)) for mark in ",;"]
        self.first_b = 2 * size

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()

    def _tokens(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """A's and B's ids of each text, none where they don't cover it."""
        none = np.zeros(0, dtype=np.int64)
        spaced = [" " + t for t in texts]
        for text, a, b in zip(spaced, self.a.encode(spaced), self.b.encode(texts, num_threads=1)):
            whole = text.encode()
            a, b = a.astype(np.int64), np.array(b, dtype=np.int64)
            covered = len(text) > 1 and all(b"".join(map(side.__getitem__, ids.tolist())) == whole for side, ids in zip(self.bytes, (a, b)))
            yield (a, b) if covered else (none, none)

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """(n_a, n_b, n_groups, n_links, groups, pairs, times) for each text.

        ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``. ``pairs``
        are the distinct linked ids and ``times`` says how often each is linked.
        """
        tokens = list(self._tokens(texts))
        a, b = (np.concatenate(side) for side in zip(*tokens))
        n_a, n_b = (np.array([len(ids) for ids in side]) for side in zip(*tokens))
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        # Both end with each text, so no group and no link reaches into the next.
        text_of = np.repeat(np.arange(len(texts)), n_a)
        groups_a, groups_b = group_members(ends_a, ends_b)
        n_groups = np.bincount(text_of[groups_a.starts[1:] - 1], minlength=len(texts))
        link_a, link_b = overlaps(ends_a, ends_b)
        n_links = np.bincount(text_of[link_a], minlength=len(texts))

        order = np.lexsort((pairs := (a[link_a] << _HALF) | b[link_b], text_of[link_a]))
        pairs, owner = pairs[order], text_of[link_a][order]
        first = np.flatnonzero((np.diff(pairs, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
        times = np.diff(first, append=len(pairs)).astype(np.int32)
        cuts = np.searchsorted(owner[first], np.arange(len(texts) + 1))

        labels = np.empty(len(a) + len(b), dtype=np.int64)
        last_a, last_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        last_a[groups_a.starts[1:] - 1] = last_b[groups_b.starts[1:] - 1] = 1
        labels[np.arange(len(a)) + groups_b.starts[groups_a.rows()]] = 2 * a + last_a
        labels[np.arange(len(b)) + groups_a.starts[groups_b.rows() + 1]] = self.first_b + 2 * b + last_b
        ends = np.concatenate(([0], np.cumsum(n_a + n_b)))
        for i in range(len(texts)):
            text = "".join(map(self.labels.__getitem__, labels[ends[i] : ends[i + 1]].tolist()))
            own = first[cuts[i] : cuts[i + 1]]
            yield int(n_a[i]), int(n_b[i]), int(n_groups[i]), int(n_links[i]), text[:-1], pairs[own], times[cuts[i] : cuts[i + 1]]


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, model: bytes) -> TokenAligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenAligner(tokenizer_json, model)


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What ``TokenAligner.align`` finds for each row of ``docs``, with a number for the row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with open(tokenizer_path, encoding="utf-8") as f:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), read_model(model_path)))
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL(ALIGNED)])
    out = to_arrow_schema(schema)

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        aligner, row = _aligner(*files.value), TaskContext.get().partitionId() << 40

        def done() -> Iterator[tuple]:
            nonlocal row
            for key, found in zip(ids, aligner.align(texts)):
                yield key, row, *found
                row += 1

        ids, texts, size = [], [], 0
        for key, text in rows_of(batches):
            ids.append(key)
            texts.append(text or "")
            size += len(texts[-1])
            if size >= BYTES_AT_ONCE or len(texts) >= 500:
                yield from done()
                ids, texts, size = [], [], 0
        if ids:
            yield from done()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of(aligned(batches), out)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def alignment_report(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's alignment, and how usual its links are in all of ``docs``.

    An id pair's count is the number of rows that link it. ``n_best`` counts the
    links whose pair has the highest count of all pairs of its A id, ties
    included; ``count_sum`` adds up the counts over all links. ``groups_sha256`` is
    the digest of the groups, empty without tokens.
    """
    aligned = align_tokens(docs, tokenizer_path, model_path, id_col, text_col)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    aligned = saved(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    counts = saved(links.groupBy("pair").agg(F.count("*").alias("count")), "pair-counts").withColumn("a", F.shiftright("pair", _HALF))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    # One row per id of A.
    ranked = lookup_join(counts, highest, "a", "inner").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    sums = lookup_join(links, ranked, "pair", "inner").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("count") * F.col("times")).alias("count_sum")
    )
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(sums, "row", "left").select(id_col, "n_a", "n_b", "n_groups", "n_links", *zero, "groups_sha256")
