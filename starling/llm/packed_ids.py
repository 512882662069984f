"""Token ids in compact binary files: patched frame-of-reference blocks.

Documents lie in ascending id order over the files ``part-00000.ids`` and on.
A file holds blocks of 1,024 token ids. From each block its minimum is
subtracted; the differences are packed at the bit width that covers a given
percentile of them, and the few larger ones keep their upper bits in a list
of exceptions. All integers are little-endian:

    blocks   minimum u32, width u8, exceptions u16, packed values,
             exception positions u16 each, their upper bits u32 each
    index    start of each block u64, then per document: id i64, tokens u64
    footer   blocks u64, documents u64, token ids u64, b"STARIDS1"

Packed values are stored as whole low bytes first (one plane per byte) and
then the remaining bits of each value. The last block is filled up with its minimum.

NULL and empty texts have the end id alone. Rows that repeat an id stay next
to each other, ordered by text; rows without an id come first, stored as the
least 64-bit integer.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starling.llm.files import new_file, open_filesystem
from starling.llm.tables import saved

BLOCK = 1024
PERCENTILE = 98
MAGIC = b"STARIDS1"
NO_ID = -(2**63)
_HEAD = np.dtype([("minimum", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
_DOC = np.dtype([("id", "<i8"), ("tokens", "<u8")])
_WORD_CACHE = 900_000


def pack_block(values: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """One block of at most ``BLOCK`` unsigned 32-bit values."""
    low = values.min()
    rest = np.zeros(BLOCK, dtype=np.uint32)
    rest[: len(values)] = values - low
    width = int(np.partition(rest, k := int((BLOCK - 1) * percentile / 100))[k]).bit_length()
    large = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, dtype=np.int64)
    planes = rest.view(np.uint8).reshape(BLOCK, 4)
    parts = [np.array((low, width, len(large)), dtype=_HEAD).tobytes()]
    parts += [planes[:, i].tobytes() for i in range(width // 8)]
    if bits := width % 8:
        parts.append(np.packbits((planes[:, width // 8, None] >> np.arange(bits, dtype=np.uint8)) & 1).tobytes())
    if len(large):
        parts += [large.astype("<u2").tobytes(), (rest[large] >> np.uint32(width)).astype("<u4").tobytes()]
    return b"".join(parts)


def unpack_block(data: memoryview) -> np.ndarray:
    head = np.frombuffer(data, dtype=_HEAD, count=1)[0]
    width, at = int(head["width"]), _HEAD.itemsize
    planes = np.zeros((BLOCK, 4), dtype=np.uint8)
    for i in range(width // 8):
        planes[:, i] = np.frombuffer(data, dtype=np.uint8, count=BLOCK, offset=at)
        at += BLOCK
    if bits := width % 8:
        packed = np.frombuffer(data, dtype=np.uint8, count=BLOCK * bits // 8, offset=at)
        planes[:, width // 8] = np.packbits(np.unpackbits(packed).reshape(BLOCK, bits), axis=1, bitorder="little")[:, 0]
        at += len(packed)
    values = planes.view("<u4")[:, 0]
    if n := int(head["exceptions"]):
        where = np.frombuffer(data, dtype="<u2", count=n, offset=at)
        values[where] |= np.frombuffer(data, dtype="<u4", count=n, offset=at + 2 * n) << np.uint32(width)
    return values + head["minimum"]


def write_ids(folder: str, name: str, docs: Iterable[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Writes one file and returns its numbers of documents and token ids."""
    starts, lengths, waiting, held, at = [], [], [], 0, 0
    with new_file(folder, name) as out:

        def flush(last: bool) -> None:
            nonlocal waiting, held, at
            values = np.concatenate([np.zeros(0, dtype=np.uint32), *waiting])
            end = len(values) if last else len(values) // BLOCK * BLOCK
            for i in range(0, end, BLOCK):
                starts.append(at)
                at += out.write(block := pack_block(values[i : min(end, i + BLOCK)])) or len(block)
            waiting, held = [values[end:]], len(values) - end

        for doc_id, ids in docs:
            lengths.append((doc_id, len(ids)))
            waiting.append(ids)
            held += len(ids)
            if held >= 64 * BLOCK:
                flush(False)
        flush(True)
        total = sum(n for _, n in lengths)
        out.write(np.array([*starts, at], dtype="<u8").tobytes())
        out.write(np.array(lengths, dtype=_DOC).tobytes())
        out.write(np.array([len(starts), len(lengths), total], dtype="<u8").tobytes() + MAGIC)
    return len(lengths), total


def read_ids(path: str) -> Iterator[tuple[int, np.ndarray]]:
    """The documents of one file in order; blocks are read a few at a time."""
    filesystem, path = open_filesystem(path)
    with filesystem.open_input_file(path) as f:
        size = f.size()
        foot = f.read_at(32, size - 32)
        if foot[24:] != MAGIC:
            raise ValueError(f"{path} is not a token id file")
        blocks, n_docs, _ = map(int, np.frombuffer(foot, dtype="<u8", count=3))
        index = size - 32 - n_docs * _DOC.itemsize - 8 * (blocks + 1)
        starts = np.frombuffer(f.read_at(8 * (blocks + 1), index), dtype="<u8").astype(np.int64)
        docs = np.frombuffer(f.read_at(n_docs * _DOC.itemsize, index + 8 * (blocks + 1)), dtype=_DOC)
        held, block = np.zeros(0, dtype=np.uint32), 0
        for doc_id, n in docs.tolist():
            parts, missing = [held], n - len(held)
            while missing > 0:
                end = min(blocks, block + 64)
                data = memoryview(f.read_at(int(starts[end] - starts[block]), int(starts[block])))
                parts += [unpack_block(data[a:]) for a in (starts[block:end] - starts[block]).tolist()]
                block, missing = end, missing - BLOCK * (end - block)
            held = np.concatenate(parts) if len(parts) > 1 else held
            yield doc_id, held[:n]
            held = held[n:]


class ByteLevelEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never joins a word with the single space before it to
    what precedes, so a text can be cut there. Other white space is not cut at.
    A special token's string in a text gets the token's id, as the library does
    by default, unless ``plain`` makes it ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = plain
        self.known: dict[str, bytes] = {}
        size = self.tokenizer.get_vocab_size()
        self.spaces = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.spaced = re.compile(r"\s(?:\s|\Z)")
        self.cuts = re.compile(r"(?<=\S) (?=\S)")

    def chunks(self, text: str) -> list[str]:
        if "\0" not in text and not text[0].isspace() and not self.spaced.search(text):
            return text.replace(" ", "\0 ").split("\0")
        first, *rest = self.cuts.split(text)
        return [first, *[" " + w for w in rest]]

    def _encode_chunks(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of each chunk; spaced words are encoded many to a call and told apart by their spaces."""
        out: dict[str, bytes] = {}
        words = [c for c in chunks if c.rfind(" ") == 0 and len(c) > 1 and not c[-1].isspace()]
        runs = [words[i : i + 500] for i in range(0, len(words), 500)]
        for run, e in zip(runs, self.tokenizer.encode_batch_fast(["".join(r) for r in runs], add_special_tokens=False)):
            ids = np.array(e.ids, dtype=np.uint32)
            starts = np.flatnonzero(self.spaces[ids])
            if len(starts) == len(run):
                raw, cuts = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
                out.update(zip(run, (raw[a:b] for a, b in pairwise(cuts))))
        rest = [c for c in chunks if c not in out]
        found = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        out.update((c, array("I", e.ids).tobytes()) for c, e in zip(rest, found))
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self.chunks(t) if t else [] for t in texts]
        known = self.known
        known.update(self._encode_chunks(list(set(chain.from_iterable(cut)).difference(known))))
        found = [np.frombuffer(b"".join(map(known.__getitem__, chunks)), dtype=np.uint32) for chunks in cut]
        while len(known) > _WORD_CACHE:  # the latest go; frequent words came early
            known.popitem()
        return found


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ByteLevelEncoder:
    """Kept by a worker from task to task, with the words it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteLevelEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes ``docs``, adds ``end_id`` to each and writes the files.

    Returns a row per file: path, docs, tokens and ``start``, the number of
    token ids in the files before it.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer.value)
        end = np.array([end_id], dtype=np.uint32)

        def encoded() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                for at in range(0, len(batch), 500):
                    part = batch.iloc[at : at + 500]
                    for doc_id, ids in zip(part["id"].tolist(), encoder.encode(part["text"].tolist())):
                        yield doc_id, np.concatenate([ids, end])

        part = TaskContext.get().partitionId()
        name = f"part-{part:05}.ids"
        n_docs, n_ids = write_ids(folder, name, encoded())
        yield pd.DataFrame({"part": [part], "path": [f"{folder}/{name}"], "docs": [n_docs], "tokens": [n_ids]})

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    written = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInPandas(run, "part int, path string, docs long, tokens long")
    # One small row per file, so the starts are summed up here.
    files = sorted(map(tuple, saved(written, "token-files").collect()))
    starts = [0, *accumulate(f[3] for f in files)]
    return spark.createDataFrame([(*f[1:], s) for f, s in zip(files, starts)], "path string, docs long, tokens long, start long")


def read_token_files(files: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of each document in ``files``.

    ``start`` counts the token ids of all documents before it, and
    ``ids_crc32`` is the checksum of its ids as unsigned 32-bit integers.
    """

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                rows = []
                for doc_id, ids in read_ids(path):
                    rows.append((None if doc_id == NO_ID else doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                out = pd.DataFrame(rows, columns=["id", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"id": "Int64"})

    return files.repartition(max(1, files.count())).mapInPandas(run, "id long, start long, n_tokens long, ids_crc32 long")
