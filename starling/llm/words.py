"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space and the five control characters
from tab to carriage return; A-Z count as a-z. Texts are hashed in numpy a
few hundred kilobytes at a time, so a batch of short texts and one very long text
both use bounded memory besides eight bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

BLOCK_BYTES = 1 << 19
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    codes = mix((folded + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    codes[_SPACE] = 0
    return codes


_CODES = _byte_codes()
_BASE = 0x2545F4914F6CDD1D  # odd, so it has an inverse modulo 2^64
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for i < n."""
    if not _powers or len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(max(n, BLOCK_BYTES + 4096), base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _hash_block(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of every word of one block."""
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_CODES[raw] * up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def _pieces(text: bytes) -> Iterable[bytes]:
    """A long text in blocks that end between words."""
    at = 0
    while len(text) - at > BLOCK_BYTES:
        end = at + BLOCK_BYTES
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        yield text[at:end]
        at = end
    yield text[at:]


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in order, and the number of words of each text."""
    hashes, counts = [np.zeros(0, dtype=np.uint64)], np.zeros(len(texts), dtype=np.int64)
    first = 0
    while first < len(texts):
        if len(texts[first]) > BLOCK_BYTES:
            for piece in _pieces(texts[first]):
                found, _ = _hash_block(piece)
                hashes.append(found)
                counts[first] += len(found)
            first += 1
            continue
        last, size = first, 0
        while last < len(texts) and size + len(texts[last]) <= BLOCK_BYTES:
            size += len(texts[last]) + 1
            last += 1
        found, starts = _hash_block(b"\n".join(texts[first:last]))
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts[first:last]])
        counts[first:last] = np.diff(np.searchsorted(starts, offsets))
        hashes.append(found)
        first = last
    return np.concatenate(hashes), counts


def shingle_sets(texts: list[bytes], width: int = SHINGLE_WORDS) -> Iterable[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``width`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    return (found for found, _ in weighted_shingle_sets(*hash_words(texts), None, width))


def weighted_shingle_sets(hashes: np.ndarray, counts: np.ndarray, weights: np.ndarray | None, width: int = SHINGLE_WORDS) -> Iterable[tuple]:
    """As ``shingle_sets`` from hashed words, with the sum of each shingle's word weights."""
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
    rolled = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
    weights = np.zeros(len(hashes), dtype=np.int32) if weights is None else weights
    sums = np.zeros(len(rolled), dtype=np.int32)
    for i in range(width if len(rolled) else 0):
        rolled += hashes[i : i + len(rolled)] * factors[i]
        sums += weights[i : i + len(rolled)]
    rolled = mix(rolled)
    end = 0
    for n in counts:
        start, end = end, end + int(n)
        if n >= width:
            found, first = np.unique(rolled[start : end - width + 1], return_index=True)
            yield found, sums[start + first]
        elif n:
            whole = np.array([np.sum(hashes[start:end] * factors[:n]) + np.uint64(n)], dtype=np.uint64)
            yield mix(whole), weights[start:end].sum(keepdims=True)
        else:
            yield np.zeros(0, dtype=np.uint64), weights[:0]


def as_bytes(texts: Iterable[str | None]) -> list[bytes]:
    """UTF-8 of each text, nothing for NULL."""
    return [t.encode() if t else b"" for t in texts]
