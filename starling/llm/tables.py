"""Intermediate tables, and fixed-size count tables gathered from a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from starling.session import scratch_root

SLOTS = 1 << 20
_PART = 1 << 14


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to the shared scratch folder and reads it back.

    Later steps then start from files that survive lost executors, and
    nothing before this point is computed twice.
    """
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(batches: Iterable[pd.DataFrame], rows: int = 200) -> Iterator[pd.DataFrame]:
    """The batches in parts of at most ``rows``, to bound what is worked out for them at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def task_sums(df: DataFrame, work: Callable[[Iterable[pd.DataFrame]], np.ndarray], length: int, kind: str = "<f4") -> np.ndarray:
    """The sum over all tasks of the flat array that ``work`` makes of a task's batches.

    Arrays have a fixed ``length``, travel as type ``kind`` in parts and are
    added up part by part, so the driver receives a single one.
    """

    def partial(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = np.ravel(work(batches))
        parts = {i: values[i : i + _PART] for i in range(0, length, _PART)}
        used = {i: x.astype(kind).tobytes() for i, x in parts.items() if x.any()}
        yield pd.DataFrame({"part": list(used), "sums": list(used.values())})

    def total(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, values in zip(batch["part"], batch["sums"]):
                sums[i] = sums.get(i, 0) + np.frombuffer(values, dtype=kind).astype(np.float64)
        yield pd.DataFrame({"part": list(sums), "sums": [x.tobytes() for x in sums.values()]})

    schema = "part long, sums binary"
    out = np.zeros(length)
    for i, values in df.mapInPandas(partial, schema).repartition("part").mapInPandas(total, schema).collect():
        out[i : i + _PART] = np.frombuffer(values)
    return out


def slot_counts(df: DataFrame, keys: Callable[[pd.DataFrame], np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """How often the 64-bit ``keys`` of all batches of ``df`` fall in each slot.

    A key's slot is its value modulo ``slots`` (a power of two), so a slot's
    count is an upper bound of each of its keys' counts.
    """

    def count(batches: Iterable[pd.DataFrame]) -> np.ndarray:
        counts = np.zeros(slots, dtype=np.int64)
        for batch in small(batches):
            found = keys(batch) & np.uint64(slots - 1)
            counts += np.bincount(found.astype(np.int64), minlength=slots)
        return np.minimum(counts, 2**32 - 1)

    return task_sums(df, count, slots, "<u4").astype(np.int64)
