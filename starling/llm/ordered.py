"""Working through ordered rows in tasks, a few at a time.

A group's rows are gathered in one task and sorted there by Spark, which
spills to disk. Python then sees them one after the other and holds a small
part of them, so a group of any size passes through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ROWS_AT_ONCE = 1000
BYTES_AT_ONCE = 1 << 22


def gathered(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df`` with each group's rows next to each other in one task, in order, NULLs first."""
    return df.repartition(group).sortWithinPartitions(group, *order)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches as tuples."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield from zip(*(column.to_pylist() for column in part.columns))


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Packs rows into batches that are bounded in rows and in text."""

    def packed() -> pa.RecordBatch:
        columns = zip(*held) if held else [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (str, bytes)))
        if len(held) >= ROWS_AT_ONCE or size >= BYTES_AT_ONCE:
            yield packed()
            held, size = [], 0
    yield packed()
