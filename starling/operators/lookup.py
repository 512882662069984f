"""Joining a large table to a small lookup table.

A lookup side is broadcast only when its rows and bytes, checked first, are
under their bounds: then the large side is read once and never shuffled. Above
the bound the join is a plain shuffle join, and adaptive execution splits
partitions that a hot key makes oversized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookup rows (a business id and a key, or a key and a few attributes) up
# to which the side is broadcast: about 64 MB at 64 bytes per row.
BROADCAST_MAX_ROWS = 1_000_000
# Names can be long, so the text of all rows is bounded as well.
BROADCAST_MAX_TEXT_BYTES = 64 << 20


def fits_broadcast(small: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``small`` has at most ``max_rows`` rows and little enough text.

    Both are counted, not estimated. The count stops at the bound of rows, so a large
    side is never counted in full.
    """
    bound = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    texts = [F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)) for f in small.schema if isinstance(f.dataType, T.StringType)]
    text_bytes = F.sum(sum(texts, F.lit(0)).cast("long"))
    rows, size = small.limit(bound + 1).agg(F.count(F.lit(1)), F.coalesce(text_bytes, F.lit(0))).first()
    return rows <= bound and size <= BROADCAST_MAX_TEXT_BYTES


def lookup_join(big: DataFrame, small: DataFrame, on: str | list | Column, how: str = "left") -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when its size allows."""
    side = F.broadcast(small) if fits_broadcast(small) else small
    return big.join(side, on, how)
