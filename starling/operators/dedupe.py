"""Reducing repeated rows: one row per key, grain counts, exact copies.

All reductions are group aggregates. Where most keys occur once, combining
rows before the shuffle would only fill each task's memory with nearly all
rows it reads, so those rows are first dealt out by key and then reduced, a
shuffle partition at a time. Elsewhere Spark combines them before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions import latest

# A task sorts about this many rows, however many there are in all.
ROWS_PER_TASK = 1_000_000


def partitions_for(rows: DataFrame) -> int | None:
    """Partitions to deal ``rows`` out to, or None where the session's usual number will do.

    The rows are counted, which reads no columns of a stored table.
    """
    needed = -(-rows.count() // ROWS_PER_TASK)
    return needed if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def keep_greatest(df: DataFrame, keys: list[str], order: list[str], carry: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """One row per key (NULL equal to NULL): the one greatest by ``order``.

    Columns are compared left to right and NULLs sort last. ``carry``
    columns ride along and break remaining ties by their own greatest value.
    Meant for keys that seldom repeat. The rows are dealt out to the session's
    number of ``partitions`` unless another is given. A task sorts them by a hash
    of the key first: one number tells nearly all keys apart.
    """
    carry = carry or []
    best = latest(*order, *carry).alias("_best")
    dealt = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    hashed = dealt.withColumn("_hash", F.xxhash64(*keys))
    return hashed.groupBy("_hash", *keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + carry])


def grain_counts(df: DataFrame, grain: list[str], measure: str) -> DataFrame:
    """Rows, non-NULL measures and distinct measures per grain."""
    return df.groupBy(*grain).agg(
        F.count(measure).alias(f"{measure.lower()}_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(measure).alias(f"distinct_{measure.lower()}s"),
    )


def exact_copies(df: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies."""
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
