"""Positions in a global or per-group order, without one big task.

A ``row_number()`` window over everything, or over one large group, sends
all those rows through a single task. Here rows are range-partitioned on
the group and ordering columns, so each partition holds one contiguous
slice of the order (a hot group simply spans many partitions), and every
row records its partition and its position inside it. After a checkpoint
fixes that layout, a small aggregate counts the rows of each group in each
partition; a row's position is the count of its group's rows in earlier
partitions plus its own position in its partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_PART = "_rank_part"
_POS = "_rank_pos"

# monotonically_increasing_id() keeps the partition index in the upper 31
# bits and the row's position inside the partition in the lower 33 bits.
_POSITION_BITS = 33


def _ranged(df: DataFrame, order: list) -> DataFrame:
    return (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_POS))
        .checkpoint(eager=True)
    )


def _local_position() -> F.Column:
    return F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), _POSITION_BITS)


def number_densely(members: DataFrame, order_by: list[str], key: str, start_after: int = 0) -> DataFrame:
    """Adds ``key`` = start_after + 1, 2, ... in ascending ``order_by`` order.

    ``order_by`` must be unique over ``members``. Only one count per
    partition reaches the driver. The result is the same for any number of
    partitions.
    """
    ranged = _ranged(members, [F.col(c).asc_nulls_first() for c in order_by])
    sizes = dict(ranged.groupBy(_PART).agg(F.count(F.lit(1))).collect())
    n_parts = max(sizes) + 1 if sizes else 0
    before = [0, *accumulate(sizes.get(p, 0) for p in range(n_parts))][:n_parts]
    if before:
        first = F.element_at(F.array(*[F.lit(int(start_after) + o).cast("long") for o in before]), F.col(_PART) + 1)
    else:
        first = F.lit(int(start_after)).cast("long")
    return ranged.withColumn(key, (first + _local_position() + 1).cast("long")).drop(_PART, _POS)


def position_within(df: DataFrame, groups: list[str], order: list, position: str, size: str | None = None) -> DataFrame:
    """Adds the 1-based ``position`` of each row in ``order`` within its group.

    Ties are broken arbitrarily but each position is used once. With
    ``size`` the group's row count is added too. The per-partition counts
    stay on the cluster: there is one row per group and partition it spans.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups]
    ranged = _ranged(df, keys + order)
    # A partition may end one group and start the next, so each group's
    # slice of a partition is located by its first position in it.
    counts = ranged.groupBy(_PART, *groups).agg(F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_first"))
    by_part = Window.partitionBy(*groups).orderBy(_PART)
    offsets = counts.select(
        F.col(_PART).alias("_o_part"),
        *[F.col(g).alias(f"_o_{i}") for i, g in enumerate(groups)],
        (F.sum("_n").over(by_part) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("_size"),
        "_first",
    )
    on = [F.col(_PART) == F.col("_o_part")] + [F.col(g).eqNullSafe(F.col(f"_o_{i}")) for i, g in enumerate(groups)]
    joined = ranged.join(offsets, on, "inner")
    out = joined.select(
        *df.columns,
        (F.col("_before") + (F.col(_POS) - F.col("_first")) + 1).alias(position),
        "_size",
    )
    return out.withColumnRenamed("_size", size) if size else out.drop("_size")


def greatest_key(dim: DataFrame, key: str) -> int:
    """The greatest surrogate key in use, 0 for an empty table."""
    top = dim.agg(F.max(key)).first()[0]
    return int(top) if top is not None else 0
