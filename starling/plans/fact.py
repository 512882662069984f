"""The sales fact: key resolution, grain reduction, merge and repair."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.carsales import FACT_COLUMNS, SALES
from starling.functions import revenue_per_unit
from starling.operators.dedupe import keep_greatest, partitions_for
from starling.operators.lookup import lookup_join
from starling.operators.merge import upsert_grain
from starling.sources.tables import empty_rows

FACT_SCHEMA = T.StructType(
    [
        T.StructField("Revenue", T.LongType()),
        T.StructField("Units_Sold", T.LongType()),
        T.StructField("RevPerUnit", T.DoubleType()),
        *[T.StructField(k, T.LongType()) for k in SALES.grain],
    ]
)


def empty_fact(spark: SparkSession) -> DataFrame:
    return empty_rows(spark, FACT_SCHEMA)


def resolve_keys(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Swap the four business ids for surrogate keys with left lookups.

    An id matching k dimension rows gives k rows; a NULL or unknown id gives
    a NULL key, and the sale is kept. A dimension within the broadcast
    bound is broadcast, so the rows are never shuffled for the lookup;
    a larger one is shuffle-joined with skewed partitions split.
    """
    out = rows.select(
        "Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "Revenue", "Units_Sold",
        revenue_per_unit("Revenue", "Units_Sold").alias("RevPerUnit"),
    )
    for dim in SALES.dimensions:
        lookup = dims[dim.name].where(F.col(dim.business_key).isNotNull()).select(
            F.col(dim.business_key).alias("_lookup_id"), F.col(dim.surrogate_key)
        )
        out = lookup_join(out, lookup, out[dim.source_key] == lookup["_lookup_id"]).drop("_lookup_id")
    return out.select(*FACT_COLUMNS)


def reduce_grain(facts: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per four-key grain (NULL equal to NULL): greatest Revenue,
    then greatest Units_Sold, NULLs last."""
    return keep_greatest(facts, SALES.grain, list(SALES.keep_order), partitions=partitions).select(*FACT_COLUMNS)


def fact_source(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The merge source: resolved keys, one row per grain."""
    return reduce_grain(resolve_keys(rows, dims), partitions_for(rows))


def merge_fact(target: DataFrame, rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact after upserting ``rows`` at the four-key grain."""
    source = fact_source(rows, dims)
    return upsert_grain(target.select(*FACT_COLUMNS), source, SALES.grain, list(SALES.measures)).select(*FACT_COLUMNS)


# The fact is stored in blocks of this many consecutive date keys (about a
# month of sale days), so a merge rewrites only the blocks its batch touches.
# A block holds about 1/57 of five years of sales; for a very large fact a
# smaller width (down to one day per block) makes late rows cheaper to merge.
DATE_KEYS_PER_BLOCK = 32
BLOCK = "date_block"


def date_block(date_key: str | F.Column = "dim_date_key") -> F.Column:
    """The storage block of a date key; NULL keys share block -1."""
    k = F.col(date_key) if isinstance(date_key, str) else date_key
    return F.coalesce(F.floor(k / F.lit(DATE_KEYS_PER_BLOCK)), F.lit(-1)).cast("long")


def with_block(fact: DataFrame) -> DataFrame:
    return fact.select(*FACT_COLUMNS, date_block().alias(BLOCK))


def touched_blocks(rows: DataFrame, dim_date: DataFrame) -> list[int]:
    """The blocks a merge of ``rows`` writes to, from their distinct Date_IDs.

    The date dimension must already hold every Date_ID of ``rows``; a NULL
    or unknown Date_ID resolves to block -1. Only one small value per block
    reaches the driver.
    """
    days = rows.select("Date_ID").distinct()
    lookup = dim_date.where(F.col("date_id").isNotNull()).select(F.col("date_id").alias("Date_ID"), "dim_date_key")
    blocks = days.join(lookup, "Date_ID", "left").select(date_block().alias(BLOCK)).distinct()
    return sorted(int(r[0]) for r in blocks.collect())


def merge_fact_blocks(
    target: DataFrame, rows: DataFrame, dims: dict[str, DataFrame], blocks: list[int], prepare: Callable[[DataFrame], DataFrame] = lambda fact: fact
) -> DataFrame:
    """The new contents of ``blocks`` after upserting ``rows``.

    ``target`` is the stored fact with its block column; only the touched
    blocks are read (the filter prunes whole partitions), changed by ``prepare``
    and merged.
    """
    current = target.where(F.col(BLOCK).isin(blocks))
    return with_block(merge_fact(prepare(current), rows, dims))


def repair_fact(fact: DataFrame) -> DataFrame:
    """The fact with each grain once, keeping its greatest row."""
    return reduce_grain(fact, partitions_for(fact))
