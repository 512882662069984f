"""Type 1 upserts expressed as joins.

Both merges follow SQL MERGE with one update-all and one insert-all clause:
a target row that matches the source takes the source values (NULLs
included, measures replaced rather than added), unmatched target rows are
kept, unmatched source rows are inserted, and nothing is deleted. The
source must hold one row per key; callers reduce it first, so a repeated
source key can never fail or duplicate the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.keys import greatest_key, number_densely

_HIT = "_matched"


def upsert_members(
    target: DataFrame,
    batch: DataFrame,
    business_key: str,
    attributes: list[str],
    surrogate_key: str,
) -> DataFrame:
    """Type 1 merge of a dimension on its business key.

    ``batch`` holds one row per non-NULL business key with the new
    attribute values. Every target row is kept with its surrogate key; rows
    whose id is in the batch (all copies of a repeated id) take the batch
    attributes, even NULL. Rows with a NULL id never match. Ids missing from
    the target are added with keys following the greatest existing key, in
    ascending id order.
    """
    incoming = batch.select(
        business_key, *[F.col(a).alias(f"_new_{a}") for a in attributes], F.lit(True).alias(_HIT)
    )
    kept = target.join(incoming, on=business_key, how="left").select(
        business_key,
        *[F.when(F.col(_HIT), F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a) for a in attributes],
        surrogate_key,
    )
    known = target.select(business_key).where(F.col(business_key).isNotNull())
    fresh = batch.select(business_key, *attributes).join(known, on=business_key, how="left_anti")
    added = number_densely(fresh, [business_key], surrogate_key, greatest_key(target, surrogate_key))
    return kept.unionByName(added.select(business_key, *attributes, surrogate_key))


def upsert_grain(target: DataFrame, source: DataFrame, grain: list[str], values: list[str]) -> DataFrame:
    """Merge on a composite key where NULL equals NULL.

    ``source`` holds one row per grain. Matching target rows (all copies)
    take the source values; other target rows pass through; unmatched
    source rows are inserted once. One full outer join does all three.
    """
    cols = [*values, *grain]
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias(_HIT))
    t = target.select(*cols)
    on = [t[c].eqNullSafe(s[f"_s_{c}"]) for c in grain]
    joined = t.join(s, on=on, how="full")
    pick = F.col(_HIT).isNotNull()
    return joined.select(*[F.when(pick, F.col(f"_s_{c}")).otherwise(t[c]).alias(c) for c in cols])
