"""A stored monthly summary of the branches, kept up to date by merging new arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.carsales import GRAIN_IDS
from starling.functions import month_prefix
from starling.operators.dedupe import keep_greatest
from starling.sources.warehouse import Warehouse

SUMMARY = "branch_month_summary"
# The one row that counts of each sale, so that a restated sale can replace it.
COUNTED = "branch_month_counted"
PART = "month_part"
PARTS = 1024


def _part(month: str | Column) -> Column:
    """The storage part of a sale month; a month is never split."""
    return F.pmod(F.crc32(month), F.lit(PARTS)).cast("int")


def _summarise(counted: DataFrame) -> DataFrame:
    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return counted.groupBy("Branch_ID", month_prefix("Date_ID").alias("sale_month")).agg(
        total("Revenue").alias("revenue"), total("Units_Sold").alias("units"), F.count(F.lit(1)).alias("sales")
    )


def refresh_summary(wh: Warehouse, arrived: DataFrame) -> DataFrame:
    """Merges ``arrived`` sales into the stored summary and says what that changed.

    Of rows for one sale, the greatest revenue, then units, counts. Only the
    months that ``arrived`` touches are read and summed again. Merging the same
    rows twice changes nothing, and the summary is published last, so a refresh that
    stopped is finished by running it again. Rows without a sale month are left out.
    """
    rows = arrived.where(month_prefix("Date_ID").isNotNull())
    fresh = keep_greatest(rows, GRAIN_IDS, ["Revenue", "Units_Sold"]).withColumn(PART, _part(month_prefix("Date_ID"))).checkpoint()
    parts = sorted(r[0] for r in fresh.select(PART).distinct().collect())
    touched = F.col(PART).isin(parts)
    if not wh.exists(COUNTED):
        counted = wh.publish(COUNTED, fresh, [PART])
    elif parts:
        both = wh.table(COUNTED).where(touched).unionByName(fresh)
        counted = wh.publish_partitions(COUNTED, keep_greatest(both, [*GRAIN_IDS, PART], ["Revenue", "Units_Sold"]), PART, parts)
    else:
        counted = wh.table(COUNTED)

    now = _summarise(counted.where(touched))
    if not wh.exists(SUMMARY):
        return wh.publish(SUMMARY, now.withColumn("change", F.lit("new")))
    stored = wh.table(SUMMARY).drop("change")
    old = stored.select(*[F.col(c).alias(f"_{c}") for c in stored.columns])
    same_row = F.col("Branch_ID").eqNullSafe(F.col("_Branch_ID")) & (F.col("sale_month") == F.col("_sale_month"))
    differs = F.struct("revenue", "units", "sales") != F.struct("_revenue", "_units", "_sales")
    change = F.when(F.col("_sale_month").isNull(), "new").when(differs, "changed").otherwise("same")
    compared = now.join(old, same_row, "left").select(*now.columns, change.alias("change"))
    untouched = stored.where(~_part("sale_month").isin(parts)).withColumn("change", F.lit("same"))
    return wh.publish(SUMMARY, compared.unionByName(untouched))
