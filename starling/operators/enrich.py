"""Bronze to silver: derived columns and row-level validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions import category_of, month_prefix, revenue_per_unit, sale_date
from starling.operators.lookup import lookup_join


def enrich(bronze: DataFrame) -> DataFrame:
    """Silver rows: every bronze row unchanged plus model_category and RevPerUnit."""
    return bronze.withColumns(
        {
            "model_category": category_of("Model_ID"),
            "RevPerUnit": revenue_per_unit("Revenue", "Units_Sold"),
        }
    )


def with_sale_month(silver: DataFrame) -> DataFrame:
    """Adds the partition column: 'DT' + yyyymm, or 'unknown' for short ids."""
    return silver.withColumn("sale_month", F.coalesce(month_prefix("Date_ID"), F.lit("unknown")))


# Validation rules in the order they are checked; the first failure is the reason.
REJECT_RULES = ["null_key", "bad_date", "null_measure", "negative_units"]


def validate(bronze: DataFrame) -> DataFrame:
    """Adds ``reject_reason`` (first failing rule, or NULL) and ``is_valid``.

    Ids are not trimmed or case-folded; negative revenue (a refund) and zero
    units are valid.
    """
    null_key = (
        F.col("Branch_ID").isNull() | F.col("Dealer_ID").isNull() | F.col("Model_ID").isNull() | F.col("Date_ID").isNull()
    )
    reason = (
        F.when(null_key, F.lit("null_key"))
        .when(sale_date("Date_ID").isNull(), F.lit("bad_date"))
        .when(F.col("Revenue").isNull() | F.col("Units_Sold").isNull(), F.lit("null_measure"))
        .when(F.col("Units_Sold") < 0, F.lit("negative_units"))
    )
    return bronze.withColumn("reject_reason", reason).select(
        *bronze.columns, F.col("reject_reason").isNull().alias("is_valid"), "reject_reason"
    )


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def respellings(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(column, spelling, usual) for each id that is usually spelled differently.

    Spellings of one id differ only in A-Z against a-z and in spaces around it.
    The usual one is found on most rows; on a tie it is the first in code-point
    order. All columns are counted in one pass, and counts combine before the
    shuffle, so a frequent id is no heavy group. ``rows`` are read once.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("spelling")) for c in columns])
    counts = rows.select(F.inline(entries)).where("spelling IS NOT NULL").groupBy("column", "spelling").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("id", F.translate(F.trim("spelling"), _UPPER, _LOWER)).checkpoint()
    first = counts.groupBy("column", "id").agg(F.min(F.struct(-F.col("n"), "spelling")).alias("first"))
    usual = first.select("column", "id", F.col("first.spelling").alias("usual"))
    return counts.join(usual, ["column", "id"]).select("column", "spelling", "usual").where("spelling <> usual")


def unify_spellings(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with every id in its usual spelling; NULL stays NULL."""
    found = respellings(rows, columns).checkpoint()
    out = rows
    for c in columns:
        own = found.where(F.col("column") == c).select(F.col("spelling").alias("_spelling"), F.col("usual").alias("_usual"))
        out = lookup_join(out, own, F.col(c) == F.col("_spelling")).withColumn(c, F.coalesce("_usual", c)).drop("_spelling", "_usual")
    return out
