"""Landing, extracting and enriching the raw feed (staging, bronze, silver)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.carsales import RAW_COLUMNS, SOURCE_NAME
from starling.operators.enrich import enrich, unify_spellings, validate, with_sale_month
from starling.operators.extract import above_mark, arrived_after, date_range
from starling.plans.star import Star
from starling.sources.tables import SchemaMismatch, read_feed, read_feed_declared, table_path, write_parquet
from starling.sources.warehouse import Warehouse
from starling.session import scratch_root


def land_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the raw feed files into a staging table, every value unchanged.

    The files are read under the declared schema, never inferred, so a file
    whose columns do not fit makes the job fail rather than coerce values.
    """
    root = scratch_root(spark, "staging")
    wh = Warehouse(spark, root, f"staging_{root.rsplit('-', 1)[-1]}")
    return wh.publish(SOURCE_NAME, read_feed_declared(spark, table_path(folder, SOURCE_NAME)))


def _extract(star: Star, rows: DataFrame, label: str) -> DataFrame:
    return star.land_bronze(rows.select(*RAW_COLUMNS), label).select(*RAW_COLUMNS)


def extract_by_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze increment: rows dated above the stored mark; the mark moves after the write."""
    star = Star.fresh(spark, "extract").attach_given(folder, [])
    mark = star.mark()
    bronze = _extract(star, above_mark(read_feed(spark, folder), mark), "increment")
    top = bronze.agg(F.max("Date_ID")).first()[0]
    star.record_mark(top if top is not None else mark)
    return bronze


def extract_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze increment: every row landed after the last successful load."""
    star = Star.fresh(spark, "arrival").attach_given(folder, [])
    return _extract(star, arrived_after(read_feed(spark, folder), star.last_success()), "arrived")


def extract_range(spark: SparkSession, folder: str, low: str = "DT20221130", high: str = "DT20221231") -> DataFrame:
    """Bronze folder for a backfill of ``low < Date_ID <= high``; the mark is not touched."""
    star = Star.fresh(spark, "backfill").attach_given(folder, [])
    return _extract(star, date_range(read_feed(spark, folder), low, high), f"range-{low}-{high}")


def advance_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Record the new mark for the increment above the current one.

    The new mark is the greatest Date_ID of the increment, or the current
    mark when the increment is empty, so it never moves backwards.
    """
    star = Star.fresh(spark, "mark").attach_given(folder, [])
    mark = star.mark()
    top = above_mark(read_feed(spark, folder), mark).agg(F.max("Date_ID")).first()[0]
    return star.record_mark(top if top is not None else mark).select("source_name", "last_load", "status", "updated_at")


def silver_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Silver: every raw row plus model_category and RevPerUnit, replacing the old silver."""
    star = Star.fresh(spark, "silver")
    return star.publish_silver(read_feed(spark, folder))


def silver_with_one_spelling(spark: SparkSession, folder: str) -> DataFrame:
    """Silver in which ids that differ only in case or outer spaces are one id."""
    star = Star.fresh(spark, "silver-ids")
    return star.publish_silver(unify_spellings(read_feed(spark, folder), ["Branch_ID", "Dealer_ID", "Model_ID"]))


def _exactly(field: T.StructField, target: T.DataType) -> Column:
    """The column as ``target``; a value that would change or get lost fails the job."""
    c = F.col(f"`{field.name}`")
    if field.dataType == target:
        return c
    value = c.try_cast(target)
    fits = value.isNotNull() & (value == c) if isinstance(field.dataType, T.NumericType) else value.isNotNull()
    problem = F.concat(F.lit(f"{field.name} is no {target.simpleString()}: "), c.cast("string"))
    return F.when(c.isNull() | fits, value).otherwise(F.raise_error(problem))


def conform(delivery: DataFrame, schema: T.StructType) -> DataFrame:
    """A delivery under ``schema``: columns by name in any case and order, missing ones NULL.

    A column that ``schema`` lacks raises ``SchemaMismatch``, since its values would be lost.
    """
    found = {f.name.lower(): f for f in delivery.schema}
    if unknown := sorted(found.keys() - {f.name.lower() for f in schema}):
        raise SchemaMismatch(f"columns without a place in silver: {', '.join(unknown)}")
    missing = T.StructField("", T.NullType())
    columns = [(f, found.get(f.name.lower(), missing)) for f in schema]
    return delivery.select(*[(_exactly(own, f.dataType) if own.name else F.lit(None).cast(f.dataType)).alias(f.name) for f, own in columns])


def silver_from_deliveries(star: Star, deliveries: list[DataFrame], schema: T.StructType) -> DataFrame:
    """One silver table over bronze deliveries whose columns differ."""
    rows = star.spark.createDataFrame([], schema)
    for delivery in deliveries:
        rows = rows.unionByName(conform(delivery, schema))
    return star.publish_silver(rows)


def validate_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows to silver, invalid rows with their reason to quarantine.

    Returns both written sets together: one row per raw row with
    ``is_valid`` and ``reject_reason``.
    """
    star = Star.fresh(spark, "validate")
    checked = validate(read_feed(spark, folder))
    root = star.wh.root
    write_parquet(checked.where("is_valid"), f"{root}/silver_valid")
    write_parquet(checked.where("NOT is_valid"), f"{root}/quarantine")
    return spark.read.parquet(f"{root}/silver_valid").unionByName(spark.read.parquet(f"{root}/quarantine"))


def silver_by_month(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Silver written partitioned by sale month.

    Only the months present in the run are replaced, so reruns of one month
    leave the others alone, and a reader filtering on ``sale_month`` reads
    only that month's folder.
    """
    path = output or f"{scratch_root(spark, 'silver-month')}/silver"
    rows = with_sale_month(enrich(read_feed(spark, folder)))
    # Range partitioning on (month, day, arrival) keeps each task's rows in
    # one or two month folders, so few files are written, while a large
    # month is still spread over many tasks instead of one.
    (
        rows.repartitionByRange("sale_month", "Date_ID", "landed_at")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sale_month")
        .parquet(path)
    )
    return spark.read.parquet(path)
