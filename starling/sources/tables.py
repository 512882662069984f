"""Readers and writers over Parquet folders.

Every reader selects named columns so that Spark prunes the scan, and every
filter a caller adds afterwards is pushed into the Parquet reader.
"""

from __future__ import annotations

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.carsales import RAW_COLUMNS, RAW_SCHEMA, SOURCE_NAME


class SchemaMismatch(ValueError):
    """A delivered file does not have the declared columns."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_given(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table delivered as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def empty_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """No rows of the given columns; Spark leaves out joins and unions with them."""
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sales feed with its nine columns in their documented order."""
    return read_given(spark, folder, SOURCE_NAME).select(*RAW_COLUMNS)


def read_feed_declared(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed read under its declared schema, with no inference.

    Every file is checked first: one that lacks a declared column or stores it
    with another type raises ``SchemaMismatch`` instead of being coerced.
    """
    _check_columns(spark.read.option("mergeSchema", True), path)
    rows = spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)
    # The merged schema hides a column that only some files lack. Such a file
    # reads as NULL throughout, so only files with an empty column are opened.
    filled = rows.groupBy(F.input_file_name().alias("file")).agg(*[F.count(c).alias(c) for c in RAW_COLUMNS])
    for row in filled.where(F.least(*RAW_COLUMNS) == 0).select("file").toLocalIterator():
        _check_columns(spark.read, unquote(row.file))
    return rows


def _check_columns(reader: DataFrameReader, path: str) -> None:
    try:
        found = {f.name: f.dataType for f in reader.parquet(path).schema}
    except Py4JJavaError as e:
        if "MERGE_SCHEMA" not in str(e):
            raise
        raise SchemaMismatch(f"the files of {path} differ in their column types") from e
    wrong = [f.name for f in RAW_SCHEMA if found.get(f.name) != f.dataType]
    if wrong:
        raise SchemaMismatch(f"{path}: missing or of another type: {', '.join(wrong)}")


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists", one_file: bool = False,
    gathered: bool = False,
) -> None:
    """Writes ``df``; a partition's rows are gathered first, so that it gets few files.

    Oversized partitions are split again by adaptive execution, unless each must be ``one_file``.
    Rows that are ``gathered`` already are written as they lie.
    """
    if partition_by and not gathered:
        df = df.repartition(*partition_by) if one_file else df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
