"""High-water marks kept in a load-run history table.

The history has one row per load run: ``source_name``, ``last_load`` (the
greatest Date_ID that run loaded, NULL for a failed run), ``updated_at`` and
``status``. The marks are single values, so they are fetched once and then
used as literals: that lets Spark push the extract filter into the Parquet
scan and skip row groups outside the increment.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("last_load", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)


def _succeeded(history: DataFrame, source: str) -> DataFrame:
    return history.where((F.col("source_name") == source) & (F.col("status") == "succeeded"))


def current_mark(history: DataFrame, source: str) -> str | None:
    """Greatest loaded Date_ID over the successful runs, or None."""
    return _succeeded(history, source).agg(F.max("last_load")).first()[0]


def last_success(history: DataFrame, source: str) -> Column | None:
    """Time of the last successful run, as a timestamp literal, or None.

    The value travels as microseconds since 1970, whatever the time zones.
    """
    row = _succeeded(history, source).agg(F.unix_micros(F.max("updated_at")).alias("t")).first()
    if row is None or row[0] is None:
        return None
    return F.timestamp_micros(F.lit(row[0]))


def now() -> int:
    """The current time in microseconds since 1970."""
    return time.time_ns() // 1000


def run_row(spark: SparkSession, source: str, last_load: str | None, status: str = "succeeded", at: int | None = None) -> DataFrame:
    """One load-run row stamped with ``at`` (see ``now``), or with the current time."""
    return spark.range(1).select(
        F.lit(source).alias("source_name"),
        F.lit(last_load).cast("string").alias("last_load"),
        F.timestamp_micros(F.lit(now() if at is None else at)).alias("updated_at"),
        F.lit(status).alias("status"),
    )
