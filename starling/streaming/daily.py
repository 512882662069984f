"""Daily revenue that reports each sale day once, a fixed time after it ends.

A sale day D closes at D + 3 days, 00:00 UTC: 48 hours after the day is
over. A row counts for its day only if it landed before the close, which is
a plain filter and so exact whatever order rows arrive in. Each micro-batch is
summed up by day and added to a table with one row per sale day. When a run has
taken in its rows, the days that closed by a given time are marked as reported.

The table also names the last batch it holds. A batch that is handed over again
after a failure is recognised by that, so a stream may be stopped anywhere and
continued in later runs: nothing is lost and nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import sale_date
from starling.sources.warehouse import Warehouse

# How long after the end of its sale day a day stays open, in days past D.
CLOSE_AFTER_DAYS = 3


def day_close(day: str | Column) -> Column:
    """The instant a sale day closes: day + 3 at 00:00 UTC, whatever the session time zone."""
    d = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(F.date_add(d, CLOSE_AFTER_DAYS)).cast("long") * 86400)


def with_day_close(rows: DataFrame) -> DataFrame:
    """Adds ``sale_date`` (NULL when Date_ID is not a real day) and its ``close_at``."""
    return rows.withColumn("sale_date", sale_date("Date_ID")).withColumn("close_at", day_close("sale_date"))


def with_reason(rows: DataFrame) -> DataFrame:
    """``with_day_close`` plus why the daily totals leave a row out: 'bad_date', 'late', or NULL if they don't."""
    reason = F.when(F.col("sale_date").isNull(), F.lit("bad_date")).when(
        F.col("landed_at") >= F.col("close_at"), F.lit("late")
    )
    return with_day_close(rows).withColumn("reason", reason)


def quarantined(rows: DataFrame) -> DataFrame:
    """Rows the daily totals leave out, with ``reason`` 'bad_date' or 'late'."""
    return with_reason(rows).where(F.col("reason").isNotNull()).select(*rows.columns, "reason")


QUARANTINE, BATCH = "quarantine", "batch"
DAYS = "sale_days"
DAYS_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("sale_rows", T.LongType()),
        T.StructField("reported_by", T.IntegerType()),
        T.StructField("last_batch", T.LongType()),
    ]
)


def _keep_batch(wh: Warehouse, rows: DataFrame, batch_id: int) -> None:
    """Adds a batch's rows to the quarantine table; a repeated batch replaces its own."""
    rows = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
    if wh.exists(QUARANTINE):
        wh.publish_partitions(QUARANTINE, rows, BATCH, [batch_id])
    else:
        wh.publish(QUARANTINE, rows, [BATCH])


def _days(wh: Warehouse) -> DataFrame:
    return wh.read_or_empty(DAYS, DAYS_SCHEMA)


def day_sums_handler(wh: Warehouse) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: adds its counted rows to the open days, the others to quarantine.

    Rows of a day that was already reported go to quarantine too, with reason
    'reported'. The sums combine before the shuffle, so a busy day is no heavy
    group, and the table has one row per sale day, however many rows arrive.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = _days(wh)
        done = days.agg(F.max("last_batch")).first()[0]
        if done is not None and done >= batch_id:
            return
        closed = F.broadcast(days.where("reported_by IS NOT NULL").select("sale_date", F.lit("reported").alias("_reported")))
        rows = with_reason(batch).join(closed, "sale_date", "left").withColumn("reason", F.coalesce("reason", "_reported"))
        new = rows.where("reason IS NULL").groupBy("sale_date").agg(
            F.coalesce(F.sum("Revenue"), F.lit(0)).alias("revenue"), F.count(F.lit(1)).alias("sale_rows")
        ).checkpoint()
        # A batch with as many rows as were counted has none for the quarantine.
        if batch.count() > (new.agg(F.sum("sale_rows")).first()[0] or 0):
            _keep_batch(wh, rows.where("reason IS NOT NULL").select(*batch.columns, "reason"), batch_id)
        both = days.drop("last_batch").unionByName(new, allowMissingColumns=True).groupBy("sale_date").agg(
            F.sum("revenue").alias("revenue"), F.sum("sale_rows").alias("sale_rows"), F.max("reported_by").alias("reported_by")
        )
        wh.publish(DAYS, both.withColumn("last_batch", F.lit(batch_id).cast("long")).coalesce(1))

    return handle


def report_days(wh: Warehouse, until: Column, run: int) -> DataFrame:
    """Reports the open days that close at or before ``until``, under the number ``run``.

    Returns all days reported so far. Running it again reports nothing twice.
    """
    due = F.col("reported_by").isNull() & (day_close("sale_date") <= until)
    days = _days(wh).withColumn("reported_by", F.when(due, F.lit(run)).otherwise(F.col("reported_by")))
    return wh.publish(DAYS, days.coalesce(1)).where("reported_by IS NOT NULL")
