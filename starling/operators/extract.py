"""Selecting the rows a load works on.

Bounds are literals, so the comparisons reach the Parquet scan as pushed
filters and whole row groups outside the range are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def above_mark(feed: DataFrame, mark: str | None) -> DataFrame:
    """Rows whose Date_ID is greater than the mark (every dated row without one)."""
    dated = F.col("Date_ID").isNotNull()
    return feed.where(dated if mark is None else dated & (F.col("Date_ID") > F.lit(mark)))


def up_to_mark(feed: DataFrame, mark: str | None) -> DataFrame:
    """Rows already covered by the mark: Date_ID at or below it (none without one)."""
    if mark is None:
        return feed.where(F.lit(False))
    return feed.where(F.col("Date_ID").isNotNull() & (F.col("Date_ID") <= F.lit(mark)))


def date_range(feed: DataFrame, low: str, high: str) -> DataFrame:
    """Rows with ``low < Date_ID <= high``, for a backfill of a chosen range."""
    return feed.where(
        F.col("Date_ID").isNotNull() & (F.col("Date_ID") > F.lit(low)) & (F.col("Date_ID") <= F.lit(high))
    )


def arrived_after(feed: DataFrame, moment: Column | None) -> DataFrame:
    """Rows that reached staging strictly after ``moment`` (all rows without one)."""
    if moment is None:
        return feed
    return feed.where(F.col("landed_at") > moment)


def late_behind_mark(feed: DataFrame, mark: str | None, moment: Column | None) -> DataFrame:
    """Rows that arrived after the last load but are dated at or below its mark.

    A Date_ID extract never sees them: late sales and restatements.
    """
    return up_to_mark(arrived_after(feed, moment), mark)
