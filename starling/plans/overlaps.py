"""Loads that run at the same time on one star.

Each load works on its own view of the star and records all its tables as one
new state at the end. If another load has recorded a state meanwhile, the work
is done again on top of that one. So the star is always as if the loads had run
one after the other: no sale is lost and no member gets two keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.carsales import DIMENSIONS, SALES
from starling.operators.extract import above_mark, up_to_mark
from starling.operators.lookup import lookup_join
from starling.plans.star import Star
from starling.session import scratch_root
from starling.sources.marks import now
from starling.sources.tables import read_feed


class Load:
    """One load of the star kept at ``root``.

    Its rows are landed when it starts and stay the same however often it has to
    be tried; another load may move the mark in between.
    """

    def __init__(self, spark: SparkSession, root: str, rows: DataFrame, read_at: int | None = None):
        self.spark, self.root = spark, root
        self.read_at = now() if read_at is None else read_at
        self.star = Star.apart(spark, root)
        self.bronze = self.star.land_bronze(rows, "beside-others")

    def finish(self, tries: int = 10) -> int:
        """Merges the rows and records the result; returns how many tries it took.

        Raises ``FileExistsError`` if other loads were faster each time. Then
        nothing is recorded, and ``finish`` can be called again.
        """
        for attempt in range(1, tries + 1):
            try:
                with self.star.wh.one_change():
                    silver = self.star.publish_silver(self.bronze)
                    self.star.merge_dimensions(silver)
                    self.star.merge_fact(silver)
                    self.star.move_mark(self.bronze, self.read_at)
                return attempt
            except FileExistsError:
                self.star = Star.apart(self.spark, self.root)
                if attempt == tries:
                    raise


def sales_with_ids(star: Star) -> DataFrame:
    """The fact with the business ids that its keys stand for."""
    fact = star.fact()
    for dim in DIMENSIONS:
        ids = star.dimension(dim.name).select(dim.business_key, F.col(dim.surrogate_key).alias("_key"))
        fact = lookup_join(fact, ids, F.col(dim.surrogate_key) == F.col("_key")).drop("_key")
    return fact.select(*[d.business_key for d in DIMENSIONS], *SALES.measures, *SALES.grain)


def overlapping_loads(spark: SparkSession, folder: str, until: str = "DT20230630") -> DataFrame:
    """The fact after two loads that started from the same star, one up to a day and one beyond it."""
    root, feed = scratch_root(spark, "overlapping"), read_feed(spark, folder)
    star = Star.at(spark, root)
    mark = star.attach_given(folder, []).mark()
    star.initial_load(up_to_mark(feed, mark), mark)
    fresh = above_mark(feed, mark)
    loads = [Load(spark, root, up_to_mark(fresh, until)), Load(spark, root, above_mark(fresh, until))]
    for load in loads:
        load.finish()
    return sales_with_ids(Star.at(spark, root))
