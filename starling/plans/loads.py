"""Load jobs over a folder of delivered tables.

Each job takes the session and the folder holding ``carsales_raw``,
``watermarks`` and the current ``gold_*`` tables, works in a fresh star
under the shared scratch area, publishes what it builds there and returns
the published table read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.carsales import BRANCH, DATE, DEALER, GIVEN_GOLD, GOLD_TABLES, MODEL, SALES
from starling.operators.extract import above_mark, late_behind_mark, up_to_mark
from starling.plans.dimensions import batch_states, empty_dimension, merge_dimension, state_after
from starling.plans.fact import repair_fact
from starling.plans.star import LOAD_RUNS, Star
from starling.session import scratch_root
from starling.sources.marks import HISTORY_SCHEMA, now
from starling.sources.tables import read_feed, table_path
from starling.sources.warehouse import Warehouse, quoted
from starling.spec import Dimension


def _increment(spark: SparkSession, folder: str, star: Star) -> DataFrame:
    return above_mark(read_feed(spark, folder), star.mark())


def _merge_one(spark: SparkSession, folder: str, dim: Dimension) -> DataFrame:
    star = Star.fresh(spark, dim.name).attach_given(folder, [dim.name])
    merged = merge_dimension(star.dimension(dim.name), _increment(spark, folder, star), dim)
    return star.wh.publish(dim.name, merged)


def dim_branch_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 merge of the open increment into the branch dimension."""
    return _merge_one(spark, folder, BRANCH)


def dim_dealer_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 merge of the open increment into the dealer dimension."""
    return _merge_one(spark, folder, DEALER)


def dim_model_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge of the increment's models, categories derived from the ids."""
    return _merge_one(spark, folder, MODEL)


def dim_date_merge(spark: SparkSession, folder: str) -> DataFrame:
    """New sale days of the increment added to the date dimension."""
    return _merge_one(spark, folder, DATE)


def fact_sales_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The four dimension merges, then the fact upsert at its grain."""
    star = Star.fresh(spark, "fact").attach_given(folder)
    rows = _increment(spark, folder, star)
    star.merge_dimensions(rows)
    return star.merge_fact(rows)


def _initial_one(spark: SparkSession, folder: str, dim: Dimension) -> DataFrame:
    star = Star.fresh(spark, dim.name).attach_given(folder, [])
    rows = up_to_mark(read_feed(spark, folder), star.mark())
    built = merge_dimension(empty_dimension(spark, dim), rows, dim)
    return star.wh.publish(dim.name, built)


def dim_branch_initial(spark: SparkSession, folder: str) -> DataFrame:
    """The branch dimension built from empty over all sales up to the mark."""
    return _initial_one(spark, folder, BRANCH)


def dim_dealer_initial(spark: SparkSession, folder: str) -> DataFrame:
    """The dealer dimension built from empty over all sales up to the mark."""
    return _initial_one(spark, folder, DEALER)


def dim_model_initial(spark: SparkSession, folder: str) -> DataFrame:
    """The model dimension built from empty over all sales up to the mark."""
    return _initial_one(spark, folder, MODEL)


def dim_date_initial(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension built from empty over all sales up to the mark."""
    return _initial_one(spark, folder, DATE)


def star_initial(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """All five gold tables built from empty up to the mark; the mark recorded.

    With a ``location`` the star is kept there, later sessions find it, and a
    second initial load of it is refused.
    """
    star = Star.at(spark, location) if location else Star.fresh(spark, "initial")
    mark = star.attach_given(folder, []).mark()
    return star.initial_load(up_to_mark(read_feed(spark, folder), mark), mark)


def fact_sales_initial(spark: SparkSession, folder: str) -> DataFrame:
    """The fact built from empty, through dimensions built from empty."""
    star = Star.fresh(spark, "initial").attach_given(folder, [])
    mark = star.mark()
    star.initial_load(up_to_mark(read_feed(spark, folder), mark), mark)
    return star.fact()


def star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One refresh of the open increment through all layers; mark moved last."""
    star = Star.fresh(spark, "refresh").attach_given(folder)
    read_at = now()
    return star.refresh(read_feed(spark, folder), read_at=read_at)


def star_refresh_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """One refresh of every row landed after the last successful load.

    Unlike the Date_ID mark, this takes late sales and restatements dated
    in already-loaded days: they update their grains in the fact.
    """
    star = Star.fresh(spark, "refresh-arrival").attach_given(folder)
    read_at = now()
    return star.refresh(read_feed(spark, folder), by_arrival=True, read_at=read_at)


def star_restart(spark: SparkSession, folder: str) -> DataFrame:
    """A refresh interrupted after the dimensions, then run again to the end."""
    star = Star.fresh(spark, "restart").attach_given(folder)
    feed = read_feed(spark, folder)
    star.refresh(feed, stop_after="dimensions")
    return star.refresh(feed)


def fact_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with each grain once, written anew and the table repointed."""
    star = Star.fresh(spark, "repair").attach_given(folder, [SALES.name])
    return star.publish_fact(repair_fact(star.fact()))


def fact_backfill_late(spark: SparkSession, folder: str) -> DataFrame:
    """Merge rows that arrived after the last load but are dated behind the mark.

    The dimensions take the late batch first, then the fact; the mark stays.
    """
    star = Star.fresh(spark, "backfill").attach_given(folder)
    late = late_behind_mark(read_feed(spark, folder), star.mark(), star.last_success())
    bronze = star.land_bronze(late, "late")
    star.merge_dimensions(bronze)
    return star.merge_fact(bronze)


def replay_days(star: Star, feed: DataFrame, dim: Dimension, last_day: str | None = None) -> DataFrame:
    """Loads the increment above the mark into one dimension, a sale day at a time.

    All days are computed in one pass. Then each is published in order, together
    with its mark, as a view of that day's state, so a stopped run is continued from
    the last day it published. ``last_day`` ends the run early.
    """
    read_at = now()
    mark = star.mark()
    rows = above_mark(feed, mark)
    states, runs = f"{dim.name}_days", f"{LOAD_RUNS}_days"
    days = sorted(r[0] for r in rows.select("Date_ID").distinct().collect() if last_day is None or r[0] <= last_day)
    if not days:
        return star.dimension(dim.name)
    marks = star.spark.createDataFrame([(d,) for d in days], "day string").select(
        F.lit(star.source).alias("source_name"), F.col("day").alias("last_load"),
        F.timestamp_micros(F.lit(read_at)).alias("updated_at"), F.lit("succeeded").alias("status"), "day",
    )
    changes = batch_states(star.dimension(dim.name), rows, dim, "Date_ID")
    history = star.history().withColumn("day", F.lit(None).cast("string")).unionByName(marks)
    # A stopped run's views go on reading its own tables, so each run has new ones.
    suffix = uuid.uuid4().hex[:8]
    star.wh.publish(f"{states}_{suffix}", changes)
    star.wh.publish(f"{runs}_{suffix}", history.coalesce(1))
    for day in days:
        until = f"'{quoted(day)}'"
        star.wh.publish_queries({
            dim.name: f"SELECT {', '.join(dim.columns)} FROM {{schema}}.{states}_{suffix} WHERE {state_after(until)}",
            LOAD_RUNS: f"SELECT {', '.join(HISTORY_SCHEMA.names)} FROM {{schema}}.{runs}_{suffix} WHERE day IS NULL OR day <= {until}",
        })
    return star.dimension(dim.name)


def replay_daily_branch(spark: SparkSession, folder: str) -> DataFrame:
    """The branch dimension after loading the increment one sale day at a time."""
    star = Star.fresh(spark, "daily").attach_given(folder, [BRANCH.name])
    return replay_days(star, read_feed(spark, folder), BRANCH)


def rebuild_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """Disaster recovery: all five tables rebuilt month by month; returns the branches."""
    star = Star.fresh(spark, "rebuild")
    return star.rebuild(read_feed(spark, folder))


def gold_catalog(spark: SparkSession, folder: str, schema: str = "gold") -> DataFrame:
    """Create the gold schema and register the five star tables at their locations.

    Safe to run again: the schema and tables are created only when missing,
    and a table already registered elsewhere is repointed. Returns one row
    per table with its location and row count.
    """
    wh = Warehouse(spark, scratch_root(spark, "catalog"), schema)
    for name in GOLD_TABLES:
        wh.register(name, table_path(folder, GIVEN_GOLD[name]))
    rows = [(t, wh.location(t)) for t in GOLD_TABLES]
    listing = spark.createDataFrame(rows, "table_name string, location string")
    return listing.join(Star(wh).summary(), "table_name").select(
        F.lit(schema).alias("schema_name"), "table_name", "location", "row_count"
    )
