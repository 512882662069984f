"""The gold star of one warehouse and the runs that keep it current.

A refresh takes one increment from bronze through silver to the four
dimensions and the fact, and records the new high-water mark last. Each
table is republished by writing a new folder and repointing the catalog,
in dependency order (dimensions, then fact, then mark). Every step is an
idempotent Type 1 merge, so a run that stopped anywhere is finished by
running it again: it finds the mark unmoved, re-merges the same increment,
adds no member twice and changes no key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.carsales import DIMENSIONS, FACT_COLUMNS, GIVEN_GOLD, GOLD_TABLES, SALES, SOURCE_NAME, WATERMARKS
from starling.operators.enrich import enrich, validate
from starling.operators.extract import above_mark, arrived_after
from starling.plans.dimensions import empty_dimension, members_by_dimension, merge_members, replay_members
from starling.plans.fact import BLOCK, empty_fact, fact_source, merge_fact, merge_fact_blocks, touched_blocks, with_block
from starling.session import scratch_root
from starling.sources.marks import HISTORY_SCHEMA, current_mark, last_success, now, run_row
from starling.sources.tables import table_path, write_parquet
from starling.sources.warehouse import Warehouse

LOAD_RUNS = "load_runs"
LOAD_STARTS = "a load starts"
# Rows and revenue per fact block, kept next to the fact and updated with it.
FACT_STATS = "fact_block_stats"


def block_stats(fact: DataFrame) -> DataFrame:
    """Rows and revenue of each block of a fact stored in blocks."""
    return fact.groupBy(BLOCK).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("Revenue").cast("long").alias("revenue_sum")
    )


class GoldTablesExist(RuntimeError):
    """An initial load found gold tables already present."""


class Star:
    """Gold tables, silver, bronze increments and load runs under one root."""

    def __init__(self, warehouse: Warehouse, source: str = SOURCE_NAME):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.source = source

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "star") -> "Star":
        """A star in a new folder of the shared scratch area, with its own schema."""
        root = scratch_root(spark, purpose)
        schema = f"gold_{root.rsplit('-', 1)[-1]}"
        return cls(Warehouse(spark, root, schema))

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Star":
        """The star kept at ``root``: as its last run left it, or new where there is none."""
        return cls(Warehouse.open(spark, root))

    @classmethod
    def apart(cls, spark: SparkSession, root: str) -> "Star":
        """The star kept at ``root``, whose changes only this object sees until they are recorded."""
        return cls(Warehouse.open(spark, root, f"apart_{uuid.uuid4().hex[:12]}"))

    # -- state ---------------------------------------------------------
    def attach_given(self, folder: str, tables: list[str] | None = None) -> "Star":
        """Register delivered gold tables and load history as the current state.

        The delivered files are only read; every later state is written to
        new folders under this star's root.
        """
        for name in tables if tables is not None else GOLD_TABLES:
            self.wh.attach(name, table_path(folder, GIVEN_GOLD[name]))
        self.wh.attach(LOAD_RUNS, table_path(folder, WATERMARKS))
        return self

    def history(self) -> DataFrame:
        return self.wh.read_or_empty(LOAD_RUNS, HISTORY_SCHEMA)

    def mark(self) -> str | None:
        return current_mark(self.history(), self.source)

    def last_success(self):
        return last_success(self.history(), self.source)

    def dimension(self, name: str) -> DataFrame:
        dim = next(d for d in DIMENSIONS if d.name == name)
        return self.wh.table(name) if self.wh.exists(name) else empty_dimension(self.spark, dim)

    def dimensions(self) -> dict[str, DataFrame]:
        return {d.name: self.dimension(d.name) for d in DIMENSIONS}

    def fact(self) -> DataFrame:
        """The fact's columns, without the storage block."""
        return self.wh.table(SALES.name).select(*FACT_COLUMNS) if self.wh.exists(SALES.name) else empty_fact(self.spark)

    def publish_fact(self, fact: DataFrame) -> DataFrame:
        """Write the whole fact anew, stored in date-key blocks, and its block stats."""
        self.wh.publish(SALES.name, with_block(fact), [BLOCK])
        self.wh.publish(FACT_STATS, block_stats(self.wh.table(SALES.name)))
        return self.fact()

    def record_mark(self, last_load: str | None, at: int | None = None) -> DataFrame:
        """Append a successful run with ``last_load`` to the load history; returns its row."""
        run = run_row(self.spark, self.source, last_load, at=at)
        self.wh.publish(LOAD_RUNS, self.history().select(*HISTORY_SCHEMA.fieldNames()).unionByName(run))
        return run

    def before_last_load(self) -> int:
        """The state of all tables that the latest load started from."""
        record = self.wh.record
        return next(n for n in reversed(record.numbers()) if record.read(n).note == LOAD_STARTS)

    def undo(self, number: int) -> None:
        """Brings back every table and the mark as they were in state ``number``.

        Running it again, also after a stop midway, leads to the same tables.
        """
        self.wh.restore(number)

    # -- layers --------------------------------------------------------
    def land_bronze(self, rows: DataFrame, label: str = "increment") -> DataFrame:
        """Write an extract as a new bronze folder and read it back."""
        path = f"{self.wh.root}/bronze/{label}-{uuid.uuid4().hex[:12]}"
        write_parquet(rows, path)
        return self.spark.read.parquet(path)

    def publish_silver(self, bronze: DataFrame) -> DataFrame:
        """Silver for this run, replacing the previous silver."""
        return self.wh.publish("silver", enrich(bronze))

    # -- loads ---------------------------------------------------------
    def merge_dimensions(self, rows: DataFrame) -> dict[str, DataFrame]:
        """Type 1 merge of ``rows`` into each dimension, each published in turn."""
        members = members_by_dimension(rows, DIMENSIONS)
        for dim in DIMENSIONS:
            self.wh.publish(dim.name, merge_members(self.dimension(dim.name), members[dim.name], dim))
        return self.dimensions()

    def merge_fact(self, rows: DataFrame, prepare: Callable[[DataFrame], DataFrame] = lambda fact: fact) -> DataFrame:
        """Upsert ``rows`` into the fact through the published dimensions.

        A fact stored in blocks has only the blocks the batch touches read,
        merged and repointed; any other fact (a delivered one, say) is
        merged whole and stored in blocks from then on. ``prepare`` may change
        or remove stored rows of the touched days first.
        """
        dims = self.dimensions()
        if BLOCK not in self.wh.partition_columns(SALES.name):
            return self.publish_fact(merge_fact(prepare(self.fact()), rows, dims))
        blocks = touched_blocks(rows, dims["dim_date"])
        if not blocks:
            return self.fact()
        merged = merge_fact_blocks(self.wh.table(SALES.name), rows, dims, blocks, prepare)
        fact = self.wh.publish_partitions(SALES.name, merged, BLOCK, blocks)
        # Stats of the rewritten blocks come from a read of those blocks only.
        fresh = block_stats(fact.where(F.col(BLOCK).isin(blocks)))
        if self.wh.exists(FACT_STATS):
            kept = self.wh.table(FACT_STATS).where(~F.col(BLOCK).isin(blocks))
            self.wh.publish(FACT_STATS, kept.unionByName(fresh))
        else:
            self.wh.publish(FACT_STATS, block_stats(fact))
        return self.fact()

    def refresh(self, feed: DataFrame, stop_after: str | None = None, by_arrival: bool = False, read_at: int | None = None, only_valid: bool = False) -> DataFrame:
        """Load the increment above the mark into all five tables, then move the mark.

        With ``by_arrival`` the increment is instead every row that reached
        staging after the last successful run, whatever its sale day,
        so late and restated sales are loaded too; the mark then never moves
        backwards. ``read_at`` is a time just before ``feed`` was opened. The
        run is recorded with it, so the next load by arrival also takes rows
        that land while this one runs.
        ``stop_after='dimensions'`` ends the run once the dimensions are
        published, as an interrupted run would; running ``refresh`` again
        completes it.
        With ``only_valid`` the rows that fail a rule go to ``quarantine`` under
        the star's root, with their reason, and the rest is loaded.
        """
        read_at = now() if read_at is None else read_at
        self.wh.snapshot(LOAD_STARTS)
        mark = self.mark()
        increment = arrived_after(feed, self.last_success()) if by_arrival else above_mark(feed, mark)
        if only_valid:
            checked = self.land_bronze(validate(increment), "checked")
            invalid = checked.where("NOT is_valid").drop("is_valid")
            write_parquet(invalid, f"{self.wh.root}/quarantine/load-{uuid.uuid4().hex[:12]}")
            increment = checked.where("is_valid").drop("is_valid", "reject_reason")
        bronze = self.land_bronze(increment)
        silver = self.publish_silver(bronze)
        self.merge_dimensions(silver)
        if stop_after == "dimensions":
            return self.summary()
        self.merge_fact(silver)
        self.move_mark(bronze, read_at)
        return self.summary()

    def move_mark(self, bronze: DataFrame, read_at: int) -> None:
        """Records a successful run over ``bronze``; the mark never moves backwards."""
        top, mark = bronze.agg(F.max("Date_ID")).first()[0], self.mark()
        self.record_mark(max(top, mark) if (top is not None and mark is not None) else (top or mark), read_at)

    def initial_load(self, rows: DataFrame, mark: str | None) -> DataFrame:
        """Build all five tables from empty over ``rows`` and record ``mark``.

        Refuses when any gold table exists, since starting again from empty
        would restart the surrogate keys at 1.
        """
        present = [t for t in GOLD_TABLES if self.wh.exists(t)]
        if present:
            raise GoldTablesExist(f"gold tables already exist: {', '.join(present)}")
        # The history is already landed as files: silver is derived from it
        # directly rather than from a second copy in bronze.
        silver = self.publish_silver(rows)
        dims = self.merge_dimensions(silver)
        self.publish_fact(fact_source(silver, dims))
        self.record_mark(mark)
        return self.summary()

    def rebuild(self, feed: DataFrame) -> DataFrame:
        """Rebuild all five tables from empty by replaying the feed month by month.

        A month is the first eight characters of Date_ID; rows with shorter
        ids belong to no month. Computed as one pass that equals the
        month-by-month merges, then the mark is set to the last replayed day.
        """
        month = F.when(F.length("Date_ID") >= 8, F.substring("Date_ID", 1, 8))
        silver = self.publish_silver(feed.where(month.isNotNull()))
        members = members_by_dimension(silver, DIMENSIONS, month)
        for dim in DIMENSIONS:
            self.wh.publish(dim.name, replay_members(empty_dimension(self.spark, dim), members[dim.name], dim))
        self.publish_fact(fact_source(silver, self.dimensions()))
        self.record_mark(silver.agg(F.max("Date_ID")).first()[0])
        return self.wh.table(DIMENSIONS[0].name)

    def summary(self) -> DataFrame:
        """Rows per gold table and the fact's revenue total.

        The fact's figures are summed from its block stats when it has them
        (one row per block), so a refresh does not scan the whole fact to
        report them; a delivered fact without stats is counted directly.
        """
        parts = []
        for name in GOLD_TABLES:
            if name == SALES.name and self.wh.exists(FACT_STATS):
                totals = self.wh.table(FACT_STATS).agg(
                    F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("row_count"),
                    F.sum("revenue_sum").cast("long").alias("revenue_sum"),
                )
            else:
                t = self.wh.table(name) if self.wh.exists(name) else None
                if t is None:
                    t = self.fact() if name == SALES.name else self.dimension(name)
                revenue = F.sum("Revenue") if name == SALES.name else F.lit(None)
                totals = t.agg(F.count(F.lit(1)).alias("row_count"), revenue.cast("long").alias("revenue_sum"))
            parts.append(totals.select(F.lit(name).alias("table_name"), "row_count", "revenue_sum"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

