"""Streaming jobs over a folder of delivered tables.

Each job reads the raw feed of ``folder`` as a file stream, runs until every
file present has been processed (an available-now trigger, which a
scheduler can start again and again), and returns what its sink holds.
Progress lives in a checkpoint under the shared scratch area, so a stopped
run resumes where it left off: file sinks commit each trigger once, and
``foreachBatch`` handlers are merges that give the same table when a batch
is handed over again after a failure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.carsales import BRANCH, RAW_COLUMNS, RAW_SCHEMA, SOURCE_NAME, WATERMARKS
from starling.functions import latest
from starling.operators.enrich import enrich
from starling.operators.extract import arrived_after
from starling.operators.merge import upsert_grain, upsert_members
from starling.plans.star import Star
from starling.sources.marks import last_success
from starling.sources.tables import read_given, table_path
from starling.sources.warehouse import Warehouse
from starling.streaming.daily import day_sums_handler, quarantined, report_days
from starling.streaming.feed import feed_stream, for_each_batch, to_parquet

# The eight columns that make two deliveries the same sale record.
RECORD_COLUMNS = [c for c in RAW_COLUMNS if c != "landed_at"]


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed as a stream, be it one file or a folder of part files.

    A run takes its whole backlog as one batch, so results do not depend on
    how the feed is split into files.
    """
    path = table_path(folder, SOURCE_NAME)
    # A file stream takes a single file only by way of a pattern.
    return feed_stream(spark, f"{path[:-1]}[{path[-1]}]")


def _since_last_load(spark: SparkSession, folder: str) -> DataFrame:
    """The feed stream from the end of the last successful batch load on."""
    moment = last_success(read_given(spark, folder, WATERMARKS), SOURCE_NAME)
    return arrived_after(_feed(spark, folder), moment)


def _star(spark: SparkSession, purpose: str) -> Star:
    return Star.fresh(spark, purpose)


# -- stateless: files in, files out -------------------------------------
def silver_stream(feed: DataFrame) -> DataFrame:
    """Silver rows of a feed stream: the batch enrichment, row by row."""
    return enrich(feed)


def raw_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver maintained from the feed as files arrive."""
    root = _star(spark, "stream-silver").wh.root
    to_parquet(silver_stream(_feed(spark, folder)), f"{root}/silver", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/silver")


def extract_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze appended with every row that reached staging after the last load."""
    root = _star(spark, "stream-bronze").wh.root
    to_parquet(_since_last_load(spark, folder), f"{root}/bronze", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/bronze")


def late_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the daily totals leave out (no real sale day, or landed after the day closed)."""
    root = _star(spark, "stream-quarantine").wh.root
    to_parquet(quarantined(_feed(spark, folder)), f"{root}/quarantine", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/quarantine")


# -- tables merged per micro-batch ----------------------------------------
def close_days(wh: Warehouse, feed: DataFrame, until: Column, run: int) -> DataFrame:
    """One run of the daily stream: takes in what ``feed`` has new, then reports the days closed ``until`` then.

    Runs share the warehouse, which also holds the stream's checkpoint. Returns
    all days reported so far.
    """
    for_each_batch(feed, day_sums_handler(wh), f"{wh.root}/_checkpoint")
    return report_days(wh, until, run).select("sale_date", F.col("reported_by").alias("run"), "revenue", "sale_rows")


def daily_revenue_late_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per sale day, each day reported once after it closes.

    The run covers the feed up to its latest arrival.
    """
    wh = _star(spark, "stream-daily").wh
    latest = read_given(spark, folder, SOURCE_NAME).agg(F.unix_micros(F.max("landed_at"))).first()[0]
    return close_days(wh, _feed(spark, folder), F.timestamp_micros(F.lit(latest)), 1).drop("run")


def _republish(star: Star, table: str, build: Callable[[DataFrame, DataFrame], DataFrame], schema: T.StructType):
    """A batch handler that republishes ``table`` as ``build(current, batch)``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        star.wh.publish(table, build(star.wh.read_or_empty(table, schema), batch))

    return handle


TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("Branch_ID", T.StringType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("sale_rows", T.LongType()),
        T.StructField("last_landed", T.TimestampType()),
    ]
)


def branch_totals(feed: DataFrame) -> DataFrame:
    """Running revenue, rows and latest arrival per branch (NULL its own branch).

    A streaming aggregation: partial sums are combined before the shuffle,
    and Spark's state holds one row per branch.
    """
    return feed.groupBy("Branch_ID").agg(
        F.coalesce(F.sum("Revenue"), F.lit(0)).cast("long").alias("revenue"),
        F.count(F.lit(1)).alias("sale_rows"),
        F.max("landed_at").alias("last_landed"),
    )


def branch_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Branch totals kept current: each trigger replaces the rows of branches that changed."""
    star = _star(spark, "stream-totals")

    def replace_changed(current: DataFrame, changed: DataFrame) -> DataFrame:
        return upsert_grain(current, changed, ["Branch_ID"], ["revenue", "sale_rows", "last_landed"])

    handle = _republish(star, "branch_totals", replace_changed, TOTALS_SCHEMA)
    for_each_batch(branch_totals(_feed(spark, folder)), handle, f"{star.wh.root}/_checkpoint", mode="update")
    return star.wh.table("branch_totals").select(*TOTALS_SCHEMA.fieldNames())


# Records are stored by sale day: copies of a record share their Date_ID, so
# a batch only ever changes the days it holds. Ids that are not a well-formed
# day share block -1.
RECORD_DAY = "record_day"
# A day with more rows than this is reduced and written in several parts.
ROWS_PER_PART = 1_000_000


def record_day() -> Column:
    return F.when(F.col("Date_ID").rlike("^DT[0-9]{8}$"), F.substring("Date_ID", 3, 8).cast("long")).otherwise(F.lit(-1))


def first_arrivals(current: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per sale record (NULL equal to NULL) with its earliest ``landed_at``, gathered by ``record_day``.

    The rows are shuffled once, by day, which also suits a table stored by day.
    """
    both = current.select(*RAW_COLUMNS).unionByName(batch.select(*RAW_COLUMNS)).withColumn(RECORD_DAY, record_day())
    large = both.groupBy(RECORD_DAY).count().where(F.col("count") > ROWS_PER_PART).collect()
    parts = [F.lit(v) for day, n in large for v in (day, -(-n // ROWS_PER_PART))]
    n_parts = F.coalesce(F.create_map(*parts)[F.col(RECORD_DAY)], F.lit(1)) if parts else F.lit(1)
    dealt = both.withColumn("_part", F.pmod(F.xxhash64(*RECORD_COLUMNS), n_parts)).repartition(RECORD_DAY, "_part")
    return dealt.groupBy(RECORD_DAY, "_part", *RECORD_COLUMNS).agg(F.min("landed_at").alias("landed_at")).select(*RAW_COLUMNS)


def dedupe_handler(star: Star, table: str = "sale_records") -> Callable[[DataFrame, int], None]:
    """Per micro-batch: fold the batch into the stored first arrivals of the days it touches."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = star.land_bronze(batch, f"batch-{batch_id}")
        days = sorted(r[0] for r in rows.select(record_day()).distinct().collect())
        if not days:
            return
        if not star.wh.exists(table):
            merged = first_arrivals(star.spark.createDataFrame([], RAW_SCHEMA), rows)
            star.wh.publish(table, merged.withColumn(RECORD_DAY, record_day()), [RECORD_DAY], gathered=True)
            return
        current = star.wh.table(table).where(F.col(RECORD_DAY).isin(days))
        merged = first_arrivals(current, rows).withColumn(RECORD_DAY, record_day())
        star.wh.publish_partitions(table, merged, RECORD_DAY, days, gathered=True)

    return handle


def dedupe_resent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sale records without their re-sent copies, each with its first arrival time."""
    star = _star(spark, "stream-dedupe")
    for_each_batch(_feed(spark, folder), dedupe_handler(star), f"{star.wh.root}/_checkpoint")
    return star.wh.table("sale_records").select(*RAW_COLUMNS)


SEEN_TABLE = "dim_branch_latest"
SEEN_SCHEMA = T.StructType(
    [
        T.StructField("branch_id", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("Date_ID", T.StringType()),
        T.StructField("BranchName", T.StringType()),
    ]
)


def latest_names(seen: DataFrame, rows: DataFrame) -> DataFrame:
    """Per branch id, the name of its latest-landed row so far.

    Ties on ``landed_at`` go to the greatest Date_ID, then the greatest
    name, NULLs last. Combining the stored winners with the batch's keeps
    the result independent of how rows were cut into batches.
    """
    order = ["landed_at", "Date_ID", "BranchName"]
    picks = rows.where(F.col("Branch_ID").isNotNull()).select(F.col("Branch_ID").alias("branch_id"), *order)
    best = seen.select("branch_id", *order).unionByName(picks).groupBy("branch_id").agg(latest(*order).alias("_p"))
    return best.select("branch_id", *[F.col(f"_p.{c}").alias(c) for c in order])


def branch_upsert_handler(star: Star) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: Type 1 merge of the batch's branches, keyed after the greatest key.

    The batch is first written to bronze so both uses read the same rows.
    The dimension is published before the latest-name table; a batch
    repeated after a failure between the two finds its ids already keyed
    and computes the same names again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = star.land_bronze(batch.where(F.col("Branch_ID").isNotNull()), f"batch-{batch_id}")
        best = latest_names(star.wh.read_or_empty(SEEN_TABLE, SEEN_SCHEMA), rows)
        touched = rows.select(F.col("Branch_ID").alias("branch_id")).distinct()
        members = best.join(touched, "branch_id", "left_semi").select("branch_id", "BranchName")
        target = star.dimension(BRANCH.name)
        star.wh.publish(
            BRANCH.name, upsert_members(target, members, BRANCH.business_key, ["BranchName"], BRANCH.surrogate_key)
        )
        star.wh.publish(SEEN_TABLE, best)

    return handle


def dim_branch_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The branch dimension kept current from rows arriving after the last load."""
    star = _star(spark, "stream-dim").attach_given(folder, [BRANCH.name])
    for_each_batch(_since_last_load(spark, folder), branch_upsert_handler(star), f"{star.wh.root}/_checkpoint")
    return star.dimension(BRANCH.name).select(*BRANCH.columns)


def fact_upsert_handler(star: Star) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: the four dimension merges, then the fact upsert through them."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = star.land_bronze(batch, f"batch-{batch_id}")
        star.merge_dimensions(rows)
        star.merge_fact(rows)

    return handle


def fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact upserted per micro-batch from rows arriving after the last load."""
    star = _star(spark, "stream-fact").attach_given(folder)
    for_each_batch(_since_last_load(spark, folder), fact_upsert_handler(star), f"{star.wh.root}/_checkpoint")
    return star.fact()
