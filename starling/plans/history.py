"""What a Type 1 star forgets: the names its branches had, and the revenue its loads reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starling.carsales import GRAIN_IDS, RAW_COLUMNS, SOURCE_NAME, WATERMARKS
from starling.functions import month_prefix, sale_date
from starling.operators.keys import number_densely
from starling.operators.lookup import lookup_join
from starling.plans.star import Star
from starling.sources.tables import read_feed, read_given

BRANCH_HISTORY = "dim_branch_history"
SALES_BY_VERSION = "fact_sales_by_branch_version"


# -- branch names over time ---------------------------------------------------
def branch_days(sales: DataFrame) -> DataFrame:
    """(branch_id, day, version, starts, name) for each day on which a branch sold.

    Names are compared without outer spaces and in lower case; a day has its
    greatest one. A version starts on each day whose name differs from the last
    known one. Days are few per branch however many sales it has, so a
    branch with a large share of the rows is no large group.
    """
    plain = F.lower(F.trim("BranchName"))
    named = F.max(F.when(F.col("BranchName").isNotNull(), F.struct(plain.alias("plain"), F.col("BranchName").alias("name"))))
    days = sales.groupBy(F.col("Branch_ID").alias("branch_id"), "day").agg(named.alias("named"))
    earlier = Window.partitionBy("branch_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy("branch_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    before = F.last("named.plain", ignorenulls=True).over(earlier)
    days = days.withColumn("starts", F.col("named.plain").isNotNull() & ~F.col("named.plain").eqNullSafe(before))
    # Days before the first name belong to the first version.
    version = F.greatest(F.lit(1), F.sum(F.col("starts").cast("int")).over(until))
    return days.select("branch_id", "day", version.alias("version"), "starts", F.col("named.name").alias("name"))


def publish_branch_history(star: Star, feed: DataFrame) -> DataFrame:
    """Writes the branch dimension with its history and the sales with their version's key.

    A sale whose branch or day is unknown keeps a NULL key. Returns each
    version with the number and revenue of its sales.
    """
    sales = feed.withColumn("day", sale_date("Date_ID"))
    days = branch_days(sales.where("Branch_ID IS NOT NULL AND day IS NOT NULL")).checkpoint()
    versions = days.groupBy("branch_id", "version").agg(
        F.max("name").alias("BranchName"), F.min(F.when(F.col("starts"), F.col("day"))).alias("start")
    )
    in_order = Window.partitionBy("branch_id").orderBy("version")
    versions = versions.select(
        "branch_id",
        "version",
        "BranchName",
        F.when(F.col("version") > 1, F.col("start")).alias("valid_from"),
        F.date_sub(F.lead("start").over(in_order), 1).alias("valid_to"),
    )
    dimension = star.wh.publish(BRANCH_HISTORY, number_densely(versions, ["branch_id", "version"], "branch_version_key"))

    keys = days.join(dimension, ["branch_id", "version"])
    keys = keys.select(F.col("branch_id").alias("_branch"), F.col("day").alias("_day"), "branch_version_key")
    keyed = lookup_join(sales, keys, (F.col("Branch_ID") == F.col("_branch")) & (F.col("day") == F.col("_day")))
    fact = star.wh.publish(SALES_BY_VERSION, keyed.select(*RAW_COLUMNS, "branch_version_key"))
    totals = fact.groupBy("branch_version_key").agg(
        F.count(F.lit(1)).alias("sale_rows"), F.coalesce(F.sum("Revenue"), F.lit(0)).cast("long").alias("revenue")
    )
    return dimension.join(totals, "branch_version_key").select(
        "branch_version_key", "branch_id", "BranchName", "valid_from", "valid_to", "sale_rows", "revenue"
    )


def branch_history_star(spark: SparkSession, folder: str) -> DataFrame:
    """Each name a branch had, from when to when, and what was sold under it."""
    return publish_branch_history(Star.fresh(spark, "branch-history"), read_feed(spark, folder))


# -- revenue as each load reported it -------------------------------------------
def first_known(feed: DataFrame, loads: DataFrame) -> DataFrame:
    """Adds ``load_at``, the first load that knew a row; rows that none knew are left out.

    ``loads`` has the columns ``load_at`` and ``last_load``. A load knows what
    had landed by then, up to the greatest Date_ID that it or an earlier one loaded.
    """
    # The first load to reach each Date_ID: an ordered pass over the distinct ids only.
    ids = feed.select("Date_ID").distinct().select("Date_ID", F.lit(None).cast("timestamp").alias("reached"))
    marks = loads.where("last_load IS NOT NULL").groupBy(F.col("last_load").alias("Date_ID")).agg(F.min("load_at").alias("reached"))
    later = Window.orderBy("Date_ID").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    reached = ids.withColumn("wanted", F.lit(True)).unionByName(marks.withColumn("wanted", F.lit(False)))
    reached = reached.withColumn("reached", F.min("reached").over(later)).where("wanted AND reached IS NOT NULL").drop("wanted")

    # The first load after a row landed: loads are listed under each day since the one before.
    times = loads.select("load_at").distinct().withColumn("previous", F.lag("load_at").over(Window.orderBy("load_at")))
    first_day = F.lit(times.agg(F.to_date(F.min("load_at"))).first()[0]).cast("date")
    since = F.to_date(F.coalesce("previous", "load_at"))
    spans = times.select("previous", F.col("load_at").alias("next_load"), F.explode(F.sequence(since, F.to_date("load_at"))).alias("day"))
    landed = F.greatest(F.to_date("landed_at"), first_day)
    within = (landed == F.col("day")) & (F.col("landed_at") <= F.col("next_load"))
    within &= F.col("previous").isNull() | (F.col("landed_at") > F.col("previous"))
    known = lookup_join(lookup_join(feed, reached, "Date_ID", "inner"), spans, within, "inner")
    return known.select(*feed.columns, F.greatest("reached", "next_load").alias("load_at"))


def reported_revenue(feed: DataFrame, loads: DataFrame) -> DataFrame:
    """Sales and revenue per load and sale month as known then, and the change since the load before.

    A sale counts with its greatest revenue so far. Only changes are
    summed per load, so the feed is read once, not once per load.
    """
    known = first_known(feed.where(F.length("Date_ID") >= 8), loads)
    sales = known.groupBy(*GRAIN_IDS, "load_at").agg(F.max("Revenue").alias("revenue"))
    one_sale = Window.partitionBy(*GRAIN_IDS).orderBy("load_at")
    sales = sales.withColumn("revenue", F.coalesce(F.max("revenue").over(one_sale), F.lit(0)))
    before = F.lag("revenue").over(one_sale)
    changes = sales.select(
        month_prefix("Date_ID").alias("sale_month"),
        "load_at",
        (F.col("revenue") - F.coalesce(before, F.lit(0))).alias("change"),
        before.isNull().cast("long").alias("added"),
    )
    changes = changes.groupBy("sale_month", "load_at").agg(F.sum("change").alias("change"), F.sum("added").alias("added")).checkpoint()

    # A month is reported by every load from the first that knew one of its sales.
    times = [r[0] for r in loads.select(F.unix_micros("load_at")).distinct().collect()]
    later = F.filter(F.lit(times).cast("array<bigint>"), lambda t: t >= F.unix_micros("first"))
    months = changes.groupBy("sale_month").agg(F.min("load_at").alias("first"))
    grid = months.select("sale_month", F.explode(later).alias("t")).select("sale_month", F.timestamp_micros("t").alias("load_at"))
    so_far = Window.partitionBy("sale_month").orderBy("load_at")
    return grid.join(changes, ["sale_month", "load_at"], "left").select(
        "load_at",
        "sale_month",
        F.sum("added").over(so_far).cast("long").alias("sales"),
        F.sum("change").over(so_far).cast("long").alias("revenue"),
        F.coalesce("change", F.lit(0)).cast("long").alias("revenue_change"),
    )


def reported_revenue_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue of each sale month as every past load of the feed reported it."""
    runs = read_given(spark, folder, WATERMARKS).where((F.col("source_name") == SOURCE_NAME) & (F.col("status") == "succeeded"))
    return reported_revenue(read_feed(spark, folder), runs.select(F.col("updated_at").alias("load_at"), "last_load"))
