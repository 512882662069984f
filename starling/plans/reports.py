"""Reporting queries over the feed (silver semantics) and the gold star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starling.carsales import BRANCH, DEALER, DATE, GIVEN_GOLD, MODEL, SALES
from starling.functions import category_of, month_prefix, revenue_per_unit, sale_date
from starling.operators.keys import position_within
from starling.operators.lookup import lookup_join
from starling.operators.sketches import approx_distinct, approx_quantiles
from starling.session import ensure_checkpoint_dir, scratch_root
from starling.sources.tables import read_feed, read_given, write_parquet


def _per_branch(spark: SparkSession, totals: DataFrame) -> DataFrame:
    """Per-branch totals written to the checkpoint area, so the feed is
    scanned once for both the totals and their grand total. One row per
    branch, however many sales."""
    ensure_checkpoint_dir(spark)
    return totals.checkpoint()


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def revenue_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and fact rows per branch id of the gold star.

    The fact is first reduced to one row per branch key (the hot branch's
    key included), and only those few rows are joined to the dimension.
    """
    per_key = read_given(spark, folder, GIVEN_GOLD[SALES.name]).groupBy("dim_branch_key").agg(
        F.sum("Revenue").alias("r"), F.sum("Units_Sold").alias("u"), F.count(F.lit(1)).alias("n")
    )
    owners = (
        read_given(spark, folder, GIVEN_GOLD[BRANCH.name])
        .where(F.col("branch_id").isNotNull() & F.col("dim_branch_key").isNotNull())
        .select("dim_branch_key", "branch_id")
        .distinct()
    )
    joined = per_key.join(owners, "dim_branch_key", "left")
    return joined.groupBy("branch_id").agg(
        F.sum("r").cast("long").alias("total_revenue"),
        F.sum("u").cast("long").alias("total_units"),
        F.sum("n").cast("long").alias("fact_rows"),
    )


def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and rows per model category and sale month."""
    feed = read_feed(spark, folder).where(F.length("Date_ID") >= 8)
    return feed.groupBy(
        category_of("Model_ID").alias("model_category"), month_prefix("Date_ID").alias("sale_month")
    ).agg(
        F.sum("Revenue").alias("revenue"), F.sum("Units_Sold").alias("units"), F.count(F.lit(1)).alias("rows")
    )


def top_dealers_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-revenue dealers of each branch.

    The ranking window runs over the per-(branch, dealer) totals, so a
    branch contributes one row per dealer, never its raw sales.
    """
    feed = read_feed(spark, folder).where(F.col("Branch_ID").isNotNull() & F.col("Dealer_ID").isNotNull())
    totals = feed.groupBy("Branch_ID", "Dealer_ID").agg(F.sum("Revenue").alias("revenue"))
    order = Window.partitionBy("Branch_ID").orderBy(F.col("revenue").desc_nulls_last(), F.col("Dealer_ID").asc())
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= 3).select("Branch_ID", "rank", "Dealer_ID", "revenue")


def top_models_by_units(spark: SparkSession, folder: str) -> DataFrame:
    """The ten models with the most units over the whole feed."""
    feed = read_feed(spark, folder).where(F.col("Model_ID").isNotNull())
    totals = feed.groupBy("Model_ID").agg(_sum0("Units_Sold").alias("units"), F.sum("Revenue").alias("revenue"))
    order = [F.col("units").desc(), F.col("Model_ID").asc()]
    top = totals.orderBy(*order).limit(10)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "Model_ID", "units", "revenue")


def daily_revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per valid sale day and its running total in date order.

    The running sum is one ordered window over the daily totals: one row per
    calendar day, however large the feed.
    """
    feed = read_feed(spark, folder).withColumn("sale_date", sale_date("Date_ID")).where(F.col("sale_date").isNotNull())
    daily = feed.groupBy("sale_date").agg(_sum0("Revenue").alias("day_revenue"))
    upto = Window.orderBy("sale_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_revenue", F.sum("day_revenue").over(upto).cast("long"))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar month against the calendar month before it."""
    feed = read_feed(spark, folder).withColumn("d", sale_date("Date_ID")).where(F.col("d").isNotNull())
    monthly = feed.groupBy(F.trunc("d", "month").alias("m")).agg(_sum0("Revenue").alias("revenue"))
    prev = monthly.select(F.add_months("m", 1).alias("m"), F.col("revenue").alias("prev_revenue"))
    joined = monthly.join(prev, "m", "left")
    growth = F.when(F.col("prev_revenue") != 0, (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return joined.select(
        F.date_format("m", "yyyy-MM").alias("sale_month"), "revenue", "prev_revenue", growth.cast("double").alias("growth")
    )


def branch_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each branch's revenue and its share of the total."""
    per_branch = _per_branch(spark, read_feed(spark, folder).groupBy("Branch_ID").agg(_sum0("Revenue").alias("revenue")))
    total = per_branch.agg(F.sum("revenue")).first()[0] or 0
    share = F.col("revenue") / F.lit(total) if total != 0 else F.lit(None)
    return per_branch.select("Branch_ID", "revenue", share.cast("double").alias("share"))


def dealer_branch_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dealers and models and the sale rows of each branch."""
    feed = read_feed(spark, folder).where(F.col("Branch_ID").isNotNull())
    return feed.groupBy("Branch_ID").agg(
        F.count_distinct("Dealer_ID").alias("dealers"),
        F.count_distinct("Model_ID").alias("models"),
        F.count(F.lit(1)).alias("sale_rows"),
    )


def revenue_per_unit_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower median and maximum revenue per unit for each model category.

    The median is the value at position ceil(n/2) of the category's sorted
    values, found by a distributed sort rather than by gathering a
    category's values into one task.
    """
    feed = read_feed(spark, folder).where(F.col("Model_ID").isNotNull())
    values = feed.select(
        category_of("Model_ID").alias("model_category"), revenue_per_unit("Revenue", "Units_Sold").alias("rpu")
    ).where(F.col("rpu").isNotNull())
    placed = position_within(values, ["model_category"], [F.col("rpu").asc()], "pos", "n")
    medians = placed.where(F.col("pos") == F.ceil(F.col("n") / 2)).select(
        "model_category", "n", F.col("rpu").alias("median_rpu")
    )
    maxima = values.groupBy("model_category").agg(F.max("rpu").alias("max_rpu"))
    return medians.join(maxima, "model_category").select("model_category", "n", "median_rpu", "max_rpu")


def denormalized_sales(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The gold fact with every dimension's ids and attributes, written for reporting tools."""
    fact = read_given(spark, folder, GIVEN_GOLD[SALES.name])
    out = fact
    for dim in (BRANCH, DEALER, MODEL, DATE):
        t = read_given(spark, folder, GIVEN_GOLD[dim.name]).where(F.col(dim.surrogate_key).isNotNull())
        t = t.withColumnRenamed(dim.surrogate_key, f"_{dim.surrogate_key}")
        out = lookup_join(out, t, out[dim.surrogate_key] == t[f"_{dim.surrogate_key}"])
    view = out.select(
        "Revenue", "Units_Sold", "RevPerUnit", "branch_id", "BranchName", "dealer_id", "DealerName",
        "model_id", "model_category", "date_id",
    )
    path = output or f"{scratch_root(spark, 'report')}/sales_view"
    write_parquet(view, path)
    return spark.read.parquet(path)


def revenue_rollup_category_model(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by model with category subtotals and a grand total."""
    feed = read_feed(spark, folder).withColumn("model_category", category_of("Model_ID"))
    rolled = feed.rollup("model_category", "Model_ID").agg(
        F.grouping_id().alias("_g"), F.sum("Revenue").alias("revenue"), F.count(F.lit(1)).alias("rows")
    )
    level = F.when(F.col("_g") == 0, "model").when(F.col("_g") == 1, "category").otherwise("total")
    return rolled.select(level.alias("level"), "model_category", "Model_ID", "revenue", "rows")


def refund_totals_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Negative-revenue rows per branch with their totals."""
    refunds = read_feed(spark, folder).where(F.col("Revenue") < 0)
    return refunds.groupBy("Branch_ID").agg(
        F.count(F.lit(1)).alias("refund_rows"),
        F.sum("Revenue").alias("refund_revenue"),
        F.sum("Units_Sold").alias("refund_units"),
    )


def member_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last valid sale day, active days and rows per branch."""
    feed = read_feed(spark, folder).withColumn("d", sale_date("Date_ID"))
    valid = feed.where(F.col("Branch_ID").isNotNull() & F.col("d").isNotNull())
    return valid.groupBy("Branch_ID").agg(
        F.min("d").alias("first_day"),
        F.max("d").alias("last_day"),
        F.count_distinct("d").alias("active_days"),
        F.count(F.lit(1)).alias("sale_rows"),
    )


def dealer_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Dealers ranked by revenue within each sale month (dense ranks).

    A month's distinct revenues are numbered by a distributed sort, so no task
    holds all dealers of a month.
    """
    ensure_checkpoint_dir(spark)
    feed = read_feed(spark, folder).where(F.col("Dealer_ID").isNotNull() & (F.length("Date_ID") >= 8))
    totals = feed.groupBy(month_prefix("Date_ID").alias("sale_month"), "Dealer_ID").agg(_sum0("Revenue").alias("revenue"))
    totals = totals.checkpoint()
    revenues = totals.select("sale_month", "revenue").distinct()
    ranks = position_within(revenues, ["sale_month"], [F.col("revenue").desc()], "dense_rank")
    return totals.join(ranks, ["sale_month", "revenue"]).select("sale_month", "Dealer_ID", "revenue", F.col("dense_rank").cast("int"))


def weekday_revenue_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and rows by ISO day of week (1 = Monday) of valid sale days."""
    feed = read_feed(spark, folder).withColumn("d", sale_date("Date_ID")).where(F.col("d").isNotNull())
    return feed.groupBy((F.weekday("d") + 1).alias("iso_weekday")).agg(
        _sum0("Revenue").alias("revenue"), _sum0("Units_Sold").alias("units"), F.count(F.lit(1)).alias("sale_rows")
    )


def approx_models_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct models per branch, at constant memory per branch."""
    feed = read_feed(spark, folder).where(F.col("Branch_ID").isNotNull() & F.col("Model_ID").isNotNull())
    return feed.groupBy("Branch_ID").agg(approx_distinct("Model_ID").alias("approx_models"))


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of sale revenue per model category."""
    feed = read_feed(spark, folder).where(F.col("Model_ID").isNotNull() & F.col("Revenue").isNotNull())
    q = feed.groupBy(category_of("Model_ID").alias("model_category")).agg(
        F.count(F.lit(1)).alias("n"), approx_quantiles("Revenue", [0.5, 0.9, 0.99]).alias("q")
    )
    return q.select("model_category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_branches(spark: SparkSession, folder: str, threshold: float = 0.01) -> DataFrame:
    """Branches holding at least ``threshold`` of all rows, with their counts.

    Per-branch counts combine map-side, so they are exact at the cost of a
    sketch; only branches at or above the threshold are returned.
    """
    counts = _per_branch(spark, read_feed(spark, folder).groupBy("Branch_ID").agg(F.count(F.lit(1)).alias("approx_rows")))
    total = counts.agg(F.sum("approx_rows")).first()[0] or 0
    return counts.where(F.col("approx_rows") >= F.lit(threshold * total)).select(
        "Branch_ID", "approx_rows", (F.col("approx_rows") / F.lit(max(total, 1))).cast("double").alias("share")
    )


def approx_grains_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct sale grains per sale month."""
    feed = read_feed(spark, folder).where(F.length("Date_ID") >= 8)
    return feed.groupBy(month_prefix("Date_ID").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        approx_distinct("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID").alias("approx_grains"),
    )
