"""Data-quality reports on the feed and the gold star.

They explain what a load is about to do or has done: repeated grains the
fact load collapses, names that conflict within a batch, rows a Date_ID
mark misses, keys that do not resolve. Each one pre-aggregates before it
joins, so the hot branch contributes one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starling.carsales import BRANCH, DIMENSIONS, GIVEN_GOLD, GRAIN_IDS, SALES, SOURCE_NAME, WATERMARKS
from starling.functions import category_of, latest
from starling.operators.dedupe import exact_copies, grain_counts, keep_greatest
from starling.operators.extract import above_mark, late_behind_mark, up_to_mark
from starling.plans.dimensions import members_by_dimension, members_of, merge_members
from starling.plans.fact import date_block, fact_source
from starling.plans.star import Star
from starling.sources.marks import current_mark, last_success
from starling.sources.tables import read_feed, read_given


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_given(spark, folder, WATERMARKS)


def _increment(spark: SparkSession, folder: str) -> DataFrame:
    return above_mark(read_feed(spark, folder), current_mark(_history(spark, folder), SOURCE_NAME))


def member_change_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each branch of the dimension or the increment: new, renamed, unchanged or absent."""
    key = BRANCH.business_key
    batch = members_of(_increment(spark, folder), BRANCH).select(
        key, F.col("BranchName").alias("batch_name"), F.lit(True).alias("_in_batch")
    )
    dim = (
        read_given(spark, folder, GIVEN_GOLD[BRANCH.name])
        .where(F.col(key).isNotNull())
        .select(key, F.col("BranchName").alias("_dim_name"), F.lit(True).alias("_in_dim"))
    )
    both = dim.join(batch, key, "full")
    differs = F.col("_in_dim") & F.col("_in_batch") & ~F.col("_dim_name").eqNullSafe(F.col("batch_name"))
    per_id = both.groupBy(key).agg(
        F.count("_in_dim").alias("dim_rows"),
        F.max("_in_dim").alias("_in_dim"),
        F.max("_in_batch").alias("_in_batch"),
        F.max("batch_name").alias("batch_name"),
        F.max(differs).alias("_renamed"),
    )
    change = (
        F.when(F.col("_in_dim").isNull(), "new")
        .when(F.col("_in_batch").isNull(), "absent")
        .when(F.col("_renamed"), "renamed")
        .otherwise("unchanged")
    )
    return per_id.select(key, change.alias("change_class"), "dim_rows", "batch_name")


def model_category_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct model id of the feed with its derived category and row count."""
    feed = read_feed(spark, folder).where(F.col("Model_ID").isNotNull())
    counts = feed.groupBy("Model_ID").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        F.col("Model_ID").alias("model_id"), category_of("Model_ID").alias("model_category"), "n_rows"
    )


def fact_grain_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, non-NULL revenues and distinct revenues per sales grain of the feed."""
    return grain_counts(read_feed(spark, folder), GRAIN_IDS, "Revenue")


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows delivered more than once, identical in all nine columns."""
    return exact_copies(read_feed(spark, folder))


def member_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Branch and dealer ids with more than one name in the open increment."""
    inc = _increment(spark, folder)
    parts = []
    for kind, id_col, name_col in (("branch", "Branch_ID", "BranchName"), ("dealer", "Dealer_ID", "DealerName")):
        named = inc.where(F.col(id_col).isNotNull())
        per_id = named.groupBy(id_col).agg(
            (F.count_distinct(name_col) + F.max(F.col(name_col).isNull().cast("long"))).alias("name_count"),
            latest("Date_ID", name_col).alias("_pick"),
        )
        parts.append(
            per_id.where(F.col("name_count") >= 2).select(
                F.lit(kind).alias("member_type"),
                F.col(id_col).alias("member_id"),
                "name_count",
                F.col(f"_pick.{name_col}").alias("chosen_name"),
            )
        )
    return parts[0].unionByName(parts[1])


def late_rows_missed_by_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale month, rows landed after the last load yet dated at or below the mark."""
    history = _history(spark, folder)
    late = late_behind_mark(
        read_feed(spark, folder), current_mark(history, SOURCE_NAME), last_success(history, SOURCE_NAME)
    )
    return late.groupBy(F.substring("Date_ID", 1, 8).alias("sale_month")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.sum("Revenue").alias("late_revenue")
    )


def fact_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact key column: NULL keys, keys no dimension row holds, keys held twice."""
    fact = read_given(spark, folder, GIVEN_GOLD[SALES.name])
    parts = []
    for dim in SALES.dimensions:
        sk = dim.surrogate_key
        per_key = fact.groupBy(sk).agg(F.count(F.lit(1)).alias("_rows"))
        holders = read_given(spark, folder, GIVEN_GOLD[dim.name]).where(F.col(sk).isNotNull()).groupBy(sk).agg(
            F.count(F.lit(1)).alias("_holders")
        )
        joined = per_key.join(holders, sk, "left")
        parts.append(
            joined.agg(
                F.coalesce(F.sum(F.when(F.col(sk).isNull(), F.col("_rows"))), F.lit(0)).alias("null_rows"),
                F.coalesce(
                    F.sum(F.when(F.col(sk).isNotNull() & F.col("_holders").isNull(), F.col("_rows"))), F.lit(0)
                ).alias("orphan_rows"),
                F.coalesce(F.sum(F.when(F.col("_holders") >= 2, F.col("_rows"))), F.lit(0)).alias("multi_rows"),
            ).select(F.lit(sk).alias("key_column"), "null_rows", "orphan_rows", "multi_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_key_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Per gold dimension: rows, NULL ids, repeated ids, repeated keys, greatest key."""
    parts = []
    for dim in DIMENSIONS:
        t = read_given(spark, folder, GIVEN_GOLD[dim.name])
        bk, sk = dim.business_key, dim.surrogate_key
        per_id = t.groupBy(bk).agg(F.count(F.lit(1)).alias("_n"), F.max(sk).alias("_top"))
        by_id = per_id.agg(
            F.sum("_n").alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col(bk).isNull(), F.col("_n"))), F.lit(0)).alias("null_business_keys"),
            F.count(F.when(F.col(bk).isNotNull() & (F.col("_n") >= 2), 1)).alias("repeated_business_keys"),
            F.lit(None).cast("long").alias("repeated_surrogate_keys"),
            F.max("_top").alias("max_key"),
        )
        per_key = t.where(F.col(sk).isNotNull()).groupBy(sk).agg(F.count(F.lit(1)).alias("_n"))
        by_key = per_key.agg(
            F.lit(None).cast("long").alias("total_rows"),
            F.lit(None).cast("long").alias("null_business_keys"),
            F.lit(None).cast("long").alias("repeated_business_keys"),
            F.count(F.when(F.col("_n") >= 2, 1)).alias("repeated_surrogate_keys"),
            F.lit(None).cast("long").alias("max_key"),
        )
        # Two one-row results folded into one row by a union and a max.
        parts.append(
            by_id.unionByName(by_key).agg(
                F.lit(dim.name).alias("dim_name"),
                F.coalesce(F.max("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
                F.coalesce(F.max("null_business_keys"), F.lit(0)).cast("long").alias("null_business_keys"),
                F.coalesce(F.max("repeated_business_keys"), F.lit(0)).cast("long").alias("repeated_business_keys"),
                F.coalesce(F.max("repeated_surrogate_keys"), F.lit(0)).cast("long").alias("repeated_surrogate_keys"),
                F.max("max_key").cast("long").alias("max_key"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and revenue of the increment as written to bronze and silver, and in the fact source."""
    star = Star.fresh(spark, "reconciliation")
    bronze = star.land_bronze(_increment(spark, folder))
    silver = star.publish_silver(bronze)
    grains = keep_greatest(silver, GRAIN_IDS, ["Revenue", "Units_Sold"])

    def totals(df: DataFrame, layer: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count"), F.sum("Revenue").alias("revenue_sum")).select(
            F.lit(layer).alias("layer"), "row_count", "revenue_sum"
        )

    layers = totals(bronze, "bronze").unionByName(totals(silver, "silver")).unionByName(totals(grains, "fact_source"))
    # Three rows: a window over all of them is a one-task window over three rows.
    bronze_rows = F.max(F.when(F.col("layer") == "bronze", F.col("row_count"))).over(Window.partitionBy())
    return layers.select("layer", "row_count", "revenue_sum", (bronze_rows - F.col("row_count")).alias("dropped_rows"))


def fact_merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the fact merge of the increment would do, per action, before it runs.

    The dimensions are merged in memory only (nothing is published), the
    source is reduced to its grains, and one null-safe full outer join
    against the current fact classifies every row.
    """
    star = Star.fresh(spark, "preview").attach_given(folder)
    inc = _increment(spark, folder)
    members = members_by_dimension(inc, DIMENSIONS)
    dims = {d.name: merge_members(star.dimension(d.name), members[d.name], d) for d in DIMENSIONS}
    source = fact_source(inc, dims)
    grain = SALES.grain
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns], F.lit(True).alias("s_hit"))
    t = star.fact().select(*grain, "Revenue", "Units_Sold", "RevPerUnit", F.lit(True).alias("t_hit"))
    joined = t.join(s, on=[t[c].eqNullSafe(s[f"s_{c}"]) for c in grain], how="full")
    same = (
        F.col("Revenue").eqNullSafe(F.col("s_Revenue"))
        & F.col("Units_Sold").eqNullSafe(F.col("s_Units_Sold"))
        & F.col("RevPerUnit").eqNullSafe(F.col("s_RevPerUnit"))
    )
    action = (
        F.when(F.col("t_hit").isNull(), "insert")
        .when(F.col("s_hit").isNull(), "keep")
        .when(same, "update_same")
        .otherwise("update_changed")
    )
    change = F.when(F.col("s_hit").isNotNull(), F.coalesce(F.col("s_Revenue"), F.lit(0)) - F.coalesce(F.col("Revenue"), F.lit(0))).otherwise(F.lit(0))
    return joined.groupBy(action.alias("action")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(change).cast("long").alias("revenue_change")
    )


def load_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: runs, failures, current mark, last success and repeated runs."""
    h = _history(spark, folder)
    ok = F.col("status") == "succeeded"
    per_source = h.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed_runs"),
        F.max(F.when(ok, F.col("last_load"))).alias("current_mark"),
        F.max(F.when(ok, F.col("updated_at"))).alias("last_success"),
    )
    distinct_runs = h.distinct().groupBy("source_name").agg(F.count(F.lit(1)).alias("_distinct"))
    return per_source.join(distinct_runs, "source_name", "left").select(
        "source_name", "runs", "failed_runs", "current_mark", "last_success",
        (F.col("runs") - F.col("_distinct")).alias("repeated_runs"),
    )


def model_category_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Gold model rows whose stored category is not the one their id gives.

    A Type 1 merge rewrites the category of every member in a batch, so a
    mismatch marks a row no merge has touched since it was written wrong.
    """
    dim = read_given(spark, folder, GIVEN_GOLD["dim_model"]).where(F.col("model_id").isNotNull())
    derived = category_of("model_id")
    return dim.where(~F.col("model_category").eqNullSafe(derived)).select(
        "model_id", "model_category", derived.alias("derived_category"), "dim_model_key"
    )


def dim_key_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per gold dimension: distinct keys, their span, and the holes in it.

    ``gaps`` counts runs of missing keys between the smallest and greatest
    key, ``missing_keys`` the keys in those runs. A run starts after every
    key k below the greatest whose successor k + 1 is unused, found by
    joining the key set with itself shifted by one, so no ordering of all
    keys through one task is needed.
    """
    parts = []
    for dim in DIMENSIONS:
        sk = dim.surrogate_key
        keys = read_given(spark, folder, GIVEN_GOLD[dim.name]).where(F.col(sk).isNotNull()).select(F.col(sk).alias("k")).distinct()
        successors = keys.select((F.col("k") - 1).alias("k"), F.lit(True).alias("_has_next"))
        flagged = keys.join(successors, "k", "left")
        parts.append(
            flagged.agg(
                F.count(F.lit(1)).alias("distinct_keys"),
                F.min("k").alias("min_key"),
                F.max("k").alias("max_key"),
                F.count(F.when(F.col("_has_next").isNull(), 1)).alias("_open"),
            ).select(
                F.lit(dim.name).alias("dim_name"),
                "distinct_keys",
                "min_key",
                "max_key",
                F.greatest(F.col("_open") - 1, F.lit(0)).alias("gaps"),
                F.coalesce(F.col("max_key") - F.col("min_key") + 1 - F.col("distinct_keys"), F.lit(0)).alias("missing_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def id_variant_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the feed that differ only in case or surrounding blanks.

    Ids are matched exactly, so 'br0000017' and 'BR0000017 ' become
    separate members; this lists every such family with its spellings and
    rows, per id column.
    """
    feed = read_feed(spark, folder)
    parts = []
    for kind, col in (("branch", "Branch_ID"), ("dealer", "Dealer_ID"), ("model", "Model_ID")):
        per_id = feed.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
        folded = F.upper(F.trim(F.col(col)))
        families = per_id.groupBy(folded.alias("folded_id")).agg(
            F.count(F.lit(1)).alias("spellings"), F.sum("_rows").alias("sale_rows")
        )
        parts.append(
            families.where(F.col("spellings") >= 2).select(
                F.lit(kind).alias("member_type"), "folded_id", "spellings", "sale_rows"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def member_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name each branch and dealer id has carried in the feed.

    A Type 1 dimension keeps only the latest name; this is the evidence it
    overwrites: per id and name (NULL a name of its own), the first and
    last Date_ID it was sold under (text order, NULL Date_IDs left out)
    and its rows.
    """
    feed = read_feed(spark, folder)
    parts = []
    for kind, id_col, name_col in (("branch", "Branch_ID", "BranchName"), ("dealer", "Dealer_ID", "DealerName")):
        per_name = feed.where(F.col(id_col).isNotNull()).groupBy(id_col, name_col).agg(
            F.min("Date_ID").alias("first_date_id"),
            F.max("Date_ID").alias("last_date_id"),
            F.count(F.lit(1)).alias("sale_rows"),
        )
        parts.append(
            per_name.select(
                F.lit(kind).alias("member_type"),
                F.col(id_col).alias("member_id"),
                F.col(name_col).alias("name"),
                "first_date_id",
                "last_date_id",
                "sale_rows",
            )
        )
    return parts[0].unionByName(parts[1])


def fact_block_rewrite_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact storage block, what a merge of the open increment would rewrite.

    The increment is resolved through dimensions merged in memory (nothing
    is published) and reduced to its grains; each block (32 consecutive
    date keys, -1 for NULL keys) reports the fact rows it holds now, the
    source grains landing in it, and whether the merge rewrites it. Both
    sides are counted per block before they are joined.
    """
    star = Star.fresh(spark, "block-plan").attach_given(folder)
    inc = _increment(spark, folder)
    members = members_by_dimension(inc, DIMENSIONS)
    dims = {d.name: merge_members(star.dimension(d.name), members[d.name], d) for d in DIMENSIONS}
    source = fact_source(inc, dims).groupBy(date_block().alias("date_block")).agg(
        F.count(F.lit(1)).alias("source_grains")
    )
    target = star.fact().groupBy(date_block().alias("date_block")).agg(F.count(F.lit(1)).alias("target_rows"))
    joined = target.join(source, "date_block", "full")
    return joined.select(
        "date_block",
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        F.coalesce("source_grains", F.lit(0)).alias("source_grains"),
        F.col("source_grains").isNotNull().alias("rewritten"),
    )


def dim_member_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per gold dimension, members the loaded feed knows against members the dimension holds.

    The loaded feed is every row dated at or below the mark. ``missing_in_gold``
    counts its distinct non-NULL ids that no dimension row holds (a merge
    that never ran leaves them out); ``unknown_to_feed`` counts distinct
    non-NULL dimension ids that no loaded row carries. Ids are compared
    exactly; each side is reduced to distinct ids before the join.
    """
    loaded = up_to_mark(read_feed(spark, folder), current_mark(_history(spark, folder), SOURCE_NAME))
    parts = []
    for dim in DIMENSIONS:
        feed_ids = loaded.where(F.col(dim.source_key).isNotNull()).select(F.col(dim.source_key).alias("id"), F.lit(True).alias("_feed")).distinct()
        gold = read_given(spark, folder, GIVEN_GOLD[dim.name])
        gold_ids = gold.where(F.col(dim.business_key).isNotNull()).select(F.col(dim.business_key).alias("id"), F.lit(True).alias("_gold")).distinct()
        both = feed_ids.join(gold_ids, "id", "full")
        parts.append(
            both.agg(
                F.count("_feed").alias("feed_members"),
                F.count("_gold").alias("gold_members"),
                F.count(F.when(F.col("_gold").isNull(), 1)).alias("missing_in_gold"),
                F.count(F.when(F.col("_feed").isNull(), 1)).alias("unknown_to_feed"),
            ).select(F.lit(dim.name).alias("dim_name"), "feed_members", "gold_members", "missing_in_gold", "unknown_to_feed")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
