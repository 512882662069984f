"""Physical plans: filters reach the scan, scans read only needed columns, no Python in batch jobs."""

import pytest
from pyspark.sql import functions as F

from starling.carsales import DIMENSIONS
from starling.operators.extract import above_mark, arrived_after
from starling.plans import reports
from starling.plans.fact import fact_source
from starling.sources.tables import read_feed, read_given


def plan_of(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_mark_filter_is_pushed_into_the_scan(spark, sf01, capsys):
    plan = plan_of(above_mark(read_feed(spark, sf01), "DT20221231"), capsys)
    assert "GreaterThan(Date_ID,DT20221231)" in plan


def test_arrival_filter_is_pushed_into_the_scan(spark, sf01, capsys):
    plan = plan_of(arrived_after(read_feed(spark, sf01), F.lit("2023-01-01 02:07:00").cast("timestamp")), capsys)
    assert "GreaterThan(landed_at," in plan


def test_reports_read_only_the_columns_they_use(spark, sf01, capsys):
    plan = plan_of(reports.revenue_by_category_month(spark, sf01), capsys)
    schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "BranchName" not in schema and "DealerName" not in schema and "landed_at" not in schema


def test_lookups_broadcast_only_within_the_bound(spark, sf01, capsys, monkeypatch):
    from starling.operators import lookup

    feed = read_feed(spark, sf01).where("Date_ID > 'DT20231201'")
    dims = {d.name: read_given(spark, sf01, f"gold_{d.name}") for d in DIMENSIONS}
    small = fact_source(feed, dims)
    assert "BroadcastHashJoin" in plan_of(small, capsys)
    expected = sorted(map(tuple, small.collect()), key=str)
    monkeypatch.setattr(lookup, "BROADCAST_MAX_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = fact_source(feed, dims)
        plan = plan_of(shuffled, capsys)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert sorted(map(tuple, shuffled.collect()), key=str) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_block_merge_reads_only_touched_partitions(spark, sf001, capsys):
    from pyspark.sql import functions as F

    from starling.plans.fact import BLOCK, merge_fact_blocks, touched_blocks
    from starling.plans.star import Star

    star = Star.fresh(spark, "test-plan-blocks").attach_given(sf001)
    inc = above_mark(read_feed(spark, sf001), star.mark())
    first = inc.where(F.col("Date_ID") <= "DT20230630")
    star.merge_dimensions(first)
    star.merge_fact(first)
    second = inc.where(F.col("Date_ID") > "DT20231130")
    star.merge_dimensions(second)
    dims = star.dimensions()
    blocks = touched_blocks(second, dims["dim_date"])
    stored = star.wh.table("fact_sales")
    all_blocks = stored.select(BLOCK).distinct().count()
    assert 0 < len(blocks) < all_blocks
    plan = plan_of(merge_fact_blocks(stored, second, dims, blocks), capsys)
    scan = next(line for line in plan.splitlines() if "PartitionFilters" in line and BLOCK in line)
    assert f"{BLOCK}#" in scan and " IN (" in scan.replace("isnotnull", "")


def test_long_names_are_not_broadcast(spark, monkeypatch):
    from starling.operators import lookup

    names = spark.range(100).select("id", F.repeat(F.lit("é"), 50).alias("name"), F.lit(None).cast("string").alias("none"))
    assert lookup.fits_broadcast(names) and lookup.fits_broadcast(names.limit(0)) and not lookup.fits_broadcast(names, 99)
    monkeypatch.setattr(lookup, "BROADCAST_MAX_TEXT_BYTES", 100 * 100 - 1)
    assert not lookup.fits_broadcast(names) and lookup.fits_broadcast(names.select("id"))
