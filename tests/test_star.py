"""A published star over the smallest delivered tables: block merges, refusal, replay, restart."""

import pytest
from pyspark.sql import functions as F

from starling.carsales import DIMENSIONS
from starling.operators.extract import above_mark, arrived_after
from starling.plans.fact import merge_fact
from starling.plans.star import GoldTablesExist, Star
from starling.sources.tables import read_feed
from starling.sources.warehouse import Warehouse


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_initial_load_refuses_existing_tables(spark, sf001):
    star = Star.fresh(spark, "test-initial").attach_given(sf001, [])
    rows = read_feed(spark, sf001).where(F.col("Date_ID") <= "DT20190331")
    star.initial_load(rows, "DT20190331")
    with pytest.raises(GoldTablesExist):
        star.initial_load(rows, "DT20190331")


def test_rows_landing_during_a_load_come_with_the_next(spark, sf001):
    star = Star.fresh(spark, "test-arrival")
    feed = read_feed(spark, sf001)
    middle = feed.agg(F.unix_micros(F.percentile_approx("landed_at", 0.5))).first()[0]
    star.record_mark("DT20230101", at=middle)
    late = feed.where(F.unix_micros("landed_at") > middle).count()
    assert late > 0 and arrived_after(feed, star.last_success()).count() == late


def test_refresh_twice_changes_nothing(spark, sf001):
    star = Star.fresh(spark, "test-replay").attach_given(sf001)
    feed = read_feed(spark, sf001)
    first = _rows(star.refresh(feed))
    dims = {d.name: _rows(star.dimension(d.name)) for d in DIMENSIONS}
    second = _rows(star.refresh(feed))
    assert first == second
    assert dims == {d.name: _rows(star.dimension(d.name)) for d in DIMENSIONS}


def test_restart_after_dimensions_equals_one_run(spark, sf001):
    feed = read_feed(spark, sf001)
    whole = Star.fresh(spark, "test-whole").attach_given(sf001)
    whole.refresh(feed)
    resumed = Star.fresh(spark, "test-resumed").attach_given(sf001)
    mark_before, runs_before = resumed.mark(), resumed.history().count()
    resumed.refresh(feed, stop_after="dimensions")
    assert resumed.mark() == mark_before  # the unfinished run is visible as an unmoved mark
    resumed.refresh(feed)
    assert resumed.history().count() == runs_before + 1  # the mark is advanced once
    for d in DIMENSIONS:
        assert _rows(resumed.dimension(d.name)) == _rows(whole.dimension(d.name))
    assert _rows(resumed.fact()) == _rows(whole.fact())
    assert resumed.mark() == whole.mark()


def test_catalog_setup_is_safe_to_run_again(spark, sf001, sf01):
    from starling.plans.loads import gold_catalog

    first = _rows(gold_catalog(spark, sf001, "gold_setup_test"))
    assert _rows(gold_catalog(spark, sf001, "gold_setup_test")) == first
    assert {r[1] for r in first} == {"dim_branch", "dim_dealer", "dim_model", "dim_date", "fact_sales"}
    # Registered elsewhere before: the tables are moved to the given folder.
    moved = _rows(gold_catalog(spark, sf01, "gold_setup_test"))
    assert all("sf0.01" in r[2] for r in moved) and moved != first


def test_block_column_keeps_its_declared_type(spark):
    from starling.sources.warehouse import Warehouse
    from starling.session import scratch_root

    wh = Warehouse(spark, scratch_root(spark, "test-types"), "types_test")
    small = spark.createDataFrame([(1, 5)], "v long, date_block long")
    wh.publish("t", small, ["date_block"])
    assert dict(wh.table("t").dtypes)["date_block"] == "bigint"
    big = spark.createDataFrame([(2, 2**40)], "v long, date_block long")
    wh.publish_partitions("t", big, "date_block", [2**40])
    assert sorted(map(tuple, wh.table("t").collect())) == [(1, 5), (2, 2**40)]


def test_block_stats_follow_the_fact(spark, sf001):
    from starling.plans.star import FACT_STATS

    star = Star.fresh(spark, "test-stats").attach_given(sf001)
    inc = above_mark(read_feed(spark, sf001), star.mark())
    for batch in (inc.where(F.col("Date_ID") <= "DT20230630"), inc.where((F.col("Date_ID") > "DT20230630") | (F.col("Revenue") < 0))):
        star.merge_dimensions(batch)
        star.merge_fact(batch)
        stats = star.wh.table(FACT_STATS).agg(F.sum("row_count"), F.sum("revenue_sum")).first()
        direct = star.fact().agg(F.count(F.lit(1)), F.sum("Revenue")).first()
        assert tuple(stats) == tuple(direct)
    summary = {r.table_name: r for r in star.summary().collect()}
    assert summary["fact_sales"].row_count == star.fact().count()


def test_partitioned_table_survives_a_stop_at_any_catalog_step(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path), "swap_test")
    wh.publish("t", spark.createDataFrame([(1, 1)], "a int, p int"), ["p"])
    new = spark.createDataFrame([(2, 1), (3, 2)], "a int, p int")
    plain = type(spark).sql
    for stop in range(1, 12):
        steps = [0]

        def sql(self, text, *args, steps=steps, stop=stop, **more):
            if text.startswith(("ALTER", "DROP", "CREATE", "MSCK")):
                steps[0] += 1
                if steps[0] == stop:
                    raise RuntimeError("stopped")
            return plain(self, text, *args, **more)

        monkeypatch.setattr(type(spark), "sql", sql)
        try:
            wh.publish("t", new, ["p"])
            finished = True
        except RuntimeError:
            finished = False
        monkeypatch.undo()
        assert wh.exists("t") and wh.table("t").count() in (1, 2)
        if finished:
            break
    assert finished and {r.a for r in wh.table("t").collect()} == {2, 3}
    assert len(list(tmp_path.glob("t/*/p=1/*.parquet"))) == len(list(tmp_path.glob("t/*/p=1")))
