"""Streams over small feeds written file by file: restarts, day closing, per-batch merges."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starling.carsales import BRANCH, RAW_COLUMNS
from starling.plans.star import Star
from starling.streaming.feed import feed_stream, for_each_batch, to_parquet
from starling.streaming import jobs
from starling.streaming.jobs import branch_upsert_handler, first_arrivals, silver_stream
from tests.conftest import spark_rows

UTC = dt.timezone.utc
ARROW_SCHEMA = pa.schema(
    [(c, pa.string()) for c in ["Branch_ID", "Dealer_ID", "Model_ID"]]
    + [("Revenue", pa.int64()), ("Units_Sold", pa.int64()), ("Date_ID", pa.string())]
    + [("BranchName", pa.string()), ("DealerName", pa.string()), ("landed_at", pa.timestamp("us", tz="UTC"))]
)


def _at(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def _write(folder, name, rows):
    folder.mkdir(parents=True, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in RAW_COLUMNS]
    pq.write_table(pa.table([list(c) for c in cols], schema=ARROW_SCHEMA), folder / name)


def _row(branch, revenue, date_id, landed, name="N", units=1):
    return (branch, "DLR1", "Kiro-M1", revenue, units, date_id, name, "D", landed)


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    feed, out, ckpt = tmp_path / "feed", str(tmp_path / "silver"), str(tmp_path / "ckpt")
    _write(feed, "f1.parquet", [_row("BR1", 10, "DT20230101", _at(2023, 1, 1)), _row("BR1", 10, "DT20230101", _at(2023, 1, 1))])
    _write(feed, "f2.parquet", [_row("BR2", 20, "DT20230102", _at(2023, 1, 2), units=0)])
    to_parquet(silver_stream(feed_stream(spark, str(feed), files_per_trigger=1)), out, ckpt)
    assert spark.read.parquet(out).count() == 3
    # A new file arrives; the restarted stream takes only that one.
    _write(feed, "f3.parquet", [_row(None, None, None, _at(2023, 1, 3))])
    to_parquet(silver_stream(feed_stream(spark, str(feed), files_per_trigger=1)), out, ckpt)
    silver = spark.read.parquet(out)
    assert silver.count() == 4
    assert sorted((r.Branch_ID or "", r.RevPerUnit) for r in silver.collect()) == [
        ("", None), ("BR1", 10.0), ("BR1", 10.0), ("BR2", None)
    ]
    # Running again with nothing new adds nothing.
    to_parquet(silver_stream(feed_stream(spark, str(feed), files_per_trigger=1)), out, ckpt)
    assert spark.read.parquet(out).count() == 4


def _until(*parts):
    return F.timestamp_seconds(F.lit(int(_at(*parts).timestamp())))


def test_days_close_two_days_after_they_end(spark, tmp_path):
    feed = tmp_path / "feed"
    rows = [
        _row("BR1", 10, "DT20230101", _at(2023, 1, 1, 9)),
        _row("BR1", None, "DT20230101", _at(2023, 1, 3, 23, 59, 59)),  # counted, no revenue
        _row("BR1", 99, "DT20230101", _at(2023, 1, 4)),  # exactly at the close: late
        _row("BR1", 5, "DT20230231", _at(2023, 1, 2)),  # no such day
        _row("BR1", 5, None, _at(2023, 1, 2)),
        _row("BR1", 7, "DT20230105", _at(2023, 1, 20)),  # late
        _row("BR1", 8, "DT20230119", _at(2023, 1, 20)),  # its day is still open at the end
    ]
    _write(feed, "f1.parquet", rows[:3])
    _write(feed, "f2.parquet", rows[3:])
    wh = Star.fresh(spark, "test-daily").wh
    got = jobs.close_days(wh, feed_stream(spark, str(feed), files_per_trigger=1), _until(2023, 1, 20), 1)
    assert [tuple(r) for r in got.collect()] == [(dt.date(2023, 1, 1), 1, 10, 2)]
    reasons = sorted((r.Date_ID or "", r.reason) for r in wh.table("quarantine").collect())
    assert reasons == [("", "bad_date"), ("DT20230101", "late"), ("DT20230105", "late"), ("DT20230231", "bad_date")]


@pytest.mark.parametrize("newest_first", [True, False])
@pytest.mark.parametrize("runs", [1, 3])
def test_days_do_not_depend_on_file_order_or_runs(spark, tmp_path, newest_first, runs):
    files = [[_row("B", 4, "DT20230101", _at(2023, 1, 2)), _row("B", 6, "DT20230101", _at(2023, 1, 3))], [_row("B", 1, "DT20230110", _at(2023, 1, 10))], [_row("B", 2, "DT20230110", _at(2023, 1, 11))]]
    feed, root = tmp_path / "feed", str(tmp_path / "kept")
    for i, rows in enumerate(files):
        _write(feed, f"f{i}.parquet", rows)
        os.utime(feed / f"f{i}.parquet", (1e9 - i, 1e9 - i) if newest_first else (1e9, 1e9))
        if runs == 3 or i == 2:
            wh = Star.at(spark, root).wh  # each run knows the folder only
            got = jobs.close_days(wh, feed_stream(spark, str(feed), files_per_trigger=1), _until(2023, 1, 4 + 5 * i), i)
    first = 0 if runs == 3 else 2
    assert sorted(map(tuple, got.collect())) == [(dt.date(2023, 1, 1), first, 10, 2), (dt.date(2023, 1, 10), 2, 3, 2)]


def test_a_repeated_batch_counts_once_and_reported_days_stay(spark):
    from starling.streaming.daily import day_sums_handler, report_days

    def batch(*revenues):
        rows = [_row("B", r, "DT20230101", _at(2023, 1, 2)) for r in revenues]
        return spark.createDataFrame(rows, jobs.RAW_SCHEMA)

    wh = Star.fresh(spark, "test-repeat").wh
    handle = day_sums_handler(wh)
    for number in (0, 0, 1, 1):
        handle(batch(5, None), number)
    for _ in range(2):
        assert [(r.revenue, r.sale_rows) for r in report_days(wh, _until(2023, 1, 4), 7).collect()] == [(10, 4)]
    handle(batch(3), 2)  # its day was reported before
    assert [(r.revenue, r.reported_by) for r in report_days(wh, _until(2024, 1, 1), 8).collect()] == [(10, 7)]
    assert [(r.Revenue, r.reason, r.batch) for r in wh.table("quarantine").collect()] == [(3, "reported", 2)]


def test_branch_upsert_takes_latest_landed_name_across_batches(spark, tmp_path):
    feed = tmp_path / "feed"
    # The later-landed row sits in the first file, so it is merged first.
    _write(feed, "f1.parquet", [_row("B1", 1, "DT20230101", _at(2023, 2, 1), "latest"), _row("NEW", 1, "DT20230101", _at(2023, 1, 1), "n")])
    _write(feed, "f2.parquet", [_row("B1", 1, "DT20230301", _at(2023, 1, 5), "older"), _row("NEW2", 1, "DT20230101", _at(2023, 1, 1), None)])
    star = Star.fresh(spark, "test-stream-dim")
    star.wh.publish(
        BRANCH.name,
        spark.createDataFrame([("B1", "start", 4), ("B1", "copy", 9), ("B9", "kept", 2)], "branch_id string, BranchName string, dim_branch_key long"),
    )
    ckpt = str(tmp_path / "ckpt")
    for_each_batch(feed_stream(spark, str(feed), files_per_trigger=1), branch_upsert_handler(star), ckpt)
    dim = sorted(tuple(r) for r in star.dimension(BRANCH.name).collect())
    assert [d for d in dim if d[0] in ("B1", "B9")] == [("B1", "latest", 4), ("B1", "latest", 9), ("B9", "kept", 2)]
    new = {d[0]: d[2] for d in dim if d[0].startswith("NEW")}
    assert set(new) == {"NEW", "NEW2"} and min(new.values()) > 9 and len(set(new.values())) == 2
    # A restart with nothing new changes nothing.
    for_each_batch(feed_stream(spark, str(feed), files_per_trigger=1), branch_upsert_handler(star), ckpt)
    assert sorted(tuple(r) for r in star.dimension(BRANCH.name).collect()) == dim


def test_first_arrival_is_kept_whatever_the_batch_order(spark):
    schema = "Branch_ID string, Dealer_ID string, Model_ID string, Revenue long, Units_Sold long, Date_ID string, BranchName string, DealerName string, landed_at timestamp"
    late = spark.createDataFrame([_row("B", 1, None, _at(2023, 3, 1)), _row("B", 2, "DT1", _at(2023, 1, 1))], schema)
    early = spark.createDataFrame([_row("B", 1, None, _at(2023, 1, 1))], schema)
    empty = spark.createDataFrame([], schema)
    merged = first_arrivals(first_arrivals(empty, late), early)
    got = sorted((r.Revenue, r.landed_at.replace(tzinfo=None)) for r in merged.select("Revenue", F.col("landed_at")).collect())
    assert len(got) == 2 and all(t.month == 1 for _, t in got)


def test_dedupe_stream_rewrites_only_touched_days(spark, tmp_path):
    from starling.streaming.jobs import RECORD_DAY, dedupe_handler

    feed = tmp_path / "feed"
    _write(feed, "f1.parquet", [_row("B", 1, "DT20230101", _at(2023, 3, 1)), _row("B", 2, "DT20230102", _at(2023, 1, 2)), _row("B", 3, None, _at(2023, 1, 2))])
    # The earlier copy of the first record arrives in a later file.
    _write(feed, "f2.parquet", [_row("B", 1, "DT20230101", _at(2023, 1, 1)), _row("B", 3, None, _at(2023, 1, 9))])
    star = Star.fresh(spark, "test-dedupe")
    for_each_batch(feed_stream(spark, str(feed), files_per_trigger=1), dedupe_handler(star), str(tmp_path / "ckpt"))
    got = sorted((r.Revenue, r.landed_at.month, r.landed_at.day) for r in star.wh.table("sale_records").collect())
    assert got == [(1, 1, 1), (2, 1, 2), (3, 1, 2)]
    assert RECORD_DAY in star.wh.partition_columns("sale_records")


def test_branch_upsert_stream_on_delivered_tables(spark, sf01):
    from starling.streaming.jobs import dim_branch_upsert
    from tests.conftest import duck_for

    got = [tuple(r) for r in dim_branch_upsert(spark, sf01).collect()]
    con = duck_for(sf01)
    named = """
      WITH t AS (SELECT max(updated_at) AS t FROM watermarks WHERE source_name = 'carsales_raw' AND status = 'succeeded'),
      s AS (SELECT * FROM carsales_raw WHERE Branch_ID IS NOT NULL AND landed_at > (SELECT t FROM t))
      SELECT Branch_ID, BranchName FROM (
        SELECT Branch_ID, BranchName, row_number() OVER (
          PARTITION BY Branch_ID ORDER BY landed_at DESC, Date_ID DESC NULLS LAST, BranchName DESC NULLS LAST) AS rn
        FROM s) x WHERE rn = 1"""
    names = dict(con.sql(named).fetchall())
    target = con.sql("SELECT branch_id, BranchName, dim_branch_key FROM gold_dim_branch").fetchall()
    top = max(k for _, _, k in target if k is not None)
    expected_old = sorted(((b, names[b] if b in names else n, k) for b, n, k in target), key=str)
    old_keys = {k for _, _, k in target}
    kept = sorted((r for r in got if r[2] in old_keys and (r[0], r[2]) in {(b, k) for b, _, k in target}), key=str)
    assert kept == expected_old
    added = [r for r in got if r not in kept]
    known = {b for b, _, _ in target if b is not None}
    assert sorted((b, n) for b, n, _ in added) == sorted((b, n) for b, n in names.items() if b not in known)
    keys = [k for _, _, k in added]
    assert len(set(keys)) == len(keys) and all(k > top for k in keys)


@pytest.mark.parametrize("job", [jobs.daily_revenue_late_cutoff, jobs.fact_upsert, jobs.raw_to_silver])
def test_result_does_not_depend_on_how_the_feed_is_split(spark, sf001, tmp_path, job):
    for name in os.listdir(sf001):
        if name != "carsales_raw.parquet":
            os.symlink(f"{sf001}/{name}", tmp_path / name)
    rows = spark.read.parquet(f"{sf001}/carsales_raw.parquet")
    rows.repartition(3).write.parquet(str(tmp_path / "carsales_raw.parquet"))
    assert spark_rows(job(spark, str(tmp_path))) == spark_rows(job(spark, sf001))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_are_shuffled_once_also_when_a_day_is_split(spark, monkeypatch):
    rows = [_row("B", n % 7, "DT20230101", _at(2023, 1, 1 + n % 20)) for n in range(40)] + [_row("B", 1, None, _at(2023, 1, 2))]
    batch = spark.createDataFrame(rows, jobs.RAW_SCHEMA)
    whole = first_arrivals(batch.limit(0), batch)
    monkeypatch.setattr(jobs, "ROWS_PER_PART", 3)
    split = first_arrivals(spark.createDataFrame([], jobs.RAW_SCHEMA), batch)
    assert _plan(split).count("Exchange ") == 1
    assert spark_rows(split) == spark_rows(whole) and split.count() == 8


def test_rows_for_quarantine_are_found_in_one_pass(spark, monkeypatch):
    from starling.streaming import daily

    kept = []
    monkeypatch.setattr(daily, "_keep_batch", lambda wh, rows, batch_id: kept.append(rows))
    handle = daily.day_sums_handler(Star.fresh(spark, "test-one-pass").wh)
    good, late = _row("B", 1, "DT20230101", _at(2023, 1, 2)), _row("B", 2, "DT20230101", _at(2023, 2, 2))
    handle(spark.createDataFrame([good], jobs.RAW_SCHEMA), 0)
    assert not kept
    handle(spark.createDataFrame([good, late], jobs.RAW_SCHEMA), 1)
    assert [(r.Revenue, r.reason) for r in kept[0].collect()] == [(2, "late")]
    assert "Union" not in _plan(kept[0])
