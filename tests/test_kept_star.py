"""A star at a fixed place: later sessions, undone loads, old versions."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from starling.carsales import DIMENSIONS, RAW_SCHEMA
from starling.plans.loads import star_initial
from starling.plans.star import GoldTablesExist, Star
from starling.sources.warehouse import UnrecordedFiles, Warehouse

UTC = dt.timezone.utc


def _feed(spark, rows):
    """Rows of (branch, name, revenue, day); each lands on the first hour of its day."""
    full = [(b, "D1", "Kiro-M1", r, 1, f"DT202301{d:02}" if d else None, n, "D", dt.datetime(2023, 1, min(d or 1, 28), 1, tzinfo=UTC)) for b, n, r, d in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _tables(star):
    return {**{d.name: _rows(star.dimension(d.name)) for d in DIMENSIONS}, "fact": _rows(star.fact()), "mark": star.mark()}


FIRST = [("B2", "two", 10, 1), ("B1", "one", 20, 2)]
SECOND = [("B1", "new name", 30, 3), ("B0", None, 5, 3), ("B2", "undated", 7, None)]

SECOND_RUN = """
import sys
from starling.plans.star import Star
from starling.session import build_session
from tests.test_kept_star import SECOND, _feed
spark = build_session("local[2]", 2)
star = Star.at(spark, sys.argv[1])
star.refresh(_feed(spark, SECOND), by_arrival=True)
spark.stop()
"""


def test_another_process_continues_with_the_same_keys(spark, tmp_path):
    root = str(tmp_path / "star")
    read_at = int(dt.datetime(2023, 1, 2, 12, tzinfo=UTC).timestamp() * 1e6)
    Star.at(spark, root).refresh(_feed(spark, FIRST), by_arrival=True, read_at=read_at)
    subprocess.run([sys.executable, "-c", SECOND_RUN, root], check=True, cwd=os.getcwd(), env={**os.environ, "PYTHONPATH": os.getcwd()})
    star = Star.at(spark, root)
    # The undated row landed before the first load was recorded, so only the other two are new.
    assert _rows(star.dimension("dim_branch")) == [("B0", None, 3), ("B1", "new name", 1), ("B2", "two", 2)]
    assert sorted((r.Revenue, r.dim_branch_key) for r in star.fact().collect()) == [(5, 3), (10, 2), (20, 1), (30, 1)]
    before = _tables(star)
    star.refresh(_feed(spark, []), by_arrival=True)
    assert _tables(Star.at(spark, root)) == before


def test_a_second_initial_load_of_a_kept_star_is_refused(spark, sf001, tmp_path):
    root = str(tmp_path / "star")
    star_initial(spark, sf001, root)
    with pytest.raises(GoldTablesExist):
        star_initial(spark, sf001, root)


def test_files_without_a_record_are_refused(spark, tmp_path):
    (tmp_path / "dim_branch").mkdir()
    with pytest.raises(UnrecordedFiles):
        Star.at(spark, str(tmp_path))


@pytest.mark.parametrize("cut_off", [False, True])
def test_an_undone_load_leaves_nothing(spark, tmp_path, monkeypatch, cut_off):
    root = str(tmp_path / "star")
    star = Star.at(spark, root)
    star.refresh(_feed(spark, FIRST))
    before = _tables(star)
    star.refresh(_feed(spark, SECOND))
    assert _tables(star) != before
    if cut_off:
        with monkeypatch.context() as m:
            m.setattr(Warehouse, "_show", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
            with pytest.raises(OSError):
                star.undo(star.before_last_load())
        star = Star.at(spark, root)
    star.undo(star.before_last_load())
    assert _tables(star) == before
    # The next new branch gets the key that the undone load had used.
    star.refresh(_feed(spark, [("B9", "nine", 1, 4), ("B8", "no day", 1, 32)]), only_valid=True)
    assert _rows(star.dimension("dim_branch")) == [("B1", "one", 1), ("B2", "two", 2), ("B9", "nine", 3)]
    assert star.mark() == "DT20230104"
    refused = spark.read.parquet(f"{root}/quarantine/*").select("Branch_ID", "reject_reason")
    assert _rows(refused) == [("B8", "bad_date")]


def test_versions_and_their_removal(spark, tmp_path):
    wh = Warehouse.open(spark, str(tmp_path / "w"))
    for at in (1000, 2000, 4000):
        wh.publish("t", spark.range(at // 1000).withColumn("p", F.lit(1)), ["p"] if at == 4000 else None, at=at)
    failed = wh.new_version_path("t", 3000)
    spark.range(9).write.parquet(failed)
    wh.publish_partitions("t", spark.range(7).withColumn("p", F.lit(2)), "p", [2])
    found = wh.versions("t")
    assert [(v.at, v.published, v.unused_since) for v in found][:4] == [(1000, True, 2000), (2000, True, 4000), (3000, False, 3000), (4000, True, None)]
    assert found[4].unused_since is None  # it holds one partition of the table

    # Another session wrote none of the files, so it only names them.
    assert [len(part) for part in Warehouse.open(spark, wh.root).remove_unused("t", 3001)] == [0, 2]
    removed, left = wh.remove_unused("t", 3001)
    assert ([v.at for v in removed], left) == ([1000, 3000], [])
    assert [v.at for v in wh.versions("t")][:2] == [2000, 4000]
    assert wh.table("t").count() == 11
