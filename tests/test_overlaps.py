"""Loads that overlap, and days published one by one."""

import threading

import pytest

from starling.carsales import DIMENSIONS
from starling.plans.overlaps import Load, sales_with_ids
from starling.plans.star import Star
from tests.test_kept_star import FIRST, _feed, _rows, _tables

EARLY = [("B3", "three", 30, 3), ("B1", "early", 5, 3)]
LATE = [("B3", "third", 40, 4), ("B4", None, 7, 4), ("B1", "late", 8, 4)]


def _one_by_one(spark, root, *batches):
    for rows in batches:
        Load(spark, root, _feed(spark, rows), read_at=1).finish()
    return _tables(Star.at(spark, root))


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_overlapping_loads_equal_loads_one_after_the_other(spark, tmp_path, order):
    roots = [str(tmp_path / name) for name in ("beside", "after")]
    for root in roots:
        Star.at(spark, root).refresh(_feed(spark, FIRST))
    both = [EARLY, LATE]
    loads = [Load(spark, roots[0], _feed(spark, rows), read_at=1) for rows in both]
    assert [loads[i].finish() for i in order] == [1, 2]
    found = _tables(Star.at(spark, roots[0]))
    assert found == _one_by_one(spark, roots[1], *[both[i] for i in order])
    assert found["mark"] == "DT20230104"
    sales = sales_with_ids(Star.at(spark, roots[0])).select("branch_id", "date_id", "Revenue")
    assert _rows(sales) == sorted(((b, f"DT202301{d:02}", r) for b, _, r, d in FIRST + EARLY + LATE), key=str)


def test_a_load_that_never_gets_its_turn_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "star")
    Star.at(spark, root).refresh(_feed(spark, FIRST))
    slow = Load(spark, root, _feed(spark, EARLY))
    Load(spark, root, _feed(spark, LATE)).finish()
    before = _tables(Star.at(spark, root))
    with pytest.raises(FileExistsError):
        slow.finish(tries=1)
    assert _tables(Star.at(spark, root)) == before
    slow.finish(tries=1)
    assert len(_rows(Star.at(spark, root).fact())) == len(FIRST + EARLY + LATE)


def test_an_overtaken_load_merges_only_once(spark, tmp_path, monkeypatch):
    root, merges = str(tmp_path / "star"), []
    Star.at(spark, root).refresh(_feed(spark, FIRST))
    loads = [Load(spark, root, _feed(spark, rows)) for rows in (EARLY, LATE)]
    merge = Star.merge_dimensions
    monkeypatch.setattr(Star, "merge_dimensions", lambda star, rows: merges.append(star) or merge(star, rows))
    assert [load.finish() for load in loads] == [1, 2]
    assert len(merges) == 2


def test_loads_in_threads(spark, tmp_path):
    root = str(tmp_path / "star")
    Star.at(spark, root).refresh(_feed(spark, FIRST))
    loads = [Load(spark, root, _feed(spark, rows)) for rows in (EARLY, LATE)]
    threads = [threading.Thread(target=load.finish) for load in loads]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    star = Star.at(spark, root)
    assert len(_rows(star.fact())) == len(FIRST + EARLY + LATE)
    for dim in DIMENSIONS:
        members = _rows(star.dimension(dim.name))
        assert len({m[0] for m in members}) == len({m[-1] for m in members}) == len(members)


DAYS = [("B2", "b", 1, 3), ("B1", "x", 1, 3), ("B1", "y", 1, 3), ("B9", "n", 1, 4), ("B1", None, 1, 5), ("B0", "z", 1, 5), (None, "?", 1, 6), ("B9", "o", 1, None)]
