"""Name histories, reported revenue, stored summaries, erasure and changed schemas on small rows written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.carsales import RAW_COLUMNS, RAW_SCHEMA
from starling.plans.history import publish_branch_history, reported_revenue
from starling.plans.ingest import conform, silver_from_deliveries
from starling.plans.star import Star
from starling.plans.summaries import refresh_summary
from starling.sources.tables import SchemaMismatch


def _at(day, hour=12):
    return dt.datetime(2023, 1, day, hour)


def _feed(spark, *rows):
    full = [tuple(row.get(c, _at(1) if c == "landed_at" else None) for c in RAW_COLUMNS) for row in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_each_name_of_a_branch_is_a_version(spark):
    def sale(day, name, revenue, branch="a"):
        return {"Branch_ID": branch, "Date_ID": f"DT202301{day:02}", "BranchName": name, "Revenue": revenue}

    feed = _feed(
        spark,
        sale(1, None, 1),  # before the first name
        sale(3, "North", 2),
        sale(4, " north ", None),  # the same plain name
        sale(4, "Abel", 4),  # lesser than the day's other name
        sale(6, None, 8),
        sale(7, "South", 16),
        sale(7, "South", 16),
        sale(9, "North", 32),
        sale(40, "East", 64),  # no such day
        sale(2, None, None, "b"),
        sale(2, "Nobody", 5, None),
    )
    star = Star.fresh(spark, "test-history")
    day = dt.date(2023, 1, 1).replace
    versions = publish_branch_history(star, feed)
    assert sorted(map(tuple, versions.collect())) == [
        (1, "a", "North", None, day(day=6), 5, 15),
        (2, "a", "South", day(day=7), day(day=8), 2, 32),
        (3, "a", "North", day(day=9), None, 1, 32),
        (4, "b", None, None, None, 1, 0),
    ]
    keys = star.wh.table("fact_sales_by_branch_version").groupBy("branch_version_key").count()
    assert _rows(keys) == [(1, 5), (2, 2), (3, 1), (4, 1), (None, 2)]
    assert publish_branch_history(Star.fresh(spark, "test-history"), feed.limit(0)).count() == 0


def test_reported_revenue_follows_late_and_restated_sales(spark):
    def sale(branch, day, landed, revenue):
        return {"Branch_ID": branch, "Date_ID": f"DT202301{day:02}", "Revenue": revenue, "landed_at": landed}

    feed = _feed(
        spark,
        sale("a", 1, _at(2), -5),
        sale("a", 1, _at(9), 7),  # restated after the second load
        sale("b", 2, _at(5), 10),  # late for the first load
        sale("c", 20, _at(3), 100),  # above the marks until the last load
        sale("d", 1, _at(30), 1),  # no load knew it
        {"Date_ID": "DT2023", "Revenue": 9},
    )
    loads = [(_at(1), None), (_at(4), "DT20230110"), (_at(5), "DT20230105"), (_at(5), None), (_at(12), "DT20230131")]
    found = reported_revenue(feed, spark.createDataFrame(loads, "load_at timestamp, last_load string"))
    assert sorted(map(tuple, found.collect())) == [
        (_at(4), "DT202301", 1, -5, -5),
        (_at(5), "DT202301", 2, 5, 10),
        (_at(12), "DT202301", 3, 117, 112),
    ]
    assert reported_revenue(feed, spark.createDataFrame([], "load_at timestamp, last_load string")).count() == 0


def test_summary_takes_restated_sales_and_a_second_refresh_changes_nothing(spark):
    def sale(branch, month, revenue, units=1):
        return {"Branch_ID": branch, "Date_ID": f"DT2023{month:02}01", "Revenue": revenue, "Units_Sold": units}

    first = _feed(spark, sale("a", 1, 5), sale("a", 2, 5), sale(None, 1, None, None), {"Date_ID": "DT1"})
    second = _feed(spark, sale("a", 1, 9, 2), sale("a", 1, 4, 7), sale("b", 1, 1), sale(None, 1, None, None))
    wh = Star.fresh(spark, "test-summary").wh
    assert {r.change for r in refresh_summary(wh, first).collect()} == {"new"}
    expected = [
        ("a", "DT202301", 9, 2, 1, "changed"),
        ("a", "DT202302", 5, 1, 1, "same"),
        ("b", "DT202301", 1, 1, 1, "new"),
        (None, "DT202301", 0, 0, 1, "same"),
    ]
    assert _rows(refresh_summary(wh, second)) == expected
    same = [(*row[:-1], "same") for row in expected]
    assert _rows(refresh_summary(wh, second)) == same
    assert _rows(refresh_summary(wh, second.limit(0))) == same
    at_once = refresh_summary(Star.fresh(spark, "test-summary").wh, first.union(second))
    assert _rows(at_once.drop("change")) == [row[:-1] for row in expected]


def test_a_stopped_summary_refresh_is_finished_by_the_next(spark, monkeypatch):
    wh = Star.fresh(spark, "test-summary").wh
    rows = [_feed(spark, {"Branch_ID": "a", "Date_ID": "DT20230101", "Revenue": r, "Units_Sold": 1}) for r in (5, 8)]
    refresh_summary(wh, rows[0])
    publish = wh.publish

    def stop(*args):
        raise InterruptedError

    monkeypatch.setattr(wh, "publish", stop)
    with pytest.raises(InterruptedError):
        refresh_summary(wh, rows[1])
    monkeypatch.setattr(wh, "publish", publish)
    assert _rows(refresh_summary(wh, rows[1])) == [("a", "DT202301", 8, 1, 1, "changed")]


# Made-up dealers; x is erased.
SOLD = [("x", "Xavi"), ("x", "Old name"), (None, "Old name"), (None, "Xavi"), ("y", "Xavi"), (None, "Yann"), ("y", None), (None, None)]
KEPT = [("y", "Xavi"), ("y", None), (None, "Yann"), *[(None, None)] * 5]


def _with_dealers(spark):
    star = Star.fresh(spark, "test-erasure")
    star.publish_silver(star.wh.publish("bronze", _feed(spark, *[{"Dealer_ID": i, "DealerName": n, "Revenue": 1} for i, n in SOLD])))
    dealers = [("x", "Xavi", 1), (None, "Old name", 2), ("y", "Xavi", 3)]
    star.wh.publish("dim_dealer", spark.createDataFrame(dealers, "dealer_id string, DealerName string, dim_dealer_key long"))
    return star


def test_deliveries_with_other_columns_make_one_silver(spark):
    schema = T.StructType([*RAW_SCHEMA, T.StructField("Region", T.StringType())])
    as_text = spark.sql("SELECT '-4200' AS revenue, 'Zent-M1' AS MODEL_ID, '2' AS Units_Sold")
    as_decimal = spark.sql("SELECT 'north' AS Region, 12.00BD AS Revenue")
    silver = silver_from_deliveries(Star.fresh(spark, "test-schemas"), [as_text, as_decimal], schema)
    assert silver.columns == [*RAW_COLUMNS, "Region", "model_category", "RevPerUnit"]
    found = silver.select("Revenue", "Region", "model_category", "RevPerUnit", "landed_at")
    assert _rows(found) == [(-4200, None, "Zent", -2100.0, None), (12, "north", None, None, None)]


@pytest.mark.parametrize("value", ["'4200.5'", "'many'", "''", "12.50BD", "1e30D", "123456789012345678901BD"])
def test_a_value_that_does_not_fit_fails_the_load(spark, value):
    with pytest.raises(Exception, match="Revenue is no bigint"):
        conform(spark.sql(f"SELECT {value} AS Revenue FROM range(1)"), RAW_SCHEMA).select(F.max("Revenue")).collect()


def test_an_unknown_column_is_refused(spark):
    with pytest.raises(SchemaMismatch, match="discount"):
        conform(spark.sql("SELECT 1L AS Revenue, 2 AS Discount"), RAW_SCHEMA)
