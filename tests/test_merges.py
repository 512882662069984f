"""Type 1 merge rules on small hand-built tables."""

import pytest

from starling.carsales import  GRAIN_IDS, RAW_SCHEMA
from starling.operators import dedupe
from starling.operators.dedupe import exact_copies, keep_greatest
from starling.operators.merge import upsert_grain, upsert_members
from starling.plans.fact import FACT_SCHEMA, merge_fact, repair_fact

DIM_SCHEMA = "branch_id string, BranchName string, dim_branch_key long"


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _raw(spark, rows):
    full = [r + (None,) * (8 - len(r)) + (None,) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_dimension_merge_cases(spark):
    target = spark.createDataFrame(
        [("a", "A", 1), ("b", "B", 2), ("b", "B-old", 5), (None, "no id", 3), ("z", "Z", 4)], DIM_SCHEMA
    )
    batch = spark.createDataFrame([("b", None), ("c", "C"), ("a", "A"), ("0", "zero")], "branch_id string, BranchName string")
    out = upsert_members(target, batch, "branch_id", ["BranchName"], "dim_branch_key")
    assert _sorted(out) == _sorted(
        spark.createDataFrame(
            [
                ("a", "A", 1),  # unchanged
                ("b", None, 2),  # a NULL name overwrites, every copy of the id
                ("b", None, 5),
                (None, "no id", 3),  # a NULL id never matches
                ("z", "Z", 4),  # absent ids stay
                ("0", "zero", 6),  # new ids follow the greatest key, in id order
                ("c", "C", 7),
            ],
            DIM_SCHEMA,
        )
    )


def test_merge_into_empty_starts_at_one(spark):
    batch = spark.createDataFrame([("y", "Y"), ("x", "X")], "branch_id string, BranchName string")
    out = upsert_members(spark.createDataFrame([], DIM_SCHEMA), batch, "branch_id", ["BranchName"], "dim_branch_key")
    assert _sorted(out) == [("x", "X", 1), ("y", "Y", 2)]


FACT_COLS = "Revenue long, Units_Sold long, RevPerUnit double, dim_dealer_key long, dim_model_key long, dim_date_key long, dim_branch_key long"


def test_fact_merge_replaces_measures_null_safely(spark):
    target = spark.createDataFrame(
        [
            (10, 1, 10.0, 1, 1, 1, 1),
            (11, 1, 11.0, 1, 1, 1, 1),  # a repeated grain: both copies take the source values
            (5, 1, 5.0, 1, None, 1, 1),  # NULL key matches NULL key
            (7, 1, 7.0, 2, 2, 2, 2),  # untouched
        ],
        FACT_COLS,
    )
    source = spark.createDataFrame(
        [(20, 2, 10.0, 1, 1, 1, 1), (None, 0, None, 1, None, 1, 1), (3, 3, 1.0, 9, 9, 9, 9)], FACT_COLS
    )
    grain = ["dim_dealer_key", "dim_model_key", "dim_date_key", "dim_branch_key"]
    out = upsert_grain(target, source, grain, ["Revenue", "Units_Sold", "RevPerUnit"])
    assert _sorted(out) == _sorted(
        spark.createDataFrame(
            [
                (20, 2, 10.0, 1, 1, 1, 1),
                (20, 2, 10.0, 1, 1, 1, 1),
                (None, 0, None, 1, None, 1, 1),
                (7, 1, 7.0, 2, 2, 2, 2),
                (3, 3, 1.0, 9, 9, 9, 9),
            ],
            FACT_COLS,
        )
    )


def test_fact_merge_reduces_repeated_source_grains(spark):
    dims = {
        "dim_branch": spark.createDataFrame([("b", "B", 1)], DIM_SCHEMA),
        "dim_dealer": spark.createDataFrame([("d", "D", 1), ("d", "D again", 2)], "dealer_id string, DealerName string, dim_dealer_key long"),
        "dim_model": spark.createDataFrame([("m", "m", 1)], "model_id string, model_category string, dim_model_key long"),
        "dim_date": spark.createDataFrame([("DT20230101", 1)], "date_id string, dim_date_key long"),
    }
    rows = _raw(
        spark,
        [
            ("b", "d", "m", 5, 1, "DT20230101"),
            ("b", "d", "m", 9, 0, "DT20230101"),  # restated: the greatest Revenue wins
            ("b", None, "m", 4, 2, "DT20230101"),  # NULL id gives a NULL key
        ],
    )
    out = merge_fact(spark.createDataFrame([], FACT_SCHEMA), rows, dims)
    # The dealer id is held by two dimension rows, so its sales appear once per key.
    assert _sorted(out) == _sorted(
        spark.createDataFrame(
            [(9, 0, None, 1, 1, 1, 1), (9, 0, None, 2, 1, 1, 1), (4, 2, 2.0, None, 1, 1, 1)], FACT_COLS
        )
    )


def test_repair_keeps_greatest_row_per_grain(spark):
    fact = spark.createDataFrame(
        [(1, 1, 1.0, 1, 1, 1, 1), (3, 1, 3.0, 1, 1, 1, 1), (3, 1, None, 1, 1, 1, 1), (None, None, None, None, None, None, None)],
        FACT_COLS,
    )
    assert _sorted(repair_fact(fact)) == _sorted(
        spark.createDataFrame([(3, 1, 3.0, 1, 1, 1, 1), (None, None, None, None, None, None, None)], FACT_COLS)
    )


@pytest.mark.parametrize("mark", [None, "DT20230102"])
def test_extract_bounds(spark, mark):
    from starling.operators.extract import above_mark, up_to_mark

    rows = _raw(spark, [("b", "d", "m", 1, 1, d) for d in ["DT20230101", "DT20230102", "DT20230103", None, "20230415"]])
    above = sorted(r.Date_ID for r in above_mark(rows, mark).collect())
    below = sorted(r.Date_ID for r in up_to_mark(rows, mark).collect())
    if mark is None:
        assert above == ["20230415", "DT20230101", "DT20230102", "DT20230103"] and below == []
    else:
        assert above == ["DT20230103"] and below == ["20230415", "DT20230101", "DT20230102"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_exact_copies_are_counted_after_the_shuffle(spark):
    plan = _plan(exact_copies(_raw(spark, [("b", "d", "m", 1, 1, "DT20230101")] * 2)))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]


def test_grains_are_reduced_after_the_shuffle(spark):
    plan = _plan(keep_greatest(_raw(spark, [("b", "d", "m", 1, 1, "DT20230101")] * 2), GRAIN_IDS, ["Revenue", "Units_Sold"]))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]


def test_more_sales_are_dealt_out_to_more_tasks(spark, monkeypatch):
    fact = spark.createDataFrame([(i, 1, float(i), i % 50, 1, 1, 1) for i in range(100)], FACT_SCHEMA)
    usual = _sorted(repair_fact(fact))
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 5)
    assert repair_fact(fact).rdd.getNumPartitions() == 20
    assert _sorted(repair_fact(fact)) == usual
    assert len(usual) == 50
