"""Repairs on small stars written by hand; each changes nothing when run again."""

from pyspark.sql import functions as F

from starling.carsales import BRANCH, RAW_SCHEMA
from starling.operators.enrich import unify_spellings
from starling.plans.fact import BLOCK, FACT_SCHEMA, with_block
from starling.plans.repairs import compact_fact, fragmented_blocks, recover_models, repair_dimension, repair_keys
from starling.plans.star import Star


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _star(spark, fact, **dimensions):
    star = Star.fresh(spark, "test-repair")
    schemas = {
        "dim_branch": "branch_id string, BranchName string, dim_branch_key long",
        "dim_dealer": "dealer_id string, DealerName string, dim_dealer_key long",
        "dim_model": "model_id string, model_category string, dim_model_key long",
        "dim_date": "date_id string, dim_date_key long",
    }
    for name, schema in schemas.items():
        star.wh.publish(name, spark.createDataFrame(dimensions.get(name, []), schema))
    star.publish_fact(spark.createDataFrame(fact, FACT_SCHEMA))
    return star


BRANCHES = [
    ("a", "A", 1),
    ("a", "A late", 5),  # a second key of its own
    ("b", "B", 2),
    ("c", "C", 2),  # 2 is shared by b and c
    ("c", "C own", 7),
    ("d", "D", 9),
    (None, "nobody", 9),  # doesn't count as a holder
    ("e", "E", None),
    ("f", "F", 11),
    ("f", "F", 11),
]
REPAIRED = [("a", "A", 1), ("b", "B", 12), ("c", "C own", 7), ("d", "D", 9), ("e", "E", 13), ("f", "F", 11)]


def test_each_member_keeps_one_row_and_a_key_of_its_own(spark):
    target = spark.createDataFrame(BRANCHES, "branch_id string, BranchName string, dim_branch_key long")
    once = repair_dimension(target, BRANCH)
    assert _rows(once) == REPAIRED
    assert _rows(repair_dimension(once, BRANCH)) == REPAIRED


def test_fact_keys_follow_their_members(spark):
    keys = [1, 5, 2, 7, 9, 11, 99, None, 5]
    fact = [(i, 1, float(i), 4, None, 3, k) for i, k in enumerate(keys)] + [(0, 1, 0.0, 4, None, 3, 1)]
    star = _star(spark, fact, dim_branch=BRANCHES, dim_dealer=[("x", "X", 4)], dim_date=[("DT20230101", 3)])
    repaired = _rows(repair_keys(star))
    moved = [1, 1, None, 7, 9, 11, None, None, 1]
    assert repaired == sorted([(i, 1, float(i), 4, None, 3, k) for i, k in enumerate(moved)] + [(0, 1, 0.0, 4, None, 3, 1)], key=str)
    lost = star.wh.table("fact_lost_keys").select("Revenue", "dim_branch_key")
    assert _rows(lost) == [(2, 2), (6, 99)]
    assert _rows(repair_keys(star)) == repaired


def test_lost_models_get_keys_and_their_sales_count_once(spark):
    fact = [
        (100, 2, 50.0, 4, None, 3, 1),  # the sale of the lost model
        (100, 3, 33.3, 4, None, 3, 1),  # another one without a model
        (70, 1, 70.0, 4, 6, 3, 1),
    ]
    star = _star(
        spark, fact, dim_branch=[("b", "B", 1)], dim_dealer=[("d", "D", 4)], dim_model=[("Kiro-M1", "Kiro", 6), (None, None, 8)], dim_date=[("DT20230101", 3)]
    )
    star.record_mark("DT20230102")
    rows = [
        ("b", "d", "Zeta-1", 100, 2, "DT20230101", "renamed", "D", None),
        ("b", "d", "Kiro-M1", 70, 1, "DT20230101", "B", "D", None),
        ("new", "d", "Alfa", 30, 0, "DT20230102", "New", "D", None),
        ("b", "d", "Later-1", 1, 1, "DT20230103", "B", "D", None),  # above the mark
        ("b", "d", None, 1, 1, "DT20230101", "B", "D", None),
    ]
    feed = spark.createDataFrame(rows, RAW_SCHEMA)
    expected = [(100, 2, 50.0, 4, 10, 3, 1), (100, 3, 33.3, 4, None, 3, 1), (30, 0, None, 4, 9, 4, 2), (70, 1, 70.0, 4, 6, 3, 1)]
    for _ in range(2):
        assert _rows(recover_models(star, feed)) == sorted(expected, key=str)
        assert _rows(star.dimension("dim_model")) == [("Alfa", "Alfa", 9), ("Kiro-M1", "Kiro", 6), ("Zeta-1", "Zeta", 10), (None, None, 8)]
        assert _rows(star.dimension("dim_branch")) == [("b", "B", 1), ("new", "New", 2)]
    assert star.mark() == "DT20230102"


def test_compaction_leaves_one_file_a_block(spark):
    star = Star.fresh(spark, "test-compact")
    fact = spark.range(300).select(
        F.col("id").alias("Revenue"), F.lit(1).cast("long").alias("Units_Sold"), F.lit(1.0).alias("RevPerUnit"),
        *[F.when(F.col("id") % 7 > 0, F.col("id") % 90).alias(k) for k in ("dim_dealer_key", "dim_model_key", "dim_date_key", "dim_branch_key")],
    )
    path = star.wh.new_version_path("fact_sales")
    # Block 2 is written once; the others have a file of each write.
    parts = [fact.where("dim_date_key >= 64"), fact.where("coalesce(dim_date_key, 0) < 64 AND id < 150"), fact.where("coalesce(dim_date_key, 0) < 64 AND id >= 150")]
    for part in [*parts, parts[2]]:
        with_block(part).coalesce(1).write.mode("append").partitionBy(BLOCK).parquet(path)
    star.wh.repoint("fact_sales", path, [BLOCK], with_block(fact).schema)
    before = _rows(star.fact())
    assert fragmented_blocks(star) == [-1, 0, 1]

    def files():
        return {r[0] for r in star.wh.table("fact_sales").select("_metadata.file_path").distinct().collect()}

    old = files()
    assert _rows(compact_fact(star)) == before
    compacted = files()
    assert len(compacted) == 4 and len(compacted & old) == 1
    compact_fact(star)
    assert files() == compacted


def test_one_spelling_per_id(spark):
    # Made-up spellings of the same ids; a tab and an accented letter make another id.
    ids = ["br1", "BR1", "BR1", " BR1", "b", "B", "É", "é", "x\t", "x", None, "", " "]
    usual = ["BR1", "BR1", "BR1", "BR1", "B", "B", "É", "é", "x\t", "x", None, "", ""]
    rows = spark.createDataFrame([(i, v, "BR1") for i, v in enumerate(ids)], "n int, id string, other string")
    once = unify_spellings(rows, ["id", "other"])
    assert [tuple(r) for r in once.orderBy("n").collect()] == [(i, v, "BR1") for i, v in enumerate(usual)]
    assert _rows(unify_spellings(once, ["id", "other"])) == _rows(once)
