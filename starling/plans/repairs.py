"""Putting a star right: keys, lost members, bad loads and small files.

Each job takes the session and the folder of delivered tables, works in a
fresh star, publishes dimensions before the fact and returns the fact. Running
a repair on its own result changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.carsales import DIMENSIONS, FACT_COLUMNS, SALES
from starling.operators.extract import up_to_mark
from starling.operators.keys import greatest_key, number_densely
from starling.operators.lookup import lookup_join
from starling.plans.dimensions import members_by_dimension, merge_members
from starling.plans.fact import BLOCK, resolve_keys
from starling.plans.star import Star
from starling.sources.tables import read_feed
from starling.spec import Dimension

LOST_KEYS = "fact_lost_keys"


# -- one row and one key per member ----------------------------------------
def sole_holders(target: DataFrame, dim: Dimension) -> DataFrame:
    """(old_key, member) for each key that exactly one member holds."""
    held = target.where(F.col(dim.business_key).isNotNull() & F.col(dim.surrogate_key).isNotNull())
    one = held.groupBy(F.col(dim.surrogate_key).alias("old_key")).agg(
        F.min(dim.business_key).alias("member"), F.max(dim.business_key).alias("last")
    )
    return one.where(F.col("member") == F.col("last")).select("old_key", "member")


def repair_dimension(target: DataFrame, dim: Dimension) -> DataFrame:
    """One row per business id, under a key that no other member holds or held.

    A member keeps the least key that is its own alone, with that row's
    attributes. A member without such a key gets a new one above all in use,
    in ascending id order, and the attributes of its row with the least key. Rows
    without a business id are dropped.
    """
    attributes = [*dim.attributes, *dim.derived]
    own = sole_holders(target, dim).select(F.col("old_key").alias(dim.surrogate_key), F.lit(True).alias("own"))
    rows = target.where(F.col(dim.business_key).isNotNull()).join(own, dim.surrogate_key, "left")
    # A key of one's own comes first, then the least key; missing keys come last.
    order = F.struct(F.col("own").isNull(), F.col(dim.surrogate_key).isNull(), dim.surrogate_key, *attributes)
    best = rows.groupBy(dim.business_key).agg(F.min_by(F.struct("own", dim.surrogate_key, *attributes), order).alias("row"))
    best = best.select(dim.business_key, "row.*").checkpoint()
    kept = best.where("own").select(*dim.columns)
    fresh = best.where("own IS NULL").select(dim.business_key, *attributes)
    return kept.unionByName(number_densely(fresh, [dim.business_key], dim.surrogate_key, greatest_key(target, dim.surrogate_key)))


def moved_keys(old: DataFrame, repaired: DataFrame, dim: Dimension) -> DataFrame:
    """(old_key, new_key) for each key that stood for one member."""
    new = repaired.select(F.col(dim.business_key).alias("member"), F.col(dim.surrogate_key).alias("new_key"))
    return sole_holders(old, dim).join(new, "member").select("old_key", "new_key")


def repair_keys(star: Star) -> DataFrame:
    """Repairs the four dimensions and moves the fact's keys along.

    A fact key that stood for no member, or for several, becomes NULL: the sale
    can't be assigned safely. Such rows are listed in ``fact_lost_keys`` with
    the keys they had.
    """
    fact, moves = star.fact(), {}
    for dim in DIMENSIONS:
        old = star.dimension(dim.name)
        moves[dim.surrogate_key] = moved_keys(old, star.wh.publish(dim.name, repair_dimension(old, dim)), dim)
    for key in SALES.grain:
        move = moves[key].select(F.col("old_key").alias(f"_old_{key}"), F.col("new_key").alias(f"_new_{key}"))
        fact = lookup_join(fact, move, F.col(key) == F.col(f"_old_{key}")).drop(f"_old_{key}")
    lost = [F.col(key).isNotNull() & F.col(f"_new_{key}").isNull() for key in SALES.grain]
    star.wh.publish(LOST_KEYS, fact.where(lost[0] | lost[1] | lost[2] | lost[3]).select(*FACT_COLUMNS))
    return star.publish_fact(fact.select(*SALES.measures, *[F.col(f"_new_{key}").alias(key) for key in SALES.grain]))


def star_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered star with one row and one key per member."""
    return repair_keys(Star.fresh(spark, "key-repair").attach_given(folder))


# -- members that a skipped merge lost --------------------------------------
def recover_models(star: Star, feed: DataFrame) -> DataFrame:
    """Adds models that loads up to the mark missed, and gives their sales proper keys.

    Ids that the dimensions already hold stay as they are. A sale that was
    loaded without its model is taken out before it is merged again, so it
    counts once. The mark stays.
    """
    models = star.dimension("dim_model").select(F.col("model_id").alias("Model_ID")).where("Model_ID IS NOT NULL")
    missed = up_to_mark(feed, star.mark()).where("Model_ID IS NOT NULL").join(models, "Model_ID", "left_anti")
    lost = star.land_bronze(missed.select(*feed.columns), "lost-models")
    members = members_by_dimension(lost, DIMENSIONS)
    for dim in DIMENSIONS:
        target = star.dimension(dim.name)
        fresh = members[dim.name].join(target.select(dim.business_key), dim.business_key, "left_anti")
        star.wh.publish(dim.name, merge_members(target, fresh, dim))

    same = ["Revenue", "Units_Sold", *[k for k in SALES.grain if k != "dim_model_key"]]
    sold = resolve_keys(lost, star.dimensions()).select(*[F.col(c).alias(f"_lost_{c}") for c in same]).distinct()

    def without_nameless(fact: DataFrame) -> DataFrame:
        nameless = fact.where("dim_model_key IS NULL")
        match = [F.col(c).eqNullSafe(F.col(f"_lost_{c}")) for c in same]
        return fact.where("dim_model_key IS NOT NULL").unionByName(nameless.join(sold, match, "left_anti"))

    return star.merge_fact(lost, without_nameless)


def lost_model_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered fact with the sales of models that the dimension lacked."""
    return recover_models(Star.fresh(spark, "lost-models").attach_given(folder), read_feed(spark, folder))


# -- a load that brought bad rows --------------------------------------------
def undo_and_reload(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after a load was taken back and its valid rows loaded again."""
    star = Star.fresh(spark, "reload").attach_given(folder)
    feed = read_feed(spark, folder)
    star.refresh(feed)
    star.undo(star.before_last_load())
    star.refresh(feed, only_valid=True)
    return star.fact()


# -- many small files ----------------------------------------------------------
def fragmented_blocks(star: Star) -> list[int]:
    """The fact's blocks whose rows lie in more than one file.

    Files are told apart by their names alone, so no column is read.
    """
    files = star.wh.table(SALES.name).select(BLOCK, F.col("_metadata.file_path").alias("file")).distinct()
    return sorted(r[0] for r in files.groupBy(BLOCK).count().where("count > 1").select(BLOCK).collect())


def compact_fact(star: Star) -> DataFrame:
    """Rewrites each fragmented block of the fact as one file and leaves the others.

    A block is moved to its new file only once all are written, so the fact is
    complete whenever the job stops.
    """
    blocks = fragmented_blocks(star)
    if blocks:
        rows = star.wh.table(SALES.name).where(F.col(BLOCK).isin(blocks))
        star.wh.publish_partitions(SALES.name, rows, BLOCK, blocks, one_file=True)
    return star.fact()
