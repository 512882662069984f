"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. The join is exact. It is driven by adaptive
multi-match prefixes: with all shingles in one global order, rare first, two
similar sets must share at least ``m`` shingles among the first
``size - least overlap + m`` of each. Each document picks its own ``m``: a
longer prefix costs more list entries, but a pair must then agree on more of
them before it is verified.

Rows without words have an empty set and link with nothing. Rows with equal
sets are one class from the start and never become pairs. A row without an id
is linked like any other but cannot name a component. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.components import components
from starling.llm.tables import SLOTS, saved, slot_counts, small
from starling.llm.words import as_bytes, hash_words, mix, shingle_sets, weighted_shingle_sets

PERCENT = 75
MOST_MATCHES = 8
# Reading one list entry counts 1; verifying a pair costs about this many.
VERIFY_COST = 200
# Shingles expected more than 2^-12 times by their words alone are put back.
EXPECTED_FROM = 12
# In lists of at least this many classes, all are compared with one of them first.
LONG_LIST = 32

_POSTING = np.dtype([("token", "<i8"), ("node", "<i8"), ("size", "<i4"), ("level", "u1"), ("matches", "u1")])


def _least_overlap(n: int) -> int:
    """Shingles that a set of ``n`` must share with any set similar to it."""
    return -(-PERCENT * n // 100)


def _node(found: np.ndarray) -> int:
    """A 64-bit name for a whole set, the same for equal sets."""
    return int(mix(np.array([np.sum(mix(found)) ^ np.uint64(len(found))]))[0].view(np.int64)) if len(found) else 0


class _Order:
    """The global order of shingles: those expected or found to be frequent come last.

    A shingle is expected as often as its words' frequencies imply, which puts
    chance meetings of everyday words behind telling ones. Whole passages that
    many documents share stand out in the counts of shingles by hash slot.
    """

    def __init__(self, counts: np.ndarray):
        words, shingles = counts[:SLOTS], counts[SLOTS:]
        total = max(1, int(words.sum()))
        # In eighths of a power of two, so that sums are exact.
        self.rarity = np.round(8 * np.log2((words + 1) / total)).astype(np.int32)
        self.total = round(8 * np.log2(total))
        mean = float(shingles.mean())
        above = np.maximum(0, shingles - mean - 3 * np.sqrt(mean))
        self.rank = np.ceil(np.log2(1 + above)).astype(np.uint8)
        self.extra = np.maximum(1, above).astype(np.float32)

    def slots(self, found: np.ndarray) -> np.ndarray:
        return (found & np.uint64(SLOTS - 1)).astype(np.int64)

    def sets(self, texts: list[bytes]) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Each text's shingles with the part of their rank that their words give."""
        words, counts = hash_words(texts)
        for found, rarity in weighted_shingle_sets(words, counts, self.rarity[self.slots(words)]):
            yield found, np.maximum(0, (rarity + self.total) // 8 + EXPECTED_FROM)

    def prefix(self, found: np.ndarray, expected: np.ndarray) -> tuple[np.ndarray, int]:
        """The longest prefix in use, and the number of matches chosen."""
        slots = self.slots(found)
        order = np.lexsort((found, np.maximum(expected, self.rank[slots])))
        free = len(found) - _least_overlap(len(found))
        order = order[: free + MOST_MATCHES]
        choices = np.arange(1, min(MOST_MATCHES, _least_overlap(len(found))) + 1)
        entries = np.cumsum(self.extra[slots[order]])[free + choices - 1]
        # A pair needs m shared entries, so entries / m bounds the candidates.
        return found[order], int(choices[np.argmin(entries * (1 + VERIFY_COST / choices))])


def _describe(docs: DataFrame, order) -> DataFrame:
    """One row per document: its class, set size and, once per task and class, its prefix."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in small(batches):
            rows = []
            for found, expected in order.value.sets(as_bytes(batch["text"])):
                node, prefix, matches = _node(found), None, 0
                if len(found) and node not in seen:
                    seen.add(node)
                    tokens, matches = order.value.prefix(found, expected)
                    prefix = tokens.tobytes()
                rows.append((node, len(found), matches, prefix))
            out = pd.DataFrame(rows, columns=["node", "size", "matches", "prefix"])
            out.insert(0, "id", batch["id"].to_numpy())
            out.insert(1, "text_key", batch["text_key"].to_numpy())
            yield out

    id_type = docs.schema["id"].dataType.simpleString()
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    return keyed.mapInPandas(run, f"id {id_type}, text_key long, node long, size int, matches int, prefix binary")


def _shared_postings(described: DataFrame, order, buckets: int) -> DataFrame:
    """Prefix entries whose shingle occurs in another prefix too.

    Entries travel packed by hash range. Shingles known to be frequent are
    dealt out evenly and kept unseen, so no task gathers a long list.
    """

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small(batches, 2000):
            tokens = [np.frombuffer(p, dtype=np.uint64) for p in batch["prefix"]]
            lengths = np.array([len(t) for t in tokens])
            flat = np.concatenate(tokens)
            size = np.repeat(batch["size"].to_numpy(), lengths)
            at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            rows = np.empty(len(flat), dtype=_POSTING)
            rows["token"], rows["size"] = flat.view(np.int64), size
            rows["node"] = np.repeat(batch["node"].to_numpy(), lengths)
            rows["matches"] = np.repeat(batch["matches"].to_numpy(), lengths)
            rows["level"] = np.maximum(1, at - (size + (-PERCENT * size) // 100) + 1)
            frequent = order.value.rank[order.value.slots(flat)] > 0
            bucket = (flat >> np.uint64(40)).astype(np.int64) % buckets
            bucket[frequent] = np.arange(int(frequent.sum())) % buckets
            key = bucket * 2 + frequent
            by_key = np.argsort(key, kind="stable")
            cuts = np.flatnonzero(np.diff(key[by_key], prepend=-1))
            parts = np.split(rows[by_key], cuts[1:])
            yield pd.DataFrame({"bucket": key[by_key][cuts] // 2, "frequent": key[by_key][cuts] % 2 == 1, "rows": [p.tobytes() for p in parts]})

    def share(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame(rows: np.ndarray) -> pd.DataFrame:
            return pd.DataFrame({c: rows[c].astype(np.int64 if c in ("token", "node") else np.int32) for c in _POSTING.names})

        held = []
        for batch in batches:
            for frequent, rows in zip(batch["frequent"], batch["rows"]):
                entries = np.frombuffer(rows, dtype=_POSTING)
                if frequent:
                    yield frame(entries)
                else:
                    held.append(entries)
        if held:
            rows = np.concatenate(held)
            rows = rows[np.argsort(rows["token"], kind="stable")]
            same = np.concatenate(([False], rows["token"][1:] == rows["token"][:-1], [False]))
            yield frame(rows[same[1:] | same[:-1]])

    packed = described.where("prefix is not null").select("node", "size", "matches", "prefix").mapInPandas(pack, "bucket int, frequent boolean, rows binary")
    return packed.repartition("bucket").mapInPandas(share, "token long, node long, size int, level int, matches int").distinct()


def _verified(docs: DataFrame, described: DataFrame, pairs: DataFrame, rest: bool) -> DataFrame:
    """Adds to ``pairs`` (a, b) the size of a, the overlap, whether they link and, with ``rest``, what b lacks of an a near it.

    Only documents that occur in a pair have their sets computed again.
    """
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    ids = described.groupBy("node").agg(F.min("id").alias("id")).join(wanted, "node", "left_semi")
    flags = slot_counts(ids.select(F.xxhash64("id").alias("key")), lambda b: b["key"].to_numpy().view(np.uint64)) > 0
    flags = docs.sparkSession.sparkContext.broadcast(np.packbits(flags))

    def sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked = np.unpackbits(flags.value).astype(bool)
        for batch in small(batches):
            batch = batch[marked[(batch["key"].to_numpy().view(np.uint64) & np.uint64(SLOTS - 1)).astype(np.int64)]]
            found = list(shingle_sets(as_bytes(batch["text"])))
            yield pd.DataFrame({"node": [_node(x) for x in found], "found": [x.tobytes() for x in found]})

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small(batches, 1000):
            rows = []
            for a, b, x, y in zip(batch["a"], batch["b"], batch["found_a"], batch["found_b"]):
                x, y = np.frombuffer(x, dtype=np.int64), np.frombuffer(y, dtype=np.int64)
                common = np.isin(x, y, assume_unique=True, kind="sort")
                overlap = int(common.sum())
                union = len(x) + len(y) - overlap
                near = rest and 100 * overlap >= 40 * union
                rows.append((a, b, len(x), overlap, 100 * overlap >= PERCENT * union, x[~common] if near else None))
            yield pd.DataFrame(rows, columns=["a", "b", "size", "overlap", "linked", "rest"])

    every = docs.select("text", F.xxhash64("id").alias("key")).mapInPandas(sets, "node long, found binary")
    every = every.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("found").alias("found"))
    every = saved(every, "sets")
    left, right = (every.select(F.col("node").alias(c), F.col("found").alias(f"found_{c}")) for c in "ab")
    schema = "a long, b long, size int, overlap int, linked boolean, rest array<long>"
    return saved(pairs.select("a", "b").join(left, "a").join(right, "b").mapInPandas(compare, schema), "verified")


def _possible_pairs(classes: DataFrame, shared: str, outside: str, in_lists: bool = False) -> DataFrame:
    """Pairs (a, b) with the same value of ``shared`` that may link and are not connected yet.

    Two classes have at most the lesser ``overlap`` with their centre in common,
    and the lesser number of shingles ``outside`` it. ``in_lists``, each needs to
    hold the entry in its prefix for ``m`` matches, and pairs near the centre are left out.
    """
    x, y = classes.where("component <> home").alias("x"), classes.alias("y")
    most = F.least("x.overlap", "y.overlap") + F.least(f"x.{outside}", f"y.{outside}")
    meet = (
        (F.col(f"x.{shared}") == F.col(f"y.{shared}"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.home")) | (F.col("x.node") < F.col("y.node")))
        & (100 * F.least("x.size", "y.size") >= PERCENT * F.greatest("x.size", "y.size"))
        & ((100 + PERCENT) * most >= PERCENT * (F.col("x.size") + F.col("y.size")))
    )
    pair = [F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")]
    if not in_lists:
        return x.join(y, meet).select(*pair)
    matches = F.greatest("x.matches", "y.matches")
    meet = meet & (F.col("x.level") <= matches) & (F.col("y.level") <= matches) & ~(F.col("x.near") & F.col("y.near"))
    return x.join(y, meet).select(*pair, matches.alias("m"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, text_key, component) for each row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Where ids repeat, unrelated components can have the same one;
    ``component`` tells them apart and is NULL for a row without words, which
    links with nothing. ``text_key`` is Spark's xxhash64 of the text, to tell apart rows
    that repeat an id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def frequencies(batch: pd.DataFrame) -> np.ndarray:
        """Words in the lower half of the slots, shingles in the upper."""
        words, counts = hash_words(as_bytes(batch["text"]))
        shingles = np.concatenate([words[:0], *(found for found, _ in weighted_shingle_sets(words, counts, None))])
        return np.concatenate([words & np.uint64(SLOTS - 1), shingles & np.uint64(SLOTS - 1) | np.uint64(SLOTS)])

    order = spark.sparkContext.broadcast(_Order(slot_counts(docs.select("text"), frequencies, 2 * SLOTS)))
    described = saved(_describe(docs, order), "described")
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    postings = saved(_shared_postings(described, order, buckets), "postings")
    # Who shares fewer entries with all others than a match needs has no match.
    enough = postings.groupBy("node").agg(F.count("*").alias("n"), F.first("matches").alias("m")).where("n >= m")
    postings = saved(postings.join(enough.select("node", F.col("n").alias("shared")), "node"), "postings")

    # First, every class in a list is compared with the one that shares the
    # most entries: the text that others were copied from rather than an edited
    # copy. This links groups of near copies without forming their pairs.
    centres = postings.groupBy("token").agg(F.max(F.struct("shared", "node")).alias("c"), F.count("*").alias("n")).where("n > 1")
    listed = postings.join(centres.select("token", F.col("c.node").alias("centre"), F.col("n").alias("entries")), "token")
    first = listed.where("node <> centre").groupBy(F.col("node").alias("a"), F.col("centre").alias("b"))
    first = first.agg(F.count("*").alias("n"), F.first("matches").alias("m"), F.max("entries").alias("longest"))
    first = saved(first.where((F.col("n") >= F.col("m")) | (F.col("longest") >= LONG_LIST)).select("a", "b"), "met")
    first = _verified(docs, described, first, rest=True)
    links = first.where("linked").select("a", "b")
    groups = components(links)
    home = groups.select(F.col("node").alias("centre"), F.col("component").alias("home"))

    # Beside what both share with a centre, two classes near it can only share
    # what lies outside it, and of that only shingles that several of them have.
    near = first.where("rest IS NOT NULL").select(F.col("a").alias("node"), F.col("b").alias("centre"), "size", "overlap", "rest")
    outside = near.select("node", "centre", F.explode("rest").alias("token"))
    common = outside.groupBy("centre", "token").agg(F.count("*").alias("n")).where("n > 1").select("centre", "token")
    spare = outside.join(common, ["centre", "token"]).groupBy("node", "centre").agg(F.count("*").alias("spare"))
    around = near.drop("rest").join(spare, ["node", "centre"], "left").join(groups, "node", "left").join(home, "centre", "left")
    around = around.withColumns({"spare": F.coalesce("spare", F.lit(0)), "component": F.coalesce("component", "node"), "home": F.coalesce("home", "centre")})
    around = saved(around, "around")

    # Then the classes outside the centre's component meet all others: those
    # near the centre once a pair rather than in every entry they share, the rest
    # in the lists.
    met_there = _possible_pairs(around, "centre", "spare").distinct()

    compared = first.select(F.col("a").alias("node"), F.col("b").alias("centre"), "overlap", F.col("rest").isNotNull().alias("near"))
    listed = listed.join(compared, ["node", "centre"], "left").join(groups, "node", "left").join(home, "centre", "left")
    itself = F.col("node") == F.col("centre")
    listed = listed.withColumns(
        {
            # A class that was not compared with the centre may have all of it.
            "overlap": F.when(itself, F.col("size")).otherwise(F.coalesce("overlap", "size")),
            "outside": F.when(itself, 0).otherwise(F.coalesce(F.col("size") - F.col("overlap"), "size")),
            "near": itself | F.coalesce("near", F.lit(False)),
            "component": F.coalesce("component", "node"),
            "home": F.coalesce("home", "centre"),
        }
    )
    listed = saved(listed, "listed")
    met = _possible_pairs(listed, "token", "outside", in_lists=True).groupBy("a", "b").agg(F.count("*").alias("n"), F.first("m").alias("m"))
    met = met.where("n >= m").select("a", "b").union(met_there).distinct()
    known = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    second = _verified(docs, described, saved(met.join(known, ["a", "b"], "left_anti"), "met"), rest=False)
    links = links.union(second.where("linked").select("a", "b"))

    classes = described.groupBy("node").agg(F.min("id").alias("smallest"))
    classes = classes.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = classes.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = classes.join(names, "component").select("node", "component_id", "component")
    return described.join(named, "node").select(
        F.col("id").alias(id_col),
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        "text_key",
        F.when(F.col("size") > 0, F.col("component")).alias("component"),
    )
