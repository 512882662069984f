"""Properties of keys and positions, checked against brute force on generated input."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starling.carsales import RAW_SCHEMA
from starling.operators.keys import number_densely, position_within

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.text(alphabet="aAbB0 -é", min_size=0, max_size=4)


@SETTINGS
@given(members=st.sets(ids, max_size=40), parts=st.integers(1, 9), start=st.integers(0, 2**40))
def test_dense_numbering_matches_sorted_order(spark, members, parts, start):
    df = spark.createDataFrame([(m,) for m in members], "id string").repartition(parts)
    got = {r.id: r.k for r in number_densely(df, ["id"], "k", start).collect()}
    # Spark compares strings by UTF-8 bytes, which is code-point order.
    expected = {m: start + i + 1 for i, m in enumerate(sorted(members, key=lambda s: s.encode()))}
    assert got == expected


@SETTINGS
@given(
    values=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(-5, 5)), max_size=80),
    parts=st.integers(1, 7),
)
def test_position_within_group_matches_brute_force(spark, values, parts):
    df = spark.createDataFrame(values, "g string, v long").repartition(parts)
    got = position_within(df, ["g"], [F.col("v").asc()], "pos", "n").collect()
    by_group = {}
    for g, v in values:
        by_group.setdefault(g, []).append(v)
    seen = {}
    for r in got:
        ordered = sorted(by_group[r.g])
        assert r.n == len(ordered)
        assert ordered[r.pos - 1] == r.v
        seen.setdefault(r.g, set()).add(r.pos)
    assert {g: set(range(1, len(v) + 1)) for g, v in by_group.items()} == seen


def _brute_upsert_grain(target, source):
    """The merge rules stated row by row: NULL equals NULL, every matching target copy takes the source values."""
    src = {s[1:]: s for s in source}
    out = [src.get(t[1:], t) for t in target]
    matched = {t[1:] for t in target}
    return out + [s for k, s in src.items() if k not in matched]


keys = st.one_of(st.none(), st.integers(0, 2))


@SETTINGS
@given(
    target=st.lists(st.tuples(st.integers(-9, 9) | st.none(), keys, keys), max_size=15),
    source=st.lists(st.tuples(st.integers(-9, 9) | st.none(), keys, keys), max_size=10, unique_by=lambda r: r[1:]),
    parts=st.integers(1, 5),
)
def test_grain_merge_matches_brute_force(spark, target, source, parts):
    from starling.operators.merge import upsert_grain

    schema = "v long, a long, b long"
    t = spark.createDataFrame(target, schema).repartition(parts)
    s = spark.createDataFrame(source, schema).repartition(parts)
    got = sorted(map(tuple, upsert_grain(t, s, ["a", "b"], ["v"]).select("v", "a", "b").collect()), key=str)
    assert got == sorted(_brute_upsert_grain(target, source), key=str)


@SETTINGS
@given(
    target=st.lists(st.tuples(st.sampled_from(["x", "y", "z", None]), st.sampled_from(["n1", "n2", None]), st.integers(1, 50)), max_size=10),
    batch=st.dictionaries(st.sampled_from(["x", "y", "w", "v"]), st.sampled_from(["m", None]), max_size=4),
)
def test_member_merge_matches_brute_force(spark, target, batch):
    from starling.operators.merge import upsert_members

    t = spark.createDataFrame(target, "branch_id string, BranchName string, dim_branch_key long")
    b = spark.createDataFrame(sorted(batch.items()), "branch_id string, BranchName string")
    got = sorted(map(tuple, upsert_members(t, b, "branch_id", ["BranchName"], "dim_branch_key").collect()), key=str)
    kept = [(i, batch[i] if i in batch else n, k) for i, n, k in target]
    top = max([k for _, _, k in target], default=0)
    known = {i for i, _, _ in target if i is not None}
    new = sorted(i for i in batch if i not in known)
    added = [(i, batch[i], top + n + 1) for n, i in enumerate(new)]
    assert got == sorted(kept + added, key=str)
