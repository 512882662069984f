"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant
turns in turn, ending with the assistant; or nothing at all. Its rows are

    kept       K   free
    reroled    R   2, to user or assistant
    deleted    D   3, the only choice for blank and duplicate rows
    inserted   I   2, an empty user or assistant turn, anywhere

and a truncated row that stays costs 1 more. Among the cheapest lists of edits
the one whose letters come first in ASCII order is taken.

A row's fault is the first of: blank (white space only), duplicate (role and
text occurred earlier in the conversation), truncated (the last character
that is not white space is none of ``.!?``).

Rows are taken by turn number, those without one first, and by role and a
digest of the text where numbers repeat. Missing texts are blank; a missing role
fits nowhere. Rows without a conversation id form one conversation. Other
columns are ignored. A task holds one byte per row of a conversation, and its
texts pass through one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starling.llm.ordered import batches_of, gathered, rows_of
from starling.llm.tables import saved

WHITE_SPACE = " \t\n\x0b\x0c\r"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
_INITIALS = "sua"
# How far the repaired conversation has come, and what a further user or assistant turn leads to.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_DELETE, _INSERT, _REROLE = 3, 2, 2
_NEVER = 1 << 60

FAULTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def row_code(role: str, fault: int) -> int:
    """One byte for what the edits depend on."""
    return 4 * (_INITIALS.find(role[:1]) + 1 if role else 0) + fault


def _kept(state: int, code: int) -> int | None:
    """Where keeping the row leads to, or None where its role doesn't fit."""
    role = code >> 2
    if role == 1:
        return _SYSTEM if state == _START else None
    return _NEXT[state] if role == _NEXT[state] else None


def _with_insertions(costs: list[int]) -> tuple[int, ...]:
    """Two turns at most are worth inserting in one place."""
    for _ in range(2):
        costs = [min(c, _INSERT + costs[after]) for c, after in zip(costs, _NEXT)]
    return tuple(costs)


def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """For each state before a row, the least cost from there to the end."""
    fault = code & 3
    costs = [_DELETE + c for c in after]
    if fault < BLANK:
        for state in range(4):
            kept = _kept(state, code)
            stays = min(_NEVER if kept is None else after[kept], _REROLE + after[_NEXT[state]])
            costs[state] = min(costs[state], fault + stays)
    return _with_insertions(costs)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost and the edits' letters for one conversation.

    Costs are worked out from the end, but kept only at every sqrt(n)-th row.
    Walking forward, each block's costs are worked out again from the
    checkpoint behind it, and the walk takes the first letter that lies on a
    cheapest way. So costs take memory for about 2 sqrt(n) rows.
    """
    n = len(codes)
    block = max(1, isqrt(n))
    end = _with_insertions([0, _NEVER, _NEVER, 0])
    checkpoints, costs = {n: end}, end
    for i in range(n - 1, -1, -1):
        costs = _before(codes[i], costs)
        if i % block == 0:
            checkpoints[i] = costs
    state, letters = _START, bytearray()

    def insert(here: tuple[int, ...]) -> bool:
        nonlocal state
        if here[state] != _INSERT + here[_NEXT[state]]:
            return False
        letters.extend(b"I")
        state = _NEXT[state]
        return True

    for first in range(0, n, block):
        last = min(n, first + block)
        known = [checkpoints[last]]
        for i in range(last - 1, first - 1, -1):
            known.append(_before(codes[i], known[-1]))
        for i in range(first, last):
            after, here = known[last - i - 1], known[last - i]
            while here[state] != _DELETE + after[state] and insert(here):
                pass
            if here[state] == _DELETE + after[state]:
                letters.extend(b"D")
                continue
            kept = _kept(state, codes[i])
            if kept is not None and here[state] == (codes[i] & 3) + after[kept]:
                letters.extend(b"K")
                state = kept
            else:
                letters.extend(b"R")
                state = _NEXT[state]
    while insert(end):
        pass
    return costs[_START], letters.decode()


def _ordered_rows(turns: DataFrame, id_col: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumn("digest", F.unhex(F.md5("text")))


def find_edits(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, gaps, blank, duplicate, truncated, illegal, cost, audit) per conversation.

    ``gaps`` counts the turn numbers missing between the least and the greatest,
    ``illegal`` the neighbouring rows whose roles may not follow each other, and
    ``audit`` has the letters of the edits in order.
    """
    rows = _ordered_rows(turns, id_col)
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    earlier = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("turn")) > 1
    # The window finds its groups inside the tasks of this shuffle, which moves no text.
    rows = rows.select("id", "turn", "role", "digest", last.alias("last")).repartition("id")
    fault = F.when(F.col("last") == "", BLANK).when(earlier, DUPLICATE).when(~F.col("last").isin(*".!?"), TRUNCATED).otherwise(SOUND)
    rows = rows.select("id", "turn", "role", "digest", fault.alias("fault")).sortWithinPartitions("id", "turn", "role", "digest")
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL(FAULTS)])
    out = to_arrow_schema(schema)

    def examined(talk: Iterable[tuple]) -> tuple:
        codes, counts, illegal = bytearray(), [0] * 4, 0
        numbers, least, number, before = 0, 0, None, None
        for _, turn, role, fault in talk:
            if turn is not None and turn != number:
                least = turn if number is None else least
                numbers, number = numbers + 1, turn
            illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            counts[fault] += 1
            codes.append(row_code(role, fault))
        gaps = 0 if number is None else number - least + 1 - numbers
        return gaps, counts[BLANK], counts[DUPLICATE], counts[TRUNCATED], illegal, *cheapest_edits(bytes(codes))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of(((key, *examined(talk)) for key, talk in groupby(rows_of(batches), itemgetter(0))), out)

    return rows.select("id", "turn", "role", "fault").mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _repaired(edits: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn after the edits."""
    state = _START
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "K" and role[:1] == "s":
            state = _SYSTEM
        else:
            state = _NEXT[state]
            role = role if edit == "K" else _ROLES[state]
        yield role, text


def apply_edits(turns: DataFrame, edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, turn, role, text) of the repaired conversations, in order and numbered from 0.

    ``edits`` comes from ``find_edits`` over the same ``turns``. It travels
    once per conversation, ahead of its rows.
    """
    rows = _ordered_rows(turns, id_col).withColumns({"is_row": F.lit(True), "audit": F.lit(None).cast("string")})
    ahead = edits.select(F.col(id_col).alias("id"), F.lit(False).alias("is_row"), "audit")
    both = gathered(rows.unionByName(ahead, allowMissingColumns=True), "id", "is_row", "turn", "role", "digest")
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL("turn long, role string, text string")])
    out = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for key, talk in groupby(rows_of(batches), itemgetter(0)):
                audit = next(talk)[3]
                for n, turn in enumerate(_repaired(audit, (r[1:3] for r in talk))):
                    yield key, n, *turn

        yield from batches_of(repaired(), out)

    return both.select("id", "role", "text", "audit").mapInArrow(run, schema).withColumnRenamed("id", id_col)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """The columns of ``find_edits`` with ``repaired_sha256`` per conversation.

    That is the digest of the repaired turns as ``role:text``, joined by line
    feeds. ``conversations`` may name ids to report even if they have no rows.
    """
    edits = saved(find_edits(turns, id_col), "edits")
    repaired = apply_edits(turns, edits, id_col)
    schema = T.StructType([repaired.schema[id_col], T.StructField("repaired_sha256", T.StringType())])
    out = to_arrow_schema(schema)

    def digest(talk: Iterable[tuple]) -> str:
        sha = hashlib.sha256()
        for _, n, role, text in talk:
            sha.update(f"{'\n' if n else ''}{role}:{text}".encode())
        return sha.hexdigest()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of(((key, digest(talk)) for key, talk in groupby(rows_of(batches), itemgetter(0))), out)

    digests = repaired.mapInArrow(run, schema).withColumnRenamed(id_col, "digested")
    ids = (edits if conversations is None else conversations).select(F.col(id_col).alias("reported")).distinct()
    found = edits.withColumnRenamed(id_col, "examined")
    return (
        ids.join(found, F.col("reported").eqNullSafe(F.col("examined")), "left")
        .join(digests, F.col("reported").eqNullSafe(F.col("digested")), "left")
        .select(
            F.col("reported").alias(id_col),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in found.columns[1:-1]],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
        )
    )
