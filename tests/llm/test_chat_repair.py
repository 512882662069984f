import hashlib
import random
import re
from itertools import groupby

from starling.llm.chat_repair import BLANK, DUPLICATE, SOUND, TRUNCATED, apply_edits, cheapest_edits, find_edits, repair_report, row_code


def every_repair(rows, most):
    """(letters, cost, roles) of each list of edits up to ``most``, by trying all."""
    found = {("", 0, "")}
    for role, fault in rows:
        step = set()
        for letters, cost, roles in inserted(found, most):
            step.add((letters + "D", cost + 3, roles))
            if fault < BLANK:
                step.add((letters + "K", cost + fault, roles + role))
                step |= {(letters + "R", cost + fault + 2, roles + to) for to in "ua"}
        found = {f for f in step if f[1] <= most}
    return inserted(found, most)


def inserted(found, most):
    every = set(found)
    while found:
        found = {(s + "I", c + 2, r + to) for s, c, r in found for to in "ua" if c + 2 <= most} - every
        every |= found
    return every


def test_edits_are_the_cheapest_and_first_in_ascii_order():
    rng = random.Random(2)
    for _ in range(250):
        rows = [(rng.choice("suaxu"), rng.choice([SOUND, SOUND, TRUNCATED, BLANK, DUPLICATE])) for _ in range(rng.randint(0, 4))]
        cost, letters = cheapest_edits(bytes(row_code(r, f) for r, f in rows))
        sound = [(c, s) for s, c, roles in every_repair(rows, cost) if re.fullmatch("(s?(ua)+)?", roles)]
        assert (cost, letters) == min(sound), rows


def without_checkpoints(codes):
    """The same walk with the costs of all rows at hand."""
    from starling.llm import chat_repair as c

    costs = [c._with_insertions([0, c._NEVER, c._NEVER, 0])]
    for code in reversed(codes):
        costs.append(c._before(code, costs[-1]))
    return costs[-1][0]


def test_long_conversations():
    rng = random.Random(4)
    for n in (99, 100, 101, 5000):
        codes = bytes(row_code(rng.choice("suax"), rng.randint(0, 3)) for _ in range(n))
        cost, letters = cheapest_edits(codes)
        assert cost == without_checkpoints(codes)
        assert len(letters.replace("I", "")) == n
        price = {"K": 0, "R": 2, "D": 3, "I": 2}
        stays = [e for e in letters if e != "I"]
        assert cost == sum(price[e] for e in letters) + sum(1 for e, code in zip(stays, codes) if e != "D" and code & 3 == TRUNCATED)


def sha(*turns):
    return hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()


# Turns made up for the test, with the repair written by hand.
ROWS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi"),
    (1, 4, "assistant", "Hello. \n"),
    (1, 4, "assistant", "Hello. \n"),
    (2, None, "assistant", "Well?"),
    (2, 3, None, None),
    (2, 3, "user", "\t\r"),
    (3, None, None, "So."),
    (None, 7, "user", "Who?"),
    (None, 8, "user", "x" * 2_000_000 + "!"),
]
REPORT = {
    1: (2, 0, 1, 1, 1, 4, "KKKD", sha(("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello. \n"))),
    2: (0, 2, 0, 0, 2, 8, "IKDD", sha(("user", ""), ("assistant", "Well?"))),
    3: (0, 0, 0, 0, 0, 3, "D", sha()),
    None: (0, 0, 0, 0, 1, 2, "KR", sha(("user", "Who?"), ("assistant", "x" * 2_000_000 + "!"))),
    9: (0, 0, 0, 0, 0, 0, "", sha()),
}


def test_report(spark):
    turns = spark.createDataFrame([(*r, "x") for r in reversed(ROWS)], "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in [*REPORT, 1]], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    assert found == REPORT


def test_repaired_turns(spark):
    turns = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string")
    rows = apply_edits(turns, find_edits(turns)).where("conv_id IS NOT NULL").collect()
    talks = {k: [tuple(r)[1:] for r in g] for k, g in groupby(sorted(rows), lambda r: r[0])}
    assert talks == {
        1: [(0, "system", "Be brief."), (1, "user", "Hi"), (2, "assistant", "Hello. \n")],
        2: [(0, "user", ""), (1, "assistant", "Well?")],
    }


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(none).collect() == []
