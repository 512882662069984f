"""Quality rules and robust multivariate outliers, in built-in functions only.

Every text gets a few counts. A text of under 50 words, or with more than
half of its words in repeated three-word windows, fails at once. The others
are compared with their own language and source: their transformed rates form
a vector, each group's centre and covariance are estimated from the three
quarters of its rows that lie closest together (the minimum covariance
determinant, approached in concentration steps), and a text too far from the
centre by Mahalanobis distance is rejected.

Every group is judged, however small: its estimates are drawn towards those of
its language, and these towards those of all rows, the more the fewer rows
there are to learn from. A NULL text counts as empty. NULL languages and
sources form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.tables import saved

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
# The language, and all rows, count as this many rows in each group's estimates.
PRIOR_ROWS = 10
CORE_SHARE = 0.75
STEPS = 4
# Rates of longer texts are more exact, but texts differ by topic too: from
# about this many words on, length no longer sharpens them.
TOPIC_WORDS = 500
# Least variance of each component: the counting noise of the square root of
# a rate. Repeated words come by the line, some twenty at once.
LEAST_VARIANCES = (0.25, 0.25, 0.25, 5.0)
# Median of a squared distance of normal vectors with four components.
NORMAL_MEDIAN = 3.357
MOST_DISTANCE = 50.0

_GROUP = ["lang", "source"]
_VECTOR = ["v0", "v1", "v2", "v3"]


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus the counts of each text.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words in
    three-word windows that occur more than once in the text).
    """
    kept = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(
        *kept,
        F.array_remove(F.split(text, SPACES), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACES, "")) > 0).alias("_lines"),
        (F.size(F.split(text, SYMBOLS, -1)) - 1).cast("long").alias("n_symbols"),
    )
    windows = "transform(sequence(0, size(_words) - 3), i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) AS hash, i AS at))"
    words = words.select(
        *kept,
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(f"CASE WHEN size(_words) >= 3 THEN sort_array({windows}) END").alias("_sorted"),
    )
    # Equal windows are neighbours now. Their places, in order, cover three
    # words each, or fewer up to the next place.
    same = "w.hash = get(_sorted, k - 1).hash OR w.hash = get(_sorted, k + 1).hash"
    places = F.expr(f"sort_array(filter(transform(_sorted, (w, k) -> CASE WHEN {same} THEN w.at END), p -> p IS NOT NULL))")
    covered = F.expr("aggregate(transform(_places, (p, k) -> least(3, coalesce(get(_places, k + 1), p + 3) - p)), 0, (a, b) -> a + b)")
    counted = words.withColumn("_places", places)
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_sorted", "_places")


def _vectors(counts: DataFrame) -> DataFrame:
    """Adds the transformed rates, with about equal noise at any length."""
    n = F.greatest("n_words", F.lit(1)).cast("double")
    weight = F.sqrt(n * TOPIC_WORDS / (n + TOPIC_WORDS))
    rates = [F.col("word_chars") / n, *[F.sqrt(F.col(c) / n) for c in ("n_symbols", "n_dup_lines", "n_repeat_words")]]
    out = counts.withColumns({v: r for v, r in zip(_VECTOR, rates)} | {"weight": weight})
    # Mean word lengths depend on the language, so noise is taken about the median.
    middles = _group_values(out.where("NOT base_failed"), {"middle": F.percentile_approx("v0", 0.5)})
    out = _with_group(out, middles)
    out = out.withColumn("v0", F.col("v0") - F.coalesce("middle", "v0"))
    return out.withColumns({v: F.col(v) * F.col("weight") for v in _VECTOR}).drop("weight", "middle")


def _with_group(rows: DataFrame, groups: DataFrame, keys: list[str] = _GROUP) -> DataFrame:
    """Left join on language and source, which may be NULL."""
    own = groups.select(*[F.col(g).alias(f"g_{g}") for g in keys], *[c for c in groups.columns if c not in _GROUP])
    on = [F.col(g).eqNullSafe(F.col(f"g_{g}")) for g in keys]
    return rows.join(own, on, "left").drop(*[f"g_{g}" for g in keys])


def _group_values(rows: DataFrame, values: dict[str, Column], size: Column | None = None) -> DataFrame:
    """Aggregates of each group, drawn towards its language's and those towards all rows'.

    ``size`` counts the rows that the values rest on, by default all.
    """
    size = F.count("*") if size is None else size
    levels = saved(rows.rollup(*_GROUP).agg(F.grouping_id().alias("level"), size.alias("n"), *[v.alias(c) for c, v in values.items()]), "text-groups")

    def drawn(own: DataFrame) -> DataFrame:
        share = F.col("n") / (F.col("n") + PRIOR_ROWS)
        mixed = {c: F.coalesce(share * F.col(c) + (1 - share) * F.col(f"p_{c}"), f"p_{c}") for c in values}
        return own.select(*_GROUP, *[v.alias(c) for c, v in mixed.items()])

    def prior(wider: DataFrame) -> DataFrame:
        return wider.select(*_GROUP, *[F.col(c).alias(f"p_{c}") for c in values])

    languages = drawn(levels.where("level = 1").crossJoin(prior(levels.where("level = 3")).drop(*_GROUP)))
    return drawn(_with_group(levels.where("level = 0"), prior(languages), ["lang"]))


def _estimates(rows: DataFrame, core: Column) -> DataFrame:
    """Centre and lower triangular root of the covariance of each group's ``core``."""
    k = range(len(_VECTOR))
    own = [F.when(core, F.col(v)) for v in _VECTOR]
    moments = {f"m{i}": F.avg(own[i]) for i in k}
    moments |= {f"c{i}{j}": F.covar_pop(own[i], own[j]) for i in k for j in k if j <= i}
    out = _group_values(rows, moments, F.count(F.when(core, 1)))
    for i in k:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{p}") * F.col(f"l{j}{p}") for p in range(j)), F.lit(0.0))
            root = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_VARIANCES[i]) if i == j else rest / F.col(f"l{j}{j}")
            out = out.withColumn(f"l{i}{j}", root)
    return out.drop(*[f"c{i}{j}" for i in k for j in k if j <= i])


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance of each row from its group."""
    k = range(len(_VECTOR))
    out = _with_group(rows, estimates)
    for i in k:
        rest = F.col(_VECTOR[i]) - F.col(f"m{i}") - sum((F.col(f"l{i}{j}") * F.col(f"y{j}") for j in range(i)), F.lit(0.0))
        out = out.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    squared = sum((F.col(f"y{i}") * F.col(f"y{i}") for i in k), F.lit(0.0))
    return out.withColumn("distance", squared).select(*rows.columns, "distance")


def _cut(rows: DataFrame, share: float, name: str) -> DataFrame:
    """The distance that ``share`` of each group's rows keep within.

    Its logarithm is averaged, so a single far row does not widen a small group.
    """
    cut = F.log(F.greatest(F.percentile_approx("distance", share), F.lit(1e-3)))
    return _group_values(rows, {name: cut}).withColumn(name, F.exp(name))


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` (with lang and source) without its text, plus counts and verdict.

    ``distance`` is the squared Mahalanobis distance from the text's group.
    Repeated rows are judged each. A column of ``docs`` named as a result is
    replaced by it.
    """
    # Other columns travel as one, so their names can't clash with those used on the way.
    given = [c for c in docs.columns if c not in (text_col, *_GROUP)]
    docs = docs.select(text_col, *_GROUP, F.struct(F.lit(0).alias("none of these"), *given).alias("given columns"))
    counts = text_counts(docs, text_col).withColumn("base_failed", base_failed())
    rows = saved(_vectors(saved(counts, "text-counts")), "text-vectors")
    usable = rows.where("NOT base_failed")
    # All rows come first, then each step keeps the rows closest to the
    # estimates of the one before.
    estimates = saved(_estimates(usable, F.lit(True)), "text-centres")
    for _ in range(STEPS):
        near = _distance(usable, estimates)
        core = _with_group(near, _cut(near, CORE_SHARE, "cut"))
        estimates = saved(_estimates(core, F.col("distance") <= F.col("cut")), "text-centres")
    scale = _cut(_distance(usable, estimates), 0.5, "half")
    judged = _with_group(_distance(rows, estimates), scale)
    distance = F.col("distance") / F.greatest(F.lit(1.0), F.col("half") / NORMAL_MEDIAN)
    far = F.coalesce(distance > MOST_DISTANCE, F.lit(False))
    judged = judged.withColumns({"distance": distance, "kept": ~F.col("base_failed") & ~far}).drop(*_VECTOR, "half")
    results = [c for c in judged.columns if c != "given columns"]
    return judged.select(*[F.col("given columns")[c].alias(c) for c in given if c not in results], *results)
