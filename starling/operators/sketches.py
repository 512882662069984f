"""Approximate aggregates with bounded state per group.

HyperLogLog++ registers and Greenwald-Khanna summaries merge map-side, so
a group holding a third of all rows costs the same memory as a small one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: about 1%,
# comfortably inside a 3-5% error budget for 95% of the groups.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile summaries: the rank error is at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct(*cols: str) -> Column:
    """Estimated number of distinct values (tuples, NULL equal to NULL).

    Each column is paired with its NULL flag so that tuples differing only
    in where a NULL sits stay distinct.
    """
    if len(cols) == 1:
        return F.approx_count_distinct(cols[0], DISTINCT_RSD)
    parts = []
    for c in cols:
        parts += [F.coalesce(F.col(c), F.lit("")), F.col(c).isNull()]
    return F.approx_count_distinct(F.struct(*parts), DISTINCT_RSD)


def approx_quantiles(col: str, probabilities: list[float]) -> Column:
    """Approximate quantiles; each result is an actual value of the column."""
    return F.percentile_approx(col, probabilities, QUANTILE_ACCURACY)
