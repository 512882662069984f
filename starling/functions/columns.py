"""Column expressions for the sales feed.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_of(model_id: str | Column) -> Column:
    """Model category: the text before the first '-', or the whole id.

    An id that starts with '-' gives the empty string and NULL stays NULL.
    """
    return F.substring_index(_col(model_id), "-", 1)


def revenue_per_unit(revenue: str | Column, units: str | Column) -> Column:
    """Revenue divided by units as a double; NULL for zero or NULL units."""
    return F.try_divide(_col(revenue).cast("double"), _col(units).cast("double"))


def month_prefix(date_id: str | Column) -> Column:
    """The first eight characters of a Date_ID ('DT202304'); NULL if shorter."""
    c = _col(date_id)
    return F.when(F.length(c) >= 8, F.substring(c, 1, 8))


def sale_date(date_id: str | Column) -> Column:
    """The calendar date of a well-formed Date_ID ('DT' + yyyymmdd), else NULL.

    The id must be exactly ten characters, 'DT' and eight ASCII digits, and
    the digits must name a real day (so 'DT20230231' is NULL).
    """
    c = _col(date_id)
    well_formed = (F.length(c) == 10) & c.rlike("^DT[0-9]{8}$")
    day = F.try_to_date(F.substring(c, 3, 8), "yyyyMMdd")
    return F.when(well_formed & (F.year(day) >= 1), day)


def valid_sale_date(date_id: str | Column) -> Column:
    """True when the Date_ID names a real calendar day."""
    return sale_date(date_id).isNotNull()


def latest(*order: str | Column) -> Column:
    """Greatest tuple of the given columns, compared left to right.

    Spark orders a NULL field below every value, so taking the maximum puts
    NULLs last: ``latest('Date_ID', 'BranchName')`` picks the row with the
    greatest Date_ID and, among those, the greatest non-NULL name. It is a
    plain aggregate, so it combines map-side and copes with a hot key.
    """
    return F.max(F.struct(*[_col(c) for c in order]))
