"""Column expressions shared by the jobs (all built-in Spark functions)."""

from starling.functions.columns import (
    category_of,
    latest,
    month_prefix,
    revenue_per_unit,
    sale_date,
    valid_sale_date,
)

__all__ = [
    "category_of",
    "latest",
    "month_prefix",
    "revenue_per_unit",
    "sale_date",
    "valid_sale_date",
]
