"""Reading the feed and gold tables, and publishing new table versions."""

from starling.sources.tables import read_feed, read_feed_declared, read_given, write_parquet
from starling.sources.warehouse import Warehouse

__all__ = ["Warehouse", "read_feed", "read_feed_declared", "read_given", "write_parquet"]
