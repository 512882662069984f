"""The car-sales configuration of the star: feed schema, dimensions, fact."""

from __future__ import annotations

from pyspark.sql import types as T

from starling.spec import Dimension, Fact

SOURCE_NAME = "carsales_raw"

# Columns of the raw feed in the order every job returns them.
RAW_COLUMNS = [
    "Branch_ID",
    "Dealer_ID",
    "Model_ID",
    "Revenue",
    "Units_Sold",
    "Date_ID",
    "BranchName",
    "DealerName",
    "landed_at",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("Branch_ID", T.StringType()),
        T.StructField("Dealer_ID", T.StringType()),
        T.StructField("Model_ID", T.StringType()),
        T.StructField("Revenue", T.LongType()),
        T.StructField("Units_Sold", T.LongType()),
        T.StructField("Date_ID", T.StringType()),
        T.StructField("BranchName", T.StringType()),
        T.StructField("DealerName", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

GRAIN_IDS = ["Branch_ID", "Dealer_ID", "Model_ID", "Date_ID"]

BRANCH = Dimension(
    name="dim_branch",
    source_key="Branch_ID",
    business_key="branch_id",
    surrogate_key="dim_branch_key",
    attributes={"BranchName": "BranchName"},
    pick_order=("Date_ID",),
)
DEALER = Dimension(
    name="dim_dealer",
    source_key="Dealer_ID",
    business_key="dealer_id",
    surrogate_key="dim_dealer_key",
    attributes={"DealerName": "DealerName"},
    pick_order=("Date_ID",),
)
MODEL = Dimension(
    name="dim_model",
    source_key="Model_ID",
    business_key="model_id",
    surrogate_key="dim_model_key",
    derived={"model_category": "category"},
)
DATE = Dimension(
    name="dim_date",
    source_key="Date_ID",
    business_key="date_id",
    surrogate_key="dim_date_key",
)

DIMENSIONS = (BRANCH, DEALER, MODEL, DATE)

# The fact stores its keys in this order; the grain is the four keys.
SALES = Fact(
    name="fact_sales",
    dimensions=(DEALER, MODEL, DATE, BRANCH),
    measures=("Revenue", "Units_Sold", "RevPerUnit"),
    keep_order=("Revenue", "Units_Sold", "RevPerUnit"),
)

FACT_COLUMNS = [*SALES.measures, *SALES.grain]

# Names of the gold tables in the order a refresh publishes them.
GOLD_TABLES = [d.name for d in DIMENSIONS] + [SALES.name]

# Input tables as they are delivered next to the feed.
GIVEN_GOLD = {d.name: f"gold_{d.name}" for d in DIMENSIONS} | {SALES.name: "gold_fact_sales"}
WATERMARKS = "watermarks"
