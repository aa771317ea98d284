"""Data contract for an orders table whose source columns are typed rather than raw strings."""

from __future__ import annotations

from pyspark.sql.functions import col

from sluiceway.contract import (
    CategoryField,
    Contract,
    DerivedColumn,
    IdentifierField,
    NumericField,
    Target,
)
from sluiceway.functions.encoding import bucketize, encode_indicator

# Allowed order statuses and priorities, and price buckets with their inclusive upper bounds.
STATUSES = ("F", "O", "P")
PRIORITIES = ("1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW")
PRICE_BANDS = {"low": 100_000, "mid": 300_000}

ORDERS = Contract(
    fields=(
        IdentifierField("o_orderkey"),
        IdentifierField("o_custkey"),
        CategoryField("o_orderstatus", STATUSES),
        CategoryField("o_orderpriority", PRIORITIES),
        NumericField("o_totalprice"),
    ),
    target=Target(
        name="fulfilled", key="o_orderkey", source="o_orderstatus", positive="F"
    ),
    segments=(
        DerivedColumn(
            "price_bucket",
            "string",
            lambda: bucketize(col("o_totalprice"), PRICE_BANDS, "high"),
        ),
    ),
    features=(
        DerivedColumn("o_totalprice", "double"),
        DerivedColumn(
            "is_urgent",
            "int",
            lambda: encode_indicator(col("o_orderpriority"), "1-URGENT"),
        ),
    ),
)
