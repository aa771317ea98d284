"""Data contract for subscriber churn, mapping eleven raw columns to eleven model features."""

from __future__ import annotations

from pyspark.sql.functions import col

from sluiceway.contract import (
    BlankAsZero,
    CategoryField,
    Contract,
    DerivedColumn,
    FlagField,
    IdentifierField,
    NumericField,
    Target,
    TextField,
)
from sluiceway.functions.encoding import bucketize, encode_indicator
from sluiceway.functions.numbers import amount_per_period, rounded_delta

# Expected values for the categorical columns of a subscriber export.
CONTRACT_TERMS = ("Month-to-month", "One year", "Two year")
INTERNET_SERVICES = ("DSL", "Fiber optic", "No")
PAYMENT_METHODS = ("Electronic check", "Mailed check", "Bank transfer", "Credit card")
YES_NO = ("Yes", "No")

# Tenure buckets with their inclusive upper bounds in months, and the bucket for longer tenures.
TENURE_BANDS = {"0-6m": 6, "7-24m": 24, "25-48m": 48}
LONGEST_TENURE_BAND = "49m+"

# Maps headers in the common telco export format to contract column names.
TELCO_HEADERS = {
    "customerID": "customer_id",
    "SeniorCitizen": "senior_citizen",
    "tenure": "tenure",
    "Contract": "contract",
    "InternetService": "internet_service",
    "PaymentMethod": "payment_method",
    "TechSupport": "tech_support",
    "PaperlessBilling": "paperless_billing",
    "MonthlyCharges": "monthly_charges",
    "TotalCharges": "total_charges",
    "Churn": "churn",
}


def _indicator_feature(name: str, source_col: str, value: str) -> DerivedColumn:
    return DerivedColumn(name, "int", lambda: encode_indicator(col(source_col), value))


CHURN = Contract(
    fields=(
        IdentifierField("customer_id"),
        FlagField("senior_citizen"),
        NumericField("tenure", whole=True),
        CategoryField("contract", CONTRACT_TERMS),
        TextField("internet_service", INTERNET_SERVICES),
        TextField("payment_method", PAYMENT_METHODS),
        TextField("tech_support", YES_NO),
        TextField("paperless_billing", YES_NO),
        NumericField("monthly_charges"),
        NumericField(
            "total_charges", blank=BlankAsZero(while_zero="tenure", rule="blank_total")
        ),
        CategoryField("churn", YES_NO),
    ),
    target=Target(name="churn", key="customer_id", source="churn", positive="Yes"),
    segments=(
        DerivedColumn(
            "tenure_bucket",
            "string",
            lambda: bucketize(col("tenure"), TENURE_BANDS, LONGEST_TENURE_BAND),
        ),
    ),
    features=(
        DerivedColumn("senior_citizen", "int"),
        DerivedColumn("tenure", "int"),
        DerivedColumn("monthly_charges", "double"),
        DerivedColumn("total_charges", "double"),
        DerivedColumn(
            "avg_monthly_spend",
            "double",
            lambda: amount_per_period(col("total_charges"), col("tenure")),
        ),
        DerivedColumn(
            "spend_delta",
            "double",
            lambda: rounded_delta(col("monthly_charges"), col("avg_monthly_spend")),
        ),
        _indicator_feature("is_month_to_month", "contract", "Month-to-month"),
        _indicator_feature("is_fiber", "internet_service", "Fiber optic"),
        _indicator_feature("is_echeck", "payment_method", "Electronic check"),
        _indicator_feature("has_tech_support", "tech_support", "Yes"),
        _indicator_feature("is_paperless", "paperless_billing", "Yes"),
    ),
)

TARGET = CHURN.target
FEATURES = CHURN.feature_names
NUMERIC_FEATURES = [
    "tenure",
    "monthly_charges",
    "total_charges",
    "avg_monthly_spend",
    "spend_delta",
]
SEGMENTS = [
    "tenure_bucket",
    *[name for name in FEATURES if name not in NUMERIC_FEATURES],
]


def main_model_name(environment: str) -> str:
    """Return the registered name of the main churn model for an environment."""
    return f"lake.{environment}.churn_main"
