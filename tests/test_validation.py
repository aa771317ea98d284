"""Tests for row validation, deduplication and feature derivation. Invalid values are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, when

from sluiceway import CHURN, DataRejected, featured, validated
from sluiceway.contract import Field
from sluiceway.functions.numbers import amount_per_period, rounded_delta
from sluiceway.operators import entities, validation
from sluiceway.operators.features import count_feature_nulls_from_raw, preview_features
from sluiceway.presets.churn import FEATURES, TELCO_HEADERS
from sluiceway.presets.orders import ORDERS
from sluiceway.runtime import create_local_df
from tests.builders import NOON, make_bronze_df, values

RULE_CASES = {
    "senior_citizen": {
        None: ["1", " 1.0 ", "-0", "1e0"],
        "domain": ["3", "0.5", "x", "", None],
    },
    "tenure": {
        None: ["0", "12.0", "+12", "1.2e1", "12.", "2147483647"],
        "numeric": [
            "12.7",
            "-3.5",
            "2147483648",
            "12\t",
            "12\n",
            "1 2",
            "١٢",
            "0x1",
            "",
            None,
        ],
        "range": ["-1", "-2147483648"],
    },
    "contract": {
        None: ["  two YEAR ", "One year"],
        "domain": ["Forever", "One year\t", "One\u00a0year", "One year\n", " ", None],
    },
    "monthly_charges": {
        None: ["0", "-0.0", ".5", "1e300"],
        "numeric": [
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "1f",
            "$4",
            "6,5",
            ".",
            "e1",
            " ",
            None,
        ],
        "range": ["-0.01"],
    },
    "total_charges": {
        "blank_total": ["", "  "],
        "numeric": ["\t", None],
        "range": ["-1"],
    },
    "churn": {None: [" yES ", "no"], "domain": ["Maybe", "Yeſ", "", None]},
    "customer_id": {None: [" C1", "\t"], "key": ["", "  ", None]},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_each_value_violates_only_the_expected_rule(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases = [
        (column, rule, raw_value)
        for column, values_by_rule in RULE_CASES.items()
        for rule, raw_values in values_by_rule.items()
        for raw_value in raw_values
    ]
    bronze_df = make_bronze_df(
        spark, *[{column: raw_value} for column, _, raw_value in cases]
    )
    violations = values(
        validation.find_violations(bronze_df, CHURN, []),
        "column_name",
        "rule_name",
        "raw_value",
    )
    assert violations == sorted((case for case in cases if case[1]), key=repr)


def test_valid_rows_reach_gold_with_lineage_columns(spark):
    new_customer = {
        "tenure": "0",
        "total_charges": " ",
        "churn": "Yes",
        "contract": "MONTH-TO-MONTH",
    }
    gold_df = featured(
        validated(make_bronze_df(spark, new_customer, {"customer_id": "C2"}), CHURN),
        CHURN,
    )
    lineage_columns = ["batch_id", "job_run_id", "source_file", "ingest_ts"]
    assert gold_df.columns == [
        "customer_id",
        "tenure_bucket",
        *FEATURES,
        "churn_label",
        *lineage_columns,
    ]
    assert values(gold_df, *gold_df.columns[:-3]) == [
        ("C1", "0-6m", 0, 0, 80.0, 0.0, 0.0, 80.0, 1, 1, 1, 0, 1, 1, "b1"),
        ("C2", "7-24m", 0, 12, 80.0, 900.0, 75.0, 5.0, 1, 1, 1, 0, 1, 0, "b1"),
    ]


@pytest.mark.parametrize(
    "change, reason",
    [
        ({"churn": "Maybe"}, "domain rule"),
        ({"tenure": "-1"}, "range rule"),
        ({"monthly_charges": "999"}, r"conflicting copies of 1 key\(s\), first C1"),
    ],
)
def test_single_invalid_row_rejects_the_batch(spark, change, reason):
    with pytest.raises(DataRejected, match=reason):
        validated(make_bronze_df(spark, {}, {"customer_id": "C2"}, change), CHURN)


def test_rejects_empty_input_and_missing_columns(spark):
    with pytest.raises(DataRejected, match="no rows"):
        validated(make_bronze_df(spark), CHURN)
    with pytest.raises(DataRejected, match="missing columns: churn, tenure"):
        validated(
            make_bronze_df(spark, {})
            .drop("churn")
            .withColumnRenamed("tenure", "Tenure"),
            CHURN,
        )


def test_null_category_passes_silver_but_fails_gold(spark):
    silver_df = validated(make_bronze_df(spark, {"tech_support": None}), CHURN)
    with pytest.raises(DataRejected, match="null features: has_tech_support"):
        featured(silver_df, CHURN)


def test_deduplication_keeps_latest_record(spark):
    later_record = {
        "ingest_ts": NOON + timedelta(1),
        "tenure": "12.0",
        "contract": " month-to-month",
    }
    duplicates = [
        {"source_file": "z.csv"},
        later_record,
        later_record | {"agent_note": "kept"},
    ]
    deduplicated_df = validated(
        make_bronze_df(spark, *duplicates, {"customer_id": "C1 "}), CHURN
    )
    assert values(deduplicated_df, "customer_id", "agent_note") == [
        ("C1 ", None),
        ("C1", "kept"),
    ]


def test_duplicates_with_nulls_in_different_columns_conflict(spark):
    bronze_df = make_bronze_df(
        spark,
        {"tech_support": None, "paperless_billing": "Yes"},
        {"tech_support": "Yes", "paperless_billing": None},
        {"tenure": "oops"},
        {"customer_id": "C2", "monthly_charges": "0"},
        {"customer_id": "C2", "monthly_charges": "-0.0"},
    )
    conflicts_df = entities.find_conflicting_columns(bronze_df, CHURN)
    assert values(
        conflicts_df, "customer_id", "column_name", "distinct_values", "copies"
    ) == [
        ("C1", "paperless_billing", 2, 2),
        ("C1", "tech_support", 2, 2),
    ]


def test_detects_conflicting_duplicates_despite_hash_collision(spark):
    bronze_df = make_bronze_df(
        spark, {}, {"monthly_charges": "22.47", "total_charges": "212.86313238386953"}
    )
    with pytest.raises(DataRejected, match="conflicting copies"):
        validated(bronze_df, CHURN)
    assert count_feature_nulls_from_raw(bronze_df, CHURN).isEmpty()


def test_validates_dataframe_with_source_column_names(spark):
    source_df = (
        make_bronze_df(spark, {}, {}).select(*CHURN.raw_columns).toDF(*TELCO_HEADERS)
    )
    gold_df = featured(validated(source_df, CHURN, TELCO_HEADERS), CHURN)
    assert values(gold_df, "customer_id", "avg_monthly_spend") == [("C1", 75.0)]


def test_optional_label_allows_null_but_rejects_blank_or_conflicting_values(spark):
    contract = CHURN.with_optional_label()
    assert values(
        validated(make_bronze_df(spark, {"churn": None}), contract), "churn_label"
    ) == [None]
    for bronze_df in (
        make_bronze_df(spark, {"churn": " "}),
        make_bronze_df(spark, {"churn": None}, {}),
    ):
        with pytest.raises(DataRejected):
            validated(bronze_df, contract)


def test_tenure_buckets_include_upper_bound(spark):
    bronze_df = make_bronze_df(
        spark, *[{"tenure": str(months)} for months in (6, 7, 24, 25, 48, 49)]
    )
    buckets = dict(
        values(preview_features(bronze_df, CHURN), "tenure", "tenure_bucket")
    )
    assert buckets == {
        6: "0-6m",
        7: "7-24m",
        24: "7-24m",
        25: "25-48m",
        48: "25-48m",
        49: "49m+",
    }


def test_orders_contract_reports_first_violated_rule(spark):
    orders = [
        (1, 7, " f ", "1-urgent", 100000.0),
        (2, None, "X", "2-HIGH", -1.0),
        (3, 7, "O", None, float("nan")),
        (4, 7, "O", "5-LOW", float("inf")),
        (5, 7, "P", "5-LOW", -1.0),
    ]
    schema = """o_orderkey bigint, o_custkey bigint, o_orderstatus string,
        o_orderpriority string, o_totalprice double"""
    orders_df = create_local_df(
        spark, [dict(zip(ORDERS.raw_columns, order)) for order in orders], schema
    )
    output_columns = [
        "o_orderkey",
        "broken_rule",
        "price_bucket",
        "is_urgent",
        "fulfilled_label",
    ]
    assert values(preview_features(orders_df, ORDERS), *output_columns) == [
        (1, None, "low", 1, 1),
        (2, "key", None, None, None),
        (3, "domain", None, None, None),
        (4, "numeric", None, None, None),
        (5, "range", None, None, None),
    ]


class PostCode(Field):
    rules = ("format",)

    def broken_rule(self, raw, cleaned):
        return when(~raw.rlike("^[0-9]{4}$"), "format")


def test_custom_field_adds_validation_rule(spark):
    contract = replace(CHURN, fields=(*CHURN.fields, PostCode("post_code")))
    bronze_df = make_bronze_df(spark, {})
    assert (
        validated(bronze_df.withColumn("post_code", lit("5000")), contract).count() == 1
    )
    with pytest.raises(DataRejected, match="format rule broken by 1"):
        validated(bronze_df.withColumn("post_code", lit("50")), contract)


AMOUNTS = st.builds(
    lambda n, scale: n / 10**scale, st.integers(0, 10**7), st.integers(0, 4)
)
AMOUNT_EDGE_CASES = [
    (20.15, 2, 0.005),
    (0.35, 10, 1.355),
    (1.005, 0, 1.005),
    (0.004999999999999999, 1, 0.0),
    (123456789012.345, 1, 0.01),
    (1e300, 1, 1e20),
]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(AMOUNTS, st.integers(0, 80), AMOUNTS), min_size=100, max_size=200
    )
)
def test_monetary_rounding_matches_decimal_arithmetic(spark, generated_cases):
    def round_to_cents(value):
        return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))

    records = [dict(zip("anb", case)) for case in generated_cases + AMOUNT_EDGE_CASES]
    df = create_local_df(spark, records, "a double, n int, b double")
    result_df = df.select("*", amount_per_period(df.a, df.n), rounded_delta(df.a, df.b))
    with localcontext() as context:
        context.prec = 400
        for amount, periods, other_amount, ratio, delta in result_df.collect():
            assert ratio == round_to_cents(Decimal(repr(amount)) / max(periods, 1))
            assert delta == round_to_cents(
                Decimal(repr(amount)) - Decimal(repr(other_amount))
            )
