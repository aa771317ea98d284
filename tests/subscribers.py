"""Seeded generator of synthetic subscriber batches for tests.

Every random value is a hash of the seed, a salt and the row's ``id``. Batches of any size can
therefore be generated in parallel and are deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    explode,
    expr,
    get,
    lit,
    md5,
    substring,
    translate,
    when,
)

from sluiceway.functions.numbers import sigmoid
from sluiceway.presets.churn import (
    CHURN,
    CONTRACT_TERMS,
    INTERNET_SERVICES,
    PAYMENT_METHODS,
    YES_NO,
)
from sluiceway.settings import SEED

# Population parameters: each categorical column's values and percentages, then the numeric bounds.
CATEGORY_DISTRIBUTIONS = {
    "senior_citizen": ((1, 0), (16, 84)),
    "contract": (CONTRACT_TERMS, (55, 21, 24)),
    "internet_service": (INTERNET_SERVICES, (34, 44, 22)),
    "payment_method": (PAYMENT_METHODS, (34, 23, 22, 21)),
    "tech_support": (YES_NO, (29, 71)),
    "paperless_billing": (YES_NO, (59, 41)),
}
MAX_TENURE = 72
MONTHLY_CHARGE_RANGE_CENTS = (1_800, 12_000)
# Bound on the uniform noise added to total charges, giving a standard deviation of 12.00.
TOTAL_NOISE_CENTS = 2_078
# shift=1 raises the minimum price by 8 and moves 8% of customers from two-year to monthly contracts.
MAX_SHIFT = 8

# Ground-truth logistic model: coefficients are the change in churn log odds per unit of each term.
CHURN_INTERCEPT = -1.2
CHURN_COEFFICIENTS = {
    "tenure": -0.035,
    "monthly_charges": 0.012,
    "contract = 'Month-to-month'": 1.1,
    "contract = 'Two year'": -1.3,
    "internet_service = 'Fiber optic'": 0.55,
    "payment_method = 'Electronic check'": 0.45,
    "tech_support = 'Yes'": -0.6,
    "senior_citizen": 0.35,
}

# Defect rates, as one in N rows: duplicated rows and uppercased contract values.
DUPLICATE_EVERY = 100
UPPERCASE_EVERY = 50


def generate_batch(
    spark: SparkSession, num_customers: int, seed: int = SEED, shift: float = 0
) -> DataFrame:
    """Generate a raw, string-typed batch with the defects that the Silver layer should clean."""
    if num_customers < DUPLICATE_EVERY:
        raise ValueError(f"A generated batch needs {DUPLICATE_EVERY} customers or more")
    return build_raw_batch(spark.range(num_customers), seed, shift)


def build_raw_batch(ids_df: DataFrame, seed: int = SEED, shift: float = 0) -> DataFrame:
    """Build a raw, string-typed batch with one customer per integer in the ``id`` column."""
    labelled_df = with_churn_label(generate_subscribers(ids_df, seed, shift), seed)
    return inject_defects(labelled_df, seed).select(*CHURN.raw_columns)


def generate_subscribers(
    ids_df: DataFrame, seed: int = SEED, shift: float = 0
) -> DataFrame:
    """Generate clean, typed subscribers. ``shift`` (0 to 1) adds drift to prices and contract mix."""
    if not 0 <= shift <= 1:
        raise ValueError(f"shift is {shift}; expected a value from 0 to 1")
    shift_amount = MAX_SHIFT * shift

    def random_int(salt: str, low: int, high: int) -> Column:
        return low + _seeded_hash(seed, salt) % (high - low + 1)

    def sample_category(name: str, salt: str, shift_pct: float = 0) -> Column:
        return _weighted_choice(
            random_int(salt, 0, 99) - shift_pct, *CATEGORY_DISTRIBUTIONS[name]
        ).alias(name)

    subscribers_df = ids_df.select(
        "id",
        concat(lit("C"), col("id") + 100_000).alias("customer_id"),
        sample_category("senior_citizen", "senior"),
        random_int("tenure", 0, MAX_TENURE).cast("int").alias("tenure"),
        sample_category("contract", "contract", shift_amount),
        sample_category("internet_service", "internet"),
        sample_category("payment_method", "payment"),
        sample_category("tech_support", "support"),
        sample_category("paperless_billing", "paperless"),
        random_int(
            "monthly",
            MONTHLY_CHARGE_RANGE_CENTS[0] + int(100 * shift_amount),
            MONTHLY_CHARGE_RANGE_CENTS[1],
        ).alias("cents"),
        random_int("noise", -TOTAL_NOISE_CENTS, TOTAL_NOISE_CENTS).alias("noise"),
    )
    return subscribers_df.selectExpr(
        "* EXCEPT (cents, noise)",
        "cents / 100 AS monthly_charges",
        "greatest(cents * tenure + noise, 0) / 100 AS total_charges",
    )


def with_churn_label(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``churn`` label sampled using each subscriber's ground-truth churn probability."""
    weighted_terms = [
        expr(term).cast("double") * weight
        for term, weight in CHURN_COEFFICIENTS.items()
    ]
    churned = _seeded_hash(seed, "churn") / 2**32 < sigmoid(
        sum(weighted_terms, lit(CHURN_INTERCEPT))
    )
    return df.withColumn("churn", when(churned, "Yes").otherwise("No"))


def inject_defects(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Cast to strings and inject blank totals at tenure 0, duplicates and uppercased contracts."""
    string_columns = {name: col(name).cast("string") for name in CHURN.raw_columns}
    should_uppercase = (col("copy") == 1) & (
        _seeded_hash(seed, "upper") % UPPERCASE_EVERY == 0
    )
    uppercase_contract = translate("contract", ascii_lowercase, ascii_uppercase)
    string_columns["contract"] = when(should_uppercase, uppercase_contract).otherwise(
        string_columns["contract"]
    )
    string_columns["total_charges"] = when(col("tenure") == 0, " ").otherwise(
        string_columns["total_charges"]
    )
    copy_numbers = when((col("id") + 1) % DUPLICATE_EVERY == 0, lit([1, 2])).otherwise(
        lit([1])
    )
    return (
        df.withColumn("copy", explode(copy_numbers))
        .withColumns(string_columns)
        .drop("copy")
    )


def _seeded_hash(seed: int, salt: str) -> Column:
    """Hash ``id`` to an integer in [0, 2^32 - 1] that any SQL engine can reproduce."""
    digest = md5(concat(lit(f"{seed}:{salt}:"), col("id")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def _weighted_choice(
    percentile: Column, values: Sequence, weights: Sequence[int]
) -> Column:
    """Return the value whose cumulative weight range (out of 100) contains ``percentile``."""
    index = sum(
        (percentile >= upper_bound).cast("int")
        for upper_bound in accumulate(weights[:-1])
    )
    return get(lit(list(values)), index)
