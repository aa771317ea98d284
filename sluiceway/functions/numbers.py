"""Numeric parsing and currency arithmetic, with the same results whether ANSI mode is on or off."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, greatest, lit, rint, when

# ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)? *+\z"
)

# Preserves every digit of a double from half a cent up to 10^15.
EXACT_DECIMAL_TYPE = "decimal(35,20)"
# Below this amount, floating-point error is far smaller than TIE_MARGIN cents.
MAX_SAFE_AMOUNT = 1e9
TIE_MARGIN = 1e-3


def is_decimal_text(text: Column) -> Column:
    """Check whether text is a plain decimal number. A cast would also accept ``NaN`` or ``1d``."""
    return text.rlike(DECIMAL_PATTERN)


def is_finite(number: Column) -> Column:
    """Check whether a double is neither infinite nor NaN."""
    return number.between(-sys.float_info.max, sys.float_info.max)


def is_int(number: Column) -> Column:
    """Check whether a double is an integer within the 32-bit range."""
    return number.between(-(2.0**31), 2.0**31 - 1) & (number == rint(number))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def amount_per_period(amount: Column, periods: Column) -> Column:
    """Round ``amount / max(periods, 1)`` to cents, half away from zero: 20.15 / 2 gives 10.08."""
    divisor = greatest(periods, lit(1))
    return _round_to_cents(
        amount / divisor, amount.try_cast(EXACT_DECIMAL_TYPE) / divisor, F.abs(amount)
    )


def rounded_delta(amount: Column, other: Column) -> Column:
    """Round ``amount - other`` to cents, half away from zero."""
    exact = amount.try_cast(EXACT_DECIMAL_TYPE) - other.try_cast(EXACT_DECIMAL_TYPE)
    return _round_to_cents(amount - other, exact, greatest(F.abs(amount), F.abs(other)))


def _round_to_cents(estimate: Column, exact: Column, magnitude: Column) -> Column:
    """Round ``exact`` to cents, using slower decimal math only near ties or for large amounts."""
    cents = estimate * 100
    rounded_cents = rint(cents)
    use_fast_path = (magnitude < MAX_SAFE_AMOUNT) & (
        F.abs(cents - rounded_cents) < 0.5 - TIE_MARGIN
    )
    fallback = coalesce(F.round(exact, 2).cast("double"), F.round(estimate, 2))
    return when(use_fast_path, rounded_cents / 100 + 0.0).otherwise(fallback)
