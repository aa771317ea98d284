"""Text normalization. *Blank* means empty or only spaces; tabs do not count as blank."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, trim, when


def is_blank(text: Column) -> Column:
    """Check whether text is empty or only spaces. Return null for null input."""
    return trim(text) == ""


def normalize_category(text: Column, categories: Sequence[str]) -> Column:
    """Return the matching category, ignoring ASCII case and surrounding spaces, or null.

    Nearly all input is already canonical, so exact matches are checked before the regexes.
    """
    normalized = when(text.isin(*categories), text)
    for category in categories:
        normalized = normalized.when(
            text.rlike(rf"(?i)\A *{re.escape(category)} *\z"), category
        )
    return normalized


def encode_category(text: Column, categories: Sequence[str]) -> Column:
    """Encode the first category as ``a``, the second as ``b``, and so on. Nulls are preserved.

    Unknown values are encoded as uppercase hex, so codes never collide and never contain a comma
    or a dash.
    """
    encoded = when(text == categories[0], "a")
    for code_point, category in enumerate(categories[1:], start=ord("b")):
        encoded = encoded.when(text == category, chr(code_point))
    return encoded.otherwise(F.hex(text))


def strip_whitespace(text: Column | str) -> Column:
    """Trim Unicode whitespace from manually entered text. Null becomes an empty string."""
    trim_pattern = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
    return coalesce(regexp_replace(text, trim_pattern, ""), lit(""))


def string_array_literal(values: Sequence[str]) -> Column:
    """Return the values as an ``array<string>`` literal."""
    return lit(list(values)).cast("array<string>")
