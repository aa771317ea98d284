"""Data contracts: validation rules for raw columns and definitions of derived features.

Contracts are declarative. The operators compile them into Spark expressions, so the same
operators work for any table. To add a new rule type, subclass :class:`Field`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from sluiceway.functions.numbers import is_decimal_text, is_finite, is_int
from sluiceway.functions.text import encode_category, normalize_category, is_blank

BATCH_ID_COLUMN = "batch_id"
LINEAGE_SCHEMA = (
    "batch_id string, job_run_id string, source_file string, ingest_ts timestamp_ntz"
)
LINEAGE_COLUMNS = ("batch_id", "job_run_id", "source_file", "ingest_ts")


@dataclass(frozen=True)
class Field:
    """A required column. The base class accepts any value unchanged."""

    name: str

    @property
    def sql_type(self) -> str:
        """The Spark SQL type of the cleaned value."""
        return "string"

    @property
    def rules(self) -> tuple[str, ...]:
        """The rule names that :meth:`broken_rule` can return."""
        return ()

    def clean(self, raw: Column, is_text: bool) -> Column:
        """Return the typed, normalized value, or null if the raw value cannot be parsed."""
        return raw

    def broken_rule(self, raw: Column, cleaned: Mapping[str, Column]) -> Column:
        """Return the violated rule's name, or null. ``cleaned`` holds the full cleaned row."""
        return lit(None).cast("string")

    def is_unknown(self, raw: Column) -> Column | None:
        """Flag values outside the field's categories. Return ``None`` if it has no categories."""
        return None

    def short_form(self, value: Column) -> Column | None:
        """Apply :func:`encode_category` to a cleaned value. Return ``None`` without categories."""
        return None


@dataclass(frozen=True)
class TextField(Field):
    """A free-text field. Values outside ``known`` are reported but never rejected."""

    known: tuple[str, ...] = ()

    def is_unknown(self, raw: Column) -> Column | None:
        return ~raw.isin(*self.known) if self.known else None

    def short_form(self, value: Column) -> Column | None:
        return encode_category(value.cast("string"), self.known) if self.known else None


@dataclass(frozen=True)
class IdentifierField(Field):
    """An ID that must not be null or blank. The raw value is preserved without normalization."""

    @property
    def rules(self) -> tuple[str, ...]:
        return ("key",)

    def broken_rule(self, raw: Column, cleaned: Mapping[str, Column]) -> Column:
        return when(raw.isNull() | is_blank(raw), "key")


@dataclass(frozen=True)
class CategoryField(Field):
    """A categorical field that must match ``values``, ignoring case and surrounding spaces."""

    values: tuple[str, ...]
    optional: bool = False

    @property
    def rules(self) -> tuple[str, ...]:
        return ("domain",)

    def clean(self, raw: Column, is_text: bool) -> Column:
        return normalize_category(raw, self.values)

    def broken_rule(self, raw: Column, cleaned: Mapping[str, Column]) -> Column:
        is_unmatched = cleaned[self.name].isNull()
        return when(
            is_unmatched & raw.isNotNull() if self.optional else is_unmatched, "domain"
        )

    def is_unknown(self, raw: Column) -> Column | None:
        return normalize_category(raw, self.values).isNull()

    def short_form(self, value: Column) -> Column | None:
        return (
            encode_category(value.cast("string"), self.values) if self.values else None
        )


@dataclass(frozen=True)
class BlankAsZero:
    """Parse a blank as 0 when the ``while_zero`` column is 0; otherwise it violates ``rule``."""

    while_zero: str
    rule: str


@dataclass(frozen=True)
class NumericField(Field):
    """A finite decimal number of at least ``minimum``. ``12.0`` is accepted as an integer."""

    whole: bool = False
    minimum: float = 0
    blank: BlankAsZero | None = None

    @property
    def sql_type(self) -> str:
        return "int" if self.whole else "double"

    @property
    def rules(self) -> tuple[str, ...]:
        return (
            ("numeric", "range", self.blank.rule)
            if self.blank
            else ("numeric", "range")
        )

    def clean(self, raw: Column, is_text: bool) -> Column:
        number = raw.try_cast("double")
        is_valid = is_int(number) if self.whole else is_finite(number)
        # Adding zero normalizes -0.0 to 0.0.
        value = number.try_cast("int") if self.whole else number + 0.0
        if not is_text:
            return when(is_valid, value)
        parsed = when(is_valid & is_decimal_text(raw), value)
        return parsed.when(is_blank(raw), 0) if self.blank else parsed

    def broken_rule(self, raw: Column, cleaned: Mapping[str, Column]) -> Column:
        number = cleaned[self.name]
        violation = when(number.isNull(), "numeric").when(
            number < self.minimum, "range"
        )
        if self.blank is None:
            return violation
        blank_allowed = cleaned[self.blank.while_zero].eqNullSafe(0)
        return violation.when(is_blank(raw) & ~blank_allowed, self.blank.rule)


@dataclass(frozen=True)
class FlagField(NumericField):
    """A binary flag that must be 0 or 1."""

    whole: bool = True

    @property
    def rules(self) -> tuple[str, ...]:
        return ("domain",)

    def broken_rule(self, raw: Column, cleaned: Mapping[str, Column]) -> Column:
        return when(cleaned[self.name].isin(0, 1), None).otherwise("domain")


@dataclass(frozen=True)
class DerivedColumn:
    """A Gold column. Without an ``expression``, it defaults to the cleaned field of the same name.

    An expression may reference the cleaned fields and any derived columns declared before it.
    """

    name: str
    sql_type: str
    expression: Callable[[], Column] | None = None

    def column(self) -> Column:
        """Return the expression cast to ``sql_type`` and aliased as ``name``."""
        value = self.expression() if self.expression else col(self.name)
        return value.cast(self.sql_type).alias(self.name)


@dataclass(frozen=True)
class Target:
    """The prediction target: whether ``source`` equals ``positive`` for each entity ``key``."""

    name: str
    key: str
    source: str
    positive: str

    @property
    def row_keys(self) -> list[str]:
        """The composite row key across batches. The entity key is first as it is more selective."""
        return [self.key, BATCH_ID_COLUMN]

    @property
    def label(self) -> str:
        """The name of the ground-truth column, which holds 1, 0, or null if not yet known."""
        return f"{self.name}_label"

    @property
    def probability(self) -> str:
        """The name of the column holding the predicted probability of the positive class."""
        return f"{self.name}_probability"

    @property
    def decision(self) -> str:
        """The name of the column holding the 0/1 prediction derived from the probability."""
        return f"{self.name}_prediction"


@dataclass(frozen=True)
class Contract:
    """Raw fields in file order, the target, reporting segments and features in model order."""

    fields: tuple[Field, ...]
    target: Target
    segments: tuple[DerivedColumn, ...]
    features: tuple[DerivedColumn, ...]

    def __post_init__(self) -> None:
        undeclared = {self.target.key, self.target.source} - set(self.raw_columns)
        if undeclared:
            raise ValueError(f"The target uses undeclared fields: {sorted(undeclared)}")
        if not isinstance(self.label_field, CategoryField):
            raise ValueError(f"The label field {self.target.source} must be a Category")

    @property
    def key(self) -> str:
        """The column that identifies an entity within a batch."""
        return self.target.key

    @property
    def raw_columns(self) -> list[str]:
        """The columns required in every input."""
        return [field.name for field in self.fields]

    @property
    def business_columns(self) -> list[str]:
        """The non-key columns, which must match across duplicate records of an entity."""
        return [name for name in self.raw_columns if name != self.key]

    @property
    def cleaned_columns(self) -> list[str]:
        """The raw columns, with the target's source column replaced by the label column."""
        target = self.target
        return [
            target.label if name == target.source else name for name in self.raw_columns
        ]

    @property
    def feature_names(self) -> list[str]:
        """The feature column names, in model input order."""
        return [feature.name for feature in self.features]

    @property
    def rules(self) -> list[str]:
        """The distinct names of all row-level validation rules."""
        return list(
            dict.fromkeys(rule for field in self.fields for rule in field.rules)
        )

    @property
    def label_field(self) -> Field:
        """The source field of the label."""
        return self.fields[self.raw_columns.index(self.target.source)]

    def with_optional_label(self) -> Contract:
        """Return a copy of the contract that allows null labels, for scoring unlabelled data."""
        label = self.label_field
        new_fields = [
            replace(label, optional=True) if field is label else field
            for field in self.fields
        ]
        return replace(self, fields=tuple(new_fields))
