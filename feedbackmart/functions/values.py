"""Value cleaning and defaults. Nulls are preserved unless documented otherwise."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    nullif,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from feedbackmart.schema import AGE_RANGE

# Use \z because $ would accept a trailing newline.
_PHONE_NUMBER = r"\A[0-9]{10,}\z"


def clip(column: str, bounds: tuple[int, int]) -> Column:
    """Clamp values to ``bounds``. Avoids ``greatest``/``least``, which map null to a bound."""
    low, high = bounds
    value = col(column)
    return when(value < low, low).when(value > high, high).otherwise(value)


def valid_email(column: str = "email") -> Column:
    """Return the email address if it contains ``@``, otherwise null."""
    return when(col(column).contains("@"), col(column))


def valid_phone(column: str = "phone_number") -> Column:
    """Return the phone number if it consists only of ten or more digits, otherwise null."""
    return when(col(column).rlike(_PHONE_NUMBER), col(column))


def cleaned_customer_fields() -> dict[str, Column]:
    """Return ``withColumns`` expressions that validate contact details and clamp the age."""
    return {
        "email": valid_email(),
        "phone_number": valid_phone(),
        "age": clip("age", AGE_RANGE),
    }


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so it can be safely negated and summed."""
    return coalesce(condition, lit(False))


def fingerprint(*columns: str) -> Column:
    """Hash the columns with SHA-256 into an equality key that is cheap to shuffle."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build a large array from one literal; ``lit`` would create an expression per element."""
    return from_json(lit(json.dumps(values)), data_type)


def default_for(field: StructField) -> int | str | None:
    """Return the fill value for a field: 0 for ids and other integers, ``""`` for strings.

    String fields ending in ``_number``, such as phone numbers, use ``"0"``. Amounts have no default.
    """
    if isinstance(field.dataType, IntegralType):
        return 0
    if isinstance(field.dataType, StringType):
        return "0" if field.name.endswith("_number") else ""
    return None


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null, since the CSV input does not distinguish them."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: nullif(name, lit("")) for name in string_columns})
