"""Column validation rules that an input record must pass to be loaded.

Null and empty values pass every rule.
"""

from __future__ import annotations

from functools import cache, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    length,
    lit,
    octet_length,
    when,
    zip_with,
)

from feedbackmart.functions.dates import parse_date
from feedbackmart.functions.values import array_literal, is_true
from feedbackmart.schema import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    MAX_AMOUNT,
    RATING_RANGE,
    TEXT_LENGTHS,
)


class Rule(NamedTuple):
    column: str
    name: str
    broken: Column


@cache
def column_rules() -> tuple[Rule, ...]:
    return (
        Rule("rating", "range", ~col("rating").between(*RATING_RANGE)),
        *(
            Rule(column, "range", F.abs(column) > lit(MAX_AMOUNT))
            for column in AMOUNT_COLUMNS
        ),
        *(
            Rule(column, "date", (col(column) != "") & parse_date(column).isNull())
            for column in DATE_COLUMNS
        ),
        *(
            Rule(column, "length", _exceeds_length(column, max_length))
            for column, max_length in TEXT_LENGTHS.items()
        ),
    )


def _exceeds_length(column: str, max_length: int) -> Column:
    # Check the byte length first: it is cheap and avoids counting code points for most values.
    return (octet_length(column) > max_length) & (length(column) > max_length)


def is_invalid() -> Column:
    """Return whether the record violates any rule; never null."""
    return is_true(reduce(or_, (rule.broken for rule in column_rules())))


def violations() -> Column:
    """Return the record's rule violations as an array of ``(column_name, rule_name)``."""
    rule_ids = [
        {"column_name": rule.column, "rule_name": rule.name} for rule in column_rules()
    ]
    rule_results = zip_with(
        array([rule.broken for rule in column_rules()]),
        array_literal(
            rule_ids, "array<struct<column_name: string, rule_name: string>>"
        ),
        lambda is_violated, rule_id: when(is_violated, rule_id),
    )
    return array_compact(rule_results)
