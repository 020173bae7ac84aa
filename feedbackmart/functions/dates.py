"""Strict date parsing and calendar fields."""

from __future__ import annotations

import calendar
import re
from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    quarter,
    regexp_replace,
    weekofyear,
    when,
)

from feedbackmart.schema import DATE_COLUMNS

# A plain cast would also accept surrounding whitespace, a time, one-digit months and year 0000.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Regex fragment for each date format token.
_FORMAT_FIELDS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "dd": "(?<day>[0-9]{2})",
    "d": "(?<day>[0-9]{1,2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def parse_date(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input instead of raising."""
    text = col(column)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def normalize_date(column: str, formats: Collection[str]) -> Column:
    """Normalize valid dates in any of ``formats`` to ``yyyy-MM-dd``; leave other values unchanged.

    A format consists of ``yyyy``, ``MM`` or ``M``, ``dd`` or ``d``, and optionally ``HH``, ``mm``
    and ``ss`` (the time is discarded). Other characters match literally, and surrounding spaces
    are allowed. Uses the first format that yields a valid date, independent of time zone.
    """
    text = col(column)
    candidates = [parse_date(column)]
    for pattern in map(_date_format_to_regex, formats):
        reordered = regexp_replace(text, pattern, "${year}-${month}-${day}")
        candidates.append(when(text.rlike(pattern), reordered.try_cast("date")))
    return coalesce(coalesce(*candidates).cast("string"), text)


def _date_format_to_regex(date_format: str) -> str:
    tokens = (match[0] for match in re.finditer(r"(.)\1*", date_format))
    pattern = "".join(_FORMAT_FIELDS.get(token) or re.escape(token) for token in tokens)
    if any(pattern.count(f"<{part}>") != 1 for part in ("year", "month", "day")):
        raise ValueError(
            f"the date format {date_format!r} needs one year, month and day"
        )
    return rf"\A *{pattern} *\z"


def parsed_dates() -> dict[str, Column]:
    """Return ``withColumns`` expressions that parse the input date columns."""
    return {column: parse_date(column) for column in DATE_COLUMNS}


def calendar_fields(column: str = "feedback_date") -> dict[str, Column]:
    """Return ``withColumns`` expressions for calendar year, month, day, ISO week and quarter."""
    return {
        "cal_year": F.year(column),
        "cal_month": F.month(column),
        "cal_day": dayofmonth(column),
        "cal_week": weekofyear(column),
        "cal_quarter": quarter(column),
    }


def window_start(as_of: datetime, months: int) -> date:
    """Return the first date that starts at or after ``as_of`` minus ``months``.

    Returning a Python date allows predicate pushdown and keeps filters independent of time zone.
    """
    year, month_index = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    month = month_index + 1
    start_date = date(year, month, min(as_of.day, calendar.monthrange(year, month)[1]))
    return start_date if as_of.time() == time.min else start_date + timedelta(days=1)
