"""Optional repairs to feed lines, for sources whose data errors should not block a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedbackmart.functions.dates import calendar_fields, parsed_dates
from feedbackmart.functions.values import (
    clip,
    default_for,
    is_distinct_from,
    empty_text_as_null,
)
from feedbackmart.schema import AGE_RANGE, RATING_RANGE


def clip_outliers(df: DataFrame) -> DataFrame:
    """Clip rating and age to their ranges, flagged by ``rating_clipped`` and ``age_clipped``."""
    clipped = {"rating": clip("rating", RATING_RANGE), "age": clip("age", AGE_RANGE)}
    flags = {
        f"{name}_clipped": is_distinct_from(col(name), value)
        for name, value in clipped.items()
    }
    return df.withColumns({**clipped, **flags})


def fill_defaults(df: DataFrame) -> DataFrame:
    """Replace nulls and empty strings with column defaults, for non-nullable targets."""
    defaults = {field.name: default_for(field) for field in df.schema}
    return empty_text_as_null(df).fillna(
        {name: default for name, default in defaults.items() if default is not None}
    )


def with_date_parts(df: DataFrame) -> DataFrame:
    """Parse both dates, add the feedback date's calendar fields and flag orders on or before it."""
    order_first = col("order_date") <= col("feedback_date")
    parsed = df.withColumns(parsed_dates())
    return parsed.withColumns({**calendar_fields(), "order_first": order_first})
