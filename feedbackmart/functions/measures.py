"""Grouping and aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    lit,
    try_divide,
    when,
)

from feedbackmart.schema import SENTIMENT_SCORES, SENTIMENTS

# Bounds are inclusive. Any other age, including null, falls into the default group.
AGE_BANDS = ((18, 25), (26, 35), (36, 45), (46, 60))
DEFAULT_AGE_GROUP = "60+"

# 2^14 registers give a standard error of 0.8%, so a 5% error is a six-sigma event.
_SKETCH_PRECISION = 14


def age_group(column: str = "age") -> Column:
    bands = [
        when(col(column).between(low, high), f"{low}-{high}") for low, high in AGE_BANDS
    ]
    return coalesce(*bands, lit(DEFAULT_AGE_GROUP))


def sentiment_score(column: str) -> Column:
    """Map positive, neutral and negative labels to 1, 0 and -1, and anything else to null."""
    return coalesce(
        *(
            when(col(column) == label, score)
            for label, score in SENTIMENT_SCORES.items()
        )
    )


def sentiment_from_rating(column: str = "rating") -> Column:
    """Map a rating to a sentiment label: <= 2 is negative, 3 is neutral, >= 4 is positive."""
    rating = col(column)
    return (
        when(rating <= 2, "negative")
        .when(rating == 3, "neutral")
        .when(rating >= 4, "positive")
    )


def label_counts(column: str, alias_template: str) -> list[Column]:
    """Return one count per sentiment label, aliased with a template such as ``"{}_count"``."""
    return [
        count_if(col(column) == label).alias(alias_template.format(label))
        for label in SENTIMENTS
    ]


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``, returning 0 instead of null."""
    amount = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def distinct_sketch(value: Column | str) -> Column:
    """Build a HyperLogLog sketch of the non-null values, mergeable with ``hll_union_agg``."""
    return hll_sketch_agg(value, _SKETCH_PRECISION)


def rating_totals() -> list[Column]:
    """Return additive feedback totals that can be pre-aggregated before a join and merged after."""
    return [
        count("*").alias("feedback_count"),
        count("rating").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
    ]


def merged_rating_totals() -> list[Column]:
    return [
        F.sum(name).alias(name)
        for name in ("feedback_count", "rating_count", "rating_sum")
    ]


def average_rating(exact: bool = False) -> Column:
    """Compute the mean from the rating totals, truncated to an integer unless ``exact`` is set."""
    if exact:
        return try_divide("rating_sum", "rating_count")
    return expr("rating_sum div nullif(rating_count, 0)").cast("int")
