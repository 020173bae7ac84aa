"""Join raw feedback to customers and categories, and apply data quality checks.

A row is dropped if it fails any of five checks. An invalid email, phone number, age or rating does
not reject a row: those values are repaired afterwards, so a row whose email is nulled is kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from feedbackmart.functions.dates import calendar_fields
from feedbackmart.functions.measures import total
from feedbackmart.functions.values import (
    clip,
    cleaned_customer_fields,
    is_distinct_from,
    is_true,
)
from feedbackmart.operators.keyed import (
    KeyRanges,
    compute_key_ranges,
    get_pruning_keys,
    prune_by_key_ranges,
)
from feedbackmart.operators.lookup import join_dimensions
from feedbackmart.operators.sizing import fits_broadcast
from feedbackmart.schema import (
    DATE_COLUMNS,
    ORDER_STATUSES,
    RATING_RANGE,
    RAW_CATEGORY,
    RAW_CUSTOMER,
    RAW_FEEDBACK,
    SENTIMENTS,
    WIDE_FEEDBACK,
)
from feedbackmart.sources.store import TableSource

# Columns the warehouse requires to be non-null. An empty string counts as present.
REQUIRED_CUSTOMER_COLUMNS = ("first_name", "last_name", "email")
REQUIRED_FEEDBACK_COLUMNS = ("product_category", "review_text")

# Writes a DataFrame to storage and returns one that reads from the written files.
Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CustomerMatch:
    """The result of matching feedback to customers, computed once for all steps of a load.

    ``unmatched`` holds the feedback's customer ids that are missing, duplicated or incomplete in
    the customer table, with the number of stored rows (``copies``) and whether any of them
    ``is_complete``. ``unknown`` holds only the missing ids.
    """

    ranges: KeyRanges
    unmatched: DataFrame
    unknown: DataFrame


def _all_not_null(columns: tuple[str, ...]) -> Column:
    return reduce(and_, (col(column).isNotNull() for column in columns))


def _feedback_checks() -> dict[str, Column]:
    """Map each rejection reason to the condition a valid row must meet, in evaluation order.

    To pass ``missing_required``, the row also needs a complete customer.
    """
    has_dates = _all_not_null(DATE_COLUMNS)
    return {
        "missing_date": has_dates,
        "order_after_feedback": ~has_dates
        | (col("order_date") <= col("feedback_date")),
        "missing_required": _all_not_null(REQUIRED_FEEDBACK_COLUMNS),
        "bad_status": col("order_status").isin(*ORDER_STATUSES),
        "bad_sentiment": col("sentiment").isin(*SENTIMENTS),
    }


def _apply_feedback_checks(feedback: DataFrame) -> DataFrame:
    """Filter on the checks that need no customer data, before any join."""
    return feedback.filter(reduce(and_, _feedback_checks().values()))


def _complete_customers(raw: TableSource) -> DataFrame:
    return raw[RAW_CUSTOMER].filter(_all_not_null(REQUIRED_CUSTOMER_COLUMNS))


def enrich_feedback(raw: TableSource) -> DataFrame:
    """Left join raw feedback to customers and categories, adding a match flag for each."""
    joined = join_dimensions(
        raw[RAW_FEEDBACK],
        optional={
            "customer_id": raw[RAW_CUSTOMER].withColumn("has_customer", lit(True)),
            "category_id": raw[RAW_CATEGORY].withColumn("has_category", lit(True)),
        },
    )
    flags = [
        is_true(col(flag)).alias(flag) for flag in ("has_customer", "has_category")
    ]
    return joined.select(
        *RAW_FEEDBACK.columns,
        *RAW_CUSTOMER.attributes,
        *RAW_CATEGORY.attributes,
        *flags,
    )


def match_customers(
    raw: TableSource, materialize: Materializer
) -> CustomerMatch | None:
    """Find the feedback's customer ids that are missing, duplicated or incomplete.

    These ids are usually few enough to broadcast even when the customer table is not, so only ids
    are shuffled instead of full feedback rows. Spark knows their size once they are materialized.
    Return None if plain joins are just as cheap.
    """
    feedback = raw[RAW_FEEDBACK]
    pruning_keys = get_pruning_keys(
        raw[table].select(table.key) for table in (RAW_CUSTOMER, RAW_CATEGORY)
    )
    if "customer_id" not in pruning_keys or fits_broadcast(feedback):
        return None
    ranges = compute_key_ranges(feedback, pruning_keys, feedback_rows=lit(True))
    unmatched = materialize(_unmatched_ids(raw, ranges))
    # Materialize separately: unknown ids may fit in a broadcast when incomplete customers do not.
    unknown = materialize(unmatched.filter("copies = 0").select("customer_id"))
    return CustomerMatch(ranges, unmatched, unknown)


def _unmatched_ids(raw: TableSource, ranges: KeyRanges) -> DataFrame:
    is_complete = _all_not_null(REQUIRED_CUSTOMER_COLUMNS).alias("is_complete")
    customers = raw[RAW_CUSTOMER].select("customer_id", is_complete)
    referenced_ids = raw[RAW_FEEDBACK].select(
        "customer_id", lit(True).alias("is_mentioned")
    )
    return (
        prune_by_key_ranges(customers, referenced_ids, "customer_id", ranges)
        .unionByName(
            referenced_ids.filter("customer_id IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(
            bool_or("is_mentioned").alias("is_mentioned"),
            F.count("is_complete").alias("copies"),
            is_true(bool_or("is_complete")).alias("is_complete"),
        )
        .filter("is_mentioned AND NOT (copies = 1 AND is_complete)")
        .drop("is_mentioned")
    )


def join_counts(raw: TableSource, match: CustomerMatch | None = None) -> dict[str, int]:
    """Count feedback rows before and after the customer and category joins.

    The counts are equal unless a duplicate key in a raw table causes join fan-out. Only duplicate
    keys are joined; if there are none, the count comes from ``match`` or from the file footers.
    """
    feedback = raw[RAW_FEEDBACK]
    ranges = match.ranges if match else None
    joined = feedback
    fanout = lit(1)
    counts = {"raw_feedback_rows": F.count("*")}
    for table, name in (RAW_CUSTOMER, "customer"), (RAW_CATEGORY, "category"):
        if match and table == RAW_CUSTOMER:
            key_counts = match.unmatched.select(table.key, col("copies").alias(name))
        else:
            keys = prune_by_key_ranges(
                raw[table].select(table.key), feedback, table.key, ranges
            )
            key_counts = keys.groupBy(table.key).agg(F.count("*").alias(name))
        duplicate_keys = key_counts.filter(col(name) > 1)
        if not duplicate_keys.isEmpty():
            joined = joined.join(duplicate_keys, table.key, "left")
            fanout = fanout * coalesce(name, lit(1))
        counts[f"rows_after_{name}_join"] = total(fanout)
    if match and joined is feedback:
        return dict.fromkeys(counts, ranges.counts["feedback_rows"])
    return (
        joined.agg(*(count.alias(name) for name, count in counts.items()))
        .first()
        .asDict()
    )


def feedback_awaiting_customer(
    raw: TableSource, match: CustomerMatch | None = None
) -> DataFrame:
    """Return otherwise valid feedback whose customer record has not arrived yet.

    For large tables, pass the result of :func:`match_customers` to avoid shuffling the feedback.
    """
    feedback = _apply_feedback_checks(raw[RAW_FEEDBACK]).dropna(subset="customer_id")
    if match:
        return join_dimensions(feedback, {"customer_id": match.unknown}).select(
            RAW_FEEDBACK.columns
        )
    known_ids = prune_by_key_ranges(
        raw[RAW_CUSTOMER].select("customer_id"), feedback, "customer_id"
    )
    flagged = join_dimensions(
        feedback, optional={"customer_id": known_ids.withColumn("is_known", lit(True))}
    )
    return flagged.filter(col("is_known").isNull()).select(RAW_FEEDBACK.columns)


def accepted_feedback(
    raw: TableSource, match: CustomerMatch | None = None
) -> DataFrame:
    """Return valid feedback unmodified and with only its raw columns, which is all a load needs.

    For large tables, pass the result of :func:`match_customers` to avoid shuffling the feedback.
    """
    feedback = _apply_feedback_checks(raw[RAW_FEEDBACK])
    valid_customers = _complete_customers(raw)
    if match:
        invalid_ids = match.unmatched.filter("NOT is_complete").select("customer_id")
        lookups = {"customer_id": invalid_ids.withColumn("is_unfit", lit(True))}
        flagged = join_dimensions(
            feedback.dropna(subset="customer_id"), optional=lookups
        )
        return flagged.filter(col("is_unfit").isNull()).select(RAW_FEEDBACK.columns)
    valid_ids = prune_by_key_ranges(
        valid_customers.select("customer_id"), feedback, "customer_id"
    )
    return join_dimensions(feedback, {"customer_id": valid_ids}).select(
        RAW_FEEDBACK.columns
    )


def clean_feedback(raw: TableSource) -> DataFrame:
    """Return valid feedback as a denormalized table with repaired values and calendar fields."""
    joined = join_dimensions(
        _apply_feedback_checks(raw[RAW_FEEDBACK]),
        required={
            "customer_id": _complete_customers(raw).withColumns(
                cleaned_customer_fields()
            )
        },
        optional={"category_id": raw[RAW_CATEGORY]},
    )
    derived_columns = {"rating": clip("rating", RATING_RANGE), **calendar_fields()}
    return joined.withColumns(derived_columns).select(WIDE_FEEDBACK.columns)


def validate_feedback(raw: TableSource) -> DataFrame:
    """Add ``reason`` (first failed check, or null) and a ``failed_tests`` count to raw feedback."""
    valid_ids = _complete_customers(raw).select(
        "customer_id", lit(True).alias("is_complete")
    )
    failures = {reason: col(reason) for reason in _feedback_checks()}
    failures["missing_required"] |= col("is_complete").isNull()
    # Run the checks before the join so text columns can be pruned when only the results are needed.
    checked = raw[RAW_FEEDBACK].withColumns(
        {r: ~is_true(check) for r, check in _feedback_checks().items()}
    )
    return join_dimensions(checked, optional={"customer_id": valid_ids}).select(
        *RAW_FEEDBACK.columns,
        coalesce(*(when(failed, reason) for reason, failed in failures.items())).alias(
            "reason"
        ),
        reduce(add, (failed.cast("int") for failed in failures.values())).alias(
            "failed_tests"
        ),
    )


def rejected_feedback(raw: TableSource) -> DataFrame:
    """Return the rejected rows with all raw columns and their rejection reasons."""
    return validate_feedback(raw).filter(col("reason").isNotNull())


def funnel(raw: TableSource) -> DataFrame:
    """Count the rows dropped and remaining at each cleaning step, in one pass over the feedback."""
    remaining = F.count("*")
    steps = []
    for step_no, step_name in enumerate(["input", *_feedback_checks()]):
        dropped = count_if(col("reason") == step_name)
        remaining = remaining - dropped
        steps.append(
            struct(
                lit(step_no).alias("step_no"),
                lit(step_name).alias("step_name"),
                dropped.alias("rows_dropped"),
                remaining.alias("rows_left"),
            )
        )
    return (
        validate_feedback(raw).agg(array(steps).alias("steps")).select(inline("steps"))
    )


def repaired_contacts(customers: DataFrame) -> DataFrame:
    """Return each customer's cleaned email, phone number and age, with a change flag for each."""
    cleaned = cleaned_customer_fields()
    flags = {
        "email": "email_removed",
        "phone_number": "phone_removed",
        "age": "age_clipped",
    }
    return customers.select(
        "customer_id",
        *(expr.alias(column) for column, expr in cleaned.items()),
        *(
            is_distinct_from(col(column), cleaned[column]).alias(flag)
            for column, flag in flags.items()
        ),
    )
