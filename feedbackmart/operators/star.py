"""Build new dimension and fact rows from cleaned feedback, and denormalize the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, lit

from feedbackmart.functions.dates import calendar_fields
from feedbackmart.functions.values import cleaned_customer_fields
from feedbackmart.operators.cleaning import Materializer
from feedbackmart.operators.keyed import (
    KeyRanges,
    compute_key_ranges,
    get_pruning_keys,
    prune_by_key_ranges,
    find_new_rows,
    find_new_distinct_rows,
)
from feedbackmart.operators.lookup import join_dimensions
from feedbackmart.schema import (
    CATEGORY_DIM,
    CUSTOMER_DIM,
    DATE_DIM,
    FEEDBACK_FACT,
    ORDER_DIM,
    PRODUCT_DIM,
    RAW_CATEGORY,
    RAW_CUSTOMER,
    REVIEW_DIM,
    Table,
)
from feedbackmart.sources.store import TableSource

_DIMENSIONS_BY_WIDTH = (
    DATE_DIM,
    CATEGORY_DIM,
    ORDER_DIM,
    PRODUCT_DIM,
    CUSTOMER_DIM,
    REVIEW_DIM,
)


def accepted_key_ranges(
    tables: Sequence[Table], accepted: DataFrame, raw: TableSource, star: TableSource
) -> KeyRanges:
    """Compute, in one pass, the key ranges for pruning large-table lookups when loading ``tables``."""
    raw_table_by_dim = {CUSTOMER_DIM: RAW_CUSTOMER, CATEGORY_DIM: RAW_CATEGORY}
    lookup_tables = [
        star[table].select(table.key) for table in tables if table != DATE_DIM
    ]
    lookup_tables += [
        raw[raw_table_by_dim[table]] for table in tables if table in raw_table_by_dim
    ]
    return compute_key_ranges(accepted, get_pruning_keys(lookup_tables))


def new_dimension_rows(
    table: Table,
    accepted: DataFrame,
    raw: TableSource,
    star: TableSource,
    ranges: KeyRanges | None = None,
    materialize: Materializer | None = None,
) -> DataFrame:
    """Return the missing dimension rows for ``accepted``, each with its lowest ``feedback_id``.

    Customer and category attributes come from the raw tables. Orders, products and reviews have
    no raw table, so theirs come from the first feedback row. Assigning date ids reads the new
    dates twice; pass ``ScratchSpace.keep`` as ``materialize`` to scan the feedback only once.
    """
    existing = star[table]
    if table == DATE_DIM:
        return _new_dates(accepted, existing, materialize)
    if table == CUSTOMER_DIM:
        attributes = raw[RAW_CUSTOMER].withColumns(cleaned_customer_fields())
    elif table == CATEGORY_DIM:
        attributes = raw[RAW_CATEGORY]
    else:
        return _first_rows_for_new_keys(
            accepted, existing, *table.columns, ranges=ranges
        )
    new_keys = _first_rows_for_new_keys(accepted, existing, table.key, ranges=ranges)
    return new_keys.join(
        prune_by_key_ranges(attributes, accepted, table.key, ranges), table.key, "left"
    )


def _first_rows_for_new_keys(
    accepted: DataFrame,
    existing: DataFrame,
    key: str,
    *attributes: str,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    if attributes:
        candidates = accepted.select(key, *attributes, "feedback_id")
        return find_new_rows(candidates, existing, key, "feedback_id", ranges)
    first_rows = (
        accepted.dropna(subset=key)
        .groupBy(key)
        .agg(F.min("feedback_id").alias("feedback_id"))
    )
    return first_rows.join(
        prune_by_key_ranges(existing.select(key), accepted, key, ranges),
        key,
        "left_anti",
    )


def _new_dates(
    accepted: DataFrame, existing: DataFrame, materialize: Materializer | None
) -> DataFrame:
    """Return missing dates, keyed by the next free id plus the days since the earliest new date.

    These surrogate keys may have gaps, but need no global sort and are deterministic on retry.
    """
    dates = _first_rows_for_new_keys(accepted, existing, "feedback_date")
    if materialize:
        dates = materialize(dates)
    max_id = existing.agg(coalesce(F.max("date_id"), lit(0))).scalar()
    min_date = dates.agg(F.min("feedback_date")).scalar()
    date_id = max_id + 1 + datediff("feedback_date", min_date)
    return dates.withColumns({"date_id": date_id, **calendar_fields()})


def with_date_key(df: DataFrame, dates: DataFrame, row_id: str) -> DataFrame:
    """Add the lowest ``date_id`` in ``dates`` that matches each row's ``feedback_date``."""
    date_keys = dates.groupBy("feedback_date").agg(F.min("date_id").alias("date_id"))
    return join_dimensions(df, optional={"feedback_date": date_keys}, row_id=row_id)


def unloaded_feedback(
    accepted: DataFrame, star: TableSource, ranges: KeyRanges | None = None
) -> DataFrame:
    """Return the accepted feedback that is not yet in the fact table, without duplicates.

    The result has the fact columns, with ``feedback_date`` in place of ``date_id``.
    """
    columns = [
        "feedback_date" if name == "date_id" else name for name in FEEDBACK_FACT.columns
    ]
    return find_new_distinct_rows(
        accepted.select(columns), star[FEEDBACK_FACT], "feedback_id", ranges
    )


def new_facts(
    accepted: DataFrame, star: TableSource, ranges: KeyRanges | None = None
) -> DataFrame:
    """Return the fact rows to insert. Their dates must already be in the date dimension of ``star``."""
    facts = with_date_key(
        unloaded_feedback(accepted, star, ranges), star[DATE_DIM], "feedback_id"
    )
    return facts.select(FEEDBACK_FACT.columns)


def flatten(facts: DataFrame, star: TableSource, columns: Sequence[str]) -> DataFrame:
    """Denormalize the given fact and dimension columns into one row per fact.

    Only dimensions that contribute a column are joined. Unmatched foreign keys produce nulls.
    """
    dimensions = {}
    for table in _DIMENSIONS_BY_WIDTH:
        dim_columns = [
            c
            for c in table.attributes
            if c in columns and c not in FEEDBACK_FACT.columns
        ]
        if dim_columns:
            dimensions[table.key] = star[table].select(table.key, *dim_columns)
    return join_dimensions(facts, optional=dimensions).select(*columns)
