import random
from datetime import date

import pytest

from feedbackmart.operators.cleaning import (
    clean_feedback,
    join_counts,
    match_customers,
    rejected_feedback,
)
from feedbackmart.operators.sizing import fits_broadcast
from feedbackmart.operators.star import (
    accepted_key_ranges,
    new_dimension_rows,
    unloaded_feedback,
)
from feedbackmart.plans.maintenance import deduplicate_dates
from feedbackmart.quality.integrity import count_orphans
from feedbackmart.schema import (
    DATE_DIM,
    DIMENSIONS,
    FEEDBACK_FACT,
    RAW_CUSTOMER,
    RAW_FEEDBACK,
    STAR_TABLES,
)
from feedbackmart.sources.scratch import ScratchSpace
from feedbackmart.sources.store import Store, TableFolder
from tests.support import (
    customer,
    feedback,
    frame,
    logged_events,
    rows_read,
    setting,
    file_backed_frame,
    tables,
    values,
)


@pytest.fixture
def raw(spark):
    return tables(
        spark,
        raw_customer=[
            customer(1, email="no-at-sign", phone_number=None, age=7),
            customer(2, email=None),
            customer(3),
        ],
        raw_feedback=[
            feedback(1, order_status="shipped", sentiment=None),
            feedback(2, order_status="Pending", total_amount=None),
            feedback(
                3,
                order_status="Returned",
                feedback_date=date(2024, 5, 1),
                product_id=None,
            ),
            feedback(4, customer_id=2),
            feedback(5, customer_id=3, order_date=date(2024, 5, 3)),
            feedback(6, customer_id=99, order_date=None),
        ],
    )


def test_rejected_rows_report_first_failure_reason(raw):
    assert values(rejected_feedback(raw), "feedback_id", "reason", "failed_tests") == [
        (1, "bad_status", 2),
        (4, "missing_required", 1),
        (5, "order_after_feedback", 1),
        (6, "missing_date", 2),
    ]


def test_clean_feedback_clips_ratings(spark):
    rows = [feedback(n, rating=rating) for n, rating in enumerate([None, 0, 3, 6])]
    raw = tables(spark, raw_customer=[customer(1)], raw_feedback=rows)
    assert values(clean_feedback(raw), "rating") == [None, 1, 3, 5]


def test_deduplicate_dates_is_idempotent(spark, awkward_dir, store):
    store.adopt(TableFolder(spark, awkward_dir), [DATE_DIM, FEEDBACK_FACT])
    first = deduplicate_dates(store)
    second = deduplicate_dates(store)
    original_dates = values(first.before[DATE_DIM], "feedback_date")
    expected = [None] * original_dates.count(None) + sorted(
        set(original_dates) - {None}
    )
    assert values(first.after[DATE_DIM], "feedback_date") == expected != original_dates
    for table in (DATE_DIM, FEEDBACK_FACT):
        assert values(second.after[table]) == values(first.after[table])


def test_key_ranges_for_all_star_tables_are_computed_in_one_scan(
    spark, tmp_path, no_broadcast
):
    accepted_df = file_backed_frame(
        spark, tmp_path, RAW_FEEDBACK, map(feedback, range(100))
    )
    stored_tables = tables(spark, feedback_fact=map(feedback, range(2, 200)))
    with logged_events(spark) as events:
        ranges = accepted_key_ranges(
            STAR_TABLES, accepted_df, stored_tables, stored_tables
        )
        for table in DIMENSIONS:
            new_dimension_rows(table, accepted_df, stored_tables, stored_tables, ranges)
        unloaded_df = unloaded_feedback(accepted_df, stored_tables, ranges)
    assert rows_read(events) == 100
    assert values(unloaded_df, "feedback_id") == [0, 1]


def make_raw_snapshot(spark, base_dir, feedback_rows, customer_rows):
    txn = Store(spark, str(base_dir / "raw")).begin("test")
    txn.append(RAW_FEEDBACK, frame(spark, RAW_FEEDBACK, feedback_rows))
    txn.append(RAW_CUSTOMER, frame(spark, RAW_CUSTOMER, customer_rows))
    return txn.commit().after


def test_unknown_customers_fit_broadcast_despite_many_incomplete_customers(
    spark, tmp_path
):
    rows = [feedback(n, customer_id=n) for n in range(20_000)]
    raw = make_raw_snapshot(
        spark, tmp_path, rows, [customer(n, email=None) for n in range(1, 20_000)]
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "8k"), ScratchSpace(
        spark
    ) as scratch:
        match = match_customers(raw, scratch.keep)
        assert values(match.unknown, "customer_id") == [0]
        assert fits_broadcast(match.unknown) and not fits_broadcast(match.unmatched)
