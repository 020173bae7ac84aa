"""Test query entry points on small synthetic datasets against hand-calculated results."""

import math
from datetime import date
from decimal import Decimal

import pytest

from feedbackmart.queries.catalog import QUERIES
from tests.awkward import ALL_TABLES
from tests.support import customer, feedback, line, values, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **rows_by_table):
        records_by_table = {
            table: [
                r if isinstance(r, dict) else dict(zip(table.columns, r))
                for r in table_rows
            ]
            for table in ALL_TABLES
            for table_rows in [rows_by_table.get(table.name, [])]
        }
        return QUERIES[name](spark, write_tables(tmp_path, records_by_table))

    return run_query


def make_feedback_rows(columns, *rows):
    return [
        feedback(n, **dict(zip(columns.split(), row))) for n, row in enumerate(rows)
    ]


def test_consistent_products_require_min_ten_ratings_and_min_mean_four_and_are_sorted(
    run,
):
    ratings_by_product = {
        1: [3, 5] * 5,
        2: [4] * 10,
        3: [4] * 10 + [None],
        4: [5] * 9 + [None],
        5: [4] * 9 + [3],
        6: [4, 5] * 5,
        99: [5] * 10,
    }
    rows = [
        (product_id, rating)
        for product_id, ratings in ratings_by_product.items()
        for rating in ratings
    ]
    result = run(
        "consistent_high_rated_products",
        feedback_fact=make_feedback_rows("product_id rating", *rows),
        product_dim=[
            (product_id, "Tent" if product_id < 6 else None)
            for product_id in range(1, 7)
        ],
    )
    assert result.collect() == [
        (6, None, 10, 4.5, pytest.approx(math.sqrt(2.5 / 9))),
        (2, "Tent", 10, 4, 0),
        (3, "Tent", 10, 4, 0),
        (1, "Tent", 10, 4, pytest.approx(math.sqrt(10 / 9))),
    ]


def test_rating_distribution_excludes_null_ratings_and_unmatched_customers(run):
    result = run(
        "rating_distribution_by_age_group",
        customer_dim=[
            customer(n, age=age) for n, age in enumerate([18, 25, 60, 17, None, 61])
        ],
        feedback_fact=make_feedback_rows(
            "customer_id rating",
            (0, 5),
            (1, 4),
            (1, None),
            (2, 1),
            (3, 2),
            (4, 2),
            (5, 3),
            (9, 3),
        ),
    )
    assert values(result) == [
        ("18-25", 4, 1, 1 / 2),
        ("18-25", 5, 1, 1 / 2),
        ("46-60", 1, 1, 1),
        ("60+", 2, 2, 2 / 3),
        ("60+", 3, 1, 1 / 3),
    ]


def test_scorecard_groups_by_category_name_and_counts_distinct_customers(run):
    result = run(
        "feedback_category_scorecard",
        category_dim=[(1, 1, "Price"), (2, 2, "Price"), (3, 3, None), (4, 4, "price")],
        review_dim=[(1, "", "negative"), (2, "", "neutral"), (3, "", "Negative")],
        feedback_fact=make_feedback_rows(
            "category_id customer_id review_id rating",
            (1, 7, 1, 1),
            (2, 7, 2, 2),
            (2, 8, 3, None),
            (3, None, 9, None),
            (9, 1, 1, 1),
        ),
    )
    assert values(result) == [(None, 1, 0, None, None), ("Price", 3, 2, 1.5, 0.5)]


def test_net_sentiment_scores_invalid_labels_as_null_not_zero(run):
    result = run(
        "product_net_sentiment",
        product_dim=[(n, "Tent", "Camping") for n in (1, 2, 3)],
        review_dim=[
            (n, "", s)
            for n, s in enumerate(["positive", "neutral", "negative", "mixed"])
        ],
        feedback_fact=make_feedback_rows(
            "product_id review_id", (1, 0), (1, 0), (1, 1), (1, 2), (1, 3), (2, 9)
        ),
    )
    assert values(result.drop("product_name", "product_category")) == [
        (1, 5, 4, 1, 0.25),
        (2, 1, 0, 0, None),
        (3, 0, 0, 0, None),
    ]


def test_report_suite_counts_facts_per_report(run):
    recent_facts = [(n % 6, 1, 1, 1) for n in range(11)]
    result = run(
        "report_suite",
        customer_dim=[
            customer(n, first_name=f"N{n}", age=20 + 2 * n) for n in range(6)
        ],
        date_dim=[
            (1, date(2023, 7, 1), 2023, 7, 1, 26, 3),
            (2, date(2023, 6, 30), 2023, 6, 30, 26, 2),
        ],
        order_dim=[(n, None, None, Decimal(n)) for n in (1, 2)],
        product_dim=[(1,)],
        review_dim=[(1, "", "positive"), (2, "", None)],
        feedback_fact=make_feedback_rows(
            "customer_id date_id order_id review_id",
            *recent_facts,
            (5, 2, 2, 1),
            (9, 1, 2, 2),
            (9, 9, 9, 1),
        ),
    )
    expected = [(5, 10), (1, 11), (1, 11), (2, 12), (2, 13), (2, 13), (2, 13)]
    assert values(result) == [
        (number, *counts) for number, counts in enumerate(expected, start=1)
    ]


def test_conflicting_duplicates_count_distinct_lines_and_treat_empty_string_as_null(
    run,
):
    lines = [
        line(1),
        line(1),
        line(3, feedback_id=2, review_text=""),
        line(2, review_text=None, age=99),
        line(4),
        line(9, feedback_id=4, sentiment="positive ", customer_id=None),
        line(6, feedback_id=4, rating=7),
        line(7, feedback_id=None),
        line(8, feedback_id=None),
    ]
    assert values(run("feed_conflicting_duplicates", feedback_feed=lines)) == [
        (2, 2, 2, 3, ""),
        (4, 3, 4, 9, "customer_id,rating,sentiment"),
    ]


def test_distinct_records_deduplicate_on_source_fields_across_files(run):
    duplicate = line(5, feedback_id=None, gender="", file_id=2)
    lines = [
        line(2, feedback_id=None),
        duplicate,
        duplicate,
        line(7, feedback_id=None, first_name="ada"),
    ]
    result = run("feed_distinct_records", feedback_feed=lines)
    assert values(result) == [(2, None, 2, 3), (7, None, 1, 1)]


def test_unknown_values_include_null_and_are_case_sensitive(run):
    lines = [
        line(4, sentiment=""),
        line(4, sentiment=""),
        line(3, sentiment=None, file_id=2),
        line(5, order_status="shipped", rating=9),
        line(6),
    ]
    assert values(run("feed_unknown_values", feedback_feed=lines)) == [
        ("order_status", "shipped", 1, 1, 5),
        ("sentiment", None, 2, 2, 3),
    ]


def test_ignored_changes_compare_only_latest_line_per_existing_customer(run):
    result = run(
        "ignored_customer_changes",
        raw_customer=[customer(1, gender="", email=""), customer(2), customer(3)],
        feedback_feed=[
            line(9, age=31, rating=9),
            line(1, last_name="Older"),
            line(2, customer_id=2, age=1),
            line(3, customer_id=2),
            line(4, customer_id=4),
        ],
    )
    assert values(result) == [
        (1, "age", "30", "31", 9),
        (1, "email", None, "ada@shop.example", 9),
    ]


def test_load_report_assigns_first_matching_outcome_to_each_line(run):
    lines = [
        line(1, feedback_id=5, rating=0),
        line(2, feedback_id=None),
        line(3),
        line(4, feedback_id=3),
        line(5, file_id=2),
        line(5, file_id=2),
        line(6, feedback_id=5),
    ]
    existing_tables = {"raw_feedback": [feedback(3)], "raw_category": [(1,)]}
    result = run("raw_load_report", feedback_feed=lines, **existing_tables)
    assert values(result) == [
        (1, "raw_category", 5, 1, 0, 4, 0, 0),
        (1, "raw_customer", 5, 1, 0, 0, 3, 1),
        (1, "raw_feedback", 5, 1, 1, 2, 1, 0),
        (2, "raw_category", 1, 0, 0, 1, 0, 0),
        (2, "raw_customer", 1, 0, 0, 0, 1, 0),
        (2, "raw_feedback", 1, 0, 0, 0, 0, 1),
    ]


def test_enrichment_distinguishes_null_attributes_from_unmatched_keys(run):
    result = run(
        "feedback_enrich",
        raw_customer=[customer(1, age=200), (2,)],
        raw_category=[(1, 4, "Price"), (2,)],
        raw_feedback=make_feedback_rows(
            "customer_id category_id", (1, 2), (2, 1), (None, 9), (9, None)
        ),
    )
    columns = ["feedback_id", "age", "category_name", "has_customer", "has_category"]
    assert values(result, *columns) == [
        (0, 200, None, True, True),
        (1, None, "Price", True, True),
        (2, None, None, False, False),
        (3, None, None, False, False),
    ]


def test_cleaning_funnel_drops_each_row_at_first_failed_step(run):
    rows = [
        feedback(1, order_date=None, sentiment=None),
        feedback(2, customer_id=9, order_status=None),
        feedback(3, review_text=None),
        feedback(4, order_status=None, sentiment="Positive"),
        feedback(5, sentiment=None),
        feedback(6, review_text="", order_date=date(2024, 5, 2)),
    ]
    assert values(
        run("cleaning_funnel", raw_customer=[customer(1)], raw_feedback=rows)
    ) == [
        (0, "input", 0, 6),
        (1, "missing_date", 1, 5),
        (2, "order_after_feedback", 0, 5),
        (3, "missing_required", 2, 3),
        (4, "bad_status", 1, 2),
        (5, "bad_sentiment", 1, 1),
    ]


def test_reconciliation_detects_all_five_states(run):
    result = run(
        "raw_warehouse_reconcile",
        raw_customer=[customer(1)],
        raw_feedback=[
            feedback(1, order_id=None, sentiment=None),
            feedback(2),
            feedback(3),
            feedback(4, customer_id=9),
        ],
        feedback_fact=[
            feedback(1, order_id=None),
            feedback(2, rating=None),
            feedback(5),
        ],
    )
    states = ["same", "differs", "waiting", "rejected", "warehouse_only"]
    assert values(result) == list(enumerate(states, start=1))


def test_complaint_terms_count_facts_and_break_ties_by_code_point(run):
    tied_terms = [f"t{n}" for n in range(9)]
    result = run(
        "top_complaint_terms",
        lexicon=[("the", True), ("zips", False, "zip")],
        product_dim=[(1, "", "Camping"), (2, "", None)],
        review_dim=[
            (1, "The zip, the ZIPS!", "negative"),
            (2, " ".join(["éé", *tied_terms[::-1], "zip"]), "negative"),
            (3, "fine", "neutral"),
        ],
        feedback_fact=make_feedback_rows(
            "product_id review_id", (1, 1), (1, 1), (1, 2), (1, 3), (2, 1), (9, 1)
        ),
    )
    assert sorted(values(result), key=lambda row: (row[0] or "", row[3])) == [
        (None, "zip", 1, 1),
        ("Camping", "zip", 3, 1),
        *(("Camping", term, 1, rank) for rank, term in enumerate(tied_terms, start=2)),
    ]


def test_tfidf_for_new_feedback_uses_only_warehouse_vocabulary(run):
    result = run(
        "tfidf_apply_to_new_feedback",
        review_dim=[(1, "tent pole"), (2, "tent"), (3, None)],
        raw_feedback=make_feedback_rows(
            "review_text", ["Tent tent pole stove"], ["stove"], [None]
        ),
    )
    tent_tfidf = 2 * (math.log(4 / 3) + 1)
    pole_tfidf = math.log(4 / 2) + 1
    assert values(result) == [
        (0, "pole", pytest.approx(pole_tfidf / math.hypot(tent_tfidf, pole_tfidf))),
        (0, "tent", pytest.approx(tent_tfidf / math.hypot(tent_tfidf, pole_tfidf))),
    ]
