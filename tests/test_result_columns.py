"""Check output column names, order and types for queries with no SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedbackmart.queries.catalog import QUERIES, equivalent_sql

MONTH = "cal_year int, cal_month int"
PREDICTION = "predicted_sentiment string, predicted_sentiment_numeric int"
SCORES = "precision_score double, recall_score double, f1_score double"

COLUMNS = {
    "approx_amount_quantiles": (
        "sentiment string, amount_count bigint, "
        "p25 decimal(10,2), p50 decimal(10,2), p75 decimal(10,2), p95 decimal(10,2)"
    ),
    "approx_customers_by_month": (
        f"{MONTH}, product_category string, is_total boolean, "
        "feedback_count bigint, approx_customers bigint"
    ),
    "approx_feed_profile": (
        "column_name string, row_count bigint, missing_count bigint, "
        "max_length int, approx_distinct bigint"
    ),
    "customer_identity_groups": "customer_id bigint, group_id bigint, group_size bigint",
    "derived_lexicon": "word string, is_stop boolean, lemma string",
    "predicted_sentiment_trend": (
        f"{MONTH}, product_category string, feedback_count bigint, predicted_positive bigint, "
        "predicted_neutral bigint, predicted_negative bigint, net_sentiment double"
    ),
    "review_train_test_split": "review_id bigint, sentiment string, is_train boolean",
    "score_with_saved_model": (
        "feedback_id bigint, sentiment string, "
        f"p_negative double, p_neutral double, p_positive double, {PREDICTION}"
    ),
    "sentiment_classification_report": f"row_label string, {SCORES}, support bigint",
    "sentiment_holdout_evaluation": (
        "true_label string, labelled_count bigint, support bigint, predicted_negative bigint, "
        f"predicted_neutral bigint, predicted_positive bigint, {SCORES}, accuracy double"
    ),
    "sentiment_model_coefficients": "class_label string, term string, coefficient double",
    "sentiment_model_monitor": (
        f"{MONTH}, labelled_count bigint, majority_count bigint, "
        "correct_count bigint, accuracy double"
    ),
    "sentiment_model_tuning": (
        "c_value double, review_count bigint, correct_count bigint, "
        "accuracy double, is_best boolean"
    ),
    "sentiment_train_and_score": (
        f"review_id bigint, review_text string, sentiment string, is_train boolean, {PREDICTION}"
    ),
    "stream_sentiment_scoring": f"line_no bigint, feedback_id bigint, sentiment string, {PREDICTION}",
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected = [item for item in request.session.items if item.module is request.module]
    names = [
        item.callspec.params["name"] for item in selected if hasattr(item, "callspec")
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(QUERIES[name], spark, awkward_dir) for name in names}


def test_every_query_has_equivalent_sql_or_expected_schema():
    assert set(COLUMNS) == {name for name in QUERIES if not equivalent_sql(name)}


@pytest.mark.parametrize("name", COLUMNS)
def test_query_returns_expected_schema(results, name):
    assert ", ".join(map(" ".join, results[name].result().dtypes)) == COLUMNS[name]
