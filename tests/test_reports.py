from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from feedbackmart.plans.exports import export_warehouse
from feedbackmart.reports import insights, standard
from feedbackmart.schema import ORDER_DIM
from feedbackmart.sources.formats import CSV
from feedbackmart.sources.store import Store, TableFolder
from tests.support import customer, executed_plan, feedback, setting, tables, values

AS_OF = datetime(2024, 6, 30, 12)


def test_top_customers_groups_by_name_and_breaks_ties_by_name(spark):
    names = [("Bo", "Ek")] * 2 + [
        ("Al Di", "Ek"),
        ("Al", "Di Ek"),
        (None, "Ek"),
        ("Cy", "Ek"),
    ]
    star = tables(
        spark,
        customer_dim=[
            customer(n, first_name=f, last_name=s) for n, (f, s) in enumerate(names)
        ],
        feedback_fact=[
            feedback(n, customer_id=n, rating=n % 5 + 1) for n in range(len(names))
        ],
        review_dim=[{"review_id": 1, "sentiment": "positive"}],
        date_dim=[{"date_id": 1, "feedback_date": date(2030, 1, 1)}],
    )
    assert standard.top_positive_customers(star, AS_OF, top=4).collect() == [
        ("Bo Ek", 2, 1),
        (None, 1, 5),
        ("Al Di Ek", 1, 4),
        ("Al Di Ek", 1, 3),
    ]


def test_average_rating_is_truncated_unless_exact(spark):
    facts = [feedback(n, rating=rating) for n, rating in enumerate([1, 2, 2, None])]
    star = tables(spark, feedback_fact=facts, customer_dim=[customer(1)])
    assert values(standard.rating_by_age_group(star)) == [("26-35", 1, 4)]
    assert values(standard.rating_by_age_group(star, exact=True)) == [
        ("26-35", 5 / 3, 4)
    ]


def test_rating_by_order_amount_requires_more_than_ten_rows_per_amount(spark):
    star = tables(
        spark,
        feedback_fact=[feedback(n, order_id=n % 2) for n in range(21)],
        order_dim=[{"order_id": n, "total_amount": Decimal(n)} for n in (0, 1)],
    )
    assert values(standard.rating_by_order_amount(star)) == [(Decimal(0), 5, 11)]


@pytest.mark.parametrize(
    "ratings, expected",
    [([1, 2, 3], pytest.approx(1.0)), ([4, 4, 4], None), ([4], None)],
)
def test_correlation_requires_nonzero_variance(spark, ratings, expected):
    star = tables(
        spark,
        feedback_fact=[
            feedback(n, order_id=n, rating=rating) for n, rating in enumerate(ratings)
        ],
        order_dim=[{"order_id": n, "total_amount": Decimal(n) / 10} for n in range(3)],
    )
    assert insights.amount_rating_correlation(star).first().correlation == expected


def test_previous_year_mean_is_null_when_previous_year_is_missing(spark):
    years = [2020, 2022, 2023]
    star = tables(
        spark,
        feedback_fact=[
            feedback(year, date_id=year, rating=year - 2019) for year in years
        ],
        date_dim=[
            {"date_id": year, "cal_year": year, "cal_quarter": 1} for year in years
        ],
    )
    trend = insights.seasonal_trend(star).orderBy("cal_year").collect()
    assert [row.previous_year_mean for row in trend] == [None, None, 3.0]


def test_reports_have_expected_sort_order(spark, awkward_dir):
    reports = standard.standard_reports(TableFolder(spark, awkward_dir), AS_OF)

    def get_sort_keys(report, column):
        return [
            (row[column] is not None, row[column]) for row in reports[report].collect()
        ]

    for sort_keys in (
        get_sort_keys("monthly_sentiment", "cal_year"),
        get_sort_keys("rating_by_order_amount", "total_amount"),
        get_sort_keys("rating_by_quarter", "cal_quarter"),
        get_sort_keys("rating_by_age_group", "average_rating")[::-1],
        get_sort_keys("order_amount_by_sentiment", "average_order_amount")[::-1],
    ):
        assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_reports_push_down_filters_and_prune_review_text(spark, sample_dir):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        reports = standard.standard_reports(TableFolder(spark, sample_dir), AS_OF)
        plans = {name: executed_plan(report) for name, report in reports.items()}
    assert not any("review_text" in plan for plan in plans.values())
    assert "EqualTo(sentiment,positive)" in plans["top_positive_customers"]
    assert "GreaterThanOrEqual(feedback_date,2023-07-01)" in plans["monthly_sentiment"]


def test_export_writes_plain_csv_and_overwrites_on_rerun(spark, tmp_path):
    target = Store(spark, str(tmp_path), CSV)
    export_warehouse(tables(spark, order_dim=[{"order_id": 1}]), target)
    order = {
        "order_id": 2,
        "order_date": date(987, 6, 5),
        "total_amount": Decimal(30_000_000),
    }
    export_warehouse(tables(spark, order_dim=[order]), target)

    (folder,) = target.snapshot().paths(ORDER_DIM.name)
    (csv_file,) = Path(urlparse(folder).path).glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        "order_id,order_date,order_status,total_amount",
        "2,0987-06-05,,30000000.00",
    ]
    assert len(target.snapshot().folders) == 7
