"""Test approximate aggregations against exact counts and ranks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedbackmart.quality.profile import approximate_profile
from feedbackmart.queries.feed import approx_feed_profile
from feedbackmart.queries.reports import (
    AMOUNTS_BY_SENTIMENT_SQL,
    EXACT_CUSTOMERS_BY_MONTH_SQL,
    approx_amount_quantiles,
    approx_customers_by_month,
)
from feedbackmart.reports.approximate import QUANTILES
from feedbackmart.schema import SOURCE_COLUMNS, FEED
from tests.support import read_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_customers_by_month(spark, data_dir):
    _, exact = run_sql(data_dir, EXACT_CUSTOMERS_BY_MONTH_SQL)
    estimates = approx_customers_by_month(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    assert {r[:4]: r[4:] for r in estimates} == {
        r[:4]: (r[4], approx_count(r[5])) for r in exact
    }


def test_amount_quantiles(spark, data_dir):
    _, groups = run_sql(data_dir, AMOUNTS_BY_SENTIMENT_SQL)
    estimates = {
        row.sentiment: row for row in approx_amount_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for sentiment, amounts in groups:
        assert estimates[sentiment].amount_count == len(amounts)
        for name, quantile in QUANTILES.items():
            estimate = estimates[sentiment][name]
            assert estimate in amounts
            assert sum(amount < estimate for amount in amounts) <= (
                quantile + 0.01
            ) * len(amounts)
            assert sum(amount <= estimate for amount in amounts) >= (
                quantile - 0.01
            ) * len(amounts)


def test_feed_profile(spark, data_dir):
    rows = read_rows(data_dir, FEED)
    expected = []
    for column in SOURCE_COLUMNS:
        present = [row[column] for row in rows if row[column] not in (None, "")]
        max_length = max(
            (len(value) for value in present if isinstance(value, str)), default=None
        )
        missing = len(rows) - len(present)
        expected.append(
            (column, len(rows), missing, max_length, approx_count(len(set(present))))
        )
    assert approx_feed_profile(spark, data_dir).collect() == expected


def test_approx_distinct_is_accurate_for_high_cardinality_and_many_partitions(spark):
    ids_df = spark.range(0, 1_000_000, numPartitions=300)
    df = ids_df.withColumn("text", F.hex(col("id") % 70_000))
    estimates = dict(
        approximate_profile(df).select("column_name", "approx_distinct").collect()
    )
    assert estimates == {"id": approx_count(1_000_000), "text": approx_count(70_000)}
