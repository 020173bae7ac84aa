"""Reports built on mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from feedbackmart.functions.measures import distinct_sketch
from feedbackmart.operators.lookup import join_dimensions
from feedbackmart.reports.standard import amounts_with_sentiment
from feedbackmart.schema import DATE_DIM, FEEDBACK_FACT, PRODUCT_DIM
from feedbackmart.sources.store import TableSource

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def customers_by_month(star: TableSource) -> DataFrame:
    """Count facts and approximate distinct customers per month and product category.

    Monthly subtotals merge the per-category HLL sketches, so facts are scanned and grouped once.
    """
    month_columns = ["cal_year", "cal_month"]
    group_columns = [*month_columns, "product_category"]
    facts = join_dimensions(
        star[FEEDBACK_FACT],
        {
            "date_id": star[DATE_DIM].select("date_id", *month_columns),
            "product_id": star[PRODUCT_DIM].select("product_id", "product_category"),
        },
    )
    sketches = facts.groupBy(*group_columns).agg(
        count("*").alias("facts"), distinct_sketch("customer_id").alias("customers")
    )
    return sketches.groupingSets([group_columns, month_columns], *group_columns).agg(
        (grouping("product_category") == 1).alias("is_total"),
        F.sum("facts").alias("feedback_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )


def amount_quantiles(star: TableSource) -> DataFrame:
    """Estimate the quartiles and 95th percentile of order amounts per sentiment."""
    estimates = percentile_approx(
        "total_amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        amounts_with_sentiment(star)
        .filter("total_amount IS NOT NULL")
        .groupBy("sentiment")
        .agg(
            count("*").alias("amount_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
