"""Drill-down analyses that extend the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from feedbackmart.functions.measures import (
    age_group,
    average_rating,
    sentiment_score,
    total,
)
from feedbackmart.operators.lookup import join_dimensions
from feedbackmart.reports.standard import ratings_by
from feedbackmart.schema import (
    CATEGORY_DIM,
    CUSTOMER_DIM,
    DATE_DIM,
    FEEDBACK_FACT,
    ORDER_DIM,
    PRODUCT_DIM,
    REVIEW_DIM,
    SENTIMENT_SCORES,
)
from feedbackmart.sources.store import TableSource


def consistent_products(
    star: TableSource, min_ratings: int = 10, min_mean: float = 4.0
) -> DataFrame:
    """Return products that meet the minimum rating count and mean rating.

    Results are sorted by descending mean, then ascending sample standard deviation. The standard
    deviation is computed from integer sums, so equal values tie exactly regardless of partitioning.
    """
    sums = (
        star[FEEDBACK_FACT]
        .groupBy("product_id")
        .agg(
            count("rating").alias("rating_count"),
            F.sum("rating").alias("rating_sum"),
            F.sum(col("rating").cast("long") * col("rating")).alias("square_sum"),
        )
    )
    n, rating_sum, square_sum = (
        col(name).cast("decimal(18,0)")
        for name in ("rating_count", "rating_sum", "square_sum")
    )
    variance = try_divide(
        (n * square_sum - rating_sum * rating_sum).cast("double"), n * (n - 1)
    )
    mean = average_rating(exact=True)
    return (
        sums.filter((col("rating_count") >= min_ratings) & (mean >= min_mean))
        .join(star[PRODUCT_DIM], "product_id")
        .select(
            "product_id",
            "product_name",
            "rating_count",
            mean.alias("mean_rating"),
            coalesce(sqrt(variance), lit(0.0)).alias("rating_stddev"),
        )
        .orderBy(desc("mean_rating"), "rating_stddev", "product_id")
    )


def amount_rating_correlation(star: TableSource) -> DataFrame:
    """Compute the Pearson correlation of order amount and rating (null if either is constant)."""
    amounts = (
        star[ORDER_DIM]
        .select("order_id", "total_amount")
        .filter("total_amount IS NOT NULL")
    )
    pairs = join_dimensions(star[FEEDBACK_FACT], {"order_id": amounts}).filter(
        "rating IS NOT NULL"
    )
    has_variance = (F.min("total_amount") < F.max("total_amount")) & (
        F.min("rating") < F.max("rating")
    )
    stddev_product = stddev_pop("total_amount") * stddev_pop("rating")
    pearson = try_divide(covar_pop("total_amount", "rating"), stddev_product)
    return pairs.agg(
        count("*").alias("pair_count"),
        try_divide(F.sum("total_amount").cast("double"), count("*")).alias(
            "mean_amount"
        ),
        avg("rating").alias("mean_rating"),
        when(has_variance, pearson).alias("correlation"),
    )


def rating_distribution(star: TableSource) -> DataFrame:
    """Return the count and share of each rating within each age group."""
    customer_counts = (
        star[FEEDBACK_FACT]
        .filter("rating IS NOT NULL")
        .groupBy("customer_id", "rating")
        .count()
    )
    counts = (
        customer_counts.join(star[CUSTOMER_DIM], "customer_id")
        .groupBy(age_group().alias("age_group"), "rating")
        .agg(F.sum("count").alias("feedback_count"))
    )
    group_total = F.sum("feedback_count").over(Window.partitionBy("age_group"))
    return counts.withColumn("group_share", col("feedback_count") / group_total)


def seasonal_trend(star: TableSource) -> DataFrame:
    """Return each quarter's mean rating alongside the mean for the same quarter a year earlier."""
    quarters = star[DATE_DIM].select("date_id", "cal_year", "cal_quarter").dropna()
    means = ratings_by(star[FEEDBACK_FACT], quarters).select(
        "cal_year",
        "cal_quarter",
        "feedback_count",
        average_rating(exact=True).alias("mean_rating"),
    )
    previous_year_window = (
        Window.partitionBy("cal_quarter").orderBy("cal_year").rangeBetween(-1, -1)
    )
    return means.withColumn(
        "previous_year_mean", F.max("mean_rating").over(previous_year_window)
    )


def category_scorecard(star: TableSource) -> DataFrame:
    """Return volume, distinct customers, mean rating and negative share per category name."""
    facts = join_dimensions(
        star[FEEDBACK_FACT],
        required={
            "category_id": star[CATEGORY_DIM].select("category_id", "category_name")
        },
        optional={"review_id": _review_scores(star)},
    )
    negative_count = count_if(col("score") == SENTIMENT_SCORES["negative"])
    return facts.groupBy("category_name").agg(
        count("*").alias("feedback_count"),
        count_distinct("customer_id").alias("customer_count"),
        avg("rating").alias("mean_rating"),
        try_divide(negative_count, count("score")).alias("negative_share"),
    )


def product_net_sentiment(star: TableSource) -> DataFrame:
    """Return each product's mean sentiment score, from -1 (all negative) to 1 (all positive)."""
    totals = (
        join_dimensions(
            star[FEEDBACK_FACT], optional={"review_id": _review_scores(star)}
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("feedback_count"),
            count("score").alias("scored_count"),
            total("score").alias("score_sum"),
        )
    )
    return (
        star[PRODUCT_DIM]
        .select("product_id", "product_name", "product_category")
        .join(totals, "product_id", "left")
        .fillna(0, ["feedback_count", "scored_count", "score_sum"])
        .withColumn("net_sentiment", try_divide("score_sum", "scored_count"))
    )


def _review_scores(star: TableSource) -> DataFrame:
    return star[REVIEW_DIM].select(
        "review_id", sentiment_score("sentiment").alias("score")
    )
