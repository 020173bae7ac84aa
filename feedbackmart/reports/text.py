"""Reports based on review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, desc, explode, row_number

from feedbackmart.functions.measures import label_counts
from feedbackmart.operators.lookup import join_dimensions
from feedbackmart.schema import DATE_DIM, FEEDBACK_FACT, PRODUCT_DIM, REVIEW_DIM
from feedbackmart.sentiment.lexicon import Lexicon
from feedbackmart.sentiment.model import SentimentModel
from feedbackmart.sources.store import TableSource


def top_complaint_terms(
    star: TableSource, lexicon: Lexicon, top: int = 10
) -> DataFrame:
    """Return the ``top`` terms per product category, ranked by negative feedback count.

    Facts are pre-aggregated by review and category, so the join does not duplicate a review for
    every fact that references it.
    """
    categories = star[PRODUCT_DIM].select("product_id", "product_category")
    fact_counts = (
        join_dimensions(star[FEEDBACK_FACT], {"product_id": categories})
        .groupBy("review_id", "product_category")
        .count()
    )
    negative_reviews = star[REVIEW_DIM].filter(col("sentiment") == "negative")
    complaint_terms = lexicon.with_terms(negative_reviews, "review_id").select(
        "review_id", "terms"
    )
    term_counts = (
        fact_counts.join(complaint_terms, "review_id")
        .select(
            "product_category", "count", explode(array_distinct("terms")).alias("term")
        )
        .groupBy("product_category", "term")
        .agg(F.sum("count").alias("fact_count"))
    )
    rank_window = Window.partitionBy("product_category").orderBy(
        desc("fact_count"), "term"
    )
    ranked = term_counts.withColumn("term_rank", row_number().over(rank_window))
    return ranked.filter(col("term_rank") <= top)


def predicted_trend(star: TableSource, model: SentimentModel) -> DataFrame:
    """Aggregate sentiment by month and product category using predictions, not source labels."""
    predictions = model.score(star[REVIEW_DIM], "review_id")
    facts = join_dimensions(
        star[FEEDBACK_FACT],
        {
            "date_id": star[DATE_DIM].select("date_id", "cal_year", "cal_month"),
            "product_id": star[PRODUCT_DIM].select("product_id", "product_category"),
            "review_id": predictions.select("review_id", "predicted_sentiment"),
        },
    )
    counts = facts.groupBy("cal_year", "cal_month", "product_category").agg(
        count("*").alias("feedback_count"),
        *label_counts("predicted_sentiment", "predicted_{}"),
    )
    net_positive_count = col("predicted_positive") - col("predicted_negative")
    return counts.withColumn(
        "net_sentiment", net_positive_count / col("feedback_count")
    )
