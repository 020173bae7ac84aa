"""Classification metrics for sentiment predictions.

A single aggregation reduces the predictions to a nine-row confusion matrix, from which all
metrics are derived. Division by zero returns 0.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lit,
    month,
    struct,
    year,
)

from feedbackmart.functions.measures import ratio_or_zero, sentiment_from_rating, total
from feedbackmart.operators.lookup import join_dimensions
from feedbackmart.schema import FEEDBACK_FACT, REVIEW_DIM
from feedbackmart.sentiment.model import LABELS, SentimentModel
from feedbackmart.sentiment.training import is_labelled
from feedbackmart.sources.store import TableSource

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count rows per ``true_label`` and ``predicted_label``, including zero counts.

    Reads ``sentiment`` and ``predicted_sentiment``; rows where either is not one of the three
    labels are ignored. Returns nine rows in alphabetical order.
    """

    def build_cell(true_label: str, predicted_label: str) -> Column:
        matches = (col("sentiment") == true_label) & (
            col("predicted_sentiment") == predicted_label
        )
        return struct(
            lit(true_label).alias("true_label"),
            lit(predicted_label).alias("predicted_label"),
            count_if(matches).alias("count"),
        )

    cells = array(
        [build_cell(actual, predicted) for actual, predicted in product(LABELS, LABELS)]
    )
    return predictions.agg(cells.alias("cells")).select(inline("cells"))


def rating_baseline(star: TableSource) -> DataFrame:
    """Return the confusion matrix of a baseline that predicts sentiment from each fact's rating."""
    labels = star[REVIEW_DIM].select("review_id", "sentiment")
    facts = join_dimensions(star[FEEDBACK_FACT], {"review_id": labels})
    return confusion_matrix(
        facts.withColumn("predicted_sentiment", sentiment_from_rating())
    )


def per_label_metrics(matrix: DataFrame) -> DataFrame:
    """Return support, prediction counts, precision, recall and F1 per true label.

    Each row also includes the overall accuracy.
    """
    return _summarize_metrics(matrix).select(inline(array(LABELS)), "accuracy")


def classification_report(matrix: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per label.

    The final three rows contain the accuracy, macro average and weighted average.
    """

    def build_row(
        name: str, metrics: Iterable[Column], support_column: str = "total"
    ) -> Column:
        aliased = (
            metric.alias(column) for column, metric in zip(_METRIC_COLUMNS, metrics)
        )
        return struct(
            lit(name).alias("row_label"), *aliased, col(support_column).alias("support")
        )

    def macro_average(metric: str) -> Column:
        return sum(col(label)[metric] for label in LABELS) / len(LABELS)

    def weighted_average(metric: str) -> Column:
        weighted_scores = (
            col(label)[metric] * col(label)["support"] for label in LABELS
        )
        return ratio_or_zero(sum(weighted_scores), "total")

    rows = [
        *(
            build_row(
                label, (col(label)[m] for m in _METRIC_COLUMNS), f"{label}.support"
            )
            for label in LABELS
        ),
        build_row("accuracy", [col("accuracy")] * len(_METRIC_COLUMNS)),
        build_row("macro avg", map(macro_average, _METRIC_COLUMNS)),
        build_row("weighted avg", map(weighted_average, _METRIC_COLUMNS)),
    ]
    return _summarize_metrics(matrix).select(inline(array(rows)))


def monthly_accuracy(
    model: SentimentModel, feedback: DataFrame, seen_reviews: DataFrame
) -> DataFrame:
    """Compute monthly model accuracy on labelled feedback, excluding ``seen_reviews``.

    ``majority_count`` is the number of correct predictions for the month's majority-class baseline.
    """
    labelled = feedback.filter(is_labelled() & col("feedback_date").isNotNull())
    # Score first to keep the review text out of the join.
    scored = model.score(labelled, "feedback_id").withColumn(
        "is_correct", col("predicted_sentiment") == col("sentiment")
    )
    seen_ids = seen_reviews.select("review_id", lit(True).alias("is_seen"))
    label_counts = (count_if(col("sentiment") == label) for label in LABELS)
    month_columns = year("feedback_date").alias("cal_year"), month(
        "feedback_date"
    ).alias("cal_month")
    return (
        join_dimensions(scored, optional={"review_id": seen_ids})
        .filter(col("is_seen").isNull())
        .groupBy(*month_columns)
        .agg(
            F.count("*").alias("labelled_count"),
            greatest(*label_counts).alias("majority_count"),
            count_if("is_correct").alias("correct_count"),
            (count_if("is_correct") / F.count("*")).alias("accuracy"),
        )
    )


def _summarize_metrics(matrix: DataFrame) -> DataFrame:
    """Return one row with a metrics struct per label, plus ``total`` and ``accuracy``."""
    actual = col("true_label")
    predicted = col("predicted_label")

    def build_metrics(label: str) -> Column:
        counts = {
            pred: total("count", (actual == label) & (predicted == pred))
            for pred in LABELS
        }
        true_positives = counts[label]
        support = total("count", actual == label)
        predicted_count = total("count", predicted == label)
        return struct(
            lit(label).alias("true_label"),
            support.alias("support"),
            *(count.alias(f"predicted_{pred}") for pred, count in counts.items()),
            ratio_or_zero(true_positives, predicted_count).alias("precision_score"),
            ratio_or_zero(true_positives, support).alias("recall_score"),
            ratio_or_zero(2 * true_positives, predicted_count + support).alias(
                "f1_score"
            ),
        )

    return matrix.agg(
        *(build_metrics(label).alias(label) for label in LABELS),
        total("count").alias("total"),
        ratio_or_zero(total("count", actual == predicted), total("count")).alias(
            "accuracy"
        ),
    )
