"""Entry points that train, evaluate and apply the sentiment model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from feedbackmart.plans.sentiment import (
    SCORED_REVIEWS,
    SentimentRun,
    load_current_model,
    publish_model,
    train_and_score,
    train_and_test,
)
from feedbackmart.queries.common import output_store
from feedbackmart.reports.text import predicted_trend
from feedbackmart.schema import LEXICON, RAW_FEEDBACK, REVIEW_DIM
from feedbackmart.sentiment import evaluation
from feedbackmart.sentiment.lexicon import Lexicon
from feedbackmart.sentiment.model import SentimentModel
from feedbackmart.sentiment.training import (
    cross_validate,
    is_held_out,
    is_labelled,
    train,
)
from feedbackmart.sources.formats import CSV
from feedbackmart.sources.store import TableFolder

# Rating baseline: the `cells` CTE is the 3x3 confusion matrix, with a fact count for each pair
# of true label and rating-derived label.
_BASELINE_CTES = """
labels AS (SELECT unnest(['negative', 'neutral', 'positive']) AS label),
pairs AS (
    SELECT label AS true_label, unnest(['negative', 'neutral', 'positive']) AS predicted_label
    FROM labels
),
cells AS (
    SELECT true_label, predicted_label, count(feedback_id) AS fact_count
    FROM pairs LEFT JOIN (
        SELECT feedback_id, sentiment AS true_label,
               ['negative', 'neutral', 'positive'][sign(rating - 3) + 2] AS predicted_label
        FROM feedback_fact JOIN review_dim USING (review_id)
    ) USING (true_label, predicted_label)
    GROUP BY ALL
)"""


def train_warehouse_model(data: TableFolder) -> SentimentModel:
    """Train a sentiment model on all labelled warehouse reviews."""
    return train(data[REVIEW_DIM], Lexicon(data[LEXICON]))


def train_and_reload_warehouse_model(
    data: TableFolder, out_dir: str | None
) -> SentimentModel:
    """Train and publish the warehouse model, then reload it from the model store."""
    model_store = output_store(data.spark, out_dir, "models")
    publish_model(train_warehouse_model(data), model_store)
    return load_current_model(model_store)


def _run_train_and_test(data: TableFolder, out_dir: str | None) -> SentimentRun:
    evaluation_store = output_store(data.spark, out_dir, "evaluation", CSV)
    return train_and_test(data[REVIEW_DIM], Lexicon(data[LEXICON]), evaluation_store)


def review_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the reviews."""
    reviews = TableFolder(spark, data_dir)[REVIEW_DIM]
    return reviews.select("review_id", "sentiment", (~is_held_out()).alias("is_train"))


def sentiment_train_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and evaluate the model, export its predictions as CSV, and return them."""
    data = TableFolder(spark, data_dir)
    model_store = output_store(spark, out_dir, "models")
    export_store = output_store(spark, out_dir, "exports", CSV)
    train_and_score(data[REVIEW_DIM], Lexicon(data[LEXICON]), model_store, export_store)
    return model_store.snapshot()[SCORED_REVIEWS]


def sentiment_holdout_evaluation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the holdout confusion matrix and metrics per label.

    Also writes the averaged metrics to the evaluation store.
    """
    data = TableFolder(spark, data_dir)
    metrics = evaluation.per_label_metrics(
        _run_train_and_test(data, out_dir).confusion_matrix
    )
    label_counts = (
        data[REVIEW_DIM]
        .filter(is_labelled())
        .groupBy(col("sentiment").alias("true_label"))
        .agg(count("*").alias("labelled_count"))
    )
    joined = metrics.join(label_counts, "true_label", "left").fillna(
        0, ["labelled_count"]
    )
    return joined.select("true_label", "labelled_count", *metrics.columns[1:])


TEXTS_PER_LABEL_SQL = (
    "SELECT sentiment, count(review_text) AS texts FROM review_dim GROUP BY ALL"
)


def sentiment_classification_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the holdout classification report, including macro and weighted averages.

    The schema matches the rating baseline's report.
    """
    return _run_train_and_test(
        TableFolder(spark, data_dir), out_dir
    ).classification_report


def sentiment_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all labelled reviews and return its coefficients by term and label."""
    return train_warehouse_model(TableFolder(spark, data_dir)).coefficients()


def sentiment_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three regularisation strengths using three-fold cross-validation."""
    data = TableFolder(spark, data_dir)
    return cross_validate(data[REVIEW_DIM], Lexicon(data[LEXICON]))


def score_with_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the model, then score all raw feedback with non-null review text."""
    data = TableFolder(spark, data_dir)
    texts = data[RAW_FEEDBACK].select("feedback_id", "sentiment", "review_text")
    non_null_texts = texts.filter(col("review_text").isNotNull())
    return (
        train_and_reload_warehouse_model(data, out_dir)
        .score(non_null_texts, "feedback_id")
        .drop("review_text")
    )


def predicted_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted sentiment by month and product category."""
    data = TableFolder(spark, data_dir)
    return predicted_trend(data, train_warehouse_model(data))


FACTS_PER_DELIVERED_LABEL_SQL = """
SELECT sentiment, count(*) AS facts
FROM feedback_fact
JOIN review_dim USING (review_id) JOIN product_dim USING (product_id) JOIN date_dim USING (date_id)
GROUP BY ALL
"""


def sentiment_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's monthly accuracy on unseen raw feedback."""
    data = TableFolder(spark, data_dir)
    return evaluation.monthly_accuracy(
        train_warehouse_model(data), data[RAW_FEEDBACK], data[REVIEW_DIM]
    )


UNSEEN_FEEDBACK_PER_MONTH_SQL = """
SELECT year(feedback_date) AS cal_year, month(feedback_date) AS cal_month,
       count(*) AS labelled_count, list_max(map_values(histogram(sentiment))) AS majority_count
FROM raw_feedback ANTI JOIN review_dim USING (review_id)
WHERE review_text IS NOT NULL AND feedback_date IS NOT NULL
  AND sentiment IN ('positive', 'neutral', 'negative')
GROUP BY ALL
ORDER BY ALL
"""


def confusion_matrix_from_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for the baseline that predicts sentiment from star ratings."""
    matrix = evaluation.rating_baseline(TableFolder(spark, data_dir))
    return matrix.withColumnRenamed("count", "fact_count")


CONFUSION_MATRIX_FROM_RATINGS_SQL = f"WITH {_BASELINE_CTES} SELECT * FROM cells"


def classification_report_from_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1, their averages and accuracy for the rating baseline."""
    matrix = evaluation.rating_baseline(TableFolder(spark, data_dir))
    return evaluation.classification_report(matrix)


CLASSIFICATION_REPORT_FROM_RATINGS_SQL = f"""
WITH {_BASELINE_CTES},
counts AS (
    SELECT label,
           (SELECT sum(fact_count) FROM cells WHERE true_label = label)::BIGINT AS support,
           (SELECT sum(fact_count) FROM cells WHERE predicted_label = label) AS chosen,
           (SELECT fact_count FROM cells
            WHERE true_label = label AND predicted_label = label) AS hit
    FROM labels
),
scores AS (
    SELECT label, support, hit, coalesce(hit / nullif(chosen, 0), 0) AS p,
           coalesce(hit / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(support / nullif(sum(support) OVER (), 0), 0) AS share
    FROM counts
)
SELECT label AS row_label, p AS precision_score, r AS recall_score, f AS f1_score, support
FROM scores
UNION ALL
SELECT 'accuracy', coalesce(sum(hit) / nullif(sum(support), 0), 0) AS a, a, a, sum(support)::BIGINT
FROM scores
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores
UNION ALL
SELECT 'weighted avg', sum(p * share), sum(r * share), sum(f * share), sum(support)::BIGINT
FROM scores
"""
