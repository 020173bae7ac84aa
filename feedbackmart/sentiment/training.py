"""Train multinomial logistic regression on TF-IDF features and tune its regularisation."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    floor,
    lit,
    pmod,
    xxhash64,
)

from feedbackmart.functions.measures import ratio_or_zero
from feedbackmart.functions.values import is_true
from feedbackmart.sentiment.ballast import build_scaling_rows
from feedbackmart.sentiment.lexicon import Lexicon
from feedbackmart.sentiment.model import LABELS, SentimentModel
from feedbackmart.sentiment.tfidf import VOCABULARY_SIZE, Vectorizer
from feedbackmart.session import run_concurrently
from feedbackmart.sources.scratch import ScratchSpace

log = logging.getLogger(__name__)

# Every optimiser step is a Spark job; below this task size, scheduling overhead dominates.
_MIN_EXAMPLES_PER_TASK = 10_000

# Declaring the classes keeps all three in the model even if one is missing from the training data.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": LABELS}}


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and train/test split settings.

    The model minimises ``c`` times the summed log loss plus half the sum of the squared term
    coefficients, so a larger ``c`` means weaker regularisation.
    """

    c: float = 1.0
    vocabulary_size: int = VOCABULARY_SIZE
    max_iterations: int = 1000
    tolerance: float = 1e-4
    test_share: float = 0.2
    seed: int = 42


def is_labelled() -> Column:
    """Return whether a review has the non-null text and valid label needed to train or test."""
    return col("review_text").isNotNull() & is_true(col("sentiment").isin(LABELS))


def is_held_out(config: TrainingConfig = TrainingConfig()) -> Column:
    """Return whether a review is in the test set. The split is deterministic for a given seed."""
    return _uniform_hash(config.seed) < config.test_share


def train(
    reviews: DataFrame,
    lexicon: Lexicon,
    config: TrainingConfig = TrainingConfig(),
    labelled_count: int | None = None,
) -> SentimentModel:
    """Fit the vocabulary, IDF weights and classifier on the labelled rows of ``reviews``.

    Pass ``labelled_count``, if known, to avoid an extra scan.
    """
    with ScratchSpace(reviews.sparkSession) as scratch:
        examples = _prepare_examples(reviews, lexicon)
        if "terms" not in reviews.columns:
            examples = scratch.keep(examples)
        training_set = _TrainingSet(examples, config, scratch, labelled_count)
        pipeline_model = PipelineModel(
            [*training_set.vectorizer.stages, training_set.fit(config)]
        )
    return SentimentModel(lexicon, pipeline_model, training_set.has_examples)


def cross_validate(
    reviews: DataFrame,
    lexicon: Lexicon,
    candidates: Sequence[float] = (0.1, 1.0, 10.0),
    num_folds: int = 3,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return the k-fold cross-validation accuracy of each candidate ``c``.

    Reviews are tokenised once, and each fold's features are shared by all candidates. Ties in
    accuracy are broken in favour of the smallest ``c``.
    """
    spark = reviews.sparkSession
    variants = [replace(config, c=float(c)) for c in candidates]
    fold = floor(_uniform_hash(config.seed) * num_folds)
    with ScratchSpace(spark) as scratch:
        examples = scratch.keep(_prepare_examples(reviews, lexicon))
        fold_jobs = [
            partial(_evaluate_fold, examples, fold == n, variants, scratch)
            for n in range(num_folds)
        ]
        review_count, *fold_results = run_concurrently(
            spark, [examples.count, *fold_jobs]
        )

    correct_by_c = {
        variant.c: sum(counts) for variant, counts in zip(variants, zip(*fold_results))
    }
    best_c = min(correct_by_c, key=lambda c: (-correct_by_c[c], c))
    results = pa.table(
        {"c_value": list(correct_by_c), "correct_count": list(correct_by_c.values())}
    )
    return spark.createDataFrame(results).select(
        "c_value",
        lit(review_count).cast("long").alias("review_count"),
        "correct_count",
        ratio_or_zero("correct_count", lit(review_count)).alias("accuracy"),
        (col("c_value") == best_c).alias("is_best"),
    )


class _TrainingSet:
    """A fitted vectorizer and its training features, materialised once and reused across fits."""

    def __init__(
        self,
        examples: DataFrame,
        config: TrainingConfig,
        scratch: ScratchSpace,
        size: int | None = None,
    ):
        spark = examples.sparkSession
        self.size = examples.count() if size is None else size
        self.vectorizer = Vectorizer.fit(examples, config.vocabulary_size, self.size)
        self.has_examples = self.size > 0
        if not self.has_examples:
            log.warning(
                "No labelled reviews to learn from; all labels will be equally likely."
            )
            self.size = len(LABELS)
            empty_terms = array().cast("array<string>")
            examples = (
                spark.range(self.size).toDF("label").withColumn("terms", empty_terms)
            )

        train_df = scratch.keep(
            self.vectorizer.transform(examples).select("features", "label")
        )
        if (scaling_df := build_scaling_rows(train_df, self.vectorizer)) is not None:
            scaling_df = scratch.keep(scaling_df)
            train_df = train_df.unionByName(scaling_df)
            self.size += scaling_df.count()
        num_partitions = math.ceil(self.size / _MIN_EXAMPLES_PER_TASK)
        self._rows = train_df.withMetadata("label", _LABEL_METADATA).coalesce(
            num_partitions
        )

    def fit(self, config: TrainingConfig) -> LogisticRegressionModel:
        return LogisticRegression(
            family="multinomial",
            # Spark's regParam is relative to the mean loss, whereas c scales the summed loss.
            regParam=1 / (config.c * self.size),
            standardization=False,
            maxIter=config.max_iterations,
            tol=config.tolerance,
            rawPredictionCol="",
        ).fit(self._rows)


def _uniform_hash(seed: int) -> Column:
    """Hash ``review_id`` to a uniform value in [0, 1) that is independent of partitioning."""
    num_buckets = 2**32
    return pmod(xxhash64(lit(seed), "review_id"), lit(num_buckets)) / num_buckets


def _prepare_examples(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    label = array_position(lit(LABELS), col("sentiment")) - 1
    documents = lexicon.with_terms(reviews.filter(is_labelled()), "review_id")
    return documents.select("review_id", "terms", label.alias("label"))


def _evaluate_fold(
    examples: DataFrame,
    is_tested: Column,
    variants: Sequence[TrainingConfig],
    scratch: ScratchSpace,
) -> list[int]:
    """Train each variant on the other folds and count its correct predictions on the test fold."""
    training_set = _TrainingSet(examples.filter(~is_tested), variants[0], scratch)
    fit_jobs = [partial(training_set.fit, variant) for variant in variants]
    test_df = training_set.vectorizer.transform(examples.filter(is_tested))
    prediction_cols = [f"guess_{index}" for index in range(len(variants))]
    for prediction_col, classifier in zip(
        prediction_cols, run_concurrently(examples.sparkSession, fit_jobs)
    ):
        test_df = (
            classifier.setProbabilityCol("")
            .setPredictionCol(prediction_col)
            .transform(test_df)
        )
    correct_counts = (
        count_if(col(prediction_col) == col("label"))
        for prediction_col in prediction_cols
    )
    return list(test_df.agg(*correct_counts).first())
