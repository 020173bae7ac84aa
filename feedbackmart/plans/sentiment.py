"""Sentiment stage: train and evaluate on an 80/20 split, then score every review."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if
from pyspark.sql.types import BooleanType, IntegerType, StringType

from feedbackmart.plans.exports import publish
from feedbackmart.schema import LEXICON, REVIEW_DIM, Table
from feedbackmart.sentiment.english import derive_lexicon
from feedbackmart.sentiment.evaluation import classification_report, confusion_matrix
from feedbackmart.sentiment.lexicon import Lexicon
from feedbackmart.sentiment.model import SentimentModel
from feedbackmart.sentiment.training import (
    TrainingConfig,
    is_held_out,
    is_labelled,
    train,
)
from feedbackmart.session import run_concurrently
from feedbackmart.sources.scratch import ScratchSpace
from feedbackmart.sources.store import Store

log = logging.getLogger(__name__)

MODEL_NAME = "sentiment_model"

_PREDICTION_FIELDS = {
    "predicted_sentiment": StringType(),
    "predicted_sentiment_numeric": IntegerType(),
}
PREDICTIONS = Table.of(
    "predicted_sentiments", *REVIEW_DIM.columns, **_PREDICTION_FIELDS
)
SCORED_REVIEWS = Table.of(
    "scored_reviews", *REVIEW_DIM.columns, is_train=BooleanType(), **_PREDICTION_FIELDS
)


@dataclass(frozen=True)
class SentimentRun:
    """A trained model and its evaluation metrics on the held-out reviews."""

    model: SentimentModel
    confusion_matrix: DataFrame
    classification_report: DataFrame

    def results(self) -> dict[str, DataFrame]:
        return {
            "classification_report": self.classification_report,
            "confusion_matrix": self.confusion_matrix,
        }


def train_and_test(
    reviews: DataFrame,
    lexicon: Lexicon,
    result_store: Store,
    config: TrainingConfig = TrainingConfig(),
) -> SentimentRun:
    """Fit a model on the training split, evaluate it on held-out reviews and publish metrics."""
    model = train(reviews.where(~is_held_out(config)), lexicon, config)
    run = _evaluate_model(model, model.score(reviews, "review_id"), config)
    publish(run.results(), result_store, "evaluation")
    return run


def train_and_score(
    reviews: DataFrame,
    lexicon: Lexicon,
    model_store: Store,
    export_store: Store,
    config: TrainingConfig = TrainingConfig(),
) -> SentimentRun:
    """Fit a model on the training split, then score every review once.

    The model and ``scored_reviews`` are committed together to ``model_store``. The predictions,
    held-out metrics and confusion matrix are then published to ``export_store``. Each text is
    tokenised once. Without usable training data, the current model is kept and used for scoring.
    """
    txn = model_store.begin("sentiment")
    with ScratchSpace(model_store.spark) as scratch:
        flagged = reviews.withColumn("is_train", is_labelled() & ~is_held_out(config))
        tokenised = lexicon.with_terms(flagged, "review_id")
        observation = Observation()
        texts = scratch.keep(
            tokenised.observe(observation, count_if("is_train").alias("examples"))
        )
        model = train(
            texts.where("is_train"), lexicon, config, observation.get["examples"]
        )
        if _would_replace_trained_model(model, model_store):
            model, texts = load_current_model(model_store), flagged

        def score_and_evaluate() -> SentimentRun:
            txn.replace(SCORED_REVIEWS, model.score(texts, "review_id"))
            return _evaluate_model(model, txn[SCORED_REVIEWS], config)

        jobs = [score_and_evaluate, partial(model.save, txn.reserve(MODEL_NAME))]
        run, _ = run_concurrently(model_store.spark, jobs)
    scored = txn.commit().after[SCORED_REVIEWS]
    outputs = {PREDICTIONS.name: scored.select(PREDICTIONS.columns), **run.results()}
    publish(outputs, export_store, "sentiment")
    return run


def publish_derived_lexicon(reviews: DataFrame, model_store: Store) -> Lexicon:
    """Derive stop words and lemmas from the reviews and publish them for inspection."""
    published = publish(
        {LEXICON.name: derive_lexicon(reviews)}, model_store, "derive_lexicon"
    )
    return Lexicon(published[LEXICON.name])


def publish_model(model: SentimentModel, model_store: Store) -> None:
    """Save the model as the current version; earlier versions remain available to their readers.

    An untrained model never replaces a trained one.
    """
    if _would_replace_trained_model(model, model_store):
        return
    txn = model_store.begin("publish_model")
    model.save(txn.reserve(MODEL_NAME))
    txn.commit()


def load_current_model(model_store: Store) -> SentimentModel:
    """Load the most recently published model."""
    paths = model_store.snapshot().paths(MODEL_NAME)
    if not paths:
        raise FileNotFoundError(
            f"no model has been published in {model_store.root.uri}"
        )
    return SentimentModel.load(model_store.spark, paths[0])


def _would_replace_trained_model(model: SentimentModel, model_store: Store) -> bool:
    if (
        model.trained
        or not model_store.snapshot().paths(MODEL_NAME)
        or not load_current_model(model_store).trained
    ):
        return False
    log.warning(
        "The new model is untrained; the one in %s stays current.", model_store.root.uri
    )
    return True


def _evaluate_model(
    model: SentimentModel, scored: DataFrame, config: TrainingConfig
) -> SentimentRun:
    # The matrix has only nine rows; collect it so later actions do not rescan the reviews.
    arrow_matrix = confusion_matrix(
        scored.where(is_labelled() & is_held_out(config))
    ).toArrow()
    matrix = scored.sparkSession.createDataFrame(arrow_matrix).coalesce(1)
    report = classification_report(matrix)
    if log.isEnabledFor(logging.INFO):
        for result in (report, matrix):
            log.info(
                "on held-out reviews:\n%s", result.toPandas().to_string(index=False)
            )
    return SentimentRun(model, matrix, report)
