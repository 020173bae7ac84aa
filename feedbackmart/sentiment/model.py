"""A trained sentiment classifier: scoring, inspection, saving and loading."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from feedbackmart.schema import LEXICON, SENTIMENT_SCORES, SENTIMENTS
from feedbackmart.sentiment.lexicon import Lexicon
from feedbackmart.session import run_concurrently
from feedbackmart.sources.files import Folder
from feedbackmart.sources.formats import PARQUET

# Class labels, in the order of the classifier's outputs.
LABELS = sorted(SENTIMENTS)

INTERCEPT = "(intercept)"

_UNTRAINED = "_UNTRAINED"


@dataclass(frozen=True)
class SentimentModel:
    """A lexicon and a fitted pipeline (vocabulary, IDF weights and coefficients) for scoring text.

    A model fitted without any labelled reviews has ``trained=False`` and assigns equal probability
    to all labels.
    """

    lexicon: Lexicon
    stages: PipelineModel
    trained: bool = True

    def score(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add the class probabilities, the predicted label and its numeric score from -1 to 1.

        Predictions depend only on ``review_text``; null is treated as an empty string. ``key_col``
        must be a unique, non-null column.
        """
        scored_df = self.stages.transform(self.lexicon.with_terms(df, key_col))
        probabilities = vector_to_array(col("probability"))
        predicted_index = col("prediction").cast("int")
        scores = [SENTIMENT_SCORES[label] for label in LABELS]
        return scored_df.select(
            *df.columns,
            *(
                probabilities[index].alias(f"p_{label}")
                for index, label in enumerate(LABELS)
            ),
            get(lit(LABELS), predicted_index).alias("predicted_sentiment"),
            get(lit(scores), predicted_index).alias("predicted_sentiment_numeric"),
        )

    def coefficients(self) -> DataFrame:
        """Return the intercept and the coefficient of every vocabulary term for each label."""
        count_vectorizer, *_, classifier = self.stages.stages
        terms = [INTERCEPT, *count_vectorizer.vocabulary[:-1]]
        label_params = zip(
            LABELS, classifier.interceptVector, classifier.coefficientMatrix.toArray()
        )
        rows = [
            {"class_label": label, "term": term, "coefficient": float(coefficient)}
            for label, intercept, weights in label_params
            for term, coefficient in zip(terms, [intercept, *weights])
        ]
        return self.lexicon.entries.sparkSession.createDataFrame(
            pa.Table.from_pylist(rows)
        )

    def save(self, path: str) -> None:
        """Write the model to a folder that must not exist yet."""
        entries = self.lexicon.entries
        jobs = [
            lambda: self.stages.save(f"{path}/stages"),
            lambda: PARQUET.write(entries, f"{path}/lexicon"),
        ]
        run_concurrently(entries.sparkSession, jobs)
        if not self.trained:
            Folder(entries.sparkSession, path).publish_text(_UNTRAINED, "")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentimentModel:
        entries = PARQUET.reader(spark, LEXICON.schema).load(f"{path}/lexicon")
        trained = not Folder(spark, path).find(_UNTRAINED)
        return cls(Lexicon(entries), PipelineModel.load(f"{path}/stages"), trained)
