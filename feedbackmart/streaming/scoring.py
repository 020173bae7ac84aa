"""Streaming sentiment scoring of feedback with a trained model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StringType
from pyspark.sql.streaming import StreamingQuery

from feedbackmart.operators.keyed import find_new_distinct_rows
from feedbackmart.schema import Table
from feedbackmart.sentiment.model import SentimentModel
from feedbackmart.sources.scratch import ScratchSpace
from feedbackmart.sources.store import Commit, Store
from feedbackmart.streaming.runner import Run

SCORED_LINES = Table.of(
    "scored_lines",
    "line_no",
    "feedback_id",
    "sentiment",
    predicted_sentiment=StringType(),
    predicted_sentiment_numeric=IntegerType(),
)


def start_scoring(
    feed_df: DataFrame, model: SentimentModel, store: Store, config: Run
) -> StreamingQuery:
    """Append a prediction to ``scored_lines`` for each feed line with non-empty review text."""
    reviews_df = feed_df.select("line_no", "feedback_id", "sentiment", "review_text")
    process_batch = partial(score_batch, model=model, store=store)
    return config.start(
        reviews_df.filter(col("review_text") != ""), process_batch, store
    )


def score_batch(lines: DataFrame, model: SentimentModel, store: Store) -> Commit:
    """Score the lines of one batch that have no prediction yet."""
    txn = store.begin("scoring")
    with ScratchSpace(store.spark) as scratch:
        unscored_df = find_new_distinct_rows(
            scratch.keep(lines), txn[SCORED_LINES], "line_no"
        )
        txn.append(SCORED_LINES, model.score(unscored_df, "line_no"))
    return txn.commit()
