"""Derive a lexicon table from reviews for deployments that do not provide one."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    length,
    lit,
    max_by,
    pandas_udf,
    regexp_replace,
    struct,
    when,
)

from feedbackmart.functions.text import words
from feedbackmart.functions.values import array_literal
from feedbackmart.operators.sizing import repartition_if_small

# (plural suffix, singular suffix) pairs for regular English nouns.
PLURAL_ENDINGS = (
    ("s", ""),
    ("ses", "s"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("ies", "y"),
    ("ves", "f"),
    ("ves", "fe"),
    ("men", "man"),
)

# Shorter stems are mostly false positives: "gas" is not the plural of "ga".
_MIN_SINGULAR_LENGTH = 3


def derive_lexicon(
    reviews: DataFrame,
    stop_words: Iterable[str] | None = None,
    lemmatize: Callable[[str], str] | None = None,
) -> DataFrame:
    """Build a lexicon table containing stop words and lemmas for the words in ``reviews``.

    ``stop_words`` defaults to Spark's English list. ``lemmatize`` accepts any lemmatiser that
    the executors can import; it is called once per distinct word, not once per occurrence.
    If it is omitted, regular plurals are reduced to their singular form.
    """
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    stop_words_array = array_literal(sorted(set(stop_words)), "array<string>")
    stop_words_df = reviews.sparkSession.tvf.explode(stop_words_array).toDF("word")
    tokens = repartition_if_small(reviews).select(
        explode(words("review_text")).alias("word")
    )
    word_counts = (
        tokens.groupBy("word").count().join(stop_words_df, "word", "left_anti")
    )
    lemmas = (
        _apply_lemmatizer(lemmatize, word_counts)
        if lemmatize
        else _infer_singular_forms(word_counts)
    )
    return lemmas.select("word", lit(False).alias("is_stop"), "lemma").unionByName(
        stop_words_df.withColumn("is_stop", lit(True)), allowMissingColumns=True
    )


def _apply_lemmatizer(
    lemmatize: Callable[[str], str], word_counts: DataFrame
) -> DataFrame:
    @pandas_udf("string")
    def lemmatize_udf(batch: pd.Series) -> pd.Series:
        return batch.map(lemmatize)

    # Marked nondeterministic only to stop Catalyst from pushing the UDF below the aggregation.
    lemmas = word_counts.select(
        "word", lemmatize_udf.asNondeterministic()("word").alias("lemma")
    )
    return lemmas.where(col("lemma") != col("word"))


def _infer_singular_forms(word_counts: DataFrame) -> DataFrame:
    """Map each plural to its most frequent candidate singular that also occurs in the corpus."""
    word = col("word")
    singular_forms = [
        when(word.endswith(plural), regexp_replace(word, f"{plural}$", singular))
        for plural, singular in PLURAL_ENDINGS
    ]
    # Key each word by itself and its candidate singulars; a self-join would tokenise twice.
    # Each group contains at most the singular and one word per suffix.
    candidates = word_counts.withColumn(
        "lemma", explode(array_compact(array(word, *singular_forms)))
    )
    is_singular = word == col("lemma")
    lemma_groups = (
        candidates.where(length("lemma") >= _MIN_SINGULAR_LENGTH)
        .groupBy("lemma")
        .agg(
            F.max(when(is_singular, col("count"))).alias("count"),
            collect_list(when(~is_singular & ~word.endswith("ss"), word)).alias(
                "plurals"
            ),
        )
    )
    return (
        lemma_groups.where(col("count").isNotNull())
        .withColumn("word", explode("plurals"))
        .groupBy("word")
        .agg(max_by("lemma", struct("count", "lemma")).alias("lemma"))
    )
