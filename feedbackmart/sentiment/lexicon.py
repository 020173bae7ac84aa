"""Text preprocessing for the sentiment model: tokenisation, stop word removal and lemmatisation."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    length,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from feedbackmart.functions.text import replace_tokens, words
from feedbackmart.operators.lookup import join_dimensions
from feedbackmart.operators.sizing import repartition_if_small

# Single-character tokens are not useful as features.
MIN_TERM_LENGTH = 2

# Maximum number of stop words and lemmas (a few megabytes) to inline in the query plan.
MAX_INLINE_ENTRIES = 100_000


class Lexicon:
    """Stop words and lemmas, backed by a table with ``word``, ``is_stop`` and ``lemma`` columns.

    A lexicon within the inline limit is applied as a column expression, which needs no shuffle.
    A larger one is joined to the exploded tokens instead, with the same result.
    """

    def __init__(
        self, entries: DataFrame, max_inline_entries: int = MAX_INLINE_ENTRIES
    ):
        self.entries = entries
        self._max_inline_entries = max_inline_entries
        # Map stop words to empty strings, which are filtered out later.
        replacement = when(col("is_stop"), "").otherwise(col("lemma"))
        self._rewrites = entries.select(
            "word", replacement.alias("replacement")
        ).dropna()

    @cached_property
    def _inline_tokens(self) -> Column | None:
        replacements = self._rewrites.take(self._max_inline_entries + 1)
        if len(replacements) > self._max_inline_entries:
            return None
        return array_remove(
            replace_tokens(words("review_text"), dict(replacements)), ""
        )

    def with_tokens(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add ``tokens`` by tokenising ``review_text``, removing stop words and lemmatising once.

        ``key_col`` must be a unique, non-null column of ``df``.
        """
        if self._inline_tokens is None:
            return self._join_tokens(df, key_col)
        return repartition_if_small(df).withColumn("tokens", self._inline_tokens)

    def with_terms(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add ``terms``, the tokens with at least ``MIN_TERM_LENGTH`` characters.

        Tokenisation is skipped if ``df`` already has a ``terms`` column.
        """
        if "terms" in df.columns:
            return df
        terms = F.filter("tokens", lambda token: length(token) >= MIN_TERM_LENGTH)
        return self.with_tokens(df, key_col).withColumn("terms", terms).drop("tokens")

    def _join_tokens(self, df: DataFrame, key_col: str) -> DataFrame:
        words_df = df.select(
            key_col, posexplode(words("review_text")).alias("place", "word")
        )
        joined_df = join_dimensions(
            words_df, optional={"word": self._rewrites}, row_id=struct(key_col, "place")
        )
        token = coalesce("replacement", "word")
        ordered = sort_array(collect_list(struct("place", token.alias("token"))))
        tokens_df = (
            joined_df.filter(token != "")
            .groupBy(key_col)
            .agg(ordered["token"].alias("tokens"))
        )
        return df.join(tokens_df, key_col, "left").withColumn(
            "tokens", coalesce("tokens", array())
        )


def preprocess(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the space-separated tokens and the token count for each review."""
    return lexicon.with_tokens(reviews, "review_id").select(
        "review_id",
        array_join("tokens", " ").alias("processed_text"),
        size("tokens").alias("token_count"),
    )
