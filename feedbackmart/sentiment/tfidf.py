"""L2-normalised TF-IDF features over the most frequent terms.

For n documents and document frequency df, a term's weight is its term frequency times
``ln((1 + n) / (1 + df)) + 1``. Spark's built-in estimators are not used for fitting: ``IDF`` omits
the final ``+ 1``, and ``CountVectorizer`` breaks ties at the vocabulary size limit arbitrarily.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    desc,
    get,
    inline,
    ln,
    posexplode_outer,
    row_number,
    unwrap_udt,
    when,
)

from feedbackmart.functions.values import array_literal

VOCABULARY_SIZE = 5000

# Name of the reserved last feature. Tokenisation never produces an empty term.
PLACEHOLDER_TERM = ""


def build_vocabulary(
    documents: DataFrame, size: int = VOCABULARY_SIZE, document_count: int | None = None
) -> DataFrame:
    """Return the ``size`` most frequent ``terms`` with ``term_count``, ``doc_count`` and ``idf``.

    Ties are broken by code point order. Each document emits its distinct terms, followed by all of
    its terms if it has duplicates, so one partial aggregation yields both counts and frequent
    terms cause no skew. Pass ``document_count``, if known, to avoid an extra scan.
    """
    has_duplicates = F.size("terms") > F.size("unique")
    term_lists_df = documents.select(
        "terms", array_distinct("terms").alias("unique")
    ).select(
        F.size("unique").alias("unique_count"),
        has_duplicates.alias("repeats"),
        when(has_duplicates, concat("unique", "terms"))
        .otherwise(col("unique"))
        .alias("list"),
    )
    # With a non-outer explode, Spark would filter out empty arrays first and build each array twice.
    entries = posexplode_outer("list").alias("place", "term")
    exploded_df = term_lists_df.select("unique_count", "repeats", entries).dropna(
        subset="place"
    )
    in_distinct_prefix = col("place") < col("unique_count")
    counts_df = exploded_df.groupBy("term").agg(
        count_if(~(in_distinct_prefix & col("repeats"))).alias("term_count"),
        count_if(in_distinct_prefix).alias("doc_count"),
    )
    total_docs = (
        documents.agg(count("*")).scalar() if document_count is None else document_count
    )
    idf = ln((1 + total_docs) / (1 + col("doc_count"))) + 1
    return (
        counts_df.orderBy(desc("term_count"), "term").limit(size).withColumn("idf", idf)
    )


def with_term_index(vocabulary: DataFrame) -> DataFrame:
    """Add ``term_index``, the position of each term in the feature vector."""
    # The window uses a single partition, but its row count is bounded by the vocabulary size.
    term_index = row_number().over(Window.orderBy("term")) - 1
    return vocabulary.select(
        "term", term_index.alias("term_index"), "term_count", "doc_count", "idf"
    )


class Vectorizer:
    """Spark ML stages that map each row's ``terms`` to ``features`` using a fitted vocabulary.

    The last feature is a placeholder that occurs in no document. It keeps the vector from being
    empty and reserves a feature for use during training.
    """

    def __init__(self, terms: Sequence[str], idf: Sequence[float]):
        self.terms = list(terms)
        self.counter = CountVectorizerModel.from_vocabulary(
            [*terms, PLACEHOLDER_TERM], "terms", "counts"
        )
        idf_vector = Vectors.dense([*idf, 1.0])
        idf_scaler = ElementwiseProduct(
            scalingVec=idf_vector, inputCol="counts", outputCol="weighted"
        )
        normalizer = Normalizer(p=2.0, inputCol="weighted", outputCol="features")
        self.stages = [self.counter, idf_scaler, normalizer]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        size: int = VOCABULARY_SIZE,
        document_count: int | None = None,
    ) -> Vectorizer:
        vocabulary = (
            build_vocabulary(documents, size, document_count).orderBy("term").collect()
        )
        return cls([row.term for row in vocabulary], [row.idf for row in vocabulary])

    def transform(self, documents: DataFrame) -> DataFrame:
        return PipelineModel(self.stages).transform(documents)

    def weights(self, documents: DataFrame, key_col: str) -> DataFrame:
        """Return the features in long format: ``key_col``, ``term``, ``term_count`` and ``weight``."""
        counts = unwrap_udt("counts")
        features = unwrap_udt("features")
        entries = arrays_zip(
            counts["indices"].alias("index"),
            counts["values"].alias("count"),
            features["values"].alias("weight"),
        )
        return (
            self.transform(documents)
            .select(key_col, inline(entries))
            .select(
                key_col,
                get(array_literal(self.terms, "array<string>"), col("index")).alias(
                    "term"
                ),
                col("count").cast("int").alias("term_count"),
                "weight",
            )
        )
