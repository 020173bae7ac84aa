"""Synthetic training rows that speed up convergence without changing the optimum.

Spark's logistic regression always scales features by their standard deviation during
optimisation. A term that occurs only in a few very long reviews has near-zero variance, making
the problem so ill-conditioned that the optimiser fails to converge after hundreds of iterations.

The synthetic rows raise each low-variance term's sum of squares to one. They do not affect the
term coefficients, because a dummy feature absent from all reviews predicts their label with a
negligible regularisation penalty.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit, unwrap_udt

from feedbackmart.functions.values import array_literal
from feedbackmart.sentiment.tfidf import PLACEHOLDER_TERM, Vectorizer

# Large enough that a coefficient with a negligible penalty determines a synthetic row's label.
_DUMMY_FEATURE_VALUE = 1e6
# Small enough that the sum of a row's term coefficients stays well clear of softmax underflow.
_TERMS_PER_ROW = 40


def build_scaling_rows(examples: DataFrame, vectorizer: Vectorizer) -> DataFrame | None:
    """Build synthetic rows of ``features`` and ``label`` to append to ``examples``.

    Returns None if there are no low-variance terms.
    """
    scaling_values = _get_scaling_values(examples)
    if not scaling_values:
        return None
    low_variance_terms = [vectorizer.terms[index] for index in sorted(scaling_values)]
    row_count = math.ceil(len(low_variance_terms) / _TERMS_PER_ROW)
    groups = [
        [*low_variance_terms[start::row_count], PLACEHOLDER_TERM]
        for start in range(row_count)
    ]
    documents = examples.sparkSession.tvf.explode(
        array_literal(groups, "array<array<string>>")
    )

    term_weights = [
        scaling_values.get(index, 0.0) for index in range(len(vectorizer.terms))
    ]
    scaling_vector = Vectors.dense([*term_weights, _DUMMY_FEATURE_VALUE])
    scaler = ElementwiseProduct(
        scalingVec=scaling_vector, inputCol="counts", outputCol="features"
    )
    scaled = scaler.transform(vectorizer.counter.transform(documents.toDF("terms")))
    return scaled.select("features", lit(0).alias("label"))


def _get_scaling_values(examples: DataFrame) -> dict[int, float]:
    """Map each low-variance feature index to the value that raises its sum of squares to one.

    Collects at most one row per term to the driver.
    """
    vector = unwrap_udt("features")
    entries = arrays_zip(
        vector["indices"].alias("index"), vector["values"].alias("value")
    )
    low_variance_features = (
        examples.select(inline(entries))
        .groupBy("index")
        .agg(F.sum(col("value") * col("value")).alias("squares"))
        .filter(col("squares") < 1)
    )
    return {
        index: math.sqrt(1 - square_sum)
        for index, square_sum in low_variance_features.collect()
    }
