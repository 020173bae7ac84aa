"""Entry points for review text preprocessing and TF-IDF features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedbackmart.reports import text as reports
from feedbackmart.schema import LEXICON, RAW_FEEDBACK, REVIEW_DIM
from feedbackmart.sentiment.english import derive_lexicon
from feedbackmart.sentiment.lexicon import Lexicon, preprocess
from feedbackmart.sentiment.tfidf import Vectorizer, build_vocabulary, with_term_index
from feedbackmart.sources.scratch import materialize, new_work_folder
from feedbackmart.sources.store import TableFolder


def _tokens_sql(table: str, key: str) -> str:
    """Build SQL that returns one row per token with its key, position (``place``) and ``term``."""
    return rf"""
    SELECT {key}, place, coalesce(lemma, word) AS term
    FROM (
        SELECT {key}, generate_subscripts(matches, 1) AS place,
               regexp_replace(unnest(matches), '(n''t|''m|''s|''re|''ve|''ll|''d)$', '') AS word
        FROM (
            SELECT {key}, regexp_extract_all(
                lower(review_text), '[\pL\pN]+(?:[-.''][\pL\pN]+)*'
            ) AS matches
            FROM {table}
        )
    ) LEFT JOIN lexicon USING (word)
    WHERE word SIMILAR TO '[^-.'']+' AND is_stop IS NOT true"""


_VOCABULARY_CTES = f"""
terms AS (SELECT * FROM ({_tokens_sql("review_dim", "review_id")}) WHERE length(term) > 1),
vocabulary AS (
    SELECT term, count(*) AS term_count, count(DISTINCT review_id) AS doc_count,
           ln((1 + (SELECT count(*) FROM review_dim)) / (1 + doc_count)) + 1 AS idf
    FROM terms
    GROUP BY term
    ORDER BY term_count DESC, term
    LIMIT 5000
)"""


def review_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review, remove punctuation and stop words, and lemmatise the tokens."""
    data = TableFolder(spark, data_dir)
    return preprocess(data[REVIEW_DIM], Lexicon(data[LEXICON]))


REVIEW_PREPROCESS_SQL = f"""
SELECT review_id, coalesce(string_agg(term, ' ' ORDER BY place), '') AS processed_text,
       count(term)::INT AS token_count
FROM review_dim LEFT JOIN ({_tokens_sql("review_dim", "review_id")}) USING (review_id)
GROUP BY review_id
"""


def derived_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive stop words and plural lemmas from reviews, for deployments without language data."""
    return derive_lexicon(TableFolder(spark, data_dir)[REVIEW_DIM])


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5000 most frequent review terms with their inverse document frequencies."""
    data = TableFolder(spark, data_dir)
    reviews = Lexicon(data[LEXICON]).with_terms(data[REVIEW_DIM], "review_id")
    return with_term_index(build_vocabulary(reviews))


TFIDF_VOCABULARY_SQL = f"""
WITH {_VOCABULARY_CTES}
SELECT term, (rank() OVER (ORDER BY term) - 1)::INT AS term_index, term_count, doc_count, idf
FROM vocabulary
"""


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return L2-normalised TF-IDF weights, one row per warehouse review and term."""
    data = TableFolder(spark, data_dir)
    terms = Lexicon(data[LEXICON]).with_terms(data[REVIEW_DIM], "review_id")
    reviews = materialize(
        terms.select("review_id", "terms"), new_work_folder(spark, "terms")
    )
    return Vectorizer.fit(reviews).weights(reviews, "review_id")


TFIDF_WEIGHTS_SQL = f"""
WITH {_VOCABULARY_CTES}
SELECT review_id, term, count(*)::INT AS term_count,
       count(*) * idf / sqrt(sum((count(*) * idf) ^ 2) OVER (PARTITION BY review_id)) AS weight
FROM terms JOIN vocabulary USING (term)
GROUP BY review_id, term, idf
"""


def tfidf_apply_to_new_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the TF-IDF vectorizer on warehouse reviews and apply it to raw feedback text."""
    data = TableFolder(spark, data_dir)
    lexicon = Lexicon(data[LEXICON])
    vectorizer = Vectorizer.fit(lexicon.with_terms(data[REVIEW_DIM], "review_id"))
    feedback = lexicon.with_terms(data[RAW_FEEDBACK], "feedback_id")
    return vectorizer.weights(feedback, "feedback_id").drop("term_count")


TFIDF_APPLY_TO_NEW_FEEDBACK_SQL = f"""
WITH {_VOCABULARY_CTES}
SELECT feedback_id, term,
       count(*) * idf / sqrt(sum((count(*) * idf) ^ 2) OVER (PARTITION BY feedback_id)) AS weight
FROM ({_tokens_sql("raw_feedback", "feedback_id")}) JOIN vocabulary USING (term)
GROUP BY feedback_id, term, idf
"""


def top_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms per product category, ranked by negative feedback count."""
    data = TableFolder(spark, data_dir)
    return reports.top_complaint_terms(data, Lexicon(data[LEXICON]))


TOP_COMPLAINT_TERMS_SQL = f"""
WITH {_VOCABULARY_CTES}
SELECT product_category, term, count(DISTINCT feedback_id) AS fact_count,
       rank() OVER (PARTITION BY product_category ORDER BY fact_count DESC, term)::INT AS term_rank
FROM feedback_fact
JOIN product_dim USING (product_id) JOIN review_dim USING (review_id) JOIN terms USING (review_id)
WHERE sentiment = 'negative'
GROUP BY product_category, term
QUALIFY term_rank <= 10
"""
