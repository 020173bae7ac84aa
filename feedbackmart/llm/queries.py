"""Run the corpus operators with production settings on a directory of Parquet tables.

Each function takes ``(spark, data_dir)``. The tables are ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url,
html). The ``*_SQL`` constants are equivalent brute-force reference queries in DuckDB SQL.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, sha2, size

from feedbackmart.llm import web
from feedbackmart.llm.boilerplate import remove_boilerplate
from feedbackmart.llm.decontamination import find_contamination
from feedbackmart.llm.jaccard import near_duplicate_groups
from feedbackmart.llm.language import fit_trigram_model, identify_languages
from feedbackmart.llm.language_model import fit_language_model, score_documents
from feedbackmart.llm.licenses import scan_licenses
from feedbackmart.llm.mixing import cycling_weights, plan_mix
from feedbackmart.llm.tables import in_fold, read_table
from feedbackmart.llm.toxicity import fit_toxicity, score_toxicity
from feedbackmart.llm.warc import read_archive, write_archive
from feedbackmart.sources.scratch import new_work_folder

SOURCE_WEIGHTS = cycling_weights([1, 2, 3])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels for evaluation."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    model = fit_toxicity(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = score_toxicity(docs_df, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive and read its records back without payloads."""
    archive_dir = out_dir or new_work_folder(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir, payloads=False)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens sampled per document with round-robin source weights of 1, 2 and 3."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).taken()


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates linked by Jaccard similarity >= 0.85 on four-word shingles."""
    docs_df = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs_df, shingle_words=4, threshold=0.85)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated across a host's documents, using ``source`` as the host."""
    cleaned_df = remove_boilerplate(
        read_table(spark, data_dir, "documents"), host="source"
    )
    return cleaned_df.select("doc_id", "source", "n_lines", "n_dropped", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item IDs."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a model trained on six sevenths of the corpus."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(7, 2)
    model = fit_language_model(docs_df.filter(~is_held_out))
    return score_documents(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page (``page_id``) and document (``doc_id``).

    The text model is trained on the documents' ``lang`` labels. Pages have a host and may declare
    a language in their markup. Documents use their source as the host, and their labels are not
    used at prediction time.
    """
    docs_df = read_table(spark, data_dir, "documents")
    pages_df = read_table(spark, data_dir, "pages").select(
        "page_id",
        web.extract_host("url").alias("host"),
        web.declared_language("html").alias("declared"),
        web.strip_markup("html").alias("text"),
    )
    docs_as_pages_df = docs_df.select("doc_id", col("source").alias("host"), "text")
    combined_df = docs_as_pages_df.unionByName(pages_df, allowMissingColumns=True)
    predictions_df = identify_languages(
        combined_df, fit_trigram_model(docs_df), col("host"), col("declared")
    )
    prediction_cols = ["language", "confidence", "accepted"]
    return predictions_df.select(
        "doc_id", "page_id", "host", "declared", *prediction_cols
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license names and notices."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("matches")


_LOWER_SQL = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

SIMILAR_DOCUMENT_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1), lambda i: array_to_string(words[i:i + 3], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

DOCUMENTS_WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM (
        SELECT doc_id, source, md5(text) AS page, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS line_no
        FROM documents
    )
), sites AS (
    SELECT source, count(DISTINCT text) AS pages FROM documents GROUP BY source
), boilerplate AS (
    SELECT l.source, content FROM lines l JOIN sites s ON l.source IS NOT DISTINCT FROM s.source
    WHERE content <> '' GROUP BY l.source, content, pages
    HAVING count(DISTINCT page) >= 5 AND 50 * count(DISTINCT page) > pages
), judged AS (
    SELECT doc_id, count(*) AS n_lines, count(b.content) AS n_dropped,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (b.content IS NULL), '')
               AS kept
    FROM lines l
    LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.content = b.content
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped,
       kept AS text
FROM documents LEFT JOIN judged USING (doc_id)
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all({_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), passages AS MATERIALIZED (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest(list_transform(
               range(1, len(words) - width + 2),
               lambda i: array_to_string(words[i:i + width - 1], ' ')
           )) AS passage
    FROM texts JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 13)
), hit_words AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM passages d JOIN passages i USING (passage) WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       coalesce(20 * hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""
