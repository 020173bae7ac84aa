"""Five-stage pipeline that builds a training mix from raw documents using ``feedbackmart.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages but the last preserve the input columns, including extra columns of any name. Every stage
processes texts without truncation, accepts null ids, and returns an empty DataFrame for empty
input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from feedbackmart.llm.boilerplate import remove_boilerplate
from feedbackmart.llm.decontamination import find_contamination
from feedbackmart.llm.jaccard import drop_near_duplicates
from feedbackmart.llm.language import fit_trigram_model, identify_languages
from feedbackmart.llm.mixing import plan_mix
from feedbackmart.llm.queries import SOURCE_WEIGHTS
from feedbackmart.llm.tables import ColumnGuard, read_table, stored
from feedbackmart.llm.words import SPACE_SEPARATED
from feedbackmart.session import build_session
from feedbackmart.sources.scratch import ScratchSpace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages present in ``lang``.

    ``lang`` is the declared language and ``source`` is the host; both are nullable. Texts that are
    null, empty or contain no letters are dropped. Duplicate rows are all kept or all dropped.
    """
    guard = ColumnGuard(docs, "text", "lang", "source")
    classified_df = identify_languages(
        guard.frame, fit_trigram_model(docs), col("source"), col("lang")
    )
    return guard.restored(classified_df.filter("accepted"))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that contain only boilerplate.

    ``n_chars`` is recomputed for modified texts. Documents without boilerplate, including null and
    empty texts, pass through unchanged. Null is treated as its own source. Duplicate rows count
    once toward line frequencies but are not deduplicated.
    """
    guard = ColumnGuard(docs, "text", "source", "n_chars")
    is_unchanged = col("n_dropped") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    cleaned_df = remove_boilerplate(guard.frame, host="source").withColumn(
        "n_chars", n_chars
    )
    return guard.restored(
        cleaned_df.filter(is_unchanged | col("text").rlike(SPACE_SEPARATED))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Clusters use a Jaccard similarity threshold of 0.8 on five-word shingles. Duplicate rows are
    deduplicated. Texts without words, including nulls, are not duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` items.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    guard = ColumnGuard(docs, "doc_id", "text")
    flagged_df = find_contamination(guard.frame, read_table(spark, sf_dir, "benchmark"))
    return guard.restored(flagged_df.filter(~col("contaminated")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: the document segments in each ``(shard, slot)`` block.

    Null is treated as its own source, null and empty texts are ignored, duplicate rows count once,
    and extra columns are dropped.
    """
    return plan_mix(docs, SOURCE_WEIGHTS).texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), "training-mix")


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
