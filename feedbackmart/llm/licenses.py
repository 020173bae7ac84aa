"""License notice detection with an exact set-similarity join, using only DataFrame functions.

Text blocks and templates are treated as word sets. A block matches a template if it contains a
large enough fraction of the template's words. Candidates are pruned with the filters from Xiao,
Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", WWW 2008. With words
sorted by ascending frequency, the two prefixes must overlap (prefix filter), the block must have
enough words (length filter), and enough must remain after the first shared word (positional
filter).
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from feedbackmart.functions.values import array_literal
from feedbackmart.llm.license_notices import PHRASES, TEMPLATES, NoticeTemplate
from feedbackmart.llm.tables import stored
from feedbackmart.llm.words import ALPHANUMERIC, ascii_lower, extract_words

CONTAINMENT_THRESHOLD = 0.9

# Split blocks at a blank line or a newline that ends a sentence. Other newlines are line wraps.
_BLOCK_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"
_MATCHES_SCHEMA = "array<struct<start: int, label: string>>"


def scan_licenses(
    docs_df: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[NoticeTemplate] = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Detect licenses in each input row, including duplicates, and return only these columns.

    - ``doc_id`` and ``n_words``; null or empty texts have no words and no matches;
    - ``n_base`` and ``base_labels``: the count and labels of exact matches for ``phrases``;
    - ``first_word`` and ``last_word``: start positions of the first and last phrase match, or null;
    - ``matches``: ``block``, ``template`` and ``containment`` from :func:`join_templates`;
    - ``labels``: the base labels, plus those of template matches that pass their keyword checks;
    - ``score``: 1 if a phrase matches, otherwise the highest containment, or 0 with no matches.

    Labels are deduplicated, sorted and comma-separated. The containment ``threshold`` is
    inclusive. Null IDs are preserved, and empty input produces empty output. Texts are scanned
    once, without truncation, and never shuffled.
    """
    vocabulary = array_literal(sorted(_vocabulary(templates)), "array<string>")
    text_blocks = split(ascii_lower(coalesce("text", lit(""))), _BLOCK_BREAK)
    block_words = transform(
        text_blocks, lambda block: extract_words(block, ALPHANUMERIC)
    )
    scanned_df = stored(
        docs_df.select("doc_id", block_words.alias("all"))
        .withColumn("words", flatten("all"))
        .select(
            monotonically_increasing_id().alias("row_no"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            _find_phrase_matches(col("words"), phrases).alias("places"),
            transform("all", lambda words: array_intersect(words, vocabulary)).alias(
                "blocks"
            ),
        ),
        "license-blocks",
    )
    blocks_df = scanned_df.select(
        "row_no", posexplode("blocks").alias("block", "words")
    )
    matches_df = (
        join_templates(blocks_df, templates, threshold)
        .groupBy("row_no")
        .agg(
            collect_list(struct("block", "template", "containment")).alias("matches"),
            collect_set(when(col("marked"), col("label"))).alias("labels"),
            F.max("containment").alias("score"),
        )
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned_df.join(matches_df, "row_no", "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").cast("long").alias("first_word"),
        array_max("places.start").cast("long").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", coalesce("labels", array()))).alias(
            "labels"
        ),
        when(size("places") > 0, 1.0).otherwise(zeroifnull("score")).alias("score"),
        sort_array(coalesce("matches", array())).alias("matches"),
    )


def join_templates(
    blocks_df: DataFrame,
    templates: Sequence[NoticeTemplate],
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return one row per (block, template) pair with containment of at least ``threshold``.

    ``blocks_df`` has ``row_no``, ``block`` and ``words``, the block's distinct words from the
    template vocabulary (other words cannot contribute to a match). The result has ``row_no``,
    ``block``, the ``template`` index, ``label``, ``containment`` and ``marked``, which is true if
    the block has all of the template's required keywords and none of its excluded ones.
    Only the template vocabulary is collected, and only template prefixes are broadcast.
    """
    if not 0 < threshold <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    word_counts = dict(
        blocks_df.select(explode("words")).groupBy("col").count().collect()
    )
    word_order = sorted(
        _vocabulary(templates), key=lambda word: (word_counts.get(word, 0), word)
    )
    prefixes_df, min_overlap = _template_prefixes(
        blocks_df.sparkSession, templates, word_order, threshold
    )

    num_words = size("words")
    prefix = F.slice("words", 1, greatest(num_words - min_overlap + 1, lit(0)))
    overlap = array_intersect("words", "template_words")
    has_required_words = size(array_except("marks", "words")) == 0
    return (
        blocks_df.filter(num_words >= min_overlap)
        .withColumn(
            "words",
            array_intersect(array_literal(word_order, "array<string>"), "words"),
        )
        .select(
            "row_no", "block", "words", posexplode(prefix).alias("position", "word")
        )
        .join(broadcast(prefixes_df), "word")
        .filter(num_words >= col("needed"))
        .filter(least(num_words - col("position"), "template_rest") >= col("needed"))
        # The join emits one row per shared prefix word; keep the first to deduplicate pairs.
        .filter((get(overlap, 0) == col("word")) & (size(overlap) >= col("needed")))
        .select(
            "row_no",
            "block",
            "template",
            "label",
            (size(overlap) / size("template_words")).alias("containment"),
            (has_required_words & ~arrays_overlap("unless", "words")).alias("marked"),
        )
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(ALPHANUMERIC, text.encode().lower().decode())


def _vocabulary(templates: Sequence[NoticeTemplate]) -> set[str]:
    return {
        word for template in templates for word in _tokenize(" ".join(template[1:]))
    }


def _template_prefixes(
    spark: SparkSession,
    templates: Sequence[NoticeTemplate],
    word_order: Sequence[str],
    threshold: float,
) -> tuple[DataFrame, int]:
    """Return one row per template prefix word, and the minimum overlap required for any match."""
    rank = {word: idx for idx, word in enumerate(word_order)}
    rows = []
    for template_idx, template in enumerate(templates):
        words = sorted(set(_tokenize(template.text)), key=rank.get)
        required_overlap = math.ceil(
            Fraction(threshold).limit_denominator(10**6) * len(words)
        )
        keyword_filters = _tokenize(template.marks), _tokenize(template.unless)
        template_fields = (
            template_idx,
            template.label,
            *keyword_filters,
            words,
            required_overlap,
        )
        prefix = words[: len(words) - required_overlap + 1]
        rows += [
            (word, len(words) - idx, *template_fields)
            for idx, word in enumerate(prefix)
        ]
    schema = pa.schema(
        {
            "word": pa.string(),
            "template_rest": pa.int32(),
            "template": pa.int32(),
            "label": pa.string(),
            "marks": pa.list_(pa.string()),
            "unless": pa.list_(pa.string()),
            "template_words": pa.list_(pa.string()),
            "needed": pa.int32(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table), min((row[-1] for row in rows), default=1)


def _find_phrase_matches(words: Column, phrases: Mapping[str, str]) -> Column:
    no_matches = array().cast(_MATCHES_SCHEMA)

    def find_matches(phrase: list[str], label: str) -> Column:
        def match_at(_word: Column, start: Column) -> Column:
            is_match = reduce(
                and_, (get(words, start + n) == word for n, word in enumerate(phrase))
            )
            return when(
                is_match, struct(start.alias("start"), lit(label).alias("label"))
            )

        has_all_words = reduce(and_, (array_contains(words, word) for word in phrase))
        return when(has_all_words, array_compact(transform(words, match_at))).otherwise(
            no_matches
        )

    tokenized = [(_tokenize(phrase), label) for phrase, label in phrases.items()]
    return concat(
        no_matches,
        *(find_matches(phrase, label) for phrase, label in tokenized if phrase),
    )
