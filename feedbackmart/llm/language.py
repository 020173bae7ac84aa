"""Bayesian language identification from text and page metadata.

For each language, and for ``und`` (undetermined), which covers all other languages::

    posterior ~ P(text | language) * P(declared | language) * P(suffix | language) * host prior

The text likelihood dominates for long texts. Short texts depend mostly on the declared language
and on other pages from the same site.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    col,
    collect_list,
    create_map,
    desc,
    element_at,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from feedbackmart.llm.arrays import to_list_array
from feedbackmart.llm.tables import ScratchTables, stored, unique_column_name
from feedbackmart.llm.tasks import iter_chunks, make_chunked_udf, map_arrow_partitions
from feedbackmart.llm.web import extract_domain, primary_language, extract_tld
from feedbackmart.llm.words import concat_utf8

UNDETERMINED = "und"

# Country-code TLDs whose sites are mostly in one language.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_SPACE_BYTE = ord(" ")
_LETTERS_ONLY = bytes(
    b if b > 0x7F or chr(b).isalpha() else _SPACE_BYTE for b in range(256)
)
# Fraction of trigrams modeled as uniform noise, to allow for names, quotations and the like.
_NOISE_RATIO = 0.1
# Each byte appears in three trigrams, so scale log-likelihoods to avoid triple counting.
_OVERLAP = 3


@dataclass(frozen=True)
class TrigramModel:
    """Log-likelihood ratios against a uniform baseline, per language and hashed byte trigram."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def likelihoods(self, texts: pa.Array) -> pa.ListArray:
        """Return normalized likelihoods per language (``und`` last), or zeros if no letters."""
        buckets, offsets = _trigram_buckets(texts)
        log_scores = np.zeros((len(texts), len(self.languages) + 1))
        for lang_idx, log_ratios in enumerate(self.log_ratios):
            log_scores[:, lang_idx] = (
                np.add.reduceat(log_ratios.take(buckets), offsets) / _OVERLAP
            )
        probs = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        probs[np.add.reduceat(buckets, offsets) == 0] = 0
        return to_list_array(probs.ravel(), np.full(*probs.shape))


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for the metadata signals used in language identification.

    The odds are likelihood ratios favoring the declared language and the country-code TLD's
    language. ``prior_pages`` is the pseudocount, in pages, used to smooth each level of the site
    hierarchy toward its parent.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 5.0
    prior_pages: float = 10.0
    min_confidence: float = 0.8


def fit_trigram_model(labeled_df: DataFrame, max_languages: int = 200) -> TrigramModel:
    """Fit a trigram model for the most frequent languages from all ``text`` and ``lang`` rows.

    Rows missing a language tag or text are ignored. Duplicate rows are counted separately.
    """
    df = labeled_df.select(
        primary_language("lang").alias("lang"), make_valid_utf8("text")
    )
    df = df.toDF("lang", "text").filter(col("lang").isNotNull())
    top_langs_df = (
        df.groupBy("lang").count().orderBy(desc("count"), "lang").limit(max_languages)
    )
    languages = tuple(sorted(row.lang for row in top_langs_df.collect()))

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), _BUCKETS), np.int64)
        for batch in batches:
            for total, language in zip(totals, languages):
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in iter_chunks(texts):
                    total += np.bincount(
                        _trigram_buckets(texts[chunk])[0], minlength=_BUCKETS
                    )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "count": totals.ravel()[flat_indices]}
        )

    partial_counts_df = map_arrow_partitions(
        df, count_trigrams, "cell bigint, count bigint"
    )
    sparse_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), _BUCKETS))
    counts.ravel()[sparse_counts["cell"].to_numpy()] = sparse_counts["count"].to_numpy()
    counts[:, 0] = 0
    probs = counts / counts.sum(axis=1, keepdims=True).clip(1)
    log_ratios = np.log(_NOISE_RATIO + (1 - _NOISE_RATIO) * _BUCKETS * probs)
    log_ratios[:, 0] = 0
    return TrigramModel(languages, log_ratios.astype(np.float32))


def identify_languages(
    pages_df: DataFrame,
    model: TrigramModel,
    host: Column,
    declared_lang: Column,
    allowlist: Sequence[str] | None = None,
    weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Classify the full ``text`` and add ``language``, ``confidence`` and ``accepted`` columns.

    A row is accepted if its most likely language is in ``allowlist`` (default: all model
    languages) with at least ``min_confidence``. Null texts and texts without letters get ``und``
    with confidence 0. Null or unknown declared languages are ignored, null hosts are grouped as
    one site, and duplicate rows each count toward their site's prior. Ties break alphabetically.
    Other columns pass through unless they share an output column's name. Empty input produces
    empty output.

    Texts are scanned twice, first to compute language counts per host. They are not shuffled as
    long as the host table fits within the session's broadcast threshold.
    """
    spark = pages_df.sparkSession
    model_bc = spark.sparkContext.broadcast(model)

    def text_likelihoods(texts: pa.Array) -> pa.Array:
        return model_bc.value.likelihoods(texts)

    site_col, probs_col, levels_col, joint_col = (
        unique_column_name(pages_df, n) for n in ("site", "own", "levels", "joint")
    )
    likelihoods = make_chunked_udf(spark, text_likelihoods, "array<double>")(
        make_valid_utf8("text")
    )
    keyed_df = pages_df.withColumn(site_col, _site_key(lower(host.cast("string"))))
    hosts_df = _language_counts(
        keyed_df.select(col(site_col).alias("site"), likelihoods.alias("own"))
    )
    joined_df = keyed_df.join(
        hosts_df.toDF(site_col, levels_col), site_col, "left"
    ).withColumn(probs_col, likelihoods)

    labels = [*model.languages, UNDETERMINED]
    prior = _host_prior(
        col(levels_col), col(probs_col), len(labels), weights.prior_pages
    )
    odds = _context_odds(
        labels, primary_language(declared_lang), col(site_col)["suffix"], weights
    )
    scored_df = joined_df.withColumn(
        joint_col,
        _elementwise_product(_elementwise_product(col(probs_col), prior), odds),
    )

    max_score = array_max(joint_col)
    language = element_at(lit(labels), array_position(joint_col, max_score).cast("int"))
    prediction_cols = {
        "language": when(max_score > 0, language).otherwise(UNDETERMINED),
        "confidence": zeroifnull(try_divide(max_score, _array_sum(col(joint_col)))),
    }
    is_allowed = col("language").isin(
        list(model.languages if allowlist is None else allowlist)
    )
    return (
        scored_df.withColumns(prediction_cols)
        .withColumn(
            "accepted", is_allowed & (col("confidence") >= weights.min_confidence)
        )
        .drop(site_col, probs_col, levels_col, joint_col)
    )


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of the trigram centered on each byte (0 if non-letter) and text offsets."""
    data, offsets = concat_utf8(pc.utf8_lower(texts))
    data = data.translate(_LETTERS_ONLY)
    trigrams = np.ndarray(offsets[-1], "<u4", data, strides=1) & np.uint32(0xFFFFFF)
    trigrams *= np.uint32(0x9E3779B1)
    buckets = np.maximum(trigrams >> 32 - _BUCKET_BITS, 1)
    buckets *= np.frombuffer(data, np.uint8, offsets[-1], offset=1) != _SPACE_BYTE
    return buckets.astype(np.intp), offsets[:-1]


def _site_key(host: Column) -> Column:
    """Build a (suffix, domain, host) join key. Using a struct makes the join null-safe."""
    levels = {"suffix": extract_tld(host), "domain": extract_domain(host), "host": host}
    return struct([value.alias(name) for name, value in levels.items()])


def _language_counts(pages_df: DataFrame) -> DataFrame:
    """Return each site's expected pages per language at global, suffix, domain and host level.

    All levels roll up from per-host aggregates, so very large hosts do not cause skew.
    """
    suffix = col("site.suffix")
    domain = col("site.domain")
    rollup_keys = [[], [suffix], [suffix, domain], [suffix, domain, col("site.host")]]
    groups = posexplode(
        array([array(key).cast("array<string>") for key in rollup_keys])
    )
    with ScratchTables(pages_df.sparkSession) as scratch:
        # Sum as decimals so the result does not depend on row order.
        host_counts_df = scratch.keep(
            pages_df.select("site", posexplode("own").alias("language", "pages"))
            .groupBy("site", "language")
            .agg(F.sum(col("pages").cast("decimal(8,7)")).alias("pages"))
        )
        exploded_df = host_counts_df.select("*", groups.alias("level", "group"))
        group_counts_df = scratch.keep(
            exploded_df.groupBy("group", "language")
            .agg(F.sum("pages").cast("double").alias("pages"))
            .groupBy("group")
            .agg(_collect_sorted("language", "pages").alias("counts"))
        )
        hosts_df = (
            exploded_df.filter(col("language") == 0)
            .join(group_counts_df, "group")
            .groupBy("site")
            .agg(_collect_sorted("level", "counts").alias("levels"))
        )
        return stored(hosts_df, "host-languages")


def _host_prior(
    levels: Column, page_probs: Column, num_labels: int, prior_pages: float
) -> Column:
    """Compute a leave-one-out prior, smoothing each level's counts toward its parent level."""

    def smooth(parent_prior: Column, counts: Column) -> Column:
        other_counts = zip_with(
            counts, page_probs, lambda count, prob: greatest(count - prob, lit(0.0))
        )
        return _normalize(
            zip_with(
                other_counts, parent_prior, lambda n, prior: n + prior_pages * prior
            )
        )

    return aggregate(levels, lit([1 / num_labels] * num_labels), smooth)


def _context_odds(
    labels: Sequence[str],
    declared_lang: Column,
    suffix: Column,
    weights: EvidenceWeights,
) -> Column:
    tld_entries = [
        lit(x)
        for lang, tlds in TLDS_BY_LANGUAGE.items()
        for tld in tlds
        for x in (tld, lang)
    ]
    tld_lang = try_element_at(create_map(tld_entries), suffix)

    def build_odds(language: Column, odds: float) -> Column:
        repeated = array_repeat(language, len(labels))
        return zip_with(
            lit(labels), repeated, lambda a, b: when(a == b, odds).otherwise(1.0)
        )

    return _elementwise_product(
        build_odds(declared_lang, weights.declared_odds),
        build_odds(tld_lang, weights.suffix_odds),
    )


def _collect_sorted(sort_col: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(sort_col, value_col)))[value_col]


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize(values: Column) -> Column:
    totals = array_repeat(_array_sum(values), size(values))
    return zip_with(values, totals, lambda value, total: value / total)
