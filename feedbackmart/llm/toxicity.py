"""Toxicity scoring with a factorization machine over hashed terms.

The model (Rendle, "Factorization Machines", ICDM 2010) learns a weight and a latent vector per
term. Each pair of terms in a text adds the dot product of their vectors to the log-odds. This
captures interactions a linear model cannot, such as an insult that is only toxic when a group is
also mentioned.

A term is the 32-bit hash of a word or its stem. Terms strongly associated with one class keep
their full feature value regardless of text length; all others are length-normalized, so that a
few abusive words are not diluted in a long text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, make_valid_utf8, xxhash64

from feedbackmart.llm.adam import Adam
from feedbackmart.llm.arrays import (
    list_offsets,
    flatten_list_array,
    list_parent_indices,
    ranges,
    run_starts,
    to_list_array,
)
from feedbackmart.llm.tables import ScratchTables, bounded_sample
from feedbackmart.llm.tasks import make_chunked_udf
from feedbackmart.llm.words import ALPHANUMERIC, WordBatch

# Prefix lengths in bytes, used as stems to match a word's inflections and compounds.
_STEM_BYTES = (4, 5, 6)
# Standard errors by which a term's log odds ratio must differ from zero to be significant.
_CONFIDENCE_Z = 2.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for training.

    Training uses at most ``max_rows`` labelled texts, untruncated and totalling at most
    ``max_bytes``, and keeps at most ``max_terms`` terms. These limits bound training memory and
    model size. Each step drops a ``dropout`` fraction of the terms, so that each abusive term
    becomes predictive on its own.
    """

    max_rows: int = 20_000
    max_bytes: int = 32_000_000
    max_terms: int = 1 << 16
    factors: int = 4
    steps: int = 300
    batch_rows: int = 128
    learning_rate: float = 0.05
    dropout: float = 0.25
    weight_penalty: float = 0.3
    factor_penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class _SparseFeatures:
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    texts: int
    row: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def only(self, mask: np.ndarray) -> _SparseFeatures:
        return _SparseFeatures(
            self.texts, self.row[mask], self.term[mask], self.value[mask]
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, values, self.texts)


@dataclass(frozen=True)
class FactorizationMachine:
    """Model with one entry in ``strength`` and ``weights`` and one ``factors`` column per term."""

    terms: np.ndarray
    strength: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms)

    def features(self, terms: np.ndarray, counts: np.ndarray) -> _SparseFeatures:
        term_idx = self._index.get_indexer(terms)
        row_idx = list_parent_indices(counts)[term_idx >= 0]
        term_idx = term_idx[term_idx >= 0]
        values = np.maximum(self.strength[term_idx], (counts.clip(1) ** -0.5)[row_idx])
        return _SparseFeatures(len(counts), row_idx, term_idx, values)

    def probabilities(self, x: _SparseFeatures) -> np.ndarray:
        log_odds = self.bias + x.row_sums(self.weights[x.term] * x.value)
        for factor in self.factors:
            weighted = factor[x.term] * x.value
            log_odds += (x.row_sums(weighted) ** 2 - x.row_sums(weighted**2)) / 2
        return (1 + np.tanh(log_odds / 2)) / 2

    def gradients(self, x: _SparseFeatures, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss for the bias, weights and factors."""
        error = (self.probabilities(x) - labels) / x.texts
        entry_grad = error[x.row] * x.value
        factor_grad = np.zeros_like(self.factors)
        for i, factor in enumerate(self.factors):
            weighted = factor[x.term] * x.value
            other_terms_sum = x.row_sums(weighted)[x.row] - weighted
            factor_grad[i] = np.bincount(
                x.term, entry_grad * other_terms_sum, len(self.terms)
            )
        return [
            error.sum(keepdims=True),
            np.bincount(x.term, entry_grad, len(self.terms)),
            factor_grad,
        ]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Fit a model on the ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks as 0 or 1.

    Other labels and null ids are ignored, and rows are deduplicated by text and label. With no
    labelled texts, the model scores every text 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", col("toxic").try_cast("int").alias("toxic"))
        .where(col("toxic").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id", "toxic")
        .limit(config.max_rows)
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
    terms = make_chunked_udf(docs.sparkSession, hashed_terms, "array<int>")(
        make_valid_utf8("text")
    )
    with ScratchTables(docs.sparkSession) as scratch:
        sample = bounded_sample(
            scratch.keep(labelled), config.max_rows, config.max_bytes
        )
        table = (
            sample.select("draw", "toxic", terms.alias("terms"))
            .toArrow()
            .sort_by("draw")
        )
    return _fit(
        *flatten_list_array(table["terms"].combine_chunks()),
        table["toxic"].to_numpy(),
        config,
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``predicted`` (0, 1).

    Rows are scored independently without a shuffle, so duplicate rows, null ids and empty input
    need no special handling. A text that is null, empty or has no known terms is scored from the
    bias alone, and a score of exactly 0.5 predicts 1. Existing ``score`` and ``predicted`` columns
    are overwritten; other columns pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        features = broadcast_model.value.features(
            *flatten_list_array(hashed_terms(texts))
        )
        return pa.array(broadcast_model.value.probabilities(features))

    score = make_chunked_udf(docs.sparkSession, score_batch, "double")(
        make_valid_utf8("text")
    )
    scored = docs.withColumn("score", score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def hashed_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct term hashes of each text."""
    words = WordBatch(pc.utf8_lower(texts), ALPHANUMERIC)
    row_bits = list_parent_indices(words.counts).astype(np.uint64) << 32
    hash_arrays = words.hashes(), *(
        ~words.hashes(max_bytes=length) for length in _STEM_BYTES
    )
    packed = np.sort(
        np.concatenate([row_bits | hashes >> 32 for hashes in hash_arrays])
    )
    packed = packed[run_starts(packed)].view(np.int64)
    return to_list_array(
        packed.astype(np.int32), np.bincount(packed >> 32, minlength=len(texts))
    )


def _select_terms(
    terms: np.ndarray, counts: np.ndarray, labels: np.ndarray, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms and their strengths, ranked by strength, then document frequency.

    Strength is a lower confidence bound on the term's absolute log odds ratio.
    """
    vocab, doc_freq = np.unique(terms, return_counts=True)
    toxic_terms = terms[np.repeat(labels == 1, counts)]
    toxic_freq = np.bincount(np.searchsorted(vocab, toxic_terms), minlength=len(vocab))
    is_repeated = doc_freq > 1
    vocab = vocab[is_repeated]
    toxic_freq = toxic_freq[is_repeated]
    doc_freq = doc_freq[is_repeated]
    clean_freq = doc_freq - toxic_freq
    num_toxic = np.sum(labels == 1)
    num_clean = np.sum(labels == 0)
    contingency = 0.5 + np.array(
        [toxic_freq, num_clean - clean_freq, clean_freq, num_toxic - toxic_freq]
    )
    log_ratio = np.log(
        contingency[0] * contingency[1] / (contingency[2] * contingency[3])
    )
    strength = (
        np.abs(log_ratio) - _CONFIDENCE_Z * np.sqrt((1 / contingency).sum(axis=0))
    ).clip(0)
    top_idx = np.lexsort((-doc_freq, -strength))[:max_terms]
    return vocab[top_idx], strength[top_idx]


def _fit(
    terms: np.ndarray, counts: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> FactorizationMachine:
    rng = np.random.default_rng(config.seed)
    vocab, strength = _select_terms(terms, counts, labels, config.max_terms)
    model = FactorizationMachine(
        vocab,
        strength,
        bias=np.log([(np.sum(labels == 1) + 1) / (np.sum(labels == 0) + 1)]),
        weights=np.zeros(len(vocab)),
        factors=rng.normal(0, 0.05, (config.factors, len(vocab))),
    )
    if not len(labels):
        return model
    optimizer = Adam([model.bias, model.weights, model.factors], epsilon=1e-3)
    offsets = list_offsets(counts)
    for step in range(config.steps):
        batch = rng.choice(
            len(labels), min(config.batch_rows, len(labels)), replace=False
        )
        features = model.features(
            terms[ranges(offsets[batch], counts[batch])], counts[batch]
        )
        keep_mask = rng.random(len(features.term)) >= config.dropout
        bias_grad, weight_grad, factor_grad = model.gradients(
            features.only(keep_mask), labels[batch]
        )
        weight_grad = weight_grad + config.weight_penalty / len(labels) * model.weights
        factor_grad += config.factor_penalty / len(labels) * model.factors
        learning_rate = config.learning_rate * min(1, 2 - 2 * step / config.steps)
        optimizer.step([bias_grad, weight_grad, factor_grad], learning_rate)
    return model
