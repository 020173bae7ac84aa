"""Document scoring with a recurrent language model trained on the corpus.

Texts are split on whitespace, ASCII-lowercased and terminated with an end-of-document token.
Tokens are identified by 64-bit hashes. The most frequent tokens get dedicated symbols in the
``gru`` network. All others are bucketed into shared symbols by their trailing bytes, and each
shared symbol's probability is split by token count, with one pseudocount reserved for unseen
tokens. This keeps the network small while covering the full vocabulary, which is stored in a
table that grows with the corpus.

Training warm-starts on a bounded sample. Each partition then continues training on all of its
documents, and the resulting weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from feedbackmart.llm.arrays import (
    list_offsets,
    flatten_list_array,
    to_list_array,
    to_struct,
)
from feedbackmart.llm.gru import END, GRUNetwork, Trainer
from feedbackmart.llm.tables import bounded_sample, stored
from feedbackmart.llm.tasks import (
    iter_chunks,
    make_batch_udf,
    make_chunked_udf,
    map_arrow_partitions,
)
from feedbackmart.llm.words import SPACE_SEPARATED, WordBatch

_END_TOKEN = 0
# Rare tokens are bucketed into shared symbols by a hash of their suffix bytes.
_ENDINGS, _ENDING_BYTES = 256, 2
# Number of tokens a task buffers before emitting partial counts.
_COUNT_BATCH_SIZE = 2_000_000
# Weights are averaged in fixed point at this scale so summation order cannot affect the result.
_WEIGHT_UNIT = 2.0**-20


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    The network has ``classes * class_size`` symbols and hidden size ``width``. Backpropagation is
    truncated to ``window`` tokens. The warm start trains for ``start_tokens`` tokens on a sample
    capped at ``start_rows`` documents and ``start_bytes`` total bytes. Counts for up to
    ``common_tokens`` tokens are broadcast and the rest are joined; this does not affect scores.
    """

    width: int = 16
    classes: int = 32
    class_size: int = 32
    window: int = 16
    start_rows: int = 4000
    start_bytes: int = 8_000_000
    start_tokens: int = 1_200_000
    start_rate: float = 0.02
    rate: float = 0.002
    common_tokens: int = 1 << 18
    seed: int = 0

    def __post_init__(self):
        if not _ENDINGS < self.classes * self.class_size <= 1 << 15:
            raise ValueError(
                f"the network needs more than {_ENDINGS} and at most 32768 symbols"
            )


@dataclass(frozen=True)
class SymbolTable:
    """Token-to-symbol mapping for the bounded vocabulary subset broadcast to every task.

    ``tokens`` and ``counts`` list the end token, then frequent tokens by descending count. The
    first ``own`` entries have dedicated symbols. ``totals`` holds the training token count per
    symbol, and ``parts`` holds the denominators used to split shared symbols' probabilities.
    """

    tokens: np.ndarray
    counts: np.ndarray
    own: int
    totals: np.ndarray
    parts: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return token hashes, indices in ``tokens`` (or -1), symbol IDs and tokens per text."""
        tokens, suffix_ids, lengths = _tokenize(texts)
        indices = self._index.get_indexer(tokens)
        shared_ids = len(self.totals) - _ENDINGS + suffix_ids
        symbol_ids = np.where(
            (indices >= 0) & (indices < self.own), indices, shared_ids
        ).astype(np.int16)
        return tokens, indices, symbol_ids, lengths


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``vocabulary`` has ``size`` per-token counts summing to ``train_tokens``."""

    network: GRUNetwork
    symbols: SymbolTable
    vocabulary: DataFrame
    train_tokens: int
    size: int


def fit_language_model(
    docs_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Build the vocabulary and train on every token in ``text``, including duplicate rows.

    Null or empty texts contribute only an end token, and other columns are ignored. Frequency
    ties are broken by token hash. Empty input gives a uniform distribution over symbols.
    """
    texts_df = docs_df.select("text")
    vocab_df = stored(_count_tokens(texts_df), "vocabulary")
    symbols, vocab_size = _build_symbol_table(vocab_df, config)
    counts_by_class = symbols.totals.reshape(config.classes, config.class_size)
    network = GRUNetwork.initial(counts_by_class, config.width, config.seed)
    network = _warm_start(network, symbols, texts_df, config)
    network = _train_distributed(network, symbols, texts_df, config)
    return LanguageModel(
        network, symbols, vocab_df, int(symbols.totals.sum()), vocab_size
    )


def score_documents(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each input row, including duplicates, and return only the following columns.

    - ``doc_id``, ``n_tokens`` and ``n_known`` (the number of tokens seen in training);
    - ``base_score``: log10 probability under a unigram model with add-one smoothing;
    - ``score``: log10 probability under the model, carrying hidden state across the full text.

    Null or empty texts contain only the end token. Null IDs are preserved, and empty input
    produces empty output. Texts are not shuffled, only their rare tokens.
    """
    spark = docs_df.sparkSession
    model_bc = spark.sparkContext.broadcast((model.network, model.symbols))

    def document_scores(texts: pa.Array) -> pa.Array:
        return _score_batch(texts, *model_bc.value)

    schema = "n_tokens bigint, n_known bigint, log_counts double, rare array<bigint>, score double"
    partial_scores_df = stored(
        docs_df.select(
            "doc_id",
            make_batch_udf(spark, document_scores, schema)("text").alias("scores"),
        ).select(monotonically_increasing_id().alias("row_no"), "doc_id", "scores.*"),
        "document-scores",
    )
    # Sum as decimals so the result does not depend on row order.
    log_count = log10(col("count") + 1).cast("decimal(14,12)").alias("log_count")
    rare_stats_df = (
        partial_scores_df.select("row_no", explode("rare").alias("token"))
        .join(model.vocabulary.select("token", log_count), "token")
        .groupBy("row_no")
        .agg(
            count("*").alias("n_rare"),
            F.sum("log_count").cast("double").alias("log_rare"),
        )
    )
    log_rare = zeroifnull("log_rare")
    log_normalizer = col("n_tokens") * log10(lit(model.train_tokens + model.size + 1))
    return partial_scores_df.join(rare_stats_df, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        (col("log_counts") + log_rare - log_normalizer).alias("base_score"),
        (col("score") + log_rare).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened token hashes, their suffix bucket IDs and the token count per text."""
    words = WordBatch(texts, SPACE_SEPARATED)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    suffix_ids = (words.ending_hashes(_ENDING_BYTES) & _ENDINGS - 1).astype(np.int16)
    return tokens, np.insert(suffix_ids, words.bounds[1:], 0), words.counts + 1


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    def aggregate_buffer(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        tokens, suffix_ids, _ = map(np.concatenate, zip(*buffer))
        codes, uniques = pd.factorize(tokens)
        suffix_by_code = np.empty(len(uniques), suffix_ids.dtype)
        suffix_by_code[codes] = suffix_ids
        return pa.record_batch(
            {"token": uniques, "ending": suffix_by_code, "count": np.bincount(codes)}
        )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_tokens = [], 0
        for chunk in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_chunks(batch["text"])
        ):
            buffer.append(_tokenize(chunk))
            buffered_tokens += len(buffer[-1][0])
            if buffered_tokens >= _COUNT_BATCH_SIZE:
                yield aggregate_buffer(buffer)
                buffer, buffered_tokens = [], 0
        if buffer:
            yield aggregate_buffer(buffer)

    partial_counts_df = map_arrow_partitions(
        texts_df, count_tokens, "token bigint, ending smallint, count bigint"
    )
    agg_exprs = F.min("ending").alias("ending"), F.sum("count").alias("count")
    return partial_counts_df.groupBy("token").agg(*agg_exprs)


def _build_symbol_table(
    vocab_df: DataFrame, config: TrainingConfig
) -> tuple[SymbolTable, int]:
    """Return the symbol table and the vocabulary size."""
    num_symbols = config.classes * config.class_size
    words_df = vocab_df.where(col("token") != _END_TOKEN)
    top_words = _most_frequent_words(words_df, max(config.common_tokens, num_symbols))
    tokens, suffix_ids, counts = (
        top_words[name].to_numpy() for name in ("token", "ending", "count")
    )
    num_dedicated = min(len(tokens), num_symbols - _ENDINGS - 1)

    totals = np.zeros(num_symbols, np.int64)
    denominators = np.ones(num_symbols, np.int64)
    shared_id = num_symbols - _ENDINGS + col("ending").cast("int")
    symbol = when(col("token") == _END_TOKEN, END).otherwise(shared_id)
    symbol_stats = vocab_df.groupBy(symbol).agg(F.sum("count"), count("*")).collect()
    for symbol_id, total, num_distinct in symbol_stats:
        totals[symbol_id] = total
        denominators[symbol_id] += (total + num_distinct) * (symbol_id != END)
    overcounted_ids = (
        num_symbols - _ENDINGS + suffix_ids[:num_dedicated].astype(np.intp)
    )
    np.subtract.at(totals, overcounted_ids, counts[:num_dedicated])
    np.subtract.at(denominators, overcounted_ids, counts[:num_dedicated] + 1)
    totals[1 : num_dedicated + 1] = counts[:num_dedicated]

    tokens_and_counts = np.insert(tokens, END, _END_TOKEN), np.insert(
        counts, END, totals[END]
    )
    return SymbolTable(
        *tokens_and_counts, num_dedicated + 1, totals, denominators
    ), sum(row[2] for row in symbol_stats)


def _most_frequent_words(words_df: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words by count, pruning rare words with a histogram first."""
    count_bin = floor(4 * log2("count"))
    histogram_df = words_df.groupBy(count_bin).agg(
        F.min("count").alias("least"), count("*").alias("words")
    )
    min_count = num_candidates = 0
    for row in sorted(histogram_df.collect(), reverse=True):
        if num_candidates < limit:
            min_count = row.least
            num_candidates = num_candidates + row.words
    candidates_df = words_df.where(col("count") >= min_count)
    return candidates_df.orderBy(desc("count"), "token").limit(limit).toArrow()


def _warm_start(
    network: GRUNetwork,
    symbols: SymbolTable,
    texts_df: DataFrame,
    config: TrainingConfig,
) -> GRUNetwork:
    """Pretrain on a sample to limit divergence between the per-partition models."""
    symbols_bc = texts_df.sparkSession.sparkContext.broadcast(symbols)

    def encode(texts: pa.Array) -> pa.Array:
        return to_list_array(*symbols_bc.value.encode(texts)[2:])

    sample_df = bounded_sample(texts_df, config.start_rows, config.start_bytes)
    encoded = make_chunked_udf(texts_df.sparkSession, encode, "array<smallint>")(
        "text"
    ).alias("symbols")
    table = sample_df.select("draw", encoded).toArrow().sort_by("draw")
    symbol_ids = flatten_list_array(table["symbols"].combine_chunks())[0]
    trainer = Trainer(network, lanes=128, window=config.window)
    num_epochs = min(config.start_tokens // max(len(symbol_ids), 1) + 1, 30)
    for lr_range in pairwise(
        np.linspace(config.start_rate, config.rate, num_epochs + 1).tolist()
    ):
        trainer.train(symbol_ids, *lr_range)
    return trainer.network


def _train_distributed(
    network: GRUNetwork,
    symbols: SymbolTable,
    texts_df: DataFrame,
    config: TrainingConfig,
) -> GRUNetwork:
    """Train for one epoch per partition and average the models, weighted by token count."""
    model_bc = texts_df.sparkSession.sparkContext.broadcast((network, symbols))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_network, encoder = model_bc.value
        trainer = Trainer(initial_network, lanes=256, window=config.window)
        num_tokens = 0
        for batch in batches:
            texts = batch["text"]
            symbol_ids = np.concatenate(
                [encoder.encode(texts[rows])[2] for rows in iter_chunks(texts)]
            )
            trainer.train(symbol_ids, config.rate, config.rate)
            num_tokens += len(symbol_ids)
        if num_tokens:
            quantized = np.rint(trainer.network.flat() / _WEIGHT_UNIT).astype(np.int64)
            indices = np.arange(len(quantized))
            token_counts = np.full_like(indices, num_tokens)
            yield pa.record_batch(
                {"index": indices, "units": quantized, "tokens": token_counts}
            )

    weighted_mean = F.sum(col("units").cast("decimal(12,0)") * col("tokens")) / F.sum(
        "tokens"
    )
    averages = (
        map_arrow_partitions(
            texts_df, train, "index bigint, units bigint, tokens bigint"
        )
        .groupBy("index")
        .agg(weighted_mean.cast("double").alias("units"))
        .toArrow()
        .sort_by("index")
    )
    weights = averages["units"].to_numpy() * _WEIGHT_UNIT
    return network.with_weights(weights) if len(weights) else network


def _score_batch(
    texts: pa.Array, network: GRUNetwork, symbols: SymbolTable
) -> pa.StructArray:
    """Compute partial scores per text. Counts for ``rare`` tokens are joined in later."""
    log_counts = np.append(np.log10(symbols.counts + 1), 0)
    log_denominators = np.log10(symbols.parts)
    encoded_chunks, results = [], []
    for rows in iter_chunks(texts):
        tokens, indices, symbol_ids, lengths = symbols.encode(texts[rows])
        log_count = log_counts[indices]
        log_emission = (
            np.where(indices < symbols.own, 0, log_count) - log_denominators[symbol_ids]
        )
        num_known, log_count_sums, emission_scores, num_rare = (
            np.add.reduceat(values, list_offsets(lengths)[:-1])
            for values in (log_count > 0, log_count, log_emission, indices < 0)
        )
        encoded_chunks.append(symbol_ids)
        results.append(
            (
                lengths,
                num_known,
                log_count_sums,
                emission_scores,
                num_rare,
                tokens[indices < 0],
            )
        )
    lengths, num_known, log_count_sums, emission_scores, num_rare, rare_tokens = map(
        np.concatenate, zip(*results)
    )
    network_scores = network.log_likelihoods(
        np.concatenate(encoded_chunks), lengths
    ) / np.log(10)
    return to_struct(
        n_tokens=lengths,
        n_known=num_known,
        log_counts=log_count_sums,
        rare=to_list_array(rare_tokens, num_rare),
        score=network_scores + emission_scores,
    )
