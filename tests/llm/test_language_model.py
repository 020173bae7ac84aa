import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from feedbackmart.llm import gru
from feedbackmart.llm.gru import END, GRUNetwork, Trainer
from feedbackmart.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from feedbackmart.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    NON_WHITESPACE_PATTERN,
    collect_by_id,
    documents,
    generate_text,
    words_of,
)

FAST_TRAINING_CONFIG = TrainingConfig(
    classes=17, class_size=16, start_tokens=300_000, common_tokens=300
)


@pytest.fixture
def network():
    """Return a GRU with a 12-symbol vocabulary and random double-precision weights."""
    rng = np.random.default_rng(0)
    shapes = [param.shape for param in GRUNetwork.initial(np.ones((3, 4)), 5, 0).arrays]
    return GRUNetwork(*(rng.normal(0, 0.7, shape) for shape in shapes))


def reference_log_likelihood(network, symbols):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(network.width), 0.0
    for previous, symbol in zip([END, *symbols], symbols):
        input_proj = np.split(network.from_input @ network.embeddings[previous], 3)
        hidden_proj = np.split(network.from_state @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[n] - hidden_proj[n])) for n in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, network.to_member.shape[1])
        total += log_softmax(network.to_class @ [*state, 1])[class_id]
        total += log_softmax(network.to_member[class_id] @ [*state, 1])[member_id]
    return total


def test_hidden_state_is_preserved_across_scoring_windows(network, monkeypatch):
    monkeypatch.setattr(gru, "_SCORING_WINDOW", 7)
    rng = np.random.default_rng(1)
    texts = [[*rng.integers(1, 12, length), END] for length in (3, 0, 200, 17, 17, 1)]
    scores = network.log_likelihoods(
        np.concatenate(texts), np.array([len(text) for text in texts])
    )
    expected = [reference_log_likelihood(network, text) for text in texts]
    assert scores == pytest.approx(expected, rel=1e-5)


def test_gradients_match_finite_differences(network):
    texts = [[3, 7, END], [11, END], [5, 5, 2, 9, END]]
    stream = np.concatenate(texts)
    inputs, targets = (
        symbols.reshape(2, 5).T for symbols in (np.roll(stream, 1), stream)
    )
    gradients, _ = network.gradients(inputs, targets, np.ones((network.width, 2)))

    def compute_loss():
        return -sum(reference_log_likelihood(network, text) for text in texts) / len(
            stream
        )

    for param, gradient in zip(network.arrays, gradients):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-8
            assert (compute_loss() - base_loss) / 1e-8 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_training_learns_long_range_dependency():
    rng = np.random.default_rng(0)
    stream = np.concatenate(
        [[first, 3, 3, 3, 3, first, END] for first in rng.integers(1, 3, 4000)]
    )
    trainer = Trainer(GRUNetwork.initial(np.ones((2, 2)), 8, 0), lanes=8, window=16)
    trainer.train(stream, 0.03, 0.003)
    texts = np.array([1, 3, 3, 3, 3, 1, END, 1, 3, 3, 3, 3, 2, END])
    match_prob, mismatch_prob = np.exp(
        trainer.network.log_likelihoods(texts, np.array([7, 7]))
    )
    assert match_prob > 0.4 and mismatch_prob < 0.02


@pytest.fixture(scope="module")
def training_texts():
    return [
        generate_text(n, 40, ["en", "de", "fr"][n % 3]) for n in range(300)
    ] + EDGE_CASE_TEXTS * 2


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return fit_language_model(
        documents(spark, training_texts).withColumn("count", lit(0)),
        FAST_TRAINING_CONFIG,
    )


def test_counts_cover_common_rare_and_unseen_tokens_in_edge_case_rows(
    spark, model, training_texts
):
    counts = Counter(
        token
        for text in training_texts
        for token in [*words_of(text, NON_WHITESPACE_PATTERN), None]
    )
    assert (model.train_tokens, model.size) == (counts.total(), len(counts))
    assert model.size > FAST_TRAINING_CONFIG.common_tokens

    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "never Seen", generate_text(0, 40).upper()])
    )
    texts[None] = generate_text(1, 30_000)
    rows = [*texts.items(), (None, texts[None])]
    conflicting_columns = {
        name: lit("old") for name in ("score", "scores", "row_no", "token")
    }
    scored = score_documents(
        documents(spark, rows).withColumns(conflicting_columns), model
    ).collect()
    assert len(scored) == len(rows)
    for row in scored:
        token_counts = [
            counts[token]
            for token in [*words_of(texts[row.doc_id], NON_WHITESPACE_PATTERN), None]
        ]
        unigram_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert (
            row.base_score == pytest.approx(unigram_score, rel=1e-9)
            and -math.inf < row.score < 0
        )


def test_token_probabilities_sum_to_one_per_symbol(model):
    symbols = model.symbols
    shared_token_count = model.train_tokens - symbols.counts[: symbols.own].sum()
    assert (symbols.parts - 1).sum() == shared_token_count + model.size - symbols.own
    assert symbols.totals.min() >= 0 and set(symbols.parts[: symbols.own]) == {1}


def test_word_order_affects_model_score_but_not_unigram_baseline(spark, model):
    english, german = (
        generate_text("new", 100, language).split() for language in ("en", "de")
    )
    alternating = [word for pair in zip(english, german) for word in pair]
    docs = documents(spark, [" ".join(english + german), " ".join(alternating)])
    scored = collect_by_id(score_documents(docs, model))
    assert scored[0].base_score == pytest.approx(scored[1].base_score)
    assert scored[0].score > scored[0].base_score > scored[1].score


def test_model_trained_on_empty_input_can_score(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df, FAST_TRAINING_CONFIG)
    (row,) = score_documents(documents(spark, ["a b"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(17 * 16))
    assert score_documents(empty_df, model).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).where("held_out").toPandas()
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.15
