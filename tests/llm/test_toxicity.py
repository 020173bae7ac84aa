"""Tests for toxicity classification. The insults and their target groups are made-up words."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from feedbackmart.llm.queries import toxicity_scores
from feedbackmart.llm.toxicity import (
    FactorizationMachine,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import values


def labels(spark, label_rows):
    return spark.createDataFrame(list(label_rows), "doc_id long, toxic int")


def test_learns_term_interaction_that_linear_model_cannot(spark):
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(500)]
    texts = [
        f"{['vrolk', 'skibb'][insult]} {generate_text(n, 4)} {['marnites', 'quellans'][group]}"
        for n, (insult, group) in enumerate(pairs)
    ]
    y_true = [int(insult == group) for insult, group in pairs]
    docs = documents(spark, texts)
    train_labels = labels(spark, enumerate(y_true[:400]))

    def compute_held_out_accuracy(factors):
        scored = collect_by_id(
            score_toxicity(
                docs, fit_toxicity(docs, train_labels, TrainingConfig(factors=factors))
            )
        )
        return np.mean([scored[n].predicted == y_true[n] for n in range(400, 500)])

    assert compute_held_out_accuracy(factors=4) >= 0.95
    assert compute_held_out_accuracy(factors=0) <= 0.75


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [1, 6, (2, 6)]
    model = FactorizationMachine(
        np.arange(6), rng.random(6), *(rng.normal(size=s) for s in shapes)
    )
    x = model.features(np.array([0, 1, 2, 9, 2, 3, 5]), np.array([4, 0, 3]))
    y_true = np.array([1, 0, 0])

    def compute_loss():
        return -np.log(np.abs(1 - y_true - model.probabilities(x))).mean()

    params = model.bias, model.weights, model.factors
    for param, gradient in zip(params, model.gradients(x, y_true)):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark):
    texts = [generate_text(n, 30) + " Vrolk!" * (n % 4 == 0) for n in range(200)]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)] * 2
    label_rows += [(None, 1), (1, None), (2, 7), (999, 1)]
    model = fit_toxicity(
        documents(spark, [*texts, None]), labels(spark, label_rows + [(200, 0)])
    )

    long_text = generate_text("long", 100_000)
    rows = [(-1, long_text), (-2, f"{long_text} VROLKS"), *[(None, "vrolk")] * 2]
    rows += enumerate(EDGE_CASE_TEXTS)
    conflicting_df = documents(spark, rows).withColumns(
        {"score": lit("old"), "terms": lit(1)}
    )
    scored_df = score_toxicity(conflicting_df, model)
    assert scored_df.columns == [*conflicting_df.columns, "predicted"]
    expected = [
        (None, 1),
        (None, 1),
        (-2, 1),
        (-1, 0),
        *((n, 0) for n in range(len(EDGE_CASE_TEXTS))),
    ]
    assert values(scored_df, "doc_id", "predicted") == expected
    results = collect_by_id(scored_df)
    assert 0 < results[0].score == results[1].score < 0.5


def test_model_trained_without_labels_scores_one_half(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(empty_df, labels(spark, []))
    scored_df = score_toxicity(documents(spark, ["any"]), model)
    assert values(scored_df, "score", "predicted") == [(0.5, 1)]
    assert score_toxicity(empty_df, model).collect() == []


def test_held_out_accuracy_and_recall_meet_thresholds(spark, sample_dir):
    """Use the larger sample, which holds out about a hundred toxic documents rather than six."""
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scored = collect_by_id(toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scored.items()
    )
    label_rows = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    rows = [
        (scored[label_row["doc_id"]], label_row["toxic"]) for label_row in label_rows
    ]
    held_out = [(row.predicted, y_true) for row, y_true in rows if row.held_out]
    assert np.mean([y_pred == y_true for y_pred, y_true in held_out]) >= 0.98
    assert np.mean([y_pred for y_pred, y_true in held_out if y_true]) >= 0.9
