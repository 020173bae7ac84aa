import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from feedbackmart.plans.sentiment import (
    PREDICTIONS,
    SCORED_REVIEWS,
    load_current_model,
    publish_model,
    train_and_score,
)
from feedbackmart.queries import model as queries
from feedbackmart.queries.text import TFIDF_WEIGHTS_SQL
from feedbackmart.schema import LEXICON, RAW_FEEDBACK, REVIEW_DIM, SENTIMENT_SCORES
from feedbackmart.sentiment.evaluation import classification_report, confusion_matrix
from feedbackmart.sentiment.lexicon import Lexicon
from feedbackmart.sentiment.model import INTERCEPT, LABELS
from feedbackmart.sentiment.training import cross_validate, is_held_out, train
from feedbackmart.sources.formats import CSV
from feedbackmart.sources.store import Store, TableFolder
from tests.support import frame, logged_events, read_rows, run_sql, values, write_tables


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return TableFolder(spark, sample_dir)


@pytest.fixture(scope="module")
def model(sample):
    return queries.train_warehouse_model(sample)


@pytest.fixture
def no_lexicon(spark):
    return Lexicon(frame(spark, LEXICON, []))


def make_reviews_df(spark, pairs):
    rows = [
        {"review_id": n, "review_text": t, "sentiment": s}
        for n, (t, s) in enumerate(pairs)
    ]
    return frame(spark, REVIEW_DIM, rows)


def test_split_holds_out_20_percent_of_each_subset_regardless_of_partitioning(
    spark, sample
):
    split = values(queries.review_train_test_split(spark, sample.root))
    midpoint = len(split) // 2
    by_label = [[row for row in split if row[1] == label] for label in LABELS]
    for subset in (split, split[:midpoint], split[midpoint:], *by_label):
        holdout_count = sum(not is_train for *_, is_train in subset)
        assert abs(holdout_count - 0.2 * len(subset)) <= 2 * math.sqrt(len(subset))
    shuffled = (
        sample[REVIEW_DIM]
        .repartition(7)
        .select("review_id", "sentiment", ~is_held_out())
    )
    assert values(shuffled) == split


def test_coefficients_minimise_penalised_log_loss(spark, sample_dir, tmp_path):
    reviews = read_rows(sample_dir, REVIEW_DIM)
    reviews = [
        r for r in reviews if r["review_text"] is not None and r["sentiment"] in LABELS
    ]
    # Terms that occur only once in a very long review make it hard for the optimiser to converge.
    long_text = "blah " * 5000 + " ".join(f"aa{n}" for n in range(500))
    reviews.append({"review_id": -1, "review_text": long_text, "sentiment": "neutral"})
    folder = write_tables(
        tmp_path, {REVIEW_DIM: reviews, LEXICON: read_rows(sample_dir, LEXICON)}
    )
    _, weights = run_sql(folder, TFIDF_WEIGHTS_SQL)
    weights += [(review["review_id"], INTERCEPT, 1, 0.1) for review in reviews]

    row_idx = {review["review_id"]: n for n, review in enumerate(reviews)}
    col_idx = {term: n for n, term in enumerate(sorted({w[1] for w in weights}))}
    rows, columns, x = map(
        np.array, zip(*((row_idx[k], col_idx[t], w) for k, t, _, w in weights))
    )
    y_true = np.array(
        [[review["sentiment"] == label for review in reviews] for label in LABELS]
    )
    is_penalised = np.array([term != INTERCEPT for term in col_idx])

    def objective_and_gradient(beta):
        margins = np.array([np.bincount(rows, x * b[columns]) for b in beta])
        p = np.exp(margins) / np.exp(margins).sum(axis=0)
        gradient = np.array(
            [np.bincount(columns, x * error[rows]) for error in p - y_true]
        )
        penalised = beta * is_penalised
        return -np.log(p[y_true]).sum() + (penalised**2).sum() / 2, gradient + penalised

    # Accelerated gradient descent. The intercept feature is scaled to 0.1 to improve conditioning.
    solution = lookahead = np.zeros((len(LABELS), len(col_idx)))
    for _ in range(400):
        updated = lookahead - objective_and_gradient(lookahead)[1] / 100
        solution, lookahead = updated, updated + 0.9 * (updated - solution)
    min_loss, gradient = objective_and_gradient(solution)
    assert np.abs(gradient).max() < 1e-3

    fitted = np.full_like(solution, np.nan)
    for label, term, coefficient in queries.sentiment_model_coefficients(
        spark, folder
    ).collect():
        fitted[LABELS.index(label), col_idx[term]] = coefficient
    fitted[:, col_idx[INTERCEPT]] /= 0.1
    assert min_loss <= objective_and_gradient(fitted)[0] <= min_loss * 1.0001


def test_holdout_accuracy_and_recall(spark, sample_dir):
    rows = queries.sentiment_holdout_evaluation(spark, sample_dir).collect()
    _, label_counts = run_sql(sample_dir, queries.TEXTS_PER_LABEL_SQL)
    correct_count = sum(row[f"predicted_{row.true_label}"] for row in rows)
    assert sorted(row.true_label for row in rows) == LABELS
    for row in rows:
        assert row.labelled_count == dict(label_counts)[row.true_label]
        assert row.support == sum(row[f"predicted_{label}"] for label in LABELS)
        assert row.accuracy == pytest.approx(
            correct_count / sum(r.support for r in rows)
        )
        assert row.accuracy >= 0.78 and row.recall_score >= 0.45


def test_holdout_reviews_are_excluded_from_training_but_scored_and_exported(
    spark, no_lexicon, store, tmp_path
):
    pairs = [(f"{LABELS[n % 3]} only{n}", LABELS[n % 3]) for n in range(90)]
    reviews = make_reviews_df(
        spark, [*pairs, (None, "positive"), ("POSITIVE unlabelled", "mixed")]
    )
    exports = Store(spark, str(tmp_path / "exports"), CSV)
    run = train_and_score(reviews, no_lexicon, store, exports)

    scored = {row.review_id: row for row in store.snapshot()[SCORED_REVIEWS].collect()}
    train_terms = {f"only{key}" for key, row in scored.items() if row.is_train}
    assert set(values(run.model.coefficients(), "term")) == {
        INTERCEPT,
        *LABELS,
        *train_terms,
    }
    assert (scored[90].is_train, scored[91].predicted_sentiment_numeric) == (False, 1)
    report = {row.row_label: row for row in run.classification_report.collect()}
    assert report["accuracy"][1:] == (1.0, 1.0, 1.0, 90 - len(train_terms))
    assert exports.snapshot()[PREDICTIONS].count() == 92


def test_training_examples_are_counted_without_a_separate_job(
    spark, no_lexicon, store, tmp_path
):
    pairs = [(f"{LABELS[n % 3]} word{n % 7}", LABELS[n % 3]) for n in range(30)]
    reviews = make_reviews_df(
        spark, [*pairs, (None, "positive"), ("", "neutral"), ("unlabelled", None)]
    )
    with logged_events(spark) as log:
        run = train_and_score(
            reviews, no_lexicon, store, Store(spark, f"{tmp_path}/exports")
        )
    assert not any(
        "partial_count(1)" in event.get("physicalPlanDescription", "") for event in log
    )
    reference_model = train(reviews.where(~is_held_out()), no_lexicon)
    weights, expected = (
        {row[:2]: row.coefficient for row in trained_model.coefficients().collect()}
        for trained_model in (run.model, reference_model)
    )
    assert weights == pytest.approx(expected, abs=1e-6)


def test_saved_model_scores_match_original_model(model, sample, store):
    with pytest.raises(FileNotFoundError):
        load_current_model(store)
    publish_model(model, store)
    feedback_df = sample[RAW_FEEDBACK].select("feedback_id", "sentiment", "review_text")
    rows = load_current_model(store).score(feedback_df, "feedback_id").collect()
    assert rows == model.score(feedback_df, "feedback_id").collect()
    for row in rows:
        probabilities = {label: row[f"p_{label}"] for label in LABELS}
        assert sum(probabilities.values()) == pytest.approx(1.0)
        assert probabilities[row.predicted_sentiment] == max(probabilities.values())
        assert (
            row.predicted_sentiment_numeric == SENTIMENT_SCORES[row.predicted_sentiment]
        )
    correct = [
        row.predicted_sentiment == row.sentiment
        for row in rows
        if row.sentiment in LABELS
    ]
    assert sum(correct) / len(correct) >= 0.78


def test_monitor_evaluates_only_unseen_feedback(spark, sample):
    _, expected = run_sql(sample.root, queries.UNSEEN_FEEDBACK_PER_MONTH_SQL)
    monthly_metrics = values(queries.sentiment_model_monitor(spark, sample.root))
    assert [row[:4] for row in monthly_metrics] == expected
    assert (
        min(accuracy for _, _, count, _, _, accuracy in monthly_metrics if count >= 200)
        >= 0.75
    )


def test_predicted_trend_approximates_source_label_distribution(spark, sample):
    _, label_counts = run_sql(sample.root, queries.FACTS_PER_DELIVERED_LABEL_SQL)
    trend = queries.predicted_sentiment_trend(spark, sample.root).toPandas()
    total = sum(count for _, count in label_counts)
    predicted = {label: trend[f"predicted_{label}"].sum() for label in LABELS}
    assert trend.feedback_count.sum() == sum(predicted.values()) == total
    assert predicted == pytest.approx(
        {k: dict(label_counts)[k] for k in LABELS}, abs=0.08 * total
    )
    expected_net = (
        trend.predicted_positive - trend.predicted_negative
    ) / trend.feedback_count
    assert list(trend.net_sentiment) == pytest.approx(list(expected_net))


def test_tuning_selects_most_accurate_regularisation_strength(spark, sample_dir):
    results = queries.sentiment_model_tuning(spark, sample_dir).collect()
    (best,) = [row for row in results if row.is_best]
    assert [row.c_value for row in results] == [0.1, 1.0, 10.0]
    assert best.correct_count == max(row.correct_count for row in results)
    assert best.accuracy == best.correct_count / best.review_count >= 0.78


def test_tuning_predicts_each_review_once_and_breaks_ties_by_smallest_c(
    spark, no_lexicon
):
    reviews = make_reviews_df(
        spark, [(LABELS[n % 3], LABELS[n % 3]) for n in range(60)]
    )
    results = cross_validate(reviews, no_lexicon, candidates=(20, 5))
    assert results.orderBy("c_value").collect() == [
        (5, 60, 60, 1, True),
        (20, 60, 60, 1, False),
    ]


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([("good", "positive"), ("bad", "negative")] * 3, "positive"),
        ([("good", "neutral"), ("bad", "negative")] * 3, "neutral"),
        ([("good", "neutral")], "neutral"),
        ([("!", "positive"), ("", "positive"), ("?", "negative")], "positive"),
        ([], "negative"),
    ],
)
def test_training_handles_missing_classes_and_empty_vocabulary(
    spark, no_lexicon, pairs, expected
):
    model = train(make_reviews_df(spark, pairs), no_lexicon)
    row = model.score(make_reviews_df(spark, [("Good", None)]), "review_id").first()
    assert row.predicted_sentiment == expected and model.trained == bool(pairs)
    assert row.p_negative + row.p_neutral + row.p_positive == pytest.approx(1.0)


def test_untrained_model_does_not_replace_trained_model(
    spark, no_lexicon, store, tmp_path
):
    def run_sentiment_stage(pairs):
        exports = Store(spark, f"{tmp_path}/exports")
        train_and_score(make_reviews_df(spark, pairs), no_lexicon, store, exports)
        labels = values(store.snapshot()[SCORED_REVIEWS], "predicted_sentiment")
        return load_current_model(store).trained, labels

    assert not run_sentiment_stage([("good", None)])[0]
    publish_model(
        train(make_reviews_df(spark, [("good", "positive")]), no_lexicon), store
    )
    assert run_sentiment_stage([("good", None)]) == (True, ["positive"])


def test_metrics_are_zero_for_label_with_no_predictions(spark):
    pairs = [("positive", "positive")] * 3 + [
        ("negative", "positive"),
        ("mixed", "positive"),
    ]
    predictions = spark.createDataFrame(
        pairs, "sentiment string, predicted_sentiment string"
    )
    report = classification_report(confusion_matrix(predictions))
    assert {row[0]: row[1:] for row in report.collect()} == {
        "negative": (0, 0, 0, 1),
        "neutral": (0, 0, 0, 0),
        "positive": pytest.approx((3 / 4, 1, 6 / 7, 3)),
        "accuracy": (3 / 4, 3 / 4, 3 / 4, 4),
        "macro avg": pytest.approx((1 / 4, 1 / 3, 2 / 7, 4)),
        "weighted avg": pytest.approx((9 / 16, 3 / 4, 9 / 14, 4)),
    }


def test_all_edge_case_reviews_are_scored(spark, awkward_dir):
    tables = TableFolder(spark, awkward_dir)
    scored = queries.sentiment_train_and_score(spark, awkward_dir)
    assert values(scored, *REVIEW_DIM.columns) == values(tables[REVIEW_DIM])
    assert set(values(scored, "predicted_sentiment")) <= set(LABELS)

    test_count = (
        scored.where(~col("is_train") & col("sentiment").isin(LABELS)).dropna().count()
    )
    report = queries.sentiment_classification_report(spark, awkward_dir)
    assert report.collect()[-1].support == test_count

    feedback_with_text = tables[RAW_FEEDBACK].where("review_text IS NOT NULL")
    predictions = queries.score_with_saved_model(spark, awkward_dir)
    assert values(predictions, "feedback_id") == values(
        feedback_with_text, "feedback_id"
    )
