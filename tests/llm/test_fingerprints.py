import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, lit

from feedbackmart.llm.arrays import GOLDEN_RATIO_64
from feedbackmart.llm.fingerprints import (
    Syncmers,
    compare_texts,
    with_anchors,
    with_shared_passages,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def closed_syncmers(text, k, s):
    data = (text or "").encode()
    smers = [int.from_bytes(data[n : n + s], "little") for n in range(len(data))]
    ranks = [smer * int(GOLDEN_RATIO_64) % 2**64 >> 32 for smer in smers]
    windows = [ranks[start : start + k - s + 1] for start in range(len(data) - k + 1)]
    return [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


def fingerprints(*texts):
    return Syncmers().fingerprints(pa.array(texts, pa.string()))


@pytest.mark.parametrize("k, s", [(24, 6), (9, 8), (5, 1)])
def test_anchors_match_closed_syncmers(k, s):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, n, "de") for n in range(40))]
    for text, actual in zip(texts, Syncmers(k, s).fingerprints(pa.array(texts))):
        assert actual.positions.tolist() == (
            closed_syncmers(text, k, s) or [0] * bool(text)
        )
        assert all(
            b - a <= k - s for a, b in zip(actual.positions, actual.positions[1:])
        )


def test_passage_anchors_are_context_independent():
    passage = generate_text(1, 60)
    standalone, embedded = fingerprints(
        passage, f"{generate_text(2, 33, 'fr')}{passage}{generate_text(3, 9)}"
    )
    assert set(standalone.hashes) < set(embedded.hashes)


def test_similarity_reflects_overlap_and_word_order():
    first, second, third = (generate_text(n, 400) for n in range(3))
    words = first.split()
    random.Random(0).shuffle(words)
    original, half_overlap, swapped, unrelated = fingerprints(
        first + second, first + third, second + first, third
    )
    assert (
        original.likeness(half_overlap)
        == half_overlap.likeness(original)
        == pytest.approx(0.5, abs=0.05)
    )
    assert 0.98 < original.likeness(swapped) < 1
    assert original.likeness(unrelated) == 0
    assert original.likeness(*fingerprints(" ".join(words))) < 0.01


def test_repeated_anchors_are_matched_one_to_one():
    short, long = fingerprints("ab" * 100_000, "ab" * 300_000)
    assert short.likeness(long) == pytest.approx(0.5, abs=0.01)


def test_edge_case_texts_match_only_themselves(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, generate_text(0, 200_000))] * 2]
    comparison_columns = {"same": coalesce("text", lit("")), "other": lit("else")}
    docs = documents(spark, rows).withColumns(
        {**comparison_columns, "fingerprint": lit(0)}
    )
    results = compare_texts(docs, list(comparison_columns)).collect()
    assert len(results) == len(rows)
    assert {(row.near_same, row.near_other) for row in results} == {(1, 0)}
    assert all(
        row.fingerprint == row.same_fingerprint != row.other_fingerprint
        for row in results
    )
    assert len({row.fingerprint for row in results}) == len(
        {text or "" for _, text in rows}
    )


def test_locates_shared_passage_in_both_texts(spark):
    passage = generate_text(1, 80)
    text = f"{generate_text(2, 50)} {passage}"
    other = f"{generate_text(3, 10, 'fr')} {passage} {generate_text(4, 10)}"
    docs = documents(spark, [text, None]).withColumn("other", lit(other))
    results = collect_by_id(with_shared_passages(with_anchors(docs), "other"))
    ((start, other_start, length),) = results[0].passages
    assert text.encode()[start:][:length] == other.encode()[other_start:][:length]
    assert length > 0.9 * len(passage)
    assert [anchor.position for anchor in results[0].anchors] == closed_syncmers(
        text, 24, 6
    )
    assert results[1].passages == results[1].anchors == []


def test_empty_input_returns_empty_result(spark):
    assert compare_texts(with_anchors(documents(spark, [])), ["source"]).collect() == []
