"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from feedbackmart.llm.arrays import ranges
from feedbackmart.llm.decontamination import (
    BenchmarkMatcher,
    WuManber,
    find_contamination,
)
from feedbackmart.llm.words import WordBatch
from tests.llm.support import (
    ALPHANUMERIC_PATTERN,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    words_of,
)
from tests.support import values

TEXT = st.none() | st.lists(
    st.sampled_from(["a", "A", "b", "é", "!"]), max_size=90
).map(" ".join)


def brute_force_contamination(text, items, ngram_size):
    words = words_of(text, ALPHANUMERIC_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = words_of(item, ALPHANUMERIC_PATTERN)
        length = min(len(item_words), ngram_size)
        ngrams = {
            tuple(item_words[n : n + length])
            for n in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT, max_size=6), st.lists(TEXT, max_size=4), st.integers(1, 13))
def test_matcher_agrees_with_brute_force(texts, items, ngram_size):
    ids = pa.array(map(str, range(len(items))), pa.string())
    matcher = BenchmarkMatcher(
        pa.table({"item_id": ids, "text": pa.array(items, pa.string())}), ngram_size
    )
    for text, result in zip(
        texts, matcher.hits(pa.array(texts, pa.string())).to_pylist()
    ):
        hit_positions = [
            pos for span in result["spans"] for pos in range(span["start"], span["end"])
        ]
        expected = brute_force_contamination(text, enumerate(items), ngram_size)
        assert (result["n_words"], hit_positions, result["item_ids"]) == expected


def test_shift_table_skips_nearly_all_positions():
    items = WordBatch(
        pa.array([generate_text(n, 13) for n in range(100)]), ALPHANUMERIC_PATTERN
    )
    matcher = WuManber(items, ranges(items.bounds[:-1], items.counts - 12), 13)
    text = WordBatch(
        pa.array([f"{generate_text('other', 20_000)} {generate_text(7, 13)}"]),
        ALPHANUMERIC_PATTERN,
    )
    candidate_positions = matcher.stops(text)
    assert len(text) - 1 in candidate_positions and len(candidate_positions) < 50


@pytest.mark.parametrize("max_table_bytes", [10**6, 400])
def test_edge_cases_match_brute_force_in_single_and_multiple_passes(
    spark, max_table_bytes
):
    passage = generate_text(1, 40).split()
    items = [
        (9, " ".join(passage[:25])),
        (10, " ".join(passage[10:])),
        (10, " ".join(passage[10:])),
        (100, " ".join(passage[5:30])),
        (None, "nameless item"),
        (3, None),
        (4, "..."),
        (5, "箱 a"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, f"{generate_text(2, 60_000)} {', '.join(passage).upper()}")] * 2,
        (20, " ".join(passage[:12])),
        (21, " ".join(passage[12:24])),
        (21, "a nameless item"),
    ]
    colliding_columns = {
        name: lit("old") for name in ("spans", "n_hit", "more", "key", "item_id")
    }
    docs_df = documents(spark, rows).withColumns(colliding_columns)
    benchmark_df = make_benchmark_df(spark, items)
    results = find_contamination(
        docs_df, benchmark_df, max_table_bytes=max_table_bytes
    ).collect()
    assert len(results) == len(rows) and {row.more for row in results} == {"old"}
    for row in results:
        n_words, hit_positions, item_ids = brute_force_contamination(
            row.text, items, 13
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )


def test_flags_contamination_at_five_percent_of_words(spark):
    docs_df = documents(spark, ["leak" + " x" * 19, "leak" + " x" * 20, ""])
    result_df = find_contamination(docs_df, make_benchmark_df(spark, [(1, "Leak")]))
    assert values(result_df, "doc_id", "contaminated") == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_empty_inputs_return_no_hits(spark):
    result_df = find_contamination(
        documents(spark, ["two words"]), make_benchmark_df(spark, [])
    )
    assert values(result_df, "n_words", "n_hit", "contaminated") == [(2, 0, False)]
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
