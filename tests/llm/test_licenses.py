"""Tests for license scanning. The documents are synthetic and their notices grant no license."""

import random

import pytest
from pyspark.sql.functions import lit

from feedbackmart.llm.license_notices import PHRASES, TEMPLATES, NoticeTemplate
from feedbackmart.llm.licenses import scan_licenses
from tests.llm.support import (
    ALPHANUMERIC_PATTERN,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    uses_python_udf,
    words_of,
)
from tests.support import values


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_template_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(25)]

    def generate_sentence(word_limit):
        return (
            " ".join(rng.choices(vocabulary, range(1, 26), k=rng.randrange(word_limit)))
            + "."
        )

    templates = [NoticeTemplate(f"t{n}", "", generate_sentence(14)) for n in range(25)]
    blocks_by_doc = [[generate_sentence(40) for _ in range(3)] for _ in range(60)]
    docs = documents(spark, ["\n".join(blocks) for blocks in blocks_by_doc])
    results = collect_by_id(scan_licenses(docs, {}, templates, percent / 100))
    template_words = [
        set(words_of(template.text, ALPHANUMERIC_PATTERN)) for template in templates
    ]
    for doc_id, blocks in enumerate(blocks_by_doc):
        assert results[doc_id].matches == [
            (block_id, template_id, overlap / len(words))
            for block_id, text in enumerate(blocks)
            for template_id, words in enumerate(template_words)
            for overlap in [
                len(words.intersection(words_of(text, ALPHANUMERIC_PATTERN)))
            ]
            if 100 * overlap >= percent * len(words) > 0
        ]
    assert any(row.matches for row in results.values())


def test_counts_every_phrase_occurrence_in_edge_case_rows(spark):
    near_misses = ["mİt license, cc", "license mit"]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "CC-BY cc by.\nMIT\n\nLicense", *near_misses])
    )
    texts[None] = (
        f"Apache license {generate_text(0, 100_000)} gnu general public LICENSE"
    )
    rows = [*texts.items(), (None, texts[None])]
    conflicting_columns = {
        name: lit("old") for name in ("words", "labels", "row_no", "all", "score")
    }
    result_df = scan_licenses(documents(spark, rows).withColumns(conflicting_columns))
    results = result_df.collect()
    assert len(results) == len(rows) and not uses_python_udf(result_df)
    for row in results:
        words = words_of(texts[row.doc_id], ALPHANUMERIC_PATTERN)
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({m[1] for m in matches}))
        assert row[1:8] == (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
            labels,
            bool(matches),
        )


def test_wrapped_and_reworded_notice_gets_matching_template_label(spark):
    lgpl_notice = (
        "Intro.\n# This tool is free software; you may redistribute it and/or modify it under\n"
        "# the terms of the GNU Lesser General Public License as published by\n# the Free Software "
        "Foundation.\nMore."
    )
    texts = [
        lgpl_notice,
        lgpl_notice.replace("Lesser ", ""),
        "All went well.\nRights are\n\nreserved.",
    ]
    result_df = scan_licenses(documents(spark, texts))
    expected = [(0, "", "lgpl"), (1, "gpl", "gpl"), (2, "", "")]
    assert values(result_df, "doc_id", "base_labels", "labels") == expected
    assert 0.9 <= collect_by_id(result_df)[0].score < 1


def test_every_template_matches_its_own_text(spark):
    results = collect_by_id(
        scan_licenses(documents(spark, [template.text for template in TEMPLATES]))
    )
    assert all(
        template.label in results[n].labels.split(",")
        for n, template in enumerate(TEMPLATES)
    )


def test_empty_inputs_return_no_matches(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    unmatched_df = scan_licenses(
        documents(spark, ["mit license"]), phrases={}, templates=[]
    )
    assert values(unmatched_df, "n_words", "labels") == [(2, "")]
