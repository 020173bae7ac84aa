"""Tests for boilerplate removal. All sites and pages are synthetic."""

from pyspark.sql.functions import lit

from feedbackmart.llm.boilerplate import find_boilerplate_lines, remove_boilerplate
from feedbackmart.llm.web import extract_host
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, uses_python_udf
from tests.support import values


def site(host, first_id, *texts):
    return [(first_id + n, text, None, host) for n, text in enumerate(texts)]


def test_removes_lines_exceeding_max_page_ratio_per_site(spark):
    rows = [
        *site("http://a.example/1", 0, "Menu\none\nhalf", " Menu\r\n\ntwo\nMenu"),
        *site("https://A.example:80/2", 2, "Menu", "four\nhalf\nhalf"),
        *site("http://b.example/", 10, "Menu\nx", "Menu\ny", *"cdefg"),
        *site(None, 20, "Top\n\nx", "Top\n\ny"),
    ]
    docs_df = documents(spark, rows)
    cleaned_df = remove_boilerplate(
        docs_df, extract_host("source"), max_ratio=0.5, min_pages=2
    )
    assert values(
        cleaned_df.filter("n_dropped > 0"), "doc_id", "text", "n_lines", "n_dropped"
    ) == [
        (0, "one\nhalf", 3, 1),
        (1, "\ntwo", 4, 2),
        (2, "", 1, 1),
        (20, "\nx", 3, 1),
        (21, "\ny", 3, 1),
    ]
    boilerplate_df = find_boilerplate_lines(
        docs_df, extract_host("source"), max_ratio=0.5, min_pages=2
    )
    assert values(boilerplate_df, "host", "pages", "host_pages") == [
        (None, 2, 2),
        ("a.example", 3, 4),
    ]
    assert not uses_python_udf(cleaned_df)


def test_duplicate_pages_and_small_sites_are_not_treated_as_boilerplate(spark):
    rows = site("a", 0, *["one\npage"] * 30, *"bcdef")
    rows += site("b", 50, *(f"Top\n{n}" for n in range(4)))
    cleaned_df = remove_boilerplate(documents(spark, rows * 2), "source")
    assert values(cleaned_df, "doc_id", "text") == sorted(row[:2] for row in rows * 2)


def test_preserves_edge_case_texts_and_extra_columns(spark):
    long_page = "\n".join(map(str, range(100, 100_000)))
    rows = site("a", 0, *EDGE_CASE_TEXTS, *(f"Top\n{n}" for n in range(5)))
    colliding_columns = {
        name: lit(name) for name in ("site", "lines", "kept", "host", "n_lines")
    }
    docs_df = documents(
        spark, [*rows, (None, f"{long_page}\nTop", None, "a")]
    ).withColumns(colliding_columns)
    cleaned_df = remove_boilerplate(docs_df, "source")
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped"]
    result = collect_by_id(cleaned_df)
    assert [result[n].text for n in range(len(EDGE_CASE_TEXTS))] == EDGE_CASE_TEXTS
    assert [(result[n].n_lines, result[n].lines) for n in (0, 1)] == [
        (0, "lines"),
        (1, "lines"),
    ]
    assert result[None].text == long_page


def test_empty_input_returns_empty_result(spark):
    assert remove_boilerplate(documents(spark, []), "source").collect() == []
