"""Tests for the corpus pipeline, using synthetic documents with one injected case per stage."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import documents, generate_text
from tests.support import values

BENCHMARK_TEXT = generate_text("item", 30)
CONFLICTING_COLUMNS = [
    "language",
    "accepted",
    "n_dropped",
    "key",
    "spans",
    "contaminated",
    "size",
    "shard",
]


def write_tables(spark, data_dir, rows):
    docs = documents(spark, rows).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


@pytest.fixture
def inputs(monkeypatch):
    """Capture the input schema and rows of each stage during a run."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def capture_and_run(spark, docs, sf_dir):
            stage_inputs[name] = docs.dtypes, docs.collect()
            return stage(spark, docs, sf_dir)

        return name, capture_and_run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return stage_inputs


def test_each_stage_removes_injected_rows_and_keeps_clean_documents(
    spark, tmp_path, inputs
):
    clean_rows = [(n, generate_text(n, 100), "en", "web") for n in range(10)]
    clean_rows += [
        (10, generate_text(10, 30_000, "de"), "de", None),
        (None, generate_text(11, 100), None, "books"),
    ]
    injected_rows = [
        (20, "совсем другой язык " * 20, None, "web"),
        (21, None, "en", "web"),
        (22, "", "en", "web"),
        (30, "Ingtion whea", "en", "web"),
        (40, f"{generate_text(1, 100)} thanea", "en", "books"),
        clean_rows[-1],
        (50, f"{generate_text(50, 100)} {BENCHMARK_TEXT}", "en", "web"),
    ]
    rows_with_boilerplate = [
        (n, f"Ingtion whea\n{text}", *rest) for n, text, *rest in clean_rows[:6]
    ]
    docs = write_tables(
        spark, tmp_path, rows_with_boilerplate + clean_rows[6:] + injected_rows
    )
    mix = corpus_pipeline.run(spark, str(tmp_path))

    assert all(dtypes == docs.dtypes for dtypes, _ in inputs.values())
    ids = [{row.doc_id for row in rows} for _, rows in inputs.values()]
    removed_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert removed_ids == [{20, 21, 22}, {30}, {40}, {50}]
    expected = [(*row, len(row[1]), *CONFLICTING_COLUMNS) for row in clean_rows]
    assert sorted(map(tuple, inputs["mixing"][1]), key=repr) == sorted(
        expected, key=repr
    )
    tokens_by_source = dict(values(mix.groupBy("source").agg(F.sum("n_tokens"))))
    assert tokens_by_source == pytest.approx(
        {"books": 300, "web": 3000, None: 27_800}, abs=128
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
