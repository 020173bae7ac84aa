import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from feedbackmart.llm.tables import bounded_sample, with_running_total
from feedbackmart.llm.tasks import iter_chunks
from feedbackmart.llm.words import WordBatch, ascii_lower, extract_words
from tests.llm.support import (
    ALPHANUMERIC_PATTERN,
    EDGE_CASE_TEXTS,
    NON_WHITESPACE_PATTERN,
    documents,
    words_of,
)
from tests.support import values

TEXT_FRAGMENTS = [
    "a",
    "B",
    "1",
    " ",
    "\n",
    "\x0b",
    "-",
    "\0",
    "É",
    "😀",
    " ",
    "abcdefgh",
    "y" * 31,
]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS, st.sampled_from([NON_WHITESPACE_PATTERN, ALPHANUMERIC_PATTERN]))
def test_word_batch_tokenizes_by_pattern_without_hash_collisions(texts, pattern):
    batch = WordBatch(pa.array(["skipped", *texts], pa.string())[1:], pattern)
    expected = [words_of(text, pattern) for text in texts]
    decoded_words = [
        word.decode() for word in batch.spelling(np.arange(len(batch))).to_pylist()
    ]
    assert batch.counts.tolist() == [len(words) for words in expected]
    assert decoded_words == [word for words in expected for word in words]
    hashes = batch.hashes().tolist()
    assert (
        len(set(zip(decoded_words, hashes)))
        == len(set(decoded_words))
        == len(set(hashes))
    )


def test_spark_tokenization_matches_reference(spark):
    words_column = extract_words(ascii_lower("text"), ALPHANUMERIC_PATTERN)
    df = documents(spark, EDGE_CASE_TEXTS).select("doc_id", words_column)
    assert values(df) == [
        (n, words_of(text, ALPHANUMERIC_PATTERN))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_chunks_cover_every_row_once_without_splitting_texts():
    texts = pa.array(["x" * 2_000_000, None, *["y" * 1000] * 3000])
    chunks = list(iter_chunks(texts))
    assert (
        len(chunks) > 4
        and pa.concat_arrays([texts[chunk] for chunk in chunks]) == texts
    )


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    texts_df = documents(
        spark, [f"{n:010d}" for n in range(50)] * 2 + ["x" * 500]
    ).select("text")
    sample = values(bounded_sample(texts_df, max_rows=30, max_bytes=205), "text")
    assert len(set(sample)) == len(sample) == 20
    row_limited_df = bounded_sample(texts_df.repartition(5), max_rows=20, max_bytes=499)
    assert values(row_limited_df, "text") == sample


def test_running_total_accumulates_across_buckets(spark):
    df = spark.range(20).withColumn("group", col("id") % 2)
    totals = with_running_total(
        df, "before", "id", "group", floor(col("id") / 6), ["id"]
    )
    assert values(totals, "id", "before") == [
        (n, sum(range(n % 2, n, 2))) for n in range(20)
    ]
