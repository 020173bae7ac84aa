import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from feedbackmart.llm import jaccard
from feedbackmart.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from feedbackmart.llm.shingles import UniversePartition, shingle_sets
from feedbackmart.llm.tables import ScratchTables, stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    NON_WHITESPACE_PATTERN,
    documents,
    generate_text,
    words_of,
)
from tests.support import setting, values


def extract_shingles(text, width):
    words = words_of(text, NON_WHITESPACE_PATTERN)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, width, percent):
    sets = [extract_shingles(text, width) for text in texts]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [(n, len(sets[n]), cluster_ids[n]) for n in range(len(texts))]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        inserted = [f"w{rng.random()}"] * rng.randrange(len(words) < 3, 2)
        words[index : index + rng.randrange(2)] = inserted
    return " ".join(words)


def generate_edge_case_texts():
    """Generate edge cases for near-duplicate clustering.

    Covers pairs near the similarity threshold, a long transitive chain, many variants of
    one text, shared passages and nested prefixes.
    """
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "a b c",
        generate_text("long", 20_000),
    ]
    texts.append(apply_random_edits(rng, texts[-1], 200))
    for n in range(60):
        original = generate_text(n, rng.randrange(5, 200))
        texts += [
            original,
            *(apply_random_edits(rng, original, rng.randrange(8)) for _ in range(3)),
        ]
    for _ in range(40):
        texts.append(
            apply_random_edits(
                rng,
                texts[-1] if len(texts[-1]) > 900 else generate_text("chain", 150),
                2,
            )
        )
    texts += [
        apply_random_edits(rng, generate_text("crowd", 100), rng.randrange(6))
        for _ in range(200)
    ]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(-n, rng.randrange(30))}"
        for n in range(60)
    ]
    texts += [
        generate_text("prefix", num_words)
        for num_words in (20, 23, 27, 40, 47, 54, 64, 74, 100, 125)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, percent", [(4, 85), (2, 60)])
def test_groups_match_brute_force_clusters(
    spark, no_broadcast, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard, "_BLOCK_SHINGLES", 2000)
    texts = generate_edge_case_texts()
    groups = near_duplicate_groups(documents(spark, texts), width, percent / 100)
    assert values(groups) == brute_force_clusters(texts, width, percent)


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.fixture
def step_shuffles(spark, monkeypatch):
    """Record the shuffle write bytes for each scratch table that a job materializes."""
    shuffle_bytes = []
    original_keep = ScratchTables.keep

    def keep_with_metrics(scratch_tables, df):
        bytes_before = get_shuffle_write_bytes(spark)
        materialized_df = original_keep(scratch_tables, df)
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
        return materialized_df

    monkeypatch.setattr(ScratchTables, "keep", keep_with_metrics)
    return shuffle_bytes


def test_templated_texts_are_not_shuffled_per_pair(
    spark, no_broadcast, monkeypatch, step_shuffles
):
    monkeypatch.setattr(jaccard, "_BLOCK_SHINGLES", 1000)
    monkeypatch.setattr(jaccard, "_PASS_SHINGLES", 200_000, raising=False)
    rng = random.Random(0)
    texts = [
        apply_random_edits(rng, generate_text("template", 5000), 100) for _ in range(40)
    ]
    groups = near_duplicate_groups(documents(spark, texts))
    assert values(groups) == brute_force_clusters(texts, 5, 80)
    assert max(step_shuffles) < 6 * sum(map(len, texts))


def test_unrelated_texts_are_pruned_with_small_shuffle(spark, step_shuffles):
    texts = [generate_text(n, 200) for n in range(2000)]
    with setting(spark, "spark.sql.shuffle.partitions", "64"):
        groups = near_duplicate_groups(stored(documents(spark, texts), "documents"))
    assert values(groups) == [(n, 196, n) for n in range(len(texts))]
    assert max(step_shuffles) < sum(map(len, texts)) / 2


@pytest.mark.parametrize("width", [1, 4])
def test_shingles_are_deduplicated_and_short_texts_yield_one_shingle(width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "a b c",
        "a b c d",
        "a a a a a a",
        generate_text(0, 500),
    ]
    sizes = [len(shingles) for shingles in shingle_sets(pa.array(texts), width)]
    assert sizes == [len(extract_shingles(text, width)) for text in texts]


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_similar_sets_share_band_and_have_bounded_symmetric_difference(percent):
    partition = UniversePartition(Fraction(percent, 100))
    for small_size in range(1, 200):
        band = partition.bands(small_size)[-1]
        for large_size in range(small_size, 100 * small_size // percent + 1):
            min_overlap = -(-percent * (small_size + large_size) // (100 + percent))
            assert band in partition.bands(large_size)
            for size in (small_size, large_size):
                bound = partition.needed(size, band)
                assert (
                    small_size + large_size - 2 * min_overlap
                    < bound
                    < partition.segments(band)
                )


def test_deletion_signature_matches_subset_signature_without_shingle():
    partition = UniversePartition(Fraction(4, 5))
    (shingles,) = shingle_sets(pa.array([generate_text(0, 90)]), 4)
    band = partition.bands(len(shingles))[-1]
    deletions = zip(*partition.deletion_signatures(shingles, band))
    for index, (segment, signature) in enumerate(deletions):
        assert (
            partition.subset_signatures(np.delete(shingles, index), band)[segment]
            == signature
        )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    # Prefixes with 20, 16 and 12 shingles: the first two are exactly at the Jaccard threshold.
    long, at_threshold, short = (
        generate_text("prefix", num_words) for num_words in (24, 20, 16)
    )
    rows = [
        (None, long),
        (5, at_threshold),
        (5, at_threshold),
        (6, long.upper()),
        (7, short),
        (7, generate_text(1, 30)),
        (None, generate_text(2, 30)),
        (8, None),
        (9, None),
        (10, ""),
    ]
    conflicting_columns = {
        name: lit(name) for name in ("key", "first", "size", "component_id")
    }
    docs = documents(spark, rows).withColumns(conflicting_columns)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and set(
        values(deduplicated_df, "key")
    ) == {"key"}
    expected = [rows[n] for n in (1, 4, 5, 6, 7, 8, 9)]
    assert sorted(values(deduplicated_df, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
