import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from feedbackmart.llm.mixing import (
    MixLayout,
    cycling_weights,
    named_weights,
    permute_index,
    plan_mix,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    NON_WHITESPACE_PATTERN,
    documents,
    generate_text,
    uses_python_udf,
    words_of,
)
from tests.support import values

LAYOUT = MixLayout(block_tokens=16, shard_blocks=100)
WEIGHTS = cycling_weights([1, 2, 3])
# Sorted by code point, nulls last. In UTF-16 code unit order, U+FF5E would sort after U+1F600.
SOURCES = ["", "Hot", "small", "tiny", "wordless", "～", "😀", None]


def generate_corpus():
    rng = random.Random(0)
    sources = rng.choices(SOURCES, [10, 40, 3, 0, 0, 10, 10, 10], k=150)
    rows = [
        (n, generate_text(n, rng.randrange(60)), "en", source)
        for n, source in enumerate(sources)
    ]
    rows += [(200 + n, text, None, "Hot") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(300, "one two", None, "tiny"), (301, None, None, "wordless")]
    return [*rows, (None, generate_text("long", 5000), None, "Hot")]


def reference_mixture_targets(sizes, weights):
    targets, uncapped = {}, set(sizes)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        capped = {
            source for source in uncapped if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets, uncapped = (
            targets | {source: 3 * sizes[source] for source in capped},
            uncapped - capped,
        )


@pytest.fixture(scope="module")
def docs(spark):
    conflicting_columns = {
        name: lit("old") for name in ("size", "key", "shard", "pieces", "tokens")
    }
    return documents(spark, generate_corpus() + generate_corpus()[:9]).withColumns(
        conflicting_columns
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, WEIGHTS, layout=LAYOUT)


@pytest.fixture(scope="module")
def pieces(mix, docs):
    return mix.texts(docs).orderBy("shard", "slot", "block_offset").collect()


def test_source_token_counts_are_within_half_a_block_of_targets(mix):
    sizes = Counter()
    sampled_tokens = Counter()
    rows = mix.taken().collect()
    for _, text, _, source in generate_corpus():
        sizes[source] += len(words_of(text, NON_WHITESPACE_PATTERN))
    targets = reference_mixture_targets(
        sizes, {source: n % 3 + 1 for n, source in enumerate(SOURCES)}
    )
    assert len(rows) == len(generate_corpus()) and targets["tiny"] == 6
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        sampled_tokens[row.source] += row.taken
    assert sampled_tokens == pytest.approx(targets, abs=LAYOUT.block_tokens / 2)


def test_slots_are_packed_with_sampled_tokens(mix, pieces):
    tokens = {
        doc_id: (text or "").encode().split() for doc_id, text, *_ in generate_corpus()
    }
    slot_sizes, sampled_tokens = Counter(), Counter()
    for piece in pieces:
        expected = tokens[piece.doc_id][piece.first_token :][: piece.n_tokens]
        assert piece.text.encode().split() == expected
        assert piece.block_offset == slot_sizes[piece.shard, piece.slot]
        slot_sizes[piece.shard, piece.slot] += piece.n_tokens
        sampled_tokens[piece.doc_id] += piece.n_tokens
    assert list(slot_sizes) == [
        divmod(n, LAYOUT.shard_blocks) for n in range(len(slot_sizes))
    ]
    assert sum(size != LAYOUT.block_tokens for size in slot_sizes.values()) <= 3 * len(
        SOURCES
    )
    assert sampled_tokens == Counter(dict(values(mix.taken(), "doc_id", "taken")))


def test_source_counts_vary_by_shard_and_epochs_are_sequential(pieces):
    shards_by_epoch = defaultdict(list)
    hot_source_counts = Counter()
    slots = [piece for piece in pieces if piece.block_offset == 0]
    for slot in slots:
        shards_by_epoch[slot.source, slot.epoch].append(slot.shard)
        hot_source_counts[slot.shard] += slot.source == "Hot"
    *counts, _ = hot_source_counts.values()
    expected = LAYOUT.shard_blocks * hot_source_counts.total() / len(slots)
    assert len(set(counts)) > 1 and all(
        abs(n - expected) < 4 * expected**0.5 for n in counts
    )
    for (source, epoch), shards in shards_by_epoch.items():
        assert epoch == 0 or min(shards) >= max(shards_by_epoch[source, epoch - 1])


def test_mix_is_deterministic_across_partitionings_and_uses_no_python_udfs(
    spark, mix, pieces
):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "3")
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = documents(new_session, generate_corpus()[::-1]).repartition(5)
    rerun_df = plan_mix(docs, WEIGHTS, layout=LAYOUT).texts(docs)
    assert rerun_df.orderBy("shard", "slot", "block_offset").collect() == pieces
    assert not uses_python_udf(rerun_df) and not uses_python_udf(mix.taken())


def test_source_without_positive_weight_is_excluded_even_if_others_are_exhausted(spark):
    docs = documents(
        spark, [(1, "a b c", None, "x"), (2, generate_text(0, 99), None, "y"), (3, "d")]
    )
    mix = plan_mix(docs, named_weights({"x": 0.1, "y": -1}))
    assert values(mix.taken(), "doc_id", "target", "taken") == [
        (1, 9, 9),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(documents(spark, []), WEIGHTS)
    assert mix.taken().collect() == mix.texts(documents(spark, [])).collect() == []


def test_permutations_are_bijective_and_differ_by_key(spark):
    params_df = spark.createDataFrame(
        [(1, 0), (2, 0), (997, 0), (997, 1)], "size long, key long"
    )
    permuted_indices = transform(
        sequence(lit(0), col("size") - 1),
        lambda n: permute_index(n, col("size"), col("key")),
    )
    permutations = [perm for (perm,) in params_df.select(permuted_indices).collect()]
    assert all(sorted(perm) == list(range(len(perm))) for perm in permutations)
    assert sum(a == b for a, b in zip(*permutations[2:])) < 10
