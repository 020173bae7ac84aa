"""Mix sources to target weights in fixed-size token blocks, using only DataFrame functions.

1. Concatenate each source's documents in hash order and split them into equal-length blocks.
2. Give each source the block quota closest to its token target, then sample each output shard's
   per-source counts from those quotas. The multinomial sample is conditioned on the totals, since
   an unconstrained one would miss the targets of small sources and exceed the epoch limit.
3. Fill each source's slots, in shard order, from a pseudorandom permutation of its block indices.
   Each epoch uses a new permutation, and no block repeats until all others have been used.
4. Join slots to blocks on the block index.

Tokens are whitespace-separated words. All randomness comes from hashing the seed and the data, so
results are deterministic across reruns and task retries, regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from feedbackmart.functions.values import array_literal
from feedbackmart.llm.tables import document_key, stored, with_running_total
from feedbackmart.llm.words import SPACE_SEPARATED, extract_words
from feedbackmart.operators.sizing import shuffle_partitions

# Maps a source to its weight; evaluated on a DataFrame with one row per source.
WeightFunction = Callable[[Column], Column]

_PERMUTATION_ROUNDS = 24
# Maximum tickets exploded from one row, and shards per section of a running total.
_RUN_SIZE = 4096


@dataclass(frozen=True)
class MixLayout:
    """Block and shard settings for a mix. Each source is used at most ``max_epochs`` times."""

    block_tokens: int = 256
    shard_blocks: int = 8192
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if min(self.block_tokens, self.shard_blocks, self.max_epochs) < 1:
            raise ValueError("blocks, shards and epochs must be at least 1")


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix, without the document text.

    - ``sources``: each ``source`` with its ``source_size``, token ``target`` and block ``quota``.
    - ``documents``: each document's ``size`` and start offset within its source.
    - ``pieces``: the document spans in each ``shard`` and ``slot``. A span covers ``n_tokens``
      tokens starting at ``first_token`` and is placed at ``block_offset`` in the block.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return ``size``, ``source_size``, ``target`` and total tokens ``taken`` per document."""
        token_counts_df = self.pieces.groupBy("row_no").agg(
            F.sum("n_tokens").alias("taken")
        )
        return (
            self.documents.join(token_counts_df, "row_no", "left")
            .join(self.sources, "source_no")
            .withColumn("taken", zeroifnull("taken"))
            .select("key.doc_id", "size", "source_size", "target", "taken", "source")
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the pieces with their ``text``, read from the ``docs`` used to plan the mix.

        Tokens are joined with single spaces. Each document is shuffled and tokenized once.
        """
        piece_cols = [
            "shard",
            "slot",
            "block_offset",
            "epoch",
            "first_token",
            "n_tokens",
        ]
        doc_pieces_df = (
            self.pieces.groupBy("row_no")
            .agg(collect_list(struct(piece_cols)).alias("pieces"))
            .join(self.documents.select("row_no", "key"), "row_no")
        )

        def with_text(piece: Column) -> Column:
            start, length = (
                piece[name].cast("int") for name in ("first_token", "n_tokens")
            )
            return piece.withField(
                "text", array_join(F.slice("tokens", start + 1, length), " ")
            )

        # Explode so that Spark does not inline the tokenization and repeat it for every piece.
        tokens = explode(array(extract_words("text", SPACE_SEPARATED)))
        return (
            docs.select(_doc_key(), "source", "text")
            .join(doc_pieces_df, "key")
            .dropDuplicates(["key"])
            .select("key.doc_id", "source", "pieces", tokens.alias("tokens"))
            .select("doc_id", "source", inline(transform("pieces", with_text)))
        )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""

    def get_weight(source: Column) -> Column:
        values = array_literal(
            [float(value) for value in weights.values()], "array<double>"
        )
        weight_map = map_from_arrays(
            array_literal(list(weights), "array<string>"), values
        )
        return coalesce(try_element_at(weight_map, source), lit(default))

    return get_weight


def cycling_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        index = (
            row_number().over(_all_sources_window().orderBy(source.asc_nulls_last()))
            - 1
        )
        return lit([float(value) for value in cycle])[index % len(cycle)]

    return get_weight


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    layout: MixLayout = MixLayout(),
) -> MixPlan:
    """Plan a mix with ``share`` times the tokens of ``docs`` (``doc_id``, ``source``, ``text``).

    The token budget is allocated to sources by weight. Each target is capped at ``max_epochs``
    times the source's size, and the excess is redistributed. A source's token count in the mix is
    within half a block of its target; only its last block may be partial.

    Null is treated as a regular source. Null or empty texts have size 0 and are never sampled, nor
    are sources with a null or non-positive weight. Rows are deduplicated on the three columns;
    other columns are ignored. Long documents span multiple blocks, a target halfway between two
    block counts rounds up, and empty input produces an empty mix. Texts are read once and are not
    shuffled.
    """
    size = F.size(extract_words("text", SPACE_SEPARATED)).cast("long")
    sizes_df = stored(
        docs.select(_doc_key(), "source", size.alias("size")).distinct(), "mix-sizes"
    )
    sources_df = stored(
        _with_quotas(_allocate_token_targets(sizes_df, weights, share, layout), layout),
        "mix-sources",
    )
    documents_df = stored(
        _pack_documents(sizes_df, sources_df, layout), "mix-documents"
    )
    counts_df = stored(shard_counts(sources_df, layout), "mix-counts")
    # Force a sort-merge join: Spark estimates the slots' size from the much smaller counts they
    # are exploded from, and would otherwise broadcast them.
    slots_df = _assign_slots(counts_df, sources_df, layout).hint("merge")
    pieces_df = slots_df.join(
        _split_into_blocks(documents_df, layout), ["source_no", "block"]
    )
    return MixPlan(sources_df, documents_df, pieces_df)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012), which needs no lookup
    table or sort.
    """

    def swap_or_not(position: Column, round_key: Column) -> Column:
        partner = pmod(pmod(round_key, size) - position, size)
        should_swap = xxhash64(round_key, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_PERMUTATION_ROUNDS))
    round_keys = transform(rounds, lambda round_no: xxhash64(key, round_no))
    return aggregate(round_keys, index.cast("long"), swap_or_not)


def shard_counts(sources_df: DataFrame, layout: MixLayout) -> DataFrame:
    """Return the block count per shard and source as ``(shard, source_no, blocks)``.

    Each block in a quota gets an index (``ticket``); shards sample these without replacement.
    """
    run_starts = sequence(
        lit(0).cast("long"), col("quota") - 1, lit(_RUN_SIZE).cast("long")
    )
    run_end = least(col("run") + _RUN_SIZE, "quota") - 1
    position = permute_index(
        col("first_ticket") + col("ticket"), col("tickets"), lit(layout.seed)
    )
    return (
        sources_df.filter(col("quota") > 0)
        .select(
            "source_no",
            "quota",
            "first_ticket",
            "tickets",
            explode(run_starts).alias("run"),
        )
        .repartition(shuffle_partitions(sources_df.sparkSession), "source_no", "run")
        .withColumn("ticket", explode(sequence("run", run_end)))
        .groupBy(
            _integer_divide(position, layout.shard_blocks).alias("shard"), "source_no"
        )
        .agg(count("*").alias("blocks"))
    )


def _doc_key() -> Column:
    return document_key("source", "text").alias("key")


def _all_sources_window():
    """Return a single-partition window for the sources table, which has one row per source."""
    return Window.partitionBy(lit(0))


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _allocate_token_targets(
    sizes_df: DataFrame, weights: WeightFunction, share: float, layout: MixLayout
) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess over a source's cap.

    Uses water-filling. With sources sorted by when they reach their caps, each row assumes that
    only the preceding sources are capped and divides the remaining tokens by the remaining weight.
    The maximum of these candidate levels is the actual level.
    """
    token_cap = layout.max_epochs * col("source_size")
    cap_window = _all_sources_window().orderBy(
        try_divide(token_cap, "weight").asc_nulls_last(), "source_no"
    )
    capped_tokens = F.sum(token_cap).over(
        cap_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    capped_weight = F.sum("weight").over(
        cap_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_tokens = share * F.sum("source_size").over(
        _all_sources_window()
    ) - zeroifnull(capped_tokens)
    remaining_weight = F.sum("weight").over(_all_sources_window()) - zeroifnull(
        capped_weight
    )
    name_window = _all_sources_window().orderBy(asc_nulls_last("source"))
    level = zeroifnull(F.max("level").over(_all_sources_window()))
    return (
        sizes_df.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", row_number().over(name_window))
        .withColumn("weight", greatest(weights(col("source")).cast("double"), lit(0.0)))
        .withColumn(
            "level",
            when(col("weight") > 0, try_divide(remaining_tokens, remaining_weight)),
        )
        .withColumn("target", least(token_cap, level * col("weight")))
        .drop("level")
    )


def _with_quotas(sources_df: DataFrame, layout: MixLayout) -> DataFrame:
    """Add each source's block ``quota`` and its index range within the total ``tickets``."""
    size = col("source_size")
    block_size = layout.block_tokens
    full_epochs = zeroifnull(floor(try_divide("target", size)))
    quota = full_epochs * col("epoch_blocks") + F.round(
        (col("target") - full_epochs * size) / block_size
    )
    cumulative_quota = F.sum("quota").over(_all_sources_window().orderBy("source_no"))
    return (
        sources_df.withColumn(
            "epoch_blocks", _integer_divide(size + block_size - 1, block_size)
        )
        .withColumn("quota", quota.cast("long"))
        .withColumn("first_ticket", cumulative_quota - col("quota"))
        .withColumn("tickets", F.sum("quota").over(_all_sources_window()))
    )


def _pack_documents(
    sizes_df: DataFrame, sources_df: DataFrame, layout: MixLayout
) -> DataFrame:
    """Assign each document a ``start`` token offset within its source, in hash order."""
    source_ids_df = sources_df.select(col("source").alias("name"), "source_no")
    hashed_df = sizes_df.join(
        source_ids_df, col("source").eqNullSafe(col("name"))
    ).select(
        "key", "source_no", "size", xxhash64(lit(layout.seed), "key").alias("draw")
    )
    # Sections are contiguous hash ranges, so the section count does not affect the sort order.
    section_bits = (4 * shuffle_partitions(sizes_df.sparkSession)).bit_length()
    section = shiftright("draw", 64 - section_bits)
    packed_df = with_running_total(
        hashed_df, "start", "size", "source_no", section, ["draw", "key"]
    )
    return packed_df.drop("draw").withColumn("row_no", monotonically_increasing_id())


def _split_into_blocks(documents_df: DataFrame, layout: MixLayout) -> DataFrame:
    """Split documents at block boundaries, returning one row per document and block."""
    start = col("start")
    end = col("start") + col("size")
    block_size = layout.block_tokens
    spanned_blocks = sequence(
        _integer_divide(start, block_size), _integer_divide(end - 1, block_size)
    )
    block_start = col("block") * block_size
    piece_start = greatest(start, block_start)
    return (
        documents_df.filter(col("size") > 0)
        .withColumn("block", explode(spanned_blocks))
        .select(
            "source_no",
            "block",
            "row_no",
            (piece_start - block_start).alias("block_offset"),
            (piece_start - start).alias("first_token"),
            (least(end, block_start + block_size) - piece_start).alias("n_tokens"),
        )
    )


def _assign_slots(
    counts_df: DataFrame, sources_df: DataFrame, layout: MixLayout
) -> DataFrame:
    """Assign blocks to shard slots, returning ``(shard, slot, source_no, epoch, block)``.

    A source's partial block comes last in each epoch.
    """
    section = _integer_divide(col("shard"), _RUN_SIZE)
    offsets_df = with_running_total(
        counts_df, "first_draw", "blocks", "source_no", section, ["shard"]
    )
    shard_window = Window.partitionBy("shard")
    slot_offset = F.sum("blocks").over(shard_window.orderBy("source_no")) - col(
        "blocks"
    )
    sample_index = col("first_draw") + col("nth")
    slot_index = col("first_place") + col("nth")
    full_blocks = _integer_divide(col("source_size"), layout.block_tokens)
    index_in_epoch = sample_index % col("epoch_blocks")
    seed = lit(layout.seed)
    block = permute_index(
        index_in_epoch, full_blocks, xxhash64(seed, "source_no", "epoch")
    )
    return (
        offsets_df.join(
            sources_df.select("source_no", "source_size", "epoch_blocks"), "source_no"
        )
        .repartition(shuffle_partitions(counts_df.sparkSession), "shard")
        .withColumns(
            {"first_place": slot_offset, "places": F.sum("blocks").over(shard_window)}
        )
        .withColumn("nth", explode(sequence(lit(0).cast("long"), col("blocks") - 1)))
        .withColumn("epoch", _integer_divide(sample_index, col("epoch_blocks")))
        .select(
            "shard",
            permute_index(slot_index, col("places"), xxhash64(seed, "shard")).alias(
                "slot"
            ),
            "source_no",
            "epoch",
            when(index_in_epoch < full_blocks, block)
            .otherwise(index_in_epoch)
            .alias("block"),
        )
    )
