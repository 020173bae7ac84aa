"""An exact Jaccard self-join of word shingles, reduced to groups of near duplicates.

Candidates come from the partition filter of Deng, Li, Wen and Feng, "An efficient partition based
method for exact set similarity joins", VLDB 2015; see :class:`UniversePartition`.

1. Equal sets are merged, and sets with enough segments that nobody shares are ruled out.
2. The other sets index their segment subsets and the one-deletion neighbours of those.
3. Each set allots its differences to the segments whose index lists are shortest.
4. Each set is verified against its *leader*, the most typical set on the lists that it probes.
   That connects a large group of near copies with one comparison per member.
5. All candidates not connected that way are verified too, in pairs of blocks of bounded size.

No candidate is dropped, so the groups are those of comparing all pairs. Shingles are compared as
64-bit hashes. Aggregates are written before they are joined, which lets adaptive execution split
the hot keys of the other side.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedbackmart.llm.arrays import (
    flatten_list_array,
    list_parent_indices,
    to_list_array,
    to_struct,
)
from feedbackmart.llm.bloom import apply_bloom_filter
from feedbackmart.llm.links import find_components, local_connected_components
from feedbackmart.llm.ownership import count_exclusive_hashes
from feedbackmart.llm.shingles import UniversePartition, shingle_sets
from feedbackmart.llm.tables import (
    ScratchTables,
    document_key,
    stored,
    unique_column_name,
)
from feedbackmart.llm.tasks import iter_chunks, make_chunked_udf, map_arrow_partitions
from feedbackmart.sources.scratch import ScratchSpace

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Approximate block size limits in shingles and sets, whichever is reached first.
_BLOCK_SHINGLES, _BLOCK_SETS = 1 << 16, 256
# Shingles per matrix product when two blocks are compared.
_PRODUCT_COLUMNS = 4096
# Replicating fewer than this many shingles (128 MB) does not justify a second pass.
_PASS_SHINGLES = 1 << 24

_VISIT = "band: int, needed: int, owner: bigint"
_PROFILE = (
    f"size bigint, digest binary, segments bigint, visits array<struct<{_VISIT}>>"
)
_ENTRIES = "set_id bigint, band int, spare int, oddness bigint, subsets array<bigint>, "
_ENTRIES += "deletions array<struct<segment: int, signature: bigint>>"


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for each row, ignoring other columns.

    Text is tokenized on whitespace, with ASCII letters lowercased. Two documents match if the
    Jaccard similarity of their shingle sets is at least ``threshold``, and ``component_id`` is the
    smallest id in the connected component. Text that is null or has no words matches nothing.
    Duplicate rows are treated like any other duplicates. Rows with a null id are matched, but their
    id is never chosen to label a component. Texts are never truncated, and empty input gives empty
    output.
    """
    return _assign_groups(docs, shingle_words, threshold).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`near_duplicate_groups`.

    All columns are preserved, regardless of name. Ties on id are broken by a hash of the text; if
    both are equal, an arbitrary row is kept.
    """
    key_col = unique_column_name(docs, "key")
    canonical = _assign_groups(docs, shingle_words, threshold).filter(
        col("key") == col("first")
    )
    keyed = docs.withColumn(key_col, document_key("text"))
    canonical_docs = keyed.join(
        canonical.select(col("key").alias(key_col)), key_col, "left_semi"
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)


def _assign_groups(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and group's minimum key (``first``)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    partition = UniversePartition(Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(document_key("text").alias("key"), "text")
    with ScratchTables(docs.sparkSession) as tables:
        profiles = tables.keep(_profile_shingle_sets(texts, shingle_words, partition))
        distinct_sets = tables.keep(_distinct_sets(profiles))
        unique_counts = _count_unique_segments(
            texts, shingle_words, partition, _sum_column(distinct_sets, "segments")
        )
        candidates = tables.keep(_find_candidate_sets(distinct_sets, unique_counts))
        sets = tables.keep(_with_shingles(texts, candidates, shingle_words))
        postings = _build_postings(sets, partition, tables)
        probes = tables.keep(_select_probes(postings))
        members = tables.keep(_verify_against_leaders(sets, probes, partition))
        edges = members.select(
            col("set_id").alias("a"), col("label").alias("b")
        ).unionByName(
            _find_remaining_edges(sets, members, postings, probes, partition, tables)
        )
        components = find_components(edges, tables).toDF("set_id", "component")
        labeled_sets = distinct_sets.join(components, "set_id")
        min_keys = tables.keep(
            labeled_sets.groupBy("component").agg(_min_key().alias("first"))
        )
        group_keys = distinct_sets.join(
            components.join(min_keys, "component"), "set_id", "left"
        ).select("digest", coalesce("first", "key").alias("first"))
        result = profiles.join(group_keys, "digest", "left").select(
            "key", "size", coalesce("first", "key").alias("first")
        )
        return stored(result, "near-duplicates")


def _min_key() -> Column:
    return F.min(struct(isnull("key.doc_id"), "key"))["key"]


def _to_hash_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return to_list_array(values, np.array([len(array) for array in arrays]))


def _profile_shingle_sets(
    texts: DataFrame, shingle_words: int, partition: UniversePartition
) -> DataFrame:
    """Return the size, digest, bands and total segment count of each row's shingle set."""

    def compute_profiles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        requirements = [
            _band_requirements(partition, len(shingles)) for shingles in sets
        ]
        flat = [
            (shingles, *req)
            for shingles, reqs in zip(sets, requirements)
            for req in reqs
        ]
        bands = to_struct(
            band=pa.array([band for _, band, _ in flat], pa.int32()),
            needed=pa.array([needed for _, _, needed in flat], pa.int32()),
            owner=pa.array(
                [_owner_id(shingles, band) for shingles, band, _ in flat], pa.int64()
            ),
        )
        return to_struct(
            size=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            segments=pa.array(
                [_count_segments(partition, len(s)) for s in sets], pa.int64()
            ),
            visits=to_list_array(bands, np.array([len(reqs) for reqs in requirements])),
        )

    udf = make_chunked_udf(texts.sparkSession, compute_profiles, _PROFILE)
    profiled = texts.select("key", udf("text").alias("profile"))
    return profiled.select(
        "key", "profile.*", monotonically_increasing_id().alias("row_no")
    )


@cache
def _band_requirements(
    partition: UniversePartition, size: int
) -> list[tuple[int, int]]:
    return [(band, partition.needed(size, band)) for band in partition.bands(size)]


@cache
def _count_segments(partition: UniversePartition, size: int) -> int:
    return sum(map(partition.segments, partition.bands(size)))


def _owner_id(shingles: np.ndarray, band: int) -> int:
    return xxhash.xxh3_64_intdigest(shingles, seed=band) - 2**63


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    return (
        profiles.filter(col("size") > 0)
        .groupBy("digest")
        .agg(
            _min_key().alias("key"),
            F.min("row_no").alias("set_id"),
            first("segments").alias("segments"),
            first("visits").alias("visits"),
        )
    )


def _count_unique_segments(
    texts: DataFrame, shingle_words: int, partition: UniversePartition, segments: int
) -> DataFrame:
    """Count the segment subsets unique to each ``owner``, a (set, band) pair.

    The signatures are as large as the texts, so they are streamed directly into the count.
    """

    def compute_signatures(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        subsets, owner_ids = [], []
        for chunk in iter_chunks(batch["text"]):
            for shingles in shingle_sets(batch["text"][chunk], shingle_words):
                for band, _ in _band_requirements(partition, len(shingles)):
                    subsets.append(partition.subset_signatures(shingles, band))
                    owner_ids.append(_owner_id(shingles, band))
        values, sizes = flatten_list_array(_to_hash_lists(subsets))
        return values.view(np.uint64), np.repeat(np.array(owner_ids, np.int64), sizes)

    return count_exclusive_hashes(texts.select("text"), compute_signatures, segments)


def _find_candidate_sets(distinct_sets: DataFrame, private: DataFrame) -> DataFrame:
    """Return the sets that may have a match, along with their candidate bands.

    A segment whose subset is unique to one set guarantees one difference at no probe cost.
    ``oddness`` ranks sets by their ratio of such segments, so an original sorts before its edited
    copies. Segment counts are keyed by a hash of set and band, which exact duplicates share without
    a join. If two distinct sets collide on that hash, both remain candidates.
    """
    is_unique_owner = count("*").over(Window.partitionBy("owner")) == 1
    unique_ratio = zeroifnull(when(is_unique_owner, col("private"))) / col("needed")
    tie_break = shiftrightunsigned(xxhash64("key"), 24)
    return (
        distinct_sets.select("set_id", "key", inline("visits"))
        .join(private, "owner", "left")
        .withColumn("share", unique_ratio)
        .filter(col("share") < 1)
        .groupBy("set_id", "key")
        .agg(collect_list("band").alias("bands"), F.min("share").alias("oddness"))
        .withColumn("oddness", shiftleft(floor(col("oddness") * 2**20), 40) + tie_break)
    )


def _with_shingles(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return _to_hash_lists(shingle_sets(texts, shingle_words))

    udf = make_chunked_udf(texts.sparkSession, compute_shingles, "array<bigint>")
    deduped = (
        apply_bloom_filter(texts, candidates, "key")
        .join(candidates, "key")
        .dropDuplicates(["key"])
    )
    return deduped.select("set_id", "bands", "oddness", udf("text").alias("shingles"))


def _build_postings(
    sets: DataFrame, partition: UniversePartition, tables: ScratchTables
) -> DataFrame:
    """Return the index entries that another set can match, with their posting list lengths.

    Each set has two allocation units per segment; ``spare`` is how many it can leave unallocated.
    """

    def iter_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_SETS):
                yield _build_index_entries(batch.slice(start, _BLOCK_SETS), partition)

    set_bands = sets.select(
        "set_id", "oddness", "shingles", explode("bands").alias("band")
    )
    entries = map_arrow_partitions(set_bands, iter_index_entries, _ENTRIES)
    owner_cols = ["set_id", "band", "spare", "oddness"]
    subsets = entries.select(
        *owner_cols, posexplode("subsets").alias("segment", "signature")
    )
    with ScratchSpace(sets.sparkSession) as scratch:
        subsets = scratch.keep(subsets.withColumn("is_deletion", lit(False)))
        deletions = scratch.keep(
            entries.select(*owner_cols, inline("deletions"))
            .join(
                scratch.keep(subsets.select("signature").distinct()),
                "signature",
                "left_semi",
            )
            .withColumn("is_deletion", lit(True))
        )
        postings = subsets.unionByName(deletions)
        signature_stats = scratch.keep(
            postings.groupBy("signature")
            .agg(
                count_if(~col("is_deletion")).alias("subsets"),
                count_if("is_deletion").alias("deletions"),
                min_by("set_id", "oddness").alias("leader"),
                F.min("oddness").alias("oddness"),
            )
            .filter(col("subsets") + col("deletions") > 1)
        )
        return tables.keep(postings.drop("oddness").join(signature_stats, "signature"))


def _build_index_entries(
    visits: pa.RecordBatch, partition: UniversePartition
) -> pa.RecordBatch:
    values, sizes = flatten_list_array(visits["shingles"])
    sets = np.split(values.view(np.uint64), np.cumsum(sizes)[:-1])
    pairs = list(zip(sets, visits["band"].to_pylist()))
    subsets = [partition.subset_signatures(*pair) for pair in pairs]
    segments, signatures = zip(
        *(partition.deletion_signatures(*pair) for pair in pairs)
    )
    needed = [
        dict(_band_requirements(partition, len(shingles)))[band]
        for shingles, band in pairs
    ]
    deletions = to_struct(
        segment=np.concatenate(segments).astype(np.int32),
        signature=np.concatenate(signatures).view(np.int64),
    )
    return pa.record_batch(
        {
            "set_id": visits["set_id"],
            "band": visits["band"],
            "spare": pa.array(
                [2 * len(s) - n for s, n in zip(subsets, needed)], pa.int32()
            ),
            "oddness": visits["oddness"],
            "subsets": _to_hash_lists(subsets),
            "deletions": to_list_array(deletions, sizes),
        }
    )


def _select_probes(postings: DataFrame) -> DataFrame:
    """Select the posting lists each set must probe, using a greedy lowest-cost allocation.

    A segment's first unit matches identical subsets. Its second matches subsets with one shingle
    added or removed; it is only valid together with the first, so it never costs less. Dropping the
    ``spare`` most expensive units leaves the required number. Segments with no postings cost zero.
    """

    def make_probe(unit: int, reads_deletions: bool, cost: Column) -> Column:
        fields = lit(unit).alias("unit"), lit(reads_deletions).alias("is_deletion")
        return struct(*fields, cost.alias("cost"))

    subset_probes = F.array(
        make_probe(1, False, col("subsets") - 1), make_probe(2, True, col("deletions"))
    )
    deletion_probes = F.array(make_probe(2, False, col("subsets")))
    probes = when(col("is_deletion"), deletion_probes).otherwise(subset_probes)
    segment_window = Window.partitionBy("set_id", "band", "segment")
    cost1, cost2 = (
        F.sum(when(col("unit") == n, col("cost"))).over(segment_window) for n in (1, 2)
    )
    unit_cost = when(col("unit") == 1, cost1).otherwise(greatest(cost1, cost2))
    rank_window = Window.partitionBy("set_id", "band").orderBy(
        desc("price"), desc("unit"), "segment"
    )
    passthrough_cols = [
        "set_id",
        "band",
        "segment",
        "spare",
        "signature",
        "leader",
        "oddness",
    ]
    return (
        postings.repartition("set_id", "band")
        .select(*passthrough_cols, inline(probes))
        .withColumn("price", unit_cost)
        .withColumn("place", dense_rank().over(rank_window))
        .filter((col("place") > col("spare")) & (col("cost") > 0))
        .select("set_id", "signature", "is_deletion", "leader", "oddness")
    )


def _verify_against_leaders(
    sets: DataFrame, probes: DataFrame, partition: UniversePartition
) -> DataFrame:
    """Label each set that has a candidate with its leader's id if they match, else its own id."""
    leaders = probes.groupBy("set_id").agg(min_by("leader", "oddness").alias("leader"))
    leader_sets = sets.select(
        col("set_id").alias("leader"), col("shingles").alias("theirs")
    )
    size = F.size("shingles").cast("long")
    overlap = F.size(array_intersect("shingles", "theirs")).cast("long")
    return (
        sets.join(leaders, "set_id")
        .join(leader_sets, "leader")
        .select(
            "set_id",
            "leader",
            partition.is_link(overlap, size + F.size("theirs")).alias("linked"),
            greatest(size, lit(_BLOCK_SHINGLES // _BLOCK_SETS)).alias("load"),
        )
        .withColumn(
            "label", when(col("linked"), col("leader")).otherwise(col("set_id"))
        )
    )


def _find_remaining_edges(
    sets: DataFrame,
    members: DataFrame,
    postings: DataFrame,
    probes: DataFrame,
    partition: UniversePartition,
    tables: ScratchTables,
) -> DataFrame:
    """Return edges ``(a, b)`` between labels that connect the matches leader verification missed.

    A *family* is a group of sets with the same ``leader`` and ``linked`` values.
    """
    family_sizes = tables.keep(
        members.groupBy("leader", "linked").agg(F.sum("load").alias("load"))
    )
    block_idx = pmod(xxhash64("set_id"), ceil(col("load") / _BLOCK_SHINGLES))
    assignments = tables.keep(
        members.drop("load")
        .join(family_sizes, ["leader", "linked"])
        .select(
            "set_id",
            "label",
            struct("linked", "load", "leader").alias("family"),
            xxhash64("leader", "linked", block_idx).alias("block"),
        )
    )
    with ScratchSpace(sets.sparkSession) as scratch:
        pairs = tables.keep(
            _candidate_block_pairs(assignments, postings, probes, scratch)
        )
    block_ids = pairs.select(
        explode(F.array("block", "other_block")).alias("block")
    ).distinct()
    blocks = tables.keep(
        sets.join(assignments.join(block_ids, "block", "left_semi"), "set_id")
        .groupBy("block")
        .agg(
            collect_list(struct("label", "shingles")).alias("sets"),
            F.sum(F.size("shingles")).alias("load"),
        )
    )
    return _find_edges_between_blocks(pairs, blocks, partition, tables)


def _find_edges_between_blocks(
    pairs: DataFrame,
    blocks: DataFrame,
    partition: UniversePartition,
    tables: ScratchTables,
) -> DataFrame:
    """Verify each pair of blocks and return the resulting edges ``(a, b)``.

    Only the smaller block of each pair is replicated. Pairs can still far outnumber blocks, so
    verification runs in passes that each replicate about twice the total size of the blocks.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_pairs = zip(batch["sets"], batch["other_sets"])
            edges = [
                find_spanning_edges(left.values, right.values, partition)
                for left, right in block_pairs
            ]
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), names=["a", "b"])

    block_sizes = blocks.select("block", struct("load", "block").alias("one"))
    smaller = least("one", "other")
    larger = greatest("one", "other")
    pairs = tables.keep(
        pairs.join(block_sizes, "block")
        .join(block_sizes.toDF("other_block", "other"), "other_block")
        .select(smaller["load"], smaller["block"], larger["block"])
        .toDF("load", "block", "other_block")
    )
    num_passes = (
        _sum_column(pairs, "load")
        // max(2 * _sum_column(blocks, "load"), _PASS_SHINGLES)
        + 1
    )
    block_sets = blocks.select("block", "sets")

    def run_pass(pass_idx: int) -> DataFrame:
        joined = (
            pairs.filter(
                pmod(xxhash64("block", "other_block"), lit(num_passes)) == pass_idx
            )
            .join(block_sets, "block")
            .join(block_sets.toDF("other_block", "other_sets"), "other_block")
        )
        edges = map_arrow_partitions(
            joined.select("sets", "other_sets"), verify_pairs, "a bigint, b bigint"
        )
        return tables.keep(edges.distinct())

    return reduce(DataFrame.unionByName, map(run_pass, range(num_passes)))


def _sum_column(rows: DataFrame, column: str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def _candidate_block_pairs(
    assignments: DataFrame,
    postings: DataFrame,
    probes: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the block pairs containing a candidate pair not yet known to be connected.

    A match can be found from either side, so only the family that sorts lower needs to probe. The
    largest linked family in a posting list therefore never scans it, regardless of its block count.
    """
    join_keys = ["signature", "is_deletion"]
    block_key = struct("family", "block")

    def to_block_level(rows: DataFrame, alias: str) -> DataFrame:
        return (
            rows.join(assignments, "set_id")
            .select(*join_keys, block_key.alias(alias))
            .distinct()
        )

    def should_probe(other: str) -> Column:
        is_connected = col("own.family.linked") & (
            col("own.family") == col(other)["family"]
        )
        return (col("own") <= col(other)) & ~is_connected

    block_postings = scratch.keep(to_block_level(postings, "other"))
    max_blocks = scratch.keep(
        block_postings.groupBy(join_keys).agg(F.max("other").alias("greatest"))
    )
    block_probes = to_block_level(probes, "own").join(max_blocks, join_keys)
    return (
        scratch.keep(block_probes.filter(should_probe("greatest")).drop("greatest"))
        .join(block_postings, join_keys)
        .filter(should_probe("other"))
        .select("own.block", col("other.block").alias("other_block"))
        .distinct()
    )


def find_spanning_edges(
    block: pa.StructArray, other: pa.StructArray, partition: UniversePartition
) -> np.ndarray:
    """Return a ``(2, n)`` array of label edges that spans all matches between two blocks."""
    (values, sizes), (other_values, other_sizes) = (
        flatten_list_array(side.field("shingles")) for side in (block, other)
    )
    shared_shingles = np.intersect1d(values, other_values)
    overlap = np.zeros((len(block), len(other)), np.int64)
    for start in range(0, len(shared_shingles), _PRODUCT_COLUMNS):
        columns = shared_shingles[start : start + _PRODUCT_COLUMNS]
        left = _incidence_matrix(values, sizes, columns)
        overlap += (
            left @ _incidence_matrix(other_values, other_sizes, columns).T
        ).astype(np.int64)
    rows, columns = np.nonzero(partition.is_link(overlap, sizes[:, None] + other_sizes))
    labels, other_labels = (side.field("label").to_numpy() for side in (block, other))
    return np.array(local_connected_components(labels[rows], other_labels[columns]))


def _incidence_matrix(
    values: np.ndarray, sizes: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    col_idx = np.searchsorted(columns, values).clip(max=len(columns) - 1)
    is_present = columns[col_idx] == values
    matrix = np.zeros((len(sizes), len(columns)), np.float32)
    matrix[list_parent_indices(sizes)[is_present], col_idx[is_present]] = 1
    return matrix
