"""A bounded-size Bloom filter for pre-filtering wide rows before a shuffle join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, xxhash64

from feedbackmart.llm.tasks import make_batch_udf

# Each cell is 64 bits, which caps the filter at 32 MB.
_MAX_CELLS = 1 << 22
_KEYS_PER_CELL = 2


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Keep all rows whose ``join_key`` is in the materialized ``keys_df``, plus false positives.

    Each key sets two bits in one cell. Beyond tens of millions of keys the filter saturates and
    the false positive rate rises. The downstream join must always remove the false positives.
    """
    bitset = np.zeros(min(keys_df.count() // _KEYS_PER_CELL + 1, _MAX_CELLS), np.int64)
    cell_index = pmod(xxhash64(join_key), lit(len(bitset))).alias("cell")
    bitmask = expr(
        f"shiftleft(1L, hash(`{join_key}`, 1)) | shiftleft(1L, hash(`{join_key}`, 2))"
    )
    cell_masks = (
        keys_df.groupBy(cell_index).agg(bit_or(bitmask).alias("bits")).toArrow()
    )
    bitset[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    broadcast_bitset = df.sparkSession.sparkContext.broadcast(bitset)

    def might_contain(cell_index: pa.Array, bitmask: pa.Array) -> pa.Array:
        return pa.array(
            ~broadcast_bitset.value[cell_index.to_numpy()] & bitmask.to_numpy() == 0
        )

    return df.filter(
        make_batch_udf(df.sparkSession, might_contain, "boolean")(cell_index, bitmask)
    )
