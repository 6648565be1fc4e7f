"""Bloom filter joins that drop rows during a scan when the key set may be too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

# At most this many blocks (two longs each) are broadcast. The false positive rate is about 1% at ten million keys.
NUM_BLOCKS = 1 << 21


def _block_and_mask(key: str, num_blocks: int) -> tuple[Column, Column]:
    """Return a key's block index and the mask of the three bits it sets in that block."""
    mask_expr = " | ".join(
        f"shiftleft(1L, shiftright(hash(`{key}`), {shift}) & 63)"
        for shift in (0, 6, 12)
    )
    return pmod(xxhash64(key), lit(num_blocks)), expr(mask_expr)


def _join_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, num_blocks: int, how: str
) -> DataFrame:
    block, mask = _block_and_mask(key, num_blocks)
    bloom = keys_df.groupBy(block.alias("_block")).agg(bit_or(mask).alias("_bits"))
    might_contain = (block == col("_block")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(broadcast(bloom), might_contain, how)


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, key: str, num_blocks: int = NUM_BLOCKS
) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys_df``, plus a few false positives, so an exact join must follow.

    The keys are aggregated into a blocked Bloom filter. Only non-empty blocks are broadcast, and rows are tested in
    the scan's generated code. The query plan is the same for any number of keys.
    """
    return _join_bloom_filter(df, keys_df, key, num_blocks, "left_semi")


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, key: str, num_blocks: int = NUM_BLOCKS
) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` drops. None of them has its ``key`` in ``keys_df``."""
    return _join_bloom_filter(df, keys_df, key, num_blocks, "left_anti")
