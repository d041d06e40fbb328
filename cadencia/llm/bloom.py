"""A Bloom filter of 64-bit hashes, stored as a small table, to prefilter rows before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

# Maximum number of 64-bit rows in the filter. Gives a 2% false positive rate at 7 million hashes.
FILTER_ROWS = 2**20


def build_bloom_filter(df: DataFrame, hash_col: Column) -> DataFrame:
    """Build a Bloom filter over `hash_col`. Its size is bounded, so it is always broadcast."""
    bucket, mask = _bucket_and_mask(hash_col)
    return broadcast(df.groupBy(bucket.alias("row")).agg(bit_or(mask).alias("bits")))


def apply_bloom_filter(
    bloom_filter: DataFrame, df: DataFrame, hash_col: Column
) -> DataFrame:
    """Return all rows whose hash was added to the filter, plus possible false positives."""
    bucket, mask = _bucket_and_mask(hash_col)
    might_contain = (bucket == col("row")) & (col("bits").bitwiseAND(mask) == mask)
    return df.join(bloom_filter, might_contain, "left_semi")


def _bucket_and_mask(hash_col: Column) -> tuple[Column, Column]:
    """Return a hash's bucket in the filter and the mask of the four bits it sets there."""
    positions = [
        shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in (32, 38, 44, 50)
    ]
    masks = [call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions]
    return pmod(hash_col, lit(FILTER_ROWS)), reduce(
        lambda acc, x: acc.bitwiseOR(x), masks
    )
