"""Join pre-filtering, to avoid shuffling rows that cannot match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of broadcast rows, regardless of key count. Each holds one 64-bit word.
FILTER_WORDS = 1 << 18


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches on the columns of `keys`.

    The key columns must have the same types on both sides. The Bloom filter has a fixed size, so
    more keys mean more false positives for an exact join to resolve.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.withColumn("_word", word_index).join(
        broadcast(bloom_df), "_word", "left"
    )
    may_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    candidates_df = joined_df.filter(may_match)
    unmatched_df = joined_df.filter(~may_match)
    return candidates_df.select(*df.columns), unmatched_df.select(*df.columns)
