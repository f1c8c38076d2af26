"""Bloom filter pre-filtering for joins on `id`, to avoid shuffling rows that cannot match."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere import settings

_IDS_PER_WORD = 4
_BITS_PER_ID = 5
_WORD_ROW_BYTES = 24


def split_by_bloom_filter(
    df: DataFrame, ids: DataFrame, id_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `id` may be in `ids` and rows whose `id` is definitely not.

    The `id_count` ids are broadcast as a Bloom filter, in which each sets a few bits of one 64-bit word. The first
    DataFrame has every match, with a false positive rate under 1%, so an exact check must follow. The filter never
    exceeds the configured broadcast size: beyond that capacity, the false positive rate rises instead.
    """
    max_words = settings.BROADCAST_BYTES.get(df.sparkSession) // _WORD_ROW_BYTES
    key = F.col("id").cast("bigint")
    word_index = F.pmod(
        F.xxhash64(key), max(min(id_count // _IDS_PER_WORD, max_words), 1)
    )
    bitmask = reduce(
        Column.bitwiseOR, (_hash_to_bitmask(key, seed) for seed in range(_BITS_PER_ID))
    )
    bloom_filter = F.broadcast(
        ids.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_filter, may_match, "left_semi"), df.join(
        bloom_filter, may_match, "left_anti"
    )


def _hash_to_bitmask(key: Column, seed: int) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(key, F.lit(seed)), 64)
    )
