"""A bitmap prefilter that lets unaffected documents skip the shuffle when per-document decisions are applied."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

FILTER_BITS = 1 << 26


def split_affected(
    rows: DataFrame, decided: DataFrame, filter_bits: int = FILTER_BITS
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` may be in the materialized table `decided` and those whose key is not.

    Keys are hashed into a bitmap, which is broadcast as at most `filter_bits` / 64 rows. With more than
    `filter_bits` / 2 keys, the filter is not selective enough to justify scanning `rows` twice, so all rows are
    returned as possibly affected.
    """
    if decided.count() > filter_bits // 2:
        return rows, rows.limit(0)
    bit_position = pmod(xxhash64("key"), lit(filter_bits))
    word_index = shiftright(bit_position, 6).alias("word")
    bit_offset = (bit_position % 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    bitmap_df = decided.groupBy(word_index).agg(bit_or(mask).alias("bits"))
    joined_df = rows.select("*", word_index).join(broadcast(bitmap_df), "word", "left")
    is_set = bit_get("bits", bit_offset).eqNullSafe(1)
    return (
        joined_df.filter(is_set)[rows.columns],
        joined_df.filter(~is_set)[rows.columns],
    )
