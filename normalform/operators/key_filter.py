"""Bloom-style filtering by key, without shuffling the filtered rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, shiftrightunsigned, xxhash64

# The bitmap is capped at 2**20 64-bit words, regardless of the number of keys.
_WORD_BITS = 20


def split_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that may match `keys_df` and those that definitely do not.

    Rows are tested against a broadcast bitmap of key hashes, so rows with the same key stay
    together. The columns of `keys_df` must have the same names and types in `rows`.
    """
    key_hash = xxhash64(*keys_df.columns)
    bit_position = {
        "_word": shiftrightunsigned(key_hash, 64 - _WORD_BITS),
        "_bit": key_hash.bitwiseAND(63),
    }
    bitmask = expr("bit_or(shiftleft(1L, int(_bit))) AS _bits")
    bitmap_df = keys_df.withColumns(bit_position).groupBy("_word").agg(bitmask)
    joined_df = rows.withColumns(bit_position).join(
        broadcast(bitmap_df), "_word", "left"
    )
    is_set = expr("getbit(coalesce(_bits, 0L), int(_bit)) = 1")
    return joined_df.where(is_set).select(*rows.columns), joined_df.where(
        ~is_set
    ).select(*rows.columns)
