"""Bloom filter pre-filtering that keeps non-matching rows of a large table out of the join shuffle.

The smaller table's join keys populate a blocked Bloom filter of bounded size, which is broadcast. Rows that fail it have
no match. The exact join removes false positives, so more keys increase the shuffle size but never change the result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# With ten million keys, the false positive rate is about 5%.
_WORD_BITS = 20
_BITS_PER_KEY = 4


def prefilter_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all ``rows`` that match ``other_df`` on ``keys``, plus some false positives."""
    return (
        _flag_possible_matches(rows, other_df, keys)
        .filter("_may_match")
        .drop("_may_match")
    )


def prefiltered_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left anti join that scans ``rows`` twice but shuffles only those that pass the Bloom filter."""
    flagged_df = _flag_possible_matches(rows, other_df, keys)
    may_match = col("_may_match")
    false_positives_df = flagged_df.filter(may_match).join(
        other_df, list(keys), "left_anti"
    )
    return (
        flagged_df.filter(~may_match).unionByName(false_positives_df).drop("_may_match")
    )


def _flag_possible_matches(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*[col(key).try_cast(dtypes[key]) for key in keys])
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    ]
    word_index = shiftrightunsigned(key_hash, 64 - _WORD_BITS)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter_df = other_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias("_may_match")
    return rows.join(
        broadcast(bloom_filter_df), word_index == col("_word"), "left"
    ).select(*rows.columns, may_match)
