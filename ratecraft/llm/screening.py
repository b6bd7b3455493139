"""Prefilter rows to avoid shuffling most texts when joining to an exception table that is too large to broadcast.

The table's join keys go into a blocked Bloom filter (Putze et al., 2007), which is built and probed with built-in
functions and never exceeds the broadcast limit. Only rows that pass the filter need the actual join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit

from ratecraft.operators.joins import broadcast_limit

# Each 64-bit word of the filter is broadcast as a row of this size.
_BYTES_PER_WORD = 32
_HASHES_PER_KEY = 3
# These load factors give false positive rates of about 1% and 50%, respectively.
_ROOMY_KEYS_PER_WORD, _FULL_KEYS_PER_WORD = 4, 32


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose join key may be in the materialised ``table`` and rows whose key definitely is not.

    Each row appears in exactly one output. Matching is null-safe, and both sides must have the same key types.
    If the table would saturate the largest allowed filter, none is built and all rows are possible matches.
    """
    n_keys = table.count()
    n_words = min(
        n_keys // _ROOMY_KEYS_PER_WORD + 1,
        broadcast_limit(df.sparkSession) // _BYTES_PER_WORD,
    )
    if n_keys >= n_words * _FULL_KEYS_PER_WORD:
        return df, df.filter(lit(False))
    key_sql = ", ".join(on)
    word_index = expr(f"pmod(xxhash64({key_sql}), {n_words})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, pmod(hash({key_sql}, {bit}), 64))"
            for bit in range(_HASHES_PER_KEY)
        )
    )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop(*bloom_filter.columns), probed.filter(
        ~may_match
    ).drop(*bloom_filter.columns)
