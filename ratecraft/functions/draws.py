"""Deterministic random draws computed from a row's key and a seed.

Unlike ``rand()``, they do not depend on row order or partitioning, so task retries and reruns
produce the same values.
"""

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from ratecraft.functions.columns import ColumnOrName, band

DEFAULT_SEED = 42

_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(16))
)

# Increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def key_hash(key: ColumnOrName, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a 64-bit hash of the key. Different salts give independent hashes."""
    return xxhash64(lit(salt), lit(seed), key)


def uniform(key: ColumnOrName, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform draw from [0, 1) for each key."""
    return shiftrightunsigned(key_hash(key, salt, seed), 11) / float(2**53)


def bootstrap_count(key: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """Return the number of times a row appears in one bootstrap resample, drawn from Poisson(1)."""
    return band(uniform(key, "bootstrap", seed), _POISSON_CDF)


def mix_bits(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    bits = (bits ^ (bits >> np.uint64(30))) * _MULTIPLIERS[0]
    bits = (bits ^ (bits >> np.uint64(27))) * _MULTIPLIERS[1]
    return bits ^ (bits >> np.uint64(31))


def bootstrap_weights(hashes: np.ndarray, n_replicates: int) -> np.ndarray:
    """Return Poisson(1) counts as uint8, one row per hash and one column per replicate. Each uses 16 random bits."""
    offsets = np.arange(1, (n_replicates + 3) // 4 + 1, dtype=np.uint64) * _INCREMENT
    slots_per_count = np.diff(
        np.rint(np.multiply(_POISSON_CDF, 2**16)), prepend=0
    ).astype(int)
    count_lookup = np.repeat(
        np.arange(len(_POISSON_CDF), dtype=np.uint8), slots_per_count
    )
    # Process in chunks small enough to fit in the CPU cache.
    chunks = np.array_split(
        hashes.astype(np.uint64), 1 + len(hashes) * len(offsets) // 20_000
    )
    counts = [
        count_lookup.take(mix_bits(chunk[:, None] + offsets).view(np.uint16))
        for chunk in chunks
    ]
    return np.concatenate(counts)[:, :n_replicates]


def shuffled_positions(
    positions: np.ndarray, size: int, perm_ids: np.ndarray, seed: int = DEFAULT_SEED
) -> np.ndarray:
    """Map each position through the random permutations of ``range(size)`` identified by ``perm_ids``.

    Uses a Feistel network over a slightly larger range, with cycle walking for out-of-range
    results (Black and Rogaway, 2002), so no task has to hold a full permutation in memory.
    """
    half_bits = max(4, ((size - 1).bit_length() + 1) // 2)
    if half_bits > 16:
        raise ValueError(f"At most 2**32 positions can be shuffled, not {size}")
    mult1, mult2 = (
        np.uint32(multiplier & np.uint64(0xFFFFFFFF)) for multiplier in _MULTIPLIERS
    )

    def permute(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        left = values >> half_bits
        right = values & (2**half_bits - 1)
        for _ in range(6):
            keys = keys * mult2 + mult1
            mixed = (right + keys) * mult1
            left, right = right, left ^ (
                (mixed ^ (mixed >> 15)) * mult2 >> (32 - half_bits)
            )
        return (left << half_bits) | right

    keys = mix_bits(
        (perm_ids.astype(np.uint64) + np.uint64(seed << 32)) * _INCREMENT
    ).astype(np.uint32)
    result = permute(positions.astype(np.uint32)[:, None], keys).ravel()
    out_of_range = np.flatnonzero(result >= size)
    while out_of_range.size:
        result[out_of_range] = permuted = permute(
            result[out_of_range], keys[out_of_range % len(keys)]
        )
        out_of_range = out_of_range[permuted >= size]
    return result.astype(np.int64).reshape(len(positions), len(perm_ids))
