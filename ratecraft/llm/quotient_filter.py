"""A counting quotient filter (Pandey et al., 2017), built in bulk so that it has no empty slots."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

SCHEMA = "quotient_bits int, remainder_bits int, occupieds binary, runends binary, remainders binary, counters binary"


class QuotientFilter(NamedTuple):
    """An exact multiset of fingerprints.

    A fingerprint's high bits (the quotient) are stored implicitly by setting a bit in ``occupieds``. Its low bits are
    stored in ``remainders``, in one sorted run per quotient, and ``runends`` marks the last slot of each run.
    ``counters`` holds a slot index and a count only for fingerprints that occur more than once.
    """

    quotient_bits: int
    remainder_bits: int
    occupieds: bytes
    runends: bytes
    remainders: bytes
    counters: bytes


def build(fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
    """Build a filter from sorted, distinct, non-negative fingerprints, with roughly one quotient per fingerprint."""
    quotient_bits = max(len(fingerprints) - 1, 0).bit_length()
    remainder_bits = max(
        int(fingerprints.max(initial=0)).bit_length() - quotient_bits, 0
    )
    quotients = fingerprints >> remainder_bits
    occupieds = np.zeros(2**quotient_bits, bool)
    occupieds[quotients] = True
    runends = np.diff(quotients, append=-1) != 0
    remainders = (fingerprints[:, None] >> np.arange(remainder_bits)) & 1
    counter_slots = np.flatnonzero(counts > 1)
    packed = (np.packbits(bits).tobytes() for bits in (occupieds, runends, remainders))
    counters = np.array([counter_slots, counts[counter_slots]], "<i8").tobytes()
    return QuotientFilter(quotient_bits, remainder_bits, *packed, counters)


def entries(held: QuotientFilter) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted fingerprints and their counts. The k-th run belongs to the k-th occupied quotient."""
    occupieds, runends, bits = (
        np.unpackbits(np.frombuffer(packed, np.uint8))
        for packed in (held.occupieds, held.runends, held.remainders)
    )
    quotients = np.repeat(
        np.flatnonzero(occupieds), np.diff(np.flatnonzero(runends), prepend=-1)
    )
    n_slots = len(quotients)
    width = held.remainder_bits
    remainders = bits[: n_slots * width].reshape(n_slots, width) @ (
        1 << np.arange(width)
    )
    counter_slots, counter_values = np.frombuffer(held.counters, "<i8").reshape(2, -1)
    counts = np.ones(n_slots, np.int64)
    counts[counter_slots] = counter_values
    return quotients << width | remainders, counts


def merge(filters: Iterable[QuotientFilter]) -> QuotientFilter:
    """Merge one or more filters of any size by summing their counts. The merge is lossless and needs no rehashing."""
    fingerprints, counts = map(np.concatenate, zip(*map(entries, filters)))
    # Each filter is already sorted, and a stable sort merges presorted runs.
    order = np.argsort(fingerprints, kind="stable")
    group_starts = np.flatnonzero(np.diff(fingerprints[order], prepend=-1))
    return build(
        fingerprints[order][group_starts], np.add.reduceat(counts[order], group_starts)
    )
