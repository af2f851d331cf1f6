"""A counting quotient filter in the rank-and-select layout (Pandey, Bender, Johnson and Patro, SIGMOD 2017)."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tendershare.llm.arrays import changes

_MAX_LOAD = 0.9


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints.

    A fingerprint's high bits (the quotient) select its home slot; only the remainder is stored. Remainders with the
    same quotient form a sorted run, which starts at the home slot unless shifted by earlier runs. The n-th set bit in
    ``occupied`` corresponds to the run ending at the n-th set bit in ``run_ends``. Empty slots have a count of zero.

    A sequential scan recovers all fingerprints in sorted order, so filters can be merged and resized losslessly.
    """

    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        """Build a minimally sized filter from sorted ``bits``-bit fingerprints, summing the counts of duplicates."""
        group_starts = np.flatnonzero(changes(fingerprints))
        fingerprints = fingerprints[group_starts]
        counts = np.add.reduceat(counts, group_starts, dtype=np.uint64)
        quotient_bits = min(
            max(int(group_starts.size / _MAX_LOAD).bit_length(), 1), bits
        )
        remainder_bits = bits - quotient_bits
        home_slots = (fingerprints >> np.uint64(remainder_bits)).astype(np.int64)
        ranks = np.arange(group_starts.size)
        slots = np.maximum.accumulate(home_slots - ranks) + ranks
        size = max(1 << quotient_bits, slots.max(initial=0) + 1)
        result = cls(
            remainder_bits, *np.zeros((2, size), bool), *np.zeros((2, size), np.uint64)
        )
        result.occupied[home_slots] = True
        result.run_ends[slots] = np.roll(changes(home_slots), -1)
        result.remainders[slots] = fingerprints & np.uint64((1 << remainder_bits) - 1)
        result.counts[slots] = counts
        return result

    @classmethod
    def merge(cls, filters: Iterable["QuotientFilter"], bits: int) -> "QuotientFilter":
        """Merge filters of any size, summing their counts. Uses a stable sort to merge the presorted entries."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        return cls.build(fingerprints[order], counts[order], bits)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        slots = np.flatnonzero(self.counts)
        is_run_end = self.run_ends[slots]
        quotients = np.flatnonzero(self.occupied)[
            np.cumsum(is_run_end) - is_run_end
        ].astype(np.uint64)
        return (
            quotients << np.uint64(self.remainder_bits) | self.remainders[slots],
            self.counts[slots],
        )

    def to_bytes(self) -> bytes:
        """Serialize as a header, four flag bits per slot, the remainders of used slots, and counts greater than one."""
        used, repeated = self.counts > 0, self.counts > 1
        header = np.array([self.remainder_bits, used.size], np.uint64)
        flags = np.packbits([self.occupied, self.run_ends, used, repeated])
        return b"".join(
            part.tobytes()
            for part in (header, flags, self.remainders[used], self.counts[repeated])
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        """Deserialize a filter written by ``to_bytes``."""
        remainder_bits, size = np.frombuffer(data, np.uint64, 2).tolist()
        flags = np.frombuffer(data, np.uint8, (size + 1) // 2, offset=16)
        occupied, run_ends, used, repeated = (
            np.unpackbits(flags, count=4 * size).view(bool).reshape(4, size)
        )
        payload = np.frombuffer(data, np.uint64, offset=16 + flags.size)
        remainders = np.zeros(size, np.uint64)
        counts = used.astype(np.uint64)
        remainders[used], counts[repeated] = np.split(payload, [used.sum()])
        return cls(remainder_bits, occupied, run_ends, remainders, counts)
