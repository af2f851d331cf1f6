"""SimHash fingerprints of sliding windows, and a multi-index that finds every fingerprint within a Hamming radius."""

import numpy as np

from tendershare.llm.arrays import members, lengths_to_offsets

_N_BLOCKS, _BLOCK_BITS = 4, 16
_BLOCK_VALUES = 1 << _BLOCK_BITS
# Each bit rotation gives a different partitioning of a fingerprint into blocks.
_ROTATIONS = (0, _BLOCK_BITS // 2)


class RollingSimHash:
    """Per-bit prefix sums over 64-bit hashes. Any window's fingerprint is computed from the difference of two sums."""

    def __init__(self, hashes: np.ndarray, max_window_length: int):
        self._counter = np.min_scalar_type(max_window_length)
        bits = np.unpackbits(np.append(np.uint64(0), hashes).view(np.uint8)).astype(
            self._counter, copy=False
        )
        # Each uint64 packs several counters. They can overflow into each other, but window differences remain exact.
        self._totals = bits.reshape(-1, 64).view(np.uint64).cumsum(axis=0)

    def sliding(self, length: int) -> np.ndarray:
        """Return the fingerprints of all sliding windows of ``length`` hashes."""
        return self._majority(self._totals[length:] - self._totals[:-length], length)

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the fingerprints of the windows defined by ``starts`` and ``lengths``."""
        return self._majority(
            self._totals[starts + lengths] - self._totals[starts], lengths[:, None]
        )

    def _majority(
        self, bit_counts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        return np.packbits(bit_counts.view(self._counter) > lengths // 2).view(
            np.uint64
        )


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within Hamming distance ``radius`` differ by at most ``radius // 4`` bits in at least one of their
    four blocks. Each fingerprint is indexed under every block value within that distance of its own, so a search
    reads four posting lists and has no false negatives.

    For any block partitioning, the sum of the minimum per-block distances is a lower bound on a query's distance to
    any indexed fingerprint. Queries whose lower bound exceeds the radius are pruned before reading the posting lists.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._lists = []
        self._nearest = {
            shift: list(map(_distances_to_nearest, _split_blocks(fingerprints, shift)))
            for shift in _ROTATIONS
        }
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _N_BLOCKS
        ).astype(np.uint16)
        for block in _split_blocks(fingerprints):
            keys = (block[:, None] ^ masks).ravel()
            offsets = lengths_to_offsets(
                np.bincount(keys, minlength=_BLOCK_VALUES)
            ).astype(np.min_scalar_type(keys.size))
            postings = np.argsort(keys, kind="stable") // masks.size
            self._lists.append(
                (offsets, postings.astype(np.min_scalar_type(block.size)))
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query and fingerprint indices for all pairs within the radius. A pair may appear up to four times."""
        query_ids, matches = np.arange(queries.size), []
        for shift, tables in self._nearest.items():
            lower_bounds = sum(
                distances.take(block)
                for distances, block in zip(tables, _split_blocks(queries, shift))
            )
            candidates = np.flatnonzero(lower_bounds <= self._radius)
            query_ids, queries = query_ids[candidates], queries[candidates]
        for block, (offsets, postings) in zip(_split_blocks(queries), self._lists):
            query_indices, posting_indices = members(offsets, block.astype(np.intp))
            fingerprint_ids = postings.take(posting_indices)
            distance = np.bitwise_count(
                queries.take(query_indices) ^ self._fingerprints.take(fingerprint_ids)
            )
            within_radius = np.flatnonzero(distance <= self._radius)
            matches.append(
                (
                    query_ids[query_indices[within_radius]],
                    fingerprint_ids[within_radius],
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))


def _split_blocks(fingerprints: np.ndarray, rotation: int = 0) -> np.ndarray:
    if rotation:
        fingerprints = (fingerprints << rotation) | (fingerprints >> (64 - rotation))
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T


def _distances_to_nearest(block: np.ndarray) -> np.ndarray:
    """Return the minimum Hamming distance from each possible block value to the values in ``block``."""
    values = np.arange(_BLOCK_VALUES)
    distances = np.full(_BLOCK_VALUES, _BLOCK_BITS, np.uint8)
    distances[block] = 0
    for bit in range(_BLOCK_BITS):
        distances = np.minimum(distances, distances.take(values ^ (1 << bit)) + 1)
    return distances
