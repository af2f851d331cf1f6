"""NumPy helpers for ragged arrays in a flat buffer. Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Half-open ranges into a flat buffer. The spans of sequence ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(offsets.size - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def members(
    offsets: np.ndarray, seq_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each value in the given sequences, return its sequence's position in ``seq_indices`` and its flat index."""
    lengths = offsets[seq_indices + 1] - offsets[seq_indices]
    return np.repeat(np.arange(seq_indices.size), lengths), concat_ranges(
        offsets[seq_indices], lengths
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(values.size, bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of true values within each sequence."""
    continues_run = np.zeros(mask.size + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
    continues_run[offsets] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    ends = np.flatnonzero(mask > continues_run[1:]) + 1
    return Spans(starts, ends, np.searchsorted(starts, offsets))


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask that is true inside the ranges, which must be sorted and disjoint."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(boundaries.size - 1) % 2 == 1, np.diff(boundaries))


def window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``width`` values fits within one sequence."""
    return ranges_to_mask(
        offsets[:-1], np.maximum(offsets[1:] - width + 1, offsets[:-1]), offsets[-1]
    )


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), offsets.size - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract sorted, disjoint byte ranges into an Arrow binary array."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel()])
    return binary_array(data, boundaries).take(np.arange(1, boundaries.size - 1, 2))


def split_words(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Split each sequence on ASCII whitespace and return the word spans."""
    return runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        data.size, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty range."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _HASH_MULTIPLIER
    )
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_idx] - 1) // 8
    block_starts = np.repeat(starts[long_idx], n_tail_blocks) + 8 * concat_ranges(
        1, n_tail_blocks
    )
    remaining = np.repeat(ends[long_idx], n_tail_blocks) - block_starts
    tail_hashes = mix64(
        (blocks[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        - remaining.view(np.uint64) * _HASH_MULTIPLIER
    )
    hashes[long_idx] = mix64(
        hashes[long_idx]
        + np.add.reduceat(tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1])
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position. Each input hash covers ``current_width`` values.

    The width doubles with each pass. Windows cross sequence boundaries; see ``window_start_mask``.
    """
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined[:-step] += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes
