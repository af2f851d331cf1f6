"""Find duplicate substrings using a suffix array and the Burrows-Wheeler transform (BWT).

The LCP array is computed breadth-first, as in Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common
prefix array based on the Burrows-Wheeler transform" (2013). The text is treated as cyclic, so no sentinel is needed.
"""

import numpy as np

from tendershare.llm.arrays import changes, sliding_uint64, concat_ranges


def substring_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Assign class ids so that two positions share an id if and only if their ``length``-byte substrings are equal."""
    suffix_array = sort_suffixes(text, length)
    classes = np.empty(text.size, np.int32)
    classes[suffix_array] = np.cumsum(
        bounded_common_prefixes(text[suffix_array - 1], length) < length
    )
    return classes


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by at least their first ``depth`` bytes, using prefix doubling."""
    bits = text.size.bit_length()
    keys = sliding_uint64(np.resize(text, text.size + 4))[
        : text.size
    ].byteswap() >> np.uint64(32)
    prefix_length = 4
    positions = np.arange(text.size, dtype=np.uint64)
    while True:
        if (
            max(2 * bits, 32) + bits <= 64
        ):  # Sorting packed integers is several times faster than argsort.
            packed = np.sort(keys << np.uint64(bits) | positions)
            order = (packed & np.uint64((1 << bits) - 1)).view(np.int64)
            keys = packed >> np.uint64(bits)
        else:
            order = np.argsort(keys)
            keys = keys[order]
        if prefix_length >= depth:
            return order
        ranks = np.empty(text.size, np.uint32)
        ranks[order] = np.cumsum(changes(keys), dtype=np.uint32)
        keys = np.left_shift(ranks, bits, dtype=np.uint64) | np.roll(
            ranks, -prefix_length
        )
        prefix_length *= 2


def bounded_common_prefixes(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Level ``n`` holds intervals of suffixes with a common ``n``-byte prefix. Extending an interval backwards by each
    byte in its BWT range yields intervals with a common prefix of ``n + 1`` bytes. If one of these ends at an unvisited
    boundary, the LCP at that boundary is exactly ``n``. Only those intervals are extended further, up to ``max_lcp``.
    """
    size = bwt.size
    order = np.argsort(bwt, kind="stable")
    # LF mapping (the row of the suffix starting one byte earlier), and the previous and next rows with the same byte.
    lf_map = np.empty(size, np.int64)
    prev_row = np.full(size, -1, np.int32)
    next_row = np.full(size, size, np.int32)
    lf_map[order] = np.arange(size)
    repeat_idx = np.flatnonzero(~changes(bwt[order]))
    prev_row[order[repeat_idx]], next_row[order[repeat_idx - 1]] = (
        order[repeat_idx - 1],
        order[repeat_idx],
    )
    run_ids = np.cumsum(changes(bwt), dtype=np.int32) - 1
    run_offsets = np.append(np.flatnonzero(changes(bwt)), size)

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    first, last = np.array([0]), np.array([size - 1])
    for level in range(max_lcp):
        if not first.size:
            break
        # Most intervals fall within a single run of equal bytes and have one extension. Scan the rest run by run.
        multi_run_idx = np.flatnonzero(run_ids[first] != run_ids[last])
        lo, hi = first[multi_run_idx], last[multi_run_idx]
        n_runs = run_ids[hi] - run_ids[lo] + 1
        run_idx = concat_ranges(run_ids[lo], n_runs)
        lo = np.repeat(lo, n_runs)
        hi = np.repeat(hi, n_runs)
        run_first = np.maximum(run_offsets[run_idx], lo)
        run_last = np.minimum(run_offsets[run_idx + 1] - 1, hi)
        first = np.concatenate(
            [lf_map[first], np.sort(lf_map[run_first[prev_row[run_first] < lo]])]
        )
        last = np.concatenate(
            [lf_map[last], np.sort(lf_map[run_last[next_row[run_last] > hi]])]
        )
        unvisited = lcp[last + 1] == max_lcp
        unvisited[multi_run_idx] = False
        first, last = first[unvisited], last[unvisited]
        lcp[last + 1] = level
    return lcp[:-1]
