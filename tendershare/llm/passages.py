"""Co-locate all occurrences of a repeated window in one bounded shard, avoiding cross-shard comparisons.

Each window has an anchor (its minimizer): the n-gram within it that has the smallest hash. The anchor depends only on
the window's content, so identical windows have identical anchors. Consecutive windows usually share an anchor and form
a passage. A passage with a unique anchor cannot contain a duplicate; all others are partitioned by anchor. These hashes
are used only for routing. Duplicates are detected within each shard by comparing the text itself.

Anchors that are adjacent in some text form a group and share a shard, so a long duplicate is shuffled as one passage
instead of many overlapping ones. A high-frequency anchor gets its own group. If that group still exceeds the shard
capacity, it is salted across several shards, whose results are then merged by window digest.
"""

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    pmod,
    shiftleft,
    when,
    xxhash64,
)

from tendershare.llm import arrays, corpus
from tendershare.llm.arrays import changes, lengths_to_offsets, parent_indices

PASSAGE_SCHEMA = "anchor long, start int, n_windows int, uses int"

_POSITION = np.uint64(0xFFFFFFFF)
# Anchor groups and merged passages are confined to a block of this many window widths.
_WIDTHS_PER_BLOCK = 8
# Small groups are packed into a shard until its text reaches this many bytes per passage of capacity.
_BYTES_PER_PASSAGE = 400


class Passages(NamedTuple):
    """Runs of ``n_windows`` windows at ``start`` in text ``row``. ``uses`` counts the anchor's occurrences per run."""

    row: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    uses: np.ndarray


def anchored_passages(
    hashes: np.ndarray, offsets: np.ndarray, anchor_width: int, width: int
) -> Passages:
    """Group all windows into passages of at most ``width`` windows, given the n-gram hash at each position."""
    hashes = arrays.mix64(hashes)
    minimizers = hashes & ~_POSITION | np.arange(hashes.size, dtype=np.uint64)
    covered = anchor_width
    while covered < width:
        step = min(covered - anchor_width + 1, width - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    valid = arrays.window_start_mask(offsets, width)[: minimizers.size]
    occurrences = np.flatnonzero(valid & (changes(minimizers) | changes(valid)))
    rows = np.searchsorted(offsets, occurrences, "right") - 1
    anchors = hashes[minimizers[occurrences] & _POSITION]
    run_starts = np.flatnonzero(changes(anchors) | changes(rows))
    starts = occurrences[run_starts]
    rows = rows[run_starts]
    lengths = (
        np.minimum(np.append(starts[1:], valid.size), offsets[rows + 1] - width + 1)
        - starts
    )

    n_chunks = -(-lengths // width)
    run_idx = parent_indices(lengths_to_offsets(n_chunks))
    chunk_offsets = arrays.concat_ranges(0, n_chunks) * width
    return Passages(
        row=rows[run_idx],
        anchor=anchors[run_starts][run_idx].view(np.int64),
        start=(starts - offsets[rows])[run_idx] + chunk_offsets,
        n_windows=np.minimum(lengths[run_idx] - chunk_offsets, width),
        uses=np.diff(run_starts, append=occurrences.size)[run_idx],
    )


def shared_anchors(
    passages: DataFrame, key_cols: list[str], width: int, capacity: int
) -> DataFrame:
    """Return anchors that occur more than once, with their passage count (``crowd``) and partition key (``group``).

    An anchor's ``home`` is the block where it first occurs, with texts ordered by key hash. Anchors with the same
    ``home`` form one group, unless their combined passage count exceeds ``capacity``.
    """
    block = shiftleft(xxhash64(*key_cols), 24) + floor(
        col("start") / (_WIDTHS_PER_BLOCK * width)
    ) % (1 << 24)
    anchors = passages.groupBy("anchor").agg(
        count("*").alias("crowd"),
        F.max("uses").alias("uses"),
        F.min(block).alias("home"),
    )
    within_capacity = F.sum("crowd").over(Window.partitionBy("home")) <= capacity
    group = when(within_capacity, col("home")).otherwise(col("anchor"))
    return anchors.filter("crowd > 1 OR uses > 1").select(
        "anchor", "crowd", group.alias("group")
    )


def merge_adjacent_passages(
    passages: dict[str, np.ndarray], width: int
) -> dict[str, np.ndarray]:
    """Merge adjacent passages that have the same ``row``, ``group`` and block."""
    order = np.lexsort((passages["start"], passages["row"]))
    row, group, start, n_windows = (
        passages[name][order] for name in ("row", "group", "start", "n_windows")
    )
    is_boundary = (
        changes(row) | changes(group) | changes(start // (_WIDTHS_PER_BLOCK * width))
    )
    run_starts = np.flatnonzero(is_boundary | (start != np.roll(start + n_windows, 1)))
    return chosen(passages, order[run_starts]) | {
        "n_windows": np.add.reduceat(n_windows, run_starts)
    }


def chosen(columns: dict[str, np.ndarray], index: np.ndarray) -> dict[str, np.ndarray]:
    """Select the rows at ``index`` from every column."""
    return {name: values[index] for name, values in columns.items()}


def explode_struct_lists(batch: pa.RecordBatch, column: str) -> dict[str, np.ndarray]:
    """Explode a list-of-structs column into one array per field, plus the parent ``row``. Null lists are skipped."""
    entries = batch[column].flatten()
    rows = parent_indices(
        lengths_to_offsets(batch[column].value_lengths().fill_null(0).to_numpy())
    )
    return {
        field.name: entries.field(field.name).to_numpy() for field in entries.type
    } | {"row": rows}


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Return the bytes of each range. Ranges may overlap."""
    buffer = data.tobytes()
    return [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def digest_windows(windows: list[bytes]) -> list[bytes]:
    """Return a 128-bit cryptographic digest of each window."""
    return [hashlib.blake2b(window, digest_size=16).digest() for window in windows]


def map_shards(
    passages: DataFrame,
    fn: Callable[[pa.RecordBatch], Iterator[dict]],
    schema: str,
    capacity: int,
    salt_by: list[str],
) -> DataFrame:
    """Apply ``fn`` to shards of complete passage groups. Requires the ``group``, ``crowd`` and ``text`` columns.

    Passages whose ``crowd`` exceeds ``capacity`` are salted by the ``salt_by`` columns and flagged as ``divided``.
    """
    salt = pmod(xxhash64(*salt_by), ceil(col("crowd") / capacity))
    salted = passages.withColumns(
        {"group": xxhash64("group", salt), "divided": col("crowd") > capacity}
    )
    partitioned = (
        salted.drop("crowd").repartition("group").sortWithinPartitions("group")
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard in _rebatch_by_group(batches, capacity * _BYTES_PER_PASSAGE):
            yield from fn(shard)

    return corpus.map_batches(partitioned, process_partition, schema)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted rows at the first ``group`` boundary after every ``target_bytes`` of text."""
    pending = None
    for batch in batches:
        pending = pa.concat_batches([pending, batch]) if pending else batch
        group_starts = np.flatnonzero(changes(pending["group"].to_numpy()))
        splits = group_starts[
            changes(arrays.flatten(pending["text"])[1][group_starts] // target_bytes)
        ]
        yield from (
            pending.slice(start, end - start) for start, end in zip(splits, splits[1:])
        )
        pending = pending.slice(splits.max(initial=0))
    if pending:
        yield pending


def deduplicate_texts(
    shard: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a shard's distinct texts in first-seen order, and each row's dictionary index."""
    encoded = pc.dictionary_encode(shard["text"])
    return *arrays.flatten(encoded.dictionary), encoded.indices.to_numpy()


def span_mask(batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the text positions covered by the batch's ``spans``, which may overlap."""
    spans = explode_struct_lists(batch, "spans")
    starts, ends = (
        np.sort(offsets[spans["row"]] + spans[field]) for field in ("start", "end")
    )
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return arrays.ranges_to_mask(starts, ends, offsets[-1])


def summarize_removed_spans(
    removed_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's count of removed positions, and the ``start`` and ``end`` of its maximal removed spans."""
    runs = arrays.runs(removed_mask, offsets)
    text_starts = offsets[parent_indices(runs.offsets)]
    spans = pa.StructArray.from_arrays(
        [runs.starts - text_starts, runs.ends - text_starts], ["start", "end"]
    )
    return np.diff(
        lengths_to_offsets(runs.ends - runs.starts)[runs.offsets]
    ), arrays.list_array(spans, runs.offsets)
