"""Removes every long byte string that occurs more than once in the corpus, using suffix arrays over bounded shards.

``passages`` routes all occurrences of a string to one shard. Each shard sorts its suffixes and derives their common
prefixes, up to the minimum length, from the Burrows-Wheeler transform. Duplicate texts are indexed once, with a weight.

Most strings around a hot anchor extend into unique text. Passages that would overflow a shard are therefore searched
recursively, with anchors nearly as long as the strings, before groups that are still too large are split across shards.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    sha2,
    struct,
    substring,
    unhex,
)

from tendershare.llm import arrays, corpus, passages
from tendershare.llm.burrows_wheeler import substring_classes
from tendershare.llm.passages import PASSAGE_SCHEMA
from tendershare.operators.joins import skew_safe_join

# Anchoring allocates several 64-bit values per input byte, so it uses small batches. Fetching only copies bytes.
_HASHED_BYTES, _FETCHED_BYTES = 1 << 15, 1 << 21


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, shard_passages: int = 1000
) -> DataFrame:
    """Remove duplicate byte strings and return ``doc_id, n_bytes, n_removed, spans, kept`` for every row.

    A byte is removed if it lies in a string of ``min_length`` bytes that also occurs elsewhere: in another row (even a
    duplicate row) or in the same text (even overlapping). All occurrences are removed, and strings never span texts.
    ``spans`` are the maximal removed ranges (end-exclusive). ``kept`` is binary because a span boundary may split a
    multi-byte character. Nothing is removed from null, empty or too-short texts.
    """
    texts = corpus.texts(docs, _content_hash())
    anchor_widths = [max(min_length // 3, 1), min_length - min_length // 20]
    repeats = _find_repeats(
        texts.filter(F.length("text") >= min_length),
        min_length,
        shard_passages,
        anchor_widths,
    )
    spans = repeats.groupBy("content").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return corpus.map_texts(
        skew_safe_join(texts, spans, "content", "left").drop("content"),
        _remove_spans,
        schema,
    )


def _content_hash() -> Column:
    return substring(unhex(sha2(corpus.text_bytes(), 256)), 1, 16).alias("content")


def _find_repeats(
    texts: DataFrame, length: int, capacity: int, anchor_widths: list[int]
) -> DataFrame:
    """Return ``content, start, end`` for the byte ranges covered by repeated strings."""
    candidates = _find_candidate_passages(texts, length, capacity, anchor_widths[0])
    skewed = candidates.filter(col("crowd") > capacity)
    if len(anchor_widths) == 1 or skewed.isEmpty():
        return _search_passages(candidates, length, capacity)
    fragments = skewed.withColumnsRenamed(
        {"content": "parent", "start": "shift"}
    ).select("*", _content_hash())
    # Two copies are enough to detect a duplicate.
    copies = fragments.selectExpr("*", "explode(sequence(1, least(copies, 2))) AS copy")
    fragment_texts = copies.selectExpr(
        "xxhash64(parent, shift, copy) AS doc_id", "text", "content"
    )
    skewed_repeats = skew_safe_join(
        fragments,
        _find_repeats(fragment_texts, length, capacity, anchor_widths[1:]),
        "content",
    )
    unskewed_repeats = _search_passages(
        candidates.filter(col("crowd") <= capacity), length, capacity
    )
    return unskewed_repeats.union(
        skewed_repeats.selectExpr("parent", "shift + start", "shift + end")
    )


def _find_candidate_passages(
    texts: DataFrame, length: int, capacity: int, anchor_width: int
) -> DataFrame:
    """Return candidate duplicate passages with their bytes, read from one row per content hash (the ``reader``)."""
    schema = f"content binary, doc_id long, {PASSAGE_SCHEMA}"
    anchored = corpus.map_texts(
        texts, partial(_anchor_passages, length, anchor_width), schema, _HASHED_BYTES
    )
    anchored = corpus.checkpoint(anchored, "byte-passages")
    shared = skew_safe_join(
        anchored,
        passages.shared_anchors(anchored, ["content"], length, capacity),
        "anchor",
    )
    candidates = shared.groupBy("content").agg(
        collect_set(struct("group", "start", "n_windows", "crowd")).alias("passages"),
        count("*").alias("n_passages"),
        F.min("doc_id").alias("reader"),
    )
    candidates = corpus.checkpoint(
        candidates.withColumn("copies", expr("n_passages DIV size(passages)")),
        "shared-byte-passages",
    )
    sources = skew_safe_join(texts, candidates, "content").filter("doc_id <=> reader")
    schema = (
        "content binary, group long, start int, crowd long, copies long, text binary"
    )
    return corpus.checkpoint(
        corpus.map_texts(
            sources, partial(_fetch_passage_bytes, length), schema, _FETCHED_BYTES
        ),
        "fetched-passages",
    )


def _search_passages(candidates: DataFrame, length: int, capacity: int) -> DataFrame:
    schema = "content binary, start int, end int, digest binary"
    shard_results = passages.map_shards(
        candidates,
        partial(_search_shard, length),
        schema,
        capacity,
        ["content", "start"],
    )
    shard_results = corpus.checkpoint(shard_results, "repeated-bytes")
    resolved = shard_results.filter("digest IS NULL")
    window_digests = shard_results.filter("digest IS NOT NULL")
    duplicate_digests = (
        window_digests.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return resolved.unionByName(
        skew_safe_join(window_digests, duplicate_digests, "digest", "left_semi")
    ).drop("digest")


def _anchor_passages(length: int, anchor_width: int, batch: pa.RecordBatch) -> dict:
    data, offsets = arrays.flatten(batch["text"])
    units, unit_width = (
        (arrays.sliding_uint64(data), 8)
        if anchor_width >= 8
        else (data.astype(np.uint64), 1)
    )
    ngram_hashes = arrays.hash_windows(arrays.mix64(units), anchor_width, unit_width)
    anchored = passages.anchored_passages(ngram_hashes, offsets, anchor_width, length)
    return anchored._asdict() | {
        name: batch[name].take(anchored.row) for name in ("content", "doc_id")
    }


def _fetch_passage_bytes(length: int, batch: pa.RecordBatch) -> dict:
    data, offsets = arrays.flatten(batch["text"])
    candidates = passages.merge_adjacent_passages(
        passages.explode_struct_lists(batch, "passages"), length
    )
    starts = offsets[candidates["row"]] + candidates["start"]
    text = passages.extract_byte_ranges(
        data, starts, starts + candidates["n_windows"] + length - 1
    )
    return (
        candidates
        | {name: batch[name].take(candidates["row"]) for name in ("content", "copies")}
        | {"text": text}
    )


def _search_shard(length: int, shard: pa.RecordBatch) -> Iterator[dict]:
    """Yield the ranges repeated within the shard, then a digest per distinct string for groups split across shards."""
    data, offsets, text_indices = passages.deduplicate_texts(shard)
    classes = substring_classes(data, length)
    is_window = arrays.window_start_mask(offsets, length)
    weights = np.repeat(
        np.bincount(text_indices, shard["copies"].to_numpy()),
        np.diff(offsets) - length + 1,
    )
    occurrences = np.bincount(classes[is_window], weights, minlength=data.size + 1)
    shift = shard["start"].to_numpy() - offsets[text_indices]

    def build_output(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, digest
    ) -> dict:
        spans = {"start": starts + shift[rows], "end": ends + shift[rows]}
        return spans | {"content": shard["content"].take(rows), "digest": digest}

    repeated = arrays.runs(is_window & (occurrences > 1)[classes], offsets)
    rows, run_indices = arrays.members(repeated.offsets, text_indices)
    yield build_output(
        rows,
        repeated.starts[run_indices],
        repeated.ends[run_indices] + length - 1,
        pa.nulls(rows.size),
    )

    split_rows = np.flatnonzero(shard["divided"].to_numpy(zero_copy_only=False))
    n_windows = (np.diff(offsets) - length + 1)[text_indices[split_rows]]
    rows, starts = np.repeat(split_rows, n_windows), arrays.concat_ranges(
        offsets[text_indices[split_rows]], n_windows
    )
    unique_indices = np.unique(classes[starts], return_index=True)[1]
    rows, starts = rows[unique_indices], starts[unique_indices]
    yield build_output(
        rows,
        starts,
        starts + length,
        passages.digest_windows(
            passages.extract_byte_ranges(data, starts, starts + length)
        ),
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    data, offsets = arrays.flatten(batch["text"])
    is_removed = passages.span_mask(batch, offsets)
    n_removed, spans = passages.summarize_removed_spans(is_removed, offsets)
    remaining_bytes = arrays.binary_array(
        data[~is_removed], offsets - arrays.lengths_to_offsets(n_removed)
    )
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": n_removed,
        "spans": spans,
        "kept": remaining_bytes,
    }
