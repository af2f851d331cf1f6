"""Removes word sequences that occur earlier in the corpus, by matching texts against suffix automata.

The corpus is its own reference: ``passages`` reduces it to candidate duplicate passages, which are then sharded.
Sending every shard to every task would be quadratic in the corpus size, so matching runs in two stages:

1. The most frequent passages form a bounded number of shards, whose automata are broadcast. Documents are matched
   against them map-side, which resolves boilerplate and large duplicate groups before passages are shuffled.
2. The unresolved passages are shuffled to their anchor's shard and matched against that shard's automaton.

Both stages remove a window only if its matching statistic reaches the full width and the match starts earlier.
"""

import pickle
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    length,
    lit,
    pmod,
    struct,
)

from tendershare.llm import arrays, corpus, passages
from tendershare.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from tendershare.llm.passages import PASSAGE_SCHEMA
from tendershare.llm.suffix_automaton import UNKNOWN_TOKEN, SuffixAutomaton
from tendershare.operators.joins import skew_safe_join

_POSITION_COLUMNS = [*KEY_COLUMNS, "start"]
_RUN_COLUMNS = [*_POSITION_COLUMNS, "n_windows"]
_RUN_SCHEMA = f"{KEY_SCHEMA}, start int, n_windows int"
_STREAMED_BYTES = 1 << 22
# Passages larger than this many bytes are deferred to the second stage.
_MAX_BROADCAST_PASSAGE = 1024


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    shard_passages: int = 2000,
    broadcast_shards: int = 6,
) -> DataFrame:
    """Remove duplicate word sequences and return ``doc_id, n_words, n_removed, spans, kept`` for every row.

    Texts are split on ASCII whitespace. A word is removed if it lies in a window of ``min_words`` words that also
    starts earlier: under a smaller id, or earlier in the same text. The first occurrence is retained. ``spans`` are the
    maximal removed word ranges (end-exclusive), and ``kept`` is the remaining words joined by single spaces.

    Null ids sort last. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by hash. Nothing is removed from null, empty or too-short texts.

    At most ``broadcast_shards * shard_passages`` passages of up to 1 KiB each are broadcast.
    """
    texts = corpus.texts(docs, *corpus.key_columns())
    repeats = _find_repeats(
        texts.drop("doc_id"), min_words, shard_passages, broadcast_shards
    )
    span = struct(
        "start", (col("start") + col("n_windows") + min_words - 1).alias("end")
    )
    spans = repeats.groupBy(KEY_COLUMNS).agg(collect_set(span).alias("spans"))
    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    deduplicated = corpus.map_texts(
        skew_safe_join(texts, spans, KEY_COLUMNS, "left").drop(*KEY_COLUMNS),
        _remove_spans,
        schema,
    )
    return deduplicated.withColumn("kept", col("kept").cast("string"))


def _find_repeats(
    texts: DataFrame, width: int, capacity: int, n_broadcast: int
) -> DataFrame:
    """Return the document key, ``start`` and ``n_windows`` of each run of windows that also occur earlier."""
    anchored = corpus.map_texts(
        texts, partial(_anchor_passages, width), f"{KEY_SCHEMA}, {PASSAGE_SCHEMA}"
    )
    anchored = corpus.checkpoint(anchored, "word-passages")
    anchors = corpus.checkpoint(
        passages.shared_anchors(anchored, KEY_COLUMNS, width, capacity),
        "shared-anchors",
    )
    common = _broadcast_common_shards(
        texts, anchored, anchors, width, capacity, n_broadcast
    )

    # Both join sides are read from storage, so Spark can split a skewed anchor's partition.
    candidates = corpus.checkpoint(
        _group_by_document(anchored.drop("uses").join(anchors, "anchor")),
        "shared-passages",
    )
    schema = f"{_RUN_SCHEMA}, group long, crowd long, text binary"
    streamed = corpus.map_batches(
        skew_safe_join(texts, candidates, KEY_COLUMNS),
        partial(_stream_documents, common, width),
        schema,
    )
    streamed = corpus.checkpoint(streamed, "streamed-passages")

    unresolved = streamed.filter("text IS NOT NULL")
    schema = f"{_RUN_SCHEMA}, digest binary"
    shard_results = passages.map_shards(
        unresolved, partial(_stream_shard, width), schema, capacity, _POSITION_COLUMNS
    )
    shard_results = corpus.checkpoint(shard_results, "repeated-words")

    window_digests = shard_results.filter("digest IS NOT NULL")
    earliest = window_digests.groupBy("digest").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("earliest")
    )
    cross_shard_repeats = skew_safe_join(window_digests, earliest, "digest").filter(
        struct(*_POSITION_COLUMNS) > col("earliest")
    )
    resolved = (
        streamed.filter("text IS NULL")
        .select(_RUN_COLUMNS)
        .union(shard_results.filter("digest IS NULL").select(_RUN_COLUMNS))
    )
    return resolved.union(cross_shard_repeats.select(_RUN_COLUMNS))


def _group_by_document(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(KEY_COLUMNS).agg(
        collect_set(struct(*candidates.drop(*KEY_COLUMNS).columns)).alias("passages")
    )


def _broadcast_common_shards(
    texts: DataFrame,
    anchored: DataFrame,
    anchors: DataFrame,
    width: int,
    capacity: int,
    n_shards: int,
) -> Broadcast:
    """Build automata on the executors for the most frequent anchors' earliest passages, and broadcast them."""
    hot_anchors = (
        anchors.orderBy(desc("crowd"), "anchor")
        .limit(n_shards * capacity)
        .select("anchor")
    )
    earliest = (
        anchored.join(broadcast(hot_anchors), "anchor")
        .groupBy("anchor")
        .agg(F.min(struct(*_RUN_COLUMNS)).alias("run"))
    )
    sources = texts.join(
        broadcast(_group_by_document(earliest.select("anchor", "run.*"))), KEY_COLUMNS
    )

    def fetch_passages(batch: pa.RecordBatch) -> dict:
        return _TokenizedBatch(batch, width).fetch(
            passages.explode_struct_lists(batch, "passages")
        )

    def build_reference(shard: pa.Table) -> pa.Table:
        reference = Reference.of(
            _sort_by_position(shard.combine_chunks().to_batches()[0])
        )
        return pa.table(
            {
                "shard": [
                    pickle.dumps((shard["anchor"].to_numpy(), reference.to_tuple()))
                ]
            }
        )

    fetched = corpus.map_texts(
        sources, fetch_passages, f"{_RUN_SCHEMA}, anchor long, text binary"
    )
    fetched = fetched.filter(length("text") <= _MAX_BROADCAST_PASSAGE).distinct()
    shards = fetched.groupBy(pmod("anchor", lit(max(n_shards, 1)))).applyInArrow(
        build_reference, "shard binary"
    )
    return texts.sparkSession.sparkContext.broadcast(
        [pickle.loads(row.shard) for row in shards.collect()]
    )


class Reference(NamedTuple):
    """A suffix automaton over a shard's distinct passages, with the corpus position of each one's first occurrence."""

    automaton: SuffixAutomaton
    vocabulary: pa.Array
    offsets: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, shard: pa.RecordBatch) -> "Reference":
        """Index a shard. Its passages must be sorted by position, so a window's first match is also its earliest."""
        words, offsets, text_indices = _split_distinct_texts(shard)
        words = words.dictionary_encode()
        positions = _stack_positions(shard)[
            :, np.unique(text_indices, return_index=True)[1]
        ]
        return cls(
            SuffixAutomaton.build(words.indices.to_numpy(), offsets),
            words.dictionary,
            offsets,
            positions,
        )

    def to_tuple(self) -> tuple:
        """Convert to a plain tuple that a task can unpickle without importing this package."""
        return tuple(self.automaton), *self[1:]

    @classmethod
    def from_tuple(cls, values: tuple) -> "Reference":
        """Rebuild a reference from the output of ``to_tuple``."""
        return cls(SuffixAutomaton(*values[0]), *values[1:])

    def seen_earlier(
        self, queries: pa.RecordBatch, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the query windows that occur earlier in this shard, and each passage's offset into it."""
        words, offsets, text_indices = _split_distinct_texts(queries)
        symbols = (
            pc.index_in(words, self.vocabulary).fill_null(UNKNOWN_TOKEN).to_numpy()
        )
        n_windows = (np.diff(offsets) - width + 1)[text_indices]
        windows = arrays.concat_ranges(offsets[text_indices], n_windows)
        first_starts = self.automaton.first_occurrences(symbols, offsets, width)[
            windows
        ]

        source_indices = np.searchsorted(self.offsets, first_starts, "right") - 1
        source_pos = self.places[:, source_indices]
        query_pos = np.repeat(_stack_positions(queries), n_windows, axis=1)
        is_earlier = source_pos[2] + first_starts - self.offsets[
            source_indices
        ] < query_pos[2] + arrays.concat_ranges(0, n_windows)
        for field in (1, 0):
            is_earlier = np.where(
                source_pos[field] == query_pos[field],
                is_earlier,
                source_pos[field] < query_pos[field],
            )
        return is_earlier & (first_starts >= 0), arrays.lengths_to_offsets(n_windows)


def _sort_by_position(shard: pa.RecordBatch) -> pa.RecordBatch:
    return shard.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])


def _stack_positions(shard: pa.RecordBatch) -> np.ndarray:
    return np.stack([shard[name].to_numpy() for name in _POSITION_COLUMNS])


def _split_distinct_texts(
    shard: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    data, offsets, text_indices = passages.deduplicate_texts(shard)
    words = arrays.split_words(data, offsets)
    return (
        arrays.slice_bytes(data, words.starts, words.ends),
        words.offsets,
        text_indices,
    )


def _anchor_passages(width: int, batch: pa.RecordBatch) -> dict:
    data, offsets = arrays.flatten(batch["text"])
    words = arrays.split_words(data, offsets)
    anchor_width = max(width * 2 // 5, 1)
    ngram_hashes = arrays.hash_windows(
        arrays.hash_spans(data, words.starts, words.ends), anchor_width
    )
    anchored = passages.anchored_passages(
        ngram_hashes, words.offsets, anchor_width, width
    )
    return anchored._asdict() | corpus.take_keys(batch, anchored.row)


class _TokenizedBatch:
    """A batch of keyed texts, tokenized once for repeated passage lookups."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self._batch, self._width = batch, width
        self._data, offsets = arrays.flatten(batch["text"])
        self._words = arrays.split_words(self._data, offsets)

    def fetch(self, candidates: dict[str, np.ndarray]) -> dict:
        """Add the document key and ``text`` to passages identified by ``row, start, n_windows``."""
        first_word = self._words.offsets[candidates["row"]] + candidates["start"]
        last_word = first_word + candidates["n_windows"] + self._width - 2
        text = passages.extract_byte_ranges(
            self._data, self._words.starts[first_word], self._words.ends[last_word]
        )
        return (
            candidates
            | corpus.take_keys(self._batch, candidates["row"])
            | {"text": pa.array(text, pa.binary())}
        )


def _stream_documents(
    common: Broadcast, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Match passages against the broadcast shards; yield full duplicates with null text and the rest with text."""
    shards = [
        (anchors, Reference.from_tuple(values)) for anchors, values in common.value
    ]
    for batch in corpus.slice_batches(batches, _STREAMED_BYTES):
        documents = _TokenizedBatch(batch, width)
        candidates = passages.explode_struct_lists(batch, "passages")
        is_resolved = np.zeros(candidates["row"].size, bool)
        for anchors, reference in shards:
            if (
                indices := np.flatnonzero(
                    pc.is_in(candidates["anchor"], pa.array(anchors))
                )
            ).size:
                queries = pa.record_batch(
                    documents.fetch(passages.chosen(candidates, indices))
                )
                is_duplicate, offsets = reference.seen_earlier(queries, width)
                is_resolved[indices] = np.logical_and.reduceat(
                    is_duplicate, offsets[:-1]
                )
        resolved = passages.merge_adjacent_passages(
            passages.chosen(candidates | {"group": candidates["row"]}, is_resolved),
            width,
        )
        yield resolved | corpus.take_keys(batch, resolved["row"]) | {
            "text": pa.nulls(resolved["row"].size)
        }
        yield documents.fetch(
            passages.merge_adjacent_passages(
                passages.chosen(candidates, ~is_resolved), width
            )
        )


def _stream_shard(width: int, shard: pa.RecordBatch) -> Iterator[dict]:
    """Yield runs of windows seen earlier in the shard, then digests of the rest for groups split across shards."""
    shard = _sort_by_position(shard)
    is_duplicate, offsets = Reference.of(shard).seen_earlier(shard, width)
    shift = shard["start"].to_numpy() - offsets[:-1]
    row_indices = arrays.parent_indices(offsets)

    def build_output(windows: np.ndarray, n_windows: np.ndarray, digest) -> dict:
        run = {
            "start": windows + shift[row_indices[windows]],
            "n_windows": n_windows,
            "digest": digest,
        }
        return run | corpus.take_keys(shard, row_indices[windows])

    starts, ends, _ = arrays.runs(is_duplicate, offsets)
    yield build_output(starts, ends - starts, pa.nulls(starts.size))

    windows = np.flatnonzero(
        shard["divided"].to_numpy(zero_copy_only=False)[row_indices] & ~is_duplicate
    )
    single_windows = {
        "row": row_indices[windows],
        "start": windows - offsets[row_indices[windows]],
        "n_windows": np.ones_like(windows),
    }
    normalized = [
        b" ".join(text.split())
        for text in _TokenizedBatch(shard, width)
        .fetch(single_windows)["text"]
        .to_pylist()
    ]
    yield build_output(
        windows, single_windows["n_windows"], passages.digest_windows(normalized)
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    data, offsets = arrays.flatten(batch["text"])
    words = arrays.split_words(data, offsets)
    is_removed = passages.span_mask(batch, words.offsets)
    n_removed, spans = passages.summarize_removed_spans(is_removed, words.offsets)
    remaining_words = arrays.slice_bytes(
        data, words.starts[~is_removed], words.ends[~is_removed]
    )
    remaining_text = pc.binary_join(
        arrays.list_array(
            remaining_words, words.offsets - arrays.lengths_to_offsets(n_removed)
        ),
        b" ",
    )
    return {
        "n_words": np.diff(words.offsets),
        "n_removed": n_removed,
        "spans": spans,
        "kept": remaining_text,
    }
