"""Detect benchmark items in documents using sliding-window SimHash, a Hamming multi-index and exact verification.

A window starts at every word of every document. Items of similar length share a window size and are indexed by all
their windows of that size, so an exact copy always matches an indexed fingerprint. Tasks index the benchmark in
blocks of bounded size, which are broadcast and searched sequentially; documents are never shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sort_array,
    struct,
)

from tendershare.llm import arrays, characters, corpus
from tendershare.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from tendershare.llm.simhash import HammingIndex, RollingSimHash
from tendershare.operators.joins import skew_safe_join
from tendershare.session import new_scratch_path

# Chunk size, in words, for fingerprinting documents.
_WORDS_PER_STEP = 1 << 14


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows against benchmark items.

    Words are case-insensitive runs of letters and numerals. A window within Hamming distance ``radius`` is a candidate.
    It matches if the weighted Jaccard similarity between its ``shingle_words``-word shingles and the item's is at least
    ``threshold``; shingles that occur in more items get lower weights. Items whose lengths differ by a factor of up to
    ``size_step`` can share a window size. Each benchmark block holds about ``block_bytes`` of text and requires one
    scan of the documents.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    size_step: float = 1.15
    block_bytes: int = 1 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id, contaminated, matches`` for every row, given a benchmark with ``item_id`` and ``text`` columns.

    ``matches`` has one entry per matched item, sorted by id, with its ``similarity`` and the ``start`` and exclusive
    ``end`` word offsets of the best window. Ties go to the earliest window. Documents and items without words never
    match. Duplicate benchmark rows count once. An item shorter than a shingle requires an exact match.
    """
    doc_matches = _find_matches(docs, benchmark, config).groupBy(KEY_COLUMNS)
    doc_matches = doc_matches.agg(sort_array(collect_set("match")).alias("matches"))
    joined = skew_safe_join(
        corpus.texts(docs, *corpus.key_columns()).drop("text"),
        doc_matches,
        KEY_COLUMNS,
        "left",
    )
    return joined.selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    return corpus.anti_join_keys(docs, _find_matches(docs, benchmark, config))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find and materialize all matches. Only one benchmark block is in memory, or in a query plan, at a time."""
    spark = docs.sparkSession
    scratch_dir = new_scratch_path(docs.sparkSession, "matches")
    texts = corpus.texts(docs, *corpus.key_columns()).drop("doc_id")
    schema = f"{KEY_SCHEMA}, match struct<item_id: long, start: long, end: long, similarity: double>"
    paths = []
    for block in _iter_pickled_blocks(benchmark, config):
        broadcast_block = spark.sparkContext.broadcast(block)
        paths.append(f"{scratch_dir}/{len(paths)}")
        try:
            corpus.map_batches(
                texts, partial(_search_block, broadcast_block), schema
            ).write.parquet(paths[-1])
        finally:
            broadcast_block.destroy()
        del block, broadcast_block
    return spark.read.schema(schema).parquet(*paths)


def _search_block(
    pickled: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    return map(cloudpickle.loads(pickled.value).search, corpus.slice_batches(batches))


def _iter_pickled_blocks(benchmark: DataFrame, config: MatchConfig) -> Iterator[bytes]:
    """Yield each non-empty block, pickled. Executors build and write all blocks; the driver loads them lazily."""
    spark = benchmark.sparkSession
    word_mask = characters.word_character_mask()
    items = corpus.checkpoint(
        _with_shingle_frequencies(benchmark, word_mask, config.shingle_words),
        "benchmark-items",
    )
    n_blocks = 1 + (items.agg(F.sum("n_bytes")).first()[0] or 0) // config.block_bytes
    items = items.select(
        pmod("text_hash", lit(n_blocks)).alias("block"), "item_id", "words", "shared"
    )

    def build_block(group: pa.Table) -> pa.Table:
        block = _BenchmarkBlock(group.to_pylist(), word_mask, config)
        return pa.table(
            {"block": group["block"][:1], "pickled": [cloudpickle.dumps(block)]}
        )

    scratch_dir = new_scratch_path(spark, "benchmark-blocks")
    schema = "block long, pickled binary"
    items.groupBy("block").applyInArrow(build_block, schema).write.parquet(
        scratch_dir, partitionBy="block"
    )
    for (block_id,) in sorted(items.select("block").distinct().collect()):
        yield spark.read.schema("pickled binary").parquet(
            f"{scratch_dir}/block={block_id}"
        ).first().pickled


def _hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    return arrays.mix64(arrays.hash_windows(words.view(np.uint64), width))[
        : max(words.size - width + 1, 0)
    ]


def _with_shingle_frequencies(
    benchmark: DataFrame, word_mask: np.ndarray, width: int
) -> DataFrame:
    """Return each item's word hashes and ``shared``, a map from each of its shingles to its benchmark-wide item count."""

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        words, offsets = characters.hash_normalized_words(
            corpus.decode_texts(batch), word_mask
        )
        item_words = np.split(words.view(np.int64), offsets[1:-1])
        shingles = [
            np.unique(_hash_shingles(hashes, min(width, hashes.size))).view(np.int64)
            for hashes in item_words
        ]
        return {"words": item_words, "shingles": shingles}

    texts = benchmark.selectExpr("item_id AS doc_id", "text").distinct()
    texts = corpus.texts(
        texts, *corpus.key_columns(), octet_length("text").alias("n_bytes")
    )
    schema = f"doc_id long, {KEY_SCHEMA}, n_bytes long, words array<long>, shingles array<long>"
    items = corpus.map_texts(texts, tokenize_batch, schema).withColumnRenamed(
        "doc_id", "item_id"
    )
    postings = items.select(*KEY_COLUMNS, explode("shingles").alias("shingle"))
    by_item = skew_safe_join(
        postings, postings.groupBy("shingle").count(), "shingle"
    ).groupBy(KEY_COLUMNS)
    frequencies = by_item.agg(
        map_from_entries(collect_list(struct("shingle", "count"))).alias("shared")
    )
    return items.drop("shingles").join(frequencies, KEY_COLUMNS)


class _BenchmarkBlock:
    """A block of benchmark items, with one Hamming index per window size."""

    def __init__(
        self, items: Sequence[dict], word_mask: np.ndarray, config: MatchConfig
    ):
        self._in_word, self._matching = word_mask, config
        self._items = [
            (item["item_id"], np.array(item["words"], np.int64), dict(item["shared"]))
            for item in items
        ]
        entries_by_size = defaultdict(list)
        for item_idx, (_, words, _) in enumerate(self._items):
            size = self._window_size(words.size)
            width = min(config.shingle_words, size)
            fingerprints = RollingSimHash(_hash_shingles(words, width), size).sliding(
                size - width + 1
            )
            entries_by_size[size].append(
                (
                    fingerprints,
                    np.full(fingerprints.size, item_idx),
                    np.arange(fingerprints.size),
                )
            )
        self._indexes = {}
        for size, entries in sorted(entries_by_size.items()):
            fingerprints, item_indices, shifts = map(np.concatenate, zip(*entries))
            self._indexes[size] = (
                HammingIndex(fingerprints, config.radius),
                item_indices,
                shifts,
            )

    def _window_size(self, n_words: int) -> int:
        size = 1
        while (next_size := int(size * self._matching.size_step) + 1) <= n_words:
            size = next_size
        return size

    def search(self, batch: pa.RecordBatch) -> dict:
        """Return the best match for each item found in each document of the batch."""
        words, offsets = characters.hash_normalized_words(
            corpus.decode_texts(batch), self._in_word
        )
        candidates = defaultdict(set)
        for size, starts, fingerprints in self._windows(words, offsets):
            index, item_indices, shifts = self._indexes[size]
            windows, entries = index.search(fingerprints)
            rows = offsets.searchsorted(starts[windows], "right") - 1
            for row, item_idx, start in zip(
                rows,
                item_indices[entries],
                starts[windows] - offsets[rows] - shifts[entries],
            ):
                candidates[row, item_idx].add(start)
        rows, matches = [], []
        for (row, item_idx), starts in candidates.items():
            match = self._best_match(
                item_idx, words[offsets[row] : offsets[row + 1]], starts
            )
            if match["similarity"] >= self._matching.threshold:
                rows.append(row)
                matches.append(match)
        return corpus.take_keys(batch, np.array(rows, int)) | {"match": matches}

    def _windows(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(size, starts, fingerprints)`` per chunk and window size. A text shorter than that is one window."""
        max_size = max(self._indexes, default=1)
        lengths = np.diff(offsets)
        words_left = np.repeat(offsets[1:], lengths) - np.arange(words.size)
        for chunk_start in range(0, words.size, _WORDS_PER_STEP):
            chunk_end = chunk_start + _WORDS_PER_STEP
            hashers = {}
            starts_in_chunk = (offsets[:-1] >= chunk_start) & (offsets[:-1] < chunk_end)
            for size in self._indexes:
                width = min(self._matching.shingle_words, size)
                if width not in hashers:
                    hashers[width] = RollingSimHash(
                        _hash_shingles(
                            words[chunk_start : chunk_end + max_size], width
                        ),
                        max_size,
                    )
                starts = np.flatnonzero(words_left[chunk_start:chunk_end] >= size)
                is_short = starts_in_chunk & (lengths >= width) & (lengths < size)
                short_fingerprints = hashers[width].of(
                    offsets[:-1][is_short] - chunk_start, lengths[is_short] - width + 1
                )
                fingerprints = np.append(
                    hashers[width].sliding(size - width + 1)[starts], short_fingerprints
                )
                yield size, np.append(
                    chunk_start + starts, offsets[:-1][is_short]
                ), fingerprints

    def _best_match(
        self, item_idx: int, doc_words: np.ndarray, starts: set[int]
    ) -> dict:
        item_id, item_words, _ = self._items[item_idx]
        best = {"similarity": -1.0}
        for start in sorted(
            {max(min(start, doc_words.size - item_words.size), 0) for start in starts}
        ):
            window = doc_words[start : start + item_words.size]
            if (similarity := self._similarity(item_idx, window)) > best["similarity"]:
                best = {
                    "item_id": item_id,
                    "start": start,
                    "end": start + window.size,
                    "similarity": similarity,
                }
            if similarity == 1:
                break
        return best

    def _similarity(self, item_idx: int, window: np.ndarray) -> float:
        _, item_words, frequencies = self._items[item_idx]
        width = min(self._matching.shingle_words, item_words.size)
        item_counts, window_counts = (
            Counter(_hash_shingles(words, width).view(np.int64).tolist())
            for words in (item_words, window)
        )

        def sum_weights(counts: Counter) -> float:
            return math.fsum(
                count / (1 + math.log(frequencies.get(shingle, 1)))
                for shingle, count in counts.items()
            )

        return sum_weights(item_counts & window_counts) / sum_weights(
            item_counts | window_counts
        )
