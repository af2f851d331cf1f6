"""Byte-level BPE encoding and decoding using the ranks in a ``.tiktoken`` file, without special tokens.

No shuffle is required. Each task pre-tokenises a batch of texts into pieces, runs BPE merges only on distinct uncached
pieces, and maps the token ids back to the texts.
"""

import base64
import heapq
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from tendershare.llm import corpus
from tendershare.llm.arrays import binary_array, flatten, list_array, lengths_to_offsets
from tendershare.llm.pretokenizer import Pretokenizer

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Pieces up to this length use the vectorised merge, which is quadratic in piece length. Longer pieces use a heap.
_SHORT_PIECE_LENGTH = 24
_CACHE_BYTES, _BYTES_PER_ENTRY = 40 << 20, 120
_SLICE_BYTES = 1 << 20


def encode(docs: DataFrame, tokenizer: "Tokenizer") -> DataFrame:
    """Tokenise documents into ``doc_id, n_tokens, ids`` and ``offsets``, the UTF-8 byte offset of each token.

    Null or empty text produces no tokens.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for doc_ids, ids, offsets in _encode_batches(tokenizer, batches):
            yield {
                "doc_id": doc_ids,
                "n_tokens": np.diff(offsets),
                "ids": list_array(ids, offsets),
                "offsets": list_array(tokenizer.byte_offsets(ids, offsets), offsets),
            }

    schema = "doc_id long, n_tokens long, ids array<int>, offsets array<int>"
    return corpus.map_batches(corpus.texts(docs), encode_partition, schema)


def decode(encoded_df: DataFrame, tokenizer: "Tokenizer") -> DataFrame:
    """Decode ``ids`` to bytes, returning ``doc_id, decoded``. Null lists decode as empty; unknown ids fail the job."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy()
            offsets = lengths_to_offsets(batch["ids"].value_lengths().to_numpy())
            yield {"doc_id": batch["doc_id"], "decoded": tokenizer.decode(ids, offsets)}

    ids_df = encoded_df.select(
        "doc_id", coalesce("ids", array()).cast("array<int>").alias("ids")
    )
    return corpus.map_batches(ids_df, decode_partition, "doc_id long, decoded binary")


def round_trip(docs: DataFrame, tokenizer: "Tokenizer") -> DataFrame:
    """Encode and decode in one pass into ``doc_id, n_tokens, packed_ids`` (little-endian int32) and ``decoded``."""

    def round_trip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for doc_ids, ids, offsets in _encode_batches(tokenizer, batches):
            yield {
                "doc_id": doc_ids,
                "n_tokens": np.diff(offsets),
                "packed_ids": binary_array(ids, 4 * offsets),
                "decoded": tokenizer.decode(ids, offsets),
            }

    return corpus.map_batches(
        corpus.texts(docs),
        round_trip_partition,
        "doc_id long, n_tokens long, packed_ids binary, decoded binary",
    )


def _encode_batches(
    tokenizer: "Tokenizer", batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in corpus.slice_batches(batches, _SLICE_BYTES):
        yield batch["doc_id"], *tokenizer.encode(corpus.decode_texts(batch))


class Tokenizer:
    """A BPE tokeniser whose token ids are also merge ranks: the adjacent pair that forms the lowest id merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self._pretokenizer = Pretokenizer()
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )
        self._lengths = np.diff(flatten(self._tokens)[1])
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE_RANK)]
        ).T.copy()
        self._byte_merges = self._merge_of(
            *np.meshgrid(self._byte_ids, self._byte_ids, indexing="ij")
        )
        self._cache: dict[bytes, bytes] = {}
        self._cache_room = 0

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        pieces, offsets = self._pretokenizer.split(texts)
        pieces = pieces.dictionary_encode()
        packed, piece_offsets = flatten(
            self._packed_ids(pieces.dictionary.to_pylist()).take(pieces.indices)
        )
        return packed.view("<i4"), piece_offsets[offsets] // 4

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("An id is not in the vocabulary")
        data, token_offsets = flatten(tokens)
        return binary_array(data, token_offsets[offsets])

    def byte_offsets(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each token within its text."""
        starts = lengths_to_offsets(self._lengths[ids])
        return starts[:-1] - np.repeat(starts[offsets[:-1]], np.diff(offsets))

    def _packed_ids(self, pieces: list[bytes]) -> pa.Array:
        """Encode distinct pieces as packed ids. Vocabulary tokens are preloaded into the cache and skip merging."""
        if self._cache_room <= 0:
            self._cache = {
                token: rank.to_bytes(4, "little")
                for rank, token in enumerate(self._tokens.to_pylist())
            }
            self._cache_room = _CACHE_BYTES
        cache, misses_by_length = self._cache, {}
        for piece in pieces:
            if piece not in cache:
                misses_by_length.setdefault(len(piece), []).append(piece)
        for length, misses in misses_by_length.items():
            cache.update(
                zip(
                    misses,
                    (
                        self._merge_short(misses)
                        if length <= _SHORT_PIECE_LENGTH
                        else map(self._merge_long, misses)
                    ),
                )
            )
            self._cache_room -= len(misses) * (_BYTES_PER_ENTRY + 5 * length)
        return pa.array([cache[piece] for piece in pieces], pa.binary())

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged token id for each pair of ids, or ``_NO_MERGE_RANK`` if the pair cannot merge."""
        pairs = np.left_shift(left, 32, dtype=np.int64) | right
        pair_idx = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[pair_idx] == pairs, self._merged[pair_idx], _NO_MERGE_RANK
        )

    def _merge_short(self, pieces: list[bytes]) -> np.ndarray:
        """Run vectorised BPE on equal-length pieces as matrix rows. Each iteration merges one pair per active row."""
        data = np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), -1)
        ids = self._byte_ids[data]
        ranks = np.full(data.shape, _NO_MERGE_RANK, np.int32)
        ranks[:, :-1] = self._byte_merges[data[:, :-1], data[:, 1:]]
        active_idx = np.arange(len(pieces))
        packed = np.empty(len(pieces), object)
        while True:
            width = ids.shape[1]
            done = ranks.min(axis=1) == _NO_MERGE_RANK
            packed[active_idx[done]] = (
                ids[done].view(f"V{4 * width}").ravel().astype(object)
            )
            active_idx = active_idx[~done]
            ids = ids[~done]
            ranks = ranks[~done]
            if not active_idx.size:
                return packed
            rows = np.arange(active_idx.size)
            merge_pos = ranks.argmin(axis=1)
            ids[rows, merge_pos], ranks[rows, merge_pos] = (
                ranks[rows, merge_pos],
                _NO_MERGE_RANK,
            )
            keep_mask = np.arange(width) != merge_pos[:, None] + 1
            ids = ids[keep_mask].reshape(-1, width - 1)
            ranks = ranks[keep_mask].reshape(-1, width - 1)
            for left in (merge_pos - 1, merge_pos):
                valid_rows = np.flatnonzero((left >= 0) & (left < width - 2))
                ranks[valid_rows, left[valid_rows]] = self._merge_of(
                    ids[valid_rows, left[valid_rows]],
                    ids[valid_rows, left[valid_rows] + 1],
                )

    def _merge_long(self, piece: bytes) -> bytes:
        """Run BPE on one piece using a doubly linked list and a min-heap, skipping stale heap entries."""
        data = np.frombuffer(piece, np.uint8)
        ids = self._byte_ids[data].tolist()
        ranks = [*self._byte_merges[data[:-1], data[1:]].tolist(), _NO_MERGE_RANK]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(
            (rank, left) for left, rank in enumerate(ranks) if rank != _NO_MERGE_RANK
        )
        rank_cache = {}
        while heap:
            rank, left = heapq.heappop(heap)
            if ranks[left] != rank:
                continue
            right = next_pos[left]
            ids[left], ids[right], ranks[left], ranks[right] = (
                rank,
                None,
                _NO_MERGE_RANK,
                _NO_MERGE_RANK,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if pos >= 0 and next_pos[pos] < len(ids):
                    pair = ids[pos], ids[next_pos[pos]]
                    if pair not in rank_cache:
                        rank_cache[pair] = int(self._merge_of(*pair))
                    ranks[pos] = rank_cache[pair]
                    if ranks[pos] != _NO_MERGE_RANK:
                        heapq.heappush(heap, (ranks[pos], pos))
        return np.array(
            [token_id for token_id in ids if token_id is not None], "<i4"
        ).tobytes()
