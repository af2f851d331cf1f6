"""Exact deduplication using counting quotient filters and byte-level verification.

1. Each partition counts its text fingerprints in small filters, one per fingerprint range.
2. The filters for each range are shuffled to one task and merged. Even a text with a billion duplicates takes only one
   slot per filter.
3. Only rows whose fingerprint occurs more than once are re-read and grouped by their bytes, so fingerprint collisions
   affect run time but never the result.

Texts are duplicates if they are identical after lower-casing A-Z. Null and empty texts are treated as equal.
"""

import hashlib
import string
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    translate,
)

from tendershare.llm import corpus
from tendershare.llm.arrays import changes
from tendershare.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from tendershare.llm.quotient_filter import QuotientFilter
from tendershare.operators.joins import skew_safe_join

# Buffer limits: a task emits its filters after this many rows, and merges incoming filters after this many bytes.
_ROWS_PER_BUILD = 1 << 20
_BYTES_PER_MERGE = 1 << 20


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 63) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Each duplicate group keeps the row with the largest id; null ids rank lowest. Exactly one row per group is marked
    ``kept``, even if several share that id. ``text_sha256`` is the digest of the lower-cased text.
    """
    hashed_docs, duplicate_fingerprints = _count_fingerprints(docs, fingerprint_bits)
    unique_docs = skew_safe_join(
        hashed_docs, duplicate_fingerprints, "fingerprint", "left_anti"
    )
    verified = _verify_candidates(
        docs.select("doc_id", "text"),
        _find_candidates(hashed_docs, duplicate_fingerprints),
    )
    return unique_docs.selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    ).union(
        verified.select(
            "doc_id", "keep_id", "group_size", "kept", sha2("normalized", 256)
        )
    )


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 63) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, preserving all columns."""
    candidate_keys = _find_candidates(*_count_fingerprints(docs, fingerprint_bits))
    return corpus.anti_join_keys(docs, candidate_keys).union(
        _verify_candidates(docs, candidate_keys).filter("kept").select("row.*")
    )


def _count_fingerprints(docs: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each row's key, digest and fingerprint, and the fingerprints that occur more than once."""
    if not 1 <= bits <= 63:
        raise ValueError("fingerprint_bits must be between 1 and 63")
    schema = f"doc_id long, {KEY_SCHEMA}, text_sha256 string, fingerprint long"
    hashed_docs = corpus.map_texts(
        corpus.texts(docs, *corpus.key_columns()),
        partial(_fingerprint_batch, bits),
        schema,
    )
    hashed_docs = corpus.checkpoint(hashed_docs, "fingerprints")
    # Use several ranges per shuffle partition so that hash partitioning spreads the load evenly.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low_bits = max(bits - (4 * n_partitions).bit_length(), 1)
    filters = corpus.map_batches(
        hashed_docs.select("fingerprint"),
        partial(_build_partition_filters, low_bits),
        "prefix long, filter binary",
    )
    filters_by_prefix = filters.repartition("prefix").sortWithinPartitions("prefix")
    duplicate_fingerprints = corpus.map_batches(
        filters_by_prefix, partial(_merge_filters, low_bits), "fingerprint long"
    )
    return hashed_docs, corpus.checkpoint(
        duplicate_fingerprints, "repeated-fingerprints"
    )


def _fingerprint_batch(bits: int, batch: pa.RecordBatch) -> dict:
    digests = [
        hashlib.sha256(text.lower()).hexdigest() for text in batch["text"].to_pylist()
    ]
    return {
        "text_sha256": digests,
        "fingerprint": [int(digest[:16], 16) >> (64 - bits) for digest in digests],
    }


def _build_partition_filters(
    low_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Build the filters for one partition. A fingerprint's high bits select the filter that stores its ``low_bits``."""
    buffer = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        if sum(map(len, buffer)) >= _ROWS_PER_BUILD:
            yield _build_filters(np.concatenate(buffer), low_bits)
            buffer = []
    if buffer:
        yield _build_filters(np.concatenate(buffer), low_bits)


def _build_filters(fingerprints: np.ndarray, low_bits: int) -> dict:
    prefixes, suffixes = np.divmod(np.sort(fingerprints), np.uint64(1 << low_bits))
    starts = np.flatnonzero(changes(prefixes))
    filters = (
        QuotientFilter.build(group, np.ones_like(group), low_bits)
        for group in np.split(suffixes, starts)[1:]
    )
    return {
        "prefix": prefixes[starts].view(np.int64),
        "filter": [qf.to_bytes() for qf in filters],
    }


def _merge_filters(low_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["prefix"].to_pylist(), batch["filter"].to_pylist())
    )
    for prefix, group in groupby(rows, itemgetter(0)):
        filters, pending_bytes = [], 0
        for _, serialized in group:
            filters.append(QuotientFilter.from_bytes(serialized))
            pending_bytes += len(serialized)
            if pending_bytes >= max(
                _BYTES_PER_MERGE, filters[0].remainders.nbytes // 4
            ):
                filters = [QuotientFilter.merge(filters, low_bits)]
                pending_bytes = 0
        suffixes, counts = QuotientFilter.merge(filters, low_bits).entries()
        yield {"fingerprint": suffixes[counts > 1].view(np.int64) | prefix << low_bits}


def _find_candidates(
    hashed_docs: DataFrame, duplicate_fingerprints: DataFrame
) -> DataFrame:
    candidates = skew_safe_join(
        hashed_docs.select(*KEY_COLUMNS, "fingerprint"),
        duplicate_fingerprints,
        "fingerprint",
        "left_semi",
    )
    return corpus.checkpoint(candidates.select(KEY_COLUMNS).distinct(), "suspects")


def _verify_candidates(docs: DataFrame, candidate_keys: DataFrame) -> DataFrame:
    """Group candidates by their normalized bytes. Map-side aggregation and a skew-safe join handle large groups."""
    text = coalesce(col("row.text").cast("string"), lit(""))
    normalized = translate(text, string.ascii_uppercase, string.ascii_lowercase).cast(
        "binary"
    )
    candidates = corpus.join_keys(corpus.pack_rows(docs), candidate_keys, "left_semi")
    # Checkpoint so that both sides of the join see the same generated ids for otherwise identical rows.
    numbered = corpus.checkpoint(
        candidates.withColumn("number", monotonically_increasing_id()), "copies"
    )
    rows = numbered.withColumns(
        {"normalized": normalized, "doc_id": col("row.doc_id").cast("long")}
    )
    groups = rows.groupBy("normalized").agg(
        F.max(struct("doc_id", "text_hash", "number")).alias("winner"),
        count("*").alias("group_size"),
    )
    return skew_safe_join(rows, groups, "normalized").withColumns(
        {"keep_id": col("winner.doc_id"), "kept": col("number") == col("winner.number")}
    )
