"""Shared Spark helpers for the corpus operators: document keys, Arrow batch processing and checkpointing."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tendershare.llm.arrays import changes
from tendershare.operators.joins import skew_safe_join
from tendershare.session import materialize, settings

# Document join key. It is never null, is deterministic across task retries, and distinguishes different texts
# that share an id. Sorting by it orders rows by id, with null ids last.
KEY_COLUMNS = ["sort_id", "text_hash"]
KEY_SCHEMA = "sort_id long, text_hash long"

# Maximum number of keys to broadcast (about 60 MB as a hash table).
MAX_BROADCAST_KEYS = 1_000_000
# Approximate bytes of text processed at a time in Python, chosen so that the arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def key_columns() -> list[Column]:
    """Return the expressions that compute ``KEY_COLUMNS``."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(2**63 - 1)).alias("sort_id"),
        xxhash64(doc_id.isNull(), text_bytes()).alias("text_hash"),
    ]


def texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` as bytes, and any extra columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_bytes(), *extra_columns
    )


def decode_texts(batch: pa.RecordBatch) -> list[str]:
    """Decode the batch's ``text`` column. Invalid UTF-8 bytes become replacement characters."""
    return [text.decode("utf-8", "replace") for text in batch["text"].to_pylist()]


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold one text plus at most ``size`` additional bytes of text."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        offsets = [*np.flatnonzero(changes(cumulative_bytes // size)), batch.num_rows]
        yield from (
            batch.slice(start, end - start) for start, end in zip(offsets, offsets[1:])
        )


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` with ``mapInArrow``. It must yield dicts of column name to list, NumPy array or Arrow array."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_arrow(values, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Freeing a block this large makes glibc reuse memory for NumPy temporaries instead of calling mmap for each.
        np.empty(24 << 20, np.uint8)
        for columns in work(batches):
            yield pa.record_batch(
                [to_arrow(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], dict],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to batch slices of bounded ``text`` size. Columns that it does not return are passed through."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch_slice in slice_batches(batches, size):
            yield dict(zip(batch_slice.schema.names, batch_slice.columns)) | work(
                batch_slice
            )

    return map_batches(rows, process_slices, schema)


def take_keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict:
    """Return the key columns at the given row indices."""
    return {name: batch[name].take(rows) for name in KEY_COLUMNS}


def checkpoint(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage, so it survives executor loss and its shuffle files can be freed."""
    with settings(rows.sparkSession, _CHECKPOINT_CONF):
        return materialize(rows, label)


def bounded_sample(rows: DataFrame, n: int, *hash_columns: str) -> DataFrame:
    """Return a deterministic sample of at most ``n`` rows, pre-filtered so that few rows reach the final top-n task."""
    sample_key = pmod(xxhash64(*hash_columns), lit(2**52)) / 2**52
    return (
        rows.where(sample_key < 2 * n / max(rows.count(), 1))
        .orderBy(sample_key)
        .limit(n)
    )


def join_keys(
    wide: DataFrame, keys_df: DataFrame, how: str, on: list[str] = KEY_COLUMNS
) -> DataFrame:
    """Join rows containing text to a materialized table of keys and fixed-width values.

    ``keys_df`` is counted first. If it is small, it is broadcast to avoid shuffling the text. Otherwise a shuffle
    join is used, in which Spark can split skewed keys.
    """
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        return wide.join(broadcast(keys_df), on, how)
    return skew_safe_join(wide, keys_df, on, how)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add the document key."""
    return docs.select(struct("*").alias("row"), *key_columns())


def anti_join_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose keys are not in the materialized ``keys_df``, preserving all columns."""
    return join_keys(pack_rows(docs), keys_df.select(KEY_COLUMNS), "left_anti").select(
        "row.*"
    )
