"""Helpers for streaming queries that write to a warehouse."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tendershare.session import settings
from tendershare.sources.warehouse import Warehouse

# State is unbounded without a watermark, so store it on disk with RocksDB instead of on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch and checkpoints in the directory of ``table``.

    The query triggers every ``interval``, such as ``"5 minutes"``. If unset, it processes the available data and stops.
    On restart, Spark may replay the last batch with the same batch ID, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    # A query copies the session config at startup, so the overrides are only needed while it starts.
    with settings(stream.sparkSession, _ROCKSDB_STATE_CONFIG):
        return writer.start(
            checkpointLocation=f"{warehouse.folder.uri}/{table}/_checkpoint"
        )


@contextmanager
def computed(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and materialize a stateful micro-batch for reuse. State is updated even if the caller reads no rows."""
    batch.persist().count()
    try:
        yield batch
    finally:
        batch.unpersist()
