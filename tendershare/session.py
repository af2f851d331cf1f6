"""Spark sessions, shared scratch space and concurrent actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tendershare.errors import TenderShareError

T = TypeVar("T")

# Recommended defaults applied by ``build_session``. Queries and jobs never leave the caller's session config modified.
TUNING_CONFIG = {
    # Rows for a hot key compress so well that millions of them stay below Spark's default skew join thresholds:
    # five times the median partition size and 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    # Prefer a shuffled hash join to a sort-merge join if every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let Spark's runtime Bloom filter drop unmatched contracts before the shuffle, even with a nationwide registry.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "2g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "16000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "16000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "67108864",
    # The JVM's built-in case mappings cover Portuguese, and loading ICU's takes seconds on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # File listing launches one task per path, up to this limit.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}
# Local mode handles small datasets and needs smaller partitions to use all cores.
LOCAL_TUNING_CONFIG = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
}
# Size estimates from compressed files can be ten times too low, so keep the static broadcast threshold small. AQE's
# runtime statistics are more reliable and allow a higher one. Larger join inputs are shuffled.
BROADCAST_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of each Column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. They are optional and do not affect results."""
    builder = SparkSession.builder.appName("tendershare").config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings where unset. Broadcast thresholds are applied only if neither is set."""
    set_defaults(
        spark,
        TUNING_CONFIG | LOCAL_TUNING_CONFIG if _is_local(spark) else TUNING_CONFIG,
    )
    if not any(spark.conf.get(key, None) for key in BROADCAST_THRESHOLDS):
        set_defaults(spark, BROADCAST_THRESHOLDS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply ``defaults`` for the config keys that are not set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def settings(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``set_defaults``, restoring the session config on exit."""
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``, the folder that all executors share.

    Only a local session may leave the setting out; it then gets a temporary folder that lasts until Python exits.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not _is_local(spark):
            raise TenderShareError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="tendershare-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/tendershare/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch space as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half. Intended for expensive per-row processing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
