"""Joins that handle heavily skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if the join reads both sides directly from a shuffle and no downstream
    operator relies on its partitioning. A side that was just aggregated or joined on the same key breaks the first
    condition, and a downstream aggregation breaks the second; the hot key then silently ends up in one task. Adding
    a hash of the keys as a join key forces dedicated shuffles, so both conditions hold. It also makes sorting cheaper.

    No broadcast hint is applied, but Spark can still broadcast a side that is small enough.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_hash = expr(f"xxhash64({', '.join(keys)})")
    left = left.withColumn("key_hash", key_hash)
    right = right.withColumn("key_hash", key_hash)
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")
