"""Sorting, ranking and top-k helpers. Tiebreaker columns always sort ascending with nulls last."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    expr,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)


def build_sort_order(
    key: str, descending: bool, tiebreakers: Sequence[str] = ()
) -> list[Column]:
    """Build the sort expressions for ``key`` followed by ``tiebreakers``."""
    return [
        desc_nulls_last(key) if descending else asc_nulls_last(key),
        *map(asc_nulls_last, tiebreakers),
    ]


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` rows for inspection: the first by ``order_by`` if given, otherwise arbitrary rows."""
    return (df.orderBy(*map(asc_nulls_last, order_by)) if order_by else df).limit(n)


def sort_by(
    df: DataFrame, key: str, descending: bool = False, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Sort globally, producing range-partitioned output."""
    return df.orderBy(build_sort_order(key, descending, tiebreakers))


def with_row_number(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Prepend a 1-based ``position`` column. Only for small inputs, such as a top-k or one row per day."""
    return df.select(row_number().over(Window.orderBy(*order)).alias("position"), "*")


def top_k(
    df: DataFrame, measure: str, k: int, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` rows with the largest measure, numbered. Each task emits only its local top ``k``."""
    order = build_sort_order(measure, True, tiebreakers)
    return with_row_number(df.orderBy(order).limit(k), order)


def top_k_ascending(ranked: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows of a ranking, renumbered in reverse order for a horizontal bar chart."""
    top_rows = ranked.filter(f"position <= {k:d}").withColumnRenamed("position", "rank")
    return with_row_number(top_rows, [desc("rank")]).drop("rank")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``position``.

    Spark applies the limit in every map task before the shuffle, so a hot group sends ``k`` rows per task rather
    than all of its rows. It does so for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(f"position <= {k:d}")


def rank_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    tiebreaker: str,
    n_buckets: int = 256,
) -> DataFrame:
    """Add each row's ``position`` within its non-null group, by ``count_col`` descending. Safe for skewed groups.

    Rows with equal counts are hashed into buckets, numbered within each bucket and offset by the sizes of the
    preceding buckets, so only bucket sizes are processed in a single task. Ties are broken by ``tiebreaker`` in an
    arbitrary but deterministic order.
    """
    bucket_keys = [*group_cols, count_col, "slice"]
    bucketed = df.withColumn("slice", pmod(xxhash64(tiebreaker), n_buckets))
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy(desc(count_col), "slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_sizes = bucketed.groupBy(*bucket_keys).agg(expr("count(*) AS size"))
    offsets = bucket_sizes.select(
        *bucket_keys, zeroifnull(F.sum("size").over(preceding)).alias("rows_before")
    )
    position = col("rows_before") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(tiebreaker)
    )
    return bucketed.join(offsets, bucket_keys).select(
        *df.columns, position.alias("position")
    )
