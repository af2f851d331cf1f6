"""An exact weighted median that avoids sorting a whole group in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, zeroifnull

from tendershare.operators.joins import skew_safe_join

# Buckets are about 0.1% wide, so fewer than 90,000 cover the full range of decimal(38,4).
_BUCKETS_PER_LOG_UNIT = 1024


def weighted_median(
    df: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    descending: bool = False,
) -> DataFrame:
    """Find the positive value at which the cumulative weight first reaches half the total, per non-null group.

    Returns the group column, ``halfway`` (the median), ``total_weight``, and ``rows_before, weight_before`` for the
    rows that sort before the median. A log-scale histogram locates the median's bucket, and only the distinct values
    in that bucket are sorted. ``df`` is read twice, so it should be cheap to compute.
    """
    bucketed = df.selectExpr(
        group_col,
        f"{value_col} AS halfway",
        f"{weight_col} AS weight",
        f"floor(ln({value_col}) * {_BUCKETS_PER_LOG_UNIT}) AS band",
    )
    agg_exprs = (expr("count(*) AS n_rows"), expr("sum(weight) AS weight"))

    def find_median_row(totals: DataFrame, sort_col: str) -> DataFrame:
        order = desc(sort_col) if descending else asc(sort_col)
        preceding = (
            Window.partitionBy(group_col)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            totals.withColumn(
                "rows_before",
                col("rows_before") + zeroifnull(F.sum("n_rows").over(preceding)),
            )
            .withColumn(
                "weight_before",
                col("weight_before") + zeroifnull(F.sum("weight").over(preceding)),
            )
            .filter(
                "2 * weight_before < total_weight AND 2 * (weight_before + weight) >= total_weight"
            )
            .selectExpr(
                group_col, sort_col, "total_weight", "rows_before", "weight_before"
            )
        )

    histogram = bucketed.groupBy(group_col, "band").agg(*agg_exprs)
    init_exprs = (
        "0L AS rows_before",
        "0 AS weight_before",
        f"sum(weight) OVER (PARTITION BY {group_col}) AS total_weight",
    )
    median_bucket = skew_safe_join(
        bucketed,
        find_median_row(histogram.selectExpr("*", *init_exprs), "band"),
        [group_col, "band"],
    )
    by_value = median_bucket.groupBy(
        group_col, "halfway", "total_weight", "rows_before", "weight_before"
    ).agg(*agg_exprs)
    return find_median_row(by_value, "halfway")
