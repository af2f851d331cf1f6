"""Helpers to union multiple DataFrames. Duplicate rows are preserved."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_shards(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, taking the column names from the first."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def union_shards_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
