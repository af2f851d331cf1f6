"""Helpers that prevent the optimiser from duplicating or pushing down expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator expression to block predicate pushdown.

    A filter on a regular column inlines its expression and is pushed towards the scan, past aggregations and
    repartitioning. A filter on a generator's output cannot be pushed below the generator.
    """
    return explode(array(value))
