"""Sums and shares of contract values.

Amounts are summed as exact decimals, so totals and rankings do not depend on partitioning. They are cast to
double only in final results.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

MILLION = 1e6


def safe_share(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` as a double: 0 if ``whole`` is 0, otherwise null if either operand is null."""
    return when(whole == 0, 0.0).otherwise(part.cast("double") / whole.cast("double"))
