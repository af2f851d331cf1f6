"""Formatting of report labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    format_number,
    greatest,
    least,
    lit,
    regexp_replace,
    substring,
    when,
    zeroifnull,
)

# Minimum amount and number format pattern for each currency scale.
MONEY_SCALES = ((1e9, "0.00' bi'"), (1e6, "0.00' mi'"), (1e3, "0.0' mil'"))

# A pie chart cannot render a 0% or 100% slice.
SMALLEST_SLICE, LARGEST_SLICE = 0.0001, 0.9999

# Maximum bar chart label lengths, in characters.
ACTIVITY_LABEL_LENGTH = 50
AGENCY_LABEL_LENGTH = 60


def format_count(count: Column) -> Column:
    """Format an integer with commas as thousands separators."""
    return format_number(count, 0)


def format_percent(share: Column) -> Column:
    """Format a fraction as a percentage, with more decimal places for smaller values. Null is treated as 0."""
    percent = zeroifnull(share.cast("double")) * 100
    pattern = (
        when(percent < 0.01, "0.0000'%'")
        .when(percent < 0.1, "0.000'%'")
        .otherwise("0.00'%'")
    )
    # As a double, 0.00005 is just above the rounding midpoint, but the JVM formatter treats it as an exact tie.
    return _format_number(
        when(F.abs(percent) == 0.00005, percent * 2).otherwise(percent), pattern
    )


def format_brl(amount: Column) -> Column:
    """Format an amount in reais, scaled to thousands, millions or billions. Null is treated as 0."""
    amount = zeroifnull(amount.cast("double"))
    scaled, pattern = amount, lit("0.00")
    for scale, scale_pattern in reversed(MONEY_SCALES):
        meets_threshold = amount >= scale
        scaled = when(meets_threshold, amount / scale).otherwise(scaled)
        pattern = when(meets_threshold, scale_pattern).otherwise(pattern)
    return concat(lit("R$ "), _format_number(scaled, pattern))


def clamp_share(share: Column) -> Column:
    """Clamp a share to the range a pie chart can render. Null is treated as 0."""
    return greatest(lit(SMALLEST_SLICE), least(lit(LARGEST_SLICE), zeroifnull(share)))


def activity_label(description: Column, code: Column) -> Column:
    """Truncate an activity description, falling back to the code if the description is null or blank."""
    return when(
        description.rlike(r"(?U)\S"), substring(description, 1, ACTIVITY_LABEL_LENGTH)
    ).otherwise(code)


def agency_label(name: Column) -> Column:
    """Trim whitespace from an agency name and truncate it to the label length."""
    return substring(
        regexp_replace(name, r"(?U)^\s+|\s+\z", ""), 1, AGENCY_LABEL_LENGTH
    )


def _format_number(number: Column, pattern: Column) -> Column:
    """Apply ``format_number``, which, unlike ``format_string``, rounds the double's exact binary value half to even."""
    return call_function("format_number", number, pattern)
