"""Date parsing from strings, without time zone conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    substring,
    try_to_date,
    when,
)


def publication_day(published: Column, strict: bool = False) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date of a publication timestamp.

    If the prefix is not a valid date in exactly that format, return null, or fail the job when ``strict`` is set.
    """
    prefix = substring(published.cast("string"), 1, 10)
    parsed_date = when(
        prefix.rlike("^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), prefix.try_cast("date")
    )
    if not strict:
        return parsed_date
    error_message = concat(lit("Unreadable publication day: "), prefix)
    return coalesce(parsed_date, when(prefix.isNotNull(), raise_error(error_message)))


def registry_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` registry date, returning null for invalid dates and the ``00000000`` placeholder."""
    return when(text.rlike(r"^(?!0000)[0-9]{8}\z"), try_to_date(text, "yyyyMMdd"))
