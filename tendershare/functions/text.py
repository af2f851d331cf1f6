"""Normalisation of free text for matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    upper,
)

# Maps accented uppercase Latin letters to their ASCII base letters.
_ACCENT_MAP = {
    letter: base
    for letter in map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    if "A" <= (base := unicodedata.normalize("NFD", letter)[0]) <= "Z"
}


def name_key(name: Column) -> Column:
    """Normalise a name to uppercase A-Z, removing accents, whitespace, digits and punctuation."""
    unaccented = translate(
        upper(name), "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    return regexp_replace(unaccented, "[^A-Z]+", "")


def words(text: Column) -> Column:
    """Extract all distinct lowercase words from ``text``. Return an empty array for null."""
    return array_distinct(
        regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}]+"), 0)
    )
