"""Expressions for the business id (CNPJ): company root (8 digits), establishment order (4) and check digits (2)."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    concat,
    expr,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    split,
    substring,
    when,
    zip_with,
)

ROOT_LENGTH, ORDER_LENGTH, CHECK_LENGTH = 8, 4, 2
CNPJ_LENGTH = ROOT_LENGTH + ORDER_LENGTH + CHECK_LENGTH

# Supplier types used by the procurement portal.
LEGAL_ENTITY, NATURAL_PERSON = "PJ", "PF"

# Modulo-11 weights for the first and second check digits.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def digits_only(text: Column) -> Column:
    """Strip everything except ASCII digits from ``text``. Null becomes an empty string."""
    return coalesce(regexp_replace(text, "[^0-9]+", ""), lit(""))


def normalize_root(root: Column) -> Column:
    """Zero-pad or truncate a company root to eight characters, without trimming whitespace."""
    return lpad(root, ROOT_LENGTH, "0")


def compose_cnpj(root: Column, order: Column, check: Column) -> Column:
    """Build an establishment's 14-character CNPJ. Return null if any part is null."""
    return concat(
        normalize_root(root),
        lpad(order, ORDER_LENGTH, "0"),
        lpad(check, CHECK_LENGTH, "0"),
    )


def extract_cnpj_root(cnpj: Column) -> Column:
    """Extract the company root from a full CNPJ."""
    return substring(cnpj, 1, ROOT_LENGTH)


def has_person_type(person_type: Column, code: str) -> Column:
    """Check whether the untrimmed supplier type equals ``code``, ignoring case.

    Case variants are enumerated because Parquet supports predicate pushdown for ``IN`` but not for ``upper``.
    """
    return person_type.isin(
        ["".join(letters) for letters in product(*zip(code.upper(), code.lower()))]
    )


def supplier_cnpj(person_type: Column, raw_id: Column) -> Column:
    """Return the digits of a legal entity's id if there are exactly 14, else null. Check digits are not validated."""
    is_entity = has_person_type(person_type, LEGAL_ENTITY)
    digits = digits_only(raw_id)
    # Fast path: most ids are already clean. With a "1" added at each end, only an all-digit id casts to bigint, and
    # the cast is much cheaper than the regex.
    is_numeric = concat(lit("1"), raw_id, lit("1")).try_cast("bigint").isNotNull()
    is_clean = (octet_length(raw_id) == CNPJ_LENGTH) & is_numeric
    return when(is_entity & is_clean, raw_id).when(
        is_entity & (octet_length(digits) == CNPJ_LENGTH), digits
    )


def with_check_digits(cnpj: Column) -> Column:
    """Return the first twelve digits of ``cnpj`` followed by their computed check digits."""
    base = substring(cnpj, 1, ROOT_LENGTH + ORDER_LENGTH)
    weights = expr(f"array(array{FIRST_CHECK_WEIGHTS}, array{SECOND_CHECK_WEIGHTS})")
    return array_join(
        aggregate(weights, split(base, "").try_cast("array<int>"), _append_check_digit),
        "",
    )


def _append_check_digit(digits: Column, weights: Column) -> Column:
    weighted_sum = aggregate(
        zip_with(digits, weights, lambda d, w: d * w), lit(0), lambda acc, x: acc + x
    )
    # Multiplying the sum by 10 gives its complement modulo 11; a complement of 10 maps to 0.
    return array_append(digits, weighted_sum * 10 % 11 % 10)
