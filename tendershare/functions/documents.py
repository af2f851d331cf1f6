"""Strict, lossless JSON parsing.

``from_json`` stops after the first value and recovers from some syntax errors, so it accepts input that is not a single
complete object. To detect this, the input is wrapped in an array and followed by a sentinel element, and is valid only
if the sentinel parses intact. The sentinel and the array use a random field name, so the input cannot spoof either.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from tendershare.functions.evaluation import evaluate_once

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_SENTINEL_FIELD = f"seal{uuid.uuid4().hex}"

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# Captures the text before the next number outside a string (group 1) and the number itself (group 2).
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|"{_STRING_CONTENT}")*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'


def is_json_object(text: Column, schema: str = "struct<>") -> Column:
    """Whether ``text`` is exactly one complete JSON object, with no field that contradicts ``schema``. Never null."""
    return evaluate_once(_parse_with_sentinel(text, schema), _is_valid_parse)


def parse_object(text: Column, schema: str) -> Column:
    """``text`` as a struct of the DDL type ``schema``; null unless it is exactly one complete JSON object.

    A field of an unexpected type becomes null and leaves the other fields intact.
    """
    return evaluate_once(
        _parse_with_sentinel(text, schema),
        lambda frame: when(
            _is_valid_parse(frame) | is_json_object(text),
            get(frame[_SENTINEL_FIELD], 0).dropFields(_SENTINEL_FIELD),
        ),
    )


def extract_objects(text: Column, key: str) -> Column:
    """Extract the array under ``key`` as single-line JSON strings with all fields. Non-object elements become null.

    Return an empty array if the key is missing or null. Return null if its value is not an array or ``text`` is not
    exactly one complete JSON object. Numbers are wrapped as sentinel-tagged strings during parsing, because the parser
    would otherwise convert them to doubles and lose precision.
    """

    def unwrap_numbers(item: Column) -> Column:
        return regexp_replace(item, rf'\{{"{_SENTINEL_FIELD}":"([^"]*)"\}}', "$1")

    def extract_items(frame: Column) -> Column:
        items = transform(
            coalesce(frame[_SENTINEL_FIELD][0][key], array()), unwrap_numbers
        )
        return when(
            _is_valid_parse(frame),
            transform(items, lambda item: when(item.startswith("{"), item)),
        )

    wrapped = regexp_replace(text, _NEXT_NUMBER, f'$1{{"{_SENTINEL_FIELD}":"$2"}}')
    return evaluate_once(
        _parse_with_sentinel(wrapped, f"struct<{key}: array<string>>"), extract_items
    )


def json_shape(text: Column) -> Column:
    """Replace string values with empty strings and numbers with zero in valid JSON, preserving keys and types."""
    trimmed = btrim(text, lit(" \t\r\n"))
    masked = regexp_replace(
        trimmed, rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}(")', "$1$2$3"
    )
    return regexp_replace(masked, _NEXT_NUMBER, r"$1\0")


def set_fields(document: Column, fields: Mapping[str, Column]) -> Column:
    """Append ``fields``, including nulls, to a compact JSON object, replacing top-level fields with the same names.

    All other content is preserved verbatim, including nested fields with those names.
    """
    key_pattern = f'"(?:{"|".join(fields)})":'
    content = substr(document, lit(2), length(document) - 2)
    other_members = array_join(
        F.filter(
            _split_members(content), lambda member: ~member.rlike(f"^{key_pattern}")
        ),
        ",",
    )
    retained = when(document.rlike(key_pattern), other_members).otherwise(content)
    new_json = to_json(
        struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )
    prefix = evaluate_once(
        retained,
        lambda text: when(text == "", "{").otherwise(concat(lit("{"), text, lit(","))),
    )
    return concat(prefix, substr(new_json, lit(2)))


def _split_members(content: Column) -> Column:
    """Split the body of a compact JSON object on commas outside strings, arrays and nested objects."""

    def consume_token(state: Column, token: Column) -> Column:
        depth = (
            state.depth
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        text = concat(
            state.text, when((depth == 0) & (token == ","), "\n").otherwise(token)
        )
        return struct(depth.alias("depth"), text.alias("text"))

    tokens = regexp_extract_all(
        content, lit(rf'"{_STRING_CONTENT}"|[^"{{}}\[\],]++|.'), 0
    )
    return split(
        aggregate(tokens, expr("struct(0 AS depth, '' AS text)"), consume_token).text,
        "\n",
    )


def _parse_with_sentinel(text: Column, schema: str) -> Column:
    envelope = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['), text, lit(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    )
    fields = ", ".join(
        filter(
            None,
            [
                schema.removeprefix("struct<").removesuffix(">"),
                f"{_SENTINEL_FIELD}: boolean",
            ],
        )
    )
    return from_json(
        envelope,
        f"{_SENTINEL_FIELD} array<struct<{fields}>>, fault string",
        _JSON_OPTIONS,
    )


def _is_valid_parse(frame: Column) -> Column:
    items = frame[_SENTINEL_FIELD]
    return (
        frame["fault"].isNull()
        & get(items, 0).isNotNull()
        & get(items, 1)[_SENTINEL_FIELD]
    ).eqNullSafe(True)
