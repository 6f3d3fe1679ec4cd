"""Strict JSON parsing that is independent of session configuration.

Spark's parsers stop after the first value and so accept ``{"a": 1}<html>``. Each text is therefore parsed inside
an array that ends with a sentinel, which is the second element only if the text is exactly one complete value.

They also round decimals, and either lose whether a value was a string or reject duplicate keys. JSON with an unknown
schema is therefore read as *typed values*: before parsing, every string gets the prefix ``s`` and every number becomes
a string with the prefix ``n``. A value's first character then identifies its type, and numbers keep full precision.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    btrim,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    regexp_replace,
    reverse,
    substr,
    substring,
    to_json,
    when,
)

from lotline import schemas
from lotline.functions.frames import with_costly_columns

# Randomized so that producers cannot forge it.
_SENTINEL_KEY = f"end_{uuid.uuid4().hex}"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":true}}'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Each match is anchored to the end of the previous one, so these never match inside a string and run in linear time.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_STRING = rf'\G([^"]*+")({_STRING_BODY}")'
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|"{_STRING_BODY}")*+)({_NUMBER})(?=\s*+[,\]}}])'
_TYPE_PREFIXED = rf'(")s({_STRING_BODY}")|"n([^"]*+)"'


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(f",{_SENTINEL_JSON}]"))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON value of any type. Never null."""
    return get(
        from_json(_wrap_with_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(_SENTINEL_JSON)


def with_json_object(
    df: DataFrame, col_name: str, text: Column, schema: schemas.Schema
) -> DataFrame:
    """Add a struct column parsed with ``schema``, null unless the text is one complete JSON object."""
    parsed = from_json(
        _wrap_with_sentinel(text),
        f"array<struct<{schemas.to_ddl(schema)}, {_SENTINEL_KEY} boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    return with_costly_columns(df, {col_name: parsed}).withColumn(
        col_name, when(get(col_name, 1)[_SENTINEL_KEY], get(col_name, 0))
    )


def may_be_rounded(text: Column) -> Column:
    """Check whether a string field from :func:`with_json_object` looks like a decimal or could contain one."""
    return substring(text, 1, 32).rlike(
        r'\A(?:[\[{]|"-?Inf|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?\z)'
    )


def with_typed_members(df: DataFrame, col_name: str, text: Column) -> DataFrame:
    """Add a column of members in :func:`members_of` format, null unless the text is one complete JSON object."""
    typed_json = regexp_replace(
        regexp_replace(text, _NEXT_STRING, "$1s$2"), _NEXT_NUMBER, '$1"n$2"'
    )
    parsed_df = with_costly_columns(
        df,
        {
            col_name: from_json(
                _wrap_with_sentinel(typed_json),
                "array<map<string, string>>",
                _STRICT_JSON_OPTIONS,
            )
        },
    )
    return parsed_df.withColumn(
        col_name,
        when(
            map_contains_key(get(col_name, 1), _SENTINEL_KEY),
            _reversed_entries(get(col_name, 0)),
        ),
    )


def members_of(value: Column) -> Column:
    """Return an object's members as typed ``key``/``value`` entries in reverse order, or null for other types."""
    return _reversed_entries(
        from_json(when(value.startswith("{"), value), "map<string, string>")
    )


def _reversed_entries(members: Column) -> Column:
    return reverse(map_entries(members))


def has_member(members: Column, name: str) -> Column:
    return array_contains(members["key"], f"s{name}")


def get_member(members: Column, name: str) -> Column:
    """Return the typed value of the last member with this name, or null if there is none."""
    return get(
        members["value"], array_position(members["key"], f"s{name}").cast("int") - 1
    )


def array_elements(value: Column) -> Column:
    """Return an array's elements as typed values, or null for other types."""
    return from_json(when(value.startswith("["), value), "array<string>")


def as_string(value: Column) -> Column:
    """Return a typed value's text if it is a JSON string, otherwise null."""
    return when(value.startswith("s"), substr(value, lit(2)))


def as_number_literal(value: Column) -> Column:
    """Return a typed value's original literal if it is a JSON number, otherwise null."""
    return when(value.startswith("n"), substr(value, lit(2)))


def as_text(value: Column) -> Column:
    """Return strings as plain text and other typed values as compact JSON, preserving number literals."""
    is_prefixed = substring(value, 1, 1).isin("s", "n")
    return when(is_prefixed, substr(value, lit(2))).otherwise(
        regexp_replace(value, _TYPE_PREFIXED, "$1$2$3")
    )


def json_type(value: Column) -> Column:
    """Return a typed value's JSON type: string, number, boolean, array, object or null."""
    types_by_prefix = {
        "s": "string",
        "n": "number",
        "t": "boolean",
        "f": "boolean",
        "[": "array",
        "{": "object",
    }
    type_map = create_map(
        *(lit(text) for pair in types_by_prefix.items() for text in pair)
    )
    return coalesce(type_map[substring(value, 1, 1)], lit("null"))


def json_string(text: Column) -> Column:
    """Serialize the text as a quoted JSON string without escaping non-ASCII characters."""
    return btrim(to_json(array(text)), lit("[]"))
