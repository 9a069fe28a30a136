"""Strict JSON parsing.

By default, ``from_json`` accepts single quotes, ``NaN`` and trailing content after the closing brace,
coerces numbers into string fields, and returns the same result for ``{}`` as for malformed input.
"""

import secrets
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    expr,
    from_json,
    inline,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructType

from tickloom.schemas import extend_schema

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flawed",
}
# The sentinel field is inserted before the input's last character, so it is parsed only if that character closes
# the object. Its name is random so that producers cannot spoof it.
_SENTINEL_FIELD = f"_{secrets.token_hex(8)}"
_WHITE_SPACE = " \t\r\n"
_EMPTY_OBJECT_PATTERN = r"\A\{[ \t\r\n]*+\}\z"

# Matches a number, boolean, array or object that was coerced to a string.
_NON_STRING_VALUE_PATTERN = r"\A(?:[\[{]|(?:true|false|[-\d][-+.eE\d]*+)\z)"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Maps a value's first character to its JSON type, after every string has been prefixed with "s".
_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def with_parsed_json(
    df: DataFrame, text: Column, schema: StructType, columns: Mapping[str, Column]
) -> DataFrame:
    """Parse ``text`` once and add ``columns``, which can reference the parsed struct as ``message``.

    ``message`` is null unless the input is exactly one complete JSON object. Missing fields and numeric or
    boolean fields with a type mismatch are null; other fields are preserved. Duplicate keys are allowed.
    """
    text_with_sentinel = expr(
        f"""string(overlay(_bytes placing binary(',"{_SENTINEL_FIELD}":true') from length(_bytes) for 0))"""
    )
    parsed = from_json(
        text_with_sentinel,
        extend_schema(schema, **{_SENTINEL_FIELD: BooleanType()}, _flawed=StringType()),
        _PARSER_OPTIONS,
    )
    # Spark keeps parsing after a type mismatch, but also after a syntax error within a field. To tell them apart,
    # reparse corrupt records with a sentinel-only schema, which fails on syntax errors.
    corrupt_record = col("message._flawed")
    is_well_formed = when(corrupt_record.isNull(), True).otherwise(
        from_json(corrupt_record, f"{_SENTINEL_FIELD} boolean", _PARSER_OPTIONS)[
            _SENTINEL_FIELD
        ]
    )
    # A generator blocks predicate pushdown, so downstream filters cannot make Spark reparse the JSON.
    decoded = inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
    return (
        df.withColumn("_bytes", _prepare_for_sentinel(text).cast("binary"))
        .withColumn("message", parsed)
        .withColumn(
            "message",
            when(col("message")[_SENTINEL_FIELD] & is_well_formed, col("message")),
        )
        .select(*df.columns, decoded)
    )


def json_string_or_null(value: Column, text: Column, path: str) -> Column:
    """Return ``value``, the string field parsed from ``path`` in ``text``, or null if it was not a JSON string.

    The JSON is reparsed only for the rare values that could have been coerced from another type.
    """
    keys = path.split(".")
    schema = reduce(
        lambda inner, key: f"struct<{key}: {inner}>", reversed(keys), "variant"
    )
    json_type = schema_of_variant(
        reduce(
            lambda outer, key: outer[key],
            keys,
            from_json(text, schema, _PARSER_OPTIONS),
        )
    )
    is_unambiguous = (
        value.isNull()
        | value.between("A", "Z")
        | ~value.rlike(_NON_STRING_VALUE_PATTERN)
    )
    # Spark evaluates subexpressions shared by first `when` conditions for every row, so the type lookup must come second.
    return when(is_unambiguous, value).when(json_type == "STRING", value)


def field_types(text: Column) -> Column:
    """Return the ``name`` and JSON ``type`` of each field of a well-formed object, in order, including duplicate keys."""

    def describe_field(entry: Column) -> Column:
        json_type = when(entry["value"].isNull(), "null")
        for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
            json_type = json_type.when(entry["value"].startswith(first_char), type_name)
        return struct(
            substr(entry["key"], lit(2)).alias("name"),
            json_type.otherwise("number").alias("type"),
        )

    fields = from_json(
        regexp_replace(text, _STRING_PATTERN, '"s$1"'), "map<string, string>"
    )
    return transform(map_entries(fields), describe_field)


def _prepare_for_sentinel(text: Column) -> Column:
    """Trim whitespace and add a placeholder field to empty objects so the sentinel can be appended."""
    normalized = regexp_replace(
        btrim(text, lit(_WHITE_SPACE)), _EMPTY_OBJECT_PATTERN, '{"":0}'
    )
    return when(text.endswith("}") & text.contains(":"), text).otherwise(normalized)
