"""Expressions for parsing response JSON.

Spark's JSON parsers ignore trailing text after a complete value. To detect it, each response is
wrapped in an array that ends with the response's own hash as a sentinel. The parser only reaches
the sentinel if there is no trailing text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    sort_array,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_json_strict(text: Column, parse_array: Callable[[Column], Column]) -> Column:
    """Parse ``text`` as exactly one JSON value; null if it is malformed or has trailing content."""
    parsed = parse_array(concat(lit("["), text, lit(', "'), md5(text), lit('"]')))

    def unwrap_if_valid(items: Column) -> Column:
        is_valid = (size(items) == 2) & (get(items, 1).cast("string") == md5(text))
        return when(is_valid, get(items, 0))

    return transform(array(parsed), unwrap_if_valid)[0]


def _string_or_null(variant: Column) -> Column:
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def _tool_names_single_pass(messages: Column) -> Column:
    """Extract each part's tool name or null. The result is null if an object has duplicate keys."""

    def get_array(variant: Column, path: str = "$") -> Column:
        return try_variant_get(variant, path, "array<variant>")

    def get_tool_name(part: Column) -> Column:
        is_tool_call = try_variant_get(part, "$.type", "string") == "tool_call"
        return when(
            is_tool_call, _string_or_null(try_variant_get(part, "$.name", "variant"))
        )

    response = _parse_json_strict(
        messages, lambda text: get_array(try_parse_json(text))
    )
    parts = transform(
        get_array(response), lambda message: get_array(message, "$.parts")
    )
    return transform(flatten(array_compact(parts)), get_tool_name)


def _tool_names_by_level(messages: Column) -> Column:
    """Extract tool names with a slower fallback that tolerates duplicate keys.

    Models do emit duplicate keys in tool arguments. Each nesting level is parsed as an array of
    strings, in which objects appear as compact JSON. To distinguish objects from strings containing
    JSON, a space is inserted after every opening brace; only strings preserve it.
    """

    def filter_objects(values: Column) -> Column:
        return F.filter(values, lambda value: value.startswith('{"'))

    def get_tool_name(part: Column) -> Column:
        fields = from_json(part, "type string, name variant", _STRICT_JSON_OPTIONS)
        unpadded_name = replace(_string_or_null(fields["name"]), lit("{ "), lit("{"))
        return when(fields["type"] == "tool_call", unpadded_name)

    def parse_string_array(text: Column) -> Column:
        return from_json(text, "array<string>", _STRICT_JSON_OPTIONS)

    normalized = replace(messages, lit(r"\\"), lit(r"\u005c"))
    padded = regexp_replace(normalized, r"\{|\\u007[bB]", "$0 ")
    response = when(
        messages.rlike(r"^\s*\["), _parse_json_strict(padded, parse_string_array)
    )
    parts = transform(
        filter_objects(parse_string_array(response)),
        lambda message: from_json(message, "parts array<string>", _STRICT_JSON_OPTIONS)[
            "parts"
        ],
    )
    return transform(filter_objects(flatten(array_compact(parts))), get_tool_name)


def tool_names(messages: str) -> Column:
    """Return the sorted names of the tools a response invoked, one entry per tool call.

    A tool call is an element of a message's ``parts`` with type ``tool_call`` and a string
    ``name``. Null or invalid JSON yields an empty array.
    """
    results = (
        parse(col(messages))
        for parse in (_tool_names_single_pass, _tool_names_by_level)
    )
    return sort_array(array_compact(coalesce(*results, array())))


def finish_reasons(reasons: str) -> Column:
    """Return a response's distinct, non-null finish reasons in lower case."""
    return expr(
        f"array_distinct(transform(array_compact({reasons}), reason -> lower(reason)))"
    )
