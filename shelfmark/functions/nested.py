"""Decode JSON string columns into nested types.

A `Shape` is a schema that mirrors the JSON it describes: `str`, `int`, `float` or `bool` for a
scalar, a dict for an object and a single-element list for an array, e.g.
`[{"author": {"id": str}}]`. The parser skips undeclared fields, so narrower schemas parse faster.
"""

from pyspark.sql import Column

from shelfmark.functions.json_text import (
    PARSED,
    STRING_PATTERN,
    is_json_sql,
    parsed_sql,
)
from shelfmark.functions.templates import apply_sql_template, let

Shape = type | dict[str, "Shape"] | list["Shape"]

_SQL_TYPES = {str: "string", int: "bigint", float: "double", bool: "boolean"}
_STRING_SQL_TYPES = dict.fromkeys(_SQL_TYPES, "string")

# Matches strings that the typed parser may have produced by re-serialising a number or container.
_REFORMATTED_PATTERN = r'\A(0|-?\d+\.\d+(E-?\d+)?|"-?Infinity"|[\[{].*[\]}])\z'

# Numbers and booleans are encoded as strings with this prefix to preserve their raw text and type.
# Unicode reserves this code point for internal use.
_LITERAL_MARKER = "\ufdd0"
_NEXT_LITERAL = rf"\G((?:{STRING_PATTERN}|null|[\s\[\]{{}},:]++)*+)([\w.+-]++)"
_MARKED_LITERAL = rf'\A{_LITERAL_MARKER}|"{_LITERAL_MARKER}([\w.+-]++)"'


def decode(column: Column | str, schema: Shape) -> Column:
    """Decode JSON text into arrays and structs with the given schema.

    Returns null for invalid JSON or a top-level type mismatch. A nested field or item that is
    missing or has the wrong type becomes null without affecting its siblings. Where a string is
    expected, other values are read as JSON text, with whitespace removed and numbers as written.
    Duplicate keys keep the last value. If a sibling is an unexpected list or object, this requires
    a session from `get_tuned_session`, which all jobs and queries use.
    """

    def build_sql(text: str) -> str:
        lossless_value = f"IF({_is_reformatted_sql(PARSED, schema)}, NULL, {PARSED})"
        fast_path_sql = parsed_sql(
            text, _sql_type(schema, _SQL_TYPES), then=lossless_value
        )
        is_non_null_json = f"{text} <> 'null' AND {is_json_sql(text)}"
        return f"coalesce({fast_path_sql}, IF({is_non_null_json}, {_parse_as_strings_sql(text, schema)}, NULL))"

    return apply_sql_template(column, build_sql)


def _sql_type(schema: Shape, leaf_types: dict[type, str]) -> str:
    if isinstance(schema, list):
        return f"array<{_sql_type(schema[0], leaf_types)}>"
    if isinstance(schema, dict):
        fields = (
            f"`{key}`: {_sql_type(child, leaf_types)}" for key, child in schema.items()
        )
        return f"struct<{', '.join(fields)}>"
    return leaf_types[schema]


def _is_reformatted_sql(value: str, schema: Shape) -> str:
    if isinstance(schema, list):
        return f"exists({value}, item -> {_is_reformatted_sql('item', schema[0])})"
    if isinstance(schema, dict):
        conditions = (
            _is_reformatted_sql(f"{value}.`{key}`", child)
            for key, child in schema.items()
        )
        return " OR ".join(conditions) or "false"
    # Most strings start with a letter, so a cheap first-character check avoids running the regex.
    prefilter = f"({value} < ':' OR startswith({value}, '[') OR {value} > '{{')"
    return (
        f"({prefilter} AND {value} RLIKE r'{_REFORMATTED_PATTERN}')"
        if schema is str
        else "false"
    )


def _parse_as_strings_sql(text: str, schema: Shape) -> str:
    """Parse every leaf as a string, then cast it. The parser drops an entire list if one item has
    the wrong structure, so such values are parsed as a variant instead."""
    string_schema = _sql_type(schema, _STRING_SQL_TYPES)
    fallback_sql = f"try_variant_get(try_parse_json(marked), '$', '{string_schema}')"
    leaves = let(
        "marked",
        f"""regexp_replace({text}, r'{_NEXT_LITERAL}', '$1"{_LITERAL_MARKER}$2"')""",
        parsed_sql("marked", string_schema, otherwise=fallback_sql),
    )
    return let("leaves", leaves, _cast_leaves_sql("leaves", schema))


def _cast_leaves_sql(value: str, schema: Shape) -> str:
    """Cast the leaves of `value` to their schema types, without coercing between JSON types."""
    if isinstance(schema, list):
        return f"transform({value}, item -> {_cast_leaves_sql('item', schema[0])})"
    if isinstance(schema, dict):
        fields = ", ".join(
            f"'{key}', {_cast_leaves_sql(f'{value}.`{key}`', child)}"
            for key, child in schema.items()
        )
        return f"IF({value} IS NULL, NULL, named_struct({fields}))"
    if schema is str:
        return f"regexp_replace({value}, r'{_MARKED_LITERAL}', '$1')"
    pattern = "true|false" if schema is bool else ".*"
    return rf"try_cast(regexp_extract({value}, r'\A{_LITERAL_MARKER}({pattern})') AS {_SQL_TYPES[schema]})"
