"""JSON type labels and field type inference for profiling."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, array_sort

from shelfmark.functions.json_text import (
    LITERAL_PATTERN,
    STRING_PATTERN,
    VALUE_PATTERN,
    json_type_sql,
    unquoted_sql,
)
from shelfmark.functions.templates import apply_sql_template, let

LABELLED_ITEMS = 5
EXAMPLE_LENGTH = 120

# If an item is a nested list or exceeds the depth limit, only its opening bracket is captured.
_ITEM_PATTERN = rf"\G(?:\A\[|\s*,)\s*(\[|{VALUE_PATTERN}|\{{)"
_TOKEN_PATTERN = rf"{STRING_PATTERN}|{LITERAL_PATTERN}|[\[\]{{}}]"


def type_label(json: Column | str) -> Column:
    """Return the type label of a member's JSON value: null, bool, int, float, str or dict.

    Lists are labelled recursively from their first five items, e.g. `list[empty]`, `list[str]` or
    `list[mixed:int,list[str]]`.
    """
    return apply_sql_template(json, _type_label_sql)


def infer_field_type(json_types: Column) -> Column:
    """Infer the narrowest field type for a set of JSON types, or 'null' if only nulls were seen."""
    return apply_sql_template(
        array_sort(array_remove(json_types, "null")),
        lambda types: f"""CASE
            WHEN size({types}) = 0 THEN 'null'
            WHEN arrays_overlap({types}, array('list', 'dict')) THEN 'json'
            WHEN size({types}) = 1 THEN {types}[0]
            WHEN {types} = array('float', 'int') THEN 'float'
            ELSE 'str' END""",
    )


def example_text(json: Column | str) -> Column:
    """Format a JSON value for a report, truncating it after `EXAMPLE_LENGTH` characters."""
    truncated = f"IF(length(shown) > {EXAMPLE_LENGTH}, left(shown, {EXAMPLE_LENGTH}) || '...', shown)"
    return apply_sql_template(
        json, lambda value: let("shown", unquoted_sql(value), truncated)
    )


def _type_label_sql(json: str) -> str:
    list_label = let(
        "items",
        f"slice(regexp_extract_all({json}, r'{_ITEM_PATTERN}', 1), 1, {LABELLED_ITEMS})",
        f"""IF(arrays_overlap(items, array('[', '{{')),
               {_nested_list_label_sql(json)},
               {_list_label_sql(f"transform(items, item -> {json_type_sql('item')})")})""",
    )
    return f"IF(startswith({json}, '['), {list_label}, {json_type_sql(json)})"


def _list_label_sql(item_labels: str) -> str:
    return let(
        "labels",
        f"sort_array(array_distinct({item_labels}))",
        """'list[' || CASE size(labels) WHEN 0 THEN 'empty' WHEN 1 THEN labels[0]
                      ELSE 'mixed:' || array_join(labels, ',') END || ']'""",
    )


def _nested_list_label_sql(json: str) -> str:
    """Label nested lists bottom-up. `levels` is a stack of each open container's item labels."""

    def append_label(label: str, level: int) -> str:
        labels = f"slice(array_append(levels[{level}], {label}), 1, {LABELLED_ITEMS})"
        return f"concat(array({labels}), slice(levels, {level + 2}, size(levels)))"

    empty_level = "CAST(array(array()) AS array<array<string>>)"
    return f"""aggregate(
        regexp_extract_all({json}, r'{_TOKEN_PATTERN}', 0),
        {empty_level},
        (levels, token) -> CASE
            WHEN token IN ('[', '{{') THEN concat({empty_level}, levels)
            WHEN token = ']' THEN {append_label(_list_label_sql("levels[0]"), level=1)}
            WHEN token = '}}' THEN {append_label("'dict'", level=1)}
            ELSE {append_label(json_type_sql("token"), level=0)} END)[0][0]"""
