"""Parse and validate raw lines into typed records.

Each line gets one validation status in `verdict`:

    good          a single JSON object whose declared fields all conform to their types
    blank         only spaces and tabs
    invalid_json  not exactly one JSON value
    not_object    an array, a scalar or null
    misfit        an object with a declared field that cannot be coerced to its column type

Nearly all lines need only a single pass of Spark's JSON parser with the declared schema. A line
falls back to field-by-field parsing only if that pass fails or may have lost a value's type or
original formatting.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shelfmark.contracts import Contract, Field, build_schema_ddl
from shelfmark.functions.coercion import coerced_sql
from shelfmark.functions.json_text import (
    PARSED,
    is_json_sql,
    is_object_sql,
    members_sql,
    parsed_sql,
)
from shelfmark.functions.templates import let, string_literal
from shelfmark.operators.ranking import deduplicate_by_key

GOOD = "good"
BLANK = "blank"

# The columns that define line order within an entity's download.
LINE_ORDER = ("folder_date", "file_name", "line_no")

# After typed parsing, a bracketed string is indistinguishable from an array or object. The
# substring checks let most lines skip the slower regex.
_HAS_BRACKETED_STRING = r"""
    (contains(line, ']"') OR contains(line, '}"') OR contains(line, r'\u00'))
    AND line RLIKE r':\s*"([\[{]|\\u00[57][bB])'"""
_IS_BRACKETED = """
    startswith(value, '[') AND endswith(value, ']')
    OR startswith(value, '{') AND endswith(value, '}')"""
# Inside arrays and objects, the typed parser reads decimals as doubles, which cannot preserve too
# many digits or too large an exponent. Digits are common, so the regex starts matching at the
# decimal point or exponent marker instead.
_LONG_FRACTION = r"(?<=\d\..)\d*+(?<=[\d.]{19})(?<!\D0\.0{0,9}\d{1,17})"
_LONG_EXPONENT = r"(?<=\d[eE].)\d\d(?:(?<=\d{3})|\d)"
_EXCEEDS_DOUBLE_PATTERN = (
    rf"[.eE][-+0-9](?:{_LONG_FRACTION}|{_LONG_EXPONENT})[\deE+-]*+\s*[,\]}}]"
)
# Matches strings the typed parser may have produced by re-serializing an array, object or number.
_REFORMATTED_VALUE_PATTERN = r'\A([\[{"]|-?0\z|-?\d+\.\d+(E-?\d+)?\z)'


def parse_lines(
    lines: DataFrame, contract: Contract, fields: Iterable[str] | None = None
) -> DataFrame:
    """Parse the `line` column, adding `verdict`, `misfit_field` and the typed struct `record`.

    Lines are always validated against the full contract; `fields` only limits what `record` holds.
    """
    output_fields = contract.fields if fields is None else contract.pick(fields)
    checked_fields = _checked_fields(contract)
    return _with_parse_outcome(
        lines,
        _typed_parse_sql(checked_fields, output_fields),
        _fields_sql(checked_fields),
        output_fields,
    )


def parse_mixed_lines(
    lines: DataFrame, contracts: Iterable[Contract], output_fields: Sequence[Field] = ()
) -> DataFrame:
    """Like `parse_lines`, but parse the lines of several entities in a single scan.

    Each line is validated against its `entity`'s contract; if there is none, any object is valid.
    """
    fields_by_entity = {string_literal(c.entity): _checked_fields(c) for c in contracts}

    def build_case_sql(build_sql: Callable[[Sequence[Field]], str]) -> str:
        branches = (
            f"WHEN {entity} THEN {build_sql(fields)}"
            for entity, fields in fields_by_entity.items()
        )
        default = build_sql([])
        return (
            f"CASE entity {' '.join(branches)} ELSE {default} END"
            if fields_by_entity
            else default
        )

    typed_sql = build_case_sql(lambda fields: _typed_parse_sql(fields, output_fields))
    return _with_parse_outcome(
        lines, typed_sql, build_case_sql(_fields_sql), output_fields
    )


def is_good() -> Column:
    return col("verdict") == GOOD


def is_bad() -> Column:
    return ~col("verdict").isin(GOOD, BLANK)


def is_object() -> Column:
    """Check whether `line` is exactly one JSON object, regardless of its contents."""
    return expr(is_object_sql("line"))


def table_columns(names: Iterable[str]) -> list[str]:
    """Build base table select expressions. A non-null `folder_date` overrides `updated_date`."""
    updated_date_sql = (
        "coalesce(string(folder_date), string(record.updated_date)) AS updated_date"
    )
    return [
        updated_date_sql if name == "updated_date" else f"record.`{name}`"
        for name in names
    ]


def good_records(
    lines: DataFrame, contract: Contract, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return one base table row per valid line."""
    parsed = parse_lines(lines, contract, fields).filter(is_good())
    return parsed.selectExpr(*table_columns(fields or contract.names))


def latest_records(
    lines: DataFrame, contract: Contract, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return the base table row for each id's latest valid line. `fields` must include the id."""
    parsed = parse_lines(lines, contract, fields).filter(is_good())
    records = parsed.selectExpr(*table_columns(fields or contract.names), *LINE_ORDER)
    return deduplicate_by_key(
        records.filter("id IS NOT NULL"), ["id"], LINE_ORDER
    ).drop(*LINE_ORDER)


def get_quarantine_rows(parsed: DataFrame, *leading_columns: str) -> DataFrame:
    """Return invalid lines with their position, `reason`, any failing `field_name` and raw text."""
    return parsed.filter(is_bad()).selectExpr(
        *leading_columns,
        *LINE_ORDER,
        "verdict AS reason",
        "misfit_field AS field_name",
        "line",
    )


def serialize_record(contract: Contract) -> Column:
    """Serialize a base table row as a valid JSON line with every declared field.

    Invalid JSON and NaN values are written as null.
    """

    def build_json_sql(field: Field) -> str:
        name = f"`{field.name}`"
        if field.type == "str":
            return let(
                "item", f"to_json(array({name}))", "substr(item, 2, length(item) - 2)"
            )
        if field.type == "float":
            return f"replace(nullif(string({name}), 'NaN'), 'Infinity', '1e999')"
        return f"string({name})"

    # Valid JSON has line breaks only between tokens, so they are safe to replace with spaces.
    value_sql = rf"""IF(json IS NOT NULL AND (field.value <> 'json' OR {is_json_sql("json")}),
        replace(replace(json, '\n', ' '), '\r', ' '), 'null')"""
    entries_sql = f"""zip_with(
        {_fields_sql(contract.fields)}, array({", ".join(map(build_json_sql, contract.fields))}),
        (field, json) -> '"' || field.key || '":' || {value_sql})"""
    return expr(f"'{{' || array_join({entries_sql}, ',') || '}}'")


def _checked_fields(contract: Contract) -> list[Field]:
    return [field for field in contract.fields if field.can_misfit]


def _with_parse_outcome(
    lines: DataFrame,
    typed_sql: str,
    checked_fields_sql: str,
    output_fields: Sequence[Field],
) -> DataFrame:
    # Use a generator so parsing runs once; a projection would be inlined into downstream filters.
    outcome = f"coalesce({typed_sql}, {_fallback_parse_sql(checked_fields_sql, output_fields)})"
    return lines.selectExpr("*", f"inline(array({outcome}))")


def _outcome_sql(verdict: str, misfit_field: str, record: str) -> str:
    return f"named_struct('verdict', {verdict}, 'misfit_field', {misfit_field}, 'record', {record})"


def _record_sql(fields: Sequence[Field], values: Iterable[str]) -> str:
    pairs = (f"'{field.name}', {value}" for field, value in zip(fields, values))
    return f"named_struct({', '.join(pairs)})"


def _fields_sql(fields: Sequence[Field]) -> str:
    """Build SQL for a constant array of (key, value) structs with each field's name and type."""
    if not fields:
        return "CAST(array() AS array<struct<key: string, value: string>>)"
    return (
        f"map_entries(str_to_map('{','.join(f'{f.name}:{f.type}' for f in fields)}'))"
    )


def _typed_parse_sql(
    checked_fields: Sequence[Field], output_fields: Sequence[Field]
) -> str:
    """Build fast-path SQL that returns the outcome if all values parse as declared, else null."""
    read_fields = list(dict.fromkeys([*output_fields, *checked_fields]))
    if len(dict(read_fields)) < len(read_fields):
        return "NULL"

    def build_exists_sql(field_type: str, predicate: str) -> str:
        values = [
            f"{PARSED}.`{field.name}`"
            for field in output_fields
            if field.type == field_type
        ]
        return (
            f"exists(array({', '.join(values)}), value -> {predicate})"
            if values
            else "false"
        )

    fallback_conditions = [
        f"{PARSED} IS NULL",
        build_exists_sql("str", f"value RLIKE r'{_REFORMATTED_VALUE_PATTERN}'"),
        build_exists_sql("json", f"NOT ({_IS_BRACKETED})"),
        f"""{build_exists_sql("json", "value IS NOT NULL")}
            AND ({_HAS_BRACKETED_STRING} OR line RLIKE r'{_EXCEEDS_DOUBLE_PATTERN}')""",
    ]
    projection = _record_sql(
        output_fields, (f"{PARSED}.`{field.name}`" for field in output_fields)
    )
    outcome = _outcome_sql(
        f"'{GOOD}'",
        "string(NULL)",
        projection if read_fields[len(output_fields) :] else PARSED,
    )
    outcome_or_null = f"IF({' OR '.join(fallback_conditions)}, NULL, {outcome})"
    return parsed_sql(
        "line", f"struct<{build_schema_ddl(read_fields)}>", then=outcome_or_null
    )


def _fallback_parse_sql(checked_fields_sql: str, output_fields: Sequence[Field]) -> str:
    """Build SQL that computes the outcome of any line from the raw JSON text of its fields."""
    raw_value = "get(written.json, int(array_position(written.key, field.key)) - 1)"
    coerced_value = coerced_sql("raw", "field.value")
    coercion_failed = let(
        "raw", raw_value, f"raw <> 'null' AND {coerced_value} IS NULL"
    )
    verdict = rf"""CASE
        WHEN misfit IS NOT NULL THEN 'misfit'
        WHEN written IS NOT NULL THEN '{GOOD}'
        WHEN line RLIKE r'\A[ \t]*\z' THEN '{BLANK}'
        WHEN {is_json_sql("line")} THEN 'not_object'
        ELSE 'invalid_json' END"""
    record = let(
        "cells",
        f"transform({_fields_sql(output_fields)}, field -> {let('raw', raw_value, coerced_value)})",
        _record_sql(
            output_fields,
            (
                f"CAST(cells[{i}] AS {f.column_type})"
                for i, f in enumerate(output_fields)
            ),
        ),
    )
    outcome = let(
        "misfit",
        f"get(filter({checked_fields_sql}, field -> {coercion_failed}), 0).key",
        _outcome_sql(verdict, "misfit", record),
    )
    return let("written", members_sql("line"), outcome)
