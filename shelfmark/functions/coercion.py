"""Rules for coercing JSON values to each field type.

str    any value: strings are unquoted, other values keep their original JSON text
int    a number, quoted or not, rounded half to even and within 64 bits; true and false
float  a number, quoted or not
bool   true, false, 1 or 0, quoted or not
json   any value, as JSON text
"""

from shelfmark.functions.json_text import json_type_sql, unquoted_sql
from shelfmark.functions.templates import let

_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"


def _rounded_sql(number: str) -> str:
    # Collapse non-zero digits past the 17th decimal place into a final 1, so they still break ties.
    truncated = rf"regexp_replace({number}, r'(?<=\.\d{{17}})0*[1-9]\d*$', '1')"
    rounded = f"try_cast(bround(try_cast({truncated} AS DECIMAL(38, 18))) AS BIGINT)"
    # Short-circuit near zero: a huge negative exponent would make the decimal cast hang.
    return f"IF(abs(CAST({number} AS DOUBLE)) < 0.25, 0, {rounded})"


def coerced_sql(json: str, field_type: str) -> str:
    """Coerce to a string castable to the column type; null for JSON null or a type mismatch."""
    is_number = f"plain RLIKE r'{_NUMBER_PATTERN}'"
    coerced_value = f"""CASE {field_type}
        WHEN 'str' THEN plain
        WHEN 'json' THEN {json}
        WHEN 'float' THEN IF({is_number}, plain, NULL)
        WHEN 'bool' THEN IF(plain IN ('true', 'false', '1', '0'), plain, NULL)
        WHEN 'int' THEN CASE
            WHEN {json} = 'true' THEN '1'
            WHEN {json} = 'false' THEN '0'
            WHEN {is_number} THEN CAST({_rounded_sql("plain")} AS STRING) END
        END"""
    return (
        f"IF({json} <> 'null', {let('plain', unquoted_sql(json), coerced_value)}, NULL)"
    )


def coercion_status_sql(json: str, field_type: str) -> str:
    """Classify a value against a scalar field type as 'null', 'native', 'coerced' or 'misfit'."""
    return let(
        "kind",
        json_type_sql(json),
        f"""CASE WHEN kind = 'null' THEN 'null'
                 WHEN kind = {field_type} AND (kind <> 'int' OR length({json}) < 19) THEN 'native'
                 WHEN {coerced_sql(json, field_type)} IS NULL THEN 'misfit'
                 WHEN kind = 'int' AND {field_type} IN ('int', 'float') THEN 'native'
                 ELSE 'coerced' END""",
    )
