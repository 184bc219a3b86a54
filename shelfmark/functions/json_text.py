"""Strict JSON parsing.

Spark's JSON functions accept single quotes, NaN and trailing content after the first value, and
they return the same text for `12` and `"12"`. Validation and profiling must detect all these cases.
"""

from pyspark.sql import Column

from shelfmark.functions.templates import apply_sql_template, let, prefix_scan_sql

# References the parsed value inside the `then` expression of `parsed_sql`.
PARSED = "envelope.content[0]"

_UNLIMITED = 2**31 - 1
_STRICT_OPTIONS = f"""map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'maxNestingDepth', '{_UNLIMITED}',
    'maxNumLen', '{_UNLIMITED}',
    'columnNameOfCorruptRecord', 'fault')"""

# Maximum nesting depth for regex extraction. Deeper values fall back to slower bracket counting.
_MAX_PATTERN_DEPTH = 16

# These patterns find value boundaries without backtracking. Spark's parser validates the grammar;
# they only reject invalid input that it would accept: control characters and single quotes (\x27).
STRING_PATTERN = r'"(?>[^"\\\x00-\x1f]*)(?:\\[^\x27](?>[^"\\\x00-\x1f]*))*+"'
LITERAL_PATTERN = r"[\w.+-]++"


def _container_pattern(depth: int) -> str:
    """Build a regex for a container nested up to `depth`, with no single quotes outside strings."""
    nested_pattern = f"|{_container_pattern(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:{STRING_PATTERN}|[^"\x27\[\]{{}}]++{nested_pattern})*+[\]}}]'


VALUE_PATTERN = (
    f"{STRING_PATTERN}|{LITERAL_PATTERN}|{_container_pattern(_MAX_PATTERN_DEPTH)}"
)
# Each match starts where the previous one ended, and is followed by a comma or the final brace.
_MEMBER_PATTERN = (
    rf"\G\s*[{{,]\s*{STRING_PATTERN}\s*:\s*({VALUE_PATTERN})\s*(?=,|\}}[ \t\r\n]*\z)"
)
# If a value exceeds the depth limit, only its opening bracket is captured.
_PART_PATTERN = rf"\G\s*[\[{{,:]\s*({VALUE_PATTERN}|[\[{{])"
_TOKEN_PATTERN = (
    rf"{STRING_PATTERN}|{LITERAL_PATTERN}|[\[{{]\s*+|\s*+(?:[\]}}]|[,:]\s*+)"
)

# Matched values are masked before parsing, so these must follow the JSON grammar exactly. Their
# capture groups identify the type: a string's quote, and a float's decimal point or `e`.
_UNESCAPED = r'(?>[^"\\\x00-\x1f]*)'
_VALID_STRING_PATTERN = (
    rf'("){_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"'
)
_VALID_NUMBER_PATTERN = (
    r"-?(?>0|[1-9]\d*)(?=([.eE]?))(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?![\w.+-])"
)
# Each match starts where the previous one ended, and skips keys, brackets, booleans and nulls.
_KEY_PATTERN = r'(?<!:)"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"\s*:'
_UP_TO_VALUE_PATTERN = rf'\G((?>[^"\d-]*)(?:{_KEY_PATTERN}(?>[^"\d-]*))*+)'
_NEXT_VALUE_PATTERN = (
    f"{_UP_TO_VALUE_PATTERN}(?:{_VALID_STRING_PATTERN}|{_VALID_NUMBER_PATTERN})"
)


def parsed_sql(
    text: str, value_type: str, then: str = PARSED, otherwise: str = "NULL"
) -> str:
    """Evaluate `then` if `text` is exactly one JSON value of `value_type`, else `otherwise`.

    `then` can reference the value as `PARSED`. The text is wrapped in an envelope object before
    parsing, so trailing content is also an error.
    """
    envelope = f"""from_json(
        concat('{{"content":[', {text}, '],"closed":true}}'),
        'content array<{value_type}>, closed boolean, fault string',
        {_STRICT_OPTIONS})"""
    is_valid = (
        "envelope.fault IS NULL AND envelope.closed AND size(envelope.content) = 1"
    )
    return let("envelope", envelope, f"IF({is_valid}, {then}, {otherwise})")


def is_object_sql(text: str) -> str:
    return parsed_sql(text, "struct<>", then=f"{PARSED} IS NOT NULL", otherwise="false")


def is_json_sql(text: str) -> str:
    """Check that `text` is exactly one valid JSON value.

    Only a single value is valid both as an object member's value and as the contents of a list.
    The parser validates both forms without materialising the value, so any nesting depth works.
    """
    wrapped_texts = f"""array('{{"":' || {text} || '}}', '{{"":[' || {text} || ']}}')"""
    return f"forall({wrapped_texts}, placed -> {is_object_sql('placed')})"


def mask_values_sql(text: str) -> str:
    """Mask string values as `"11"`, integers as `11` and floats with a placeholder such as `1.1`.

    Keys and other tokens are unchanged, and masking stops at the first malformed string or number.
    The result therefore has the same paths and types as `text`, and is valid only if `text` is.
    """
    prefix = "$1"
    quote = "$2"
    float_marker = "$3"
    digit = r"\1"
    placeholder = f"{quote}{digit}{float_marker}{digit}{quote}"
    return f"regexp_replace({text}, r'{_NEXT_VALUE_PATTERN}', r'{prefix}{placeholder}')"


def split_container_sql(container: str) -> str:
    """Split a valid list into raw items, or a valid object into alternating raw keys and values."""
    return let(
        "shallow",
        f"regexp_extract_all({container}, r'{_PART_PATTERN}', 1)",
        f"IF(arrays_overlap(shallow, array('[', '{{')), {split_container_by_depth_sql(container)}, shallow)",
    )


def split_container_by_depth_sql(container: str) -> str:
    """Split a container like `split_container_sql`, but by tracking bracket depth.

    Replaces top-level separators with NUL, which cannot occur in valid JSON, and splits on it.
    """
    depth_deltas = (
        r"transform(tokens, t -> int(t RLIKE r'^[\[{]') - int(t RLIKE r'^\s*[\]}]'))"
    )
    delimited_tokens = rf"""zip_with(tokens, {prefix_scan_sql(depth_deltas, "size(tokens)")},
        (token, depth) -> IF(depth = 0 AND token RLIKE r'^\s*[,:]', chr(0), token))"""
    contents = rf"regexp_extract({container}, r'(?s)[\[{{](.*)[\]}}]')"
    return let(
        "tokens",
        f"regexp_extract_all({contents}, r'{_TOKEN_PATTERN}', 0)",
        f"array_remove(split(array_join({delimited_tokens}, ''), chr(0)), '')",
    )


def object_members_sql(parts: str) -> str:
    """Pair the alternating keys and values in `parts` into (key, json) structs, as in `members`."""
    keys = f"transform(filter({parts}, (part, i) -> i % 2 = 0), part -> {unquoted_sql('part')})"
    values = f"filter({parts}, (part, i) -> i % 2 = 1)"
    return let("key", keys, let("json", values, _DEDUPLICATE_KEYS_SQL))


_DEDUPLICATE_KEYS_SQL = """IF(size(array_distinct(key)) = size(key), arrays_zip(key, json), filter(
    arrays_zip(key, json),
    (member, i) -> NOT array_contains(slice(key, i + 2, size(key)), member.key)))"""


def members_sql(text: str) -> str:
    """Build the SQL for `members`, extracting keys with the JSON parser and values with a regex.

    If keys and values do not pair up, the text is empty, exceeds a parser or regex limit, or is not
    strictly valid. The fallback validates it strictly and extracts the members by bracket counting.
    """
    fast_path_sql = let(
        "json",
        f"regexp_extract_all({text}, r'{_MEMBER_PATTERN}', 1)",
        f"IF(size(json) = size(key) AND size(key) > 0, {_DEDUPLICATE_KEYS_SQL}, NULL)",
    )
    fallback_sql = let(
        "parts", split_container_by_depth_sql(text), object_members_sql("parts")
    )
    return f"""coalesce(
        {let("key", f"json_object_keys({text})", fast_path_sql)},
        IF({is_object_sql(text)}, {fallback_sql}, NULL))"""


def members(text: Column | str) -> Column:
    """Return a JSON object's members as (key, json) structs, preserving each value's raw text.

    Duplicate keys keep the last value. Returns null unless the text is exactly one valid object.
    """
    return apply_sql_template(text, members_sql)


def json_type_sql(json: str) -> str:
    """Get the type of a valid, trimmed JSON value: null, bool, int, float, str, list or dict."""
    return f"""CASE substr({json}, 1, 1)
        WHEN '"' THEN 'str' WHEN '[' THEN 'list' WHEN '{{' THEN 'dict'
        WHEN 'n' THEN 'null' WHEN 't' THEN 'bool' WHEN 'f' THEN 'bool'
        ELSE IF({json} RLIKE '[.eE]', 'float', 'int') END"""


def unquoted_sql(json: str) -> str:
    """Unquote and unescape a JSON string, leaving any other value as JSON text."""
    return rf"""CASE WHEN NOT startswith({json}, '"') THEN {json}
        WHEN contains({json}, '\\') THEN get_json_object({json}, '$') ELSE btrim({json}, '"') END"""
