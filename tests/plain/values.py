"""Reference implementation of the JSON parsing and coercion rules, using Python's json module."""

import json
import re
from collections import defaultdict
from decimal import Decimal

TYPE_MISMATCH = object()
INVALID_JSON = object()

_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID_JSON


def compact(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def extract_raw_fields(line):
    """Return the raw JSON text of each top-level field, or None if the line is not an object."""
    record = parse_json(line)
    if not isinstance(record, dict):
        return None
    decoder = json.JSONDecoder()
    raw_fields = {}
    offset = line.index("{")
    while record and line[offset] != "}":
        key, offset = decoder.raw_decode(
            line, _WHITESPACE_PATTERN.match(line, offset + 1).end()
        )
        start = _WHITESPACE_PATTERN.match(line, line.index(":", offset) + 1).end()
        _, end = decoder.raw_decode(line, start)
        raw_fields[key] = line[start:end]
        offset = _WHITESPACE_PATTERN.match(line, end).end()
    return raw_fields


def coerce(raw_value, field_type):
    """Cast raw JSON text to the given field type, returning TYPE_MISMATCH on failure."""
    if raw_value in (None, "null"):
        return None
    text = json.loads(raw_value) if raw_value[0] == '"' else raw_value
    if field_type in ("json", "str"):
        return raw_value if field_type == "json" else text
    if field_type == "bool":
        return {"true": True, "1": True, "false": False, "0": False}.get(
            text, TYPE_MISMATCH
        )
    if field_type == "int" and raw_value in ("true", "false"):
        return int(raw_value == "true")
    if not _NUMBER_PATTERN.fullmatch(text):
        return TYPE_MISMATCH
    if field_type == "float":
        return float(text)
    rounded = Decimal(text).to_integral_value()
    return int(rounded) if -(2**63) <= rounded < 2**63 else TYPE_MISMATCH


def kind(value):
    return "null" if value is None else type(value).__name__


def label(value):
    if kind(value) != "list":
        return kind(value)
    element_types = sorted(set(map(label, value[:5]))) or ["empty"]
    return "list[" + "mixed:" * (len(element_types) > 1) + ",".join(element_types) + "]"


def infer_type(values):
    observed_types = {kind(value) for value in values} - {"null"}
    type_map = {
        (): "null",
        ("bool",): "bool",
        ("int",): "int",
        ("float",): "float",
        ("float", "int"): "float",
    }
    return (
        "json"
        if observed_types & {"list", "dict"}
        else type_map.get(tuple(sorted(observed_types)), "str")
    )


class Json:
    """Null-safe accessor for nested JSON. Missing or wrongly typed values read as None."""

    def __init__(self, value):
        self.value = value

    @classmethod
    def of(cls, text):
        value = None if text is None else parse_json(text)
        return cls(None if value is INVALID_JSON else value)

    def __getitem__(self, key):
        return Json(self.value.get(key) if isinstance(self.value, dict) else None)

    def __iter__(self):
        return map(Json, self.value if self.is_list else [])

    def _if(self, *types):
        return self.value if type(self.value) in types else None

    @property
    def is_list(self):
        return isinstance(self.value, list)

    @property
    def is_object(self):
        return isinstance(self.value, dict)

    @property
    def text(self):
        return (
            self.value
            if self.value is None or isinstance(self.value, str)
            else compact(self.value)
        )

    @property
    def texts(self):
        return [item.text for item in self] if self.is_list else None

    @property
    def flag(self):
        return self._if(bool)

    @property
    def integer(self):
        return self._if(int)

    @property
    def number(self):
        return None if self._if(int, float) is None else float(self.value)

    @property
    def first(self):
        return next(iter(self), Json(None))

    @property
    def rows(self):
        """The array's elements, or a single null element if the array is empty."""
        return (list(self) or [Json(None)]) if self.is_list else []


def parse_inverted_index(text):
    """Return the words at each position, or None if the inverted index is empty or malformed."""
    index = Json.of(text)
    if not index.is_object or not index.value:
        return None
    words_by_pos = defaultdict(set)
    for word in index.value:
        positions = [pos.integer for pos in index[word]]
        if not index[word].is_list or not all(
            p is not None and 0 <= p < 2**63 for p in positions
        ):
            return None
        for pos in positions:
            words_by_pos[pos].add(word)
    return dict(words_by_pos)


def reconstruct_abstract(text):
    words_by_pos = parse_inverted_index(text)
    if words_by_pos is None or max(words_by_pos, default=0) > 100_000:
        return None
    return " ".join(
        max(words_by_pos.get(pos, [""]))
        for pos in range(max(words_by_pos, default=0) + 1)
    )


def words(text):
    normalized = "".join(c if c.isalpha() or c.isdecimal() else " " for c in text or "")
    return [word.lower() for word in normalized.split()]


def distinct_non_null(values):
    return {value for value in values if value is not None}


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
