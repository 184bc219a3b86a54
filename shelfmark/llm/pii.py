"""PII detection and redaction using only SQL expressions, with no shuffle.

For each PII type, a regular expression finds the leftmost non-overlapping matches. A validator,
such as a checksum, accepts or rejects each one; rejected matches are not rescanned. Context words
then raise or lower the score. Types with a distinctive format always pass the default threshold,
while ambiguous numbers pass only with a supporting context word.

Every pattern runs in linear time and constant stack space on any input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.templates import (
    apply_sql_template,
    let,
    prefix_scan_sql,
    string_literal,
)

MIN_SCORE = 0.35
CONTEXT_LENGTH = 40
_POSITIVE_CONTEXT_BONUS = 0.3
_NEGATIVE_CONTEXT_PENALTY = 0.2

# Countries whose IBAN ends with a full group of four characters, keyed by IBAN length (ISO 13616).
_FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}

_EMPTY_SPANS_SQL = (
    "CAST(array() AS array<struct<kind: string, start: int, end: int, score: double,"
    " start_byte: int, end_byte: int>>)"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    `check` is a SQL predicate on the matched text, `found`. `support` and `doubt` are regex
    alternations of context words that raise and lower the score. As a prefilter, a text is scanned
    only if it contains the `marker` character, or a digit when `marker` is None.
    """

    kind: str
    pattern: str
    check: str
    score: float
    support: str
    doubt: str | None = None
    marker: str | None = None


def _digits_check_sql(min_digits: int, max_digits: int, condition: str = "true") -> str:
    """Build a predicate that checks the digit count, then `condition` on the `digits` array."""
    condition_sql = let("digits", "CAST(split(bare, '') AS array<int>)", condition)
    body = f"IF(length(bare) BETWEEN {min_digits} AND {max_digits}, {condition_sql}, false)"
    return let("bare", "regexp_replace(found, '[^0-9]', '')", body)


def _iban_pattern() -> str:
    """Build the IBAN regex.

    A short final group marks the end of an IBAN. Without one, only the country's IBAN length
    separates the number from a following word such as BIC.
    """
    group = "(?: ?[A-Z0-9]{4})"
    alternatives = [
        f"(?<=(?:{countries})..){group}{{{length // 4 - 1}}}"
        for length, countries in _FULL_GROUP_IBANS.items()
    ]
    alternatives.append(group + "{2,7}(?: ?[A-Z0-9]{1,3})?")
    return rf"(?<![A-Za-z0-9])[A-Z]{{2}}[0-9]{{2}}(?:{'|'.join(alternatives)})\b"


def _array_sum_sql(values: str) -> str:
    return f"aggregate({values}, 0, (total, value) -> total + value)"


_LUHN = _array_sum_sql(
    "transform(reverse(digits), (d, i) -> IF(i % 2 = 0, d, 2 * d - IF(d > 4, 9, 0)))"
)
_ROUTING_SUM = _array_sum_sql("transform(digits, (d, i) -> d * array(3, 7, 1)[i % 3])")
_MOD_97 = let(
    "bare",
    "replace(found, ' ', '')",
    """length(bare) >= 15 AND aggregate(
        transform(split(substr(bare, 5) || left(bare, 4), ''), c -> int(conv(c, 36, 10))),
        0, (rest, value) -> (rest * IF(value > 9, 100, 10) + value) % 97) = 1""",
)

BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        # Anchor at the start of a run or the end of the previous match: same matches, no rescans.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        check="true",
        score=0.8,
        support="e-?mail|mailto|contact|write to",
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        check="forall(split(found, '[.]'), part -> try_cast(part AS int) <= 255)",
        score=0.6,
        support="ip|ipv4|address|host|server|client",
        doubt="version|release|build|section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        check=_digits_check_sql(13, 19, f"{_LUHN} % 10 = 0"),
        score=0.7,
        support="card|credit|debit|visa|mastercard|amex|cvv|expir(?:y|es)",
        doubt="order|tracking|invoice|isbn|serial",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        check=_digits_check_sql(9, 15),
        score=0.6,
        support="phone|telephone|tel|call|mobile|fax",
        marker="+",
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        _iban_pattern(),
        check=_MOD_97,
        score=0.8,
        support="iban|account|bank|transfer",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        check="found NOT RLIKE '^(000|666|9)|-00-|-0000'",
        score=0.2,
        support="ssn|social security",
    ),
    Recognizer(
        "routing_number",
        r"(?<![A-Za-z0-9])[0-9]{9}\b",
        check=_digits_check_sql(9, 9, f"{_ROUTING_SUM} % 10 = 0"),
        score=0.2,
        support="routing|aba|rtn",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        check="true",
        score=0.2,
        support="phone|telephone|tel|call|mobile|fax",
    ),
)


def personal_data_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in a text, ordered by recognizer and then start. Null text has none.

    Each span has a `kind`, a `score`, `start` and `end` in code points, and `start_byte` and
    `end_byte` in UTF-8 bytes. Offsets are zero-based and end-exclusive. Spans of different kinds
    may overlap.
    """

    def build_sql(text_sql: str) -> str:
        span_arrays = ", ".join(
            _spans_sql(text_sql, recognizer, min_score) for recognizer in recognizers
        )
        return let("has_digit", f"{text_sql} RLIKE '[0-9]'", f"concat({span_arrays})")

    return apply_sql_template(text, build_sql)


def scan_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add `pii_spans` and `redacted_text`, which replaces each span with a tag such as [EMAIL].

    Overlapping spans use the first span's tag. Null text has no spans and stays null.
    """
    scanned = docs.withColumn(
        "pii_spans", personal_data_spans("text", min_score=min_score)
    )
    redacted = f"IF(size(pii_spans) = 0, text, {_redacted_sql('text', 'pii_spans')})"
    return scanned.withColumn("redacted_text", expr(redacted))


def _spans_sql(text: str, recognizer: Recognizer, min_score: float) -> str:
    """Build the SQL that extracts one recognizer's spans.

    Matches alternate with the gaps between them, so prefix sums of their lengths give the offsets.
    """
    pattern = string_literal(recognizer.pattern)
    span = f"""named_struct(
        'kind', {string_literal(recognizer.kind)},
        'start', ends[n] - length(found), 'end', ends[n],
        'score', {_score_sql(recognizer, "gaps[n]", "gaps[n + 1]")},
        'start_byte', byte_ends[n] - octet_length(found), 'end_byte', byte_ends[n])"""
    validated = (
        f"transform(matches, (found, n) -> IF({recognizer.check}, {span}, NULL))"
    )
    spans = f"filter({validated}, span -> span.score >= {min_score})"
    for name, length_func in (("ends", "length"), ("byte_ends", "octet_length")):
        lengths = f"transform(matches, (found, n) -> {length_func}(gaps[n]) + {length_func}(found))"
        spans = let(name, prefix_scan_sql(lengths, "size(matches)"), spans)
    spans = let("gaps", f"split({text}, {pattern})", spans)
    spans = f"IF(size(matches) > 0, {spans}, {_EMPTY_SPANS_SQL})"
    spans = let("matches", f"regexp_extract_all({text}, {pattern}, 0)", spans)
    marker = recognizer.marker
    prefilter = f"contains({text}, {string_literal(marker)})" if marker else "has_digit"
    return f"IF({prefilter}, {spans}, {_EMPTY_SPANS_SQL})"


def _score_sql(recognizer: Recognizer, before: str, after: str) -> str:
    """Build the SQL that scores a match. The context stops at adjacent matches of the same pattern."""

    def adjustment_sql(words: str | None, amount: float) -> str:
        pattern = string_literal(rf"(?i)\b(?:{words})\b")
        return f"IF(context RLIKE {pattern}, {amount}, 0)" if words else "0"

    bonus = adjustment_sql(recognizer.support, _POSITIVE_CONTEXT_BONUS)
    penalty = adjustment_sql(recognizer.doubt, _NEGATIVE_CONTEXT_PENALTY)
    context = (
        f"substr({before}, -{CONTEXT_LENGTH}) || ' ' || left({after}, {CONTEXT_LENGTH})"
    )
    return let(
        "context",
        context,
        f"double(least({recognizer.score} + {bonus} - {penalty}, 1))",
    )


def _redacted_sql(text: str, spans: str) -> str:
    """Build the SQL that replaces spans with tags, slicing UTF-8 bytes for constant-time indexing."""
    prefix = "string(substr(utf8, done + 1, cut.start_byte - done))"
    tagged = f"IF(cut.start_byte < done, '', {prefix} || '[' || upper(cut.kind) || ']')"
    segment = let("done", "coalesce(get(covered, n - 1), 0)", tagged)
    suffix = "string(substr(utf8, element_at(covered, -1) + 1))"
    redacted = f"array_join(transform(cuts, (cut, n) -> {segment}), '') || {suffix}"
    max_ends = prefix_scan_sql(
        "cuts.end_byte", "size(cuts)", "greatest({own}, {earlier})"
    )
    sorted_spans = (
        f"sort_array(transform({spans}, s -> struct(s.start_byte, s.end_byte, s.kind)))"
    )
    return let(
        "utf8",
        f"binary({text})",
        let("cuts", sorted_spans, let("covered", max_ends, redacted)),
    )
