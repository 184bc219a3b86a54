"""Detect licences by sentence matching (German, Manabe and Inoue, 2010), in plain SQL.

Text is split into sentences, and those with a legal keyword are normalised and mapped to the
identifiers of known licence sentences. Ordered rules then match and consume sequences of
identifiers. An unrecognised legal sentence becomes `unknown` and breaks the sequence, so a licence
with a custom clause is flagged for review rather than misclassified as the standard one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
)

from shelfmark.functions.templates import apply_sql_template, let, string_literal

# Only texts matching _LEGAL_TEXT are scanned. The broader _LEGAL_SENTENCE filters their sentences.
_LEGAL_TEXT = (
    r"(?i)licen[cs]|copyright|rights\W+reserved|public\W+domain|creative\W+commons|warrant"
    r"|(?:released|available|distributed|published)\W+under"
)
_LEGAL_SENTENCE = (
    f"{_LEGAL_TEXT}|permission|distribut|misrepresented|advertising|endorse"
)

# Split at the end of a sentence or paragraph, a colon before a list, or a notice on its own line.
_SENTENCE_END = (
    r"[.!?][\"')]?\s++(?![0-9]\.[0-9])|\n[ \t\r#*/;-]*+\n|:[ \t\r]*+(?:\n|(?=[1*-]\W))"
    r"|\n(?=[ \t#*/;-]*+(?:Copyright|SPDX|Licen[cs]ed? |Licen[cs]e:|Released|All [Rr]ights))"
)

# Ordered regex replacements that leave single-spaced lowercase words and version numbers.
_NORMALISATION = (
    ("licenc", "licens"),
    (r"(?<=[0-9])\+", " or later"),
    (r"(?<=gpl)v?(?=[0-9])|\bv(?=[0-9])", " "),
    (r"[^a-z0-9.]|(?<![0-9])\.|\.(?![0-9])", " "),
    (" +", " "),
)

# Patterns for the distinctive sentences of public licence texts, after normalisation.
SENTENCE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of"
    " this software",
    "mit-notice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "isc-grant": "permission to use copy modify and (or )?distribute this software for any purpose"
    " with or without fee is hereby granted provided that",
    "0bsd-grant": "permission to use copy modify and (or )?distribute this software for any purpose"
    " with or without fee is hereby granted$",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "zlib-marking": "altered source versions must be plainly marked as such",
    "zlib-notice": "this notice may not be removed or altered from any source distribution",
    "unlicense-grant": "free and unencumbered software released into the public domain",
    "as-is": "provided .{0,80}as is",
    "dedication": "(dedicated to|released into|placed in(to)?|work is in) the public domain",
    "denial": r"\b(not|never|no longer) (be )?(licensed|released|distributed|available) under",
    "reservation": "all rights reserved",
}

_GRANT = (
    "(licensed|released|distributed|available|published) under|under the terms of"
    "|subject to the terms of|governed by|spdx license identifier|^license "
)
_CC_BY = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv[a-z]*)"
_SA = "(?:sa|share ?alike)"

# Patterns for licence names in a grant sentence, keyed by unversioned SPDX identifier.
VERSIONED_NAMES = {
    "Apache": "apache",
    "GPL": "gpl|gnu general public license",
    "LGPL": "lgpl|(?:lesser|library) general public license",
    "AGPL": "agpl|affero general public license",
    "GFDL": "gfdl|gnu free documentation license",
    "MPL": "mpl|mozilla public license",
    "EPL": "epl|eclipse public license",
    "CC0": "cc0|creative commons zero",
    "CC-BY": f"{_CC_BY}(?! (?:{_NC}|{_ND}|{_SA})\\b)",
    "CC-BY-SA": f"{_CC_BY} {_SA}",
    "CC-BY-ND": f"{_CC_BY} {_ND}",
    "CC-BY-NC": f"{_CC_BY} {_NC}(?! (?:{_ND}|{_SA})\\b)",
    "CC-BY-NC-SA": f"{_CC_BY} {_NC} {_SA}",
    "CC-BY-NC-ND": f"{_CC_BY} {_NC} {_ND}",
}
UNVERSIONED_NAMES = {
    "MIT": "mit",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "BSD-2-Clause": "bsd 2 clause|(?:2 clause|simplified) bsd",
    "BSD-3-Clause": "bsd 3 clause|(?:3 clause|new|modified) bsd",
}

# Pairs of (licence, sequence of sentence identifiers). Earlier rules take precedence.
RULES = (
    (
        "BSD-4-Clause",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement as-is",
    ),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorsement as-is"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary as-is"),
    ("MIT", "mit-grant mit-notice as-is"),
    ("MIT-0", "mit-grant as-is"),
    ("ISC", "isc-grant as-is"),
    ("0BSD", "0bsd-grant as-is"),
    ("Zlib", "zlib-grant zlib-origin zlib-marking zlib-notice"),
    ("Unlicense", "unlicense-grant"),
    ("public-domain", "dedication"),
    ("$1", r"grant:(\S+)"),
    # "All rights reserved" directly before a licence is just copyright line boilerplate.
    ("proprietary", "reservation(?! =)"),
)

# Licence categories, from most to least restrictive.
CATEGORIES = {
    "proprietary": "^proprietary",
    "restricted": "-NC|-ND",
    "copyleft": "GPL|^GFDL|^MPL|^EPL|-SA",
    "permissive": "",
}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add `license_sentences`, the sorted `licenses` and the most restrictive `license_category`.

    The category is `unknown` if there are legal sentences but no rule matches, and `none` if there
    are none, as in a null or empty text. Rows are classified independently, without a shuffle.
    """
    scanned = docs.withColumn("license_sentences", extract_sentence_identifiers("text"))
    scanned = scanned.withColumn("licenses", match_licenses("license_sentences"))
    cases = " ".join(
        f"WHEN exists(licenses, found -> found RLIKE '{pattern}') THEN '{category}'"
        for category, pattern in CATEGORIES.items()
    )
    category = (
        f"CASE {cases} WHEN size(license_sentences) > 0 THEN 'unknown' ELSE 'none' END"
    )
    return scanned.withColumn("license_category", expr(category))


def extract_sentence_identifiers(text: Column | str) -> Column:
    """Return the identifiers of a text's legal sentences, in order."""
    normalised_sql = reduce(
        lambda acc, rule: f"regexp_replace({acc}, {string_literal(rule[0])}, '{rule[1]}')",
        _NORMALISATION,
        "lower(written)",
    )
    sentence_ids_sql = let(
        "sentence", f"trim({normalised_sql})", _identifiers_sql("sentence")
    )

    def build_sql(text_sql: str) -> str:
        sentences = f"split({text_sql}, {string_literal(_SENTENCE_END)})"
        legal_sentences = f"filter({sentences}, written -> written RLIKE {string_literal(_LEGAL_SENTENCE)})"
        identifiers = (
            f"flatten(transform({legal_sentences}, written -> {sentence_ids_sql}))"
        )
        return f"IF({text_sql} RLIKE {string_literal(_LEGAL_TEXT)}, {identifiers}, array())"

    return apply_sql_template(text, build_sql)


def match_licenses(identifiers: Column | str) -> Column:
    """Return the matching licences. A match is rewritten to `=licence` so later rules skip it."""
    sequence = array_join(identifiers, " ")
    for name, pattern in RULES:
        sequence = regexp_replace(sequence, rf"(?<!\S){pattern}(?!\S)", f"={name}")
    return sort_array(array_distinct(regexp_extract_all(sequence, lit(r"=(\S+)"))))


def _identifiers_sql(sentence: str) -> str:
    """Build SQL mapping a sentence to one known identifier, or to a grant per licence it names."""

    def rlike_sql(pattern: str) -> str:
        return f"{sentence} RLIKE {string_literal(pattern)}"

    def grant_sql(name: str, pattern: str) -> str:
        pattern = rf"\b(?:{pattern})\b"
        version = (
            _version_sql(sentence, name, pattern) if name in VERSIONED_NAMES else "''"
        )
        return f"IF({rlike_sql(pattern)}, 'grant:{name}' || {version}, NULL)"

    name_patterns = VERSIONED_NAMES | UNVERSIONED_NAMES
    grants = f"filter(array({', '.join(map(grant_sql, name_patterns, name_patterns.values()))}), g -> g IS NOT NULL)"
    grants_or_unknown = let(
        "grants", grants, "IF(size(grants) > 0, grants, array('unknown'))"
    )
    known_cases = {
        name: f"WHEN {rlike_sql(regex)} THEN array('{name}')"
        for name, regex in SENTENCE_PATTERNS.items()
    }
    reservation_case = known_cases.pop("reservation")
    cases = " ".join(
        [
            *known_cases.values(),
            f"WHEN {rlike_sql(_GRANT)} THEN {grants_or_unknown}",
            reservation_case,
        ]
    )
    return f"CASE {cases} ELSE array('unknown') END"


def _version_sql(sentence: str, name: str, pattern: str) -> str:
    """Build SQL for the SPDX version suffix from the first number after the name; empty if none."""
    version_regex = string_literal(pattern + r"[^0-9]{0,80}? ([0-9](?:\.[0-9])?)\b")
    gnu_qualifier = (
        f"IF({sentence} RLIKE 'or later|any later version', '-or-later', '-only')"
    )
    qualifier = gnu_qualifier if name in ("GPL", "LGPL", "AGPL", "GFDL") else "''"
    spdx_suffix = f"IF(number = '', '', '-' || rpad(number, 3, '.0') || {qualifier})"
    return let("number", f"regexp_extract({sentence}, {version_regex}, 1)", spdx_suffix)
