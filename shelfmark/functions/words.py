"""Tokenisation and phrase matching for titles and abstracts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, transform

from shelfmark.functions.templates import apply_sql_template, string_literal

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def words(text: Column | str) -> Column:
    """Split text into lower-case tokens of Unicode letters and decimal digits."""
    return transform(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0), lambda w: lower(w)
    )


def count_phrase_matches(text: Column | str, phrase: Sequence[str]) -> Column:
    """Count occurrences of `phrase` as consecutive tokens in `text`. Returns 0 for null text."""

    def build_sql(tokens: str) -> str:
        is_match = " AND ".join(
            f"get({tokens}, i + {offset}) = lower({string_literal(word)})"
            for offset, word in enumerate(phrase)
        )
        return f"coalesce(array_size(filter({tokens}, (word, i) -> {is_match})), 0L)"

    return apply_sql_template(words(text), build_sql)
