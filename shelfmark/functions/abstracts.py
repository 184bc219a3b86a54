"""Rebuild and audit abstracts stored as inverted indexes: `{"word": [0-based positions], ...}`."""

from pyspark.sql import Column, SparkSession

from shelfmark.functions.json_text import PARSED, is_json_sql, members_sql, parsed_sql
from shelfmark.functions.templates import apply_sql_template, let

# An index with a position above this limit is treated as corrupt.
MAX_POSITION = 100_000


def rebuild_abstract(index: Column | str) -> Column:
    """Join the words of an inverted index in position order, separated by single spaces.

    A missing position is treated as an empty word. If several words share a position, the one that
    sorts last is used. Returns '' if no word has a position, and null unless the index is a
    non-empty object whose values are lists of integers from 0 to `MAX_POSITION`.
    """
    return apply_sql_template(index, _abstract_sql)


def register_sql_function(spark: SparkSession) -> None:
    """Register `rebuild_abstract(index)` as a temporary SQL function in the session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION rebuild_abstract(inverted_index STRING) "
        f"RETURNS STRING RETURN {let('operand', 'inverted_index', _abstract_sql('operand'))}"
    )


def audit_index(index: Column | str) -> Column:
    """Validate an inverted index and return a (verdict, max_position, gaps, clashes) struct.

    `verdict` is absent, invalid_json, wrong_shape, too_long or ok. `gaps` counts positions with no
    word and `clashes` counts positions with several; both are null unless the verdict is ok.
    """
    return apply_sql_template(index, _audit_sql)


def _index_entries_sql(index: str) -> str:
    """Parse one (key, value) entry per distinct word; value is null unless it is an integer list."""
    fallback_sql = f"""transform({members_sql(index)}, word ->
        struct(word.key AS key, {parsed_sql("word.json", "array<bigint>")} AS value))"""
    has_unique_keys = f"size(array_distinct(map_keys({PARSED}))) = size({PARSED})"
    entries = f"IF({has_unique_keys}, map_entries({PARSED}), NULL)"
    fast_path_sql = parsed_sql(index, "map<string, array<bigint>>", then=entries)
    return f"coalesce({fast_path_sql}, {fallback_sql})"


def _sorted_words_sql(entries: str) -> str:
    """Flatten to (position, word), sorted ascending with nulls first; null if any list is null."""
    return f"""sort_array(flatten(transform({entries}, entry ->
        transform(entry.value, place -> struct(place AS position, entry.key AS word)))))"""


def _abstract_sql(index: str) -> str:
    padded_words = """zip_with(placed, slice(placed, 2, size(placed)), (this, next) -> CASE
        WHEN next IS NULL THEN this.word
        WHEN next.position > this.position
            THEN this.word || space(int(next.position - this.position))
        END)"""
    abstract_text = f"""CASE
        WHEN size(placed) = 0 THEN ''
        WHEN placed[0].position >= 0 AND element_at(placed, -1).position <= {MAX_POSITION} THEN
            IF(placed.position = sequence(0L, size(placed) - 1L),
               array_join(placed.word, ' '),
               space(int(placed[0].position)) || array_join({padded_words}, ''))
        END"""
    return let(
        "entries",
        _index_entries_sql(index),
        f"IF(size(entries) > 0, {let('placed', _sorted_words_sql('entries'), abstract_text)}, NULL)",
    )


def _audit_sql(index: str) -> str:
    verdict = rf"""CASE
        WHEN {index} IS NULL OR size(entries) = 0 THEN 'absent'
        WHEN entries IS NULL AND NOT {is_json_sql(index)} THEN 'invalid_json'
        WHEN entries IS NULL AND {index} RLIKE r'\A\s*null' THEN 'absent'
        WHEN size(positions) = 0 THEN 'ok'
        WHEN coalesce(positions[0], -1) < 0 THEN 'wrong_shape'
        WHEN array_max(positions) > {MAX_POSITION} THEN 'too_long'
        ELSE 'ok' END"""
    duplicate_positions = (
        "filter(positions, (position, i) -> position = get(positions, i + 1))"
    )
    audit_struct = f"""named_struct(
        'verdict', verdict,
        'max_position', IF(verdict IN ('ok', 'too_long'), array_max(positions), NULL),
        'gaps', IF(verdict = 'ok',
                   coalesce(array_max(positions) + 1, 0) - size(array_distinct(positions)), NULL),
        'clashes', IF(verdict = 'ok', bigint(size(array_distinct({duplicate_positions}))), NULL))"""
    deduplicated_entries = """transform(entries, entry ->
        struct(entry.key AS key, array_distinct(entry.value) AS value))"""
    positions = f"{_sorted_words_sql(deduplicated_entries)}.position"
    return let(
        "entries",
        _index_entries_sql(index),
        let("positions", positions, let("verdict", verdict, audit_struct)),
    )
