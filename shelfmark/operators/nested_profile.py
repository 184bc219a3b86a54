"""Profile the paths in JSON columns to help design new derived tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shelfmark.functions.json_text import (
    is_json_sql,
    json_type_sql,
    object_members_sql,
    split_container_sql,
    mask_values_sql,
)
from shelfmark.functions.templates import let, string_literal

_EMPTY_VALUES_SQL = "CAST(array() AS array<struct<path: string, json: string>>)"
_TASKS_PER_CORE = 2


def profile_nested_paths(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences and rows per JSON path (such as `authorships[].author.id`) and type.

    Malformed JSON is reported as kind `invalid` at the column's root path. Traversal has no depth
    limit and is slow, so values that differ only in their strings and numbers are traversed once.
    """
    invalid_sql = "array(named_struct('path', path, 'kind', 'invalid', 'times', 1L))"
    paths_sql = f"IF({is_json_sql('shape')}, {_merge_entries_sql(_walk_sql(), 'kind')}, {invalid_sql})"
    # Shapes compress so well that size-based partitioning would leave most cores idle.
    num_partitions = _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return (
        _shape_counts(df, columns)
        .repartition(num_partitions)
        .selectExpr("row_count", f"inline({paths_sql})")
        .groupBy("path", "kind")
        .agg(
            F.sum(col("times") * col("row_count")).alias("occurrences"),
            F.sum("row_count").alias("row_count"),
        )
    )


def _shape_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and JSON `shape`, with the column name as `path`."""
    structs = (
        f"named_struct('path', {string_literal(name)}, 'json', `{name}`)"
        for name in columns
    )
    return (
        df.selectExpr(f"inline({_EMPTY_VALUES_SQL} || array({', '.join(structs)}))")
        .filter("json IS NOT NULL")
        .groupBy("path", expr(mask_values_sql("json")).alias("shape"))
        .agg(count("*").alias("row_count"))
    )


def _walk_sql() -> str:
    """Build SQL that traverses `shape` breadth-first, collecting paths, types and counts (`times`).

    Identical containers at a path, common in long arrays, are expanded only once. The bracket count
    bounds the depth, but Spark copies the accumulated results even in no-op iterations. Iterations
    therefore run in batches that double in size, and no batch starts after the last level.
    """
    items_sql = """transform(parts, item ->
        struct(node.path || '[]' AS path, item AS json, node.times))"""
    members_sql = f"""transform({object_members_sql("parts")}, member ->
        struct(node.path || '.' || member.key AS path, member.json, node.times))"""
    children_sql = let(
        "parts",
        split_container_sql("node.json"),
        f"IF(startswith(node.json, '['), {items_sql}, {members_sql})",
    )
    containers_sql = _merge_entries_sql(
        "filter(walk.level, node -> left(node.json, 1) IN ('[', '{'))", "json"
    )
    entry_sql = f"struct(node.path, {json_type_sql('node.json')} AS kind, node.times)"
    step_sql = f"""(walk, step) -> IF(size(walk.level) = 0, walk, named_struct(
        'level', flatten(transform({containers_sql}, node -> {children_sql})),
        'finds', walk.finds || transform(walk.level, node -> {entry_sql})))"""
    bracket_count_sql = (
        "octet_length(shape) - octet_length(replace(replace(shape, '['), '{'))"
    )
    return rf"""aggregate(
        sequence(1, int(ceil(log2({bracket_count_sql} + 2)))),
        named_struct(
            'level', array(struct(path, btrim(shape, ' \t\r\n') AS json, 1L AS times)),
            'finds', CAST(array() AS array<struct<path: string, kind: string, times: bigint>>)),
        (so_far, stretch) -> IF(size(so_far.level) = 0, so_far,
            aggregate(sequence(1, shiftleft(1, stretch)), so_far, {step_sql})),
        whole -> whole.finds)"""


def _merge_entries_sql(entries_sql: str, field: str) -> str:
    """Build SQL that merges array entries with the same `path` and `field`, summing `times`."""
    is_duplicate_sql = f"i > 0 AND own.path <=> sorted[i - 1].path AND own.{field} = sorted[i - 1].{field}"
    run_starts_sql = (
        f"array_compact(transform(sorted, (own, i) -> IF({is_duplicate_sql}, NULL, i)))"
    )
    run_indices_sql = "sequence(start, coalesce(get(starts, i + 1), size(sorted)) - 1)"
    total_sql = f"aggregate({run_indices_sql}, 0L, (total, place) -> total + sorted[place].times)"
    merged_sql = f"""transform(starts, (start, i) ->
        struct(sorted[start].path, sorted[start].{field}, {total_sql} AS times))"""
    return let(
        "sorted",
        f"sort_array({entries_sql})",
        let("starts", run_starts_sql, merged_sql),
    )
