"""Profile the schema of raw records and compare it with their contracts.

`lines` has columns (entity, folder_date, file_name, line_no, line). Any line that is a single JSON
object counts as a record, whether or not it matches a contract; other lines are ignored.
`declared_fields` has columns (entity, field_no, field_name, field_type). Names are always
case-sensitive.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    replace,
    row_number,
    struct,
    when,
)

from shelfmark.contracts import Contract
from shelfmark.functions.coercion import coercion_status_sql
from shelfmark.functions.json_text import json_type_sql, members
from shelfmark.functions.type_labels import example_text, infer_field_type, type_label
from shelfmark.operators.records import LINE_ORDER
from shelfmark.sources.frames import create_local_df, create_lookup_df
from shelfmark.sources.scratch import materialize

# The sections of a generated contract, in order.
SECTIONS = ("scalar", "nested_object", "array", "special")
# This field's keys are arbitrary words, so it is stored as JSON regardless of the sample.
INVERTED_INDEX_FIELD = "abstract_inverted_index"

_FIELD_KEYS = ["entity", "field_name"]


def explode_fields(lines: DataFrame, mark_records: bool = False) -> DataFrame:
    """Explode `line` into one (`field_name`, `json`) row per top-level field of each record.

    With `mark_records`, also emit a marker row per record with both columns null, so that a single
    aggregation can count records as well as fields.
    """
    entries = members("line")
    if mark_records:
        entries = concat(entries, expr("array(NULL)"))
    return lines.select("*", inline(entries).alias("field_name", "json")).drop("line")


def detect_fields(lines: DataFrame) -> DataFrame:
    """Return the frequency, null count, types and first non-null value per entity and field.

    Types are formatted like `str(90), null(10)`: most frequent first, ties by first occurrence.
    """
    position = struct(*LINE_ORDER)
    type_counts = (
        explode_fields(lines)
        .select(
            *_FIELD_KEYS,
            position.alias("place"),
            "json",
            type_label("json").alias("label"),
        )
        .withColumn("example", example_text("json"))
        .groupBy(*_FIELD_KEYS, "label")
        .agg(
            count("*").alias("records"),
            F.min(struct("place", "example")).alias("earliest"),
        )
    )
    entry_sql = "struct(-records AS rarity, earliest.place, printf('%s(%d)', label, records) AS text)"
    return type_counts.groupBy(*_FIELD_KEYS).agg(
        expr("sum(records) AS frequency"),
        expr("sum(IF(label = 'null', records, 0)) AS null_count"),
        expr(f"array_join(sort_array(collect_list({entry_sql})).text, ', ') AS types"),
        expr("min(IF(label = 'null', NULL, earliest)).example AS example"),
    )


def compare_fields(detected_fields: DataFrame, declared_fields: DataFrame) -> DataFrame:
    """Join detected and declared fields, labelling each as both, data_only or contract_only."""
    declared_types = declared_fields.select(
        *_FIELD_KEYS, col("field_type").alias("declared_type")
    )
    detail_columns = [
        name
        for name in detected_fields.columns
        if name not in (*_FIELD_KEYS, "frequency")
    ]
    return detected_fields.join(declared_types, _FIELD_KEYS, "full").selectExpr(
        *_FIELD_KEYS,
        """CASE WHEN frequency IS NULL THEN 'contract_only'
                WHEN declared_type IS NULL THEN 'data_only' ELSE 'both' END AS status""",
        "declared_type",
        "coalesce(frequency, 0) AS frequency",
        *detail_columns,
    )


def contract_coverage(lines: DataFrame, declared_fields: DataFrame) -> DataFrame:
    """Count how many observed fields are declared, for each entity with records or a contract."""
    field_counts = (
        explode_fields(lines, mark_records=True).groupBy(*_FIELD_KEYS).count()
    )
    in_data = col("field_name").isNotNull() & col("count").isNotNull()
    in_contract = col("field_type").isNotNull()
    return (
        field_counts.join(declared_fields, _FIELD_KEYS, "full")
        .groupBy("entity")
        .agg(
            expr("sum(IF(field_name IS NULL, count, 0)) AS sampled_records"),
            count_if(in_data).alias("fields_in_data"),
            count_if(in_contract).alias("fields_in_contract"),
            count_if(in_data & in_contract).alias("covered"),
            count_if(in_data & ~in_contract).alias("missing_from_contract"),
            count_if(~in_data & in_contract).alias("extra_in_contract"),
        )
        .withColumn("coverage_pct", expr("100 * covered / greatest(fields_in_data, 1)"))
    )


def infer_fields(lines: DataFrame, **measures: Column) -> DataFrame:
    """Infer each entity's contract from its records: the type, section and number of every field.

    Additional `measures` are aggregated over the records that have the field.
    """
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    observed_types = (
        _with_kind(explode_fields(lines))
        .groupBy(*_FIELD_KEYS)
        .agg(_collect_kinds(), *agg_exprs)
    )
    section_index = expr(f"""CASE WHEN field_name = '{INVERTED_INDEX_FIELD}' THEN 3
                 WHEN array_contains(kinds, 'list') THEN 2
                 WHEN array_contains(kinds, 'dict') THEN 1 ELSE 0 END""")
    entity_window = Window.partitionBy("entity").orderBy(section_index, "field_name")
    return observed_types.select(
        *_FIELD_KEYS,
        when(section_index > 0, "json")
        .otherwise(_inferred_field_type())
        .alias("field_type"),
        lit(list(SECTIONS))[section_index].alias("section"),
        row_number().over(entity_window).cast("long").alias("field_no"),
        *measures,
    )


def count_field_types(lines: DataFrame) -> DataFrame:
    """Count records per field and type label, with the first and last folder date of each."""
    labelled = explode_fields(lines).withColumn("type_label", type_label("json"))
    return labelled.groupBy(*_FIELD_KEYS, "type_label").agg(
        count("*").alias("records"), *_folder_date_bounds()
    )


def type_conflicts(lines: DataFrame, declared_fields: DataFrame) -> DataFrame:
    """Compare each field's declared type with the type inferred from its non-null values."""
    type_counts = (
        _with_kind(explode_fields(lines)).groupBy(*_FIELD_KEYS, "kind").count()
    )
    observed_types = type_counts.groupBy(*_FIELD_KEYS).agg(
        _collect_kinds(), expr("sum(IF(kind = 'null', 0, count)) AS non_null_values")
    )
    return (
        declared_fields.join(observed_types, _FIELD_KEYS, "left")
        .select(
            *_FIELD_KEYS,
            col("field_type").alias("declared_type"),
            _inferred_field_type().alias("inferred_type"),
            coalesce("non_null_values", lit(0)).alias("non_null_values"),
        )
        .withColumn(
            "is_conflict",
            expr("non_null_values > 0 AND declared_type <> inferred_type"),
        )
    )


def field_drift(lines: DataFrame) -> DataFrame:
    """Detect fields added, removed or retyped since an entity's previous folder with records."""
    folder_keys = ["entity", "folder_date"]
    value_types = _with_kind(explode_fields(lines, mark_records=True)).select(
        *folder_keys, "field_name", "kind"
    )
    observed_types = (
        value_types.distinct().groupBy(*folder_keys, "field_name").agg(_collect_kinds())
    )
    inferred_types = materialize(
        observed_types.withColumn("kinds", infer_field_type(col("kinds"))),
        "folder_types",
    )
    previous_folder = lag("folder_date").over(
        Window.partitionBy("entity").orderBy("folder_date")
    )
    folder_pairs = (
        inferred_types.filter("field_name IS NULL")
        .select(*folder_keys, previous_folder.alias("previous_folder"))
        .filter("previous_folder IS NOT NULL")
    )
    fields = inferred_types.filter("field_name IS NOT NULL")
    new_fields = folder_pairs.join(
        fields.withColumnRenamed("kinds", "new_type"), folder_keys
    )
    old_fields = folder_pairs.join(
        fields.withColumnsRenamed(
            {"folder_date": "previous_folder", "kinds": "old_type"}
        ),
        ["entity", "previous_folder"],
    )
    join_keys = [*folder_keys, "field_name", "previous_folder"]
    change_sql = """CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed'
        WHEN old_type <> new_type AND 'null' NOT IN (old_type, new_type) THEN 'retyped' END"""
    return (
        old_fields.join(new_fields, join_keys, "full")
        .selectExpr(*join_keys, f"{change_sql} AS change_kind", "old_type", "new_type")
        .filter("change_kind IS NOT NULL")
    )


def coercion_counts(lines: DataFrame, contracts: Iterable[Contract]) -> DataFrame:
    """Count missing, null, native, coerced and uncoercible values per declared scalar field."""
    scalar_fields = [
        (c.entity, *field)
        for c in contracts
        for field in c.fields
        if field.type != "json"
    ]
    schema = {"entity": str, "field_name": str, "field_type": str}
    declared_types = create_lookup_df(lines.sparkSession, scalar_fields, **schema)
    field_values = explode_fields(lines, mark_records=True).join(
        declared_types, _FIELD_KEYS, "left"
    )
    statuses = ("null", "native", "coerced", "misfit")
    counts = materialize(
        field_values.filter("field_name IS NULL OR field_type IS NOT NULL")
        .selectExpr(*_FIELD_KEYS, f"{coercion_status_sql('json', 'field_type')} AS fit")
        .groupBy(*_FIELD_KEYS)
        .agg(
            count("*").alias("present"),
            *(
                expr(f"count_if(fit = '{status}') AS {status}_values")
                for status in statuses
            ),
        ),
        "coercion_counts",
    )
    record_counts = counts.filter("field_name IS NULL").selectExpr(
        "entity", "present AS records"
    )
    return (
        create_local_df(lines.sparkSession, scalar_fields, **schema)
        .join(counts, _FIELD_KEYS, "left")
        .join(record_counts, "entity", "left")
        .fillna(0)
        .selectExpr(
            *_FIELD_KEYS,
            "field_type",
            "records - present AS missing_values",
            *(f"{status}_values" for status in statuses),
        )
    )


def undeclared_fields(lines: DataFrame, declared_names: list[str]) -> DataFrame:
    """Summarize one entity's undeclared fields. Also supports streaming DataFrames."""
    undeclared = explode_fields(lines).filter(~col("field_name").isin(declared_names))
    return undeclared.groupBy("field_name").agg(
        count("*").alias("records"),
        expr("count_if(json <> 'null') AS non_null_values"),
        *_folder_date_bounds(),
    )


def _with_kind(field_values: DataFrame) -> DataFrame:
    return field_values.withColumn("kind", expr(json_type_sql("json")))


def _collect_kinds() -> Column:
    return collect_set("kind").alias("kinds")


def _inferred_field_type() -> Column:
    """Infer the field type from the observed `kinds`, using `str` if no value is non-null."""
    return replace(infer_field_type(col("kinds")), lit("null"), lit("str"))


def _folder_date_bounds() -> list[Column]:
    return [
        F.min("folder_date").alias("first_folder"),
        F.max("folder_date").alias("last_folder"),
    ]
