"""Deduplicate versions of a work in a base table and compare them with a newer download."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_distinct, expr, lit

from shelfmark.operators.ranking import deduplicate_by_key
from shelfmark.operators.works import current_works, oa_status

# Columns tracked for changes, in addition to the status inside `open_access`.
WATCHED_COLUMNS = (
    "doi",
    "title",
    "publication_year",
    "type",
    "cited_by_count",
    "referenced_works_count",
    "is_retracted",
)


def compact(df: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the full row with the latest `updated_date`."""
    return deduplicate_by_key(df, ["id"], ["updated_date"])


def version_counts(df: DataFrame) -> DataFrame:
    """Count each id's distinct versions and the rows that `compact` would drop."""
    return df.groupBy("id").agg(
        count_distinct("updated_date").alias("version_count"),
        (count("*") - 1).alias("rows_dropped"),
    )


def merge_actions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each incoming id as `inserted`, `updated` (at least as new as stored) or `stale`."""
    stored_dates = stored.selectExpr("id", "updated_date AS stored_date")
    return (
        incoming.select("id", "updated_date")
        .join(stored_dates, "id", "left")
        .selectExpr(
            "id",
            """CASE WHEN stored_date IS NULL THEN 'inserted'
                WHEN updated_date >= stored_date THEN 'updated' ELSE 'stale' END AS action""",
        )
    )


def field_changes(works: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return tracked values that differ between current and incoming works, ignoring stale rows."""
    cast_exprs = [f"string({name})" for name in WATCHED_COLUMNS]
    tracked_values = array(*map(expr, cast_exprs), oa_status())
    old = current_works(works, old_date=col("updated_date"), old_value=tracked_values)
    new = incoming.select(
        col("id").alias("work_id"), "updated_date", tracked_values.alias("new_value")
    )
    return (
        old.join(new, "work_id")
        .filter("updated_date >= old_date")
        .withColumn("field_name", lit([*WATCHED_COLUMNS, "oa_status"]))
        .selectExpr("work_id", "inline(arrays_zip(field_name, old_value, new_value))")
        .filter("old_value IS DISTINCT FROM new_value")
    )
