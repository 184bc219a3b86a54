"""Merge a newer download into existing tables.

Every step is idempotent: rerunning it with the same arguments, after a completed or interrupted
run, produces the same tables.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfmark.contracts import Contract
from shelfmark.operators import records
from shelfmark.operators.history import SOURCE_COLUMNS, validity_periods
from shelfmark.operators.ranking import deduplicate_by_key
from shelfmark.operators.versions import compact, merge_actions
from shelfmark.sources.keyed import KeyedTable
from shelfmark.sources.scratch import Checkpoint, materialize
from shelfmark.sources.snapshot import find_raw_files, read_numbered_lines
from shelfmark.sources.tables import WriteReport, read_table, write_table


def merge_download(
    spark: SparkSession,
    source: str,
    target: str,
    contract: Contract,
    base: str,
    rejects: str,
) -> dict[str, int]:
    """Merge the raw download `source` into the keyed table `target`, and count ids by action.

    If `target` does not exist, it is initialized with the current rows of the base table `base`.
    """
    lines_df = read_numbered_lines(spark, find_raw_files(spark, source).paths)
    table = KeyedTable.open_or_create(compact(read_table(spark, base)), target, "id")
    actions_df = upsert_records(table, stage_download(lines_df, contract, rejects))
    return dict(actions_df.groupBy("action").count().collect())


def build_history(
    works_df: DataFrame,
    lines_df: DataFrame,
    contract: Contract,
    target: str,
    rejects: str,
) -> WriteReport:
    """Combine existing works with a download's raw lines and write their validity periods."""
    incoming_df = stage_download(
        lines_df, contract, rejects, SOURCE_COLUMNS, ["id", "updated_date"]
    )
    return write_table(
        validity_periods(works_df, incoming_df), target, owner="history of works"
    )


def stage_download(
    lines_df: DataFrame,
    contract: Contract,
    rejects: str,
    fields: Sequence[str] | None = None,
    key_cols: Sequence[str] = ("id",),
) -> DataFrame:
    """Parse a download once, keep the last valid record per key, and checkpoint the result.

    The `rejects` table is overwritten with the bad lines and any records that cannot be merged
    because they have no id.
    """
    is_missing_id = records.is_good() & col("record.id").isNull()
    checkpoint = Checkpoint(
        records.parse_lines(lines_df, contract, fields)
        .withColumn(
            "verdict", when(is_missing_id, "missing_id").otherwise(col("verdict"))
        )
        .withColumn("line", when(records.is_bad(), col("line"))),
        "download",
    )
    write_table(
        records.get_quarantine_rows(checkpoint.rows),
        rejects,
        owner=f"rejects of {contract.entity}",
    )
    columns = records.table_columns(fields or contract.names)
    valid_df = checkpoint.rows.filter(records.is_good()).selectExpr(
        *columns, *records.LINE_ORDER
    )
    latest_df = deduplicate_by_key(valid_df, key_cols, records.LINE_ORDER).drop(
        *records.LINE_ORDER
    )
    return checkpoint.replaced_by(latest_df).rows


def upsert_records(table: KeyedTable, incoming_df: DataFrame) -> DataFrame:
    """Upsert records by id, skipping incoming rows that are older than the existing ones.

    Returns the `action` taken for each incoming `id`.
    """
    actions_df = materialize(merge_actions(table.read(), incoming_df), "merge_actions")
    table.upsert(incoming_df.join(_get_accepted_ids(actions_df), "id", "left_semi"))
    return actions_df


def refresh_derived(
    table: KeyedTable,
    derive_fn: Callable[[DataFrame], DataFrame],
    existing_df: DataFrame,
    incoming_df: DataFrame,
) -> None:
    """Incrementally refresh a derived table, replacing only the rows of the incoming works.

    `existing_df` holds the id and `updated_date` of the works that `table` was derived from. Stale
    incoming works are ignored. If an accepted work produces no rows, its existing rows are deleted.
    """
    accepted_df = materialize(
        _get_accepted_ids(merge_actions(existing_df, incoming_df)), "accepted"
    )
    table.replace(
        accepted_df.toDF(table.key),
        derive_fn(incoming_df.join(accepted_df, "id", "left_semi")),
    )


def _get_accepted_ids(actions_df: DataFrame) -> DataFrame:
    return actions_df.filter("action <> 'stale'").select("id")
