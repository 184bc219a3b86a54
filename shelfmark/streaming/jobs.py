"""Streaming jobs.

Each job processes all input that has arrived since its last run, stops, and returns its target
table. Progress is stored in `checkpoint`, giving exactly-once results regardless of failures or
batch boundaries. No job uses a watermark: records can arrive months late and must not be dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, regexp_extract
from pyspark.sql.streaming import DataStreamWriter

from shelfmark.contracts import Contract
from shelfmark.functions.nested import decode
from shelfmark.jobs.scan import LineScan
from shelfmark.operators import records
from shelfmark.operators.derived import work_title_abstracts
from shelfmark.operators.profile import undeclared_fields
from shelfmark.sources.files import FileSystemClient, escape_glob
from shelfmark.sources.keyed import KeyedTable
from shelfmark.sources.partitioned import MAX_ROWS_PER_FILE

_EARLIEST_UPDATE = "1900-01-01"


def append_records(
    lines: DataFrame, contract: Contract, target: str, quarantine: str, checkpoint: str
) -> DataFrame:
    """Append valid records with provenance, partitioned by `folder_date`; quarantine bad lines."""
    columns = [*records.table_columns(contract.names), "folder_date", "file_name"]
    columns += ["line_no"] if "line_no" in lines.columns else []

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        fs = FileSystemClient(batch_df.sparkSession)
        staged_path = f"{target}/_batches/{_stream_id(batch_df)}/{batch_id}"
        # Stage the whole batch before publishing any file, so a replay just resumes publishing.
        if not fs.exists(staged_path):
            temp_path = fs.fresh_folder(f"{target}/_staging", "run").path
            scan = LineScan(batch_df, contract)
            scan.good.selectExpr(*columns).write.parquet(
                f"{temp_path}/good", partitionBy="folder_date"
            )
            if scan.has_bad_lines or not fs.exists(quarantine):
                records.get_quarantine_rows(scan.bad_lines()).write.parquet(
                    f"{temp_path}/bad"
                )
            fs.move(temp_path, staged_path)
        _publish(fs, f"{staged_path}/good", "*/*", target)
        _publish(fs, f"{staged_path}/bad", "*", quarantine)

    _run_to_completion(
        lines.writeStream.foreachBatch(append_batch), f"{checkpoint}/records"
    )
    FileSystemClient(lines.sparkSession).make_folder(target)
    return _read_appended_table(
        records.parse_lines(lines, contract).selectExpr(*columns), target
    )


def append_abstracts(works: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Append the title and abstract of each incoming base table row."""
    abstracts = work_title_abstracts(works, carry=["updated_date"])
    writer = abstracts.writeStream.format("parquet").option(
        "maxRecordsPerFile", MAX_ROWS_PER_FILE
    )
    _run_to_completion(writer.option("path", target), f"{checkpoint}/abstracts")
    return _read_appended_table(abstracts, target)


def upsert_latest_records(
    lines: DataFrame, contract: Contract, target: str, checkpoint: str
) -> DataFrame:
    """Upsert the latest record per id, with all declared fields and a `records_seen` count.

    Records are ranked by their own `updated_date`, with ties going to the last line. The target
    table holds the state: each batch adds its rows without reading or rewriting existing ones.
    """
    valid_df = records.parse_lines(lines, contract).filter(records.is_good())
    updates_df = valid_df.filter("record.id IS NOT NULL").selectExpr(
        "record.*", *records.LINE_ORDER, "1L AS records_seen"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        KeyedTable(batch_df.sparkSession, target).add(
            batch_df, _stream_id(batch_df), batch_id
        )

    ordering_columns = ["updated_date", *records.LINE_ORDER]
    table = KeyedTable.open_or_create(
        updates_df, target, "id", ordering_columns, summed=["records_seen"]
    )
    _run_to_completion(
        updates_df.writeStream.foreachBatch(merge_batch), f"{checkpoint}/latest"
    )
    return table.read()


def track_undeclared_fields(
    lines: DataFrame, contract: Contract, target: str, checkpoint: str
) -> DataFrame:
    """Track schema drift by recording top-level fields that the contract does not declare."""
    return _upsert_aggregates(
        undeclared_fields(lines, contract.names), "field_name", target, checkpoint
    )


def track_update_activity(lines: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Track weekly counts of updated records and the lag from update date to `folder_date`."""
    return _upsert_aggregates(weekly_updates(lines), "week_start", target, checkpoint)


def weekly_updates(lines: DataFrame) -> DataFrame:
    """Aggregate records by week (from Monday) of their `updated_date`, skipping invalid dates."""
    updated_date = decode("line", {"updated_date": str})["updated_date"]
    day = regexp_extract(updated_date, r"\A\d{4}-\d\d-\d\d", 0).try_cast("date")
    # Use explode to parse only once; predicate pushdown would copy a projection into the filter.
    dates_df = lines.select("folder_date", explode(array(day)).alias("day"))
    return (
        dates_df.filter(f"day >= DATE '{_EARLIEST_UPDATE}'")
        .groupBy(expr("date_sub(day, weekday(day)) AS week_start"))
        .agg(
            expr("count(*) AS records"),
            expr("count_if(folder_date > day) AS late_records"),
            expr("max(datediff(folder_date, day)) AS max_lag_days"),
        )
    )


def _upsert_aggregates(
    totals: DataFrame, key: str, target: str, checkpoint: str
) -> DataFrame:
    """Upsert a streaming aggregate. Batches hold cumulative totals, so replays are idempotent."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        KeyedTable(batch_df.sparkSession, target).upsert(batch_df)

    table = KeyedTable.open_or_create(totals, target, key)
    _run_to_completion(
        totals.writeStream.outputMode("update").foreachBatch(upsert_batch),
        f"{checkpoint}/totals",
    )
    return table.read()


def _stream_id(batch_df: DataFrame) -> str:
    """Return the streaming query id, which, like batch ids, persists as long as the checkpoint."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _publish(fs: FileSystemClient, staged_path: str, pattern: str, target: str) -> None:
    """Move files matching `pattern` from `staged_path` to `target`, preserving relative paths."""
    root = fs.qualified(staged_path)
    paths = fs.matches(f"{escape_glob(staged_path)}/{pattern}")
    fs.move_all({path: target + path.removeprefix(root) for path in paths})


def _read_appended_table(df: DataFrame, target: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(target)


def _run_to_completion(writer: DataStreamWriter, checkpoint: str) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
