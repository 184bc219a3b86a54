"""Resumable build of the title and abstract table, the slowest derived table to build."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from shelfmark.operators.derived import work_title_abstracts
from shelfmark.sources.files import FileSystemClient, StoredFile, escape_glob, name_of
from shelfmark.sources.frames import create_lookup_df
from shelfmark.sources.partitioned import PartitionedTable, batches
from shelfmark.sources.snapshot import (
    FILE_PATH_SQL,
    PARTITION_COLUMN,
    Partition,
    list_dated_folders,
)
from shelfmark.sources.tables import read_table

log = logging.getLogger(__name__)

BUILT = "built"
SKIPPED = "skipped"
REDONE = "redone"
FILE_COLUMN = "input_file"

_EMPTY_METRICS = {"row_count": 0, "with_abstract": 0, "checksum": 0}


@dataclass(frozen=True)
class AbstractsReport:
    """Build result for one input. `partition` is its date or its file label."""

    partition: str
    action: str
    row_count: int
    with_abstract: int
    abstract_pct: float


def build_abstracts(
    spark: SparkSession,
    source: str,
    target: str,
    before: str | None = None,
    batch_bytes: int | None = None,
) -> list[AbstractsReport]:
    """Build one partition of abstracts per input of the base table `source`.

    The inputs are the table's date partitions. If it has none, they are the files matched by
    `source` (a file, folder or glob pattern), and the output is partitioned by `input_file`.

    Existing output is read back and validated against the counts and checksum in the ledger.
    Matching partitions are skipped. Partitions that are unreadable or modified, or whose input size
    has changed, are rebuilt. Partitions whose input no longer exists are unpublished. `before`
    excludes partitions on or after that date from this run.
    """
    partition_col, inputs = _find_inputs(spark, source)
    table = PartitionedTable(spark, target)
    ledger = table.finished()
    if ledger and table.schema().names != [
        "work_id",
        partition_col,
        "doi",
        "title",
        "abstract",
    ]:
        raise FileExistsError(f"{target} already holds another table")
    table.withdraw(ledger.keys() - {partition.name for partition in inputs})
    inputs = [partition for partition in inputs if partition.is_before(before)]
    metrics = (
        _compute_partition_metrics(table.read(ignoreCorruptFiles=True), partition_col)
        if ledger
        else {}
    )
    actions = {
        p.name: _resolve_action(ledger.get(p.name), _build_ledger_entry(p, metrics))
        for p in inputs
    }

    for batch in batches(
        spark, [p for p in inputs if actions[p.name] != SKIPPED], batch_bytes
    ):
        abstracts_df = work_title_abstracts(
            _read_inputs(spark, source, partition_col, batch), carry=[partition_col]
        )
        staged = table.stage(abstracts_df, partition_col)
        staged_metrics = _compute_partition_metrics(staged.rows, partition_col)
        entries = {
            partition.name: _build_ledger_entry(partition, staged_metrics)
            for partition in batch
        }
        staged.publish(entries.keys())
        table.record(entries, abstracts_df.schema)
        ledger |= entries

    reports = [
        _build_report(_partition_value(p), actions[p.name], ledger[p.name])
        for p in inputs
    ]
    log.info(
        "Abstracts in %s: %d of %d rows have one",
        target,
        sum(report.with_abstract for report in reports),
        sum(report.row_count for report in reports),
    )
    return reports


def _find_inputs(spark: SparkSession, source: str) -> tuple[str, list[Partition]]:
    """Return the output partition column and the input for each partition."""
    fs = FileSystemClient(spark)
    if folders := list_dated_folders(spark, source):
        listings = zip(folders, fs.listings(folders))
        return PARTITION_COLUMN, [
            Partition(listing.files, [path], name_of(path))
            for path, listing in listings
        ]
    if not (input_files := fs.files_in(source)):
        raise FileNotFoundError(f"No files in {source}")
    return FILE_COLUMN, [
        Partition([file], [file.path], _file_partition_name(file))
        for file in input_files
    ]


def _file_partition_name(file: StoredFile) -> str:
    sanitized_stem = re.sub(
        r"[^A-Za-z0-9-]", "_", name_of(file.path).partition(".")[0]
    )[:100]
    return f"{FILE_COLUMN}={sanitized_stem}-{sha1(file.path.encode()).hexdigest()[:16]}"


def _read_inputs(
    spark: SparkSession, source: str, partition_col: str, batch: Sequence[Partition]
) -> DataFrame:
    if partition_col == PARTITION_COLUMN:
        return read_table(spark, source).filter(
            col(partition_col).isin(list(map(_partition_value, batch)))
        )
    labels = [(partition.paths[0], _partition_value(partition)) for partition in batch]
    works_df = spark.read.parquet(*(escape_glob(path) for path, _ in labels))
    with_path_df = works_df.withColumn("_path", expr(FILE_PATH_SQL))
    return with_path_df.join(
        create_lookup_df(spark, labels, _path=str, **{partition_col: str}), "_path"
    )


def _partition_value(partition: Partition) -> str:
    return partition.name.partition("=")[2]


def _build_ledger_entry(partition: Partition, metrics: dict[str, dict]) -> dict:
    return {
        "input_bytes": partition.size,
        **metrics.get(_partition_value(partition), _EMPTY_METRICS),
    }


def _resolve_action(recorded_entry: dict | None, current_entry: dict) -> str:
    if recorded_entry is None:
        return BUILT
    return SKIPPED if recorded_entry == current_entry else REDONE


def _build_report(partition: str, action: str, metrics: dict) -> AbstractsReport:
    row_count = metrics["row_count"]
    abstract_count = metrics["with_abstract"]
    return AbstractsReport(
        partition,
        action,
        row_count,
        abstract_count,
        100 * abstract_count / max(row_count, 1),
    )


def _compute_partition_metrics(
    abstracts_df: DataFrame, partition_col: str
) -> dict[str, dict]:
    """Compute counts and an order-independent checksum per partition. Reads every column."""
    metrics = struct(
        count("*").alias("row_count"),
        count("abstract").alias("with_abstract"),
        F.sum(F.hash(*abstracts_df.columns)).alias("checksum"),
    )
    return {
        value: row.asDict()
        for value, row in abstracts_df.groupBy(partition_col).agg(metrics).collect()
    }
