"""Load raw snapshots into typed Parquet tables according to a field contract."""

import logging
import re
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, raise_error, when
from pyspark.sql.types import StructType

from shelfmark.concurrency import run_concurrently
from shelfmark.contracts import Contract, Field, build_schema_ddl
from shelfmark.jobs.load_reports import (
    FAILED,
    LOADED,
    SKIPPED,
    BadLinesError,
    LoadReport,
    PartitionReport,
)
from shelfmark.jobs.scan import LineScan, summarise_bad_lines
from shelfmark.operators.records import (
    is_bad,
    is_good,
    parse_lines,
    get_quarantine_rows,
    table_columns,
)
from shelfmark.session import get_session_for_columns, get_tuned_session
from shelfmark.sources.files import FileSystemClient
from shelfmark.sources.partitioned import (
    PartitionedTable,
    batches,
    count_rows_by_partition,
)
from shelfmark.sources.sampling import Quota, read_first_records
from shelfmark.sources.snapshot import (
    PARTITION_COLUMN,
    UNDATED,
    Partition,
    compute_checksum,
    find_partitions,
    find_raw_files,
    read_balanced_lines,
)
from shelfmark.sources.tables import WriteReport, require_owned_or_empty, write_table

log = logging.getLogger(__name__)


def load_table(
    spark: SparkSession,
    source: str,
    target: str,
    contract: Contract,
    quarantine: str | None = None,
    limit: int = 0,
    own_dates: bool = False,
) -> WriteReport:
    """Load all raw files of a download into one unpartitioned table.

    Bad lines are written to the `quarantine` table. Without one, the job fails on the first bad
    line and nothing is published. A positive `limit` runs a trial load, which writes that many
    valid records and ignores everything else. With `own_dates`, records keep their own
    `updated_date` even in dated folders. A full load overwrites a previous full load of the same
    entity, and a trial load overwrites a previous trial load.
    """
    spark = get_session_for_columns(get_tuned_session(spark), contract.names)
    download = find_raw_files(spark, source)
    columns = ["record.*"] if own_dates else table_columns(contract.names)
    owner = f"{'trial' if limit else 'base'} table of {contract.entity}"

    def write_records(valid_df: DataFrame) -> WriteReport:
        return write_table(valid_df.selectExpr(*columns), target, owner=owner)

    if limit:
        report = write_records(
            _sample_valid_records(spark, [Quota(download.files, limit)], contract)
        )
    elif quarantine:
        quarantine_owner = f"quarantine of {contract.entity}"
        require_owned_or_empty(FileSystemClient(spark), quarantine, quarantine_owner)
        scan = LineScan(read_balanced_lines(spark, [download]), contract)
        report = write_records(scan.good)
        quarantine_report = write_table(
            get_quarantine_rows(scan.bad_lines()), quarantine, owner=quarantine_owner
        )
        report = replace(report, measured={"bad_lines": quarantine_report.rows})
    else:
        report = _write_fail_fast(
            parse_lines(read_balanced_lines(spark, [download]), contract), write_records
        )
    log.info("Loaded %s: %s", contract.entity, report)
    return report


def load_partitioned(
    spark: SparkSession,
    source: str,
    target: str,
    contract: Contract,
    quarantine: str | None = None,
    limit: int = 0,
    before: str | None = None,
    verify: bool = False,
    batch_bytes: int | None = None,
    checksums: bool = False,
) -> LoadReport:
    """Load a download into a table with one partition per dated folder, resuming any previous run.

    Completed partitions are skipped unless their input file count or size has changed or, with
    `verify`, their readable row count differs from the ledger. `before` excludes folders on or
    after that date from this run. The contract may have gained fields since a previous run.
    `checksums` also detects changes that preserve file size, at the cost of one small read per file.

    Bad lines are written to the `quarantine` table. Without one, a folder with a bad line is not
    published, and `BadLinesError` is raised after all folders have been attempted. A positive
    `limit` runs a trial load of that many valid records per folder, which a full load overwrites.
    """
    start_time = time.monotonic()
    table = PartitionedTable(
        get_session_for_columns(get_tuned_session(spark), contract.names), target
    )
    if previous_fields := table.latest_note("fields"):
        contract.check_succeeds(Contract.of(contract.entity, **previous_fields))
    partitions = [p for p in find_partitions(spark, source) if p.is_before(before)]

    input_checksums = (
        {p.name: compute_checksum(spark, p) for p in partitions} if checksums else {}
    )
    loader = _PartitionedLoad(table, contract, quarantine, limit, input_checksums)
    reports = loader.finished(partitions)
    if verify and reports:
        reports = loader.intact(reports)
    for batch in batches(
        spark, [p for p in partitions if p.name not in reports], batch_bytes
    ):
        log.info("Loading %d folders from %s on", len(batch), batch[0].name)
        for report in loader.run(batch):
            reports[report.partition] = report
            log.info("%d of %d: %s", len(reports), len(partitions), report)
        running_totals = LoadReport(
            target, list(reports.values()), time.monotonic() - start_time
        ).totals
        log.info(
            "%(records)d records so far, at %(records_per_second).0f per second",
            running_totals,
        )

    load_report = LoadReport(
        target, [reports[p.name] for p in partitions], time.monotonic() - start_time
    )
    log.info("Loaded %s: %s", contract.entity, load_report.totals)
    if failed := load_report.with_status(FAILED):
        locations = ", ".join(
            f"{p.partition}/{p.bad_file_name}:{p.bad_line_no}" for p in failed
        )
        raise BadLinesError(f"Bad lines in {source}: {locations}", load_report)
    return load_report


def load_snapshot(
    spark: SparkSession,
    source: str,
    target: str,
    contracts: Iterable[Contract],
    quarantine: str | None = None,
    **options: object,
) -> dict[str, LoadReport]:
    """Load `<source>/<entity>` into the partitioned table `<target>/<entity>` for each contract.

    An entity missing from the snapshot gets an empty table if it has none yet. `options` are
    passed to `load_partitioned`.
    """
    fs = FileSystemClient(spark)
    if not fs.exists(source):
        raise FileNotFoundError(source)

    def load_entity(contract: Contract) -> tuple[str, LoadReport]:
        entity = contract.entity
        source_path = f"{source}/{entity}"
        table_path = f"{target}/{entity}"
        if fs.exists(source_path):
            quarantine_path = quarantine and f"{quarantine}/{entity}"
            return entity, load_partitioned(
                spark, source_path, table_path, contract, quarantine_path, **options
            )
        if not fs.exists(table_path):
            _PartitionedLoad(PartitionedTable(spark, table_path), contract).record(
                [], dated=True
            )
        return entity, LoadReport(table_path, [], 0.0)

    return dict(run_concurrently(spark, load_entity, contracts))


def _sample_valid_records(
    spark: SparkSession, quotas: Sequence[Quota], contract: Contract
) -> DataFrame:
    return read_first_records(
        spark,
        quotas,
        lambda lines_df: parse_lines(lines_df, contract).filter(is_good()),
    )


def _write_fail_fast(
    parsed_df: DataFrame, write_fn: Callable[[DataFrame], WriteReport]
) -> WriteReport:
    error_reason = concat_ws(" in field ", "verdict", "misfit_field")
    raise_expr = raise_error(
        format_string("Bad line (%s) in <%s>", error_reason, "file_path")
    )
    valid_df = parsed_df.filter(when(is_bad(), raise_expr).otherwise(is_good()))
    try:
        return write_fn(valid_df)
    except (PySparkException, Py4JJavaError) as error:
        if error_match := re.search(r"Bad line \(.*?\) in <.*?>", str(error)):
            raise BadLinesError(error_match.group()) from error
        raise


@dataclass(frozen=True)
class _PartitionedLoad:
    table: PartitionedTable
    contract: Contract
    quarantine: str | None = None
    limit: int = 0
    checksums: dict[str, str] = field(default_factory=dict)

    def finished(self, partitions: Iterable[Partition]) -> dict[str, PartitionReport]:
        """Return ledger reports for partitions whose input is unchanged and output still exists."""
        published = self.table.published()
        input_stats = {p.name: (len(p.names), p.size) for p in partitions}
        reports = (PartitionReport(**entry) for entry in self.table.finished().values())
        return {
            report.partition: replace(report, status=SKIPPED)
            for report in reports
            if input_stats.get(report.partition) == (report.files, report.input_bytes)
            and self.checksums.get(report.partition) in (None, report.input_checksum)
            and report.limit in (0, self.limit)
            and (report.partition in published or not report.records)
        }

    def intact(self, reports: dict[str, PartitionReport]) -> dict[str, PartitionReport]:
        """Filter `reports` to the partitions whose readable row count matches the ledger."""
        row_counts = count_rows_by_partition(
            self.table.read(ignoreCorruptFiles=True), dated=UNDATED not in reports
        )
        return {
            name: r
            for name, r in reports.items()
            if row_counts.get(r.updated_date, 0) == r.records
        }

    def run(self, batch: Sequence[Partition]) -> list[PartitionReport]:
        """Stage a batch of partitions in one Spark job, then publish those that pass validation."""
        start_time = time.monotonic()
        spark = self.table.spark
        dated = batch[0].date is not None
        partition_col = PARTITION_COLUMN if dated else None
        blank_counts = {}
        bad_line_summaries = {}
        if self.limit:
            quotas = [Quota(partition.files, self.limit) for partition in batch]
            sample_df = _sample_valid_records(spark, quotas, self.contract)
            staged = self.table.stage(self._rows(sample_df, dated), partition_col)
        else:
            scan = LineScan(
                read_balanced_lines(spark, batch),
                self.contract,
                [p.date for p in batch],
            )
            staged = self.table.stage(self._rows(scan.good, dated), partition_col)
            blank_counts = scan.blank_lines
            bad_line_summaries = self._set_aside(scan, batch, partition_col)

        row_counts = count_rows_by_partition(staged.rows, dated)
        seconds_per_byte = (time.monotonic() - start_time) / max(
            sum(p.size for p in batch), 1
        )
        reports = []
        for partition in batch:
            bad_line_summary = bad_line_summaries.get(partition.date, {})
            can_publish = self.quarantine or not bad_line_summary.get("bad_lines")
            reports.append(
                PartitionReport(
                    partition=partition.name,
                    updated_date=partition.date,
                    status=LOADED if can_publish else FAILED,
                    files=len(partition.names),
                    input_bytes=partition.size,
                    records=row_counts.get(partition.date, 0) if can_publish else 0,
                    bytes=staged.size(partition.name) if can_publish else 0,
                    seconds=partition.size * seconds_per_byte,
                    limit=self.limit,
                    blank_lines=blank_counts.get(partition.date, 0),
                    input_checksum=self.checksums.get(partition.name),
                    **bad_line_summary,
                )
            )
        loaded = [report for report in reports if report.status == LOADED]
        self.table.withdraw(
            report.partition for report in reports if report.status == FAILED
        )
        staged.publish([report.partition for report in loaded])
        self.record(loaded, dated)
        return reports

    def record(self, reports: Iterable[PartitionReport], dated: bool) -> None:
        declared_fields = dict(self.contract.fields)
        columns = (
            declared_fields | {PARTITION_COLUMN: "str"} if dated else declared_fields
        )
        schema = StructType.fromDDL(
            build_schema_ddl(Field(*column) for column in columns.items())
        )
        entries = {report.partition: asdict(report) for report in reports}
        self.table.record(entries, schema, fields=declared_fields)

    def _rows(self, valid_df: DataFrame, dated: bool) -> DataFrame:
        columns = table_columns(self.contract.names)
        if dated and PARTITION_COLUMN not in self.contract.names:
            columns.append(f"folder_date AS {PARTITION_COLUMN}")
        return valid_df.selectExpr(*columns)

    def _set_aside(
        self, scan: LineScan, batch: Sequence[Partition], partition_col: str | None
    ) -> dict:
        """Quarantine the batch's bad lines, if configured, and return a summary of them by date."""
        if not self.quarantine:
            return summarise_bad_lines(scan.bad_lines()) if scan.has_bad_lines else {}
        quarantine_table = PartitionedTable(self.table.spark, self.quarantine)
        names = [p.name for p in batch]
        if not scan.has_bad_lines:
            quarantine_table.withdraw(names)
            return {}
        quarantine_df = get_quarantine_rows(scan.bad_lines()).withColumn(
            PARTITION_COLUMN, col("folder_date")
        )
        staged = quarantine_table.stage(quarantine_df, partition_col)
        summaries_by_date = summarise_bad_lines(staged.rows)
        staged.publish(names)
        quarantine_table.record({}, quarantine_df.schema)
        return summaries_by_date
