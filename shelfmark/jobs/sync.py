"""Sync the loaded tables with a new release, in which records have moved to newer partitions."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfmark.contracts import Contract
from shelfmark.jobs.ingest import load_snapshot
from shelfmark.jobs.load_reports import SKIPPED, LoadReport
from shelfmark.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

ADDED = "added"
KEPT = "kept"
RELOADED = "reloaded"
REMOVED = "removed"


@dataclass(frozen=True)
class SyncReport:
    """The sync action for one partition, with row counts before and after (0 when absent)."""

    entity: str
    updated_date: str | None
    action: str
    records_before: int
    records_after: int


def sync_snapshot(
    spark: SparkSession,
    release: str,
    target: str,
    contracts: Sequence[Contract],
    quarantine: str | None = None,
) -> list[SyncReport]:
    """Incrementally update each `<target>/<entity>` to match a full load of `<release>/<entity>`.

    A folder whose file names, sizes and gzip checksums match the ledger is neither decompressed
    nor rewritten. Partitions missing from the release are moved out of the table only after
    everything is loaded, so a record that changed partition is never missing. An interrupted sync
    can be rerun with the same arguments.
    """
    tables = {
        c.entity: PartitionedTable(spark, f"{target}/{c.entity}") for c in contracts
    }
    previous_ledgers = {entity: table.finished() for entity, table in tables.items()}
    load_reports = load_snapshot(
        spark, release, target, contracts, quarantine, checksums=True
    )
    reports = []
    for entity, load_report in load_reports.items():
        release_partitions = {report.partition for report in load_report.partitions}
        if quarantine:
            PartitionedTable(spark, f"{quarantine}/{entity}").keep_only(
                release_partitions
            )
        tables[entity].keep_only(release_partitions)
        reports += _changes(entity, previous_ledgers[entity], load_report)
    changed_count = sum(report.action != KEPT for report in reports)
    log.info(
        "Synced %s: %d of %d partitions changed", target, changed_count, len(reports)
    )
    return reports


def _changes(
    entity: str, ledger: dict[str, dict], load_report: LoadReport
) -> Iterator[SyncReport]:
    unmatched = dict(ledger)
    for new in load_report.partitions:
        if old := unmatched.pop(new.partition, None):
            action = KEPT if new.status == SKIPPED else RELOADED
            yield SyncReport(
                entity, new.updated_date, action, old["records"], new.records
            )
        else:
            yield SyncReport(entity, new.updated_date, ADDED, 0, new.records)
    for old in unmatched.values():
        yield SyncReport(entity, old["updated_date"], REMOVED, old["records"], 0)
