"""Reports that a partitioned load returns to its caller and stores in the table's ledger."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources.frames import dataclasses_to_df

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"


@dataclass(frozen=True)
class PartitionReport:
    """Load result for one input folder. `seconds` is the batch duration prorated by input size."""

    partition: str
    updated_date: str | None
    status: str
    files: int
    input_bytes: int
    records: int
    bytes: int
    seconds: float
    limit: int
    blank_lines: int = 0
    bad_lines: int = 0
    bad_file_name: str | None = None
    bad_line_no: int | None = None
    input_checksum: str | None = None


@dataclass(frozen=True)
class LoadReport:
    path: str
    partitions: list[PartitionReport]
    seconds: float

    def with_status(self, status: str) -> list[PartitionReport]:
        return [
            partition for partition in self.partitions if partition.status == status
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return dataclasses_to_df(spark, PartitionReport, self.partitions)

    @property
    def totals(self) -> dict[str, float]:
        """Partition counts by status, plus the volume and throughput of this run."""
        loaded = self.with_status(LOADED)
        record_count = sum(partition.records for partition in loaded)
        return {
            **{
                status: len(self.with_status(status))
                for status in (LOADED, SKIPPED, FAILED)
            },
            "records": record_count,
            "bytes": sum(partition.bytes for partition in loaded),
            "seconds": self.seconds,
            "records_per_second": record_count / self.seconds if record_count else 0.0,
        }


class BadLinesError(ValueError):
    """Raised on a bad line when no quarantine is set. Partitioned loads attach their `report`."""

    def __init__(self, message: str, report: LoadReport | None = None):
        super().__init__(message)
        self.report = report
