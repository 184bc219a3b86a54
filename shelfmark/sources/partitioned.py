"""Date-partitioned Parquet tables that support incremental, resumable writes.

    <root>/updated_date=<date>/   a published partition (`undated/` for an undated download)
    <root>/_ledger/               commit log of completed partitions, their metrics and the schema
    <root>/_staging/              output that is still being written
    <root>/_replaced/             incomplete or corrupt output that has been replaced

Spark skips folders that start with an underscore, so `<root>` reads as one table. Output from
earlier runs is never deleted: `_staging` and `_replaced` can be cleaned up between runs.
"""

import json
from collections.abc import Collection, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.session import get_session_for_columns
from shelfmark.sources.files import FileSystemClient, escape_glob
from shelfmark.sources.snapshot import PARTITION_COLUMN, UNDATED, Partition

MAX_ROWS_PER_FILE = 10_000_000

_BATCH_BYTES_PER_CORE = 2 << 30


def batches(
    spark: SparkSession, partitions: Iterable[Partition], batch_bytes: int | None = None
) -> Iterator[list[Partition]]:
    """Group partitions into batches sized to use all cores while limiting work lost on failure."""
    target_bytes = (
        batch_bytes or spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    )
    batch, size = [], 0
    for partition in partitions:
        batch.append(partition)
        size += partition.size
        if size >= target_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def count_rows_by_partition(rows: DataFrame, dated: bool) -> dict[str | None, int]:
    """Count a stored table's rows per partition date. Only Parquet footers need to be read."""
    return (
        dict(rows.groupBy(PARTITION_COLUMN).count().collect())
        if dated
        else {None: rows.count()}
    )


class PartitionedTable:
    """A single-writer table whose partitions are complete only once recorded in its ledger."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._ledger = f"{self.root}/_ledger"
        self._files = FileSystemClient(spark)

    def stage(self, rows: DataFrame, partition_by: str | None) -> "StagedPartitions":
        """Write rows to staging, partitioned by `partition_by` or as one `undated` partition.

        Fails if the table folder contains unrelated data.
        """
        if not self._files.exists(self._ledger):
            self._files.require_vacant(self.root)
            self._files.make_folder(self._ledger)
        return StagedPartitions(self.root, rows, partition_by)

    def withdraw(self, names: Iterable[str]) -> None:
        for name in self.published().intersection(names):
            self._files.set_aside(f"{self.root}/{name}")

    def keep_only(self, names: Collection[str]) -> None:
        """Unpublish partitions not in `names` and remove them from the ledger, if it exists."""
        if not self._files.exists(self._ledger):
            return
        self.withdraw(self.published().difference(names))
        if removed_names := sorted(self.finished().keys() - names):
            latest_commit = json.loads(self._files.read_text(self._page_paths()[-1]))
            self._add_page(latest_commit | {"partitions": dict.fromkeys(removed_names)})

    def record(
        self, entries: dict[str, dict], schema: StructType, **metadata: object
    ) -> None:
        """Record published partitions as complete in the ledger, along with their metrics."""
        self._add_page(
            {"schema": schema.jsonValue(), "partitions": entries, **metadata}
        )

    def finished(self) -> dict[str, dict]:
        """Return the latest ledger entry for each completed partition."""
        commits = (
            json.loads(self._files.read_text(path)) for path in self._page_paths()
        )
        entries = {
            name: entry
            for commit in commits
            for name, entry in commit["partitions"].items()
        }
        return {name: entry for name, entry in entries.items() if entry is not None}

    def latest_note(self, key: str) -> dict | None:
        paths = self._page_paths()
        return json.loads(self._files.read_text(paths[-1])).get(key) if paths else None

    def schema(self) -> StructType | None:
        """Return the latest schema. Columns added after a partition was written read as null."""
        schema_json = self.latest_note("schema")
        return StructType.fromJson(schema_json) if schema_json else None

    def published(self) -> set[str]:
        return self._files.subfolder_names(self.root)

    def read(
        self,
        schema: StructType | None = None,
        only: str | None = None,
        **options: object,
    ) -> DataFrame:
        """Read published rows with columns in schema order, optionally limited to glob `only`."""
        schema = schema or self.schema()
        if schema is None:
            raise FileNotFoundError(f"No table has been written to {self.root}")
        undated_path = f"{self.root}/{UNDATED}"
        folder = undated_path if self._files.exists(undated_path) else self.root
        reader = get_session_for_columns(self.spark, schema.names).read.options(
            basePath=folder, **options
        )
        df = reader.schema(schema).parquet(only or escape_glob(folder))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _add_page(self, commit: dict) -> None:
        commit_number = len(self._page_paths())
        self._files.write_text(
            f"{self._ledger}/{commit_number:08d}.json", json.dumps(commit)
        )

    def _page_paths(self) -> list[str]:
        return [file.path for file in self._files.listing(self._ledger).files]


class StagedPartitions:
    """Partitions written to a table's staging folder and not yet visible to its readers."""

    def __init__(self, root: str, rows: DataFrame, partition_by: str | None):
        self._root = root
        self._files = FileSystemClient(rows.sparkSession)
        self._folder = self._files.fresh_folder(f"{root}/_staging", "run")
        writer = rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        if partition_by:
            writer.partitionBy(partition_by).parquet(self._folder.path)
        else:
            writer.parquet(f"{self._folder.path}/{UNDATED}")
        self.rows = PartitionedTable(rows.sparkSession, self._folder.path).read(
            rows.schema
        )

    def size(self, name: str) -> int:
        return self._files.size(f"{self._folder.path}/{name}")

    def publish(self, names: Collection[str]) -> None:
        """Publish the named partitions, replacing existing ones, and discard other staged data."""
        fs, staging = self._files, self._folder.path
        existing_names = fs.subfolder_names(self._root).intersection(names)
        new_names = fs.subfolder_names(staging).intersection(names) - existing_names
        fs.move_all({f"{staging}/{name}": f"{self._root}/{name}" for name in new_names})
        fs.swap_in(
            {f"{staging}/{name}": f"{self._root}/{name}" for name in existing_names}
        )
        self._folder.discard()
