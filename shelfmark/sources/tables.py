"""Read and write plain Parquet tables."""

import posixpath
import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from shelfmark.session import get_session_for_columns, get_tuned_session
from shelfmark.sources.files import FileSystemClient, escape_glob
from shelfmark.sources.keyed import KeyedTable
from shelfmark.sources.partitioned import MAX_ROWS_PER_FILE, PartitionedTable
from shelfmark.sources.scratch import scratch_path
from shelfmark.sources.snapshot import PARTITION_COLUMN, PARTITION_PREFIX

# Spark's minimum split size, and the input size below which task overhead dominates.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 256 << 10

_OWNER_MARKER = "_OWNER"


@dataclass(frozen=True)
class WriteReport:
    path: str
    rows: int
    columns: int
    bytes: int
    seconds: float
    measured: dict
    schema: StructType = field(repr=False)

    @property
    def summary(self) -> dict:
        summary_fields = ("path", "rows", "columns", "bytes", "seconds")
        return {name: getattr(self, name) for name in summary_fields} | self.measured

    def read(self, spark: SparkSession) -> DataFrame:
        reader = get_session_for_columns(spark, self.schema.names).read
        return reader.schema(self.schema).parquet(escape_glob(self.path))


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a Parquet file, folder or glob, or a keyed table, with `updated_date` as a string."""
    spark, fs = get_tuned_session(spark), FileSystemClient(spark)
    if not fs.matches(source):
        raise FileNotFoundError(f"Nothing matches {source}")
    root = source.rpartition(f"/{PARTITION_PREFIX}")[0] or source
    options = {"basePath": root} if fs.is_folder(root) else {}
    if options and KeyedTable.exists(spark, root):
        return KeyedTable(spark, root).read()
    if options and PartitionedTable(spark, root).schema():
        return PartitionedTable(spark, root).read(
            only=None if source == root else source
        )
    df = spark.read.options(**options).parquet(source)
    if PARTITION_COLUMN in df.columns:
        return df.withColumn(PARTITION_COLUMN, col(PARTITION_COLUMN).cast("string"))
    return df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a stored table if it is too small to give each core an input split.

    JSON text compresses tenfold and is slow to parse, so even a few megabytes are worth a shuffle.
    Large tables are returned unchanged.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_tasks = min(
        size // _MIN_TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_tasks)
        if num_tasks > 2 * (size // _MIN_SPLIT_BYTES + 1)
        else df
    )


def require_owned_or_empty(
    fs: FileSystemClient, folder: str, owner: str | None
) -> None:
    """Fail unless the folder is empty or its ownership marker matches `owner`."""
    if not fs.exists(f"{folder}/{_OWNER_MARKER}"):
        fs.require_vacant(folder)
    elif (current_owner := fs.read_text(f"{folder}/{_OWNER_MARKER}")) != owner:
        raise FileExistsError(f"{folder} already holds the {current_owner}")


def claim_folder(fs: FileSystemClient, folder: str, owner: str) -> None:
    """Write an ownership marker to an empty folder so only the same job can write there again."""
    require_owned_or_empty(fs, folder, owner)
    if not fs.exists(f"{folder}/{_OWNER_MARKER}"):
        fs.write_text(f"{folder}/{_OWNER_MARKER}", owner)


def write_table(
    rows: DataFrame,
    target: str,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    owner: str | None = None,
    **metrics: Column,
) -> WriteReport:
    """Write a Parquet table, observing the row count and any extra `metrics` during the write.

    The target must be empty unless it holds complete or partial output from the same `owner`. In
    that case the new table is staged first and then swapped in, moving the old one to `_replaced`.
    """
    fs = FileSystemClient(rows.sparkSession)
    start_time = time.monotonic()
    require_owned_or_empty(fs, target, owner)
    folder = target
    if owner:
        if fs.exists(f"{target}/{_OWNER_MARKER}"):
            folder = fs.fresh_folder(
                posixpath.dirname(fs.qualified(target)), "_staging"
            ).path
        fs.write_text(f"{folder}/{_OWNER_MARKER}", owner)
    observation = Observation()
    aggs = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = rows.observe(observation, count("*").alias("rows"), *aggs)
    observed_df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(
        folder, mode="append"
    )
    if folder != target:
        fs.swap_in({folder: target})
    metric_values = observation.get
    return WriteReport(
        path=target,
        rows=metric_values.pop("rows"),
        columns=len(rows.columns),
        bytes=fs.size(target),
        seconds=time.monotonic() - start_time,
        measured=metric_values,
        schema=rows.schema,
    )


def write_scratch_table(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new table in the shared checkpoint folder and read it back."""
    return write_table(rows, scratch_path(rows.sparkSession, name)).read(
        rows.sparkSession
    )
