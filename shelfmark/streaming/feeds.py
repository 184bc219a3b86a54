"""File-based sources for Structured Streaming."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfmark.session import get_tuned_session
from shelfmark.sources.catalogue import LINE_SCHEMA
from shelfmark.sources.files import FileSystemClient, escape_glob
from shelfmark.sources.snapshot import (
    RAW_SUFFIX,
    provenance_columns,
    require_no_hidden_paths,
)


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    fs = FileSystemClient(spark)
    reader = _stream_reader(spark, files_per_batch).schema(schema)
    if not fs.exists(path):
        raise FileNotFoundError(path)
    if fs.is_folder(path):
        return reader.parquet(escape_glob(path))
    # A streaming source cannot be a single file path, so use a glob that matches only this file.
    folder, name = posixpath.split(escape_glob(path))
    return reader.parquet(posixpath.join(folder, f"{{{name}}}"))


def read_lines_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from a Parquet table of (folder_date, file_name, line_no, line)."""
    return read_table_stream(spark, path, LINE_SCHEMA, files_per_batch)


def follow_download(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from date-partitioned gzip files, with provenance but no line numbers."""
    fs = FileSystemClient(spark)
    pending_folders = [folder]
    while pending_folders:
        listings = fs.listings(pending_folders, hidden=True)
        paths = (file.path for listing in listings for file in listing.files)
        require_no_hidden_paths(
            (p for p in paths if p.endswith(RAW_SUFFIX)), fs.qualified(folder)
        )
        pending_folders = [path for listing in listings for path in listing.folders]
    text_df = _stream_reader(spark, files_per_batch).text(
        escape_glob(folder), recursiveFileLookup=True, pathGlobFilter=f"*{RAW_SUFFIX}"
    )
    return text_df.selectExpr(*provenance_columns(), "value").selectExpr(
        "date(folder_date) AS folder_date", "file_name", "file_path", "value AS line"
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = get_tuned_session(spark).readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
