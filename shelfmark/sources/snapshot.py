"""Raw snapshots: gzipped JSON lines in `<entity>/updated_date=<date>/<file>.gz`."""

import posixpath
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfmark.session import clone_session
from shelfmark.sources.files import (
    FileSystemClient,
    Listing,
    StoredFile,
    is_visible,
    escape_glob,
    name_of,
)

PARTITION_COLUMN = "updated_date"
PARTITION_PREFIX = f"{PARTITION_COLUMN}="
RAW_SUFFIX = ".gz"
UNDATED = "undated"
# A row's input file path, decoded to match the paths in file system listings.
FILE_PATH_SQL = "url_decode(replace(_metadata.file_path, '+', '%2B'))"

# A file is worth repartitioning if it exceeds both this size and twice the input size per core.
_MIN_SPREAD_BYTES = 16 << 20
# By default, files with at most this many lines are never split into chunks.
_MIN_LINES = 2_000
# A chunk's name holds its line offset and the name of its source file.
_CHUNK_NAME_PATTERN = r"^after-(\d{15})-of-(.*)$"

_GZIP_TRAILER_BYTES = 8

_ONE_FILE_PER_TASK = {
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
# The bits of `monotonically_increasing_id` that hold the row index within a task.
_ROW_INDEX_MASK = 2**33 - 1


class HiddenFilesError(ValueError):
    """Raised when a download contains raw files that Spark would silently skip."""


@dataclass(frozen=True)
class FileSet:
    """A set of files and `paths` matching exactly that set. Spark lists folder paths faster."""

    files: list[StoredFile]
    paths: list[str]

    @property
    def size(self) -> int:
        return sum(file.size for file in self.files)

    @property
    def names(self) -> set[str]:
        """The distinct file names, with chunks resolved to their source file."""
        return {resolve_source_file(file.path)[0] for file in self.files}


@dataclass(frozen=True)
class Partition(FileSet):
    """A date partition folder, or an entire undated download, and the files directly in it."""

    name: str

    @property
    def date(self) -> str | None:
        return partition_date(self.name)

    def is_before(self, cutoff_date: str | None) -> bool:
        """Return True if the partition predates `cutoff_date` or either date is missing."""
        return not cutoff_date or not self.date or self.date < cutoff_date


def partition_date(name: str) -> str | None:
    return (
        name.removeprefix(PARTITION_PREFIX)
        if name.startswith(PARTITION_PREFIX)
        else None
    )


def find_raw_files(spark: SparkSession, folder: str) -> FileSet:
    """Find the input files for a single-table load.

    Searches recursively if any direct subfolder contains a raw file, and otherwise returns only
    top-level raw files. Fails if none are found.
    """
    fs = FileSystemClient(spark)
    by_depth, pending_folders = [], [folder]
    while pending_folders and (len(by_depth) < 2 or by_depth[1]):
        listings = fs.listings(pending_folders, hidden=True)
        by_depth.append(
            [file for listing in listings for file in _filter_raw_files(listing.files)]
        )
        pending_folders = [path for listing in listings for path in listing.folders]
    if not any(by_depth):
        raise FileNotFoundError(f"No {RAW_SUFFIX} files in {folder}")
    raw_files = _sort_in_line_order(file for files in by_depth for file in files)
    require_no_hidden_paths((file.path for file in raw_files), fs.qualified(folder))
    return FileSet(
        raw_files, [file.path for file in raw_files] if pending_folders else [folder]
    )


def list_dated_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of a download's date partition folders, oldest first."""
    subfolders = FileSystemClient(spark).listing(folder).folders
    return [path for path in subfolders if name_of(path).startswith(PARTITION_PREFIX)]


def open_partition(spark: SparkSession, folder: str) -> Partition:
    return _build_partition(
        folder, FileSystemClient(spark).listing(folder, hidden=True)
    )


def find_partitions(spark: SparkSession, folder: str) -> list[Partition]:
    """Return a download's date partitions, or else the folder itself. Fails without raw files."""
    folders = list_dated_folders(spark, folder) or [folder]
    partitions = list(
        map(
            _build_partition,
            folders,
            FileSystemClient(spark).listings(folders, hidden=True),
        )
    )
    if not any(partition.files for partition in partitions):
        raise FileNotFoundError(f"No {RAW_SUFFIX} files in {folder}")
    return partitions


def compute_checksum(spark: SparkSession, file_set: FileSet) -> str:
    """Hash the files' names, sizes and gzip trailers, which hold a CRC of the content.

    For a multi-member gzip file, only the last member's CRC is included.
    """
    trailers = FileSystemClient(spark).tails(file_set.files, _GZIP_TRAILER_BYTES)
    parts = (
        f"{name_of(f.path)}/{f.size}/{trailer.hex()}"
        for f, trailer in zip(file_set.files, trailers)
    )
    return sha256("/".join(parts).encode()).hexdigest()


def require_no_hidden_paths(paths: Iterable[str], below: str) -> None:
    """Fail if any path component under `below` starts with an underscore or a dot."""
    hidden = [
        p for p in paths if not all(map(is_visible, p.removeprefix(below).split("/")))
    ]
    if hidden:
        raise HiddenFilesError(
            f"Spark cannot read names that start with _ or . such as {hidden}"
        )


def resolve_source_file(path: str) -> tuple[str, int]:
    """Return a chunk's source file name and line offset, or an unsplit file's own name and 0."""
    chunk_match = re.match(_CHUNK_NAME_PATTERN, name_of(path))
    return (chunk_match[2], int(chunk_match[1])) if chunk_match else (name_of(path), 0)


def provenance_columns() -> list[str]:
    """Return SQL expressions for a row's `entity`, `folder_date`, `file_name` and `file_path`.

    The first two come from the innermost date partition folder and are null if there is none. For
    a chunk, `file_name` is the name of its source file (see `resolve_source_file`).
    """
    path = FILE_PATH_SQL
    partition_pattern = f"r'^.*/([^/]*+)/{PARTITION_PREFIX}([^/]*+)/'"
    return [
        f"nullif(regexp_extract({path}, {partition_pattern}, 1), '') AS entity",
        f"nullif(regexp_extract({path}, {partition_pattern}, 2), '') AS folder_date",
        f"regexp_replace(substring_index({path}, '/', -1), r'{_CHUNK_NAME_PATTERN}', '$2') AS file_name",
        f"{path} AS file_path",
    ]


def read_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read the lines of the raw files at or under `paths`, with provenance columns.

    Gzip is not splittable, so one task reads each file. `position` numbers lines within a task.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*{RAW_SUFFIX}"
    )
    text_df = reader.text([escape_glob(path) for path in paths])
    position = f"(monotonically_increasing_id() & {_ROW_INDEX_MASK}) + 1 AS position"
    return text_df.selectExpr(*provenance_columns(), position, "value AS line")


def read_numbered_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Like `read_lines`, but add `line_no`, the line number within the source file.

    The DataFrame uses a session that reads one file per task, so numbering needs no shuffle. Keep
    it on the left side of joins and unions, which inherit the session from that side.
    """
    name = "substring_index(file_path, '/', -1)"
    offset = f"coalesce(try_cast(regexp_extract({name}, r'{_CHUNK_NAME_PATTERN}') AS bigint), 0)"
    lines = read_lines(clone_session(spark, _ONE_FILE_PER_TASK), paths)
    return lines.selectExpr("*", f"{offset} + position AS line_no")


def read_balanced_lines(spark: SparkSession, inputs: Sequence[FileSet]) -> DataFrame:
    """Like `read_lines`, but repartition inputs that contain an oversized file to reduce skew.

    One task must decompress such a file, but the much slower parsing and writing can be parallel.
    """
    cores = spark.sparkContext.defaultParallelism
    threshold = max(
        2 * sum(file_set.size for file_set in inputs) // cores, _MIN_SPREAD_BYTES
    )
    skewed, balanced = [], []
    for file_set in inputs:
        (
            skewed
            if any(file.size > threshold for file in file_set.files)
            else balanced
        ).append(file_set)
    lines = read_lines(
        spark, (path for file_set in balanced for path in file_set.paths)
    )
    if not skewed:
        return lines
    skewed_lines = read_lines(
        spark, (path for file_set in skewed for path in file_set.paths)
    )
    return lines.union(skewed_lines.repartition(cores, "position"))


def write_snapshot(
    lines: DataFrame, root: str, dated: bool = True, lines_per_file: int | None = None
) -> None:
    """Write (entity, folder_date, file_name, line_no, line) rows as raw snapshot files.

    If `dated` is False, an entity's files share one folder and have the date as a name prefix.

    Each file is written and read by a single task, so files longer than `lines_per_file` (by
    default, the line count per core) continue in chunks named `after-<line offset>-of-<file_name>`.
    Files that Spark would treat as hidden also get chunk names. Readers restore the original file
    names and line numbers.
    """
    spark = lines.sparkSession
    fs = FileSystemClient(lines.sparkSession)
    fs.require_vacant(root)
    max_lines = lines_per_file or max(
        lines.count() // spark.sparkContext.defaultParallelism, _MIN_LINES
    )
    folder = f"'{PARTITION_PREFIX}' || folder_date || '/'" if dated else "''"
    name = "file_name" if dated else "folder_date || '_' || file_name"
    chunk_prefix = (
        f"printf('after-%015d-of-', (line_no - 1) DIV {max_lines} * {max_lines})"
    )
    is_chunk = (
        f"line_no > {max_lines} OR file_name RLIKE r'^[_.]|{_CHUNK_NAME_PATTERN}'"
    )
    target = expr(
        f"entity || '/' || {folder} || IF({is_chunk}, {chunk_prefix}, '') || {name}"
    )
    staging = fs.fresh_folder(root, "_staging")
    (
        lines.select(target.alias("target"), "line_no", "line")
        .repartition("target")
        .sortWithinPartitions("target", "line_no")
        .drop("line_no")
        .write.partitionBy("target")
        .option("maxRecordsPerFile", 0)
        .text(staging.path, compression="gzip")
    )
    parts = fs.matches(f"{escape_glob(staging.path)}/*/*")
    names = (unquote(part.split("/")[-2].removeprefix("target=")) for part in parts)
    fs.move_all({part: f"{root}/{name}" for part, name in zip(parts, names)})
    staging.discard()


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Export rows as gzipped JSON lines that the loaders can read as an undated download."""
    FileSystemClient(df.sparkSession).require_vacant(folder)
    df.write.json(folder, mode="append", compression="gzip")


def _filter_raw_files(files: Iterable[StoredFile]) -> list[StoredFile]:
    return [file for file in files if file.path.endswith(RAW_SUFFIX)]


def _sort_in_line_order(files: Iterable[StoredFile]) -> list[StoredFile]:
    return sorted(
        files,
        key=lambda file: (posixpath.dirname(file.path), resolve_source_file(file.path)),
    )


def _build_partition(folder: str, listing: Listing) -> Partition:
    name = name_of(folder)
    raw_files = _sort_in_line_order(_filter_raw_files(listing.files))
    paths = [file.path for file in raw_files]
    require_no_hidden_paths(
        paths, below=posixpath.dirname(paths[0]) if paths else folder
    )
    dated = name.startswith(PARTITION_PREFIX)
    return Partition(
        raw_files, paths if listing.folders else [folder], name if dated else UNDATED
    )
