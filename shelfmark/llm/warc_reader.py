"""Read WARC files in parallel, verifying record boundaries by following the offset chain.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so
each task only reports candidate offsets and their successor offsets. Valid records are those
reachable from offset 0. Pointer jumping finds them, first within each split and then by joins
across a file's splits, in a number of iterations logarithmic in the split count. Only offsets are
shuffled.

Tasks read byte ranges through Arrow, so the filesystem must also be accessible to Arrow.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullif, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmark.llm.text import CHUNK_BYTES
from shelfmark.llm.warc_bytes import (
    BLANK_LINE,
    FileSplit,
    find_chain_exits,
    resolve_filesystem,
    reachable_mask,
)
from shelfmark.session import get_tuned_session
from shelfmark.sources.scratch import Checkpoint, materialize

SPLIT_BYTES = 4 << 20
_TASK_BYTES = 128 << 20

_HTTP_BLOCK = re.compile(rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE)
_CANDIDATE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        **dict.fromkeys(["offsets", "successors", "exits"], pa.list_(pa.int64())),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "header": pa.string(),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)


def read_archives(
    spark: SparkSession,
    source: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read records from the .warc and .warc.gz files at a path, directory or glob pattern.

    Columns: file, offset, header, http_header (null unless the block is an HTTP message), payload,
    record_type, record_id and url. Empty files and directories yield no records. A truncated or
    corrupt file fails with its name and offset; if `strict` is False, its remainder is skipped.
    """
    reader = get_tuned_session(spark).read.format("binaryFile")
    listing = reader.load(source, pathGlobFilter="*.{warc,warc.gz}").select(
        "path", "length"
    )
    files = Checkpoint(
        listing, "archives", total=F.sum("length"), longest=F.max("length")
    )
    total_bytes = files.measured["total"] or 0
    max_file_bytes = files.measured["longest"] or 1
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
    )

    splits = (
        files.rows.where("length > 0")
        .withColumn("start", expr(f"explode(sequence(0L, length - 1, {split_bytes}L))"))
        .selectExpr(
            "path AS file", "start", f"least(start + {split_bytes}, length) AS end"
        )
    )
    scanned_splits = splits.repartition(n_partitions).mapInArrow(
        _find_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    candidates = materialize(scanned_splits, "candidates")
    entry_offsets = _find_entry_offsets(
        candidates,
        split_bytes,
        jumps=((max_file_bytes - 1) // split_bytes).bit_length(),
    )
    reachable_splits = (
        candidates.drop("exits")
        .join(entry_offsets, ["file", "start"])
        .repartition(n_partitions)
    )
    return reachable_splits.mapInArrow(
        partial(_extract_records, strict), from_arrow_schema(_RECORD_SCHEMA)
    ).withColumns(
        {
            "record_type": header_field("header", "WARC-Type"),
            "record_id": header_field("header", "WARC-Record-ID"),
            "url": header_field("header", "WARC-Target-URI"),
        }
    )


def header_field(header: Column | str, name: str) -> Column:
    """Extract the first value of a WARC or HTTP header field, or null if missing or empty."""
    return nullif(regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit(""))


def _find_entry_offsets(
    candidates: DataFrame, split_bytes: int, jumps: int
) -> DataFrame:
    """Return the first verified record offset, as `entry`, for each split that has one."""
    reachable = candidates.where("start = 0").selectExpr("file", "start AS offset")
    edges = candidates.selectExpr(
        "file", "inline(arrays_zip(offsets, exits)) AS (offset, target)"
    )
    # A chain can only enter a split at another split's exit offset, which prunes most candidates.
    entry_candidates = (
        edges.select("file", "target")
        .distinct()
        .union(reachable)
        .toDF("file", "offset")
    )
    edges = edges.join(entry_candidates, ["file", "offset"], "left_semi")
    for _ in range(jumps):
        edges = materialize(edges, "links")
        next_offsets = reachable.join(edges, ["file", "offset"]).select(
            "file", "target"
        )
        reachable = materialize(reachable.union(next_offsets), "reached")
        next_edges = edges.toDF("file", "target", "beyond")
        edges = edges.join(next_edges, ["file", "target"]).selectExpr(
            "file", "offset", "beyond AS target"
        )
    split_start = expr(f"offset - offset % {split_bytes} AS start")
    return reachable.groupBy("file", split_start).agg(F.min("offset").alias("entry"))


def _open_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, FileSplit]]:
    for batch in batches:
        for row in (
            batch.slice(index, 1).to_pylist()[0] for index in range(len(batch))
        ):
            filesystem, path = resolve_filesystem(row["file"])
            with filesystem.open_input_file(path) as file:
                yield row, FileSplit(file, row["start"], row["end"])


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, split in _open_splits(batches):
        offsets, successors = split.candidates()
        exits = find_chain_exits(offsets, successors)
        output_row = row | {
            "offsets": offsets,
            "successors": successors,
            "exits": exits,
        }
        yield pa.RecordBatch.from_pylist([output_row], _CANDIDATE_SCHEMA)


def _extract_records(
    strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for row, split in _open_splits(batches):
        for record in _iter_verified_records(row, split, strict):
            records.append(record)
            buffered_bytes += len(record["header"]) + len(record["payload"])
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _iter_verified_records(row: dict, split: FileSplit, strict: bool) -> Iterator[dict]:
    offsets, successors = (
        np.array(row[name], np.int64) for name in ("offsets", "successors")
    )
    reachable = reachable_mask(offsets, successors, row["entry"])
    chain_end = successors[reachable].max(initial=row["entry"])
    if strict and chain_end < row["end"]:
        raise ValueError(f"{row['file']} has no whole record at byte {chain_end}")
    for offset, successor in zip(
        offsets[reachable].tolist(), successors[reachable].tolist()
    ):
        for header, block in split.records(offset, successor):
            record = {"header": header.decode(errors="replace"), "payload": block}
            if _HTTP_BLOCK.search(header):
                http_header, _, record["payload"] = block.partition(BLANK_LINE)
                record["http_header"] = http_header.decode(errors="replace")
            yield {"file": row["file"], "offset": offset, **record}
