"""Write web pages as WARC 1.1 files, deduplicating payloads with revisit records."""

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    length,
    lit,
    regexp_extract,
    sha1,
    when,
)

from shelfmark.llm.warc_bytes import BLANK_LINE, GZIP_WBITS, resolve_filesystem
from shelfmark.operators.skew import salt_column
from shelfmark.session import with_tuned_session
from shelfmark.sources.files import FileSystemClient
from shelfmark.sources.frames import broadcast_if_small
from shelfmark.sources.scratch import Checkpoint, materialize

MIN_REVISIT_BYTES = 1000
MAX_FILE_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    target: str,
    gzip_level: int | None = 1,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (page_id, url, html) row to the new directory `target`.

    The payload is the UTF-8 encoded html, or empty if null. For duplicate payloads of at least
    `min_revisit_bytes`, the largest page_id gets the response record and other ids, including null,
    get revisit records. Duplicate rows produce identical records. A null url becomes about:blank,
    and line breaks in a url are escaped. Each record is gzipped unless `gzip_level` is None.

    Each task attempt stages its own files, and only those from successful attempts are committed.
    """
    fs_client = FileSystemClient(pages.sparkSession)
    fs_client.require_vacant(target)
    staging = fs_client.fresh_folder(fs_client.qualified(target), "_staging")
    fs_client.make_folder(staging.path)
    captures = _mark_revisits(with_tuned_session(pages), min_revisit_bytes)
    records = captures.select(
        _build_record(captured_at or datetime.now(timezone.utc)).alias("bytes")
    )
    write_partition = partial(_write_files, staging.path, gzip_level, max_file_bytes)
    staged_files = materialize(
        records.mapInArrow(write_partition, "name string"), "archive-names"
    )
    fs_client.move_all(
        {
            f"{staging.path}/{name}": f"{target}/{name}"
            for (name,) in staged_files.collect()
        }
    )
    staging.discard()


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by `write_archives`, or null for other ids."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `payload`, its `digest` and, for revisits, the `original` page id.

    Only duplicate digests are joined, and the join key is salted by page_id to avoid skew.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": sha1("payload"), "salt": salt_column(pages, "page_id")}
    )
    salted_digests = materialize(
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest", "salt")
        .agg(F.max("page_id").alias("largest"), count("*").alias("copies")),
        "digests",
    )
    duplicate_digests = salted_digests.selectExpr(
        "digest",
        "salt",
        "max(largest) OVER (PARTITION BY digest) AS largest",
        "sum(copies) OVER (PARTITION BY digest) AS copies",
    ).filter("copies > 1")
    checkpoint = Checkpoint(
        duplicate_digests.drop("copies"), "shared-digests", count=count("*")
    )
    originals = broadcast_if_small(checkpoint.rows, checkpoint.measured["count"])
    return captures.join(originals, ["digest", "salt"], "left").withColumn(
        "original", expr("IF(page_id <=> largest, NULL, largest)")
    )


def _build_record(captured_at: datetime) -> Column:
    """Serialize a record to bytes. Revisits keep the HTTP header, including the payload length."""
    is_revisit = col("original").isNotNull()

    def build_record_id(id_column: str) -> Column:
        page_id = coalesce(col(id_column).cast("string"), lit(""))
        return format_string("<urn:page:%s:%s>", page_id, "digest")

    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    url = expr(r"replace(replace(nullif(url, ''), '\r', '%0D'), '\n', '%0A')")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    return concat(_build_header("WARC/1.1", fields), http_header, body, lit(BLANK_LINE))


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header and its terminating blank line to bytes, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    text = concat_ws("\r\n", lit(first_line), *lines)
    return concat(text.cast("binary"), lit(BLANK_LINE))


def _write_files(
    folder: str,
    gzip_level: int | None,
    max_file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch["bytes"])
    if gzip_level is not None:
        records = (_gzipped(record, gzip_level) for record in records)
    for first_record in records:
        name = f"{uuid4().hex}.warc{'' if gzip_level is None else '.gz'}"
        filesystem, path = resolve_filesystem(f"{folder}/{name}")
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as file:
            for record in chain([first_record], records):
                file.write(record)
                if file.tell() >= max_file_bytes:
                    break
        yield pa.record_batch({"name": [name]})


def _gzipped(record: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()
