"""Tests for writing WARC files and reading them in splits, using synthetic pages and corruption."""

import gzip
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from shelfmark.llm.queries import warc_round_trip
from shelfmark.llm.warc_reader import read_archives
from shelfmark.llm.warc_writer import extract_page_id, write_archives
from tests.llm.samples import as_multiset

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})


def create_pages_df(spark, pages):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, page)) for page in pages], SCHEMA
    )
    return spark.createDataFrame(table).selectExpr(
        "*", "1 AS payload", "2 AS digest", "3 AS salt"
    )


def record(block):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n" % len(
        block
    )
    return header + block + b"\r\n\r\n"


def stored_member(data):
    return gzip.compress(data, compresslevel=0)


def test_round_trip_stores_duplicates_as_revisit_records(spark, sample_data, tmp_path):
    sample_pages = pq.read_table(sample_data / "sf0.01/pages.parquet").to_pylist()
    texts = ["é" * 500] * 40 + ["x" * 999] * 2 + [None, "", "long " * 1_000_000]
    pages = [tuple(page.values()) for page in sample_pages]
    pages += [(-1 - i, None, text) for i, text in enumerate(texts)]
    pages += [(None, "", texts[0]), (-1, None, texts[0]), (None, "a\r\nb", "y" * 2000)]
    create_pages_df(spark, pages).write.parquet(f"{tmp_path}/pages.parquet")

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = html == texts[0] and page_id != -1
        type_and_ref = ("revisit", -1) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref)
        )
    assert as_multiset(warc_round_trip(spark, str(tmp_path))) == as_multiset(expected)


@pytest.mark.parametrize(
    "name, wrap", [("a b%.warc", bytes), ("a.warc.gz", stored_member)]
)
def test_records_embedded_in_payloads_are_not_parsed(spark, tmp_path, name, wrap):
    embedded = b"".join(wrap(record(b"inner %d" % i)) for i in range(30))
    # The last embedded record ends with its outer record, so its chain continues into real records.
    blocks = [
        b"",
        embedded,
        b"\xff\x00WARC/1.0\r\n" * 40,
        b"x",
        record(b"tail")[:-4],
        b"last",
    ] * 2
    (tmp_path / name).write_bytes(b"".join(wrap(record(block)) for block in blocks))
    (tmp_path / "empty.warc").touch()
    for split_bytes in (700, 1 << 20):
        records = (
            read_archives(spark, str(tmp_path), split_bytes).sort("offset").collect()
        )
        assert [row.payload for row in records] == blocks


def test_writer_rotates_files_and_escapes_newlines_in_urls(spark, tmp_path):
    urls = [
        "http://a.example/\r\nContent-Length: 1",
        None,
        "http://a.example/" + "p" * 50_000,
    ]
    pages = [
        (page_id, url, record(b"quoted").decode()) for page_id, url in enumerate(urls)
    ]
    write_archives(
        create_pages_df(spark, pages).coalesce(1), str(tmp_path), None, max_file_bytes=1
    )
    assert [path.suffix for path in tmp_path.iterdir()] == [".warc"] * 3
    records_df = read_archives(spark, str(tmp_path)).select(
        extract_page_id("record_id"), "url", "payload"
    )
    urls[:2] = "http://a.example/%0D%0AContent-Length: 1", "about:blank"
    assert as_multiset(records_df) == as_multiset(
        (page_id, url, record(b"quoted")) for page_id, url in enumerate(urls)
    )


def test_truncated_file_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(record(b"quoted") * 3)[:-30]
    )
    with pytest.raises(
        PythonException, match=f"cut.warc .* at byte {len(record(b'whole'))}"
    ):
        read_archives(spark, str(tmp_path)).collect()
    recovered_df = read_archives(spark, str(tmp_path), strict=False)
    assert [row.payload for row in recovered_df.collect()] == [b"whole"]


def test_empty_input_returns_no_records(spark, tmp_path):
    create_pages_df(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc_round_trip(spark, str(tmp_path)).collect() == []
