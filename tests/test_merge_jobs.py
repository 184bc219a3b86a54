"""Tests for merging a download into existing tables."""

from collections import Counter

import pytest

from shelfmark.contracts import Contract
from shelfmark.jobs.merge import (
    merge_download,
    stage_download,
    refresh_derived,
    upsert_records,
)
from shelfmark.operators.derived import work_referenced_works
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.files import FileSystemClient
from shelfmark.sources.keyed import KeyedTable
from shelfmark.sources.tables import read_table
from tests.support import crashing_at, collect_sorted_rows, write_gzip_lines

SCHEMA = (
    "id string, updated_date string, publication_year bigint, referenced_works string"
)
EXISTING_ROWS = [
    ("kept", "2", 1, '["a"]'),
    ("newer", "2", 1, '["a"]'),
    ("same", "2", 1, '["a","b"]'),
]
INCOMING_ROWS = [
    ("new", "1", 2, "[]"),
    ("newer", "1", 2, '["z"]'),
    ("same", "2", None, None),
]


@pytest.fixture
def sides(spark):
    return spark.createDataFrame(EXISTING_ROWS, SCHEMA), spark.createDataFrame(
        INCOMING_ROWS, SCHEMA
    )


def test_upsert_is_idempotent(sides, tmp_path):
    existing_df, incoming_df = sides
    table = KeyedTable.open_or_create(existing_df, str(tmp_path), "id")
    actions_df = upsert_records(table, incoming_df)
    assert collect_sorted_rows(actions_df) == [
        ("new", "inserted"),
        ("newer", "stale"),
        ("same", "updated"),
    ]
    merged = collect_sorted_rows(table.read())
    assert merged == [
        EXISTING_ROWS[0],
        INCOMING_ROWS[0],
        EXISTING_ROWS[1],
        INCOMING_ROWS[2],
    ]
    upsert_records(table, incoming_df)
    assert collect_sorted_rows(table.read()) == merged


def test_refresh_derived_is_idempotent(sides, tmp_path):
    existing_df, incoming_df = sides
    table = KeyedTable.open_or_create(
        work_referenced_works(existing_df), str(tmp_path), "work_id"
    )
    for _ in range(2):
        refresh_derived(table, work_referenced_works, existing_df, incoming_df)
        assert collect_sorted_rows(table.read()) == [
            ("kept", 1, "a"),
            ("new", 2, None),
            ("newer", 1, "a"),
        ]


def test_staging_quarantines_invalid_lines(spark, awkward, tmp_path):
    catalogue = Catalogue(spark, awkward.data_dir)
    stage_download(
        catalogue.lines("works"), catalogue.contract("works"), str(tmp_path), ["id"]
    )
    expected = Counter(line.verdict for line in awkward.lines("works") if line.is_bad)
    expected["missing_id"] = sum(
        line.typed["id"] is None for line in awkward.good("works")
    )
    assert (
        dict(spark.read.parquet(str(tmp_path)).groupBy("reason").count().collect())
        == expected
    )


def test_merge_recovers_from_crash_at_any_step(spark, sides, tmp_path):
    raw, base, target, rejects = (
        f"{tmp_path}/{name}" for name in ("raw", "base", "to", "rejects")
    )
    sides[0].select("id", "updated_date").write.parquet(base)
    write_gzip_lines(
        f"{raw}/updated_date=3/0.gz", {"id": "same"}, {"id": "new"}, {"id": None}
    )
    job_args = (
        spark,
        raw,
        target,
        Contract.of("works", id="str", updated_date="str"),
        base,
        rejects,
    )
    for moves_before_crash in (0, 1, 1, 2, 1):
        with crashing_at(FileSystemClient, "move", moves_before_crash):
            merge_download(*job_args)
    for expected_counts in ({"inserted": 1, "updated": 1}, {"updated": 2}):
        assert merge_download(*job_args) == expected_counts
        merged = dict(read_table(spark, target).collect())
        assert merged == {"kept": "2", "newer": "2", "same": "3", "new": "3"}
        assert [row[:4] for row in collect_sorted_rows(read_table(spark, rejects))] == [
            ("3", "0.gz", 3, "missing_id")
        ]
