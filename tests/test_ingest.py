"""Tests for raw file ingestion. The records and malformed lines are synthetic test data."""

import json

import pyarrow.parquet as pq
import pytest

from shelfmark.contracts import Contract, ContractError
from shelfmark.jobs.describe import describe_tables
from shelfmark.jobs.ingest import load_partitioned, load_snapshot, load_table
from shelfmark.jobs.load_reports import BadLinesError
from shelfmark.jobs.onboard import onboard_entity
from shelfmark.sources.partitioned import PartitionedTable
from shelfmark.sources.snapshot import write_snapshot
from shelfmark.sources.tables import read_table
from tests.support import (
    crashing_at,
    get_parquet_mtimes,
    collect_sorted_rows,
    write_gzip_lines,
)

CONTRACT = Contract.of("works", id="str", updated_date="str", year="int", tags="json")
JANUARY = "2026-01-01"
FEBRUARY = "2026-02-01"
MARCH = "2026-03-01"
EXPECTED_ROWS = [
    ("a", JANUARY, 2020, '["x"]'),
    ("b", FEBRUARY, 2, None),
    ("c", FEBRUARY, None, None),
    ("c", FEBRUARY, None, None),
]


@pytest.fixture
def source(tmp_path):
    # The special characters check that paths are never interpreted as globs or escape sequences.
    source_dir = tmp_path / "raw [1] +%20" / "works"
    first_record = {
        "id": "a",
        "updated_date": "own",
        "year": 2020,
        "tags": ["x"],
        "extra": 1,
    }
    write_gzip_lines(source_dir / f"updated_date={JANUARY}/0.gz", first_record)
    write_gzip_lines(
        source_dir / f"updated_date={FEBRUARY}/0.gz", {"id": "b", "year": "2.5"}, ""
    )
    write_gzip_lines(
        source_dir / f"updated_date={FEBRUARY}/1 +.gz",
        {"id": "c"},
        {"year": "x"},
        {"id": "c"},
    )
    write_gzip_lines(source_dir / f"updated_date={MARCH}/0.gz", "", '{"cut off')
    return str(source_dir)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "tables" / "works")


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def get_partition_statuses(report):
    return [partition.status for partition in report.partitions]


def assert_quarantined(spark, quarantine):
    assert [row[:6] for row in collect_sorted_rows(read_table(spark, quarantine))] == [
        (FEBRUARY, "1 +.gz", 2, "misfit", "year", '{"year": "x"}'),
        (MARCH, "0.gz", 2, "invalid_json", None, '{"cut off'),
    ]


def test_single_table_load(spark, source, target, quarantine):
    report = load_table(spark, source, target, CONTRACT, quarantine)
    assert collect_sorted_rows(spark.read.parquet(target)) == EXPECTED_ROWS
    assert (report.rows, report.columns, report.summary["bad_lines"]) == (4, 4, 2)
    assert report.bytes > 0
    assert_quarantined(spark, quarantine)


def test_failed_strict_load_publishes_nothing_and_can_be_retried(spark, source, target):
    with pytest.raises(BadLinesError, match=r"misfit in field year.*1 \+\.gz"):
        load_table(spark, f"{source}/updated_date={FEBRUARY}", target, CONTRACT)
    assert not get_parquet_mtimes(target)
    load_table(spark, f"{source}/updated_date={JANUARY}", target, CONTRACT)
    assert collect_sorted_rows(spark.read.parquet(target)) == EXPECTED_ROWS[:1]


def test_load_does_not_overwrite_table_from_another_job(spark, source, target):
    load_table(spark, source, target, CONTRACT, limit=1)
    with pytest.raises(FileExistsError):
        load_table(spark, source, target, Contract.of("authors", id="str"), limit=1)
    with pytest.raises(FileExistsError):
        load_partitioned(spark, source, target, CONTRACT)
    with pytest.raises(FileExistsError):
        load_table(spark, source, source, CONTRACT, limit=1)


def test_load_overwrites_previous_output_only_on_success(
    spark, source, target, quarantine
):
    load_table(spark, f"{source}/updated_date={JANUARY}", target, CONTRACT, quarantine)
    with pytest.raises(BadLinesError):
        load_table(spark, source, target, CONTRACT)
    assert collect_sorted_rows(spark.read.parquet(target)) == EXPECTED_ROWS[:1]
    load_table(spark, source, target, CONTRACT, quarantine)
    assert collect_sorted_rows(spark.read.parquet(target)) == EXPECTED_ROWS
    assert_quarantined(spark, quarantine)


def test_bad_line_in_split_file_is_quarantined_with_original_location(
    spark, tmp_path, quarantine
):
    lines_df = spark.range(1, 2501).selectExpr(
        "'works' AS entity",
        f"'{MARCH}' AS folder_date",
        "'a.gz' AS file_name",
        "id AS line_no",
        "IF(id = 2400, '[', '{}') AS line",
    )
    write_snapshot(lines_df, f"{tmp_path}/raw", lines_per_file=1000)
    result = load_partitioned(
        spark, f"{tmp_path}/raw/works", f"{tmp_path}/to", CONTRACT, quarantine
    )
    (report,) = result.partitions
    assert (report.files, report.bad_file_name, report.bad_line_no) == (1, "a.gz", 2400)
    assert [row[1:3] for row in collect_sorted_rows(read_table(spark, quarantine))] == [
        ("a.gz", 2400)
    ]


@pytest.mark.parametrize("limit", [2, 5000])
def test_limited_load_writes_first_valid_records(spark, source, target, limit):
    report = load_table(spark, source, target, CONTRACT, limit=limit)
    assert collect_sorted_rows(report.read(spark)) == EXPECTED_ROWS[:limit]


@pytest.mark.parametrize("load", [load_table, load_partitioned])
def test_load_fails_without_input(spark, tmp_path, target, load):
    write_gzip_lines(tmp_path / "works/0.gz.tmp", {})
    with pytest.raises(FileNotFoundError):
        load(spark, str(tmp_path / "works"), target, CONTRACT)


@pytest.mark.parametrize("load", [load_table, load_partitioned])
def test_load_preserves_record_dates_for_unpartitioned_source(
    spark, tmp_path, target, quarantine, load
):
    write_gzip_lines(tmp_path / "works/0.gz", {"id": "a", "updated_date": "own"})
    load(spark, str(tmp_path / "works"), target, CONTRACT, quarantine)
    assert collect_sorted_rows(read_table(spark, target)) == [("a", "own", None, None)]


def test_record_date_can_override_partition_date(spark, source, target):
    report = load_table(
        spark, f"{source}/updated_date={JANUARY}", target, CONTRACT, own_dates=True
    )
    assert report.read(spark).first().updated_date == "own"


def test_partitioned_load(spark, source, target, quarantine):
    write_gzip_lines(f"{source}/loose.gz", {"id": "ignored"})
    write_gzip_lines(f"{source}/updated_date={JANUARY}/retry/0.gz", {"id": "ignored"})
    write_gzip_lines(f"{source}/updated_date=2026-04-01/manifest")
    report = load_partitioned(
        spark, source, target, CONTRACT, quarantine, batch_bytes=1
    )
    metrics = [
        (p.files, p.records, p.blank_lines, p.bad_lines) for p in report.partitions
    ]
    assert metrics == [(1, 1, 0, 0), (2, 3, 1, 1), (1, 0, 1, 1), (0, 0, 0, 0)]
    assert report.totals["records"] == 4
    assert collect_sorted_rows(read_table(spark, target)) == EXPECTED_ROWS
    assert (
        collect_sorted_rows(read_table(spark, f"{target}/updated_date=2026-01-*"))
        == EXPECTED_ROWS[:1]
    )
    assert pq.read_table(target).num_rows == 4
    assert_quarantined(spark, quarantine)


def test_strict_load_keeps_valid_partitions_and_resumes_after_repair(
    spark, source, target
):
    load_partitioned(spark, source, target, CONTRACT, limit=1)
    with pytest.raises(BadLinesError, match=r"1 \+\.gz:2") as exc_info:
        load_partitioned(spark, source, target, CONTRACT)
    assert get_partition_statuses(exc_info.value.report) == [
        "loaded",
        "failed",
        "failed",
    ]
    assert collect_sorted_rows(read_table(spark, target)) == EXPECTED_ROWS[:1]

    write_gzip_lines(
        f"{source}/updated_date={FEBRUARY}/1 +.gz", {"id": "c"}, {"id": "c"}
    )
    write_gzip_lines(f"{source}/updated_date={MARCH}/0.gz")
    resumed_report = load_partitioned(spark, source, target, CONTRACT)
    assert get_partition_statuses(resumed_report) == ["skipped", "loaded", "loaded"]
    assert collect_sorted_rows(read_table(spark, target)) == EXPECTED_ROWS


def test_restart_reloads_only_uncommitted_partitions(
    spark, source, target, quarantine, monkeypatch
):
    job_args = (spark, source, target, CONTRACT, quarantine)
    load_partitioned(*job_args, before=FEBRUARY)
    committed_mtimes = get_parquet_mtimes(target)

    original_record = PartitionedTable.record

    def fail_before_commit(table, *args, **kwargs):
        if table.root == target:
            raise InterruptedError
        original_record(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "record", fail_before_commit)
        load_partitioned(*job_args)

    assert get_partition_statuses(load_partitioned(*job_args)) == [
        "skipped",
        "loaded",
        "loaded",
    ]
    assert get_partition_statuses(load_partitioned(*job_args)) == ["skipped"] * 3
    assert committed_mtimes.items() <= get_parquet_mtimes(target).items()
    assert collect_sorted_rows(read_table(spark, target)) == EXPECTED_ROWS
    assert_quarantined(spark, quarantine)


def test_modified_partitions_are_reloaded(spark, source, target, quarantine):
    job_args = (spark, source, target, CONTRACT, quarantine)
    load_partitioned(*job_args)
    write_gzip_lines(f"{source}/updated_date={JANUARY}/late.gz", {"id": "late"})
    write_gzip_lines(f"{source}/updated_date={MARCH}/0.gz", {"id": "repaired"})
    assert get_partition_statuses(load_partitioned(*job_args)) == [
        "loaded",
        "skipped",
        "loaded",
    ]
    added_rows = [("late", JANUARY, None, None), ("repaired", MARCH, None, None)]
    assert collect_sorted_rows(read_table(spark, target)) == EXPECTED_ROWS + added_rows
    assert [row.folder_date for row in read_table(spark, quarantine).collect()] == [
        FEBRUARY
    ]


def test_verify_reloads_corrupt_partition(spark, source, target, quarantine):
    job_args = (spark, source, target, CONTRACT, quarantine)
    load_partitioned(*job_args)
    max(get_parquet_mtimes(target)).write_bytes(b"made-up damage")
    assert get_partition_statuses(load_partitioned(*job_args, verify=True)) == [
        "skipped",
        "loaded",
        "skipped",
    ]
    assert collect_sorted_rows(read_table(spark, target)) == EXPECTED_ROWS


def test_full_load_overwrites_limited_load(spark, source, target, quarantine):
    limited_report = load_partitioned(spark, source, target, CONTRACT, limit=2)
    assert [partition.records for partition in limited_report.partitions] == [1, 2, 0]
    load_partitioned(spark, source, target, CONTRACT, quarantine)
    assert (
        get_partition_statuses(
            load_partitioned(spark, source, target, CONTRACT, limit=2)
        )
        == ["skipped"] * 3
    )
    assert collect_sorted_rows(read_table(spark, target)) == EXPECTED_ROWS


def test_schema_evolution_allows_new_fields_but_rejects_type_changes(
    spark, source, target, quarantine
):
    base_contract = Contract.of("works", id="str")
    load_partitioned(spark, source, target, base_contract, before=FEBRUARY)
    with pytest.raises(ContractError):
        load_partitioned(spark, source, target, Contract.of("works", id="json"))
    load_partitioned(
        spark, source, target, base_contract.extended(year="int"), quarantine
    )
    assert collect_sorted_rows(read_table(spark, target))[:2] == [
        ("a", None, JANUARY),
        ("b", 2, FEBRUARY),
    ]


def test_snapshot_load_creates_table_for_each_entity(spark, tmp_path, target):
    write_gzip_lines(
        tmp_path / f"raw/works/updated_date={MARCH}/0.gz", {"id": "a"}, {"year": 1}
    )
    contracts = [CONTRACT, Contract.of("absent", id="str")]
    reports = load_snapshot(spark, str(tmp_path / "raw"), target, contracts)
    columns_df = describe_tables(spark, {reports[c.entity].path: c for c in contracts})
    assert collect_sorted_rows(columns_df.drop("field_no", "field_type")) == [
        ("absent", "id", "string", 0, 0),
        ("works", "id", "string", 2, 1),
        ("works", "tags", "string", 2, 0),
        ("works", "updated_date", "string", 2, 2),
        ("works", "year", "bigint", 2, 1),
    ]


def test_onboarding_treats_keys_as_case_sensitive(spark, tmp_path, target):
    records = [{"id": "a", "ID": 1, "call-id": "x"}, {"id": "b"}]
    write_gzip_lines(tmp_path / f"grants/updated_date={MARCH}/0.gz", *records)
    contract, report = onboard_entity(
        spark, str(tmp_path / "grants"), target, str(tmp_path)
    )
    assert json.loads((tmp_path / "grants.json").read_text())["left_out_keys"] == [
        "call-id"
    ]
    columns_df = describe_tables(spark, {report.path: contract})
    actual = collect_sorted_rows(
        columns_df.select("field_name", "column_type", "non_null_values")
    )
    assert actual == [("ID", "bigint", 1), ("id", "string", 2)]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    assert type(spark).getActiveSession().conf.get("spark.sql.caseSensitive") == "false"


def test_onboarding_resumes_and_logs_progress(
    spark, source, target, quarantine, tmp_path, caplog
):
    job_args = (spark, source, target, str(tmp_path / "contracts"), quarantine)
    with crashing_at(PartitionedTable, "record", 1):
        onboard_entity(*job_args)
    with caplog.at_level("INFO", "shelfmark"):
        assert get_partition_statuses(onboard_entity(*job_args)[1]) == ["loaded"] * 3
    assert "3 of 3" in caplog.text and "5 records so far" in caplog.text
    assert get_partition_statuses(onboard_entity(*job_args)[1]) == ["skipped"] * 3
    assert (
        read_table(spark, target).count(),
        read_table(spark, quarantine).count(),
    ) == (5, 1)
