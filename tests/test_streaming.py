"""Tests that streaming output is independent of arrival order, batching and job failures."""

import pyarrow.parquet as pq
import pytest

from shelfmark.contracts import Contract
from shelfmark.sources.files import FileSystemClient
from shelfmark.sources.keyed import KeyedTable
from shelfmark.streaming import jobs
from shelfmark.streaming.feeds import (
    follow_download,
    read_lines_stream,
    read_table_stream,
)
from tests.plain import streams
from tests.support import (
    assert_same_rows,
    crashing_at,
    collect_sorted_rows,
    write_gzip_lines,
)


@pytest.fixture
def in_instalments(awkward, tmp_path):
    """Run a job after each of two out-of-order input batches, then once with no new input."""

    def run_incrementally(table_name, job):
        table = pq.read_table(f"{awkward.data_dir}/{table_name}.parquet")
        source, target, checkpoint = (
            tmp_path / name for name in ("inbox", "target", "progress")
        )
        source.mkdir()
        for parts in ([2], [0, 1], []):
            files_before = set(target.rglob("*.parquet"))
            for part in parts:
                rows = table.take(list(range(part, len(table), 3)))
                pq.write_table(rows, source / f"{part}.parquet")
            result = job(str(source), str(target), str(checkpoint))
        assert set(target.rglob("*.parquet")) == files_before
        return result

    return run_incrementally


@pytest.fixture
def contract(awkward):
    return Contract.of("works", **awkward.contracts["works"])


@pytest.fixture
def with_a_crash(monkeypatch):
    """Inject a failure after a job's second batch writes to its table, then retry the job."""
    calls = []

    def inject_crash(write_method):
        def wrapper(table, *args):
            write_method(table, *args)
            calls.append(table)
            if len(calls) == 2:
                raise InterruptedError("made-up crash")

        return wrapper

    def with_retry(job):
        def run(*paths):
            try:
                return job(*paths)
            except Exception as error:
                assert "made-up crash" in str(error)
                return job(*paths)

        return run

    for method in ("add", "upsert"):
        monkeypatch.setattr(
            KeyedTable, method, inject_crash(getattr(KeyedTable, method))
        )
    yield with_retry
    assert len(calls) > 2


def test_records_are_appended_exactly_once(
    spark, awkward, contract, in_instalments, tmp_path
):
    quarantine = str(tmp_path / "quarantine")

    def run_job(source, target, checkpoint):
        lines_df = read_lines_stream(spark, source, files_per_batch=1)
        return jobs.append_records(lines_df, contract, target, quarantine, checkpoint)

    result_df = in_instalments("work_lines", run_job)
    lineage_cols = ["folder_date", "file_name", "line_no"]
    assert set(result_df.columns) == {*contract.names, *lineage_cols}
    assert_same_rows(
        result_df.select(lineage_cols).collect(),
        (line.place for line in awkward.good("works")),
    )
    expected_quarantined = (
        line.place for line in awkward.lines("works") if line.is_bad
    )
    assert_same_rows(
        spark.read.parquet(quarantine).select(lineage_cols).collect(),
        expected_quarantined,
    )


def test_abstracts_are_appended_exactly_once(spark, awkward, in_instalments):
    schema = spark.read.parquet(f"{awkward.data_dir}/works.parquet").schema

    def run_job(source, target, checkpoint):
        return jobs.append_abstracts(
            read_table_stream(spark, source, schema, 1), target, checkpoint
        )

    expected = streams.stream_title_abstracts(awkward)
    assert_same_rows(in_instalments("works", run_job).collect(), expected)


def test_upsert_latest_records_is_idempotent_on_replay(
    spark, awkward, contract, in_instalments, with_a_crash
):
    def run_job(source, target, checkpoint):
        return jobs.upsert_latest_records(
            read_lines_stream(spark, source, 1), contract, target, checkpoint
        )

    columns = "id updated_date folder_date title cited_by_count is_retracted records_seen".split()
    result_df = in_instalments("work_lines", with_a_crash(run_job)).select(columns)
    assert_same_rows(result_df.collect(), streams.stream_latest_works(awkward))


def test_track_undeclared_fields_is_idempotent_on_replay(
    spark, awkward, contract, in_instalments, with_a_crash
):
    def run_job(source, *output_dirs):
        return jobs.track_undeclared_fields(
            read_lines_stream(spark, source, 1), contract, *output_dirs
        )

    undeclared_fields_df = in_instalments("work_lines", with_a_crash(run_job))
    assert_same_rows(
        undeclared_fields_df.collect(), streams.stream_undeclared_fields(awkward)
    )


def test_weekly_counts_include_late_records(spark, awkward, in_instalments):
    def run_job(source, target, checkpoint):
        return jobs.track_update_activity(
            read_lines_stream(spark, source), target, checkpoint
        )

    weekly_counts_df = in_instalments("work_lines", run_job)
    assert_same_rows(
        weekly_counts_df.collect(), streams.stream_update_activity(awkward)
    )


def test_late_arriving_files_are_appended_to_existing_partition(spark, tmp_path):
    raw_dir = tmp_path / "works"
    contract = Contract.of("works", id="str", updated_date="str")
    output_dirs = [
        str(tmp_path / name) for name in ("target", "quarantine", "progress")
    ]
    work_id_by_file = {
        "2026-01-01/0.gz": "a",
        "2026-02-01/0.gz": "b",
        "2026-01-01/1.gz": "c",
    }
    write_gzip_lines(raw_dir / "updated_date=2026-01-01/2.gz.tmp", {"id": "unfinished"})
    for name, work_id in work_id_by_file.items():
        write_gzip_lines(raw_dir / f"updated_date={name}", {"id": work_id})
        result_df = jobs.append_records(
            follow_download(spark, str(raw_dir)), contract, *output_dirs
        )
    actual = collect_sorted_rows(result_df.select("id", "updated_date"))
    assert actual == [("a", "2026-01-01"), ("b", "2026-02-01"), ("c", "2026-01-01")]


@pytest.mark.parametrize("moves_before_crash", [0, 2])
def test_replayed_batch_is_written_exactly_once_with_line_numbers(
    spark, tmp_path, moves_before_crash
):
    output_dirs = [
        str(tmp_path / name) for name in ("target", "quarantine", "progress")
    ]
    for month in (1, 2):
        write_gzip_lines(
            tmp_path / f"raw/updated_date=2026-0{month}-01/0.gz",
            *[{"id": "a"}] * month,
            "[",
        )
    job_args = (
        follow_download(spark, f"{tmp_path}/raw"),
        Contract.of("works", id="str"),
        *output_dirs,
    )
    with crashing_at(FileSystemClient, "move", moves_before_crash):
        jobs.append_records(*job_args)
    assert jobs.append_records(*job_args).count() == 3
    quarantined_df = spark.read.parquet(output_dirs[1]).selectExpr(
        "month(folder_date)", "line_no"
    )
    assert collect_sorted_rows(quarantined_df) == [(1, 2), (2, 3)]


def test_read_lines_stream_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lines_stream(spark, str(tmp_path / "absent.parquet"))
