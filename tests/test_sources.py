"""Tests for file discovery, sampling, scratch directories and keyed tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfmark.operators.records import is_object
from shelfmark.sources.files import FileSystemClient
from shelfmark.sources.keyed import KeyedTable
from shelfmark.sources.sampling import Quota, read_first_records
from shelfmark.sources.scratch import get_scratch_root
from shelfmark.sources.snapshot import (
    HiddenFilesError,
    find_partitions,
    find_raw_files,
    read_balanced_lines,
    read_numbered_lines,
    write_snapshot,
)
from shelfmark.sources.tables import read_table, write_table
from shelfmark.streaming.feeds import follow_download
from tests.support import (
    crashing_at,
    get_parquet_mtimes,
    get_physical_plan,
    read_gzip_lines,
    collect_sorted_rows,
    write_gzip_lines,
)


@pytest.mark.parametrize(
    ("present", "read"),
    [
        (["b.gz", "a.gz", "c.GZ", "manifest"], ["a.gz", "b.gz"]),
        (["a.gz", "x/y/deep.gz"], ["a.gz"]),
        (["a.gz", "x/b.gz", "y/z/deep.gz"], ["a.gz", "x/b.gz", "y/z/deep.gz"]),
    ],
)
def test_discovers_raw_files_by_directory_layout(spark, tmp_path, present, read):
    for name in present:
        write_gzip_lines(tmp_path / name, {})
    discovered = find_raw_files(spark, str(tmp_path))
    expected = [f"file:{tmp_path}/{name}" for name in read]
    assert [file.path for file in discovered.files] == expected
    assert (
        sorted(
            row.file_path for row in read_balanced_lines(spark, [discovered]).collect()
        )
        == expected
    )


def test_find_raw_files_raises_when_all_files_are_deeply_nested(spark, tmp_path):
    write_gzip_lines(tmp_path / "x/y/deep.gz", {})
    with pytest.raises(FileNotFoundError):
        find_raw_files(spark, str(tmp_path))


def test_find_partitions_returns_sorted_date_partitions(spark, tmp_path):
    for name in (
        "updated_date=2/a.gz",
        "updated_date=1/a.gz",
        "Updated_Date=3/a.gz",
        "loose.gz",
    ):
        write_gzip_lines(tmp_path / name, {})
    assert [partition.date for partition in find_partitions(spark, str(tmp_path))] == [
        "1",
        "2",
    ]


def test_oversized_file_is_repartitioned_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfmark.sources.snapshot._MIN_SPREAD_BYTES", 0)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    write_gzip_lines(tmp_path / "updated_date=1/0.gz", *range(5000))
    write_gzip_lines(tmp_path / "updated_date=2/0.gz", *range(50))
    lines_df = read_balanced_lines(spark, find_partitions(spark, str(tmp_path)))
    rows_per_task = [
        row[1] for row in lines_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 5050
    assert max(rows_per_task) < 1000


@pytest.mark.parametrize("name", ["_b.gz", ".b.gz", "_more/b.gz"])
def test_hidden_raw_files_raise_error_with_file_name(spark, tmp_path, name):
    raw_dir = tmp_path / "_hidden above does not matter"
    write_gzip_lines(raw_dir / "a.gz", {})
    write_gzip_lines(raw_dir / name, {})
    for discover in (
        find_raw_files,
        follow_download,
        *[find_partitions] * ("/" not in name),
    ):
        with pytest.raises(HiddenFilesError, match=name):
            discover(spark, str(raw_dir))


def test_snapshot_round_trip_preserves_file_names_and_line_numbers(spark, tmp_path):
    texts = ["", ' "é" ', *map(str, range(3000))]
    names = ["a b.gz", "_b.gz", ".c.gz", "after-000000000000007-of-d.gz"]
    rows = [
        ("a-b", "2026-01-06", name, *line)
        for name in names
        for line in enumerate(texts, 1)
    ]
    lines_df = spark.createDataFrame(
        rows, ["entity", "folder_date", "file_name", "line_no", "line"]
    )
    write_snapshot(lines_df.repartition(5), str(tmp_path), lines_per_file=1500)
    (partition,) = find_partitions(spark, f"{tmp_path}/a-b")
    assert (len(partition.files), partition.names) == (12, set(names))
    chunks = (
        read_gzip_lines(file.path.removeprefix("file:")) for file in partition.files
    )
    assert [line for chunk in chunks for line in chunk] == texts * 4
    reloaded_df = read_numbered_lines(spark, partition.paths)
    assert collect_sorted_rows(
        reloaded_df.select(lines_df.columns)
    ) == collect_sorted_rows(lines_df)


@pytest.fixture
def tiny_first_read(monkeypatch):
    monkeypatch.setattr("shelfmark.sources.sampling._RECORD_BYTES", 1)


def objects(lines):
    return lines.filter(is_object())


def test_sampling_stops_opening_files_once_quota_is_met(
    spark, tmp_path, tiny_first_read
):
    write_gzip_lines(tmp_path / "00.gz", "no record", {"n": 0})
    for i in range(1, 30):
        write_gzip_lines(tmp_path / f"{i:02}.gz", {"n": i})
    # Intentionally corrupt: sampling must stop before reaching this file.
    (tmp_path / "99.gz").write_bytes(b"not gzip")
    quota = Quota(find_raw_files(spark, str(tmp_path)).files, 3)
    sample_df = read_first_records(spark, [quota], objects)
    assert sorted(row.line for row in sample_df.collect()) == [
        '{"n": 0}',
        '{"n": 1}',
        '{"n": 2}',
    ]


def test_sampling_stops_early_in_a_large_file(spark, tmp_path):
    file = tmp_path / "0.gz"
    write_gzip_lines(file, *["no record"] * 20, *({"n": i} for i in range(300_000)))
    # Truncate the file so that a full read would fail.
    file.write_bytes(file.read_bytes()[:-1000])
    quota = Quota(find_raw_files(spark, str(tmp_path)).files, 2)
    sample_df = read_first_records(spark, [quota], objects)
    assert sorted(row.line for row in sample_df.collect()) == ['{"n": 0}', '{"n": 1}']


def test_sampling_many_partitions_avoids_shuffle(spark, tmp_path):
    for day in range(12):
        write_gzip_lines(
            tmp_path / f"updated_date={day}/0.gz", *[{}, "no record"] * 1500
        )
    quotas = [
        Quota(partition.files, 1200)
        for partition in find_partitions(spark, str(tmp_path))
    ]
    sample_df = read_first_records(spark, quotas, objects)
    assert get_physical_plan(sample_df).count("FileScan text") <= 2
    assert not re.search(r"\bExchange|Sort|GlobalLimit", get_physical_plan(sample_df))
    assert {
        row["count"] for row in sample_df.groupBy("folder_date").count().collect()
    } == {1200}


def test_tables_support_max_rows_per_file_and_glob_reads(spark, tmp_path):
    report = write_table(
        spark.range(10).coalesce(1), str(tmp_path), max_rows_per_file=4
    )
    assert (report.rows, len(get_parquet_mtimes(tmp_path))) == (10, 3)
    assert read_table(spark, f"{tmp_path}/*.parquet").count() == 10
    assert read_table(spark, str(min(get_parquet_mtimes(tmp_path)))).count() == 4
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{tmp_path}/*.orc")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_scratch_root(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_root_is_created_and_reused_in_local_mode():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert get_scratch_root(session) == get_scratch_root(session) == checkpoint_dirs[1]


def create_versioned_df(spark, start, end, version):
    return spark.range(start, end, numPartitions=1).selectExpr("id", f"{version} AS v")


def test_small_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    table = KeyedTable.open_or_create(
        create_versioned_df(spark, 0, 100_000, 0), str(tmp_path), "id"
    )
    base_files = set(tmp_path.rglob("*.parquet"))
    table.upsert(create_versioned_df(spark, 7, 27, "explode(array(1, 2))"))
    added_files = set(tmp_path.rglob("*.parquet")) ^ base_files
    assert (
        sum(file.stat().st_size for file in added_files)
        < min(base_files).stat().st_size / 100
    )
    assert not table.unused_segments()
    result_df = read_table(spark, str(tmp_path)).filter("id IN (6, 7)")
    assert collect_sorted_rows(result_df) == [(6, 0), (7, 1), (7, 2)]
    table.replace(spark.range(1, 100_000), table.read().limit(0))
    assert collect_sorted_rows(table.read()) == [(0, 0)]


@pytest.mark.parametrize("size", [10, 100_000])
def test_delta_compaction_preserves_rows_for_new_and_existing_readers(
    spark, tmp_path, monkeypatch, size
):
    monkeypatch.setattr("shelfmark.sources.keyed._MAX_DELTAS", 2)
    table = KeyedTable.open_or_create(
        create_versioned_df(spark, 0, size, 0), str(tmp_path), "id"
    )
    initial_df = table.read().filter("id < 5")
    table.replace(spark.range(4), create_versioned_df(spark, 1, 4, 1))
    for version in (2, 3):
        table.upsert(create_versioned_df(spark, version, 4, version))
    assert table.unused_segments()
    assert collect_sorted_rows(table.read().filter("id < 5")) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 0),
    ]
    assert collect_sorted_rows(initial_df) == [(key, 0) for key in range(5)]


@pytest.mark.parametrize("moves_before_crash", [0, 1])
def test_interrupted_upsert_is_not_committed(spark, tmp_path, moves_before_crash):
    table = KeyedTable.open_or_create(
        create_versioned_df(spark, 0, 20, 0), str(tmp_path), "id"
    )
    table.upsert(create_versioned_df(spark, 0, 20, 1))
    with crashing_at(FileSystemClient, "move", moves_before_crash):
        table.upsert(create_versioned_df(spark, 0, 20, 2))
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path)).groupBy("v").count()
    ) == [(1, 20)]
    KeyedTable(spark, str(tmp_path)).upsert(create_versioned_df(spark, 0, 20, 2))
    assert collect_sorted_rows(table.read().groupBy("v").count()) == [(2, 20)]
