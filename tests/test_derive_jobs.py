"""Tests for building and rebuilding the derived tables."""

import json

import pytest

from shelfmark.contracts import Contract
from shelfmark.jobs.abstracts import build_abstracts
from shelfmark.jobs.derive import derive_table, load_and_derive
from shelfmark.jobs.ingest import load_table
from shelfmark.operators import derived
from shelfmark.operators.networks import cited_by_records
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.files import FileSystemClient
from shelfmark.sources.snapshot import write_json_lines
from shelfmark.sources.tables import read_table
from tests.support import (
    crashing_at,
    get_parquet_mtimes,
    collect_sorted_rows,
    write_gzip_lines,
)


@pytest.fixture
def base(spark, tmp_path):
    spark.range(8).selectExpr(
        "string(id) AS id",
        "'doi' AS doi",
        "'title' AS title",
        """IF(id < 6, '{"word":[0]}', NULL) AS abstract_inverted_index""",
        "'2026-01-0' || (id % 4 + 1) AS updated_date",
    ).repartition(8, "id").write.partitionBy("updated_date").parquet(
        str(tmp_path / "works")
    )
    return str(tmp_path / "works")


@pytest.mark.parametrize(
    ("keep_empty", "kept"), [(True, ["empty", "hollow"]), (False, ["hollow"])]
)
def test_keep_empty_preserves_rows_with_empty_arrays(spark, keep_empty, kept):
    topics_by_id = {
        "empty": "[]",
        "hollow": "[null]",
        "null": "null",
        "missing": None,
        "object": "{}",
    }
    works_df = spark.createDataFrame(
        list(topics_by_id.items()), "id string, topics string"
    )
    assert [
        row[0] for row in collect_sorted_rows(derived.work_topics(works_df, keep_empty))
    ] == kept


def test_native_id_key_is_configurable(spark):
    works_df = spark.createDataFrame(
        [("w", "d", '{"own":"w","mag":12}')], ["id", "doi", "ids"]
    )
    assert collect_sorted_rows(derived.work_ids(works_df, "own")) == [
        ("w", "d", "w", None, "12", None, None)
    ]


def test_abstracts_summary_reports_coverage(spark, base, tmp_path):
    pattern = f"{base}/*/*.parquet"
    target = str(tmp_path / "abstracts")
    summary = derive_table(spark, "work_title_abstracts", pattern, target).summary
    assert (summary["rows"], summary["with_abstract"], summary["abstract_pct"]) == (
        8,
        6,
        75.0,
    )


def test_abstracts_restart_rebuilds_only_corrupt_partitions(spark, base, tmp_path):
    target = tmp_path / "abstracts"
    build_abstracts(spark, base, str(target), before="2026-01-04")
    intact_mtimes = get_parquet_mtimes(target / "updated_date=2026-01-03")
    # Simulate corruption by truncating one file and emptying another.
    truncated_file, empty_file = (
        max(get_parquet_mtimes(target / f"updated_date=2026-01-0{day}"))
        for day in (1, 2)
    )
    truncated_file.write_bytes(truncated_file.read_bytes()[:-20])
    empty_file.write_bytes(b"")

    def run_job():
        return [report.action for report in build_abstracts(spark, base, str(target))]

    assert run_job() == ["redone", "redone", "skipped", "built"]
    assert run_job() == ["skipped"] * 4
    assert intact_mtimes == get_parquet_mtimes(target / "updated_date=2026-01-03")
    expected_df = derived.work_title_abstracts(
        read_table(spark, base), carry=["updated_date"]
    )
    assert collect_sorted_rows(read_table(spark, str(target))) == collect_sorted_rows(
        expected_df
    )


def test_abstracts_resume_per_file_for_glob_input(spark, base, tmp_path):
    inputs = sorted(get_parquet_mtimes(base))
    target = tmp_path / "abstracts"

    def run_job(source):
        return sorted(
            report.action for report in build_abstracts(spark, source, str(target))
        )

    assert run_job(str(inputs[0])) == ["built"]
    assert run_job(f"{base}/*/*.parquet") == ["built"] * (len(inputs) - 1) + ["skipped"]
    max(get_parquet_mtimes(target)).write_bytes(b"made-up damage")
    assert run_job(f"{base}/*") == ["redone"] + ["skipped"] * (len(inputs) - 1)
    expected_df = derived.work_title_abstracts(read_table(spark, base))
    assert collect_sorted_rows(
        read_table(spark, str(target)).drop("input_file")
    ) == collect_sorted_rows(expected_df)


def test_load_and_derive_resumes_after_crash_and_ingests_new_partition(spark, tmp_path):
    raw_dir = f"{tmp_path}/raw"
    target = f"{tmp_path}/tables"
    contract = Contract.of("works", id="str", doi="str", ids="json", topics="json")

    def run_job():
        table_names = ["work_ids", "work_topics"]
        load_and_derive(
            spark, raw_dir, target, contract, names=table_names, native_key="own"
        )
        return [
            collect_sorted_rows(read_table(spark, f"{target}/{name}"))
            for name in table_names
        ]

    write_gzip_lines(
        f"{raw_dir}/updated_date=1/0.gz", {"id": "a", "ids": {"own": "A"}, "topics": []}
    )
    for moves_before_crash in (1, 4, 3):
        with crashing_at(FileSystemClient, "move", moves_before_crash):
            run_job()
    write_gzip_lines(f"{raw_dir}/updated_date=2/0.gz", {"id": "b", "ids": {"own": "B"}})
    ids, topics = run_job()
    assert ([row[2] for row in ids], [row[0] for row in topics]) == (["A", "B"], ["a"])
    assert run_job() == [ids, topics]


def test_exported_cited_by_records_can_be_loaded(spark, awkward, tmp_path):
    export_dir = str(tmp_path / "export")
    target = str(tmp_path / "table")
    write_json_lines(
        cited_by_records(Catalogue(spark, awkward.data_dir).works()), export_dir
    )
    contract = Contract.of("cited_by", work_id="str", citing_works="json")
    loaded_rows = load_table(spark, export_dir, target, contract).read(spark).collect()
    assert {
        work_id: set(json.loads(citing)) for work_id, citing in loaded_rows
    } == awkward.citers


def test_cited_by_pagination_includes_all_citing_works(spark, awkward, tmp_path):
    source = f"{awkward.data_dir}/works.parquet"
    report = derive_table(
        spark, "work_cited_by_pages", source, str(tmp_path), page_size=2
    )
    pages = report.read(spark).collect()
    assert len(pages) == sum(
        (len(citers) + 1) // 2 for citers in awkward.citers.values()
    )
    actual = sorted(
        (page.work_id, citer) for page in pages for citer in page.citing_works
    )
    assert actual == sorted(
        (work, citer) for work, citers in awkward.citers.items() for citer in citers
    )
