"""End-to-end CLI tests, from a raw snapshot to an analysis table."""

import json

import pytest

from shelfmark.cli import main
from tests.support import collect_sorted_rows, write_gzip_lines


@pytest.fixture
def shelfmark(spark, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args]) == 0
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_builds_derived_table_from_raw_files(spark, shelfmark, tmp_path):
    raw_dir = tmp_path / "raw/works"
    base_dir = tmp_path / "works"
    ids_dir = tmp_path / "work_ids"
    work = {"id": "w", "doi": "d", "ids": {"own": "w", "mag": 1}}
    write_gzip_lines(raw_dir / "updated_date=2026-01-06/0.gz", work)

    contract = shelfmark("generate", raw_dir, tmp_path / "contracts")["works"]
    assert shelfmark("detect", raw_dir)["sampled"] == "updated_date=2026-01-06"
    assert shelfmark("detect", raw_dir, "--against", contract)["coverage_pct"] == 100
    assert (
        shelfmark("load-partitioned", raw_dir, base_dir, "--contract", contract)[
            "records"
        ]
        == 1
    )
    assert (
        shelfmark("load-partitioned", raw_dir, base_dir, "--contract", contract)[
            "skipped"
        ]
        == 1
    )
    assert (
        shelfmark("derive-table", "work_ids", base_dir, ids_dir, "--native-key", "own")[
            "rows"
        ]
        == 1
    )
    assert collect_sorted_rows(spark.read.parquet(str(ids_dir))) == [
        ("w", "d", "w", None, "1", None, None)
    ]


def test_named_queries_are_written_as_tables(shelfmark, sample_data, tmp_path):
    report = shelfmark("run", "contract_validation", sample_data / "sf0.001", tmp_path)
    assert report["rows"] > 0


def test_expected_errors_print_one_line_and_exit_nonzero(spark, capsys, tmp_path):
    assert main(["detect", str(tmp_path)]) == 1
    assert (
        capsys.readouterr().err
        == f"FileNotFoundError: No dated folders in {tmp_path}\n"
    )


def test_study_exported_from_release_can_be_reloaded(
    spark, shelfmark, sample_data, tmp_path
):
    raw_dir, tables_dir, study_dir, reload_dir = (
        tmp_path / name for name in ("raw", "tables", "study", "loaded")
    )
    contract_args = ("--contracts", tmp_path / "contracts")
    core_work = {
        "id": "core",
        "primary_topic": {"field": {"id": "f"}},
        "topics": [{"id": "t"}],
    }
    other_works = {"id": "citing", "referenced_works": ["core"]}, {
        "id": "apart",
        "brand_new": 1,
    }
    write_gzip_lines(
        raw_dir / "works/updated_date=2026-01-06/0.gz", core_work, *other_works
    )
    write_gzip_lines(
        raw_dir / "topics/updated_date=2026-01-06/0.gz", {"id": "t"}, {"id": "unnamed"}
    )

    shelfmark(
        "export-contracts",
        sample_data / "sf0.001/field_contracts.parquet",
        contract_args[1],
    )
    (added_field,) = shelfmark("refresh-contracts", raw_dir, *contract_args)
    assert (added_field["field_name"], added_field["field_type"]) == (
        "brand_new",
        "int",
    )
    assert [
        r["action"] for r in shelfmark("sync", raw_dir, tables_dir, *contract_args)
    ] == ["added", "added"]
    for _ in range(2):
        role_counts = shelfmark(
            "study", tables_dir, study_dir, *contract_args, "--field", "f"
        )
        assert role_counts == {"core": 1, "neighbour": 1, "linked": 1}
    totals = shelfmark("load-snapshot", study_dir, reload_dir, "--contracts", study_dir)
    assert [totals[entity]["records"] for entity in ("works", "topics", "authors")] == [
        2,
        1,
        0,
    ]
