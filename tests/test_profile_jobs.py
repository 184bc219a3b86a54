"""Tests for profiling raw data directories."""

import json

import pytest

from shelfmark.contracts import Contract
from shelfmark.jobs.profile import compare_schema, detect_schema, generate_contracts
from shelfmark.operators.sample import both_ends, newest_only, sample_lines
from tests.support import collect_sorted_rows, write_gzip_lines


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "work-types"
    write_gzip_lines(root / "updated_date=2025-01-01/0.gz", {"id": 1, "gone": [1]})
    write_gzip_lines(
        root / "updated_date=2026-01-01/0.gz", {"id": None, "n": 1}, "[]", {"id": "a"}
    )
    write_gzip_lines(
        root / "updated_date=2026-01-01/1.gz", {"id": "b", "n": 0.5}, {"late": {}}
    )
    return str(root)


@pytest.mark.parametrize(
    ("folders", "quotas"),
    [
        ("a", {"a": 500}),
        ("ab", {"a": 500, "b": 500}),
        ("abc", {"a": 250, "b": 250, "c": 500}),
        ("abcde", {"a": 166, "b": 166, "c": 166, "e": 500}),
    ],
)
def test_sample_quotas_per_partition(folders, quotas):
    assert both_ends(folders, 1000) == quotas


@pytest.mark.parametrize(
    ("budget", "size", "last_lines"),
    [(newest_only, 1200, {4: 2400}), (both_ends, 60, {0: 20, 1: 20, 2: 20, 4: 60})],
)
def test_sampling_selects_first_records_per_partition(spark, budget, size, last_lines):
    lines_df = spark.range(15_000).selectExpr(
        "'works' AS entity",
        "date_from_unix_date(int(id % 5)) AS folder_date",
        "'0.gz' AS file_name",
        "id DIV 5 + 1 AS line_no",
        "IF(id DIV 5 % 2 = 1, '{}', 'null') AS line",
    )
    sample_df = sample_lines(lines_df.repartition(7), budget, size)
    actual = {
        tuple(row)
        for row in sample_df.selectExpr("unix_date(folder_date)", "line_no").collect()
    }
    assert actual == {
        (day, n) for day, last in last_lines.items() for n in range(2, last + 1, 2)
    }


def test_detect_schema_samples_latest_partition_across_files(spark, folder):
    assert collect_sorted_rows(detect_schema(spark, folder, sample_size=3)) == [
        ("work-types", "id", 3, 1, "str(2), null(1)", "a"),
        ("work-types", "n", 2, 0, "int(1), float(1)", "1"),
    ]


def test_detect_schema_supports_named_partition_and_unlimited_sample(spark, folder):
    def detect_field_names(**options):
        return {
            row.field_name for row in detect_schema(spark, folder, **options).collect()
        }

    assert detect_field_names(partition="updated_date=2025-01-01") == {"id", "gone"}
    assert detect_field_names(sample_size=0) == {"id", "n", "late"}


def test_profiling_fails_without_input(spark, folder, tmp_path):
    with pytest.raises(FileNotFoundError, match="No .gz files"):
        detect_schema(spark, folder, "updated_date=1999-01-01")
    with pytest.raises(FileNotFoundError, match="No dated folders"):
        generate_contracts(spark, str(tmp_path), str(tmp_path / "contracts"))


def test_compare_schema_reports_undeclared_fields(spark, folder):
    contract = Contract.of("work-types", id="str", gone="json")
    comparison = compare_schema(spark, folder, [contract], sample_size=1)
    assert collect_sorted_rows(
        comparison.fields.select("field_name", "status", "types", "example")
    ) == [
        ("gone", "contract_only", None, None),
        ("id", "both", "null(1)", None),
        ("n", "data_only", "int(1)", "1"),
    ]
    assert collect_sorted_rows(comparison.coverage) == [
        ("work-types", 1, 2, 2, 1, 1, 1, 50.0)
    ]


def test_generated_contract_file(spark, folder, tmp_path):
    generate_contracts(spark, folder, str(tmp_path / "contracts"))
    contract = json.loads((tmp_path / "contracts/work-types.json").read_text())
    assert contract["name"] == "WORK_TYPES_SCHEMA"
    assert contract["sampled_partitions"] == [
        "updated_date=2025-01-01",
        "updated_date=2026-01-01",
    ]
    expected = {"id": "str", "n": "float", "late": "json", "gone": "json"}
    assert list(contract["fields"].items()) == list(expected.items())
