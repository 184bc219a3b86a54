"""Tests for jobs that update existing output in place, and for export round trips."""

import gzip
import json
import math

import pytest

from shelfmark.contracts import Contract, build_schema_ddl
from shelfmark.jobs.refresh import refresh_contracts, refresh_tables
from shelfmark.jobs.sync import sync_snapshot
from shelfmark.operators.history import state_as_of
from shelfmark.operators.money import find_root_ancestors
from shelfmark.operators.records import parse_lines, serialize_record
from shelfmark.sources.contract_files import read_contracts, write_contracts
from shelfmark.sources.partitioned import PartitionedTable
from shelfmark.sources.tables import read_table
from tests.support import (
    crashing_at,
    get_parquet_mtimes,
    collect_sorted_rows,
    write_gzip_lines,
)

THINGS_CONTRACT = Contract.of("things", id="str", updated_date="str")


def write_release(release_dir, **ids_by_day):
    """Write a release without compression, so IDs of equal length produce files of equal size."""
    for day, ids in ids_by_day.items():
        path = release_dir / f"things/updated_date=2026-01-0{day[-1]}/part.gz"
        path.parent.mkdir(parents=True)
        lines = "".join(json.dumps({"id": key}) + "\n" for key in ids)
        path.write_bytes(gzip.compress(lines.encode(), compresslevel=0))
    return str(release_dir)


@pytest.mark.parametrize("crash", [None, "record", "keep_only"])
def test_sync_matches_release_regardless_of_crash_point(spark, tmp_path, crash):
    old_release = write_release(tmp_path / "old", day1="a", day2="b", day3="c")
    new_release = write_release(tmp_path / "new", day1="a", day2="x", day4="bc")

    def run_sync(release):
        reports = sync_snapshot(
            spark, release, str(tmp_path / "out"), [THINGS_CONTRACT]
        )
        return {
            r.updated_date[-1]: (r.action, r.records_before, r.records_after)
            for r in reports
        }

    run_sync(old_release)
    unchanged_mtimes = get_parquet_mtimes(
        tmp_path / "out/things/updated_date=2026-01-01"
    )
    if crash:
        with crashing_at(PartitionedTable, crash, calls_before=0):
            run_sync(new_release)
    actions = run_sync(new_release)
    assert (actions["1"], actions["3"]) == (("kept", 1, 1), ("removed", 1, 0))
    if crash != "keep_only":
        assert (actions["2"], actions["4"]) == (("reloaded", 1, 1), ("added", 0, 2))

    rows = collect_sorted_rows(read_table(spark, str(tmp_path / "out/things")))
    assert [key + day[-1] for key, day in rows] == ["a1", "b4", "c4", "x2"]
    synced_mtimes = get_parquet_mtimes(tmp_path / "out")
    assert unchanged_mtimes and unchanged_mtimes.items() <= synced_mtimes.items()
    assert {action for action, *_ in run_sync(new_release).values()} == {"kept"}
    assert get_parquet_mtimes(tmp_path / "out") == synced_mtimes


def test_refresh_contracts_adds_valid_fields_idempotently(spark, tmp_path):
    record = {
        "id": 1,
        "ID": 2,
        "size": 1,
        "Size": 2.5,
        "no-name": 3,
        "tags": [],
        "gone": None,
    }
    write_gzip_lines(
        tmp_path / "raw/things/updated_date=2026-01-01/part.gz", record, "[]"
    )
    contracts_dir = str(tmp_path / "contracts")
    write_contracts(
        spark, [THINGS_CONTRACT, Contract.of("absent", id="str")], contracts_dir
    )
    for expected_added in (3, 0):
        fields_df = refresh_contracts(spark, str(tmp_path / "raw"), contracts_dir)
        assert fields_df.filter("origin = 'added'").count() == expected_added
        absent, things = read_contracts(spark, contracts_dir)
        assert absent.names == ["id"]
        assert (
            things.fields
            == THINGS_CONTRACT.extended(Size="float", gone="str", tags="json").fields
        )
        assert things.left_out_keys == ("ID", "no-name", "size")
        assert things.sampled_partitions == ("updated_date=2026-01-01",)


def test_refresh_handles_empty_table_and_rebuilds_only_corrupt_abstracts(
    spark, awkward, tmp_path
):
    contract = Contract.of("works", **awkward.contracts["works"])

    def refresh_abstracts():
        raw_dir, output_dir, quarantine_dir = (
            str(tmp_path / name) for name in ("raw", "out", "bad")
        )
        df = refresh_tables(spark, raw_dir, output_dir, contract, quarantine_dir)[
            "work_title_abstracts"
        ]
        return collect_sorted_rows(df.select("work_id", "abstract"))

    write_gzip_lines(tmp_path / "raw/updated_date=2026-01-01/part.gz", "[]")
    assert refresh_abstracts() == []
    for day in "23":
        work = {"id": day, "abstract_inverted_index": {"word": [0]}}
        write_gzip_lines(tmp_path / f"raw/updated_date=2026-01-0{day}/part.gz", work)
    assert refresh_abstracts() == [("2", "word"), ("3", "word")]
    intact_mtimes = get_parquet_mtimes(tmp_path / "out/work_title_abstracts")
    corrupt_file, _ = intact_mtimes.popitem()
    corrupt_file.write_bytes(b"PAR1")  # Simulate a corrupt Parquet file.
    assert refresh_abstracts() == [("2", "word"), ("3", "word")]
    assert (
        intact_mtimes
        and intact_mtimes.items()
        <= get_parquet_mtimes(tmp_path / "out/work_title_abstracts").items()
    )


def test_serialized_records_round_trip(spark):
    contract = Contract.of("things", s="str", i="int", f="float", b="bool", j="json")
    lossless_rows = [
        ('"a"\n\\ é', -(2**63), 1e-300, True, '{"k":[1.5,"x\\n"]}'),
        ("", 0, -math.inf, False, '"text"'),
        (None, None, None, None, None),
    ]
    sanitized_by_input = {
        ("null", 1, math.nan, None, "[1,"): ("null", 1, None, None, None),
        ("[1]", 2, 0.5, None, "[1,\r\n2]"): ("[1]", 2, 0.5, None, "[1,  2]"),
    }
    input_df = spark.createDataFrame(
        [*lossless_rows, *sanitized_by_input], build_schema_ddl(contract.fields)
    )
    parsed_df = parse_lines(
        input_df.select(serialize_record(contract).alias("line")), contract
    )
    valid_df = parsed_df.filter("verdict = 'good'").select("record.*")
    assert set(collect_sorted_rows(valid_df)) == {
        *lossless_rows,
        *sanitized_by_input.values(),
    }


def test_find_root_ancestors_resolves_chains_and_excludes_cycles(spark):
    chain = [(f"n{i}", f"n{i + 1}") for i in range(20)]
    edge_cases = [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("tail", "a"),
        ("self", "self"),
        ("n20", None),
    ]
    parents_df = spark.createDataFrame(chain + edge_cases, "id string, parent string")
    assert dict(find_root_ancestors(parents_df).collect()) == {
        key: "n20" for key, _ in chain
    }


def test_state_as_of_includes_valid_from_and_excludes_valid_to(spark):
    periods = [("2025-01-01", "2025-03-01", 1), ("2025-03-01", None, 2)]
    history_df = spark.createDataFrame(
        periods, "valid_from string, valid_to string, period_no int"
    )
    for day, expected in {
        "2024-12-31": [],
        "2025-02-28": [1],
        "2025-03-01": [2],
    }.items():
        assert [
            row.period_no for row in state_as_of(history_df, day).collect()
        ] == expected
