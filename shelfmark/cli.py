"""Command-line interface: `python -m shelfmark <command>`. Reports are printed as JSON."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfmark.contracts import ContractError
from shelfmark.jobs import derive, ingest, profile, refresh
from shelfmark.jobs.abstracts import build_abstracts
from shelfmark.jobs.load_reports import BadLinesError
from shelfmark.jobs.merge import merge_download
from shelfmark.jobs.onboard import onboard_entity
from shelfmark.jobs.study import ENTITIES, export_study
from shelfmark.jobs.sync import sync_snapshot
from shelfmark.operators.sample import SAMPLE_SIZE
from shelfmark.plans.registry import get_query_registry
from shelfmark.session import build_session
from shelfmark.sources import contract_files
from shelfmark.sources.files import name_of
from shelfmark.sources.snapshot import HiddenFilesError
from shelfmark.sources.tables import read_table, write_table
from shelfmark.streaming.feeds import follow_download
from shelfmark.streaming.jobs import append_records


def _count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"{text!r} is not a number of records")
    return int(text)


_CLI_ARGUMENTS = {
    "source": {
        "help": "input folder; a Parquet table can also be a file or a quoted pattern"
    },
    "target": {"help": "output folder"},
    "table": {
        "choices": derive.BUILDERS,
        "metavar": "table",
        "help": "one of: %(choices)s",
    },
    "query": {
        "choices": get_query_registry(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "--contract": {"required": True, "help": "contract file"},
    "--contracts": {"required": True, "help": "folder of contract files"},
    "--against": {"help": "contract file to compare the detected fields with"},
    "--quarantine": {"help": "folder for bad lines; without it, they fail the load"},
    "--base": {
        "required": True,
        "help": "base table that the merged table starts from",
    },
    "--rejects": {
        "required": True,
        "help": "folder for bad lines and records without an id",
    },
    "--limit": {
        "type": _count,
        "default": 0,
        "help": "make a trial with this many records",
    },
    "--own-dates": {
        "action": "store_true",
        "help": "do not take updated_date from the folders",
    },
    "--before": {"help": "leave the folders from this date on for a later run"},
    "--verify": {
        "action": "store_true",
        "help": "recount finished partitions, redo damaged ones",
    },
    "--partition": {
        "help": "folder to sample, such as updated_date=2026-01-06 (default: newest)"
    },
    "--sample-size": {
        "type": _count,
        "default": SAMPLE_SIZE,
        "help": "records; 0 for all",
    },
    "--field": {"required": True, "help": "id of the research field to study"},
    "--native-key": {
        "help": "for work_ids: the member of `ids` that has the catalogue's own id"
    },
}

_USER_ERRORS = (
    ContractError,
    BadLinesError,
    HiddenFilesError,
    FileNotFoundError,
    FileExistsError,
    AnalysisException,
)

_COMMANDS = {}


def _register_command(*arg_names: str):
    def register(handler):
        _COMMANDS[handler.__name__.replace("_", "-")] = handler, arg_names
        return handler

    return register


@_register_command(
    "source", "target", "--contract", "--quarantine", "--limit", "--own-dates"
)
def load(spark: SparkSession, contract: str, **options) -> object:
    """Load a download into a single table."""
    entity_contract = contract_files.read_contract(spark, contract)
    return ingest.load_table(spark, contract=entity_contract, **options).summary


@_register_command(
    "source", "target", "--contract", "--quarantine", "--limit", "--before", "--verify"
)
def load_partitioned(spark: SparkSession, contract: str, **options) -> object:
    """Load a download with one partition per date folder, or resume a partial load."""
    entity_contract = contract_files.read_contract(spark, contract)
    return ingest.load_partitioned(spark, contract=entity_contract, **options).totals


@_register_command("source", "target", "--contracts", "--quarantine")
def load_snapshot(spark: SparkSession, contracts: str, **options) -> object:
    """Load every snapshot entity that has a contract."""
    entity_contracts = contract_files.read_contracts(spark, contracts)
    reports = ingest.load_snapshot(spark, contracts=entity_contracts, **options)
    return {entity: report.totals for entity, report in reports.items()}


@_register_command("source", "target", "--contracts", "--quarantine")
def sync(
    spark: SparkSession, source: str, target: str, contracts: str, **options
) -> object:
    """Sync the loaded tables with a new release: add, reload and drop partitions."""
    entity_contracts = contract_files.read_contracts(spark, contracts)
    return list(
        map(asdict, sync_snapshot(spark, source, target, entity_contracts, **options))
    )


@_register_command("source", "target", "--contract", "--quarantine", "--native-key")
def refresh_tables(spark: SparkSession, contract: str, **options) -> object:
    """Load new works partitions and update the eight analysis tables in place."""
    entity_contract = contract_files.read_contract(spark, contract)
    tables = refresh.refresh_tables(spark, contract=entity_contract, **options)
    return {name: df.count() for name, df in tables.items()}


@_register_command("source", "--contracts")
def refresh_contracts(spark: SparkSession, source: str, contracts: str) -> object:
    """Add new fields found in a full snapshot to its contract files and report them."""
    added_df = refresh.refresh_contracts(spark, source, contracts).filter(
        "origin = 'added'"
    )
    return [
        row.asDict()
        for row in profile.collect_fields(added_df.drop("origin", "last_folder"))
    ]


@_register_command("source", "target", "--contracts", "--field")
def study(
    spark: SparkSession, source: str, target: str, contracts: str, field: str
) -> object:
    """Export a field's papers, their neighbours and referenced entities from the loaded tables."""
    entity_contracts = [
        contract_files.read_contract(spark, f"{contracts}/{e}.json") for e in ENTITIES
    ]
    tables = {entity: read_table(spark, f"{source}/{entity}") for entity in ENTITIES}
    return dict(
        export_study(tables, entity_contracts, field, target)
        .groupBy("role")
        .count()
        .collect()
    )


@_register_command("source", "target", "--contract")
def follow(spark: SparkSession, source: str, target: str, contract: str) -> object:
    """Append records from raw files added to any folder since the last run."""
    entity_contract = contract_files.read_contract(spark, contract)
    output_dirs = (f"{target}/{name}" for name in ("records", "quarantine", "progress"))
    return {
        "records": append_records(
            follow_download(spark, source), entity_contract, *output_dirs
        ).count()
    }


@_register_command("source", "target", "--contract", "--base", "--rejects")
def merge(spark: SparkSession, contract: str, **options) -> object:
    """Merge a newer download into a table with one current row per id."""
    return merge_download(
        spark, contract=contract_files.read_contract(spark, contract), **options
    )


@_register_command("source", "target", "--contracts", "--quarantine")
def onboard(spark: SparkSession, **options) -> object:
    """Generate a contract for a new entity and use it to load the entity."""
    contract, report = onboard_entity(spark, **options)
    return {
        "fields": dict(contract.fields),
        "left_out": contract.left_out_keys,
        **report.totals,
    }


@_register_command("table", "source", "target", "--native-key")
def derive_table(spark: SparkSession, table: str, **options) -> object:
    """Build one flat analysis table from a base table."""
    return derive.derive_table(spark, table, **options).summary


@_register_command("source", "target", "--native-key")
def derive_all(spark: SparkSession, **options) -> object:
    """Build all eight analysis tables from a base table of works."""
    return {
        name: report.summary
        for name, report in derive.derive_tables(spark, **options).items()
    }


@_register_command("source", "target", "--before")
def abstracts(spark: SparkSession, **options) -> object:
    """Build abstracts from a base table per date partition or file, or resume a partial build."""
    return [asdict(report) for report in build_abstracts(spark, **options)]


@_register_command("source", "--against", "--partition", "--sample-size")
def detect(
    spark: SparkSession, source: str, against: str | None = None, **options
) -> object:
    """Infer the schema of a download and optionally compare it with a contract."""
    if "partition" not in options:
        options["partition"] = profile.get_latest_partition(spark, source)
    report = {"sampled": options["partition"]}
    if not against:
        return report | {
            "fields": _collect_field_dicts(
                profile.detect_schema(spark, source, **options)
            )
        }
    contract = replace(
        contract_files.read_contract(spark, against), entity=name_of(source)
    )
    comparison = profile.compare_schema(spark, source, [contract], **options)
    return (
        report
        | {"fields": _collect_field_dicts(comparison.fields)}
        | comparison.coverage.first().asDict()
    )


@_register_command("source", "target", "--sample-size")
def generate(spark: SparkSession, source: str, **options) -> object:
    """Generate a contract file from a download's earliest and latest records."""
    return profile.generate_contracts(spark, source, **options).paths


@_register_command("source", "target")
def export_contracts(spark: SparkSession, source: str, target: str) -> object:
    """Write one contract file per entity from a Parquet table of declared fields."""
    contracts = contract_files.contracts_from_rows(read_table(spark, source))
    return contract_files.write_contracts(spark, contracts, target)


@_register_command("query", "source", "target")
def run(spark: SparkSession, query: str, source: str, target: str) -> object:
    """Run a named query on a folder of catalogue tables and write its result."""
    result_df = get_query_registry()[query](spark, source)
    return write_table(result_df, target, owner=f"result of {query}").summary


def _collect_field_dicts(fields_df: DataFrame) -> list[dict]:
    rows = profile.collect_fields(fields_df.drop("entity").orderBy("field_name"))
    return [row.asDict() for row in rows]


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfmark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_CLI_ARGUMENTS[arg_name])
    args = vars(parser.parse_args(argv))
    options = {name: value for name, value in args.items() if value is not None}

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)
    try:
        report = options.pop("function")(build_session(), **options)
    except _USER_ERRORS as error:
        print(f"{type(error).__name__}: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    print(json.dumps(report, indent=2, ensure_ascii=False))
    return 0
