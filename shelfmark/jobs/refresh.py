"""Refresh contracts and analysis tables in place after new data has been downloaded."""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfmark.contracts import Contract
from shelfmark.jobs.abstracts import FILE_COLUMN, build_abstracts
from shelfmark.jobs.derive import derive_tables
from shelfmark.jobs.ingest import load_partitioned
from shelfmark.jobs.profile import collect_fields
from shelfmark.operators.derived import NATIVE_KEY, WORK_TABLES, work_title_abstracts
from shelfmark.operators.profile import infer_fields
from shelfmark.session import get_tuned_session
from shelfmark.sources.contract_files import (
    contracts_to_rows,
    read_contracts,
    write_contracts,
)
from shelfmark.sources.files import FileSystemClient, escape_glob
from shelfmark.sources.partitioned import PartitionedTable
from shelfmark.sources.scratch import materialize
from shelfmark.sources.snapshot import (
    list_dated_folders,
    open_partition,
    read_balanced_lines,
)
from shelfmark.sources.tables import read_table

log = logging.getLogger(__name__)

_ABSTRACTS = "work_title_abstracts"


def refresh_contracts(
    spark: SparkSession, snapshot_dir: str, contracts_dir: str
) -> DataFrame:
    """Extend each contract in `contracts_dir` with new keys found in its entity's dated folders.

    All records are scanned. Declared fields are unchanged, so the contract stays compatible with
    older snapshots; see `Contract.with_keys` for how fields are added. Each file records the
    profiled folders and the excluded keys. Returns the fields read back from the updated files,
    each with its `origin` (declared or added) and the `last_folder` that contains it.
    """
    spark, contracts = get_tuned_session(spark), read_contracts(spark, contracts_dir)
    folders = {
        c.entity: list_dated_folders(spark, f"{snapshot_dir}/{c.entity}")
        for c in contracts
    }
    inputs = {
        entity: [open_partition(spark, path) for path in folders[entity]]
        for entity in folders
    }
    lines_df = read_balanced_lines(
        spark, [p for partitions in inputs.values() for p in partitions]
    )
    inferred_df = infer_fields(
        lines_df, last_folder=F.max("folder_date").try_cast("date")
    )
    inferred_df = materialize(inferred_df, "seen_fields")
    field_types = {entity: {} for entity in inputs}
    for row in collect_fields(inferred_df):
        field_types[row.entity][row.field_name] = row.field_type

    def extend_contract(contract: Contract) -> Contract:
        partition_names = tuple(partition.name for partition in inputs[contract.entity])
        updated = replace(
            contract.with_keys(field_types[contract.entity]),
            sampled_partitions=partition_names,
        )
        log.info("Profiled %s in %s", updated.entity, partition_names)
        if updated.left_out_keys:
            log.warning(
                "Keys of %s left out for their names: %s",
                updated.entity,
                updated.left_out_keys,
            )
        return updated

    write_contracts(spark, map(extend_contract, contracts), contracts_dir, replace=True)
    join_keys = ["entity", "field_name"]
    origins_df = contracts_to_rows(spark, contracts).selectExpr(
        *join_keys, "'declared' AS origin"
    )
    return (
        contracts_to_rows(spark, read_contracts(spark, contracts_dir))
        .join(origins_df, join_keys, "left")
        .fillna({"origin": "added"})
        .join(inferred_df.select(*join_keys, "last_folder"), join_keys, "left")
    )


def refresh_tables(
    spark: SparkSession,
    source: str,
    target: str,
    contract: Contract,
    quarantine: str | None = None,
    native_key: str = NATIVE_KEY,
    on_table_done: Callable[[str], None] = lambda name: log.info(
        "%s is up to date", name
    ),
) -> dict[str, DataFrame]:
    """Update `<target>/works` from raw works, then refresh and return the sibling analysis tables.

    Only incomplete folders are loaded. The abstracts table, the slowest to build, is partitioned
    by `input_file` and built only for base files without valid output. Every other table is staged
    alongside its previous version and swapped in. `on_table_done` is called with the name of each
    completed table. A run interrupted at any point can be resumed with the same arguments.
    """
    base_path = load_partitioned(
        spark, source, f"{target}/works", contract, quarantine
    ).path
    tables = {
        _ABSTRACTS: _refresh_abstracts(spark, base_path, f"{target}/{_ABSTRACTS}")
    }
    on_table_done(_ABSTRACTS)
    remaining_names = [name for name in WORK_TABLES if name != _ABSTRACTS]
    for name, report in derive_tables(
        spark, base_path, target, remaining_names, native_key
    ).items():
        tables[name] = report.read(spark)
        on_table_done(name)
    return tables


def _refresh_abstracts(spark: SparkSession, base_path: str, target: str) -> DataFrame:
    table = PartitionedTable(spark, target)
    base_glob = f"{escape_glob(base_path)}/[^_]*/*.parquet"
    if FileSystemClient(spark).matches(base_glob):
        build_abstracts(spark, base_glob, target)
    else:
        empty_works_df = read_table(spark, base_path).withColumn(FILE_COLUMN, lit(""))
        empty_abstracts_df = work_title_abstracts(empty_works_df, carry=[FILE_COLUMN])
        table.stage(empty_abstracts_df, FILE_COLUMN).publish(table.published())
        table.record({}, empty_abstracts_df.schema)
    return table.read().drop(FILE_COLUMN)
