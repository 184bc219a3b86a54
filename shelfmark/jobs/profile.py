"""Profile raw downloads and generate contracts for them.

Each job accepts one or more entity folders. Multiple folders are profiled in the same Spark job.
"""

import logging
from collections import ChainMap
from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from shelfmark.contracts import Contract, ContractError, Field, is_valid_name
from shelfmark.operators import profile
from shelfmark.operators.records import is_object
from shelfmark.operators.sample import SAMPLE_SIZE, Budget, both_ends, newest_only
from shelfmark.sources.contract_files import contracts_to_rows, write_contracts
from shelfmark.sources.files import name_of
from shelfmark.sources.sampling import Quota, read_first_records
from shelfmark.sources.scratch import materialize
from shelfmark.sources.snapshot import (
    RAW_SUFFIX,
    list_dated_folders,
    open_partition,
    read_numbered_lines,
)

log = logging.getLogger(__name__)

Folders = str | Sequence[str]

MAX_FIELDS = 100_000


class SchemaComparison(NamedTuple):
    """Per-field status, types and example (`fields`), and a per-entity summary (`coverage`)."""

    fields: DataFrame
    coverage: DataFrame


class GeneratedContracts(NamedTuple):
    """All sampled keys, valid or not (`fields`), and each entity's contract file (`paths`)."""

    fields: DataFrame
    paths: dict[str, str]


def detect_schema(
    spark: SparkSession,
    folders: Folders,
    partition: str | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Profile the first `sample_size` records (0 for all) of the given or latest partition."""
    return profile.detect_fields(
        _sample_latest_records(spark, folders, partition, sample_size)
    )


def compare_schema(
    spark: SparkSession,
    folders: Folders,
    contracts: Iterable[Contract],
    partition: str | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> SchemaComparison:
    """Compare each folder's schema, as `detect_schema` reports it, with the same-named contract."""
    sample_df = _sample_latest_records(spark, folders, partition, sample_size)
    declared_df = contracts_to_rows(spark, contracts)
    return SchemaComparison(
        profile.compare_fields(profile.detect_fields(sample_df), declared_df),
        profile.contract_coverage(sample_df, declared_df),
    )


def generate_contracts(
    spark: SparkSession, folders: Folders, target: str, sample_size: int = SAMPLE_SIZE
) -> GeneratedContracts:
    """Write `<target>/<entity>.json` from a sample of each entity's earliest and latest records.

    Keys that are not valid column names are excluded and listed separately in the contract.
    """
    quotas = {
        name_of(f): _allocate_sample_quotas(spark, f, both_ends, sample_size)
        for f in _as_list(folders)
    }
    sample_df = _read_sample(
        spark, dict(ChainMap(*quotas.values())), whole=not sample_size
    )
    fields_df = materialize(profile.infer_fields(sample_df), "inferred_fields")

    contracts = []
    sorted_rows = sorted(
        collect_fields(fields_df), key=lambda row: (row.entity, row.field_no)
    )
    for entity, rows in groupby(sorted_rows, key=lambda row: row.entity):
        inferred_fields = [Field(row.field_name, row.field_type) for row in rows]
        valid_fields = tuple(
            field for field in inferred_fields if is_valid_name(field.name)
        )
        excluded_keys = tuple(
            field.name for field in inferred_fields if field not in valid_fields
        )
        if excluded_keys:
            log.warning(
                "Keys of %s that cannot be columns were left out: %s",
                entity,
                excluded_keys,
            )
        if valid_fields:
            sampled_partitions = tuple(map(name_of, quotas[entity]))
            contracts.append(
                Contract(entity, valid_fields, sampled_partitions, excluded_keys)
            )
    paths = write_contracts(spark, contracts, target, replace=True)
    return GeneratedContracts(
        fields_df, {contract.entity: path for contract, path in zip(contracts, paths)}
    )


def get_latest_partition(spark: SparkSession, folder: str) -> str:
    """Return the name of the latest dated folder, which is sampled by default."""
    (latest_path,) = _allocate_sample_quotas(spark, folder, newest_only, 0)
    return name_of(latest_path)


def collect_fields(fields_df: DataFrame) -> list[Row]:
    """Collect a field report to the driver. Fails if it is too large for a contract or display."""
    rows = fields_df.take(MAX_FIELDS + 1)
    if len(rows) > MAX_FIELDS:
        raise ContractError(
            f"The records have over {MAX_FIELDS} keys, which must be data"
        )
    return rows


def _as_list(folders: Folders) -> list[str]:
    return [folders] if isinstance(folders, str) else list(folders)


def _allocate_sample_quotas(
    spark: SparkSession, folder: str, strategy: Budget, sample_size: int
) -> dict[str, int]:
    dated_folders = list_dated_folders(spark, folder)
    if not dated_folders:
        raise FileNotFoundError(f"No dated folders in {folder}")
    return strategy(dated_folders, sample_size)


def _sample_latest_records(
    spark: SparkSession, folders: Folders, partition: str | None, sample_size: int
) -> DataFrame:
    quotas = {}
    for folder in _as_list(folders):
        explicit_quota = {f"{folder}/{partition}": sample_size} if partition else None
        quotas |= explicit_quota or _allocate_sample_quotas(
            spark, folder, newest_only, sample_size
        )
    return _read_sample(spark, quotas, whole=not sample_size)


def _read_sample(
    spark: SparkSession, limits_by_path: dict[str, int], whole: bool
) -> DataFrame:
    """Read the first records of each partition folder, or every line if `whole` is set."""
    quotas = [
        Quota(open_partition(spark, path).files, limit)
        for path, limit in limits_by_path.items()
    ]
    if empty_paths := [
        path for path, quota in zip(limits_by_path, quotas) if not quota.files
    ]:
        raise FileNotFoundError(f"No {RAW_SUFFIX} files in {', '.join(empty_paths)}")
    if whole:
        return read_numbered_lines(
            spark, (file.path for quota in quotas for file in quota.files)
        )
    return read_first_records(
        spark, quotas, lambda lines_df: lines_df.filter(is_object())
    )
