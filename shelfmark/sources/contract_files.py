"""Contract serialization as JSON files or rows of (entity, field_no, field_name, field_type)."""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from shelfmark.contracts import Contract, Field
from shelfmark.sources.files import FileSystemClient, escape_glob
from shelfmark.sources.frames import create_local_df


def read_contract(spark: SparkSession, path: str) -> Contract:
    return Contract.from_json(FileSystemClient(spark).read_text(path))


def read_contracts(spark: SparkSession, directory: str) -> list[Contract]:
    paths = FileSystemClient(spark).matches(f"{escape_glob(directory)}/*.json")
    if not paths:
        raise FileNotFoundError(f"No contract files in {directory}")
    return [read_contract(spark, path) for path in paths]


def write_contracts(
    spark: SparkSession,
    contracts: Iterable[Contract],
    directory: str,
    replace: bool = False,
) -> list[str]:
    """Write `<directory>/<entity>.json` for each contract and return the paths.

    An existing file with different content raises `FileExistsError`, since it may have been edited
    manually. With `replace`, it is backed up to `_replaced` and replaced instead.
    """
    fs = FileSystemClient(spark)
    contents = {
        f"{directory}/{contract.entity}.json": contract.to_json()
        for contract in contracts
    }
    for path, text in contents.items():
        if not (fs.exists(path) and fs.read_text(path) == text):
            if replace:
                fs.set_aside(path)
            fs.write_text(path, text)
    return list(contents)


def contracts_from_rows(declared_fields: DataFrame) -> list[Contract]:
    """Collect declared fields (one row per table column) into validated contracts."""
    rows = sorted(declared_fields.collect(), key=lambda row: (row.entity, row.field_no))
    return [
        Contract(entity, tuple(Field(row.field_name, row.field_type) for row in fields))
        for entity, fields in groupby(rows, key=lambda row: row.entity)
    ]


def contracts_to_rows(spark: SparkSession, contracts: Iterable[Contract]) -> DataFrame:
    rows = (
        (contract.entity, field_no, *field)
        for contract in contracts
        for field_no, field in enumerate(contract.fields, start=1)
    )
    return create_local_df(
        spark, rows, entity=str, field_no=int, field_name=str, field_type=str
    )
