"""Catalogue tables, stored as `<name>.parquet` files or directories under one data directory.

works             base works table, which may hold multiple versions and duplicates per ID
work_lines        raw lines from a newer works snapshot, following `LINE_SCHEMA`
author_lines      the same for authors
award_lines       the same for awards
lookup_lines      the same for all small entities, identified by the `entity` column
field_contracts   declared fields of all entities
contract_drafts   manually edited, unvalidated contracts, identified by `draft_id`
stored_files      storage listing of downloaded snapshots and the output loaded from them
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfmark.contracts import Contract, ContractError
from shelfmark.operators import records
from shelfmark.session import get_tuned_session
from shelfmark.sources.contract_files import contracts_from_rows
from shelfmark.sources.tables import repartition_if_small

LINE_SCHEMA = "folder_date date, file_name string, line_no bigint, line string"

# The large entities have their own table of raw lines; all others share one.
_ENTITY_LINE_TABLES = {
    "works": "work_lines",
    "authors": "author_lines",
    "awards": "award_lines",
}
_SHARED_LINE_TABLE = "lookup_lines"

_SCHEMAS = {
    **dict.fromkeys(_ENTITY_LINE_TABLES.values(), LINE_SCHEMA),
    _SHARED_LINE_TABLE: f"entity string, {LINE_SCHEMA}",
    "field_contracts": "entity string, field_no bigint, field_name string, field_type string",
}


class Catalogue:
    """Reader for the catalogue tables in `data_dir`.

    Small tables are repartitioned on read. Pass `spread=False` to skip this if the rows will not
    be parsed before their first shuffle.
    """

    def __init__(self, spark: SparkSession, data_dir: str, spread: bool = True):
        self.spark = get_tuned_session(spark)
        self.data_dir = str(data_dir).rstrip("/")
        self._spread = spread

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(_SCHEMAS[name])
            if name in _SCHEMAS
            else self.spark.read
        )
        df = reader.parquet(self.path(name))
        return repartition_if_small(df) if self._spread else df

    def works(self) -> DataFrame:
        """Read the base works table (typed scalars and JSON strings) without deduplicating."""
        return self.table("works")

    def lines(self, *entities: str) -> DataFrame:
        """Read raw lines with their `entity` and source position. Defaults to all entities."""
        tables = [
            self.table(name).select(lit(entity).alias("entity"), "*")
            for entity, name in _ENTITY_LINE_TABLES.items()
            if entity in entities or not entities
        ]
        if not entities:
            tables.append(self.table(_SHARED_LINE_TABLE))
        elif small_entities := [
            entity for entity in entities if entity not in _ENTITY_LINE_TABLES
        ]:
            tables.append(
                self.table(_SHARED_LINE_TABLE).filter(
                    col("entity").isin(small_entities)
                )
            )
        return reduce(DataFrame.unionByName, tables)

    def declared_fields(self) -> DataFrame:
        return self.table("field_contracts")

    def contracts(self) -> list[Contract]:
        return contracts_from_rows(self.declared_fields())

    def contract(self, entity: str) -> Contract:
        contracts = contracts_from_rows(
            self.declared_fields().filter(col("entity") == entity)
        )
        if not contracts:
            raise ContractError(f"No fields are declared for {entity}")
        return contracts[0]

    def good_records(
        self, entity: str, fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Return all valid records in an entity's raw lines, typed by its contract."""
        return records.good_records(self.lines(entity), self.contract(entity), fields)

    def latest_records(
        self, entity: str, fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the latest valid record per ID in an entity's raw lines, typed by its contract."""
        return records.latest_records(self.lines(entity), self.contract(entity), fields)
