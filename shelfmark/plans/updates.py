"""Incremental updates to the stored works and derived tables from a newer snapshot."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.jobs.merge import (
    build_history,
    stage_download,
    refresh_derived,
    upsert_records,
)
from shelfmark.operators import versions
from shelfmark.operators.derived import work_referenced_works
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.keyed import KeyedTable
from shelfmark.sources.scratch import scratch_path
from shelfmark.sources.tables import write_scratch_table

_OUTPUT_COLUMNS = ("updated_date", "doi", "title", "publication_year", "cited_by_count")


def works_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the works deduplicated by ID, and report how many rows were dropped for each."""
    works = Catalogue(spark, data_dir, spread=False).works()
    compacted = write_scratch_table(versions.compact(works), "works_compact")
    return compacted.select("id", *_OUTPUT_COLUMNS).join(
        versions.version_counts(works), "id"
    )


def works_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming snapshot into the current works, and report the action for each work."""
    catalogue = Catalogue(spark, data_dir)
    job_dir = scratch_path(spark, "works_upsert")
    table = KeyedTable.open_or_create(
        versions.compact(catalogue.works()), f"{job_dir}/works", "id"
    )
    lines = catalogue.lines("works")
    contract = catalogue.contract("works")
    actions = upsert_records(
        table, stage_download(lines, contract, f"{job_dir}/rejects")
    )
    return (
        table.read()
        .join(actions, "id", "left")
        .selectExpr(
            "id",
            "coalesce(action, 'untouched') AS action",
            *_OUTPUT_COLUMNS,
            "fwci",
            "is_retracted",
        )
    )


def references_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the citation table from the incoming snapshot and return it."""
    catalogue = Catalogue(spark, data_dir)
    job_dir = scratch_path(spark, "references_refresh")
    current = versions.compact(catalogue.works())
    citations = work_referenced_works(current)
    table = KeyedTable.open_or_create(citations, f"{job_dir}/citations", "work_id")
    lines = catalogue.lines("works")
    contract = catalogue.contract("works")
    fields = ["id", "updated_date", "publication_year", "referenced_works"]
    incoming = stage_download(lines, contract, f"{job_dir}/rejects", fields)
    refresh_derived(table, work_referenced_works, current, incoming)
    return table.read()


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming snapshot's field-level changes to existing works."""
    catalogue = Catalogue(spark, data_dir)
    fields = ["id", "updated_date", "open_access", *versions.WATCHED_COLUMNS]
    return versions.field_changes(
        catalogue.works(), catalogue.latest_records("works", fields)
    )


def works_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of works from the stored table and the incoming snapshot."""
    catalogue = Catalogue(spark, data_dir)
    job_dir = scratch_path(spark, "works_history")
    inputs = catalogue.works(), catalogue.lines("works"), catalogue.contract("works")
    return build_history(*inputs, f"{job_dir}/history", f"{job_dir}/rejects").read(
        spark
    )
