"""Export the records for one study as a small raw snapshot that the standard loader can read.

<target>/<entity>/updated_date=<date>/   gzipped JSON lines
<target>/<entity>.json                   the entity's contract
<target>/roles/                          a Parquet table of why each record was selected
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmark.concurrency import run_concurrently
from shelfmark.contracts import Contract
from shelfmark.functions.nested import decode
from shelfmark.operators.records import serialize_record
from shelfmark.operators.skew import salted_lookup_join
from shelfmark.operators.versions import compact
from shelfmark.operators.works import (
    CitationGraph,
    author_ids,
    field_id,
    institution_ids,
)
from shelfmark.sources.contract_files import write_contracts
from shelfmark.sources.files import FileSystemClient
from shelfmark.sources.scratch import materialize
from shelfmark.sources.snapshot import PARTITION_COLUMN, list_dated_folders
from shelfmark.sources.tables import claim_folder, write_table

ENTITIES = ("works", "authors", "institutions", "sources", "topics")


def select_study_members(works: DataFrame, field: str) -> DataFrame:
    """Return (entity, id, role) rows for a study of the research field with the id `field`.

    The field's current works are `core`, and works that cite or are cited by them are `neighbour`.
    The authors, institutions, sources and topics referenced by either group are `linked`.
    """
    linked_id_cols = {
        "authors": author_ids(),
        "institutions": institution_ids(),
        "sources": decode("locations", [{"source": {"id": str}}])["source"]["id"],
        "topics": decode("topics", [{"id": str}])["id"],
    }
    graph = CitationGraph(works, is_core=field_id().eqNullSafe(field), **linked_id_cols)
    core_ids = graph.works.filter("is_core").select("work_id")
    citations = graph.mentions("is_core")
    core_lookup = core_ids.selectExpr("work_id AS cited", "true AS cites_core")
    non_core_citations = salted_lookup_join(
        citations.filter("NOT is_core"), core_lookup, "cited", spread_by="citing"
    )
    citing_ids = non_core_citations.filter("cites_core").select("citing")
    work_ids = (
        core_ids.union(citing_ids)
        .union(citations.filter("is_core").select("cited"))
        .distinct()
    )
    study_works = materialize(
        graph.works.join(work_ids, "work_id", "left_semi"), "study_works"
    )

    role_sql = "IF(is_core, 'core', 'neighbour') AS role"
    work_members = study_works.selectExpr(
        "'works' AS entity", "work_id AS id", role_sql
    )
    linked_members = (
        study_works.selectExpr(f"'{entity}'", f"explode({entity})", "'linked'")
        for entity in linked_id_cols
    )
    return work_members.union(
        reduce(DataFrame.union, linked_members).dropna().distinct()
    )


def export_study(
    tables: Mapping[str, DataFrame],
    contracts: Sequence[Contract],
    field: str,
    target: str,
) -> DataFrame:
    """Export the latest record of each study member from the base `tables` and return the members.

    Members come from `select_study_members`. Those without a record are skipped, and no folder is
    created for an entity with no records. Overwrites any previous export of the same field,
    whether complete or partial.
    """
    spark = tables["works"].sparkSession
    fs = FileSystemClient(spark)
    claim_folder(fs, target, f"study of {field}")
    members = select_study_members(tables["works"], field)
    members = write_table(members, f"{target}/roles", owner="roles of a study").read(
        spark
    )
    staging = fs.fresh_folder(target, "_staging")

    def export_entity(contract: Contract) -> None:
        entity = contract.entity
        staging_path = f"{staging.path}/{contract.entity}"
        member_ids = members.filter(col("entity") == entity).select("id")
        latest_records = compact(tables[entity].join(member_ids, "id", "left_semi"))
        json_lines = latest_records.select(
            PARTITION_COLUMN, serialize_record(contract).alias("line")
        )
        writer = json_lines.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        )
        writer.text(staging_path, compression="gzip")
        fs.set_aside(f"{target}/{entity}")
        if list_dated_folders(spark, staging_path):
            fs.move(staging_path, f"{target}/{entity}")

    run_concurrently(spark, export_entity, contracts)
    staging.discard()
    write_contracts(spark, contracts, target, replace=True)
    return members
