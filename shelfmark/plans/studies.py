"""Tables and exports that join the works with the catalogue's other entities."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfmark.jobs.ingest import load_snapshot
from shelfmark.jobs.study import ENTITIES, export_study
from shelfmark.operators import money
from shelfmark.operators.papers import paper_analysis
from shelfmark.operators.records import latest_records
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.contract_files import read_contracts
from shelfmark.sources.scratch import materialize, scratch_path
from shelfmark.sources.tables import read_table, write_scratch_table

STUDY_FIELD = "https://catalog.example/fields/11"


def paper_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per paper with its venue, team, reference age and early citations."""
    catalogue = Catalogue(spark, data_dir)
    papers = paper_analysis(
        catalogue.works(),
        catalogue.latest_records("authors", ["id", "cited_by_count"]),
        catalogue.latest_records("institutions", ["id", "country_code"]),
        catalogue.latest_records("sources", ["id", "cited_by_count"]),
    )
    return write_scratch_table(papers, "paper_analysis")


def work_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per work and funder, combining funding links from works and awards."""
    catalogue = Catalogue(spark, data_dir)
    funding = money.work_funding(
        catalogue.works(),
        catalogue.latest_records(
            "awards", ["id", "funder", "funder_award_id", "funded_outputs"]
        ),
        catalogue.latest_records("funders", ["id", "display_name"]),
    )
    return write_scratch_table(funding, "work_funding")


def publisher_fee_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum yearly article processing charges, rolling imprints up to their top-level publisher."""
    catalogue = Catalogue(spark, data_dir)
    publishers = catalogue.latest_records(
        "publishers", ["id", "display_name", "parent_publisher"]
    )
    return money.publisher_fee_totals(
        catalogue.works(), materialize(publishers, "publishers")
    )


def study_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a snapshot for `STUDY_FIELD`, load it back and list the loaded records."""
    catalogue = Catalogue(spark, data_dir)
    job_dir = scratch_path(spark, "study")
    contracts = [
        contract for contract in catalogue.contracts() if contract.entity in ENTITIES
    ]
    linked_contracts = (
        contract for contract in contracts if contract.entity != "works"
    )
    tables = {
        c.entity: latest_records(catalogue.lines(c.entity), c) for c in linked_contracts
    }
    export_dir = f"{job_dir}/export"
    roles = export_study(
        tables | {"works": catalogue.works()}, contracts, STUDY_FIELD, export_dir
    )

    loads = load_snapshot(
        spark, export_dir, f"{job_dir}/tables", read_contracts(spark, export_dir)
    )
    output_columns = ("display_name", "updated_date")
    loaded_dfs = (
        read_table(spark, load.path).select(
            lit(entity).alias("entity"), "id", *output_columns
        )
        for entity, load in loads.items()
    )
    with_roles = reduce(DataFrame.union, loaded_dfs).join(
        roles, ["entity", "id"], "left"
    )
    return with_roles.select("entity", "id", "role", *output_columns)
