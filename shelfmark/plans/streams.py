"""Streaming jobs over the catalogue's tables. Each query returns its job's output table."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.records import LINE_ORDER
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.scratch import scratch_path
from shelfmark.streaming import jobs
from shelfmark.streaming.feeds import read_lines_stream, read_table_stream


def stream_ingest_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of raw work lines with exactly-once semantics."""
    catalogue = Catalogue(spark, data_dir)
    job_dir = scratch_path(spark, "stream_ingest_works")
    lines = read_lines_stream(spark, catalogue.path("work_lines"))
    contract = catalogue.contract("works")
    table = jobs.append_records(
        lines,
        contract,
        f"{job_dir}/works",
        f"{job_dir}/quarantine",
        f"{job_dir}/progress",
    )
    integer_columns = ("publication_year", "cited_by_count", "locations_count")
    return table.select(
        *LINE_ORDER, "id", "doi", "title", *integer_columns, "fwci", "is_paratext"
    )


def stream_title_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append titles and abstracts as rows arrive in the base works table."""
    catalogue = Catalogue(spark, data_dir)
    job_dir = scratch_path(spark, "stream_title_abstracts")
    works = read_table_stream(spark, catalogue.path("works"), catalogue.works().schema)
    return jobs.append_abstracts(works, f"{job_dir}/abstracts", f"{job_dir}/progress")


def stream_latest_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per work. Late-arriving records never overwrite newer ones."""
    catalogue = Catalogue(spark, data_dir)
    job_dir = scratch_path(spark, "stream_latest_works")
    lines = read_lines_stream(spark, catalogue.path("work_lines"))
    contract = catalogue.contract("works")
    return jobs.upsert_latest_records(
        lines, contract, f"{job_dir}/works", f"{job_dir}/progress"
    ).selectExpr(
        "id",
        "updated_date AS record_updated",
        "folder_date",
        "title",
        "cited_by_count",
        "is_retracted",
        "records_seen",
    )


def stream_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track fields that appear in work records but are not declared in the contract."""
    catalogue = Catalogue(spark, data_dir)
    job_dir = scratch_path(spark, "stream_undeclared_fields")
    lines = read_lines_stream(spark, catalogue.path("work_lines"))
    contract = catalogue.contract("works")
    return jobs.track_undeclared_fields(
        lines, contract, f"{job_dir}/register", f"{job_dir}/progress"
    )


def stream_update_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekly counts of updated work records and their lag in reaching the snapshot."""
    job_dir = scratch_path(spark, "stream_update_activity")
    lines = read_lines_stream(spark, Catalogue(spark, data_dir).path("work_lines"))
    return jobs.track_update_activity(lines, f"{job_dir}/weeks", f"{job_dir}/progress")
