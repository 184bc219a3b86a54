"""Flat analysis tables. Each query writes its table to the scratch directory and returns it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from shelfmark.contracts import Field
from shelfmark.jobs.derive import derive_table
from shelfmark.operators import derived, landscape, networks, records
from shelfmark.operators.ranking import deduplicate_by_key
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.scratch import scratch_path
from shelfmark.sources.snapshot import write_json_lines
from shelfmark.sources.tables import read_table, write_scratch_table

STUDY_PHRASE = ("velmor", "tansik")
PREVIEW_YEAR = 2024


def work_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten works to scalar columns, primary topic, open access status and primary source."""
    return _build_derived_table(spark, data_dir, "work_base")


def work_title_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of work titles and reconstructed abstracts."""
    return _build_derived_table(spark, data_dir, "work_title_abstracts")


def work_author_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table with one row per work, author and institution."""
    return _build_derived_table(spark, data_dir, "work_author_affiliations")


def work_author_first_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table with one row per work and author, keeping the author's first institution."""
    return _build_derived_table(spark, data_dir, "work_author_first_institution")


def work_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table with one row per work and topic."""
    return _build_derived_table(spark, data_dir, "work_topics")


def work_referenced_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table with one row per work and referenced work."""
    return _build_derived_table(spark, data_dir, "work_referenced_works")


def work_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of citations received per work and year."""
    return _build_derived_table(spark, data_dir, "work_counts_by_year")


def work_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table with one row per work and hosting location."""
    return _build_derived_table(spark, data_dir, "work_locations")


def work_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of all identifiers for each work."""
    return _build_derived_table(spark, data_dir, "work_ids")


def work_cited_by_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export nested cited-by records as gzipped JSON Lines and read them back."""
    cited_by = networks.cited_by_records(Catalogue(spark, data_dir).works())
    output_dir = scratch_path(spark, "work_cited_by_lists")
    write_json_lines(cited_by, output_dir)
    exported = spark.read.json(output_dir, cited_by.schema, mode="FAILFAST")
    return exported.withColumn("counts_by_year", to_json("counts_by_year"))


def author_affiliation_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every valid author record to one row per author, institution and year."""
    fields = ["id", "display_name", "orcid", "affiliations"]
    authors = Catalogue(spark, data_dir).good_records("authors", fields)
    return write_scratch_table(
        derived.author_affiliation_years(authors), "author_affiliation_years"
    )


def entity_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build yearly work and citation counts from the latest record of each author, source, etc."""
    catalogue = Catalogue(spark, data_dir)
    contracts = [
        contract
        for contract in catalogue.contracts()
        if "counts_by_year" in contract.names
        and contract.entity not in ("works", "awards")
    ]
    lines = catalogue.lines().filter(col("entity").isin([c.entity for c in contracts]))
    fields = [Field("id", "str"), Field("counts_by_year", "json")]
    valid_df = records.parse_mixed_lines(lines, contracts, fields).filter(
        records.is_good()
    )
    keyed_df = valid_df.select("entity", "record.*", *records.LINE_ORDER).filter(
        "id IS NOT NULL"
    )
    latest_df = deduplicate_by_key(keyed_df, ["entity", "id"], records.LINE_ORDER)
    return write_scratch_table(
        derived.entity_counts_by_year(latest_df), "entity_counts_by_year"
    )


def abstract_phrase_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a study corpus of works whose title or abstract contains `STUDY_PHRASE`."""
    matching_works = landscape.filter_by_phrase(
        Catalogue(spark, data_dir).works(), STUDY_PHRASE
    )
    return write_scratch_table(matching_works, "abstract_phrase_extract")


def works_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten rows of the works table for `PREVIEW_YEAR`, ordered by ID."""
    works = read_table(spark, Catalogue(spark, data_dir).path("works"))
    filtered_df = works.filter(col("publication_year") == PREVIEW_YEAR)
    preview_df = filtered_df.select(
        "id", "updated_date", "doi", "title", "type", "cited_by_count"
    )
    return preview_df.orderBy("id", "updated_date").limit(10)


def _build_derived_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    source_path = Catalogue(spark, data_dir).path("works")
    return derive_table(spark, name, source_path, scratch_path(spark, name)).read(spark)
