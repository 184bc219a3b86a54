"""Data quality checks for contracts, raw lines and loaded works."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.contracts import Field
from shelfmark.operators import quality, records
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.tables import write_scratch_table

# Expected prefix of catalogue IDs, and the letter that must follow it for some entities.
ID_PREFIX = "https://catalog.example/"
ID_LETTERS = {"works": "W", "authors": "A", "institutions": "I"}

_ID = [Field("id", "str")]


def contract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors in each manually edited draft contract."""
    return quality.validate_drafts(Catalogue(spark, data_dir).table("contract_drafts"))


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines of any entity that would fail ingestion to a quarantine table for repair."""
    catalogue = Catalogue(spark, data_dir)
    parsed = records.parse_mixed_lines(catalogue.lines(), catalogue.contracts())
    return write_scratch_table(
        records.get_quarantine_rows(parsed, "entity"), "quarantine"
    )


def id_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each entity's valid records for missing, incorrectly prefixed and duplicate IDs."""
    catalogue = Catalogue(spark, data_dir)
    parsed = records.parse_mixed_lines(catalogue.lines(), catalogue.contracts(), _ID)
    ids = parsed.select("entity", "record.id", records.is_good().alias("is_good"))
    return quality.check_ids(ids, ID_PREFIX, ID_LETTERS)


def column_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly column fill rates across the stored works and the incoming snapshot."""
    catalogue = Catalogue(spark, data_dir)
    all_works = catalogue.works().unionByName(catalogue.good_records("works"))
    return quality.monthly_fill_rates(all_works)


def abstract_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each work's abstract can or cannot be reconstructed from its inverted index."""
    return quality.abstract_index_audit(Catalogue(spark, data_dir).works())


def abstract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count works whose abstract can be reconstructed, per year and language."""
    return quality.abstract_coverage(Catalogue(spark, data_dir).works())


def declared_counts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declared counts that do not match the work's corresponding arrays."""
    return quality.declared_counts_audit(Catalogue(spark, data_dir).works())


def citation_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each work's declared, yearly and observed citation counts."""
    return quality.citation_count_reconcile(Catalogue(spark, data_dir).works())


def link_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting links from works to missing records."""
    catalogue = Catalogue(spark, data_dir)
    entities = [kind for kind in quality.LINK_KINDS if kind != "works"]
    contracts = [
        contract for contract in catalogue.contracts() if contract.entity in entities
    ]
    parsed = records.parse_mixed_lines(catalogue.lines(*entities), contracts, _ID)
    existing_ids = parsed.filter(records.is_good()).select("entity", "record.id")
    return quality.link_integrity(catalogue.works(), existing_ids)
