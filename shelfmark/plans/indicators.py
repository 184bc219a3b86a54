"""Bibliometric indicators for authors, institutions, sources, topics and funders."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import impact, landscape, people
from shelfmark.sources.catalogue import Catalogue


def author_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's work count, career span, citations and h-index."""
    return people.author_metrics(Catalogue(spark, data_dir).works())


def author_self_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count self-citations per author."""
    return people.author_self_citations(Catalogue(spark, data_dir).works())


def author_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each author's main institution over time."""
    return people.author_moves(Catalogue(spark, data_dir).works())


def institution_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full and fractional work counts per institution and year."""
    return people.institution_output(Catalogue(spark, data_dir).works())


def institution_lineage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up distinct work counts to each institution and all of its ancestors."""
    catalogue = Catalogue(spark, data_dir)
    institutions = catalogue.latest_records(
        "institutions", ["id", "display_name", "country_code"]
    )
    return people.institution_lineage_rollup(catalogue.works(), institutions)


def open_access_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each open access status by publication year."""
    return landscape.open_access_trend(Catalogue(spark, data_dir).works())


def source_location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hosted works and open access coverage per journal or repository."""
    return landscape.source_location_coverage(Catalogue(spark, data_dir).works())


def topic_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up work and citation counts to every level of the topic hierarchy."""
    return landscape.topic_hierarchy_rollup(Catalogue(spark, data_dir).works())


def funder_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize awards and funded works per funder."""
    catalogue = Catalogue(spark, data_dir)
    awards = catalogue.latest_records("awards", ["id", "funder", "funded_outputs"])
    return landscape.funder_outputs(awards, catalogue.works())


def top_cited_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most cited works per research field and year."""
    return impact.top_cited_works(Catalogue(spark, data_dir).works())


def field_normalized_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each work's citation count against works of the same field, year and type."""
    return impact.field_normalized_citations(Catalogue(spark, data_dir).works())


def citation_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate citations by publication year and years since publication."""
    return impact.citation_age_curve(Catalogue(spark, data_dir).works())


def field_citation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate citations by citing and cited research field."""
    return impact.field_citation_flows(Catalogue(spark, data_dir).works())


def source_two_year_citedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two-year mean citedness per source and year."""
    return impact.source_two_year_citedness(Catalogue(spark, data_dir).works())
