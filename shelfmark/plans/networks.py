"""Graph queries over citations, co-authors, countries and shared identifiers."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import networks
from shelfmark.sources.catalogue import Catalogue


def coauthor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted edges of the co-authorship graph."""
    return networks.coauthor_edges(Catalogue(spark, data_dir).works())


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-authorship graph."""
    return networks.coauthor_components(Catalogue(spark, data_dir).works())


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-authored works for each pair of countries."""
    return networks.country_collaboration(Catalogue(spark, data_dir).works())


def cocitation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of works that are repeatedly co-cited."""
    return networks.cocitation_pairs(Catalogue(spark, data_dir).works())


def work_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disruption index: whether a work is cited instead of or with its references."""
    return networks.work_disruption(Catalogue(spark, data_dir).works())


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each work's PageRank in the full citation graph."""
    return networks.citation_pagerank(Catalogue(spark, data_dir).works())


def retraction_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find works that cite a retracted work, directly or transitively."""
    return networks.retraction_reach(Catalogue(spark, data_dir).works())


def identifier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate works by shared external identifiers."""
    return networks.identifier_clusters(Catalogue(spark, data_dir).works())
