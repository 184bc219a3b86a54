"""Approximate aggregations over the works table."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import estimates
from shelfmark.sources.catalogue import Catalogue


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each scalar column."""
    catalogue = Catalogue(spark, data_dir)
    scalars = [
        field.name
        for field in catalogue.contract("works").fields
        if field.type != "json"
    ]
    return estimates.column_cardinality(catalogue.works(), scalars)


def approx_country_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per country, by year and overall."""
    return estimates.country_authors(Catalogue(spark, data_dir).works())


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of citation counts per year."""
    return estimates.citation_quantiles(
        Catalogue(spark, data_dir, spread=False).works()
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in each research field's abstracts."""
    return estimates.frequent_words(Catalogue(spark, data_dir).works())
