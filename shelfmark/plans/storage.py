"""Load planning based on a storage listing."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import listing
from shelfmark.sources.catalogue import Catalogue


def input_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the input files for a single-table load of each snapshot."""
    return listing.input_layouts(Catalogue(spark, data_dir).table("stored_files"))


def partition_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each snapshot's partitions in order."""
    return listing.input_partitions(Catalogue(spark, data_dir).table("stored_files"))


def pending_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List partitions that still need loading, and completed ones with suspect output."""
    return listing.restart_plan(Catalogue(spark, data_dir).table("stored_files"))
