"""Schema profiling of each entity's raw lines, and comparison against its contract."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import profile
from shelfmark.operators.nested_profile import profile_nested_paths
from shelfmark.operators.sample import both_ends, newest_only, sample_lines
from shelfmark.sources.catalogue import Catalogue


def schema_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the first records from each entity's earliest and latest partitions."""
    return sample_lines(Catalogue(spark, data_dir).lines(), both_ends)


def schema_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure contract coverage of the fields sampled from each entity's most recent records."""
    catalogue = Catalogue(spark, data_dir)
    lines = catalogue.lines()
    sample = sample_lines(lines, newest_only)
    coverage = profile.contract_coverage(sample, catalogue.declared_fields())
    return lines.select("entity").distinct().join(coverage, "entity", "full").fillna(0)


def schema_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON types observed for each field across all records."""
    return profile.count_field_types(Catalogue(spark, data_dir).lines())


def schema_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each field's declared type with the type inferred from all records."""
    catalogue = Catalogue(spark, data_dir)
    return profile.type_conflicts(catalogue.lines(), catalogue.declared_fields())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added fields, removed fields and type changes between consecutive date partitions."""
    return profile.field_drift(Catalogue(spark, data_dir).lines())


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type coercion outcomes for the raw values of each declared scalar field."""
    catalogue = Catalogue(spark, data_dir)
    return profile.coercion_counts(catalogue.lines(), catalogue.contracts())


def nested_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nested paths in the JSON columns of works, excluding the abstract inverted index."""
    catalogue = Catalogue(spark, data_dir)
    json_columns = [
        field.name
        for field in catalogue.contract("works").fields
        if field.type == "json" and field.name != profile.INVERTED_INDEX_FIELD
    ]
    return profile_nested_paths(catalogue.works(), json_columns)
