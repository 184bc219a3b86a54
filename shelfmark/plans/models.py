"""Models trained on a subset of the works and applied to the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from shelfmark.models.author_matcher import match_names
from shelfmark.models.citation_forecast import predict_log_citations
from shelfmark.models.field_classifier import predict_fields
from shelfmark.models.themes import discover_themes
from shelfmark.sources.catalogue import Catalogue

# Works from this year onward are scored but excluded from training.
FIRST_RECENT_YEAR = 2023


def predict_work_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the research field of recent or unclassified works from title and abstract."""
    return predict_fields(Catalogue(spark, data_dir).works(), FIRST_RECENT_YEAR)


def predict_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict citations for the 20% holdout set: works whose IDs end in 0 or 5."""
    is_holdout = substring("work_id", -1, 1).isin("0", "5")
    return predict_log_citations(Catalogue(spark, data_dir).works(), is_holdout)


def match_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match raw author names on recent works to known authors."""
    return match_names(Catalogue(spark, data_dir).works(), FIRST_RECENT_YEAR)


def discover_abstract_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on all abstracts and return each work's theme distribution."""
    return discover_themes(Catalogue(spark, data_dir).works())
