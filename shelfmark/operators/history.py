"""SCD Type 2 history of works, for reproducible point-in-time analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct

from shelfmark.operators.ranking import deduplicate_by_key
from shelfmark.operators.works import oa_status
from shelfmark.session import with_tuned_session

# A change in any of these columns, or in the `open_access` status, starts a new validity period.
TRACKED_COLUMNS = (
    "doi",
    "title",
    "publication_year",
    "type",
    "cited_by_count",
    "is_retracted",
)
SOURCE_COLUMNS = ("id", "updated_date", "open_access", *TRACKED_COLUMNS)


def validity_periods(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Collapse consecutive versions of a work with equal tracked values (null-safe) into periods.

    Each period spans [`valid_from`, `valid_to`); `valid_to` is null for the current period. An
    incoming version overrides an existing one with the same date. Rows are deduplicated before the
    shuffle, so a task receives at most one row per work and date.
    """
    state = struct(*TRACKED_COLUMNS, oa_status().alias("oa_status"))

    def select_versions(df: DataFrame, priority: int) -> DataFrame:
        projected = df.select("id", "updated_date", state, lit(priority))
        return projected.toDF("work_id", "valid_from", "state", "priority")

    all_versions = select_versions(with_tuned_session(existing), 0).union(
        select_versions(incoming, 1)
    )
    version_window = Window.partitionBy("work_id").orderBy("valid_from")
    return (
        deduplicate_by_key(all_versions, ["work_id", "valid_from"], ["priority"])
        .withColumn(
            "is_new", ~lag("state").over(version_window).eqNullSafe(col("state"))
        )
        .filter("is_new")
        .select(
            "work_id",
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
            row_number().over(version_window).alias("period_no"),
            "state.*",
        )
    )


def state_as_of(history: DataFrame, as_of_date: str) -> DataFrame:
    """Return the period in effect on `as_of_date` (YYYY-MM-DD) for each work known by then."""
    is_unexpired = col("valid_to").isNull() | (col("valid_to") > as_of_date)
    return history.filter((col("valid_from") <= as_of_date) & is_unexpired)
